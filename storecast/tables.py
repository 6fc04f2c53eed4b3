"""Table declarations: keys, landed names and typed column lists.

Each retail and weather table is described once here, as data.  Readers,
quality checks and loads all take their column lists and keys from this file.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Column:
    """One declared column of an external table.

    ``kind`` says how the stored field becomes the declared type:
    ``value`` casts, ``instant`` reads epoch nanoseconds or a real timestamp
    as whole-second wall clock, ``epoch_s`` reads epoch seconds and
    ``integer`` rounds floats or text half away from zero.
    """

    name: str
    type: str
    source: str | None = None
    kind: str = "value"

    @property
    def field(self) -> str:
        return self.source or self.name


@dataclass(frozen=True)
class TableSpec:
    """A table as landed in the stage and as exposed to queries."""

    name: str
    key: str | None
    pattern: str | None
    columns: tuple[Column, ...] = field(default_factory=tuple)
    managed_order: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def ddl(self) -> str:
        """The declared columns as text that Spark takes as a schema."""
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


def _ts(name: str) -> Column:
    return Column(name, "timestamp_ntz", kind="instant")


CUSTOMERS = TableSpec(
    name="customers",
    key="customer_id",
    pattern=r".*customer.*\.parquet",
    columns=(
        Column("customer_id", "bigint"),
        Column("address", "string"),
        Column("card_number", "string"),
        Column("city", "string"),
        Column("country", "string"),
        Column("postal_code", "string"),
        _ts("created_at"),
        _ts("updated_at"),
    ),
    managed_order=(
        "customer_id", "card_number", "address", "city", "country", "postal_code",
        "created_at", "updated_at",
    ),
)

SALES_TRANSACTIONS = TableSpec(
    name="sale_transactions",
    key="transaction_id",
    pattern=r".*sale_transactions.*\.parquet",
    columns=(
        Column("transaction_id", "bigint"),
        Column("store_id", "bigint"),
        Column("customer_id", "bigint"),
        Column("product_id", "bigint"),
        Column("quantity", "bigint"),
        Column("unit_price", "double"),
        Column("payment_method", "string"),
        Column("sales_channel", "string"),
        _ts("created_at"),
        _ts("updated_at"),
    ),
    managed_order=(
        "transaction_id", "store_id", "customer_id", "product_id", "quantity", "unit_price",
        "payment_method", "sales_channel", "created_at", "updated_at", "customer_card",
    ),
)

STORES = TableSpec(
    name="stores",
    key="store_id",
    pattern=r".*stores.*\.parquet",
    columns=(
        Column("store_id", "bigint"),
        Column("store_name", "string"),
        Column("city", "string"),
        Column("country", "string"),
        Column("latitude", "double"),
        Column("longitude", "double"),
        _ts("created_at"),
        _ts("updated_at"),
    ),
)

INVENTORY = TableSpec(
    name="inventory",
    key="inventory_id",
    pattern=r".*inventory.*\.parquet",
    columns=(
        Column("inventory_id", "bigint"),
        Column("product_id", "bigint"),
        Column("store_id", "bigint"),
        Column("current_stock", "bigint"),
        Column("max_stock", "bigint"),
        Column("reorder_level", "bigint"),
        _ts("last_restocked"),
        _ts("created_at"),
        _ts("updated_at"),
    ),
)

PRODUCTS = TableSpec(
    name="products",
    key="product_id",
    pattern=r".*products.*\.parquet",
    columns=(
        Column("product_id", "bigint"),
        Column("product_name", "string"),
        Column("sku", "string"),
        Column("category", "string"),
        Column("price", "double"),
        Column("cost", "double"),
        _ts("created_at"),
        _ts("updated_at"),
    ),
    managed_order=(
        "product_id", "sku", "product_name", "category", "price", "cost", "created_at",
        "updated_at",
    ),
)

MANAGERS = TableSpec(
    name="sales_managers",
    key="manager_id",
    pattern=r".*sales_managers.*\.parquet",
    columns=(
        Column("manager_id", "bigint"),
        Column("manager_name", "string"),
        Column("location", "string"),
        Column("store_id", "bigint"),
    ),
)

# Managers also arrive as header-less CSV files, matched by position.
MANAGERS_CSV_PATTERN = r".*sales_managers.*\.csv"

WEATHER = TableSpec(
    name="weather",
    key=None,
    pattern=r".*all_weather.*\.parquet",
    columns=(
        Column("date_col", "timestamp_ntz", source="date", kind="instant"),
        Column("latitude", "double"),
        Column("longitude", "double"),
        Column("location_name", "string", source="location"),
        Column("sunset", "timestamp_ntz", kind="epoch_s"),
        Column("sunrise", "timestamp_ntz", kind="epoch_s"),
        Column("sunshine_duration", "double"),
        Column("temperature_2m_mean", "double"),
        Column("temperature_2m_max", "double"),
        Column("temperature_2m_min", "double"),
        Column("weather_code", "double"),
    ),
)

# Primary keys the quality check knows; any other table is checked on ``id``.
KNOWN_KEYS = {
    "stores": "store_id",
    "sale_transactions": "transaction_id",
    "inventory": "inventory_id",
    "customers": "customer_id",
    "products": "product_id",
    "sales_managers": "manager_id",
}
DEFAULT_KEY = "id"

# The six declared foreign keys, as (child, column, parent, column).
FOREIGN_KEYS = (
    ("sale_transactions", "store_id", "stores", "store_id"),
    ("sale_transactions", "customer_id", "customers", "customer_id"),
    ("sale_transactions", "product_id", "products", "product_id"),
    ("inventory", "store_id", "stores", "store_id"),
    ("inventory", "product_id", "products", "product_id"),
    ("sales_managers", "store_id", "stores", "store_id"),
)

RAW_SPECS = {s.name: s for s in (CUSTOMERS, SALES_TRANSACTIONS, STORES, INVENTORY, PRODUCTS, MANAGERS)}


def key_of(table: str) -> str:
    """Key column the quality check uses for a table."""
    return KNOWN_KEYS.get(table, DEFAULT_KEY)
