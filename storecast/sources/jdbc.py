"""Reads of source tables in key ranges, from a database over JDBC or from tables at hand.

A :class:`Source` answers three questions: the least and greatest key of a table, its
rows by ranges of the key, and the result of a query.  The ranges are predicates that
every source applies in the same way.  The first and the last one are open-ended and
the first also takes null keys, so bounds only shape the split and never filter rows.
Connection settings come from the environment.  Connection and query errors raise.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Environment variables holding the sales database connection.
ENV_HOST = "SALES_DB_HOST"
ENV_PORT = "SALES_DB_PORT"
ENV_NAME = "SALES_DB_NAME"
ENV_USER = "SALES_DB_USER"
ENV_PASSWORD = "SALES_DB_PASSWORD"
DEFAULT_DRIVER = "org.postgresql.Driver"


@dataclass(frozen=True)
class JdbcSettings:
    url: str
    user: str
    password: str
    driver: str = DEFAULT_DRIVER

    @classmethod
    def from_env(cls, env: Mapping[str, str] | None = None) -> JdbcSettings:
        env = os.environ if env is None else env
        names = [ENV_HOST, ENV_PORT, ENV_NAME, ENV_USER, ENV_PASSWORD]
        missing = [n for n in names if not env.get(n)]
        if missing:
            raise ValueError(f"missing database settings: {', '.join(missing)}")
        url = f"jdbc:postgresql://{env[ENV_HOST]}:{env[ENV_PORT]}/{env[ENV_NAME]}"
        return cls(url=url, user=env[ENV_USER], password=env[ENV_PASSWORD])

    def reader(self, spark: SparkSession):
        return (
            spark.read.format("jdbc")
            .option("url", self.url)
            .option("user", self.user)
            .option("password", self.password)
            .option("driver", self.driver)
            .option("preferTimestampNTZ", "true")  # times without a zone must not shift with the session's
        )


class Source(Protocol):
    """Tables that can be read in ranges and queried."""

    def read(self, table: str, ranges: Sequence[str]) -> DataFrame:
        """Whole table, a task or more per range."""

    def query(self, sql: str) -> DataFrame:
        """Result of a query over the source's tables."""


def key_ranges(column: str, least: int | None, greatest: int | None, ranges: int) -> list[str]:
    """SQL conditions that give every row to exactly one of ``ranges`` ranges of an integer key."""
    least, greatest = (0, 0) if least is None or greatest is None else (least, greatest)
    width = greatest - least + 1
    cuts = sorted({least + width * i // ranges for i in range(1, ranges)})
    if not cuts:
        return ["1 = 1"]
    between = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *between, f"{column} >= {cuts[-1]}"]


def table_ranges(source: Source, table: str, column: str, ranges: int) -> list[str]:
    """Ranges between the least and the greatest key that the source holds now."""
    least, greatest = source.query(f"SELECT MIN({column}) AS least, MAX({column}) AS greatest FROM {table}").first()
    return key_ranges(column, None if least is None else int(least), None if greatest is None else int(greatest), ranges)


def scan_table(source: Source, table: str, column: str, ranges: int = 8) -> DataFrame:
    """A whole source table, read in ranges of an integer key."""
    return source.read(table, table_ranges(source, table, column, ranges))


class JdbcSource:
    """Tables of a database; every range is a query of its own, sent by a task of its own."""

    def __init__(self, spark: SparkSession, settings: JdbcSettings, fetch_size: int = 10_000):
        self.spark = spark
        self.settings = settings
        self.fetch_size = fetch_size

    def read(self, table: str, ranges: Sequence[str]) -> DataFrame:
        reader = self.settings.reader(self.spark).option("fetchsize", self.fetch_size)
        return reader.jdbc(self.settings.url, table, predicates=list(ranges), properties={})

    def query(self, sql: str) -> DataFrame:
        return self.settings.reader(self.spark).option("query", sql).load()


class TableSource:
    """DataFrames under the names of source tables."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self.tables = tables

    def read(self, table: str, ranges: Sequence[str], range_column: str | None = None) -> DataFrame:
        """The rows that the ranges deliver, in one pass; a row of two ranges comes twice, a row of none not at all."""
        numbers = F.array(*[F.when(F.expr(r), F.lit(i)) for i, r in enumerate(ranges, 1)])
        rows = self.tables[table]
        found = rows.select("*", F.explode(F.array_compact(numbers)).alias(range_column or "_range"))
        return found if range_column else found.drop("_range")

    def query(self, sql: str) -> DataFrame:
        """The query's result; the names stand for the tables only while the query is analysed."""
        before = {n: self.spark.table(n) for n in self.tables if self._is_view(n)}
        try:
            for name, rows in self.tables.items():
                rows.createOrReplaceTempView(name)
            return self.spark.sql(sql)
        finally:
            for name in self.tables:
                self.spark.catalog.dropTempView(name)
            for name, rows in before.items():
                rows.createOrReplaceTempView(name)

    def _is_view(self, name: str) -> bool:
        return any(t.name == name.lower() and t.isTemporary for t in self.spark.catalog.listTables(pattern=name))
