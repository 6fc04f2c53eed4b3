"""Declared external tables over landed files.

An external table reads stored fields by name into declared types: missing
fields become typed nulls, undeclared fields are dropped, and timestamps are
converted from whatever the file actually stores (epoch nanoseconds or real
timestamps).  The declaration, not the file, decides the schema.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.functions.numeric import round_half_away_to_long, text_to_long_strict
from storecast.functions.time import epoch_seconds_to_ntz, to_whole_second_ntz
from storecast.tables import Column, TableSpec


def _field_types(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def declared_column(decl: Column, types: dict[str, T.DataType]) -> SparkColumn:
    """Expression that reads one declared column from a frame's fields."""
    dtype = types.get(decl.field)
    if dtype is None:
        return F.lit(None).cast(decl.type).alias(decl.name)
    src = F.col(f"`{decl.field}`")
    if decl.kind == "instant":
        out = to_whole_second_ntz(src, dtype)
    elif decl.kind == "epoch_s":
        out = epoch_seconds_to_ntz(src)
    elif decl.kind == "integer" or (
        decl.type in ("bigint", "int") and isinstance(dtype, (T.FloatType, T.DoubleType, T.StringType, T.DecimalType))
    ):
        text = isinstance(dtype, T.StringType)
        out = text_to_long_strict(src, decl.name) if text else round_half_away_to_long(src, dtype)
    else:
        out = src.cast(decl.type)
    return out.alias(decl.name)


def external_scan(df: DataFrame, columns: Iterable[Column]) -> DataFrame:
    """Project a landed frame onto a declaration (names matched exactly)."""
    types = _field_types(df)
    return df.select(*[declared_column(c, types) for c in columns])


def external_table(df: DataFrame, spec: TableSpec, extra: Iterable[Column] = ()) -> DataFrame:
    """The typed external table of ``spec`` over a landed frame."""
    return external_scan(df, list(spec.columns) + list(extra))
