"""Shared fixtures: a local Spark session, the test tables and DuckDB views.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str = "sf0.001") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def scales(*names: str) -> list:
    """Test scales; ``odd`` (nulls, repeated rows and keys) is skipped where absent."""
    out = []
    for n in names:
        present = (Path(os.environ["TEST_DATA_DIR"]) / n).is_dir()
        out.append(pytest.param(n, marks=pytest.mark.skipif(not present, reason=f"no {n} tables")))
    return out


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("storecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storecast-test-"))
    yield session


@pytest.fixture()
def scratch(tmp_path) -> str:
    return str(tmp_path)


def duck(scale: str = "sf0.001") -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every table of a scale registered as a view."""
    con = duckdb.connect()
    for f in sorted(Path(data_dir(scale)).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, Decimal):
        return Decimal(v)
    return v


def normalize(rows, digits=None):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(df, expected_rows, digits=None):
    got = normalize([tuple(r) for r in df.collect()], digits)
    want = normalize(expected_rows, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
