"""Change-table merge: inserts and hash-detected updates in one pass.

The target holds the latest state per key plus three audit columns.  A source
row whose key matches no target key is inserted; a matched target row whose
stored fingerprint differs from the source's takes the source values; every
other target row is kept unchanged; nothing is deleted.  Keys compare with
``=``, so a row with a null key never matches and is inserted on every run.

Rows with any null key bypass the join entirely: they can never match, and
sending them through the shuffle would put all of them into one task.
The remaining rows are matched with one full outer join on the keys, each side
marked by a literal column because key columns themselves may be null.

Where the source is dealt out by one of the keys already, as after
``session.dealt_out`` and joins to broadcast tables, ``dealt_by`` names it: the
target is then dealt out in the same way and the source stays where it is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.session import dealt_out

AUDIT_COLUMNS = ["cdc_insert_timestamp", "cdc_update_timestamp", "cdc_operation"]
HASH_COLUMN = "record_hash"
INSERT = "INSERT"
UPDATE = "UPDATE"


class DuplicateSourceKeyError(ValueError):
    """Raised when two different source rows share one non-null key."""


def _all_keys_present(keys: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def check_unique_source(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when two different source rows share a key with no null part."""
    dup = (
        source.where(_all_keys_present(keys))
        .groupBy(*keys)
        .agg(F.count("*").alias("_n"))
        .where(F.col("_n") > 1)
        .limit(1)
        .collect()
    )
    if dup:
        shown = ", ".join(f"{k}={dup[0][k]!r}" for k in keys)
        raise DuplicateSourceKeyError(f"several source rows share the key {shown}")


def _as_inserts(source: DataFrame, data_columns: Sequence[str], clock: F.Column) -> DataFrame:
    return source.select(
        *data_columns,
        clock.alias("cdc_insert_timestamp"),
        clock.alias("cdc_update_timestamp"),
        F.lit(INSERT).alias("cdc_operation"),
        HASH_COLUMN,
    )


def _present(target: DataFrame, keys: Sequence[str], dealt_by: str | None) -> DataFrame:
    """Target rows that can match, next to the source rows where these are dealt out already.

    Fingerprints are most of what a row takes in a shuffle, so they move as bytes
    instead of hex text.  One that isn't lower-case hex moves as it is.
    """
    rows = target.where(_all_keys_present(keys))
    if not dealt_by:
        return rows
    if HASH_COLUMN not in rows.columns:
        return dealt_out(rows, dealt_by)
    text, packed = F.col(HASH_COLUMN), F.unhex(HASH_COLUMN)
    is_hex = F.lower(F.hex(packed)).eqNullSafe(text)
    others = [c for c in rows.columns if c != HASH_COLUMN]
    moved = dealt_out(
        rows.select(*others, F.when(is_hex, packed).alias("_bytes"), F.when(~is_hex, text).alias("_text")), dealt_by
    )
    return moved.select(*others, F.coalesce(F.lower(F.hex("_bytes")), "_text").alias(HASH_COLUMN))


def _matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str], data_columns: Sequence[str], dealt_by: str | None
) -> DataFrame:
    t = _present(target, keys, dealt_by).select(
        *[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias("_in_target")
    )
    s = source.where(_all_keys_present(keys)).select(
        *[F.col(c).alias(f"s_{c}") for c in list(data_columns) + [HASH_COLUMN]], F.lit(True).alias("_in_source")
    )
    cond = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    return t.join(s, cond, "full_outer")


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clock: dt.datetime,
    data_columns: Sequence[str],
    dealt_by: str | None = None,
) -> DataFrame:
    """The whole table after merging ``source`` into ``target`` at ``clock``."""
    now = F.lit(clock).cast("timestamp_ntz")
    j = _matched(target, source, keys, data_columns, dealt_by)
    in_t, in_s = F.col("_in_target").isNotNull(), F.col("_in_source").isNotNull()
    t_hash, s_hash = F.col(f"t_{HASH_COLUMN}"), F.col(f"s_{HASH_COLUMN}")
    insert = ~in_t
    update = in_t & in_s & t_hash.isNotNull() & (t_hash != s_hash)
    take_source = insert | update
    out = [F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in data_columns]
    out += [
        F.when(insert, now).otherwise(F.col("t_cdc_insert_timestamp")).alias("cdc_insert_timestamp"),
        F.when(take_source, now).otherwise(F.col("t_cdc_update_timestamp")).alias("cdc_update_timestamp"),
        F.when(insert, F.lit(INSERT)).when(update, F.lit(UPDATE)).otherwise(F.col("t_cdc_operation")).alias(
            "cdc_operation"
        ),
        F.when(take_source, s_hash).otherwise(t_hash).alias(HASH_COLUMN),
    ]
    matched = j.select(*out)
    null_key_target = target.where(~_all_keys_present(keys)).select(*matched.columns)
    null_key_source = _as_inserts(source.where(~_all_keys_present(keys)), data_columns, now)
    return matched.unionByName(null_key_target).unionByName(null_key_source)


def merge_inserts(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clock: dt.datetime,
    data_columns: Sequence[str],
    dealt_by: str | None = None,
) -> DataFrame:
    """Source rows the merge inserts: keys with no match (null keys included)."""
    now = F.lit(clock).cast("timestamp_ntz")
    present = source.where(_all_keys_present(keys))
    target_keys = _present(target.select(*keys), keys, dealt_by)
    new = present.join(target_keys, list(keys), "left_anti")
    return _as_inserts(new.unionByName(source.where(~_all_keys_present(keys))), data_columns, now)


def merge_updates(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    clock: dt.datetime,
    data_columns: Sequence[str],
    dealt_by: str | None = None,
) -> DataFrame:
    """Target rows the merge overwrites: matched keys with a differing non-null hash."""
    now = F.lit(clock).cast("timestamp_ntz")
    j = _matched(target, source, keys, data_columns, dealt_by).where(
        F.col("_in_target").isNotNull() & F.col("_in_source").isNotNull()
    )
    t_hash, s_hash = F.col(f"t_{HASH_COLUMN}"), F.col(f"s_{HASH_COLUMN}")
    changed = j.where(t_hash.isNotNull() & (t_hash != s_hash))
    return changed.select(
        *[F.col(f"s_{c}").alias(c) for c in data_columns],
        F.col("t_cdc_insert_timestamp").alias("cdc_insert_timestamp"),
        now.alias("cdc_update_timestamp"),
        F.lit(UPDATE).alias("cdc_operation"),
        s_hash.alias(HASH_COLUMN),
    )
