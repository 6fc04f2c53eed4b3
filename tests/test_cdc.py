import datetime as dt

import pytest
from pyspark.sql import functions as F

from storecast.jobs import customer_weather_cdc as J
from storecast.operators.merge import DuplicateSourceKeyError
from storecast.plans.raw import raw_customers, raw_customers_next
from storecast.plans.weather import landed_weather
from tests.conftest import assert_same_rows, data_dir, duck, scales


@pytest.mark.parametrize(
    "query, sql",
    [
        (J.cdc_merge_insert_from_landing, J.CDC_MERGE_INSERT_SQL),
        (J.cdc_merge_update_from_landing, J.CDC_MERGE_UPDATE_SQL),
        (J.cdc_merge_upsert_from_landing, J.CDC_TABLE_AFTER_TWO_RUNS_SQL),
        (J.customer_weather_cdc_job_from_landing, J.CDC_TABLE_AFTER_TWO_RUNS_SQL),
    ],
    ids=["insert", "update", "upsert", "job"],
)
@pytest.mark.parametrize("scale", scales("sf0.001", "odd"))
def test_merge_matches_sql(spark, query, sql, scale):
    df = query(spark, data_dir(scale))
    assert_same_rows(df.drop("record_hash"), duck(scale).execute(sql).fetchall())


def _job(spark, scratch):
    return J.CustomerWeatherCdc(spark, scratch + "/cdc")


def test_replay_changes_only_null_key_rows(spark, scratch):
    job = _job(spark, scratch)
    weather = J.latest_combined_run(landed_weather(spark, data_dir()))
    nxt = raw_customers_next(spark, data_dir())
    job.run(raw_customers(spark, data_dir()), weather, dt.datetime(2025, 3, 1))
    job.run(nxt, weather, dt.datetime(2025, 3, 2))
    before = job.read().persist()
    job.run(nxt, weather, dt.datetime(2025, 3, 4))
    after = job.read()
    assert after.where("customer_id IS NOT NULL").exceptAll(before.where("customer_id IS NOT NULL")).count() == 0
    new_rows = after.exceptAll(before)
    assert new_rows.where("customer_id IS NOT NULL").count() == 0
    null_source = J.cdc_source(nxt, weather).where("customer_id IS NULL").count()
    assert new_rows.count() == null_source
    assert new_rows.where(F.col("cdc_insert_timestamp") != dt.datetime(2025, 3, 4)).count() == 0


def test_stopped_run_leaves_last_commit_readable(spark, scratch):
    job = _job(spark, scratch)
    weather = J.latest_combined_run(landed_weather(spark, data_dir()))
    job.run(raw_customers(spark, data_dir()), weather, dt.datetime(2025, 3, 1))
    first = job.read().persist()
    first.count()

    def stop(_path):
        raise RuntimeError("stopped before commit")

    with pytest.raises(RuntimeError):
        job.run(raw_customers_next(spark, data_dir()), weather, dt.datetime(2025, 3, 2), before_commit=stop)
    assert job.read().exceptAll(first).count() == 0 and first.exceptAll(job.read()).count() == 0
    assert job.table.current_version() == 1


def test_duplicate_source_keys_fail_and_keep_table(spark, scratch):
    job = J.CustomerWeatherCdc(spark, scratch + "/cdc2", keys=("customer_id", "weather_date"))
    weather = J.latest_combined_run(landed_weather(spark, data_dir()))
    with pytest.raises(DuplicateSourceKeyError):
        job.run(raw_customers(spark, data_dir()), weather, dt.datetime(2025, 3, 1))
    assert job.table.current_version() == 0 and job.read().count() == 0


def test_null_target_hash_is_never_updated(spark):
    from storecast.operators.merge import merge

    cols = ["k", "v"]
    target = spark.createDataFrame(
        [(1, "a", dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1), "INSERT", None)],
        "k long, v string, cdc_insert_timestamp timestamp_ntz, cdc_update_timestamp timestamp_ntz, "
        "cdc_operation string, record_hash string",
    )
    source = spark.createDataFrame([(1, "b", "h1"), (None, "c", "h2")], "k long, v string, record_hash string")
    out = merge(target, source, ["k"], dt.datetime(2025, 2, 1), cols).orderBy("v").collect()
    assert [(r["k"], r["v"], r["cdc_operation"]) for r in out] == [(1, "a", "INSERT"), (None, "c", "INSERT")]


def test_commit_refuses_a_moved_table(spark, scratch):
    from storecast.sinks.versioned import ConcurrentCommitError, VersionedTable
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.LongType())])
    table = VersionedTable(spark, scratch + "/t", schema)
    _, base = table.read_with_version()
    table.commit(spark.createDataFrame([(1,)], schema))
    with pytest.raises(ConcurrentCommitError):
        table.commit(spark.createDataFrame([(2,)], schema), base_version=base)
    assert [r["k"] for r in table.read().collect()] == [1]


def test_merge_moves_customers_but_not_their_joined_rows(spark, scratch):
    job = _job(spark, scratch)
    weather = J.latest_combined_run(landed_weather(spark, data_dir()))
    job.run(raw_customers(spark, data_dir()), weather, J.FIRST_RUN)
    source = J.cdc_source(raw_customers_next(spark, data_dir()), weather)
    merged = J.merge(job.read(), source, J.DEFAULT_KEYS, J.SECOND_RUN, J.CDC_SOURCE_COLUMNS, J.DEALT_BY)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "record_hash" in plan and "Join" in plan
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "_weather_date" in line or "s_customer_id" in line]


def test_merge_gives_the_same_rows_however_the_source_lies(spark, scratch):
    job = _job(spark, scratch)
    weather = J.latest_combined_run(landed_weather(spark, data_dir()))
    job.run(raw_customers(spark, data_dir()), weather, J.FIRST_RUN)
    target = job.read()
    source = J.cdc_source(raw_customers_next(spark, data_dir()), weather)
    for merge in (J.merge, J.merge_inserts, J.merge_updates):
        dealt, plain = (merge(target, source, J.DEFAULT_KEYS, J.SECOND_RUN, J.CDC_SOURCE_COLUMNS, by) for by in (J.DEALT_BY, None))
        assert dealt.exceptAll(plain).count() == 0 and plain.exceptAll(dealt).count() == 0


def test_merge_moves_fingerprints_as_bytes_and_keeps_their_text(spark):
    first = dt.datetime(2025, 1, 1)
    hashes = ["ab01" * 16, "AB01", "h1", "abc", "", None]
    target = spark.createDataFrame(
        [(i, "old", first, first, "INSERT", h) for i, h in enumerate(hashes)],
        "k long, v string, cdc_insert_timestamp timestamp_ntz, cdc_update_timestamp timestamp_ntz, "
        "cdc_operation string, record_hash string",
    )
    source = spark.createDataFrame([(0, "new", "ab01" * 16), (1, "new", "ab01")], "k long, v string, record_hash string")
    merged = J.merge(target, source, ["k"], dt.datetime(2025, 2, 1), ["k", "v"], "k")
    rows = [(r["v"], r["record_hash"]) for r in merged.orderBy("k").collect()]
    assert rows == [("old", hashes[0]), ("new", "ab01")] + [("old", h) for h in hashes[2:]]
    plan = merged._jdf.queryExecution().optimizedPlan().toString()
    moved = plan[plan.index("RepartitionByExpression") :]
    assert "unhex(record_hash" in moved
