import datetime as dt

import pytest
from pyspark.sql import functions as F

from storecast.jobs import customer_history as H
from storecast.jobs import transactions_quarantine as Q
from storecast.operators import joins
from storecast.plans.raw import raw_customers, raw_customers_next, raw_sales_transactions
from storecast.sources.landed import read_landed
from tests.conftest import assert_same_rows, data_dir, duck, scales


@pytest.mark.parametrize("scale", scales("sf0.001", "odd"))
def test_every_transaction_is_clean_or_quarantined(spark, scale):
    got = Q.transactions_quarantine_from_landing(spark, data_dir(scale))
    assert_same_rows(got, duck(scale).execute(Q.TRANSACTIONS_QUARANTINE_SQL).fetchall())


def test_both_tables_change_together(spark, scratch):
    landing = data_dir()
    job = Q.TransactionsQuarantine(spark, scratch)
    rows = raw_sales_transactions(spark, landing)
    parents = {c: read_landed(spark, landing, t) for c, t in Q.PARENTS.items()}
    job.run(rows, parents)
    before = job.clean().count(), job.quarantined().count()
    assert sum(before) == rows.count() and job.clean().where("transaction_id IS NULL").isEmpty()
    broken = rows.withColumn("quantity", F.when(F.col("store_id") != 2, 1).otherwise(F.raise_error(F.lit("lost"))))
    with pytest.raises(Exception, match="lost"):
        job.run(broken, parents)
    assert (job.clean().count(), job.quarantined().count()) == before


def test_matching_beyond_the_broadcast_bound(spark):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k long")
    keys = spark.createDataFrame([(1,), (1,), (None,), (3,)], "id long")
    for bound in (10, 0):
        got = joins.with_match(rows, "k", keys, "found", max_broadcast_rows=bound)
        assert sorted((r.k or 0, r.found) for r in got.collect()) == [(0, False), (1, True), (1, True), (2, False)]


@pytest.mark.parametrize("scale", scales("sf0.001", "odd"))
def test_history_matches_sql(spark, scale):
    assert_same_rows(
        H.customer_history_from_landing(spark, data_dir(scale)), duck(scale).execute(H.CUSTOMER_HISTORY_SQL).fetchall()
    )


def test_history_outlives_replays_and_stopped_runs(spark, scratch, monkeypatch):
    first, second = raw_customers(spark, data_dir()), raw_customers_next(spark, data_dir())
    H.CustomerHistory(spark, scratch).apply(first, dt.datetime(2025, 3, 1))
    history = H.CustomerHistory(spark, scratch)
    with monkeypatch.context() as stopped:
        stopped.setattr(history.log, "append", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            history.apply(second, dt.datetime(2025, 3, 2))
    assert history.read().where("valid_to IS NOT NULL").isEmpty()
    history.apply(second, dt.datetime(2025, 3, 2))
    rows = sorted(map(str, history.read().collect()))
    history.apply(second, dt.datetime(2025, 3, 5))
    assert sorted(map(str, history.read().collect())) == rows
    assert history.read().where("valid_to IS NULL").groupBy("customer_id").count().where("count > 1").isEmpty()
    assert history.as_of(dt.datetime(2025, 3, 1, 12)).count() == first.select("customer_id").dropna().distinct().count()
