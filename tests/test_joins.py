import pytest
from pyspark.sql import functions as F

from storecast.operators.joins import join_small_side


@pytest.fixture()
def skewed(spark):
    # A third of the big side sits on key 0; keys 7 and null have no partner.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).when(F.col("id") % 3 == 1, F.col("id") % 7).otherwise(F.lit(None)).cast("long").alias("k"),
        F.col("id").alias("v"),
    )
    small = spark.createDataFrame([(k, f"w{k}") for k in range(7)] + [(None, "null")], "k long, w string")
    return big, small


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_broadcast_join(spark, skewed, how):
    big, small = skewed
    broadcast = join_small_side(big, small, ["k"], how)
    salted = join_small_side(big, small, ["k"], how, max_broadcast_rows=0, salt_buckets=8)
    plain = big.join(small, ["k"], how)
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    assert broadcast.exceptAll(plain).count() == 0 and plain.exceptAll(broadcast).count() == 0
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()


def test_salted_join_spreads_the_hot_key(spark, skewed):
    big, small = skewed
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = join_small_side(big.repartition(1), small, ["k"], "inner", max_broadcast_rows=0, salt_buckets=8)
        per_task = salted.where("k = 0").groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert "SortMergeJoin" in salted._jdf.queryExecution().executedPlan().toString()
        assert len(per_task) > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
