"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storecast.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every id in ``edges`` (columns ``a`` and ``b``).

    Each round gives an id the smallest label among itself and its neighbours,
    then the label of that label, so that chains shorten fast.  Labels are
    aggregated before they are shuffled; an id with very many neighbours costs
    one row per task.
    """
    both = checkpointed(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "id"))
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        nearest = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("label")
        )
        jumps = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        found = checkpointed(
            nearest.join(jumps, "label", "left").select("id", "old", F.least("label", "further").alias("component"))
        )
        labels = found.select("id", "component")
        if found.where("component != old").isEmpty():
            return labels
