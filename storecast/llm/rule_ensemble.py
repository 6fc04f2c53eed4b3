"""A quality classifier made of rules.

Shallow decision trees over document statistics supply candidate rules: every
path from a root to a node is a conjunction of comparisons.  A lasso logistic
regression keeps the few that matter and weighs them.  The result is a plain
Spark expression, so scoring needs neither Python nor a model server, and its
rules can be read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.quality_rules import measurements, split_words
from storecast.session import checkpointed

# At most about so many labelled documents are used for fitting.
MAX_TRAINING_ROWS = 50_000
TREES, DEPTH, MIN_PER_LEAF = 20, 3, 10
LASSO = 0.001
THRESHOLD = 0.7

Comparison = tuple[int, str, float]  # number of the statistic, "<=" or ">", bound
BRANCH = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def statistics(measures: Column) -> dict[str, Column]:
    """Statistics of a text, as doubles; shares are per word or per line."""
    m, words, lines = measures, F.greatest(measures["n_words"], F.lit(1)), F.greatest(measures["n_lines"], F.lit(1))
    return {
        "words": m["n_words"].cast("double"),
        "word_length": m["word_chars"] / words,
        "words_per_line": m["n_words"] / lines,
        "symbols": m["n_symbols"] / words,
        "shouted": m["n_shouted"] / words,
        "repeated_lines": m["n_dup_lines"] / lines,
        "repeated_words": m["n_repeat_words"] / words,
    }


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``features``, the array of its text's statistics; a null text counts as empty."""
    text = F.coalesce("text", F.lit("")).alias("text")
    words = docs.select("doc_id", text).select("doc_id", "text", split_words(F.col("text")).alias("words"))
    measured = words.select("doc_id", measurements(F.col("text"), F.col("words")).alias("measures"))
    return measured.select("doc_id", F.array(*statistics(F.col("measures")).values()).alias("features"))


def tree_paths(forest: str) -> list[tuple[Comparison, ...]]:
    """The distinct conjunctions that lead to the nodes of a forest, from its printed form."""
    found: dict[tuple[Comparison, ...], None] = {}
    path: list[tuple[int, Comparison]] = []
    for line in forest.splitlines():
        if branch := BRANCH.match(line):
            indent, feature, sign, bound = branch.groups()
            while path and path[-1][0] >= len(indent):
                path.pop()
            path.append((len(indent), (int(feature), sign, float(bound))))
            found[tuple(sorted({c for _, c in path}))] = None
        elif "Tree" in line:
            path = []
    return list(found)


def holds(rule: tuple[Comparison, ...], features: Column) -> Column:
    """Whether every comparison of a rule is true."""
    parts = (features[i] <= bound if sign == "<=" else features[i] > bound for i, sign, bound in rule)
    return reduce(and_, parts)


@dataclass(frozen=True)
class RuleEnsemble:
    """Rules with their weights, and the score of a text on which none holds, in log odds."""

    intercept: float
    weights: dict[tuple[Comparison, ...], float]

    def score(self, features: Column) -> Column:
        """Probability of good quality."""
        odds = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            odds = odds + F.when(holds(rule, features), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-odds))


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Fit an ensemble to rows of ``features`` and ``label`` (0 or 1).

    With a single label present, or none, there is nothing to tell apart: the
    ensemble then has no rules and scores everything by that label (0.5 for none).
    """
    rows = labelled.where("label is not null")
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if good in (0, total):
        return RuleEnsemble(0.0 if not total else 10.0 if good else -10.0, {})
    share = min(1.0, MAX_TRAINING_ROWS / total)
    drawn = F.pmod(F.xxhash64("features", "doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    rows = checkpointed(rows.where(drawn).select("features", F.col("label").cast("double").alias("label")))
    forest = RandomForestClassifier(
        numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=MIN_PER_LEAF, featureSubsetStrategy="3", seed=7, featuresCol="x"
    ).fit(rows.select(array_to_vector("features").alias("x"), "label"))
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return RuleEnsemble(0.0, {})
    checked = F.array(*[holds(r, F.col("features")).cast("double") for r in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, standardization=False, featuresCol="x", maxIter=100)
    model = lasso.fit(rows.select(array_to_vector(checked).alias("x"), "label"))
    return RuleEnsemble(model.intercept, {r: float(w) for r, w in zip(rules, model.coefficients) if w})


def held_out(doc_id: Column) -> Column:
    """The quarter of all ids that is kept from fitting, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document, by rules fitted to the labels (``doc_id, quality``).

    Labels of held-out documents are not used.  Null and empty texts get the
    score of an empty text; repeated rows give repeated results and an empty
    table an empty one.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    described = checkpointed(document_statistics(docs).withColumn("held_out", held_out(F.col("doc_id"))))
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    ensemble = fit_rules(described.join(known, "doc_id"))
    scored = described.select("doc_id", "held_out", ensemble.score(F.col("features")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def score_documents_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a corpus folder, learnt from its labels."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    return score_documents(docs, labels)
