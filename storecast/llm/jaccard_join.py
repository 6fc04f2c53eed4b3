"""Near-duplicate documents by an exact Jaccard join of word n-grams.

Two sets this alike differ in so few n-grams that, under any order of all
n-grams, each one's first few contain a common one.  That holds for several
orders at once, so a pair is only a candidate if it shares such prefix n-grams
under every one of them.  All orders put n-grams that many documents share
last, each breaks ties by its own hash.

Documents with equal sets are one class and take part once.  Classes are first
compared with the smallest class behind each shared prefix n-gram, at linear
cost; afterwards every candidate pair between different groups is compared, so
no link between groups is lost.  There the place of the shared n-gram counts
too: what two sets still have from there on must suffice for the similarity.
Edited copies of one text start with n-grams of their own, so those that are
not alike drop out inside the join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.components import connected_components
from storecast.llm.id_bitmap import ByteTable, bit_of, bitmap_of, is_marked, marked
from storecast.session import checkpointed

ORDERS = 3
MAX_WORDS_CACHED = 1 << 18
# Shared n-grams are ordered by a table with one byte a slot (16 MB).  About so many of them are entered, the most
# shared ones; others, and those that meet in a slot, are ordered less well, which costs time but never a link.
MAX_POPULAR = 1 << 22
SLOTS = 1 << 24
SLOTS_PER_ROW = 1 << 16
MAX_COUNTED = 1 << 19  # by a task at a time


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Shingler(dict):
    """Hashed sets of word n-grams; as a mapping, the hash of each word seen lately."""

    def __init__(self, width: int):
        super().__init__()
        self.width = width

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS_CACHED:
            self.clear()
        self[word] = out = xxhash.xxh3_64_intdigest(word)
        return out

    def shingles(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes; a text with fewer words than the width is one n-gram, one without words has none.

        As bytes, only A to Z change case and only ASCII white space splits.
        """
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        joined = np.full(len(words) - width + 1, width, np.uint64)
        for i in range(width):
            joined = joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(words) - width + 1 + i]
        return np.unique(mix(joined))


def summarise(width: int):
    """Per document the size and a digest of its set; per task the n-grams that several of its documents share."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler, shared = Shingler(width), Counter()
        for batch in batches:
            sets = [shingler.shingles(text) for text in batch["text"]]
            digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"].astype("Int64"), "n": [len(s) for s in sets], "digest": digests, "ngram": None}
            )
            distinct = {d: s for d, s in zip(digests, sets) if d}
            ngrams, counts = np.unique(np.concatenate([*distinct.values(), np.empty(0, np.uint64)]), return_counts=True)
            often = counts > 1
            shared.update(dict(zip(ngrams[often].view(np.int64).tolist(), counts[often].tolist())))
            if len(shared) > MAX_COUNTED:
                yield counted(shared)
                shared.clear()
        yield counted(shared)

    def counted(shared: Counter) -> pd.DataFrame:
        return pd.DataFrame({"doc_id": None, "n": list(shared.values()), "digest": None, "ngram": list(shared)}).astype(
            {"doc_id": "Int64", "n": "int64", "ngram": "Int64"}
        )

    return run


def slot_row(rows: pd.DataFrame) -> pd.DataFrame:
    """A part of the slot table: the highest level in each slot."""
    levels = np.zeros(SLOTS_PER_ROW, np.uint8)
    np.maximum.at(levels, rows["at"].to_numpy(), rows["level"].to_numpy(np.uint8))
    return pd.DataFrame({"part": rows["part"].iloc[:1], "levels": [levels.tobytes()]})


@dataclass(frozen=True)
class Orders:
    """Several total orders of all n-grams: rarely seen ones first, ties by a hash of each order's own."""

    shared: ByteTable  # by slot, twice the logarithm of the number of documents that share an n-gram

    @staticmethod
    def of(counts: DataFrame) -> Orders:
        """From partial counts (``ngram``, ``n``); only the finished table reaches the driver."""
        level = (2 * F.log2(F.sum("n"))).cast("int").alias("level")
        levels = checkpointed(counts.groupBy("ngram").agg(level))
        least, entered = 0, 0
        for row in levels.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 128 rows
            entered += row["count"]
            if entered > MAX_POPULAR:
                least = row["level"] + 1
                break
        slot = F.col("ngram").bitwiseAND(SLOTS - 1)
        part, at = F.floor(slot / SLOTS_PER_ROW).alias("part"), (slot % SLOTS_PER_ROW).alias("at")
        shared = np.zeros(SLOTS, np.uint8)
        parts = levels.where(F.col("level") >= least).select(part, at, "level").groupBy("part")
        for row in parts.applyInPandas(slot_row, "part long, levels binary").collect():
            start = row["part"] * SLOTS_PER_ROW
            shared[start : start + SLOTS_PER_ROW] = np.frombuffer(row["levels"], np.uint8)
        return Orders(ByteTable(shared))

    def prefix(self, ngrams: np.ndarray, percent: int, order: int) -> np.ndarray:
        """The first n-grams of a set, in order: one more than it can lack of those of another that is alike enough."""
        size = len(ngrams)
        if not size:
            return ngrams
        rank = mix(ngrams + np.uint64(order)) >> np.uint64(8)
        rank |= self.shared.values[ngrams % np.uint64(SLOTS)].astype(np.uint64) << np.uint64(56)
        last = size + (-percent * size // 100)
        first = rank <= np.partition(rank, last)[last]  # equal ranks at the end all belong
        return ngrams[first][np.lexsort((ngrams[first], rank[first]))]


def arrays(ids: pd.Series, name: str, values: list[np.ndarray]) -> pd.DataFrame:
    """Ids with an array each; the type is stated, as a batch may have no rows."""
    return pd.DataFrame({"id": ids, name: pd.Series(values, ids.index, dtype=object)})


def first_prefixes(width: int, percent: int, orders: Orders, wanted: ByteTable):
    """Per wanted document the size of its set and its prefix under the first order."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            batch = batch[marked(wanted, batch["bit"].to_numpy())]
            sets = [shingler.shingles(text) for text in batch["text"]]
            found = [orders.prefix(ngrams, percent, 0).view(np.int64) for ngrams in sets]
            yield arrays(batch["doc_id"], "first", found).assign(n=[len(ngrams) for ngrams in sets])

    return run


def other_prefixes(width: int, percent: int, orders: Orders, wanted: ByteTable):
    """Per wanted document the size of its set and 32-bit hashes of its prefixes under the other orders."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            batch, rows = batch[marked(wanted, batch["bit"].to_numpy())], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ngrams = shingler.shingles(text)
                found = [orders.prefix(ngrams, percent, k).astype(np.uint32).view(np.int32) for k in range(1, ORDERS)]
                rows.append((doc_id, len(ngrams), found))
            yield pd.DataFrame(rows, columns=["id", "n", "others"])

    return run


def shingle_sets(width: int, wanted: ByteTable):
    """The whole sets of wanted documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(width)
        for batch in batches:
            batch = batch[marked(wanted, batch["bit"].to_numpy())]
            sets = [shingler.shingles(text).view(np.int64) for text in batch["text"]]
            yield arrays(batch["doc_id"], "ngrams", sets)

    return run


def side(table: DataFrame, name: str) -> DataFrame:
    """A table's columns under the name of one side of a pair."""
    return table.select(*[F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in table.columns])


def linked(pairs: DataFrame, prefixed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are alike enough.

    Sizes and the prefixes under the other orders are compared first.  Whole
    sets are made and compared only for the pairs that pass.
    """
    candidates = pairs.join(side(prefixed, "a"), "a").join(side(prefixed, "b"), "b")
    candidates = candidates.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    for k in range(ORDERS - 1):
        candidates = candidates.where(F.arrays_overlap(F.get("others_a", F.lit(k)), F.get("others_b", F.lit(k))))
    candidates = checkpointed(candidates.select("a", "b"))
    if candidates.isEmpty():
        return candidates
    ids = candidates.select(F.explode(F.array("a", "b")).alias("id"))
    sets = checkpointed(texts.mapInPandas(shingle_sets(width, bitmap_of(ids, "id")), "id long, ngrams array<long>"))
    common = F.size(F.array_intersect("ngrams_a", "ngrams_b"))
    return checkpointed(
        candidates.join(side(sets, "a"), "a")
        .join(side(sets, "b"), "b")
        .where(100 * common >= percent * (F.size("ngrams_a") + F.size("ngrams_b") - common))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links, of every document.

    Two documents are linked when their sets of ``width``-word n-grams have a
    Jaccard similarity of ``percent`` or more; words are lower-cased (A to Z).
    Null and empty texts have empty sets and are linked with nothing.  Rows
    with a null id come back without a component.  Other columns are ignored;
    an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text")
    summary = checkpointed(texts.mapInPandas(summarise(width), "doc_id long, n long, digest binary, ngram long"))
    documents = summary.where("ngram is null").select("doc_id", F.col("n").alias("n_shingles"), "digest")
    classes = checkpointed(
        documents.where("doc_id is not null and digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id"))
    )
    orders = Orders.of(summary.where("ngram is not null").select("ngram", "n"))
    texts = texts.where("doc_id is not null").withColumn("bit", bit_of(F.col("doc_id").cast("long")))

    # Prefix n-grams that several classes share, with the smallest class of each.
    found = first_prefixes(width, percent, orders, bitmap_of(classes, "id"))
    first = checkpointed(texts.mapInPandas(found, "id long, first array<long>, n int"))
    common = first.select(F.explode("first").alias("ngram")).groupBy("ngram").count().where("count > 1")
    posted = first.select("id", "n", F.posexplode("first").alias("place", "ngram"))
    posted = posted.where(is_marked(bitmap_of(common, "ngram"), "ngram"))
    posted = checkpointed(posted.join(classes.select("id"), "id", "left_semi"))
    shared = posted.groupBy("ngram").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    posted = checkpointed(posted.join(checkpointed(shared.select("ngram", "hub")), "ngram"))
    wanted = bitmap_of(posted, "id")
    prefixed = checkpointed(
        texts.mapInPandas(other_prefixes(width, percent, orders, wanted), "id long, n int, others array<array<int>>")
    )

    stars = posted.where("id != hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    links = linked(stars, prefixed, texts, width, percent)
    groups = connected_components(links)

    # All remaining pairs: of each n-gram's documents, those outside the hub's group against all in other groups.
    grouped = posted.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    hubs = groups.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    grouped = grouped.join(hubs, "hub", "left").withColumn("hub_component", F.coalesce("hub_component", "hub"))
    left = (F.col("n") - F.col("place")).alias("left")  # n-grams from the shared one on
    grouped = checkpointed(grouped.select("ngram", "id", "n", left, "component", "hub_component"))
    outside = grouped.where("component != hub_component").select(
        "ngram", *[F.col(c).alias(f"{c}_x") for c in ("n", "left", "component")], F.col("id").alias("x")
    )
    mixed = outside.select("ngram").distinct()
    rest = (
        outside.join(grouped.join(mixed, "ngram", "left_semi"), "ngram")
        .where("component_x != component")
        .where((100 + percent) * F.least("left_x", "left") >= percent * (F.col("n_x") + F.col("n")))
        .select(F.least("x", "id").alias("a"), F.greatest("x", "id").alias("b"))
        .distinct()
        .join(stars, ["a", "b"], "left_anti")
    )
    links = links.union(linked(rest, prefixed, texts, width, percent))
    found = connected_components(links)
    members = classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    members = checkpointed(members)
    return documents.join(members, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies of others: of each group the one with the smallest id stays, unchanged."""
    groups = near_duplicates(docs, width, percent)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word n-grams, over a whole corpus folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), width=4, percent=85)
