"""Removal of every passage of ``window`` words that also occurs elsewhere, all of its copies included.

Passages are found from seeds.  Copies share winnowed anchors, so documents are
joined on these.  From a shared anchor a match is extended to both sides, over all
windows that have chosen the anchor:

- Mostly the words around an anchor are the same in several places.  One hash shows
  this, and all windows there repeat.
- Where a passage starts or ends, or copies differ, the words around are found only
  once.  There every window is hashed and counted.  Of equal surroundings one place
  stands for all, so the number of windows grows with the different texts around
  an anchor, never with its copies and never with pairs of them.

Neighbouring windows that repeat are then one maximal repeat.  Hashes that decide
together have 128 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.llm.anchors import MULTIPLIERS, StretchHashes, find_anchors
from storecast.llm.id_bitmap import bitmap_of, bits_for, is_marked
from storecast.llm.word_arrays import word_hashes, worded
from storecast.session import stored

WINDOW_WORDS = 35
NO_ID = -(1 << 63)
PLACE = ["id", "content"]
RANGE = ["anchor", "start", "stop", "single"]


def keyed(docs: DataFrame, column: str = "text") -> DataFrame:
    """A column under the id and a hash of the text, which keeps apart different texts under one id."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    return docs.select(doc_id.alias("id"), F.hash("text").alias("content"), column)


def anchored(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A row for every anchor of every text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            done = 0
            for batch in worded(rows["text"]):
                found = find_anchors(word_hashes(batch), np.array([len(words) for words in batch]), window)
                of = rows[PLACE].iloc[done + found.text].reset_index(drop=True)
                yield of.assign(anchor=found.anchor, around=found.around, start=found.start, stop=found.stop)
                done += len(batch)

    return run


def windows_around(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A row for every window that starts in one of a text's ranges."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            done = 0
            for batch in worded(rows["text"]):
                hashes = StretchHashes(word_hashes(batch), MULTIPLIERS[1])
                begins = np.cumsum([0, *map(len, batch)])
                part = rows.iloc[done : done + len(batch)]
                text = np.repeat(np.arange(len(part)), part["start"].map(len))
                anchor, start, stop, single = (np.concatenate(part[c].to_list()) for c in RANGE)
                counts = stop - start
                row = np.repeat(np.arange(len(text)), counts)
                at = start[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                first = begins[text[row]] + at
                of = part[PLACE].iloc[text[row]].reset_index(drop=True)
                words = hashes(first, first + window).view(np.int64)
                yield of.assign(anchor=anchor[row], words=words, at=at, single=single[row])
                done += len(batch)

    return run


def only(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that may be among ``ids``, and those that are not; most rows are told apart without a shuffle."""
    ids = ids.select("id").distinct()
    marked = is_marked(bitmap_of(ids, "id", bits_for(ids.count())), "id")
    return docs.where(marked), docs.where(~marked)


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``ranges`` of words at which repeated windows start, of each text (``id``, ``content``) that has any."""
    texts = keyed(docs)
    row = "id long, content int, anchor long, around long, start int, stop int"
    anchors = stored(texts.mapInPandas(anchored(window), row), "anchors")
    shared = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "seeds")
    seeds = stored(anchors.join(shared, "anchor"), "seeds")

    place = F.struct("id", "content", "start", "stop")
    surroundings = seeds.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    surroundings = stored(surroundings, "seeds")
    whole = seeds.join(surroundings.where("n > 1").select("anchor", "around"), ["anchor", "around"])
    whole = whole.select(*PLACE, "start", "stop")

    # Where one anchor has different surroundings, windows are compared.
    differing = surroundings.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least"))
    differing = surroundings.join(differing.where("kinds > 1 AND least = 1").select("anchor"), "anchor")
    ranges = F.collect_list(F.struct("anchor", "place.start", "place.stop", (F.col("n") == 1).alias("single")))
    differing = stored(differing.groupBy("place.id", "place.content").agg(ranges.alias("ranges")), "seeds")
    compared, _ = only(texts, differing)
    windows = compared.join(differing, PLACE).select(*PLACE, "text", *[F.col(f"ranges.{c}").alias(c) for c in RANGE])
    row = "id long, content int, anchor long, words long, at int, single boolean"
    windows = stored(windows.mapInPandas(windows_around(window), row), "windows")
    # Joined on another key than the groups have, so that Spark deals both sides out anew and can split a frequent one.
    seen = F.struct("anchor", "words").alias("seen")
    repeated = windows.groupBy("anchor", "words").count().where("count > 1").select(seen)
    partly = windows.where("single").withColumn("seen", seen).join(repeated, "seen")
    partly = partly.select(*PLACE, F.col("at").alias("start"), F.expr("at + 1").alias("stop"))
    return whole.union(partly).groupBy(*PLACE).agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def covered(start: np.ndarray, stop: np.ndarray, n_words: int, window: int) -> np.ndarray:
    """True for the words of all windows that start in the ranges, which together are the maximal repeats."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, stop + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, column: str = "deduplicated") -> DataFrame:
    """The documents and a column (``n_words``, ``n_removed``, ``text``) on their texts without repeated passages.

    A word goes if it lies in a window of ``window`` words that also starts
    anywhere else, in the same text or another; the first copy goes too.  The
    rest is joined by blanks.  Null and empty texts have no words and an empty
    ``text``.  Repeated rows are copies of each other and lose all windows.  Other
    columns stay as they are, and one named like the new column is replaced.
    """
    kind = T.StructType().add("n_words", T.LongType()).add("n_removed", T.LongType()).add("text", T.StringType())

    @F.pandas_udf(kind)
    def cut(texts: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows, places = [], zip(starts, stops)
        for batch in worded(texts):
            for words, (start, stop) in zip(batch, places):
                kept = words
                if start is not None:
                    kept = [words[i] for i in np.flatnonzero(~covered(start, stop, len(words), window))]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=kind.names)

    found = stored(repeated_windows(docs, window), "repeats")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != column]).alias("row")
    rows = keyed(docs.select("doc_id", "text", row), "row")
    some, others = only(rows, found)
    some = some.join(found, PLACE, "left").select("row", "ranges")
    rows = some.unionByName(others.select("row"), allowMissingColumns=True)
    return rows.select("row.*", cut("row.text", "ranges.start", "ranges.stop").alias(column))


def repeats_removed_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document of a corpus folder has and loses, and a digest of the rest."""
    docs = without_repeats(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    digest = F.sha2("deduplicated.text", 256).alias("kept_sha256")
    return docs.select("doc_id", "deduplicated.n_words", "deduplicated.n_removed", digest)
