"""Removal of passages that repeat across documents, by winnowing over line hashes.

A repeated passage often starts and ends inside a line, so the breaks of the
text say little about it.  Instead, every word starts a line of 16 words.  Of any
32 neighbouring lines one is selected as a fingerprint: the one whose first words
have the smallest hash.  Copies of a passage select the same lines, so places are
joined on these and matches are extended to both sides, over all passages that have
selected the line:

- Mostly all words around a shared line are the same in several places.  One hash
  shows this, and all places but the first go.
- Where the words around differ, every passage there is hashed and compared.  One
  place stands for all that are alike, so this grows with the different texts around
  a line, not with their copies.

Everything is built from Spark expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.quality_rules import BLANKS, let
from storecast.session import stored

MIN_WORDS = 50
LINE_WORDS = 16
WINDOW_LINES = 32  # LINE_WORDS + WINDOW_LINES - 1 words always hold a fingerprint that depends on them alone
NO_ID = -(1 << 63)
POSITION = (1 << 31) - 1
BUCKETS = 1 << 20  # bounds what is broadcast, whatever the number of documents


def document_key() -> Column:
    """Identifies a document, orders documents by id, and keeps apart different texts under one id."""
    return F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text")).alias("doc")


def word_hashes(text: Column) -> Column:
    """A hash of every run of characters other than ASCII white space; splitting at one character is much faster than at a pattern."""
    for blank in BLANKS.replace(" ", ""):
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.transform(F.array_remove(F.split(text, " "), ""), lambda w: F.hash(w))


def together(hashes: Column, width: int, parts: int = 4) -> Column:
    """Each value hashed with the ones ``width``, ``2 * width``, ... behind it."""
    return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k * width) for k in range(1, parts)])))


def fingerprints(phrases: Column, min_words: int) -> Column:
    """The selected lines (``key``) of a text, given a hash of the four words from each one on.

    Passages that start from word ``start`` up to ``stop`` have selected the line; ``around`` is a hash of all their words.
    """

    def least(reach: int, parts: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda x, i: F.least(x, *[F.get(v, i + k * reach) for k in range(1, parts)]))

    def place(v: Column) -> Column:
        return v.bitwiseAND(F.lit(POSITION)).cast("int")

    def start(marks: Column, k: Column) -> Column:
        """A smaller line is the minimum once a window reaches it, a larger one when the last minimum is left behind."""
        own, last = F.get(marks, k), F.get(marks, k - 1)
        return F.when(k == 0, 0).when(own < last, place(own) - WINDOW_LINES + 1).otherwise(place(last) + 1)

    passages = F.size(phrases) - min_words + 1

    def ranges(marks: Column) -> Column:
        def placed(v: Column, k: Column) -> Column:
            stop = F.when(k + 1 < F.size(marks), start(marks, k + 1)).otherwise(passages)
            return F.struct(place(v).alias("at"), start(marks, k).alias("start"), stop.alias("stop"))

        return F.transform(marks, placed)

    def hashed(r: Column) -> Column:
        line = [F.get(phrases, r["at"] + k) for k in range(0, LINE_WORDS, 4)]
        end = r["stop"] + min_words - 5  # where the last four words start
        around = [F.get(phrases, F.least(r["start"] + k, end)) for k in range(0, WINDOW_LINES + min_words - 1, 4)]
        around = F.xxhash64(r["stop"] - r["start"], *around)
        return F.struct(F.xxhash64(*line).alias("key"), around.alias("around"), r["start"], r["stop"])

    # One number orders lines by the hash of their first words, then by position.
    ordered = F.transform(phrases, lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 32), 31).bitwiseOR(i.cast("long")))
    # Minima of windows of 4, 16 and 32 lines.
    minima = let(let(let(ordered, least(1, 4)), least(4, 4)), least(16, 2))
    selected = F.array_distinct(F.slice(minima, F.lit(1), passages))
    return F.transform(let(selected, ranges), hashed)


def passages(words: Column, ranges: Column, min_words: int) -> Column:
    """Every run of ``min_words`` words that starts in one of the ranges: the range's ``key``, the run's hash and first word."""
    offsets = [*range(0, min_words - LINE_WORDS, LINE_WORDS), min_words - LINE_WORDS]  # of lines that cover the run

    def hashed(lines: Column) -> Column:
        def run(r: Column, i: Column) -> Column:
            passage = F.xxhash64(*[F.get(lines, i + k) for k in offsets])
            return F.struct(r["key"].alias("key"), passage.alias("passage"), i.alias("at"))

        return F.flatten(F.transform(ranges, lambda r: F.transform(F.sequence(r["start"], r["stop"] - 1), lambda i: run(r, i))))

    return let(together(together(words, 1), 4), hashed)


def joined_runs(starts: Column, min_words: int) -> Column:
    """Runs (``start``, ``stop``) of the words in any of the passages that start in these ranges, which don't overlap."""

    def apart(left: Column, right: Column) -> Column:
        return F.coalesce(right["start"] - left["stop"] >= min_words, F.lit(True))

    def joined(s: Column) -> Column:
        first = F.filter(s, lambda r, k: apart(F.get(s, k - 1), r))
        last = F.filter(s, lambda r, k: apart(r, F.get(s, k + 1)))
        return F.zip_with(
            first, last, lambda a, b: F.struct(a["start"].alias("start"), (b["stop"] + min_words - 1).alias("stop"))
        )

    return let(F.sort_array(starts), joined)


def listed(docs: DataFrame, some: DataFrame, how: str = "left_semi") -> DataFrame:
    """The documents that may be among ``some``, or with ``left_anti`` the others, told apart without a shuffle.

    Beyond a million documents in ``some``, more and more others pass as listed; a join must follow.
    """
    bucket = F.pmod(F.xxhash64("doc"), F.lit(BUCKETS)).alias("bucket")
    return docs.select("*", bucket).join(F.broadcast(some.select(bucket).distinct()), "bucket", how).drop("bucket")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document (``doc``) with later copies of passages, the runs of words to delete (``cut``)."""
    if min_words < LINE_WORDS + WINDOW_LINES - 1:
        raise ValueError(f"passages have {LINE_WORDS + WINDOW_LINES - 1} words or more")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(document_key(), "text")

    def marked(words: Column) -> Column:
        marks = let(together(words, 1), lambda phrases: fingerprints(phrases, min_words))
        marks = F.when(F.size(words) >= min_words, marks)
        return F.struct(F.xxhash64(words).alias("content"), F.size(words).alias("n"), marks.alias("marks"))

    # Short texts are left out after writing: a filter before it would compute everything twice.
    marks = stored(texts.select("doc", let(word_hashes(F.col("text")), marked).alias("found")), "fingerprints")
    marks = marks.select("doc", "found.*").where("marks IS NOT NULL")

    # Of texts with the same words the first is compared with others; the rest are repeats as a whole.
    owners = marks.groupBy("content", "n").agg(F.min(F.struct("doc", "marks")).alias("first"))
    owners = stored(owners.select("content", "n", "first.*"), "fingerprints")
    copies = marks.select("doc", "content", "n").join(owners.select("content", "n", F.col("doc").alias("owner")), ["content", "n"])
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n").alias("stop"))).alias("cut")
    copies = copies.where("doc > owner").select("doc", whole).distinct()

    places = owners.select("doc", F.inline("marks"))
    shared = places.groupBy("key").count().where("count > 1").select("key")
    places = stored(places.join(shared, "key"), "fingerprints")
    first = F.min(F.struct("doc", "start", "stop")).alias("first")
    kinds = stored(places.groupBy("key", "around").agg(first, F.count("*").alias("n")), "fingerprints")
    alike = places.join(kinds.where("n > 1").select("key", "around", "first"), ["key", "around"])
    alike = alike.where("struct(doc, start) > struct(first.doc, first.start)").select("doc", "start", "stop")

    # Where the words around one line differ, passages are compared.
    differing = kinds.join(kinds.groupBy("key").count().where("count > 1").select("key"), "key").select("key", "first.*")
    differing = differing.groupBy("doc").agg(F.collect_list(F.struct("key", "start", "stop")).alias("ranges"))
    differing = stored(differing, "fingerprints")
    compared = listed(texts, differing).join(differing, "doc")
    found = let(word_hashes(F.col("text")), lambda words: passages(words, F.col("ranges"), min_words))
    found = stored(compared.select("doc", found.alias("found")), "passages").select("doc", F.inline("found"))
    place = F.struct("doc", "at")
    firsts = found.groupBy("key", "passage").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    later = found.join(firsts.where("first < last").select("key", "passage", "first"), ["key", "passage"])
    later = later.where(place > F.col("first")).select("doc", F.col("at").alias("start"), (F.col("at") + 1).alias("stop"))

    starts = F.collect_set(F.struct("start", "stop"))
    return alike.union(later).groupBy("doc").agg(joined_runs(starts, min_words).alias("cut")).union(copies)


def without_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """The documents without later copies of passages of ``min_words`` words or more.

    A passage is a run of words, wherever lines break.  The copy in the
    document with the smallest id stays, and within a document the first one.
    Deleted words take the white space behind them along.  Every row stays, a
    text that only repeats others becomes empty, a null text stays null, and
    rows that repeat id and text are treated alike.  Other columns are
    unchanged; ``removed`` names a column for the number of deleted words.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.coalesce("text", F.lit("")).alias("text"), "doc_id").select("row", document_key())
    cuts = stored(repeated_runs(docs, min_words), "repeats")
    joined = listed(keyed, cuts).join(cuts, "doc", "left").select("row", "cut")
    joined = joined.unionByName(listed(keyed, cuts, "left_anti").select("row"), allowMissingColumns=True)
    # Words with the white space behind them.
    words = F.split(F.ltrim(F.col("row.text"), F.lit(BLANKS)), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")

    def is_cut(i: Column) -> Column:
        return F.exists("cut", lambda run: (run["start"] <= i) & (i < run["stop"]))

    def rest(pieces: Column) -> Column:
        kept = F.filter(pieces, lambda _, i: ~is_cut(i))
        return let(
            kept, lambda k: F.struct(F.array_join(k, "").alias("text"), (F.size(pieces) - F.size(k)).alias("removed"))
        )

    changed = F.when(F.col("cut").isNotNull(), let(words, rest)).alias("changed")
    joined = joined.select("row", changed)
    text = F.when(F.col("changed").isNull(), F.col("row.text")).otherwise(F.col("changed.text")).alias("text")
    columns = [text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    if removed:
        columns.append(F.coalesce("changed.removed", F.lit(0)).alias(removed))
    return joined.select(*columns)


def line_dedup_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a corpus folder without repeated passages, and how many words each lost."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return without_repeated_passages(docs, removed="removed_words")
