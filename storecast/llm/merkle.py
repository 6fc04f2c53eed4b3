"""Document fingerprints as Merkle trees over sections, paragraphs and phrases.

Equal roots mean equal texts.  Where roots differ, comparing the branches
downwards finds the edited sections, paragraphs and phrases; the share of
phrases in common measures how alike two texts are.

A phrase is a run of a few words.  Where it ends depends only on the words
around, so an edit changes the phrases it touches and no others.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.llm.ranges import range_of, sampled_splitters

# A section ends at an empty paragraph, or behind a paragraph whose digest ends in these zero bits.
SECTION_MASK = 7
# A word with the blanks behind it.  Chinese and Japanese characters stand alone, and very long words are taken in pieces.
WORD = re.compile(rb"(?:[\xe3-\xe9][\x80-\xbf]{2}|[^\0-\x20\xe3-\xe9]{1,32})[\0-\x20]*|[\0-\x20]+")
ROWS_PER_RANGE = 2_000
MAX_RANGES = 1 << 16


def digest(data: bytes) -> bytes:
    return hashlib.blake2b(data, digest_size=16).digest()


def phrases(paragraph: bytes) -> list[int]:
    """Checksums of the paragraph's phrases, each of which ends at a word whose own checksum is no larger than its neighbours'."""
    words = WORD.findall(paragraph)
    sums = [zlib.crc32(word) for word in words]
    around = zip([-1, *sums], sums, [*sums[1:], -1])
    ends = [i for i, (before, own, behind) in enumerate(around, 1) if before >= own <= behind]
    return [zlib.crc32(b"".join(words[start:end])) for start, end in zip([0, *ends], [*ends, len(words)])]


class Tree:
    """``sections`` holds, per section, the paragraphs' digests and the checksums of their phrases."""

    def __init__(self, text: str):
        self.sections: list[list[tuple[bytes, list[int]]]] = [[]]
        for paragraph in text.split("\n") if text else ():
            data = paragraph.encode()
            node = digest(data)
            self.sections[-1].append((node, phrases(data)))
            if not data or not node[-1] & SECTION_MASK:
                self.sections.append([])
        nodes = [digest(b"".join(node for node, _ in section)) for section in self.sections if section]
        self.root = digest(b"".join(nodes)) if text else digest(b"no text")

    def fingerprint(self) -> str:
        """Root, then the tree: sections between ``/``, paragraphs between ``,``, eight digits a phrase."""
        listed = (",".join("".join(f"{s:08x}" for s in leaves) for _, leaves in section) for section in self.sections)
        return f"{self.root.hex()}:{'/'.join(listed)}"


def likeness(a: str, b: str) -> float:
    """Share of two fingerprints' phrases that both have, from 0 to 1; 1 for equal texts."""
    (root_a, _, tree_a), (root_b, _, tree_b) = a.partition(":"), b.partition(":")
    if root_a == root_b:
        return 1.0
    # Equal branches count whole; only differing sections are taken apart.
    sections_a, sections_b = Counter(tree_a.split("/")), Counter(tree_b.split("/"))
    shared = sum(n * len(s.replace(",", "")) // 8 for s, n in (sections_a & sections_b).items())
    left, right = (Counter(leaves((x - y).elements())) for x, y in ((sections_a, sections_b), (sections_b, sections_a)))
    common = shared + (left & right).total()
    return 2 * common / max(1, 2 * shared + left.total() + right.total())


def leaves(sections: Iterator[str]) -> Iterator[str]:
    for section in sections:
        digits = section.replace(",", "")
        yield from (digits[i : i + 8] for i in range(0, len(digits), 8))


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``new`` that ``old`` lacks, read from the fingerprints alone."""
    known = {p for section in old.partition(":")[2].split("/") for p in section.split(",")}
    paragraphs = [p for section in new.partition(":")[2].split("/") if section for p in section.split(",")]
    return [i for i, p in enumerate(paragraphs) if p not in known]


def with_next_documents(docs: DataFrame) -> DataFrame:
    """Documents in ranges sorted by descending id, each range followed by the next range's first document.

    ``copy`` marks those repeated documents.  After the last document comes
    the first.  Ranges come from sampled ids, so no task orders the whole table.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
    rows = ids.count()
    splitters = sampled_splitters(ids, "key", F.lit(1), rows, min(MAX_RANGES, -(-rows // ROWS_PER_RANGE)))
    firsts = ids.select("key", range_of(F.col("key"), splitters).alias("range")).groupBy("range").agg(F.max("key").alias("key"))
    found = sorted(firsts.collect(), key=lambda r: -r["range"])  # at most MAX_RANGES rows
    follows = [(r["key"], found[i - 1]["range"]) for i, r in enumerate(found)]
    follows = docs.sparkSession.createDataFrame(follows, "key long, before int")
    own = F.struct(F.col("range"), F.lit(False).alias("copy"))
    repeated = F.struct(F.col("before").alias("range"), F.lit(True).alias("copy"))
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"))
        .withColumn("range", range_of(F.col("key"), splitters))
        .join(F.broadcast(follows), "key", "left")
        .withColumn("place", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, repeated))))
        .select("place.range", "place.copy", "key", "doc_id", "text")
        .repartition("range")
        .sortWithinPartitions("range", "copy", F.desc("key"), "text")
    )


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_with_next(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint each document and its edited text as the sorted rows pass; holds one document at a time."""
    held = None
    for batch in batches:
        out = []
        for place, copy, doc_id, text in zip(batch["range"], batch["copy"], batch["doc_id"], batch["text"]):
            own = Tree(text).fingerprint()
            if held and held[0] == place:
                _, last_id, last, mark = held
                replaced = len(last) // 3
                edited = last[: len(last) - replaced] + text[:replaced]
                other = Tree(edited).fingerprint()
                sha = hashlib.sha256(edited.encode()).hexdigest()
                out.append((last_id, len(last), sha, mark, other, likeness(mark, other), likeness(mark, own)))
            held = None if copy else (place, doc_id, text, own)
        frame = pd.DataFrame(out, columns=[c.split()[0] for c in COMPARED.split(", ")])
        yield frame.astype({"doc_id": "Int64"})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version, and their likeness.

    The edited text has its last third replaced by the start of the next
    document's text, in order of descending id (after the last: the first).  A
    null text counts as empty; empty texts are alike.  A null id comes last.
    Other columns are ignored and an empty table gives an empty result.
    """
    return with_next_documents(docs).mapInPandas(compare_with_next, COMPARED)


def fingerprint_documents_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all documents of a corpus folder."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))
