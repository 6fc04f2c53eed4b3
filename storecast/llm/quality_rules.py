"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one failure bit per rule, so a policy is only a mask: applying another
policy version, or asking what a policy would keep without one of its rules,
reads the ledger and never the texts.

Everything is built from Spark expressions; no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
BLANK = r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
SHOUTED = r"\p{Lu}{2,}"
WINDOW_WORDS = 8


@dataclass(frozen=True)
class Rule:
    """A named test that is true where a document's measurements fail."""

    name: str
    fails: Callable[[Column], Column]


# The order fixes each rule's bit; add new rules at the end.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
    Rule("symbols_per_word", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("shouting", lambda m: 100 * m["n_shouted"] > 40 * m["n_words"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
)
BASE_RULES = ("too_few_words", "repeated_passages")

# A policy version names the rules it enforces.
POLICIES = {
    "base": BASE_RULES,
    "v1": ("too_few_words", "repeated_passages", "symbols_per_word", "repeated_lines"),
    "v2": tuple(r.name for r in RULES),
}
CURRENT_POLICY = "v2"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` evaluated once, even where ``then`` uses it inside lambdas."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(bare) > 0, F.split(bare, BLANK)).otherwise(F.array().cast("array<string>"))


def neighbours_joined(distance: int) -> Callable[[Column], Column]:
    """Hash each window together with the one that starts ``distance`` words later."""
    return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + distance)))


def repeated_window_words(words: Column, width: int = WINDOW_WORDS) -> Column:
    """Number of words that lie in a ``width``-word window (a power of two) found at least twice in the text.

    Windows are compared by 64-bit hashes.  Only a text with some repeated
    window pays for sorting its windows; the covered words are then counted in
    order of position, so the cost stays near-linear for very long texts.
    """

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            placed,
            lambda s: F.filter(
                s,
                lambda x, k: (F.get(s, k - 1)["h"].eqNullSafe(x["h"])) | (F.get(s, k + 1)["h"].eqNullSafe(x["h"])),
            ),
        )
        starts = F.sort_array(F.transform(repeated, lambda x: x["i"]))
        # Each window adds the words up to the next repeated window's start, at most its own width.
        start = F.struct(F.lit(0).alias("n"), F.lit(None).cast("int").alias("last"))
        return F.aggregate(
            starts,
            start,
            lambda acc, i: F.struct(
                (acc["n"] + F.least(F.lit(width), F.coalesce(i - acc["last"], F.lit(width)))).alias("n"),
                i.alias("last"),
            ),
            lambda acc: acc["n"],
        )

    # Hashes of 1, 2, 4, ... words: each step joins two neighbouring windows of half the width.
    windows, joined = F.transform(words, lambda w: F.xxhash64(w)), 1
    while joined < width:
        windows = let(windows, neighbours_joined(joined))
        joined *= 2
    windows = let(windows, lambda h: F.slice(h, F.lit(1), F.size(h) - width + 1))
    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) >= width, counted).otherwise(0).cast("long")


def measurements(text: Column, words: Column) -> Column:
    """The measurements that rules refer to, as one struct; a null text counts as empty."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(BLANKS))) > 0)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        F.regexp_count(text, F.lit(SHOUTED)).cast("long").alias("n_shouted"),
    )


def quality_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, ``measures`` (a struct) and ``failed`` (one bit per rule).

    A null or empty text has no words and fails the rules that ask for some.
    Repeated rows give repeated ledger rows; an empty table gives an empty
    ledger; columns other than ``doc_id`` and ``text`` are ignored.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds up to 63 rules")
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    words = split_words(F.col("text")).alias("words")
    measured = (
        docs.select("doc_id", text)
        .select("doc_id", "text", words)
        .select("doc_id", measurements(F.col("text"), F.col("words")).alias("measures"))
    )
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(rules):
        failed = failed.bitwiseOR(F.when(rule.fails(F.col("measures")), F.lit(1 << bit)).otherwise(0).cast("long"))
    return measured.withColumn("failed", failed)


def policy_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {r.name: 1 << i for i, r in enumerate(rules)}
    return sum(bits[n] for n in set(names))


def passes(mask: int) -> Column:
    """True for ledger rows that fail no rule of the mask."""
    return F.col("failed").bitwiseAND(F.lit(mask)) == 0


def policy_ablation(ledger: DataFrame, names: Sequence[str], rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those it alone rejects.

    Both counts come from one aggregation over the failure bits.
    """
    mask = policy_mask(names, rules)
    enforced = F.col("failed").bitwiseAND(F.lit(mask))
    counts = []
    for name in names:
        bit = policy_mask([name], rules)
        counts.append(
            F.struct(
                F.lit(name).alias("rule"),
                F.count_if(enforced.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
                F.count_if(enforced == bit).alias("n_failed_alone"),
            )
        )
    return ledger.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def keep_good_documents(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass a policy, with their columns unchanged.

    The verdict is computed beside each row, so nothing is joined or shuffled.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    held = docs.select(row.alias("doc_id"), F.col("text"))
    return quality_ledger(held).where(passes(policy_mask(POLICIES[policy]))).select("doc_id.*")


def document_quality(docs: DataFrame, policy: str = CURRENT_POLICY) -> DataFrame:
    """Measurements, the base verdict and the policy's verdict of every document."""
    m = F.col("measures")
    base = ~passes(policy_mask(BASE_RULES))
    return quality_ledger(docs).select(
        "doc_id",
        *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        base.alias("base_failed"),
        (~base & passes(policy_mask(POLICIES[policy]))).alias("kept"),
        F.col("failed").alias("failed_rules"),
    )


def document_quality_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measurements and verdicts of all documents of a corpus folder."""
    return document_quality(spark.read.parquet(f"{folder}/documents.parquet"))
