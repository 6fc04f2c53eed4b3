"""Runs of words that repeat with a period, and texts with each run cut to one period.

A run is a longest stretch of words in which every word equals the one ``period``
words earlier, with the smallest such period, at least ``MIN_REPEATS`` periods
and ``MIN_WORDS`` words long.

Whether two places of a text go on alike, and how far (their longest common
extension), is answered from a sorted sample of suffixes: those at places whose
remainder by 13 is in a difference cover.  For any two places a step of fewer
than 13 words reaches two sampled ones, so an answer compares these few words and
then takes a range minimum over the common prefixes of neighbours in the sample.
Runs of period p are looked for at every p-th word only.  The texts of a batch
are searched together, with a different separator behind each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storecast.llm.word_arrays import word_numbers, worded

MIN_WORDS = 24
MIN_REPEATS = 3
# For any two remainders by PERIOD there is a step that leads both into COVER.
PERIOD, COVER = 13, (0, 1, 3, 9)
STEP = np.array(
    [
        [min(s for s in range(PERIOD) if {(a + s) % PERIOD, (b + s) % PERIOD} <= {*COVER}) for b in range(PERIOD)]
        for a in range(PERIOD)
    ]
)
GRID_POINTS = 1 << 20  # looked at together


def dense_ranks(keys: list[np.ndarray]) -> np.ndarray:
    """Rank from 0 by the first key, then the next; equal rows share a rank."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


class CommonExtension:
    """Longest common extensions within ``words``, whose last element must occur only once."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.words = np.concatenate([words, np.full(2 * PERIOD, -1)])
        # Samples are numbered by remainder, then by place, so that the next sample of a remainder is PERIOD words on.
        per = -(-self.size // PERIOD)
        self.first = np.full(PERIOD, -1)
        self.first[list(COVER)] = np.arange(len(COVER)) * per
        places = (np.arange(per) * PERIOD + np.array(COVER)[:, None]).ravel()
        levels = [dense_ranks(self._blocks(places))]
        width, distinct = 1, np.count_nonzero(places < self.size)
        distinct += places.max() >= self.size  # samples behind the end are equal
        while levels[-1].max() < distinct - 1 and width < per:
            levels.append(dense_ranks([levels[-1], self._ahead(levels[-1], width, per)]))
            width *= 2
        order = np.lexsort([places, levels[-1]])
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.minima = [self._neighbours(levels, order, places, per)]
        while 2 * (reach := 1 << (len(self.minima) - 1)) <= len(order):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-reach], last[reach:]))

    def _blocks(self, places: np.ndarray) -> list[np.ndarray]:
        """The PERIOD words from each place on, as few numbers."""
        values = np.append(self.words, np.full(PERIOD, -1)) + 1
        bits = int(values.max()).bit_length()
        per_key, keys = max(1, 63 // bits), []
        for start in range(0, PERIOD, per_key):
            key = np.zeros(len(places), np.int64)
            for k in range(start, min(PERIOD, start + per_key)):
                key = (key << bits) | values[np.minimum(places + k, len(values) - 1)]
            keys.append(key)
        return keys

    @staticmethod
    def _ahead(ranks: np.ndarray, width: int, per: int) -> np.ndarray:
        """The rank ``width`` samples further on, -1 behind the last sample of the remainder."""
        out = np.full((len(COVER), per), -1)
        out[:, : per - width] = ranks.reshape(len(COVER), per)[:, width:]
        return out.ravel()

    def _neighbours(self, levels: list[np.ndarray], order: np.ndarray, places: np.ndarray, per: int) -> np.ndarray:
        """Common words of each sampled suffix and the one sorted before it."""
        a, b = order[1:].copy(), order[:-1].copy()
        ends = [(x // per + 1) * per for x in (a, b)]
        common = np.zeros(len(a), np.int64)
        for level in reversed(range(len(levels))):
            inside = (a < ends[0]) & (b < ends[1])
            at = np.flatnonzero(inside)
            at = at[levels[level][a[at]] == levels[level][b[at]]]
            for x in (a, b):
                x[at] += 1 << level
            common[at] += PERIOD << level
        i, j = places[order[1:]] + common, places[order[:-1]] + common
        return np.concatenate([[0], common + self._compared(i, j, np.full(len(i), PERIOD))])

    def _compared(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from ``i`` and ``j`` on, up to ``most``."""
        found, at = np.zeros(len(i), np.int64), np.arange(len(i))
        last = len(self.words) - 1
        for k in range(PERIOD):
            at = at[most[at] > k]
            at = at[self.words[np.minimum(i[at] + k, last)] == self.words[np.minimum(j[at] + k, last)]]
            if not len(at):
                break
            found[at] = k + 1
        return found

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from ``i`` and ``j`` (elementwise different places) on are equal."""
        step = STEP[i % PERIOD, j % PERIOD]
        out = self._compared(i, j, step)
        at = np.flatnonzero((out == step) & (np.maximum(i, j) + step < self.size))
        a, b = (self.rank[self.first[x % PERIOD] + x // PERIOD] for x in (i[at] + step[at], j[at] + step[at]))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        for k in np.unique(level):
            of = level == k
            row = self.minima[k]
            out[at[of]] += np.minimum(row[low[of]], row[high[of] - (1 << k)])
        return out


def grid(periods: np.ndarray, steps: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Period, step and place of all grid points; a period's points are ``step`` words apart and end before ``end``."""
    counts = -(-ends // steps)
    before = np.concatenate([[0], np.cumsum(counts)])
    for start in range(0, int(before[-1]), GRID_POINTS):
        at = np.arange(start, min(start + GRID_POINTS, int(before[-1])))
        row = np.searchsorted(before, at, side="right") - 1
        yield periods[row], steps[row], (at - before[row]) * steps[row]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs in texts of ``sizes`` words that stand behind each other."""
    none = np.zeros((0, 4), np.int64)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= MIN_WORDS]
    if not len(order):
        return none
    # Longer texts come first: those long enough for a period are then the front of the array.
    begins = np.cumsum(sizes) - sizes
    separator = int(words.max()) + 1
    pieces = [np.append(words[begins[t] : begins[t] + sizes[t]], separator + k) for k, t in enumerate(order)]
    text, ends = np.concatenate(pieces), np.cumsum(sizes[order] + 1)
    common = CommonExtension(text)

    periods = np.arange(1, sizes[order[0]] // MIN_REPEATS + 1)
    long_enough = np.searchsorted(-sizes[order], -MIN_REPEATS * periods, side="right")
    # Within a run this many words in a row equal the word a period later; half as many lie between grid points.
    equal = np.maximum(MIN_WORDS - periods, (MIN_REPEATS - 1) * periods)
    found = [none[:, :3]]
    for p, step, g in grid(periods, equal // 2, ends[long_enough - 1] - periods):
        at = np.flatnonzero(text[g] == text[g + p])
        p, step, g = p[at], step[at], g[at]
        ahead = common(g, g + p)
        at = np.flatnonzero(ahead > step)
        p, step, g, ahead = p[at], step[at], g[at], ahead[at]
        # The first grid point of a run finds it; its start lies behind the grid point before.
        back = np.maximum(g - step, 0)
        at = np.flatnonzero((g == 0) | (common(back, back + p) < g - back))
        p, g, ahead, low, high = p[at], g[at], ahead[at], back[at], g[at].copy()
        while len(low) and (low < high).any():
            middle = (low + high) // 2
            reaches = common(middle, middle + p) >= g - middle
            high, low = np.where(reaches, middle, high), np.where(reaches, low, np.minimum(middle + 1, high))
        length = g + ahead - high + p
        kept = length >= np.maximum(MIN_WORDS, MIN_REPEATS * p)
        found.append(np.stack([high, length, p], axis=1)[kept])
    runs = np.concatenate(found)
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    # Multiples of a period cover the same words; the smallest comes first.
    new = np.ones(len(runs), bool)
    new[1:] = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    runs = runs[new]
    place = np.searchsorted(ends, runs[:, 0], side="right")
    starts = runs[:, 0] - (ends - sizes[order] - 1)[place]
    out = np.stack([order[place], starts, runs[:, 1], runs[:, 2]], axis=1)
    return out[np.lexsort([out[:, 3], out[:, 1], out[:, 0]])]


NUMBERS = T.ArrayType(T.LongType())
FOUND = T.StructType([T.StructField(c, NUMBERS) for c in ("start", "length", "period")])
FOUND = FOUND.add("n_words", T.LongType()).add("text", T.StringType())


@F.pandas_udf(FOUND)
def searched(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for batch in worded(texts):
        sizes = np.array([len(words) for words in batch])
        runs = find_runs(word_numbers(batch), sizes)
        edges = np.searchsorted(runs[:, 0], np.arange(len(batch) + 1))
        for words, first, last in zip(batch, edges, edges[1:]):
            _, start, length, period = runs[first:last].T
            if first < last:
                cut = np.zeros(len(words) + 1, np.int64)
                np.add.at(cut, start + period, 1)
                np.add.at(cut, start + length, -1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(cut[:-1]) == 0)]
            else:
                kept = words
            rows.append((start, length, period, len(words), b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=FOUND.names)


def with_periodic_runs(docs: DataFrame, column: str = "periodic") -> DataFrame:
    """The documents and a column (``runs``, ``n_words``, ``text``) on their periodic runs.

    ``runs`` holds start (word number), length and period in words, by start,
    then period.  ``text`` is the text with every run cut to its first period,
    words joined by a blank.  Null and empty texts have no runs and an empty
    ``text``.  Every row is searched on its own, repeated rows alike; other
    columns stay as they are, and one named like the new column is replaced.
    """
    found = searched(F.col("text"))
    runs = F.arrays_zip(*[found[c].alias(c) for c in ("start", "length", "period")])
    columns = [runs.alias("runs"), found["n_words"].alias("n_words"), found["text"].alias("text")]
    return docs.withColumn(column, F.struct(*columns))


def strongest(runs: Column) -> Column:
    """The run with the most repeats of its period; of equal ones the first."""

    def stronger(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.reduce(runs, F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>"), stronger)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of periodic runs, the strongest one, and digests of all runs and of the collapsed text."""
    found = with_periodic_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.col("periodic.runs").alias("runs"), F.col("periodic.text").alias("text")
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = strongest(F.col("runs"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best["start"].alias("start"),
        best["length"].alias("length"),
        best["period"].alias("period"),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
