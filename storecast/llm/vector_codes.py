"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks are fitted by k-means on whole numbers, so results do not depend on
how rows are spread over tasks.  Most vectors keep their entry from one round to
the next, and that is proven without measuring distances again.  A part keeps the
distances to its nearest and second nearest entry and a stamp, the round they were
measured in.  With all earlier codebooks at hand, the triangle inequality bounds
both distances by how far entries have moved *in sum* since that round, which is
less than all their single moves added up.  Only parts whose bounds overlap are
compared with all entries again.

Vectors and bounds are one Parquet table in the shared folder.  A round reads it
and brings only sums of each entry's parts to the driver, a number that depends on
the codebooks' size alone.  The table is written anew when many bounds have worn out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storecast.session import stored

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Distances then fit into 64 bits for vectors of up to 8,192 components.
MAX_COMPONENT = 1 << 24
# Bounds are rewritten after a round in which they left more than this share of the parts open.
WORN_OUT = 0.25

BOUNDS = "entry array<short>, stamp array<short>, near array<float>, far array<float>"
STATE = f"vec_id long, label int, components array<int>, {BOUNDS}"
CODED = "vec_id long, label int, entry array<short>, error long"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and whole-number ``components`` of all vectors without null, infinite or NaN components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("int"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("components"),
    )


def moved(history: np.ndarray, rounds: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each part's entry, and the farthest-moved other one, now are from where they were in its round."""
    moves = np.sqrt(((history - history[-1]) ** 2).sum(axis=-1, dtype=np.float64))  # round, part, entry
    part = np.arange(moves.shape[1])
    own = moves[rounds, part, entries]
    ordered = np.sort(np.concatenate([moves, np.zeros_like(moves[..., :1])], axis=-1), axis=-1)
    most, next_most = ordered[..., -1][rounds, part], ordered[..., -2][rounds, part]
    return own, np.where(own == most, next_most, most)


def assign(
    vectors: np.ndarray, history: np.ndarray, known: tuple[np.ndarray, ...] | None
) -> tuple[tuple[np.ndarray, ...], int]:
    """Each part's entry, stamp and two distances under the latest codebooks, and how many parts were measured.

    ``vectors`` has the axes vector, part and component, ``history`` round, part,
    entry and component.  ``known`` holds the result of an earlier round.
    """
    n, parts = vectors.shape[:2]
    if known is None:
        known = (np.zeros((n, parts), np.int16), np.zeros((n, parts), np.int16), *np.zeros((2, n, parts), np.float32))
        measured = np.ones((n, parts), bool)
    else:
        entry, stamp, near, far = known
        own, other = moved(history, stamp, entry)
        # The last term covers rounding in the stored distances.
        measured = ~(near + own + 1e-6 * (near + own + other) < far * (1 - 1e-6) - other)
    entry, stamp, near, far = (x.copy() for x in known)
    for p in range(parts):
        at = np.flatnonzero(measured[:, p])
        distances = ((vectors[at, p, None] - history[-1, p]) ** 2).sum(axis=-1)
        nearest = distances.argmin(axis=1)
        entry[at, p], stamp[at, p] = nearest, len(history) - 1
        near[at, p] = np.sqrt(distances[np.arange(len(at)), nearest])
        distances[np.arange(len(at)), nearest] = np.iinfo(np.int64).max
        far[at, p] = np.sqrt(distances.min(axis=1))
    return (entry, stamp, near, far), int(measured.sum())


def stacked(components: pd.Series, shape: tuple[int, ...]) -> np.ndarray:
    """All vectors of a batch, cut into parts."""
    if (components.map(len) != shape[0] * shape[1]).any():
        raise ValueError(f"all vectors must have {shape[0] * shape[1]} components")
    out = np.stack(components.to_list()).astype(np.int64).reshape(-1, *shape)
    if (np.abs(out) > MAX_COMPONENT).any():
        raise ValueError(f"components must lie within {MAX_COMPONENT // SCALE} of zero")
    return out


def known_bounds(batch: pd.DataFrame) -> tuple[np.ndarray, ...]:
    kinds = {"entry": np.int16, "stamp": np.int16, "near": np.float32, "far": np.float32}
    return tuple(np.stack(batch[c].to_list()).astype(kind) for c, kind in kinds.items())


def with_bounds(history: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows of the state table under the latest codebooks; new rows have no bounds yet."""
    shape = (history.shape[1], history.shape[3])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                known = known_bounds(batch) if "entry" in batch else None
                found, _ = assign(stacked(batch["components"], shape), history, known)
                yield batch.assign(**{c: list(x) for c, x in zip(("entry", "stamp", "near", "far"), found)})

    return run


def summed(history: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per task the sum and number of each entry's parts, and how many were measured; ``slot`` counts through them."""
    parts, entries, width = history.shape[1:]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals, measured = np.zeros((parts, entries, width + 1), np.int64), 0
        for batch in batches:
            if len(batch):
                vectors = stacked(batch["components"], (parts, width))
                (entry, *_), n = assign(vectors, history, known_bounds(batch))
                measured += n
                for p in range(parts):
                    np.add.at(totals[p, :, :width], entry[:, p], vectors[:, p])
                    totals[p, :, width] += np.bincount(entry[:, p], minlength=entries)
        values = np.append(totals.ravel(), measured)
        yield pd.DataFrame({"slot": np.arange(len(values)), "total": values})

    return run


def coded(history: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The final entries, and the squared distance to them."""
    shape = (history.shape[1], history.shape[3])
    part = np.arange(shape[0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = stacked(batch["components"], shape)
                (entry, *_), _ = assign(vectors, history, known_bounds(batch))
                error = ((vectors - history[-1][part, entry]) ** 2).sum(axis=(1, 2))
                yield batch[["vec_id", "label"]].assign(entry=list(entry), error=error)

    return run


def encode_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``label``, ``entry`` (of each part) and ``error`` of all usable vectors, and the codebooks.

    The vectors with the smallest ids are the first codebooks; where ids repeat
    or are null (these come last), components decide.  Equally near entries count
    in order.  Vectors that are null, empty, or hold a null or non-finite component
    are left out; all others must have the same number of components, a multiple
    of ``parts``.  Repeated rows are vectors of their own.
    """
    spark, usable = vectors.sparkSession, usable_vectors(vectors)
    first = usable.orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).collect()
    if not first:
        return spark.createDataFrame([], CODED), np.zeros((parts, 0, 0), np.int64)
    if len(first[0]["components"]) % parts:
        raise ValueError(f"vectors of {len(first[0]['components'])} components can't be cut into {parts} equal parts")
    start = stacked(pd.Series([r["components"] for r in first]), (parts, len(first[0]["components"]) // parts))
    history = start.transpose(1, 0, 2)[None]

    def written(rows: DataFrame) -> DataFrame:
        return stored(rows.mapInPandas(with_bounds(history), STATE), "vectors")

    state = written(usable)
    for _ in range(rounds):
        sums = state.mapInPandas(summed(history), "slot long, total long").groupBy("slot").agg(F.sum("total"))
        totals = np.array([total for _, total in sorted(sums.collect())])
        measured, totals = totals[-1], totals[:-1].reshape(*history.shape[1:3], -1)
        counts, latest = totals[..., -1:], history[-1]
        latest = np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), latest)
        if len(history) > 1 and measured > WORN_OUT * counts.sum():
            state = written(state)
        history = np.concatenate([history, latest[None]])
    return state.mapInPandas(coded(history), CODED), history[-1]


def encode_embeddings_from_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every usable embedding of a corpus folder, with the summed error of its label."""
    rows, codebooks = encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    of_label = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entry", lambda e: F.lpad(F.lower(F.hex(e)), 2, "0")), "")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return rows.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
