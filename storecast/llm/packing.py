"""Packing documents into training sequences, with certified bin counts.

Documents are packed by best-fit decreasing in independent groups.  Lower
bounds from dual-feasible functions tell for each group whether fewer sequences
could do.  Groups without that certificate keep their full sequences and
exchange the other pieces, which are packed again in new groups.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storecast.llm.byte_bpe import SPLIT_PATTERN, rank_table, read_ranks
from storecast.session import checkpointed, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Longer texts are encoded by the tokenizers library: a run of about a million blanks overflows tiktoken's stack.
LONG_TEXT = 100_000
PIECES_PER_GROUP = 50_000
MAX_ROUNDS = 6


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs: the best of several dual-feasible functions.

    Such a function maps lengths so that whatever fits into a sequence still
    does; the mapped total is then a bound.  One family drops pieces shorter
    than ``k`` and rounds those longer than ``capacity - k`` up to a whole
    sequence; the other rounds lengths down to multiples of ``capacity / k``.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    total = np.concatenate(([0], np.cumsum(counts * np.arange(capacity + 1))))
    number = np.concatenate(([0], np.cumsum(counts)))
    k = np.arange(capacity // 2 + 1)
    longer = number[-1] - number[capacity - k + 1]
    best = int(np.max(longer - (-(total[capacity - k + 1] - total[k]) // capacity)))
    size = np.arange(capacity + 1)
    for k in range(1, 33):
        scaled = size * (k + 1)
        mapped = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int((counts * mapped).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece: longest first, each into the fullest sequence with room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - room
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return sequence, offset


@lru_cache(2)
def encoder_of(rank_lines: bytes, tokenizer: str) -> Callable[[str], list[int]]:
    """Ids of a text; both libraries give the same ones, and tiktoken is much faster."""
    short = tiktoken.Encoding("text", pat_str=SPLIT_PATTERN, mergeable_ranks=rank_table(rank_lines), special_tokens={})
    long = Tokenizer.from_str(tokenizer)
    long.encode_special_tokens = True

    def encode(text: str) -> list[int]:
        if len(text) < LONG_TEXT:
            return short.encode_ordinary(text)
        return long.encode(text, add_special_tokens=False).ids

    return encode


def token_pieces(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every document's tokens and a closing token, cut from the end into pieces of at most ``capacity``.

    Only longer documents are cut, and only their first piece may be shorter.  The
    tokenizer's JSON file lies beside the rank file under the same name.
    """
    rank_lines = read_ranks(rank_file)
    tokenizer = Path(rank_file).with_suffix(".json").read_text()
    kind = "piece:int,start:bigint,length:bigint,ids_crc32:bigint" + ",ids:array<int>" * with_ids

    @F.pandas_udf(f"array<struct<{kind}>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder_of(rank_lines, tokenizer)
        for texts in batches:
            out = []
            for text in texts:
                ids = np.array([*encode(text or ""), END_OF_DOCUMENT], "<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                cuts = [(i, a, b - a, ids[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                out.append([(*c, zlib.crc32(part.tobytes()), *[part.tolist()] * with_ids) for *c, part in cuts])
            yield pd.Series(out, dtype=object)

    return docs.select("doc_id", F.inline(cut("text")))


def pack_group(capacity: int, last: bool):
    """Pack one group; without a certificate, pieces outside full sequences get no sequence yet."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        settled = np.ones(len(group), bool)
        if not last and sequence.max(initial=-1) + 1 > lower_bound(lengths, capacity):
            settled = np.bincount(sequence, lengths)[sequence] == capacity
        return group.assign(
            sequence=pd.Series(sequence, group.index, dtype="Int64").where(settled),
            offset=pd.Series(offset, group.index, dtype="Int64").where(settled),
        )

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of up to ``capacity``.

    Groups hold a bounded number of pieces, dealt out by hash.  The last round
    packs what is left in any case, so every piece is placed.
    """
    columns = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    left, done = checkpointed(pieces), []
    for number in range(MAX_ROUNDS):
        groups = -(-left.count() // PIECES_PER_GROUP)
        last = groups <= 1 or number == MAX_ROUNDS - 1
        dealt = left.withColumn("_group", F.pmod(F.xxhash64(F.lit(number), *columns), F.lit(max(1, groups))))
        packed = checkpointed(
            dealt.groupBy("_group").applyInPandas(
                pack_group(capacity, last), f"{schema}, _group long, sequence long, offset long"
            )
        )
        name = (F.lit(number) * (1 << 58) + F.col("_group") * (1 << 20) + F.col("sequence")).alias("sequence_id")
        done.append(packed.where("sequence is not null").select(*columns, name, "offset"))
        left = packed.where("sequence is null").select(*columns)
        if last:
            break
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into sequences: one row per piece with its place.

    A null text is an empty document, which still has its closing token.
    Repeated rows are packed once each, an empty table gives an empty result,
    and columns other than ``doc_id`` and ``text`` are ignored.
    """
    return pack_pieces(token_pieces(docs, rank_file, capacity), capacity)


def training_sequences(docs: DataFrame, rank_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """As :func:`pack_documents`, with the token ``ids`` of each piece.

    Ids are written once and joined to their places, so packing moves lengths only.
    """
    pieces = token_pieces(docs, rank_file, capacity, with_ids=True)
    pieces = stored(pieces.withColumn("_piece", F.monotonically_increasing_id()), "tokens")
    return pieces.join(pack_pieces(pieces.select("_piece", "length"), capacity).drop("length"), "_piece").drop("_piece")


def pack_documents_from_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents of a corpus folder in sequences of up to 2048 tokens."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), rank_file)
