"""Byte-level BPE by dynamic programming over prefixes.

In a BPE encoding, two tokens may stand side by side only if merging their
joined bytes gives back exactly these two.  So every prefix of a text has one
valid last token: the one that fits behind the last token of the prefix before
it.  Storing that token per byte position gives the encoding by walking back
from the end, makes appends exact without looking at earlier bytes again, and
confines the work after an edit to its neighbourhood.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The pattern that cuts a text into pieces; no token crosses a cut.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bounds of what a Python worker keeps in memory: pieces and token pairs seen, and characters split at once.
MAX_CACHED = 1 << 20
CHARS_AT_ONCE = 4_000_000


class TokenTable:
    """The ranks of a byte-level BPE vocabulary, and which tokens may follow each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self.fits = Neighbours(self)

    @cache
    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for single bytes and for tokens that no merge reaches."""
        data = self.bytes_of[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= token:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    @cache
    def edge(self, token: int, side: int) -> list[int]:
        """The tokens that stand at one edge of a token while it is merged, from its byte to itself."""
        edge = [token]
        while halves := self.halves(edge[-1]):
            edge.append(halves[side])
        return edge[::-1]


class Neighbours(dict):
    """Whether a token may follow another one, or start a text (after none); worked out on first use."""

    def __init__(self, table: TokenTable):
        super().__init__()
        self.table = table

    def __missing__(self, pair: tuple[int | None, int]) -> bool:
        left, right = pair
        reached = len(self.table.bytes_of[right]) == 1 or self.table.halves(right) is not None
        if len(self) >= MAX_CACHED:
            self.clear()
        self[pair] = fits = reached and (left is None or not self._merged_across(left, right))
        return fits

    def _merged_across(self, left: int, right: int) -> bool:
        """Whether encoding the joined bytes merges across the boundary.

        Follows the tokens on both sides of it as they grow in order of rank.
        A crossing merge comes first if it ranks before the next growth on the
        left, and no later than the next growth on the right.
        """
        table, never = self.table, len(self.table.ranks) + 1
        a, b, i, j = table.edge(left, 1), table.edge(right, 0), 0, 0
        while True:
            grow_left = a[i + 1] if i + 1 < len(a) else never
            grow_right = b[j + 1] if j + 1 < len(b) else never
            crossing = table.ranks.get(table.bytes_of[a[i]] + table.bytes_of[b[j]], never)
            if crossing < grow_left and crossing <= grow_right:
                return True
            if grow_left == grow_right == never:
                return False
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1


class PrefixTable:
    """Bytes with the valid last token of each prefix.

    ``last[i]`` ends the encoding of the first ``i + 1`` bytes.
    """

    def __init__(self, table: TokenTable, data: bytes = b""):
        self.table, self.data, self.last = table, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; earlier entries stay valid."""
        self.data += data
        self._extend(len(self.data))

    def turn_into(self, data: bytes) -> None:
        """Hold other bytes, keeping the entries of the prefix that they share with the present ones."""
        shared = len(os.path.commonprefix((self.data, data)))
        del self.last[shared:]
        self.data = data
        self._extend(len(data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace ``data[start:stop]`` and return how many entries were computed anew.

        Behind the edit, work ends once as many entries in a row as the longest
        token has bytes agree with the old ones: all later entries depend only
        on these.
        """
        old, shift = self.last, len(data) - (stop - start)
        self.data = self.data[:start] + data + self.data[stop:]
        self.last, agreed, edited = old[:start], 0, start + len(data)
        while len(self.last) < len(self.data):
            at = len(self.last)
            if agreed >= self.table.longest:
                self.last += old[at - shift :]
                return at - start
            self._extend(at + 1)
            agreed = agreed + 1 if at >= edited and self.last[at] == old[at - shift] else 0
        return len(self.data) - start

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.table.bytes_of[out[-1]])
        return out[::-1]

    def _extend(self, stop: int) -> None:
        """Fill the table up to a length: the last token is the one that fits behind the prefix before it."""
        data, last, fits, longest, token_of = self.data, self.last, self.table.fits, self.table.longest, self.table.ranks.get
        for end in range(len(last) + 1, stop + 1):
            for start in range(max(0, end - longest), end):
                token = token_of(data[start:end])
                if token is not None and fits[last[start - 1] if start else None, token]:
                    last.append(token)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")


class JoinedStrings:
    """Byte strings by number, joined for a whole array of numbers at once."""

    def __init__(self, strings: list[bytes]):
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.array([len(s) for s in strings], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, numbers: np.ndarray) -> bytes:
        sizes = self.sizes[numbers]
        shift = self.starts[numbers] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(shift, sizes) + np.arange(sizes.sum())].tobytes()


class TextEncoder:
    """Token ids of whole texts.

    The packed ids of pieces seen lately are kept, up to a fixed number.  New
    pieces are encoded in sorted order through one prefix table, so that each
    only costs the bytes behind the prefix it shares with the one before.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.table, self.split = TokenTable(ranks), regex.compile(pattern).findall
        self.packed = np.uint16 if max(ranks.values()) < 1 << 16 else np.uint32
        numbers = range(max(ranks.values()) + 1)
        self.token_bytes = JoinedStrings([self.table.bytes_of.get(i, b"") for i in numbers])
        self.decimals = JoinedStrings([b"%d," % i for i in numbers])
        self._known: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        if len(self._known) + len(pieces) > MAX_CACHED:
            self._known.clear()
        prefixes = PrefixTable(self.table)
        for data, piece in sorted((p.encode(), p) for p in pieces if p not in self._known):
            whole = self.table.ranks.get(data)  # a piece that is itself a token stays whole
            if whole is None:
                prefixes.turn_into(data)
            self._known[piece] = np.array(prefixes.tokens() if whole is None else [whole], self.packed).tobytes()

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; works on a few million characters at a time."""
        for group in grouped_by_size(texts, CHARS_AT_ONCE):
            pieces = [self.split(text) for text in group]
            self._learn(set().union(*pieces))
            for own in pieces:
                yield np.frombuffer(b"".join(map(self._known.__getitem__, own)), self.packed)

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def decode(self, ids: np.ndarray) -> bytes:
        return self.token_bytes.join(ids)


def grouped_by_size(texts: Iterable[str], size: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``size`` characters; a longer text stands alone or last."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def read_ranks(rank_file: str) -> bytes:
    """The content of a rank file: a line per token, its bytes in base64 and its rank."""
    with open(rank_file, "rb") as f:
        return f.read()


def rank_table(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


@lru_cache(2)
def encoder_of(rank_lines: bytes) -> TextEncoder:
    """An encoder, kept by each Python worker for its later tasks."""
    return TextEncoder(rank_table(rank_lines))


def encoded_digests(rank_lines: bytes):
    """A pandas UDF: number of tokens and digests of the ids and of the bytes decoded from them."""

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(rank_lines)
        for texts in batches:
            rows = []
            for ids in encoder.encode_all(text or "" for text in texts):
                listed, decoded = encoder.decimals.join(ids)[:-1], encoder.decode(ids)
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests


def token_ids(rank_lines: bytes):
    """A pandas UDF: the token ids of each text; a null text is encoded as an empty one."""

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(rank_lines)
        for texts in batches:
            found = encoder.encode_all(text or "" for text in texts)
            yield pd.Series([ids.astype(np.int32) for ids in found], dtype=object)

    return ids


def decoded_text(rank_lines: bytes):
    """A pandas UDF: the bytes that token ids stand for; null for null."""

    @F.pandas_udf("binary")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = encoder_of(rank_lines)
        for rows in batches:
            yield pd.Series([None if ids is None else encoder.decode(np.asarray(ids, np.int64)) for ids in rows], dtype=object)

    return decoded


def encode_round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every whole text, decode the ids again and return digests of both.

    A null text counts as an empty one (no tokens).  Repeated rows give
    repeated results, an empty table an empty one; columns other than
    ``doc_id`` and ``text`` are ignored.  There is no shuffle, and a lost task
    is simply run again.
    """
    digests = encoded_digests(read_ranks(rank_file))
    return docs.select("doc_id", digests("text").alias("encoded")).select("doc_id", "encoded.*")


def encode_round_trip_from_corpus(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of all documents, by the multilingual vocabulary."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), rank_file)
