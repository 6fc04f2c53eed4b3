"""Winnowed anchors of texts: a few runs of words that any two copies of a long passage have in common.

Of all runs of ``ANCHOR_WORDS`` words inside a window, the one with the smallest
hash is the window's anchor.  The choice depends on the window's words alone, so
equal windows have equal anchors at the same place.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

ANCHOR_WORDS = 12
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Hashes whose order says nothing about the values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


@lru_cache(8)
def powers(base: int, bits: int) -> np.ndarray:
    """The first ``2 ** bits`` powers of a number, kept for later batches."""
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class StretchHashes:
    """Hashes of any stretch of words, from sums of the words' hashes times powers of a number."""

    def __init__(self, words: np.ndarray, multiplier: int):
        bits = max(20, len(words).bit_length())
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.add.accumulate(words * powers(multiplier, bits)[: len(words)], out=self.sums[1:])
        self.inverse = powers(pow(multiplier, -1, 1 << 64), bits)

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start])


@dataclass
class Anchors:
    """Anchors of a batch of texts; ``start`` up to ``stop`` are the windows of one text that have chosen it."""

    text: np.ndarray
    anchor: np.ndarray
    around: np.ndarray  # hash of all words of these windows, and of the anchor's place among them
    start: np.ndarray
    stop: np.ndarray


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach, out = 1, values
    while 2 * reach <= width:
        out, reach = np.minimum(out[: len(out) - reach], out[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def find_anchors(words: np.ndarray, sizes: np.ndarray, window: int) -> Anchors:
    """The anchors of texts of ``sizes`` words (given as hashes) that stand behind each other."""
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return Anchors(none, none, none, none, none)
    ends = np.cumsum(sizes)
    places = np.arange(len(words) - ANCHOR_WORDS + 1)
    keys = StretchHashes(words, MULTIPLIERS[0])(places, places + ANCHOR_WORDS)
    # One number orders runs by half their hash, then by place.
    half = np.uint64(32)
    chosen = smallest((keys >> half << half) | places.astype(np.uint64), window - ANCHOR_WORDS + 1)
    at = (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(sizes)), sizes)[: len(at)]
    inside = np.flatnonzero(np.arange(len(at)) + window <= ends[text])
    at, text = at[inside], text[inside]
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return Anchors(none, none, none, none, none)
    last = np.append(first[1:], len(at)) - 1
    start, stop, at, text = inside[first], inside[last] + 1, at[first], text[first]
    around = StretchHashes(words, MULTIPLIERS[1])(start, stop - 1 + window)
    place = ((at - start) * window + stop - start).astype(np.uint64)
    begin = (ends - sizes)[text]
    return Anchors(text, keys[at].view(np.int64), mixed(around + place).view(np.int64), start - begin, stop - begin)
