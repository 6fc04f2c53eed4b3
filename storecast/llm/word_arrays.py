"""Texts as arrays of word numbers or word hashes, a bounded number of characters at a time.

Words are kept as UTF-8 bytes: splitting these at ASCII white space is several times
faster than any way to split text there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd

BATCH_CHARS = 2_000_000


def worded(texts: Iterable[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of each text, in order, in lists of texts of about ``BATCH_CHARS`` characters; a null text has none."""
    batch, chars = [], 0
    for text in texts:
        batch.append((text or "").encode().split())
        chars += len(text or "")
        if chars >= BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def flat(batch: Sequence[list[bytes]]) -> np.ndarray:
    """All words of a batch behind each other."""
    out = np.empty(sum(map(len, batch)), object)
    out[:] = list(chain.from_iterable(batch))
    return out


def word_numbers(batch: Sequence[list[bytes]]) -> np.ndarray:
    """A number from 0 for every word; equal words have equal numbers within the batch."""
    return pd.factorize(flat(batch))[0].astype(np.int64)


def word_hashes(batch: Sequence[list[bytes]]) -> np.ndarray:
    """A 64-bit hash of every word, the same in every batch."""
    return pd.util.hash_array(flat(batch))
