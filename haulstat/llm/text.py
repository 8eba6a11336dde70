"""Helpers shared by the text operators: token arrays of a batch of texts, and bounded samples of labelled rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts handled together inside a task hold about this many characters, whatever the size of the Arrow batch.
SLICE_CHARS = 8_000_000


class Vocabulary(dict):
    """Numbers words in order of first sight; looking an unseen word up adds it."""

    def __missing__(self, word) -> int:
        self[word] = number = len(self)
        return number


class HashTable:
    """Open-addressing hash table from non-negative longs to numbers, filled and read in whole arrays."""

    MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        """``keys`` are distinct; ``missing`` is what other keys give."""
        self.bits = max(4, int(len(keys) * 3).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, missing, values.dtype)
        slots, todo = self._slots(keys), np.arange(len(keys))
        while len(todo):
            free = todo[self.keys[slots[todo]] < 0]
            placed = free[np.unique(slots[free], return_index=True)[1]]
            self.keys[slots[placed]], self.values[slots[placed]] = keys[placed], values[placed]
            todo = np.setdiff1d(todo, placed, assume_unique=True)
            slots[todo] = (slots[todo] + 1) & (len(self.keys) - 1)
        self.missing = missing

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * self.MULTIPLIER >> np.uint64(64 - self.bits)).astype(np.int64)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys; negative keys are never found."""
        slots = self._slots(keys)
        found = self.keys[slots]
        hit = (found == keys) & (keys >= 0)
        out = np.where(hit, self.values[slots], self.missing).astype(self.values.dtype)
        todo = np.flatnonzero(~hit & (found != -1) & (keys >= 0))
        slots = slots[todo]
        while len(todo):
            slots = (slots + 1) & (len(self.keys) - 1)
            found = self.keys[slots]
            hit = found == keys[todo]
            out[todo[hit]] = self.values[slots[hit]]
            on = ~hit & (found != -1)
            todo, slots = todo[on], slots[on]
        return out


def token_arrays(token_lists: Iterable[list]) -> tuple[list, np.ndarray, np.ndarray]:
    """Distinct tokens, the token numbers of all texts in a row, and where each text starts (one more entry than texts)."""
    vocabulary = Vocabulary()
    parts, starts = [], [0]
    for tokens in token_lists:
        parts.append(np.fromiter(map(vocabulary.__getitem__, tokens), np.int32, len(tokens)))
        starts.append(starts[-1] + len(tokens))
    ids = np.concatenate(parts) if parts else np.empty(0, np.int32)
    return list(vocabulary), ids, np.asarray(starts, np.int64)


def sum_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (one row per token) over each text; texts without tokens get 0."""
    out = np.zeros((len(starts) - 1, *values.shape[1:]), np.float64)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        out[filled] = np.add.reduceat(values, starts[:-1][filled], axis=0, dtype=np.float64)
    return out


def text_slices(texts: list[str | None], limit: int = SLICE_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of about ``limit`` characters, at least one text each."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """About ``limit`` of ``rows`` at most, chosen by a hash of ``key``, so that reruns choose the same rows.

    All rows are kept while there are no more than ``limit``.
    """
    total = rows.count()
    if total <= limit:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * limit / total))
