"""Byte-level BPE encoding and decoding with padded numpy matrices.

Texts are split by the vocabulary's pattern.  The distinct pieces of a slice of texts are put into matrices of
token ids by length, padded at the end.  In each round every row looks its neighbouring pairs up in a hash
table of mergeable pairs, merges its leftmost pair of lowest rank, and closes the gap; rows without a mergeable
pair are done.  In rows too long for one merge a round, all occurrences of the lowest pair merge at once,
which gives the same tokens, since a merged token only takes part in pairs of higher rank.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from haulstat.llm.text import HashTable, text_slices, token_arrays

# Split pattern of the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = np.iinfo(np.int32).max
LONG_ROW = 64
# Bytes of text that a task encodes at a time, and that it encodes, decodes and compares at a time.
SLICE = 4_000_000
CHECKED_SLICE = 1_000_000


class PairTable:
    """Ranks of the tokens that pairs of token ids merge into."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray):
        self.table = HashTable(left.astype(np.int64) << 32 | right, ranks.astype(np.int32), NO_RANK)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NO_RANK`` where a pair doesn't merge or either id is padding (negative)."""
        keys = np.where((left < 0) | (right < 0), -1, left.astype(np.int64) << 32 | right)
        return self.table.lookup(keys.ravel()).reshape(keys.shape)


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, their inverse, the ids of single bytes and the table of mergeable pairs."""

    tokens: list[bytes]
    ids: dict[bytes, int]
    byte_ids: np.ndarray
    pairs: PairTable
    pattern: str


def build_vocabulary(ranks: dict[bytes, int], pattern: str = PATTERN) -> Vocabulary:
    """Every way to cut a token into two tokens is a mergeable pair with the token's rank."""
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    pairs = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(tokens, ranks, byte_ids, PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T), pattern)


def read_vocabulary(path: str, pattern: str = PATTERN) -> Vocabulary:
    """Read a rank file: on each line a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return build_vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token})


def merge_rows(rows: np.ndarray, pairs: PairTable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Merge each padded row of token ids as far as it goes.

    Yields, as rows get done, their numbers and what is left of them, padding included.
    """
    numbers = np.arange(len(rows))
    ranks = pairs.lookup(rows[:, :-1], rows[:, 1:])
    while len(rows):
        every = np.arange(len(rows))
        at = ranks.argmin(1)
        best = ranks[every, at]
        done = best == NO_RANK
        if done.any():
            yield numbers[done], rows[done]
            rows, ranks, numbers, at, best = rows[~done], ranks[~done], numbers[~done], at[~done], best[~done]
            every = every[: len(rows)]
        if not len(rows):
            break
        width = rows.shape[1]
        if width == 2:
            yield numbers, best[:, None]
            break
        # Close the gap: what stands right of the merged pair moves one place to the left.
        take = np.arange(width - 1) + (np.arange(width - 1) > at[:, None])
        rows = np.take_along_axis(rows, take, 1)
        rows[every, at] = best
        ranks = np.take_along_axis(ranks, np.minimum(take[:, : width - 2], width - 2), 1)
        # Only the pairs on either side of the merged token are new.
        for side in (np.minimum(at, width - 3), np.maximum(at - 1, 0)):
            ranks[every, side] = pairs.lookup(rows[every, side], rows[every, side + 1])


def merge_long(row: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Merge one long row, all occurrences of its lowest pair in each round, from left to right."""
    while len(row) > 1:
        ranks = pairs.lookup(row[:-1], row[1:])
        best = ranks.min()
        if best == NO_RANK:
            break
        at = np.flatnonzero(ranks == best)
        # Of pairs that overlap (as in "aaa"), every other one merges.
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        row[at] = best
        row = np.delete(row, at + 1)
    return row


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices ``start, start + 1, ...`` of each span, one span after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def encode_pieces(pieces: list[str], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all pieces, and where in them each piece starts and how many it has.

    A piece that is itself a token is that token.
    """
    data = [piece.encode() for piece in pieces]
    whole = np.fromiter((vocabulary.ids.get(piece, -1) for piece in data), np.int32, len(data))
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    offsets = np.cumsum(sizes) - sizes
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
    known = np.flatnonzero(whole >= 0)
    numbers, counts, ids = [known], [np.ones(len(known), np.int64)], [whole[known]]
    for i in np.flatnonzero((whole < 0) & (sizes > LONG_ROW)):
        merged = merge_long(symbols[offsets[i] : offsets[i] + sizes[i]].copy(), vocabulary.pairs)
        numbers.append(np.array([i])), counts.append(np.array([len(merged)])), ids.append(merged)
    bucket = np.where((whole < 0) & (sizes <= LONG_ROW), -(-sizes // 4) * 4, 0)
    for width in np.unique(bucket[bucket > 0]):
        own = np.flatnonzero(bucket == width)
        inside = np.arange(width) < sizes[own, None]
        rows = np.where(inside, symbols[np.minimum(offsets[own, None] + np.arange(width), len(symbols) - 1)], -1)
        for done, left in merge_rows(rows, vocabulary.pairs):
            numbers.append(own[done]), counts.append((left >= 0).sum(1)), ids.append(left[left >= 0])
    numbers, counts, ids = np.concatenate(numbers), np.concatenate(counts), np.concatenate(ids)
    starts = np.cumsum(counts) - counts
    order = np.argsort(numbers)
    return ids, starts[order], counts[order]


def encode_together(texts: list[str | None], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and where each text starts (one more entry than texts); null counts as empty.

    Each distinct piece is merged once.
    """
    split = regex.compile(vocabulary.pattern).findall
    pieces, found, bounds = token_arrays(split(text or "") for text in texts)
    ids, starts, counts = encode_pieces(pieces, vocabulary)
    return ids[spans(starts[found], counts[found])], np.concatenate([[0], np.cumsum(counts[found])])[bounds]


def encode_texts(texts: list[str | None], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """Token ids of each text, in order; null counts as empty."""
    for part in text_slices(texts, SLICE):
        tokens, ends = encode_together(texts[part], vocabulary)
        yield from (tokens[start:end] for start, end in zip(ends, ends[1:], strict=False))


def decode_ids(ids: list[int], tokens: list[bytes]) -> bytes:
    """The bytes that token ids stand for."""
    return b"".join(map(tokens.__getitem__, ids))


def encode(docs: DataFrame, vocabulary: Vocabulary, column: str = "tokens") -> DataFrame:
    """Add the token ids of ``text`` to ``docs`` as an array of ints; a null or empty text has an empty array.

    All rows are kept; an existing column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("array<int>")
    def tokens(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encode_texts(texts.tolist(), shared.value)), dtype=object)

    # Spark repeats a deterministic function for every later function that reads its column.
    return docs.withColumn(column, tokens.asNondeterministic()("text"))


def decode(docs: DataFrame, vocabulary: Vocabulary, column: str = "tokens", to: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids in ``column`` stand for; a null array gives null."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    @F.pandas_udf("binary")
    def decoded(rows: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decode_ids(ids.tolist(), shared.value) for ids in rows], dtype=object)

    return docs.withColumn(to, decoded(column))


def encode_checked(docs: DataFrame, vocabulary: Vocabulary, column: str = "tokens", check: str = "decodes_to_text") -> DataFrame:
    """Add the token ids of ``text``, and whether they decode to it (to nothing if it is null), in one pass.

    Texts are encoded, decoded and compared in small slices, so that a task holds the tokens of one slice only.  All rows are
    kept; existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [name for name in docs.columns if name not in (column, check)]
    rows = docs.select(*kept)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHECKED_SLICE, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
                part = batch.slice(start, end - start)
                texts = part.column("text").to_pylist()
                tokens, ends = encode_together(texts, shared.value)
                same = [
                    decode_ids(tokens[a:b].tolist(), shared.value.tokens) == (text or "").encode() for text, a, b in zip(texts, ends, ends[1:], strict=False)
                ]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens, pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(same)], [*kept, column, check])

    schema = StructType(list(rows.schema.fields)).add(column, ArrayType(IntegerType())).add(check, BooleanType())
    return rows.mapInArrow(encoded, schema)
