"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

Cuts fall between units (runs of ASCII letters, or single other characters) and are found in the text's bytes.  A sparse
index turns byte offsets into character offsets and back: it holds only the multibyte characters, with their
positions and how many bytes they take beyond one, so that a search in it and an addition convert any cut, and plain
ASCII needs no index at all.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 20
COLUMNS = "form string, units long, prefix_chars long, middle_chars long, output binary"


@dataclass(frozen=True)
class Layout:
    """Markers of the three parts, and how often (in percent) a text stays plain or puts its suffix first."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    plain_percent: int = 10
    suffix_first_percent: int = 20

    def __post_init__(self) -> None:
        marks = self.marks
        ends = any(a[-n:] == b[:n] and (a, n) != (b, len(b)) for a in marks for b in marks for n in range(1, len(b) + 1))
        if ends or len(set(marks)) < len(marks):
            raise ValueError("markers must differ, and none may end as one starts")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


class CharacterIndex:
    """Converts offsets in a text between bytes and characters, from its multibyte characters alone."""

    def __init__(self, data: np.ndarray):
        leads = np.flatnonzero(data >= 0xC0)
        first = data[leads]
        excess = 1 + (first >= 0xE0) + (first >= 0xF0)
        self.passed = np.concatenate([[0], np.cumsum(excess)])
        self.positions = leads - self.passed[:-1]

    def to_bytes(self, chars: int) -> int:
        """Byte offset of the character offset ``chars``."""
        return int(chars + self.passed[np.searchsorted(self.positions, chars)])

    def to_chars(self, offset: int) -> int:
        """Character offset of the byte offset ``offset``, which must not lie inside a character."""
        return int(offset - self.passed[np.searchsorted(self.positions + self.passed[:-1], offset)])


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each byte of a text."""
    letters = (data | 0x20) - np.uint8(97) < 26
    starts = data & 0xC0 != 0x80
    starts[1:] &= ~(letters[1:] & letters[:-1])
    return starts


def unit_offset(starts: np.ndarray, unit: int) -> int:
    """Byte offset of a unit by its number; that of the end for the number of units."""
    for block in range(0, len(starts), BLOCK):
        inside = starts[block : block + BLOCK]
        count = int(np.count_nonzero(inside))
        if unit < count:
            return block + int(np.flatnonzero(inside)[unit])
        unit -= count
    return len(starts)


def rearrange(text: bytes, draws: list[int], layout: Layout) -> tuple[str, int, int | None, int | None, bytes]:
    """Form, units, characters of the prefix and of the middle, and the output for one text.

    The first two ``draws`` choose the cuts, the others the form.  An empty text, and one that holds a marker, stays plain.
    """
    data = np.frombuffer(text, np.uint8)
    starts = unit_starts(data)
    units = int(np.count_nonzero(starts))
    prefix, suffix, middle = (mark.encode() for mark in layout.marks)
    if not text or draws[2] % 100 >= 100 - layout.plain_percent or any(mark in text for mark in (prefix, suffix, middle)):
        return "plain", units, None, None, text
    first, last = (unit_offset(starts, unit) for unit in sorted(draw % (units + 1) for draw in draws[:2]))
    index = CharacterIndex(data)
    before = index.to_chars(first)
    head, tail = prefix + text[:first], suffix + text[last:]
    suffix_first = draws[3] % 100 < layout.suffix_first_percent
    output = b"".join([*((tail, head) if suffix_first else (head, tail)), middle, text[first:last]])
    return "spm" if suffix_first else "psm", units, before, index.to_chars(last) - before, output


def fill_in_middle(docs: DataFrame, layout: Layout = Layout(), *, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """Add ``output`` to ``docs``, with its ``form`` (plain, psm or spm), ``units``, ``prefix_chars`` and ``middle_chars``.

    The draws come from a digest of ``seed`` and ``key``, so reruns agree and rows that share a key share their draws; a
    missing key counts as empty.  A null text counts as empty.  Every row is kept, repeated ones too; columns of
    these names are replaced.  ``prefix_chars`` and ``middle_chars`` are null for plain outputs.
    """

    @F.pandas_udf(COLUMNS)
    def made(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, name in zip(texts, keys, strict=True):
            digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
            rows.append(rearrange(text, [int.from_bytes(digest[at : at + 4]) for at in (0, 4, 8, 12)], layout))
        found = pd.DataFrame(rows, columns=["form", "units", "prefix_chars", "middle_chars", "output"])
        return found.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    name = F.coalesce(F.col(key).cast("string"), F.lit(""))
    # In a struct of their own, the caller's columns can have any names.
    both = docs.select(F.struct(*docs.columns).alias("row"), made.asNondeterministic()(text, name).alias("made"))
    new = ["form", "units", "prefix_chars", "middle_chars"]
    kept = [F.col("row")[column].alias(column) for column in docs.columns if column not in (*new, "output")]
    return both.select(*kept, *[F.col("made")[column].alias(column) for column in new], F.col("made")["output"].cast("string").alias("output"))


def restored(output: str, form: str, layout: Layout = Layout()) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from, told from the two columns alone."""
    parts = F.split(output, "|".join(re.escape(mark) for mark in layout.marks), -1)
    prefix_first = F.concat(parts[1], parts[3], parts[2])
    return F.when(F.col(form) == "plain", F.col(output)).when(F.col(form) == "psm", prefix_first).otherwise(F.concat(parts[2], parts[3], parts[1]))
