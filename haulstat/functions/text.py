"""Tokenizers for review and complaint text, as JVM-side regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, decimal digits and apostrophes (U+0027).
WORD_PATTERN = r"[\p{L}\p{Nd}']+"
# The same, with every "!" as a token of its own.
WORD_OR_BANG_PATTERN = r"[\p{L}\p{Nd}']+|!"
# Letters and apostrophes only: digits and punctuation separate terms.
TERM_PATTERN = r"[\p{L}']+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str) -> Column:
    """Lower-cased word tokens; NULL text gives NULL."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def word_and_bang_tokens(text: Column | str) -> Column:
    """Lower-cased word tokens plus one token per ``!``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_OR_BANG_PATTERN), 0)


def term_tokens(text: Column | str) -> Column:
    """Lower-cased runs of letters and apostrophes, for term counts."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0)


def has_text(text: Column | str) -> Column:
    """True when the text is neither NULL nor the empty string."""
    c = _col(text)
    return c.isNotNull() & (c != F.lit(""))
