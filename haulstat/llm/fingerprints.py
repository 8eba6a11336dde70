"""Document fingerprints by I-Match over randomised lexicon subsets.

Only terms within a band of inverse document frequency count: neither those that most texts have nor those too
rare to tell texts apart.  A subset of that lexicon is drawn for each part of the fingerprint, and the part is
a hash of the document's distinct terms in the subset, in sorted order.  The subsets shrink from half of the lexicon to a
256th, so that texts of any length have parts made from a few terms, which survive an edit.

The lexicon travels as a bit table, 32 bits for each of its terms, so every text is fingerprinted where it stands, without
a join.  About one term in 32 from outside the band passes for one of the lexicon, the same one everywhere.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstat.sources.session import materialize

LEVELS, PER_LEVEL = 8, 8
PARTS = LEVELS * PER_LEVEL
DIGITS = 4
NO_TERMS = "0" * DIGITS


def _terms(text: str) -> F.Column:
    """Hashes of the distinct lower-cased words of a text."""
    return F.array_distinct(F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda word: F.xxhash64(word)))


def learn_lexicon(docs: DataFrame, *, least_share: float = 2.0**-12, most_share: float = 0.2) -> DataFrame:
    """Terms (``term``, a hash) found in ``least_share`` to ``most_share`` of all texts.

    A text has so many terms on average; at most that many divided by ``least_share`` can reach the share.
    """
    total = docs.count()
    counted = docs.select(F.explode(_terms("text")).alias("term")).groupBy("term").count()
    return materialize(counted.where(F.col("count").between(least_share * total, max(most_share * total, 1.0))).select("term"), "lexicon")


def subset_masks() -> list[int]:
    """For each part some random bits of a long: one in the first level, up to eight in the last.

    A subset holds the terms whose hash has none of its mask's bits.  Subsets at the same place of each level share two bits, so
    that the smaller ones are drawn from a quarter of the terms.
    """
    rng = random.Random(0)
    shared = [rng.sample(range(64), 2) for _ in range(PER_LEVEL)]
    masks = []
    for level in range(LEVELS):
        for two in shared:
            bits = two[: level + 1] + rng.sample([bit for bit in range(64) if bit not in two], max(level - 1, 0))
            masks.append(sum(1 << bit for bit in bits))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _place(term: Column, size: int) -> tuple[Column, Column]:
    """Word and bit of a term in a bit table of ``size`` longs."""
    return F.pmod(term, F.lit(size)).cast("int"), F.shiftrightunsigned(term, 58).cast("int")


def _bit_table(lexicon: DataFrame, size: int) -> Column:
    """The lexicon's bit table, an array of longs."""
    word, bit = _place(F.col("term"), size)
    words = lexicon.groupBy(word.alias("id")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    every = lexicon.sparkSession.range(size).select(F.col("id").cast("int")).join(words, "id", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))["bits"]).scalar()


def fingerprint_texts(texts: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` for each row of ``texts`` (``keys`` and ``text``).

    A null text counts as empty.  A text without a term of the lexicon is fingerprinted as a whole.  Equal
    texts have equal fingerprints.
    """
    size = lexicon.count() // 2 + 1

    def known(term: Column) -> Column:
        word, bit = _place(term, size)
        return F.getbit(F.get("table", word), bit) == 1

    hashed = texts.withColumn("table", _bit_table(lexicon, size)).select(
        *keys, F.xxhash64(F.coalesce("text", F.lit(""))).alias("whole"), F.sort_array(F.filter(_terms("text"), known)).alias("terms")
    )

    def digits(own: Column) -> Column:
        return F.when(F.size(own) == 0, NO_TERMS).otherwise(F.lpad(F.hex(F.pmod(F.xxhash64(own), F.lit(16**DIGITS - 1)) + 1), DIGITS, "0"))

    def drawn(masks: list[int], source: Callable[[Column], Column]) -> Column:
        return F.transform(F.array(*map(F.lit, masks)), lambda mask, i: F.filter(source(i), lambda term: term.bitwiseAND(mask) == 0))

    masks = subset_masks()
    halves = hashed.withColumn("halves", drawn(masks[:PER_LEVEL], lambda i: F.col("terms")))
    quarters = halves.withColumn("quarters", drawn(masks[PER_LEVEL : 2 * PER_LEVEL], lambda i: F.get("halves", i)))
    subsets = F.concat("halves", "quarters", drawn(masks[2 * PER_LEVEL :], lambda i: F.get("quarters", i % PER_LEVEL)))
    parts = F.array_join(F.transform(subsets, digits), "")
    return quarters.select(*keys, F.when(F.size("terms") == 0, F.hex("whole")).otherwise(parts).alias("fingerprint"))


def likeness(left: str, right: str) -> F.Column:
    """How alike two fingerprints are, 0 to 1; 1 for equal ones, 0 if no part is equal.

    It is the share of equal parts among those that either fingerprint has terms for.  Levels before the first equal
    part are left out: there the subsets are so large that any edit changes every part.
    """

    def part(side: str, at: F.Column) -> F.Column:
        return F.substr(side, at, F.lit(DIGITS))

    starts = F.sequence(F.lit(1), F.lit(PARTS * DIGITS), F.lit(DIGITS))
    same = F.filter(starts, lambda at: (part(left, at) == part(right, at)) & (part(left, at) != NO_TERMS))
    level = PER_LEVEL * DIGITS
    first = F.floor((F.array_min(same) - 1) / level) * level
    rest = F.sequence(first.cast("int") + 1, F.lit(PARTS * DIGITS), F.lit(DIGITS))
    either = F.filter(rest, lambda at: (part(left, at) != NO_TERMS) | (part(right, at) != NO_TERMS))
    whole = (F.length(left) < PARTS * DIGITS) | (F.length(right) < PARTS * DIGITS)
    return F.when(F.col(left) == F.col(right), 1.0).when(whole | (F.size(same) == 0), 0.0).otherwise(F.size(same) / F.size(either))
