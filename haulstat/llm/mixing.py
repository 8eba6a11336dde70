"""Mixing document sources to target weights with a low-discrepancy schedule.

The words of each source, its documents shuffled, are cut into blocks of equal size.  The mix is a row of slots.
Slot ``n`` stands at the point ``frac(n * golden ratio)``, and the source whose share of the unit interval holds the point
fills it, so every stretch of the mix is close to the target weights.  The slots of a source are ranked and
filled with its blocks in turn, starting over when the source is used up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstat.sources.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (np.sqrt(5) - 1) / 2
BLOCK_WORDS = 256
MAX_REPEATS = 3
# Rows of a source are added up in this many stretches side by side, then stretch by stretch.
STRETCHES = 1 << 14


def target_sizes(sizes: dict[str | None, int], weights: dict[str | None, float], max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Share the sum of ``sizes`` by weight; no source gets over ``max_repeats`` times its size, the others share the excess."""
    targets, left, free = {}, float(sum(sizes.values())), dict(weights)
    while free:
        unit = left / sum(free.values())
        full = [source for source in free if free[source] * unit > max_repeats * sizes[source]]
        for source in full or list(free):
            targets[source] = float(max_repeats * sizes[source]) if full else free[source] * unit
            left -= targets[source]
            del free[source]
    return targets


def running_start(rows: DataFrame, group: str, order: F.Column, ties: list[str], amount: str) -> DataFrame:
    """Add ``start``: the sum of ``amount`` over earlier rows of the group, in order of the hash ``order``, then of ``ties``.

    Sums over stretches of the order come first, so that no task holds a whole group.
    """
    rows = rows.withColumn("order", order).withColumn("stretch", F.pmod(F.shiftright("order", 40), F.lit(STRETCHES)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(group, "stretch").agg(F.sum(amount).alias("sum"))
    offsets = sums.select(group, "stretch", F.coalesce(F.sum("sum").over(before.partitionBy(group).orderBy("stretch")), F.lit(0)).alias("offset"))
    within = F.sum(amount).over(before.partitionBy(group, "stretch").orderBy("order", *ties))
    return (
        rows.withColumn("within", F.coalesce(within, F.lit(0)))
        .join(offsets, [group, "stretch"])
        .withColumn("start", F.col("offset") + F.col("within"))
        .drop("order", "stretch", "offset", "within")
    )


def schedule(docs: DataFrame, sizes: list[int], targets: list[float], block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix as rows ``slot``, ``number`` (of the source), ``turn``, ``block``, ``words`` (used of the block, from its start).

    Each source fills slots until it reaches its target; slots that it still lacks when the row of points ends
    come after them.
    """
    spark, total = docs.sparkSession, sum(targets)
    blocks = [-(-size // block_words) for size in sizes]
    turns = [int(target // size) if size else 0 for size, target in zip(sizes, targets, strict=True)]
    needed = [turn * n + -(-int(target - turn * size) // block_words) for turn, n, size, target in zip(turns, blocks, sizes, targets, strict=True)]
    if not sum(needed):
        return spark.createDataFrame([], "slot long, number int, turn long, block long, words long")
    bounds = np.cumsum(targets) / total

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = batch["id"].to_numpy()
            points = np.minimum(np.searchsorted(bounds, slots * GOLDEN % 1, side="right"), len(bounds) - 1)
            yield pd.DataFrame({"slot": slots, "number": points})

    placed = spark.range(sum(needed)).mapInPandas(place, "slot long, number int").withColumn("stretch", F.shiftright("slot", 14))
    # Ranks within a stretch of slots, after the slots that the source has in earlier stretches.
    counts = placed.groupBy("number", "stretch").count()
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("number", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    ranked = placed.join(offsets, ["number", "stretch"]).withColumn("rank", F.col("offset") + F.row_number().over(Window.partitionBy("number", "stretch").orderBy("slot")) - 1)
    have = {row["number"]: row["count"] for row in counts.groupBy("number").agg(F.sum("count").alias("count")).collect()}
    lacking = [(number, have.get(number, 0), need) for number, need in enumerate(needed) if need > have.get(number, 0)]
    more = spark.createDataFrame(lacking, "number int, have long, need long").select("number", F.explode(F.expr("sequence(have, need - 1)")).alias("rank"))
    slots = ranked.select("slot", "number", "rank").unionByName(more.select((F.col("rank") + sum(needed)).alias("slot"), "number", "rank"))

    def per_source(values: list) -> F.Column:
        return F.element_at(F.array(*[F.lit(value) for value in values]), F.col("number") + 1)

    used = F.least(F.lit(block_words), per_source([int(target) for target in targets]) - F.col("turn") * per_source([int(s) for s in sizes]) - F.col("block") * block_words)
    return (
        slots.where(F.col("rank") < per_source(needed))
        .withColumn("turn", F.floor(F.col("rank") / per_source([max(n, 1) for n in blocks])))
        .withColumn("block", F.col("rank") - F.col("turn") * per_source([max(n, 1) for n in blocks]))
        .select("slot", "number", "turn", "block", used.cast("long").alias("words"))
    )


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, *, key: str | None = None, seed: int = 0, block_words: int = BLOCK_WORDS) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``text`` and ``source``; the result has a row for each, with ``doc_id``, ``size`` (words of
    the text, 0 if null), ``source``, ``source_size``, ``target`` (words that the mix takes of the source) and
    ``taken`` (words that it takes of the document, repeats counted).  Without ``weights`` the sources, sorted by
    code point with null last, weigh 1, 2, 3, 1, ...  A source without a given weight takes no part.  The
    sources are known by name to the caller, so their table is small.  The same rows and seed give the same mix.

    Rows may share a ``doc_id`` or have none.  ``key`` names a column of ``docs`` that tells all rows apart; the
    result then has it too.
    """
    row = F.col(key) if key else F.monotonically_increasing_id()
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    # Stored, so that a row keeps its number however often the plan reads it.
    sized = materialize(docs.select(row.alias("row"), "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("print")), "sizes")
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    if weights is None:
        weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {name: 0.0 for name in names} | target_sizes(sizes, {name: weights[name] for name in names if weights.get(name)})
    rows = [(i, name, sizes[name], targets[name]) for i, name in enumerate(names)]
    sources = docs.sparkSession.createDataFrame(rows, "number int, source string, source_size long, target double")
    numbered = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    # The text takes the place of a missing id, so that such rows are shuffled as well.
    order = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("print")))
    placed = running_start(numbered, "number", order, ["doc_id", "print", "row"], "size")
    slots = schedule(docs, [row[2] for row in rows], [row[3] for row in rows], block_words).select("number", "block", "words")
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    offset = F.col("block") * block_words
    part = F.greatest(F.least(F.col("start") + F.col("size"), offset + F.coalesce("words", F.lit(0))) - F.greatest("start", offset), F.lit(0))
    return (
        pieces.join(slots, ["number", "block"], "left")
        .groupBy("row", "doc_id", "size", "source", "source_size", "target")
        .agg(F.coalesce(F.sum(part), F.lit(0)).alias("taken"))
        .select(*([F.col("row").alias(key)] if key else []), "doc_id", "size", "source", "source_size", "target", "taken")
    )


def take_documents(docs: DataFrame, mixed: DataFrame, key: str) -> DataFrame:
    """The documents of a mix: each as often as the mix takes it, to the nearest whole number.

    ``key`` is the column that tells all rows apart, in ``docs`` and in the mix.  Texts without words, of which a mix takes nothing, stay once.  Rows keep the columns of ``docs``.
    """
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int")
    counted = mixed.where(times > 0).select(key, times.alias("_times"))
    return docs.join(counted, key).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns)
