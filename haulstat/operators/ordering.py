"""Global ordering helpers that stay distributed.

A 1-based position over a global order is usually written as ``row_number()``
over an unpartitioned window, which moves every row into one task.  Here the
rows are range-partitioned by a global sort instead; each sorted partition
numbers its rows locally (``monotonically_increasing_id`` keeps the partition in
its upper bits), and a table of per-partition row counts -- one row per
partition, so its size is bounded by the partition count -- turns local numbers
into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstat.sources.session import materialize

_PARTITION_BITS = 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", dtype: str = "bigint") -> DataFrame:
    """Add a consecutive 1-based position following ``order``.

    The sorted rows are checkpointed so that the numbering and the counts read
    the same partitions even if a task is retried.
    """
    ranked = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _PARTITION_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _PARTITION_BITS)
    out = (
        ranked.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + F.lit(1)).cast(dtype))
        .drop("_mid", "_part", "_offset")
    )
    return out


def with_rank(df: DataFrame, value: Column, groups: Sequence[str] = (), name: str = "rank") -> DataFrame:
    """Add the rank of each row within its ``groups``: 1 + the rows of the group with a greater ``value``.

    Ties share a rank and gaps follow; a NULL value has a NULL rank, and NULL groups are groups of their own.
    All rows are numbered once, by group and falling value.  Where a value first stands, less where its group
    starts, is its rank, so no task needs a whole group.
    """
    keys = [f"_group{i}" for i in range(len(groups))]
    rows = df.select(F.struct(*df.columns).alias("_row"), *[F.col(g).alias(k) for g, k in zip(groups, keys)], value.alias("_value"))
    placed = with_position(rows, [*[F.asc_nulls_first(k) for k in keys], F.desc_nulls_last("_value")], "_place")
    ties = placed.where(F.col("_value").isNotNull()).groupBy(*keys, "_value").agg(F.min("_place").alias("_first"))
    if groups:
        starts = ties.groupBy(*keys).agg(F.min("_first").alias("_start"))
        ties = join_same(ties, starts, keys).withColumn("_first", F.col("_first") - F.col("_start") + 1)
    ranked = join_same(placed, ties.select(*keys, "_value", "_first"), [*keys, "_value"], "left")
    kept = [F.col("_row")[c].alias(c) for c in df.columns if c != name]
    return ranked.select(*kept, F.col("_first").cast("int").alias(name))


def join_same(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL; the keys come from ``left``."""
    renamed = right.withColumnsRenamed({k: f"{k}_other" for k in keys})
    condition = [F.col(k).eqNullSafe(F.col(f"{k}_other")) for k in keys]
    return left.join(renamed, condition, how).drop(*[f"{k}_other" for k in keys])
