"""Approximate aggregates: per-group distinct counts and heavy hitters.

* Distinct counts use HyperLogLog sketches with a 1% relative standard deviation, merged map-side.  A sketch grows
  with its group up to a fixed size, so that many small groups take little memory.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), built per task and merged, whose counts
  are off by at most a fixed share of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTINCT_RSD = 0.01


def approx_distinct_per_group(df: DataFrame, key: str, columns: dict[str, str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per non-null ``key``: HyperLogLog estimates of distinct non-null values, ``{output name: column}``."""
    size = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))

    def estimate(col: str):
        # Hashed first, because a sketch leaves out empty text.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(col).isNotNull(), F.xxhash64(col)), size))

    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*[estimate(col).alias(name) for name, col in columns.items()])


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, error: float = 0.005, capacity: int | None = None) -> DataFrame:
    """Values holding at least ``share`` of the rows, with estimated counts; NULL is never a value.

    Counts are off by at most ``1 / (capacity + 1)`` of the rows, by default a fifth of ``error``.  A value is
    reported when its estimate reaches ``share`` less that error, so every value at or above ``share`` is reported,
    and none below ``share - error``.
    """
    cap = capacity or int(5 / error)
    bound = 1 / (cap + 1)
    # The sketch's error is 3.5 / its map size, and it tracks up to three quarters of that size.
    tracked = math.ceil(0.75 * 3.5 * (cap + 1))
    most = min(tracked, math.ceil(1 / max(share - 2 * bound, bound)))
    top = F.expr(f"approx_top_k(`{column}`, {most}, {tracked}) FILTER (WHERE `{column}` IS NOT NULL)")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("total")).select("total", F.inline("top"))
    return found.where(F.col("count") >= (share - bound) * F.col("total")).select(
        F.col("item").alias(column), F.col("count").alias("est_rows")
    )
