"""Table profiling: group sizes, value frequencies, distinct counts, coverage, duplicates.

Everything is a single aggregation pass (or one join) so that profiling a large
table costs one scan; results are a handful of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from haulstat.functions.numeric import nan_to_null
from haulstat.operators.ordering import with_position


def _null_nan(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    return nan_to_null(F.col(name)) if isinstance(dtype, (DoubleType, FloatType)) else F.col(name)


def group_sizes(df: DataFrame, groupings: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Row counts per pair of columns for several groupings, in one scan and one shuffle.

    Each row is expanded into one entry per grouping whose two columns are both
    present; the entries are then counted by (grouping, key1, key2).
    """
    entries = F.array(
        *[
            F.when(
                F.col(a).isNotNull() & F.col(b).isNotNull(),
                F.struct(F.lit(name).alias("grouping"), F.col(a).cast("string").alias("key1"), F.col(b).cast("string").alias("key2")),
            )
            for name, (a, b) in groupings.items()
        ]
    )
    exploded = df.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")).select("e.*")
    return exploded.groupBy("grouping", "key1", "key2").agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value with its row count and its place by count desc, value asc."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return with_position(counts, [F.desc("count"), F.asc("value")], "position", "int")


def distinct_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: number of distinct non-null values."""
    wide = df.agg(*[F.count_distinct(_null_nan(df, c)).alias(c) for c in columns])
    return wide.unpivot([], list(columns), "column_name", "distinct_values")


def column_cardinality(df: DataFrame) -> DataFrame:
    """Distinct non-null values of every column (NaN as NULL), one row per column."""
    return distinct_count(df, df.columns)


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: type name, non-null count, table rows and column count."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(_null_nan(df, c)).alias(c) for c in df.columns],
        )
        long = counts.unpivot(["__rows"], df.columns, "column_name", "non_null")
        types = df.sparkSession.createDataFrame(
            [(f.name, f.dataType.simpleString()) for f in df.schema.fields],
            "column_name string, data_type string",
        )
        parts.append(
            long.join(F.broadcast(types), "column_name").select(
                F.lit(name).alias("table_name"),
                "column_name",
                "data_type",
                "non_null",
                F.col("__rows").alias("table_rows"),
                F.lit(len(df.columns)).cast("int").alias("table_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_coverage(reviews: DataFrame, profiles: DataFrame, key: str = "google_id") -> DataFrame:
    """Matched and orphan keys in both directions between reviews and profiles, as one row."""
    reviewed = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).withColumnRenamed(key, "_r")
    profiled = profiles.where(F.col(key).isNotNull()).select(F.col(key).alias("_p")).distinct()
    both = reviewed.join(profiled, F.col("_r") == F.col("_p"), "full_outer")
    r, p = F.col("_r").isNotNull(), F.col("_p").isNotNull()
    rows = F.coalesce(F.col("_rows"), F.lit(0))
    return both.agg(
        F.count_if(r).alias("reviewed_keys"),
        F.count_if(p).alias("profiled_keys"),
        F.count_if(r & p).alias("matched_keys"),
        F.count_if(r & ~p).alias("orphan_review_keys"),
        F.count_if(p & ~r).alias("unreviewed_profile_keys"),
        F.sum(F.when(r & ~p, rows).otherwise(0)).cast("bigint").alias("orphan_review_rows"),
        F.sum(F.when(F.col("_r").isNull() & F.col("_rows").isNotNull(), rows).otherwise(0)).cast("bigint").alias("null_key_rows"),
    )


def duplicate_audit(df: DataFrame, key: str) -> DataFrame:
    """Exact duplicate rows and keys seen with differing content, as one row.

    Whole rows are grouped (NULL equals NULL and NaN equals NaN in Spark's
    grouping), then grouped again by key; both aggregations combine map-side.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(key).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_n").alias("_rows"))
    return per_key.agg(
        F.sum("_rows").cast("bigint").alias("total_rows"),
        F.sum("_variants").cast("bigint").alias("distinct_rows"),
        F.count(key).alias("distinct_review_ids"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_review_ids"),
    ).select(
        "total_rows",
        "distinct_rows",
        "distinct_review_ids",
        (F.col("total_rows") - F.col("distinct_rows")).alias("exact_duplicate_rows"),
        "conflicting_review_ids",
    )


def head_rows(df: DataFrame, order: Sequence, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` with their position; a distributed top-n."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


LATE_AFTER_DAYS = 3


def response_latency(reviews: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per company: how long reviews take from being written to being scraped, in days.

    reviews, late_reviews (scraped more than ``late_after_days`` after being
    written), approximate median and 90th percentile of the delay, and its
    maximum.  Percentiles use Spark's mergeable quantile sketch, so the
    aggregate combines map-side like the counts; the delay sizes the late-data
    allowance of the streaming day counts.
    """
    delay = (F.unix_micros("scraped_at") - F.unix_micros("review_datetime_utc")) / F.lit(86_400_000_000.0)
    timed = reviews.where(F.col("google_id").isNotNull()).select("google_id", delay.alias("_d"))
    return timed.groupBy("google_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("_d") > late_after_days).alias("late_reviews"),
        F.percentile_approx("_d", 0.5, 10000).alias("median_delay_days"),
        F.percentile_approx("_d", 0.9, 10000).alias("p90_delay_days"),
        F.max("_d").alias("max_delay_days"),
    )
