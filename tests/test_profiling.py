"""Profiling, cleaning and history queries against DuckDB SQL, plus sketch bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from haulstat.plans import queries as Q

from .conftest import data_dir


def test_column_cardinality_marks_company_columns(spark, sf001):
    got = {r.column_name: r.distinct_values for r in Q.column_cardinality(spark, sf001).collect()}
    assert got["google_id"] == 1
    assert got["rating"] == 1
    assert got["review_id"] > 1
    assert len(got) == 10


def test_table_profile_counts(spark, sf001):
    rows = Q.table_profile(spark, sf001).collect()
    reviews = {r.column_name: r for r in rows if r.table_name == "customer_reviews"}
    raw = spark.read.parquet(f"{sf001}/customer_reviews.parquet")
    assert reviews["rating"].non_null == raw.where(F.col("rating").isNotNull() & ~F.isnan("rating")).count()
    assert reviews["review_text"].data_type == "string"
    assert reviews["scraped_at"].data_type == "timestamp"
    assert {r.table_rows for r in reviews.values()} == {raw.count()}
    assert {r.table_columns for r in reviews.values()} == {10}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    base = data_dir(folder)
    reviews = spark.read.parquet(f"{base}/customer_reviews.parquet").where(F.col("google_id").isNotNull())
    exact = reviews.groupBy("google_id").agg(
        F.count_distinct("author_id").alias("a"), F.count_distinct("review_id").alias("r")
    )
    joined = Q.approx_distinct_count(spark, base).join(exact, "google_id", "full_outer")
    bad = joined.where(
        (F.abs(F.col("approx_reviewers") - F.col("a")) > 0.05 * F.col("a"))
        | (F.abs(F.col("approx_reviews") - F.col("r")) > 0.05 * F.col("r"))
        | F.col("approx_reviews").isNull()
        | F.col("r").isNull()
    )
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitter_bounds(spark, folder):
    base = data_dir(folder)
    reviews = spark.read.parquet(f"{base}/customer_reviews.parquet")
    n = reviews.count()
    exact = {r.google_id: r["count"] for r in reviews.where(F.col("google_id").isNotNull()).groupBy("google_id").count().collect()}
    got = {r.google_id: r.est_rows for r in Q.approx_top_values(spark, base).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert key is not None
        assert exact[key] >= 0.005 * n
        assert abs(est - exact[key]) <= 0.005 * n


def test_misra_gries_error_bound_with_small_capacity(spark):
    from haulstat.operators.sketches import heavy_hitters

    # Made-up skewed keys: one key holds a third of the rows, spread over 7 partitions.
    rows = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "k string").repartition(7)
    cap, n = 50, 9000
    exact = {"hot": 3000, **{f"k{i}": (6000 // 700) + (1 if i < 6000 % 700 else 0) for i in range(700)}}
    got = {r.k: r.est_rows for r in heavy_hitters(df, "k", share=0.2, error=0.005, capacity=cap).collect()}
    assert "hot" in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= n / (cap + 1)


def test_validity_history_hot_key_and_recurring_versions(spark):
    import datetime as dt

    from haulstat.operators import history

    # Made-up snapshots: carrier 1 holds most rows; names recur; NULL phones compare equal.
    day = dt.date(2020, 1, 1)
    names = ["A", "A", "B", "B", "A", "A", "A", "C"]
    rows = []
    for i in range(400):
        rows.append((1, day + dt.timedelta(days=i), names[(i // 7) % len(names)], None))
    rows += [(2, day, "X", "1"), (2, day + dt.timedelta(days=3), "X", "1"), (3, day, None, None)]
    rows += rows[:5]  # repeated snapshot rows
    df = spark.createDataFrame(rows, "usdot_num bigint, snapshot_date date, company_name string, phone_number string")
    got = sorted(
        (r.usdot_num, r.valid_from, r.valid_to, r.company_name, r.is_current)
        for r in history.validity_history(df, "usdot_num", "snapshot_date", ["company_name", "phone_number"]).collect()
    )
    want = []
    for key in (1, 2, 3):
        snaps = sorted({(d, n, p) for k, d, n, p in rows if k == key})
        starts = [s for i, s in enumerate(snaps) if i == 0 or s[1:] != snaps[i - 1][1:]]
        for i, (d, n, p) in enumerate(starts):
            nxt = starts[i + 1][0] if i + 1 < len(starts) else None
            want.append((key, d, nxt, n, nxt is None))
    assert got == sorted(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_response_latency(spark, folder):
    from .oracle import rows_of_sql

    base = data_dir(folder)
    got = {r.google_id: r for r in Q.review_response_latency(spark, base).collect()}
    want = rows_of_sql(
        base,
        """SELECT google_id, count(*), count(*) FILTER (WHERE d > 3), max(d), min(d) FROM (
             SELECT google_id, (epoch_us(scraped_at) - epoch_us(review_datetime_utc)) / 86400000000.0 AS d
             FROM customer_reviews WHERE google_id IS NOT NULL) GROUP BY google_id""",
    )
    assert len(got) == len(want)
    for gid, n, late, mx, mn in want:
        r = got[gid]
        assert (r.reviews, r.late_reviews) == (n, late)
        assert r.max_delay_days == pytest.approx(mx, abs=1e-6)
        assert mn - 1e-6 <= r.median_delay_days <= r.p90_delay_days <= mx + 1e-6


def test_distinct_counts_of_small_groups_are_exact(spark):
    from haulstat.operators.sketches import approx_distinct_per_group

    # Made-up groups of 150 values, one of them empty text, and a NULL.
    rows = spark.range(300 * 151).selectExpr("id div 151 as k", "case id % 151 when 0 then '' when 1 then null else concat('v', id) end as v")
    counts = approx_distinct_per_group(rows, "k", {"n": "v"})
    assert counts.count() == 300 and counts.where("n <> 150").count() == 0
