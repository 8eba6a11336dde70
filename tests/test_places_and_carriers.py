"""Places, alternatives nearby, complaints in context, carriers registered again, risk, themes by quarter and planted reviews."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstat.operators import localities, localities_sql, planted, profiling_sql
from haulstat.plans import queries as Q
from haulstat.streaming import surges

from .conftest import data_dir
from .oracle import assert_same_rows, rows_of_df

NOON = dt.datetime(2024, 3, 1, 12)
UTC = dt.timezone.utc


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("standardized_localities", localities_sql.STANDARDIZED_LOCALITIES_SQL),
        ("locality_report", localities_sql.LOCALITY_REPORT_SQL),
        ("nearby_alternatives", localities_sql.NEARBY_ALTERNATIVES_SQL),
        ("consolidated_theme_trend", profiling_sql.CONSOLIDATED_THEME_TREND_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    assert_same_rows(getattr(Q, name)(spark, data_dir(folder)), data_dir(folder), sql)


def test_spellings_of_a_place_become_one(spark):
    rows = [
        ("a", "TX", "Texas", "Austin"), ("b", "tx ", None, "AUSTIN"), ("c", " tx", " ", "Austin "), ("d", "ZZ", None, "Austin"),
        ("e", None, None, " "), ("f", None, "Texas", " San  José"), ("g", None, "Texas", "San Jose"), ("h", None, None, "AUSTIN"),
    ]
    profiles = spark.createDataFrame([(*row, NOON) for row in rows], "google_id string, state string, us_state string, city string, scraped_at timestamp")
    found = {r["google_id"]: tuple(r)[1:] for r in localities.standardized_localities(profiles).collect()}
    assert found == {
        **dict.fromkeys("abc", ("Texas", "Austin")), "d": (None, "AUSTIN"), "h": (None, "AUSTIN"),
        "e": (None, None), "f": ("Texas", "San José"), "g": ("Texas", "San Jose"),
    }


def test_nearby_alternatives_match_all_pairs(spark):
    """Made-up companies around a pole, the date line and one crowded town, with ties, bad positions and missing scores."""
    rng = np.random.default_rng(3)
    spots = [(89.7, 0.0, 180.0), (10.0, 180.0, 0.6), (40.0, -100.0, 0.5), (40.0, -100.0, 0.0)]
    rows = []
    for i in range(400):
        lat, lon, spread = spots[i % 4]
        lat, lon = min(90.0, lat + rng.uniform(-0.4, 0.4) * (spread > 0)), lon + rng.uniform(-spread, spread)
        rows.append((f"c{i}", float(lat), float((lon + 180) % 360 - 180), float(rng.integers(20, 50)) / 10 if i % 5 else None))
    rows += [("nan", float("nan"), 0.0, 5.0), ("none", None, 0.0, 5.0), ("off", 91.0, 0.0, 5.0)]
    companies = spark.createDataFrame([(*row, NOON) for row in rows], "google_id string, latitude double, longitude double, bayesian_average double, scraped_at timestamp")
    found = {(r["google_id"], r["alternative_id"]): r["rank"] for r in localities.nearby_alternatives(companies, companies).collect()}
    names, lat, lon, score = zip(*rows[:400], strict=True)
    a, b = np.radians(lat), np.radians(lon)
    points = np.stack([np.cos(a) * np.cos(b), np.cos(a) * np.sin(b), np.sin(a)], 1)
    near = 6371 * 2 * np.arcsin(np.minimum(1, np.linalg.norm(points[:, None] - points, axis=2) / 2)) <= 80
    expected = {}
    for i in range(400):
        others = [j for j in np.flatnonzero(near[i]) if j != i and score[j] is not None]
        for j in others:
            rank = 1 + sum(score[o] > score[j] for o in others)
            if rank <= 5:
                expected[names[i], names[j]] = rank
    assert found == expected


def test_planted_reviews_are_flagged(spark):
    """Reviews made up for this test."""
    text = "These movers were careful and quick and kind"
    rows = [("r1", "a", "u1", 4, text, NOON), ("r2", "b", "u2", 4, text.upper() + "!", NOON), ("r3", "a", "u3", 4, "Great movers", NOON), ("r4", "b", "u4", 4, "Great movers", NOON)]
    rows += [(f"busy{i}", f"c{i}", "u5", 3, None, NOON) for i in range(3)]
    rows += [(f"run{i}", "d", f"v{i}", 5, None, NOON) for i in range(6)] + [(f"old{i}", "d", None, 5, None, NOON - dt.timedelta(days=90 * i + 90)) for i in range(3)]
    rows += [("low", "d", "v9", 1, None, NOON), ("gone", None, None, None, None, NOON)]
    schema = "review_id string, google_id string, author_id string, review_rating long, review_text string, review_datetime_utc timestamp"
    reviews = spark.createDataFrame(rows, schema).withColumn("scraped_at", F.col("review_datetime_utc"))
    found = {r["review_id"]: [sign for sign in planted.SIGNS if r[sign]] for r in planted.suspicious_reviews(reviews.unionByName(reviews), min_words=8).collect()}
    assert found == {
        **dict.fromkeys(["r1", "r2"], ["copied_text"]), **{f"busy{i}": ["busy_author"] for i in range(3)}, **{f"run{i}": ["five_star_run"] for i in range(6)}
    }


def test_surges_alert_once_however_the_stream_is_cut(spark, tmp_path):
    """Complaints made up for this test: two surges of one carrier, with complaints at the same instant."""
    days = [0, 10, 20, 25, 60, 85, 89.9, 90, 200, 200, 200]
    rows = [(7, i, NOON + dt.timedelta(days=d), True) for i, d in enumerate(days)] + [(8, 50, NOON, True), (None, 51, NOON, True), (8, 52, NOON, True)]
    complaints = spark.createDataFrame(rows, f"{surges.COLUMNS}, other boolean").orderBy("filed_at", "complaint_id")
    expected = {(2, NOON), (6, NOON + dt.timedelta(days=60)), (10, NOON + dt.timedelta(days=200))}
    for size in (4, 20):
        folder, ordered = tmp_path / f"in{size}", complaints.collect()
        for start in range(0, len(ordered), size):
            spark.createDataFrame(ordered[start : start + size], complaints.schema).coalesce(1).write.parquet(f"{folder}/{start:03d}")
        for _ in range(2):  # a second run finds nothing new
            stream = spark.readStream.schema(complaints.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/*")
            alerts = surges.complaint_surge_alerts(stream, str(tmp_path / f"out{size}"), str(tmp_path / f"log{size}"))
            assert sorted(rows_of_df(alerts.select("complaint_id", "first_filed_at"))) == sorted((i, t.isoformat()) for i, t in expected)


def test_reviews_with_short_texts_spread_over_tasks(spark):
    rows = spark.range(4000).select(F.col("id").cast("string").alias("review_id"), F.lit("a").alias("author_id"), F.lit(None).cast("string").alias("wording"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        sizes = [r["count"] for r in planted.with_copied_text(rows, 2).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 1000
