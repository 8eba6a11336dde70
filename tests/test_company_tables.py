"""Ranking history, themes, scorecards, validation and remote queries: against SQL and hand-sized cases."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from haulstat.operators import profiling_sql, rank_history, ranking_sql, themes
from haulstat.operators.ordering import with_rank
from haulstat.plans import queries as Q
from haulstat.plans import validation

from .conftest import data_dir
from .oracle import assert_same_rows, rows_of_df

PROFILE = "google_id string, name string, us_state string, city string, scraped_at timestamp"
EARLY, LATE = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 9)


@pytest.mark.parametrize(
    ("name", "sql"),
    [
        ("ranking_history", ranking_sql.RANKING_HISTORY_SQL),
        ("rating_themes", profiling_sql.RATING_THEMES_SQL),
        ("validated_load", profiling_sql.VALIDATED_LOAD_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    assert_same_rows(getattr(Q, name)(spark, data_dir(folder)), data_dir(folder), sql)


def test_ranks_match_a_plain_count(spark):
    rows = [(i, "a" if i % 3 else None, float(i * 7 % 5) if i % 11 else None) for i in range(200)]
    for groups in ([], ["place"]):
        df = spark.createDataFrame(rows, "id int, place string, score double").repartition(5)
        for row in with_rank(df, F.col("score"), groups).collect():
            others = [score for _, place, score in rows if score is not None and (not groups or place == row["place"])]
            assert row["rank"] == (None if row["score"] is None else 1 + sum(score > row["score"] for score in others))


def test_later_reviews_never_change_earlier_months(spark, sf001):
    profiles, reviews = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("company_profiles", "customer_reviews"))
    cut = dt.datetime(2022, 7, 1)
    whole = rank_history.ranking_history(profiles, reviews).where(F.col("month") < F.lit(cut.date()))
    known_then = rank_history.ranking_history(profiles, reviews.where(F.col("scraped_at") < F.lit(cut)))
    assert Counter(rows_of_df(whole)) == Counter(rows_of_df(known_then))


def test_months_without_reviews_repeat_the_standing(spark):
    profiles = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "google_id string")
    rows = [("a", 5.0, 10, EARLY), ("a", float("nan"), 12, LATE), ("b", 3.0, 10, LATE), ("x", 1.0, 1, dt.datetime(2024, 4, 1)), (None, 1.0, 1, LATE)]
    reviews = spark.createDataFrame(rows, "google_id string, rating double, reviews long, scraped_at timestamp")
    found = {(r["month"].month, r["google_id"]): r[2:] for r in rank_history.ranking_history(profiles, reviews).collect()}
    assert set(found) == {(1, "a"), (2, "a"), (3, "a"), (4, "a"), (3, "b"), (4, "b")}
    assert found[2, "a"] == (5.0, 10, 5.0, 1, 0) and found[1, "a"][-2:] == (1, None)
    assert found[3, "a"][:2] == (5.0, 12) and found[3, "b"][-2:] == (2, None) and found[4, "b"][-2:] == (2, 0)


def test_terms_respect_what_stands_between_words(spark):
    rows = [
        ("1", EARLY, 1, "old text"), ("1", LATE, 1, "The crew was rude. Never again!"), ("2", EARLY, 5, "CREW \tkind, crew kind"),
        ("3", EARLY, None, "crew"), ("4", EARLY, 5, ""), ("5", EARLY, 5, None),
    ]
    reviews = spark.createDataFrame(rows, "review_id string, scraped_at timestamp, review_rating long, review_text string")
    stop_words = spark.createDataFrame([("en", "the"), ("en", "was")], "lang string, word string")
    found = {(r["review_rating"], r["term"]): (r["reviews"], r["share"], r["lift"]) for r in themes.rating_themes(reviews, stop_words).collect()}
    assert {term for rating, term in found if rating == 1} == {"crew", "rude", "never", "again", "never again"}
    assert {term for rating, term in found if rating == 5} == {"crew", "kind", "crew kind"}
    assert found[1, "rude"] == (1, 1.0, 2.0) and found[5, "crew"] == (1, 1.0, 1.0)


def test_a_long_text_has_its_terms(spark):
    text = "word " * 50_000
    rows = spark.createDataFrame([("1", EARLY, 1, text)], "review_id string, scraped_at timestamp, review_rating long, review_text string")
    found = themes.rating_themes(rows, spark.createDataFrame([], "lang string, word string")).collect()
    assert {r["term"] for r in found} == {"word", "word word"}


def test_themes_take_texts_apart_once(spark):
    rows = spark.createDataFrame([("r", dt.datetime(2024, 1, 1), 1, "Rude crew", dt.datetime(2024, 1, 1))],  # made up
                                 "review_id string, scraped_at timestamp, review_rating long, review_text string, review_datetime_utc timestamp")
    stop_words = spark.createDataFrame([], "lang string, word string")
    for query in (themes.rating_themes, themes.theme_trend):
        found = query(rows, stop_words)
        assert sorted(r["term"] for r in found.collect()) == ["crew", "rude", "rude crew"]
        assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()  # reads stored counts only


def test_clean_and_quarantined_rows_are_the_input(spark, tmp_path):
    nan = float("nan")
    profiles = spark.createDataFrame([("a", nan), ("a", nan), ("a", 1.0), (None, 1.0), (None, 1.0)], "google_id string, latitude double")
    reviews = spark.createDataFrame([("a", "x"), ("a", "x"), ("a ", "x"), ("b", None), (None, "y"), ("a", None)], "google_id string, outcome_text string")
    tables = {"company_profiles": profiles, "customer_reviews": reviews}
    for _ in range(2):  # a rerun replaces the tables
        found = {r["table_name"]: tuple(r)[1:] for r in validation.validated_load(tables, str(tmp_path)).collect()}
        assert found == {"company_profiles": (5, 2, 2, 0, 1), "customer_reviews": (6, 2, 1, 2, 1)}
        for name, table in tables.items():
            clean, aside = (spark.read.parquet(f"{tmp_path}/{part}/{name}") for part in ("clean", "quarantine"))
            assert Counter(rows_of_df(clean.unionByName(aside.drop("outcome")))) == Counter(rows_of_df(table))
            assert clean.distinct().count() == clean.count() == found[name][1]
