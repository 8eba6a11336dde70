"""Ranking queries against SQL and hand-sized cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from haulstat.operators import ranking
from haulstat.operators import ranking_sql as S
from haulstat.plans import queries as Q

from .oracle import assert_same_rows

CASES = [
    ("review_rollup", S.REVIEW_ROLLUP_SQL),
    ("join_review_rollup", S.JOIN_REVIEW_ROLLUP_SQL),
    ("global_priors", S.GLOBAL_PRIORS_SQL),
    ("ranking_table", S.COMPANY_RANKING_SQL),
    ("bayesian_average", S.BAYESIAN_AVERAGE_SQL),
    ("rank_by_locality", S.RANK_BY_LOCALITY_SQL),
    ("project_rename", S.PROJECT_RENAME_SQL),
    ("filter_locality", S.FILTER_LOCALITY_SQL),
    ("locality_top_companies", S.LOCALITY_TOP_COMPANIES_SQL),
    ("company_rating_drift", S.COMPANY_RATING_DRIFT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, name, sql, folder):
    from .conftest import data_dir

    base = data_dir(folder)
    assert_same_rows(getattr(Q, name)(spark, base), base, sql)


def test_hand_sized_bayesian(spark):
    profiles = spark.createDataFrame(
        [(k, k.upper(), "Mover", "mover", "Texas", "Dallas") for k in "abcde"],
        "google_id string, name string, type string, category string, us_state string, city string",
    )
    reviews = spark.createDataFrame(
        [
            ("b", 4.0, 100), ("b", 5.0, 90), ("a", 5.0, 2), ("a", 5.0, 1),
            ("c", 2.5, 18), ("d", None, 40), ("z", 1.0, 999),
        ],
        "google_id string, rating double, reviews bigint",
    )
    out = {r.google_id: r for r in ranking.company_ranking(profiles, reviews).collect()}
    assert set(out) == {"a", "b", "c", "d"}
    assert out["b"].bayesian_average == pytest.approx(4.357143, abs=1e-6)
    assert out["a"].bayesian_average == pytest.approx(4.047619, abs=1e-6)
    assert out["c"].bayesian_average == pytest.approx(3.534483, abs=1e-6)
    assert out["d"].bayesian_average is None
    ranked = ranking.rank_by_locality(ranking.company_ranking(profiles, reviews)).collect()
    assert {r.google_id: r.rank for r in ranked} == {"b": 1, "a": 2, "c": 3, "d": None}


def test_score_between_rating_and_prior(spark, sf001):
    df = Q.bayesian_average(spark, sf001)
    m = df.agg(F.avg("rating")).first()[0]
    bad = df.where(
        F.col("bayesian_average").isNotNull()
        & ~(
            (F.col("bayesian_average") >= F.least(F.col("rating"), F.lit(m)) - 1e-9)
            & (F.col("bayesian_average") <= F.greatest(F.col("rating"), F.lit(m)) + 1e-9)
        )
    )
    assert bad.count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sort_by_score_positions(spark, folder):
    from .conftest import data_dir

    base = data_dir(folder)
    df = Q.sort_by_score(spark, base)
    assert_same_rows(df.drop("position"), base, S.COMPANY_RANKING_SQL)
    rows = df.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    scores = [r.bayesian_average for r in rows]
    present = [s for s in scores if s is not None]
    assert present == sorted(present, reverse=True)
    assert all(s is None for s in scores[len(present):])


def test_locality_ranks_with_a_hot_locality(spark):
    rng = random.Random(3)
    rows = [("Texas" if i % 10 else None, "Dallas" if i % 7 else None, rng.choice([None, *(n / 8 for n in range(40))])) for i in range(3000)]
    df = spark.createDataFrame(rows, "us_state string, city string, bayesian_average double").repartition(6)
    for row in ranking.rank_by_locality(df).distinct().collect():
        own = [score for state, city, score in rows if (state, city) == (row["us_state"], row["city"]) and score is not None]
        score = row["bayesian_average"]
        assert row["rank"] == (None if score is None else 1 + sum(other > score for other in own))
