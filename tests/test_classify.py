"""Classifiers: chunked classification against its model, star prediction by held-out quality."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulstat.operators import classify
from haulstat.plans import queries as Q


def _position_model(pieces: pd.Series) -> pd.DataFrame:
    # A made-up model: pieces starting with "a" are "5 stars" at 0.9, others "1 star" at 0.5.
    first = pieces.str.startswith("a")
    return pd.DataFrame({"label": first.map({True: "5 stars", False: "1 star"}), "confidence": first.map({True: 0.9, False: 0.5})})


def test_first_chunk_label_and_mean_confidence(spark):
    rows = [("r1", "a" * 512 + "b" * 10), ("r2", "b" * 600), ("r3", ""), ("r4", None), ("r1", "a" * 5)]
    df = spark.createDataFrame(rows, "review_id string, review_text string")
    got = sorted((r.review_id, r.label, r.confidence, r.chunks) for r in classify.classify_chunked(df, _position_model).collect())
    assert got == [("r1", "5 stars", 0.7, 2), ("r1", "5 stars", 0.9, 1), ("r2", "1 star", 0.5, 2)]


def test_labels_stay_with_their_review_after_a_shuffle(spark):
    rows = [(f"a{i}" if i % 2 else f"b{i}", ("a" if i % 2 else "b") * (i + 1)) for i in range(600)]
    df = spark.createDataFrame(rows, "review_id string, review_text string").repartition(7)
    found = classify.classify_chunked(df, _position_model).collect()
    assert len(found) == 600 and all((r.label == "5 stars") == r.review_id.startswith("a") for r in found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_star_classifier_beats_baselines_on_held_out_reviews(spark, folder):
    from .conftest import data_dir

    base = data_dir(folder)
    predicted = Q.review_star_classifier(spark, base)
    reviews = spark.read.parquet(f"{base}/customer_reviews.parquet").where("review_text IS NOT NULL AND review_text != ''")
    labels = reviews.groupBy("review_id").agg(F.max_by("review_rating", "scraped_at").alias("y"))
    assert predicted.count() == labels.count()
    joined = predicted.join(labels, "review_id").where(F.col("y").isNotNull())
    train, held = joined.where(~F.col("is_holdout")), joined.where(F.col("is_holdout"))
    majority = train.groupBy("y").count().orderBy(F.desc("count"), "y").first()[0]
    mean = round(train.agg(F.avg("y")).first()[0])
    m = held.agg(
        F.avg((F.col("predicted_rating") == F.col("y")).cast("double")).alias("acc"),
        F.avg((F.col("y") == majority).cast("double")).alias("base_acc"),
        F.avg(F.abs(F.col("predicted_rating") - F.col("y"))).alias("mae"),
        F.avg(F.abs(F.lit(mean) - F.col("y"))).alias("base_mae"),
    ).first()
    assert m.acc >= m.base_acc + 0.05
    assert m.mae < m.base_mae
    share = predicted.agg(F.avg(F.col("is_holdout").cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def test_star_classifier_is_repeatable(spark, sf001):
    a = {(r.review_id, r.predicted_rating) for r in Q.review_star_classifier(spark, sf001).collect()}
    b = {(r.review_id, r.predicted_rating) for r in Q.review_star_classifier(spark, sf001).collect()}
    assert a == b
