"""Classifiers over review text: a caller-supplied chunk model and a learned star rating."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.functions.text import has_text, word_and_bang_tokens
from haulstat.operators.history import latest_per_key
from haulstat.operators.sentiment import NEGATORS, chunk_text, graded_hit_rows, with_multilingual_polarity
from haulstat.sources.session import materialize

ChunkModel = Callable[[pd.Series], pd.DataFrame]
"""Maps a batch of text pieces to a frame with columns ``label`` and ``confidence``."""


def classify_chunked(df: DataFrame, model: ChunkModel, id_column: str = "review_id", text: str = "review_text", size: int = 512) -> DataFrame:
    """Label of the first chunk and mean confidence over all chunks, per row with text.

    The model runs once per chunk, in Arrow batches; rows are regrouped by a
    per-row id that travels with ``id_column``, so repeated input rows stay separate.
    """
    row = F.struct(F.monotonically_increasing_id().alias("number"), F.col(id_column).alias("id"))
    rows = df.where(has_text(text)).select(row.alias("_row"), text)
    chunks = chunk_text(rows, "_row", text, size)

    def predict(pieces: pd.Series) -> pd.DataFrame:
        out = model(pieces)
        return pd.DataFrame({"label": out["label"].astype(str), "confidence": out["confidence"].astype(float)})

    udf = F.pandas_udf(predict, "label string, confidence double")
    scored = chunks.withColumn("p", udf("chunk"))
    per_row = scored.groupBy("_row").agg(
        F.min_by("p.label", "chunk_index").alias("label"),
        F.avg("p.confidence").alias("confidence"),
        F.count(F.lit(1)).cast("int").alias("chunks"),
    )
    return per_row.select(F.col("_row.id").alias(id_column), "label", "confidence", "chunks")


def punctuation_model(pieces: pd.Series) -> pd.DataFrame:
    """A small deterministic model for checks and demos: ``shouting`` when a piece has
    more ``!`` than ``.``, else ``calm``; confidence is the share of letters that are
    upper-case (0.5 for pieces without letters)."""
    bangs = pieces.str.count("!")
    stops = pieces.str.count(r"\.")
    letters = pieces.str.count(r"[^\W\d_]")
    upper = pieces.str.count(r"[A-Z]")
    label = (bangs > stops).map({True: "shouting", False: "calm"})
    conf = (upper / letters.where(letters > 0)).fillna(0.5)
    return pd.DataFrame({"label": label, "confidence": conf})


HOLDOUT_BUCKETS = 5
FEATURES = ["graded", "signed", "has_sign", "tokens", "bangs", "negators", "positive_hits", "negative_hits", "lowest_hit", "highest_hit"]


def star_features(reviews: DataFrame, lexicon: DataFrame, intensifiers: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Text features of each review, one row per ``review_id``: both polarity scores and simple token counts."""
    signed = with_multilingual_polarity(reviews, lexicon, stop_words, out="sign_polarity")
    hits = graded_hit_rows(reviews, ["review_id"], lexicon, intensifiers).groupBy("review_id").agg(
        F.avg("v").alias("graded"),
        F.count_if(F.col("v") > 0).cast("double").alias("positive_hits"),
        F.count_if(F.col("v") < 0).cast("double").alias("negative_hits"),
        F.min("v").alias("lowest_hit"),
        F.max("v").alias("highest_hit"),
    )
    found = signed.join(hits, "review_id", "left").withColumn("_toks", word_and_bang_tokens("review_text"))
    toks = F.col("_toks")
    return found.select(
        *signed.columns,
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in hits.columns[1:]],
        F.coalesce("sign_polarity", F.lit(0.0)).alias("signed"),
        F.col("sign_polarity").isNotNull().cast("double").alias("has_sign"),
        F.size(toks).cast("double").alias("tokens"),
        F.size(F.filter(toks, lambda t: t == "!")).cast("double").alias("bangs"),
        F.size(F.filter(toks, lambda t: t.isin(*NEGATORS) | t.endswith("n't"))).cast("double").alias("negators"),
    )


def star_classifier(
    reviews: DataFrame, lexicon: DataFrame, intensifiers: DataFrame, stop_words: DataFrame, seed: int = 7
) -> DataFrame:
    """Predict each review's stars (1-5) from its text; a fifth of review ids is held out.

    Rows: the latest scrape of each review with text.  The hold-out is chosen
    by a hash of review_id alone.  Features are the two polarity scores of the
    text and token counts (words, ``!``, negators); the model is a random forest
    trained on labelled, non-held-out rows.  Same input and seed, same output.
    """
    current = latest_per_key(
        reviews.where(has_text("review_text")).select("review_id", "review_text", "review_rating", "scraped_at"),
        "review_id",
        "scraped_at",
    )
    data = star_features(current, lexicon, intensifiers, stop_words).withColumn(
        "is_holdout", F.pmod(F.xxhash64("review_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    )
    data = materialize(data.select("review_id", "review_rating", "is_holdout", *FEATURES))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(labelCol="label", numTrees=40, maxDepth=8, seed=seed),
        ]
    )
    train = data.where(~F.col("is_holdout") & F.col("review_rating").isNotNull()).withColumn(
        "label", F.col("review_rating").cast("double")
    )
    # Trees depend on the layout of their rows, so it must not follow the cluster's size.
    model = pipeline.fit(train.repartition(64, "review_id").sortWithinPartitions("review_id"))
    predicted = model.transform(data)
    return predicted.select(
        "review_id",
        F.least(F.lit(5), F.greatest(F.lit(1), F.col("prediction").cast("int"))).alias("predicted_rating"),
        "is_holdout",
    )
