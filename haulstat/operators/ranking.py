"""Company ranking by a Bayesian average of ratings.

A company's mean rating ``R`` over ``v`` reviews is shrunk toward the
table-wide prior ``m`` by the weight ``C`` (the mean review count):
``(C*m + v*R) / (C + v)``.  A few perfect reviews therefore rank below many
good ones.  The priors are scalar subqueries, evaluated once and folded into
the projection; no join to a priors table and no ``collect`` is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstat.functions.numeric import bayesian_average, nan_to_null, utc_day
from haulstat.operators.ordering import with_rank
from haulstat.sources.session import materialize

PROFILE_COLUMNS = ["google_id", "name", "type", "category", "us_state", "city"]
RANKING_COLUMNS = PROFILE_COLUMNS + ["rating", "number_of_reviews", "bayesian_average"]


def review_rollup(reviews: DataFrame) -> DataFrame:
    """One row per google_id (NULL its own group): largest review count, mean rating.

    ``rating`` and ``reviews`` repeat on every review row of a company, so the
    count is the maximum, not the number of rows.  NaN ratings are skipped.
    The aggregate combines map-side, so a company holding a large share of the
    rows costs no more than any other.
    """
    return reviews.groupBy("google_id").agg(
        F.max("reviews").alias("number_of_reviews"),
        F.avg(nan_to_null("rating")).alias("rating"),
    )


def join_review_rollup(profiles: DataFrame, rollup: DataFrame) -> DataFrame:
    """Inner join of profile rows to the rollup; repeated profile rows repeat."""
    return profiles.select(*PROFILE_COLUMNS).join(rollup, "google_id", "inner").select(
        *PROFILE_COLUMNS, "rating", "number_of_reviews"
    )


def global_priors(rated: DataFrame, rating: str = "rating", count: str = "number_of_reviews") -> DataFrame:
    """One row: unweighted means of the rating and of the count, each skipping NULLs."""
    return rated.agg(
        F.avg(rating).alias("prior_rating"),
        F.avg(F.col(count).cast("double")).alias("prior_count"),
    )


def with_bayesian_average(
    rated: DataFrame,
    rating: str = "rating",
    count: str = "number_of_reviews",
    out: str = "bayesian_average",
) -> DataFrame:
    """Add ``out`` = Bayesian average of ``rating`` over ``count`` with table-wide priors.

    ``rated`` is read twice (priors, then scores), so callers pass a
    materialized company-grain table rather than a plan over raw reviews.
    """
    priors = global_priors(rated, rating, count).select(
        F.struct("prior_rating", "prior_count").alias("p")
    ).scalar()
    with_priors = rated.withColumn("_priors", priors)
    m = F.col("_priors.prior_rating")
    c = F.col("_priors.prior_count")
    return with_priors.withColumn(out, bayesian_average(c, m, F.col(count), F.col(rating))).drop("_priors")


def company_ranking(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed companies with their Bayesian score, best first (NULL scores last)."""
    joined = materialize(join_review_rollup(profiles, review_rollup(reviews)))
    return with_bayesian_average(joined).select(*RANKING_COLUMNS)


def sorted_ranking(ranking: DataFrame) -> DataFrame:
    """Presentation order of the ranking: best score first, NULL scores last."""
    return ranking.orderBy(F.desc_nulls_last("bayesian_average"), F.asc_nulls_last("google_id"))


def rollup_with_bayesian(reviews: DataFrame) -> DataFrame:
    """Bayesian score per reviewed google_id with priors over all companies (no profile join)."""
    rollup = materialize(review_rollup(reviews).where(F.col("google_id").isNotNull()))
    return with_bayesian_average(rollup).select("google_id", "rating", "number_of_reviews", "bayesian_average")


def rank_by_locality(ranking: DataFrame, k: int | None = None) -> DataFrame:
    """Rank within each (us_state, city): 1 + rows of the locality with a strictly greater score.

    Ties share a rank; a NULL score gets a NULL rank; with ``k`` only ranks up to ``k`` are kept.  NULL
    localities are localities of their own.
    """
    ranked = with_rank(ranking, F.col("bayesian_average"), ["us_state", "city"])
    return ranked if k is None else ranked.where(F.col("rank") <= k)


def locality(spark: SparkSession, us_state: str, city: str | None = None) -> DataFrame:
    """A one-row locality selector; a NULL city selects the whole state."""
    return spark.createDataFrame([(us_state, city)], "us_state string, city string")


def _locality_match(ranking: DataFrame, selector: DataFrame) -> Column:
    return (ranking["us_state"] == selector["_sel_state"]) & (
        selector["_sel_city"].isNull() | (ranking["city"] == selector["_sel_city"])
    )


def filter_locality(ranking: DataFrame, selector: DataFrame) -> DataFrame:
    """Ranking rows of the selected localities; exact text equality, NULL never matches.

    ``selector`` has columns (us_state, city); its city may be NULL to select a
    whole state.  Filter after scoring so the priors stay global.
    """
    sel = selector.select(F.col("us_state").alias("_sel_state"), F.col("city").alias("_sel_city"))
    return ranking.join(sel, _locality_match(ranking, sel), "left_semi")


def locality_top_companies(ranking: DataFrame, selector: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best companies of each selected locality, ties at the boundary kept."""
    sel = selector.select(F.col("us_state").alias("_sel_state"), F.col("city").alias("_sel_city"))
    chosen = ranking.where(F.col("bayesian_average").isNotNull()).join(
        sel, _locality_match(ranking, sel), "inner"
    )
    w = Window.partitionBy("_sel_state", "_sel_city").orderBy(F.desc("bayesian_average"))
    return (
        chosen.withColumn("rank", F.rank().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("rank", "google_id", "name", "city", "rating", "number_of_reviews", "bayesian_average")
    )


def busiest_company(reviews: DataFrame) -> DataFrame:
    """One row: the google_id with the most review rows, ties to the smallest id."""
    return (
        reviews.where(F.col("google_id").isNotNull())
        .groupBy("google_id")
        .agg(F.count(F.lit(1)).alias("review_rows"))
        .orderBy(F.desc("review_rows"), F.asc("google_id"))
        .limit(1)
        .select("google_id")
    )


def busiest_company_locality(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Locality (us_state, city) of the most-reviewed company's first scraped profile row."""
    top = busiest_company(reviews)
    return (
        profiles.join(top, "google_id", "left_semi")
        .orderBy(F.asc("scraped_at"), F.asc_nulls_last("us_state"), F.asc_nulls_last("city"))
        .limit(1)
        .select("us_state", "city")
    )


def rating_drift(reviews: DataFrame) -> DataFrame:
    """Per company and UTC month of scraping: mean company rating (NaN skipped), largest review count, rows.

    ``rating`` and ``reviews`` are company-level values as of each scrape, so
    their path over scrape months shows how a company's standing moves.  One
    aggregation, combined map-side.
    """
    return (
        reviews.where(F.col("google_id").isNotNull())
        .groupBy("google_id", F.trunc(utc_day("scraped_at"), "month").alias("month"))
        .agg(
            F.avg(nan_to_null("rating")).alias("rating"),
            F.max("reviews").alias("number_of_reviews"),
            F.count(F.lit(1)).alias("review_rows"),
        )
    )
