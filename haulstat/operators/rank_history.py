"""The company ranking as it stood at the end of every past month.

A daily refresh overwrites the ranking, so who climbed and who fell is lost.  The reviews still tell it: each carries the
time it was collected.  They are reduced to one aggregate per company and month first; running totals over a
company's months then give its standing at each month's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulstat.functions.numeric import bayesian_average, nan_to_null, utc_day
from haulstat.operators.ordering import with_rank
from haulstat.sources.session import materialize


def monthly_standings(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """``month``, ``google_id``, ``rating``, ``number_of_reviews``: each reviewed company from its first month with reviews on.

    Only reviews scraped before a month's end count for it.  Months without new reviews repeat the standing before, up to the
    month of the latest review in the table.  A company is a google_id of ``profiles``, counted once.
    """
    month = F.trunc(utc_day("scraped_at"), "month")
    last = reviews.select(F.max(month)).scalar()
    added = (
        reviews.where(F.col("google_id").isNotNull())
        .groupBy("google_id", month.alias("month"))
        .agg(F.sum(nan_to_null("rating")).alias("stars"), F.count(nan_to_null("rating")).alias("rated"), F.max("reviews").alias("reviews"))
        .join(profiles.select("google_id").distinct(), "google_id", "left_semi")
    )
    # One row per company and month, so a company's window holds as many rows as the data has months.
    by_month = Window.partitionBy("google_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("last"))
    standing = added.withColumn("last", last).select(
        "google_id",
        F.try_divide(F.sum("stars").over(so_far), F.sum("rated").over(so_far)).alias("rating"),
        F.max("reviews").over(so_far).alias("number_of_reviews"),
        F.sequence("month", until, F.expr("interval 1 month")).alias("months"),
    )
    return standing.select(F.explode("months").alias("month"), "google_id", "rating", "number_of_reviews")


def ranking_history(profiles: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rank of every reviewed company at each month's end, by its Bayesian average under that month's priors.

    Ties (to six decimals) share a rank and a missing score has none.  ``rank_change`` is how many places the company climbed since
    the month before, null if it had no rank in either month.  Later reviews never change earlier months.
    """
    standings = materialize(monthly_standings(profiles, reviews), "standings")
    priors = standings.groupBy("month").agg(
        F.avg("rating").alias("prior_rating"), F.avg(F.col("number_of_reviews").cast("double")).alias("prior_count")
    )
    score = bayesian_average(F.col("prior_count"), F.col("prior_rating"), F.col("number_of_reviews"), F.col("rating"))
    # One row of priors per calendar month.
    scored = standings.join(F.broadcast(priors), "month").withColumn("bayesian_average", score).drop("prior_rating", "prior_count")
    ranked = with_rank(scored, F.round("bayesian_average", 6), ["month"])
    before = F.lag("rank").over(Window.partitionBy("google_id").orderBy("month"))
    return ranked.withColumn("rank_change", before - F.col("rank")).select(
        "month", "google_id", "rating", "number_of_reviews", "bayesian_average", "rank", "rank_change"
    )
