"""Reviews that look planted: copied texts, reviewers who are everywhere at once, and sudden runs of five stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.functions.keys import spread_key
from haulstat.functions.numeric import utc_day
from haulstat.functions.text import word_tokens
from haulstat.operators.history import latest_per_key
from haulstat.sources.session import materialize

SIGNS = ["copied_text", "busy_author", "five_star_run"]


def with_copied_text(rows: DataFrame, authors: int) -> DataFrame:
    """Add ``copied_text``: true if at least so many ``authors`` share the row's ``wording``, else NULL; drops ``wording``."""
    copied = rows.where("wording is not null").groupBy("wording").agg(F.count_distinct("author_id").alias("n"))
    found = copied.where(F.col("n") >= authors).select("wording", F.lit(True).alias("copied_text"))
    return rows.withColumn("wording", spread_key("wording", "review_id")).join(found, "wording", "left").drop("wording")


def suspicious_reviews(
    reviews: DataFrame, *, min_words: int = 20, authors: int = 2, companies_a_day: int = 3, run: int = 5, times_usual: float = 5.0
) -> DataFrame:
    """Reviews with at least one sign of being planted, and how many ``signs`` each has.

    * ``copied_text``: the same words in the same order, ``min_words`` or more, by at least so many ``authors``.  Short praise repeats by chance.
    * ``busy_author``: the reviewer wrote about ``companies_a_day`` or more companies on one UTC day.
    * ``five_star_run``: the company got ``run`` or more five-star reviews that day, and over ``times_usual`` as many as on its average day
      between its first and last review.

    Each review counts once, by its latest scrape.  Missing texts, authors and companies are no sign.  Groups are counted inside each task
    first, and only those that are a sign are joined back, so a text or company with very many reviews is never gathered.
    """
    columns = ["review_id", "google_id", "author_id", "review_rating", "review_text", "review_datetime_utc", "scraped_at"]
    words = word_tokens("review_text")
    rows = materialize(
        latest_per_key(reviews.select(*columns), "review_id", "scraped_at").select(
            "review_id",
            "google_id",
            "author_id",
            "review_rating",
            utc_day("review_datetime_utc").alias("day"),
            F.when(F.size(words) >= min_words, F.sha2(F.array_join(words, " "), 256)).alias("wording"),
        )
    )
    busy = rows.where("author_id is not null and day is not null").groupBy("author_id", "day").agg(F.count_distinct("google_id").alias("n"))
    praise = rows.where("google_id is not null and day is not null and review_rating = 5")
    usual = praise.groupBy("google_id").agg((F.count("*") / (F.date_diff(F.max("day"), F.min("day")) + 1)).alias("a_day"))
    runs = praise.groupBy("google_id", "day").agg(F.count("*").alias("n")).where(F.col("n") >= run).join(usual, "google_id")

    flagged = (
        with_copied_text(rows, authors)
        .join(busy.where(F.col("n") >= companies_a_day).select("author_id", "day", F.lit(True).alias("busy_author")), ["author_id", "day"], "left")
        .join(runs.where(F.col("n") > times_usual * F.col("a_day")).select("google_id", "day", F.lit(True).alias("in_run")), ["google_id", "day"], "left")
        .withColumn("five_star_run", F.col("in_run") & (F.col("review_rating") == 5))
    )
    signs = [F.coalesce(sign, F.lit(False)).alias(sign) for sign in SIGNS]
    found = flagged.select("review_id", "google_id", "author_id", *signs)
    return found.withColumn("signs", sum(F.col(sign).cast("int") for sign in SIGNS)).where("signs > 0")
