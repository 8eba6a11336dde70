"""Themes of reviews: the words and two-word phrases that reviews of one star rating use more than others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstat.functions.numeric import utc_day
from haulstat.functions.text import has_text
from haulstat.operators.history import latest_per_key
from haulstat.sources.session import materialize

# What separates phrases: anything but letters, apostrophes and white space.
PHRASE_GAP = r"(?U)[^\p{L}'\s]+"
WHITE_SPACE = r"(?U)\s+"


def text_terms(text: str) -> Column:
    """Distinct lower-cased words of a text, and distinct pairs of words with only white space between, joined by a space."""

    def words(phrase: Column) -> Column:
        return F.array_remove(F.split(F.lower(phrase), WHITE_SPACE), "")

    def pairs(phrase: Column) -> Column:
        following = F.slice(phrase, 2, F.greatest(F.size(phrase) - 1, F.lit(0)))
        return F.zip_with(phrase, following, lambda left, right: F.concat(left, F.lit(" "), right))  # NULL for the last word

    phrases = F.transform(F.split(text, PHRASE_GAP), words)
    every = F.concat(F.flatten(phrases), F.flatten(F.transform(phrases, pairs)))
    return F.array_except(every, F.array(F.lit(None).cast("string")))


def kept_terms(counted: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Rows of ``counted`` whose ``term`` holds neither a stop word of any language nor a word of one character."""
    kept = counted
    for part in (1, 2):
        word = F.split_part("term", F.lit(" "), F.lit(part))
        listed = stop_words.select(F.lower("word").alias("word")).distinct()
        kept = kept.where(F.length(word) != 1).join(listed, word == F.col("word"), "left_anti")
    return kept


def rating_themes(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """For each ``review_rating`` and term: ``reviews`` that hold it, their ``share`` of that rating, and ``lift``.

    A lift above 1 marks a theme: the term's share among reviews of this rating, over its share among all reviews.  Each
    review counts once, by its latest scrape, if it has stars and text.  Terms are counted before stop words are taken out, so
    that the counts combine inside each task and no review is joined to a word list.
    """
    used = latest_per_key(reviews.select("review_id", "scraped_at", "review_rating", "review_text"), "review_id", "scraped_at").where(
        F.col("review_rating").isNotNull() & has_text("review_text")
    )
    # A null term stands for the review itself, so one pass counts terms and reviews.
    terms = used.select("review_rating", F.explode(F.concat(F.array(F.lit(None).cast("string")), text_terms("review_text"))).alias("term"))
    # Stored, since both the sizes and the shares read the counts: texts are taken apart once.
    counted = materialize(terms.groupBy("review_rating", "term").agg(F.count("*").alias("reviews")), "themes")
    over_ratings = F.sum("reviews").over(Window.partitionBy("term"))  # a row for each rating
    counted = counted.withColumn("everywhere", over_ratings)
    sizes = counted.where("term is null").select("review_rating", F.col("reviews").alias("rating_size"), F.col("everywhere").alias("all_size"))
    shares = kept_terms(counted.where("term is not null"), stop_words).join(sizes, "review_rating")
    share = F.col("reviews") / F.col("rating_size")
    return shares.select("review_rating", "term", "reviews", share.alias("share"), (share / (F.col("everywhere") / F.col("all_size"))).alias("lift"))


def theme_trend(reviews: DataFrame, stop_words: DataFrame) -> DataFrame:
    """For each UTC quarter and term: ``reviews`` with 1 or 2 stars that hold it, their ``share``, and the share a quarter before.

    A share above ``share_before`` marks a growing theme.  A term that the quarter before lacks had a share of 0; without any such
    review in the quarter before it is NULL.  Each review counts once, by its latest scrape, if it has text and a time.
    """
    columns = ["review_id", "scraped_at", "review_rating", "review_text", "review_datetime_utc"]
    current = latest_per_key(reviews.select(*columns), "review_id", "scraped_at")
    used = current.where(F.col("review_rating").isin(1, 2) & has_text("review_text") & F.col("review_datetime_utc").isNotNull())
    # A null term stands for the review itself, so one pass counts terms and reviews.
    every = F.explode(F.concat(F.array(F.lit(None).cast("string")), text_terms("review_text"))).alias("term")
    terms = used.select(F.trunc(utc_day("review_datetime_utc"), "quarter").alias("quarter"), every)
    counted = materialize(terms.groupBy("quarter", "term").agg(F.count("*").alias("reviews")), "themes")
    by_quarter = Window.partitionBy("term").orderBy("quarter")  # a row for each quarter
    follows = F.lag("quarter").over(by_quarter) == F.add_months("quarter", -3)
    counted = counted.withColumn("before", F.when(follows, F.lag("reviews").over(by_quarter)))
    sizes = counted.where("term is null").select("quarter", F.col("reviews").alias("size"), F.col("before").alias("size_before"))
    shares = kept_terms(counted.where("term is not null"), stop_words).join(sizes, "quarter")
    return shares.select(
        "quarter",
        "term",
        "reviews",
        (F.col("reviews") / F.col("size")).alias("share"),
        (F.coalesce("before", F.lit(0)) / F.col("size_before")).alias("share_before"),
    )
