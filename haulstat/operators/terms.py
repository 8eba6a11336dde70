"""Term frequencies of free text, for word clouds and complaint themes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.functions.text import term_tokens


def term_counts(df: DataFrame, id_column: str, text: str, stop_words: DataFrame, lang: str = "en") -> DataFrame:
    """term, occurrences (with repetition) and documents containing it; stop words and 1-letter terms dropped.

    The stop-word list is a small bounded table joined as a left anti join;
    Spark broadcasts it by size.
    """
    terms = df.where(F.col(text).isNotNull()).select(id_column, F.explode(term_tokens(text)).alias("term"))
    terms = terms.where(F.length("term") > 1)
    stops = stop_words.where(F.col("lang") == lang).select(F.col("word").alias("term")).distinct()
    kept = terms.join(stops, "term", "left_anti")
    return kept.groupBy("term").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct(id_column).alias("complaints")
    )
