"""Streaming versions of the rollups.

Each job takes a streaming DataFrame (for example ``spark.readStream`` over a
folder that receives files), an output location and a checkpoint location.
Progress and operator state live in the checkpoint, so a restart resumes after
the last committed micro-batch and counts no row twice.  Results are written
in ``foreachBatch`` as a full replacement of the output after every
micro-batch (for aggregates whose state is one row per group) or added as a
partition of the output (for the dedup).  ``run`` drains the source with an
available-now trigger and returns the output read back.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from haulstat.functions.numeric import nan_to_null, utc_day
from haulstat.functions.text import has_text
from haulstat.operators import sentiment
from haulstat.operators.history import earliest_per_key
from haulstat.sources.tables import read_if_present


def _replace_each_batch(result: DataFrame, output: str, checkpoint: str) -> None:
    """Write the complete result of every micro-batch over ``output``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    q = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def review_stream_rollup(reviews: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Per google_id (NULL its own group): largest review count and mean non-NaN rating, kept current."""
    rolled = reviews.groupBy("google_id").agg(
        F.max("reviews").alias("number_of_reviews"),
        F.avg(nan_to_null("rating")).alias("rating"),
    )
    _replace_each_batch(rolled, output, checkpoint)
    return reviews.sparkSession.read.parquet(output)


def review_stream_sentiment(
    reviews: DataFrame, lexicon: DataFrame, intensifiers: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Graded polarity of arriving reviews, summed per company and smoothed with the current priors after each batch.

    Every micro-batch is scored once and stored as sums per company under ``<output>/sums``, in a partition that a repeat
    of the batch replaces.  ``<output>/companies`` holds the result.
    """
    spark, sums, companies = reviews.sparkSession, f"{output}/sums", f"{output}/companies"

    def score(batch: DataFrame, batch_id: int) -> None:
        texts = batch.where(has_text("review_text") & F.col("google_id").isNotNull()).select("google_id", "review_text")
        scored = sentiment.with_review_polarity(texts, lexicon, intensifiers)
        added = scored.groupBy("google_id").agg(F.sum("polarity").alias("total"), F.count("polarity").alias("scored"))
        added.write.mode("overwrite").parquet(f"{sums}/batch={batch_id}")
        stored = spark.read.schema("google_id string, total double, scored long").parquet(sums).groupBy("google_id")
        means = stored.agg((F.sum("total") / F.sum("scored")).alias("avg_sentiment_score"), F.sum("scored").alias("num_evaluations"))
        sentiment.smoothed_sentiment(means).write.mode("overwrite").parquet(companies)

    query = reviews.writeStream.foreachBatch(score).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(companies)


def review_daily_counts(reviews: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Reviews and mean stars per (google_id, UTC day of writing), however late a row arrives.

    The state holds one row per output row, so no day is ever closed.
    """
    timed = reviews.where(F.col("google_id").isNotNull() & F.col("review_datetime_utc").isNotNull())
    daily = timed.groupBy("google_id", utc_day("review_datetime_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_rating").alias("avg_stars")
    )
    spark = reviews.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("google_id", "day", "reviews", "avg_stars")
        rows = rows.withColumn("_batch", F.lit(batch_id))
        rows.write.mode("overwrite").parquet(f"{output}/_updates/batch={batch_id}")

    q = (
        daily.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    updates = spark.read.parquet(f"{output}/_updates")
    latest = updates.groupBy("google_id", "day").agg(F.max_by(F.struct("reviews", "avg_stars"), "batch").alias("v"))
    return latest.select("google_id", "day", "v.reviews", "v.avg_stars")


def complaint_stream_counts(complaints: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Running complaints, open complaints and last filing per (usdot_num, category)."""
    counts = complaints.groupBy("usdot_num", "category").agg(
        F.count(F.lit(1)).alias("complaints"),
        F.count(F.when(F.col("status") == "Open", 1)).alias("open_complaints"),
        F.max("filed_at").alias("last_filed"),
    )
    _replace_each_batch(counts, output, checkpoint)
    return complaints.sparkSession.read.parquet(output)


def review_stream_dedup(reviews: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Pass each review_id on once, its first-arriving copy (smallest scraped_at of its first batch).

    A micro-batch is reduced to one row per review_id, and ids that other batches stored are left out.  What is
    left becomes a partition of the output named by the stream and the batch, so that a batch applied again after a
    stop replaces its own rows only.
    """
    spark = reviews.sparkSession
    stored_schema = StructType([*reviews.schema, StructField("stream", LongType()), StructField("batch", LongType())])
    stream = zlib.crc32(checkpoint.encode())

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = earliest_per_key(batch, "review_id", "scraped_at")
        stored = read_if_present(spark, output, stored_schema)
        if stored is not None:
            others = stored.where((F.col("stream") != stream) | (F.col("batch") != batch_id))
            fresh = fresh.join(others.select("review_id"), "review_id", "left_anti").select(*reviews.columns)
        named = fresh.withColumns({"stream": F.lit(stream).cast("long"), "batch": F.lit(batch_id).cast("long")})
        writer = named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("stream", "batch").parquet(output)

    q = reviews.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return spark.read.schema(stored_schema).parquet(output).select(*reviews.columns)
