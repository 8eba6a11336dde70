"""Current-state tables built from dated batches, the newest row per key winning.

Each batch is a partition of a Parquet folder, named by a column of the rows such as the day of a scrape.  A batch
that arrives again replaces its own partition, so merging it twice changes nothing, and a backfill of many batches is a
single write.  The current table is one aggregation over the stored batches, which Spark combines inside each
task first.  The order of arrival doesn't matter: a late batch never overrides newer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from haulstat.operators.history import latest_per_key
from haulstat.sources.tables import read_if_present

BATCH = "merge_batch"


def _with_batch(schema: StructType) -> StructType:
    return StructType([*schema, StructField(BATCH, StringType())])


def pending_batches(rows: DataFrame, path: str, batch: Column) -> DataFrame:
    """Rows whose batch isn't stored under ``path`` yet: what a run that stopped part-way still has to merge.

    A partition appears whole or not at all, so a stored batch is complete.
    """
    stored = read_if_present(rows.sparkSession, path, _with_batch(rows.schema))
    if stored is None:
        return rows
    name = F.coalesce(batch.cast("string"), F.lit(""))
    return rows.join(stored.select(F.coalesce(BATCH, F.lit("")).alias(BATCH)).distinct(), name == F.col(BATCH), "left_anti")


def merge_batches(rows: DataFrame, path: str, batch: Column) -> None:
    """Store each batch of ``rows`` whole, in place of an earlier delivery of the same batch."""
    named = rows.withColumn(BATCH, batch.cast("string"))
    writer = named.hint("rebalance", BATCH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BATCH).parquet(path)


def current_rows(spark: SparkSession, path: str, schema: StructType, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key from all stored batches: that with the greatest ``order``."""
    return latest_per_key(spark.read.schema(_with_batch(schema)).parquet(path).drop(BATCH), key, order)
