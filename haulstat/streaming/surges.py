"""Alerts as soon as complaints about one carrier pile up, from a stream of complaints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.operators.ordering import with_position

SURGE = 3
COLUMNS = "usdot_num long, complaint_id long, filed_at timestamp"


def surge_starts(complaints: DataFrame, days: int = 30) -> DataFrame:
    """Mark the complaints that start a surge (``starts``), with the time of the first of its three (``first_filed_at``).

    A complaint is part of a surge if it is the third or a later one of its carrier in ``days`` times 24 hours, by ``filed_at`` and
    ``complaint_id``; it starts one if the carrier's complaint before it isn't.  ``last`` marks the carrier's latest three.
    All rows are numbered in one order and sent to the places of their neighbours, so no carrier is gathered into one task.
    """
    placed = with_position(complaints, ["usdot_num", "filed_at", "complaint_id"], "place")
    steps = [0, 1, SURGE - 1, SURGE, -SURGE]
    sent = placed.select("*", F.explode(F.array(*map(F.lit, steps))).alias("step")).withColumn("place", F.col("place") + F.col("step"))
    row = F.struct("usdot_num", "filed_at", "complaint_id")
    met = sent.groupBy("place").agg(*[F.max(F.when(F.col("step") == step, row)).alias(f"r{i}") for i, step in enumerate(steps)])

    def filed(i: int):
        return F.when(F.col(f"r{i}.usdot_num") == F.col("r0.usdot_num"), F.unix_micros(f"r{i}.filed_at"))

    span = days * 86_400_000_000
    surging, before = filed(0) - filed(2) < span, filed(1) - filed(3) < span
    return met.where("r0 is not null").select(
        "r0.*",
        (F.coalesce(surging, F.lit(False)) & ~F.coalesce(before, F.lit(False))).alias("starts"),
        F.col("r2.filed_at").alias("first_filed_at"),
        filed(4).isNull().alias("last"),
    )


def complaint_surge_alerts(complaints: DataFrame, output: str, checkpoint: str, days: int = 30) -> DataFrame:
    """One alert for each surge of complaints about a carrier; ``complaints`` arrive by ``filed_at``, then ``complaint_id``.

    Each micro-batch is put behind the latest complaints of every carrier that the batch before stored under ``<output>/recent``; those
    too old to matter are left behind.  Alerts and latest complaints are partitions named by the batch, so a batch applied
    again after a stop replaces its own and raises no alert twice.  Complaints without a carrier or time are left out.
    """
    spark = complaints.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where("usdot_num is not null and filed_at is not null").select("usdot_num", "complaint_id", "filed_at", F.lit(True).alias("new"))
        if batch_id:
            recent = spark.read.schema(COLUMNS).parquet(f"{output}/recent/batch={batch_id - 1}")
            rows = rows.unionByName(recent.withColumn("new", F.lit(False)))
        marked = surge_starts(rows.drop("new"), days).join(rows.select("complaint_id", "new"), "complaint_id")
        # A later complaint looks back on three others, over two spans at most.
        newest = rows.select(F.max("filed_at")).scalar()
        matters = F.col("last") & (F.col("filed_at") > newest - F.make_dt_interval(days=F.lit(2 * days)))
        marked.where(matters).select("usdot_num", "complaint_id", "filed_at").write.mode("overwrite").parquet(f"{output}/recent/batch={batch_id}")
        alerts = marked.where("new and starts").select("usdot_num", "complaint_id", "filed_at", "first_filed_at")
        alerts.write.mode("overwrite").parquet(f"{output}/alerts/batch={batch_id}")

    query = complaints.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(f"{COLUMNS}, first_filed_at timestamp").parquet(f"{output}/alerts").drop("batch")
