"""Shards with the same mixture of sources, by proportional stratified interleaving.

The rows of each source are shuffled by a seed and ranked.  A row's rank as a fraction of its source says where it stands in
the whole: sorted by that fraction, every stretch of the table has the sources in proportion.  Shards of equal
length are cut from this order.  Each source starts at an offset of its own, within the distance of two of its rows, so
that sources of a single row, or of equal sizes, don't all meet at the same places.

Ranks come from sorts over ranges, so a source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.operators.ordering import with_position
from haulstat.sources.session import materialize

# Sources are sent to all tasks up to this many.
BROADCAST_ROWS = 1_000_000


def assign_shards(docs: DataFrame, shards: int, *, source: str = "source", keys: tuple[str, ...] = ("doc_id",), seed: int = 0) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (place in the shard, from 0, without gaps) added.

    Sizes of shards differ by one row at most; a source's rows in them differ by a few at most, however large it is.  A null
    source is a source of its own.  Rows are shuffled by a hash of ``keys``: reruns agree, but for the order of rows equal in
    all of them.  Every row is kept, repeated ones too.  Columns of these names are replaced.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), F.xxhash64(F.lit(seed), *keys).alias("shuffled"))
    ranked = with_position(rows, [F.col("source"), F.col("shuffled")], "place")
    sources = materialize(ranked.groupBy(F.col("source").alias("name")).agg(F.min("place").alias("first"), F.count("*").alias("size")), "sources")
    known = sources.agg(F.count("*").alias("count"), F.coalesce(F.sum("size"), F.lit(0)).alias("rows")).first()
    each = F.broadcast(sources) if known["count"] <= BROADCAST_ROWS else sources
    offset = F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(1 << 20)) / (1 << 20)
    fraction = (F.col("place") - F.col("first") + offset) / F.col("size")
    mixed = ranked.join(each, F.col("source").eqNullSafe(F.col("name"))).select("row", fraction.alias("fraction"), "shuffled")
    placed = with_position(mixed, [F.col("fraction"), F.col("shuffled")], "place").withColumn("place", F.col("place") - 1)
    total = max(known["rows"], 1)
    cut = placed.withColumn("shard", F.expr(f"int(place * {shards} div {total})"))
    start = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    kept = [F.col("row")[column].alias(column) for column in docs.columns if column not in ("shard", "slot")]
    return cut.select(*kept, "shard", (F.col("place") - start).alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write each shard to its own new subfolder of ``folder``, its files in order of ``slot``; large shards get several files."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
