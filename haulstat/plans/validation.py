"""Validation of loaded tables: rows that other jobs may read go to clean tables, all others to a quarantine with the reason."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.sources import tables as T
from haulstat.sources.session import materialize, release
from haulstat.sources.sinks import overwrite_path

BLOCK = 65_536
OUTCOMES = ("accepted", "null_key", "orphan_key", "repeat")

# Key column of each source table, and the table that must hold the key.
TABLE_KEYS = {
    T.PROFILES: ("google_id", T.PROFILES),
    T.REVIEWS: ("google_id", T.PROFILES),
    T.REGISTRY: ("usdot_num", T.REGISTRY),
    T.SNAPSHOTS: ("usdot_num", T.REGISTRY),
    T.SAFETY: ("usdot_num", T.REGISTRY),
    T.COMPLAINTS: ("usdot_num", T.REGISTRY),
}


def judged_rows(table: DataFrame, key: str, known: DataFrame | None) -> DataFrame:
    """Each distinct row of ``table`` as struct ``row``, with its ``outcome`` and how many ``copies`` of the row have it.

    ``known`` holds the keys that exist, or is None if the table itself defines them.  Nulls count as equal to nulls and
    NaN to NaN.  Copies combine inside each task before they are shuffled.
    """
    distinct = table.groupBy(*table.columns).agg(F.count("*").alias("copies")).select(F.struct(*table.columns).alias("row"), "copies")
    found = F.lit(True)
    if known is not None:
        keys = known.where(F.col(key).isNotNull()).select(F.col(key).alias("known")).distinct()
        distinct, found = distinct.join(keys, F.col("row")[key] == F.col("known"), "left"), F.col("known").isNotNull()
    bad = F.when(F.col("row")[key].isNull(), "null_key").when(~found, "orphan_key")
    first = F.struct(F.coalesce(bad, F.lit("accepted")).alias("outcome"), F.when(bad.isNull(), 1).otherwise(F.col("copies")).alias("copies"))
    rest = F.when(bad.isNull() & (F.col("copies") > 1), F.struct(F.lit("repeat").alias("outcome"), (F.col("copies") - 1).alias("copies")))
    return distinct.select("row", F.inline(F.array_compact(F.array(first, rest))))


def validated_load(tables: Mapping[str, DataFrame], root: str, keys: Mapping[str, tuple[str, str]] = TABLE_KEYS) -> DataFrame:
    """Split each of ``tables`` into ``<root>/clean/<table>`` and ``<root>/quarantine/<table>``, both replaced by a rerun.

    Returns, for each table, ``rows_read`` and the rows with each outcome: a null key, a key that its parent table lacks, a further copy
    of a whole row, or accepted.  The first that applies counts.  Quarantined rows carry their ``outcome``.
    """

    def split(name: str) -> DataFrame:
        key, parent = keys[name]
        judged = materialize(judged_rows(tables[name], key, None if parent == name else tables[parent]), "judged")
        # In two steps, as a row can have more copies than an array holds.
        blocks = judged.where("outcome <> 'accepted'").withColumn("block", F.explode(F.expr(f"sequence(0L, (copies - 1) div {BLOCK})")))
        copies = blocks.select("row", "outcome", F.explode(F.expr(f"sequence(1L, least({BLOCK}, copies - block * {BLOCK}))")))
        overwrite_path(judged.where("outcome = 'accepted'").select("row.*"), f"{root}/clean/{name}")
        overwrite_path(copies.select("row.*", "outcome"), f"{root}/quarantine/{name}")
        return judged

    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        stored = dict(zip(tables, pool.map(split, tables), strict=True))
    each = [
        judged.agg(*[F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("copies"))), F.lit(0)).alias(outcome) for outcome in OUTCOMES])
        .select(F.lit(name).alias("table_name"), sum(map(F.col, OUTCOMES)).alias("rows_read"), *OUTCOMES)
        for name, judged in stored.items()
    ]
    found = materialize(reduce(DataFrame.unionByName, each), "outcomes")
    release(*stored.values())
    return found
