"""Current-state and history views of tables that receive repeated scrapes or snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.operators.ordering import with_position


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """One row per key: all columns of its row with the greatest ``order`` value.

    Written as ``max_by`` over a struct of the row, which Spark aggregates
    map-side first: a key with very many rows is reduced inside each task before
    the shuffle, so no key is ever gathered whole into one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(row, F.col(order)).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


def earliest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: all columns of its row with the smallest ``order`` value."""
    rest = [c for c in df.columns if c != key]
    row = F.struct(*[F.col(c) for c in rest])
    return (
        df.groupBy(key)
        .agg(F.min_by(row, F.col(order)).alias("_row"))
        .select(key, *[F.col(f"_row.{c}").alias(c) for c in rest])
        .select(*df.columns)
    )


def validity_history(
    df: DataFrame, key: str, date: str, attributes: Sequence[str]
) -> DataFrame:
    """Validity intervals of ``attributes`` per ``key`` from dated snapshots.

    Consecutive snapshots (by ``date``) with null-safe-equal attributes form one
    version; a version that recurs after a different one starts a new row.
    ``valid_to`` is the first date of the next version, NULL for the current one.

    Snapshots are numbered in one global (key, date) order by a distributed
    sort, so each snapshot finds its predecessor by an equi-join on position - 1
    and each version start its successor the same way.  No key's snapshots are
    ever gathered into one task, however many a key has.
    """
    attrs = list(attributes)
    snaps = df.select(key, date, *attrs).dropDuplicates([key, date])
    numbered = with_position(snaps, [F.asc(key), F.asc(date)], "_pos")
    prev = numbered.select(
        (F.col("_pos") + 1).alias("_pos"),
        F.col(key).alias("_prev_key"),
        *[F.col(a).alias(f"_prev_{a}") for a in attrs],
    )
    joined = numbered.join(prev, "_pos", "left")
    same = F.coalesce(F.col("_prev_key") == F.col(key), F.lit(False))
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(f"_prev_{a}"))
    starts = joined.where(~same).select(key, date, *attrs)
    ordered = with_position(starts, [F.asc(key), F.asc(date)], "_pos")
    following = ordered.select((F.col("_pos") - 1).alias("_pos"), F.col(key).alias("_next_key"), F.col(date).alias("_next_date"))
    versions = ordered.join(following, "_pos", "left")
    valid_to = F.when(F.col("_next_key") == F.col(key), F.col("_next_date"))
    return versions.select(
        key,
        *attrs,
        F.col(date).alias("valid_from"),
        valid_to.alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def carrier_overview(
    registry: DataFrame, snapshots: DataFrame, safety: DataFrame, complaints: DataFrame
) -> DataFrame:
    """Each registered carrier with its latest snapshot, latest safety record and complaint count."""
    snap = snapshots.groupBy("usdot_num").agg(
        F.max_by(F.struct("snapshot_date", "operating_status"), "snapshot_date").alias("s")
    )
    safe = safety.groupBy("usdot_num").agg(
        F.max_by(F.struct("safety_rating", "vehicle_inspections", "vehicle_oos"), "updated_at").alias("f")
    )
    comp = complaints.where(F.col("usdot_num").isNotNull()).groupBy("usdot_num").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    return (
        registry.select("usdot_num", "legal_name", "phy_state")
        .join(snap, "usdot_num", "left")
        .join(safe, "usdot_num", "left")
        .join(comp, "usdot_num", "left")
        .select(
            "usdot_num",
            "legal_name",
            "phy_state",
            F.col("s.snapshot_date").alias("latest_snapshot_date"),
            F.col("s.operating_status").alias("operating_status"),
            F.col("f.safety_rating").alias("safety_rating"),
            F.col("f.vehicle_inspections").alias("vehicle_inspections"),
            F.col("f.vehicle_oos").alias("vehicle_oos"),
            F.coalesce(F.col("complaints"), F.lit(0)).cast("bigint").alias("complaints"),
        )
    )


def _rate(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def safety_trend(safety: DataFrame) -> DataFrame:
    """Change of each carrier's out-of-service rates between consecutive safety updates.

    One row per update that has an earlier update of the same carrier:
    vehicle and driver out-of-service rates (oos / inspections, NULL without
    inspections) before and after, their changes, and ``worsening`` when either
    rate rose.  Updates are paired through one global (usdot_num, updated_at)
    numbering, so a carrier with very many updates is never gathered into one
    task.  Exact repeats of an update are read once.
    """
    cols = ["usdot_num", "updated_at", "vehicle_inspections", "vehicle_oos", "driver_inspections", "driver_oos"]
    updates = safety.select(*cols).dropDuplicates(["usdot_num", "updated_at"])
    rated = updates.select(
        "usdot_num",
        "updated_at",
        _rate("vehicle_oos", "vehicle_inspections").alias("vehicle_oos_rate"),
        _rate("driver_oos", "driver_inspections").alias("driver_oos_rate"),
    )
    numbered = with_position(rated, [F.asc("usdot_num"), F.asc("updated_at")], "_pos")
    prev = numbered.select(
        (F.col("_pos") + 1).alias("_pos"),
        F.col("usdot_num").alias("_prev_key"),
        F.col("updated_at").alias("previous_updated_at"),
        F.col("vehicle_oos_rate").alias("previous_vehicle_oos_rate"),
        F.col("driver_oos_rate").alias("previous_driver_oos_rate"),
    )
    paired = numbered.join(prev, "_pos").where(F.col("_prev_key") == F.col("usdot_num"))
    vehicle_change = F.col("vehicle_oos_rate") - F.col("previous_vehicle_oos_rate")
    driver_change = F.col("driver_oos_rate") - F.col("previous_driver_oos_rate")
    return paired.select(
        "usdot_num",
        "previous_updated_at",
        "updated_at",
        "previous_vehicle_oos_rate",
        "vehicle_oos_rate",
        vehicle_change.alias("vehicle_oos_change"),
        "previous_driver_oos_rate",
        "driver_oos_rate",
        driver_change.alias("driver_oos_change"),
        F.coalesce((vehicle_change > 0) | (driver_change > 0), F.lit(False)).alias("worsening"),
    )


def complaint_rates(registry: DataFrame, snapshots: DataFrame, complaints: DataFrame) -> DataFrame:
    """Complaints per power unit and per driver for each registered carrier.

    Fleet size comes from the carrier's latest snapshot (the registry's own
    counts when the snapshot has none), so large and small carriers can be
    compared.  Rates are NULL when the fleet size is unknown or zero.
    """
    latest = snapshots.groupBy("usdot_num").agg(
        F.max_by(F.struct("power_units", "drivers"), "snapshot_date").alias("s")
    )
    counts = complaints.where(F.col("usdot_num").isNotNull()).groupBy("usdot_num").agg(
        F.count(F.lit(1)).alias("complaints")
    )
    base = registry.select(
        "usdot_num", "legal_name", F.col("power_units").alias("_reg_units"), F.col("drivers").alias("_reg_drivers")
    )
    joined = base.join(latest, "usdot_num", "left").join(counts, "usdot_num", "left")
    units = F.coalesce(F.col("s.power_units"), F.col("_reg_units"))
    drivers = F.coalesce(F.col("s.drivers"), F.col("_reg_drivers"))
    n = F.coalesce(F.col("complaints"), F.lit(0)).cast("bigint")
    return joined.select(
        "usdot_num",
        "legal_name",
        units.alias("power_units"),
        drivers.alias("drivers"),
        n.alias("complaints"),
        F.when(units > 0, n / units).alias("complaints_per_power_unit"),
        F.when(drivers > 0, n / drivers).alias("complaints_per_driver"),
    )
