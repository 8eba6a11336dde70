"""Numeric helpers shared by the rollups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL so that ``avg`` skips it instead of returning NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(c), c)


def bayesian_average(prior_count: Column, prior_mean: Column, count: Column, mean: Column) -> Column:
    """``(C*m + v*R) / (C + v)``; NULL when any input is NULL or ``C + v`` is zero."""
    return F.try_divide(prior_count * prior_mean + count * mean, prior_count + count)


def utc_day(timestamp: str) -> Column:
    """UTC calendar day of a timestamp column, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(F.col(timestamp)) / 86400).cast("int"))
