"""Row filters, fills and phone normalization applied before ranking and linkage."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.functions.keys import treated_phone
from haulstat.functions.text import has_text


def filter_nonempty_text(df: DataFrame, column: str = "review_text") -> DataFrame:
    """Rows whose text is neither NULL nor ""; white-space-only text stays."""
    return df.where(has_text(column))


def filter_missing(df: DataFrame, column: str = "phone", mode: str = "present") -> DataFrame:
    """Rows where ``column`` is present (not NULL; "" counts as present) or, with mode ``missing``, NULL."""
    if mode == "present":
        return df.where(F.col(column).isNotNull())
    if mode == "missing":
        return df.where(F.col(column).isNull())
    raise ValueError(f"mode must be 'present' or 'missing', not {mode!r}")


def filter_by_key(df: DataFrame, column: str, value: Any) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches.

    ``value`` is a literal, or a DataFrame of wanted keys in a column named
    ``column`` (a semi join, broadcast when it is a handful of keys).
    """
    if isinstance(value, DataFrame):
        keys = value.select(column).where(F.col(column).isNotNull())
        return df.join(keys, column, "left_semi")
    return df.where(F.col(column) == F.lit(value))


def fill_missing(df: DataFrame, value: str) -> DataFrame:
    """Replace NULL in every string column by ``value``; other types keep their NULLs."""
    return df.na.fill(value)


def normalize_phones(df: DataFrame, id_column: str = "google_id", phone: str = "phone") -> DataFrame:
    """``id, phone, treated_phone`` with the digits-only phone used for joins."""
    return df.select(id_column, phone, treated_phone(phone).alias("treated_phone"))
