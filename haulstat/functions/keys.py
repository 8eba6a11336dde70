"""Phone normalization and record-linkage keys, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def spread_key(digest: Column | str, *by: Column | str) -> Column:
    """``digest`` (hex text), or where it is NULL a value that no digest has, made from the columns ``by``.

    A left join sends all rows with a NULL key to one task, though they match nothing.  These spread over all tasks.
    """
    return F.coalesce(_col(digest), F.concat(F.lit("-"), F.xxhash64(*by).cast("string")))


def treated_phone(phone: Column | str) -> Column:
    """Digits-only phone for joining; never NULL.

    A leading ``+1`` and the white space right after it are dropped, then every
    character that is not a decimal digit of any script.  NULL and "" give "".
    """
    c = F.coalesce(_col(phone), F.lit(""))
    no_prefix = F.regexp_replace(c, r"(?U)^\+1\s*", "")
    return F.regexp_replace(no_prefix, r"\P{Nd}", "")


def match_key(phone: Column | str, address: Column | str, name: Column | str, missing: str) -> Column:
    """Upper-cased ``treated phone + ' ' + address + ' ' + name`` with CR and TAB as spaces.

    ``missing`` stands in for a NULL address or name ("" for registry rows,
    " " for directory rows).  Java's full upper-casing turns ß into SS.
    """
    key = F.concat_ws(
        " ",
        treated_phone(phone),
        F.coalesce(_col(address), F.lit(missing)),
        F.coalesce(_col(name), F.lit(missing)),
    )
    return F.regexp_replace(F.upper(key), "[\r\t]", " ")


def token_sorted(key: Column | str) -> Column:
    """Token-sorted form of a key: ignores case, punctuation and word order.

    Code points 128-255 are deleted, every character that is neither a Unicode
    letter or digit nor ``_`` becomes a space, the text is lower-cased, split on
    white space, and the tokens are sorted by code point and re-joined with one
    space.  Empty input gives "".
    """
    c = F.coalesce(_col(key), F.lit(""))
    c = F.regexp_replace(c, "[\u0080-ÿ]", "")
    c = F.lower(F.regexp_replace(c, r"[^\p{L}\p{N}_]", " "))
    tokens = F.filter(F.split(F.trim(c), r"\s+"), lambda t: t != F.lit(""))
    return F.array_join(F.array_sort(tokens), " ")
