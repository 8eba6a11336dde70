"""Linkage: keys, phone join, scores and the similarity joins against brute force."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F
from haulstat.operators import cleaning


def _dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_phone_normalization(spark):
    phones = ["+1 214-555-0100", "(214) 555-0100", "1-214-555-0100", " +1 214 555 0100", "214-555-0100 x12",
              None, "", " ", "none", "＋1 ２１４"]
    df = spark.createDataFrame([(p,) for p in phones], "phone string").withColumn("google_id", F.lit("g"))
    out = cleaning.normalize_phones(df)
    got = [r.treated_phone for r in out.collect()]
    assert got == ["2145550100", "2145550100", "12145550100", "12145550100", "214555010012", "", "", "", "", "1２１４"]
    twice = cleaning.normalize_phones(out.select("google_id", F.col("treated_phone").alias("phone")))
    assert [r.treated_phone for r in twice.collect()] == got


def test_token_sort_key_rules(spark):
    df = spark.createDataFrame(
        [("Movers, Acme",), ("ACME MOVERS",), ("Café  Straße",), ("",), ("a_b c-d",)], "match_key string"
    )
    from haulstat.functions.keys import token_sorted

    got = [r[0] for r in df.select(token_sorted("match_key")).collect()]
    assert got == ["acme movers", "acme movers", "caf strae", "", "a_b c d"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
