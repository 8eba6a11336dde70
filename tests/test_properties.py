"""Properties of the scalar rules and plan shape checks."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulstat.functions.keys import token_sorted, treated_phone
from haulstat.plans import queries as Q

TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=80)


def _dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b):
            cur.append(prev[j] + 1 if ca == cb else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_key_transforms_are_idempotent_and_order_blind(spark):
    samples = ["Movers, Acme  LLC", "ACME movers llc", "  (214) 555-0100 x12", "+1 ２１４-555", "Café\tSTRASSE\r\n7", ""]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    once = df.select(token_sorted("s").alias("k"), treated_phone("s").alias("p"))
    twice = once.select(token_sorted("k").alias("k"), treated_phone("p").alias("p"))
    assert once.collect() == twice.collect()
    keys = [r.k for r in once.collect()]
    assert keys[0] == keys[1]


def test_bayesian_scores_do_not_depend_on_partitions(spark, sf001):
    a = {r.google_id: r.bayesian_average for r in Q.bayesian_average(spark, sf001).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.google_id: r.bayesian_average for r in Q.bayesian_average(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.keys() == b.keys()
    for k in a:
        assert (a[k] is None and b[k] is None) or abs(a[k] - b[k]) < 1e-9


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ranking_and_sentiment_stay_in_the_jvm(spark, sf001):
    for df in (Q.ranking_table(spark, sf001), Q.company_sentiment_table(spark, sf001)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "CartesianProduct" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = Q.filter_missing(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(phone)]" in plan
    assert "ReadSchema: struct<google_id:string,name:string,phone:string,scraped_at:timestamp>" in plan


def test_chunks_join_back_to_the_text(spark, sf001):
    chunks = Q.chunk_text(spark, sf001)
    rebuilt = chunks.groupBy("review_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_set(F.struct("chunk_index", "chunk"))), lambda x: x["chunk"]), "").alias("t")
    )
    texts = spark.read.parquet(f"{sf001}/customer_reviews.parquet").where("review_text != ''").select("review_id", "review_text").distinct()
    # Review ids can repeat with different text (re-scrapes), so compare the ids whose text is unique.
    single = texts.groupBy("review_id").count().where("count = 1").select("review_id")
    joined = rebuilt.join(single, "review_id").join(texts, "review_id")
    assert joined.where(F.col("t") != F.col("review_text")).count() == 0


def _python_token_sorted(key: str) -> str:
    kept = "".join(ch for ch in key if not 128 <= ord(ch) <= 255)
    spaced = "".join(ch if ch.isalnum() or ch == "_" else " " for ch in kept)
    return " ".join(sorted(spaced.lower().split(), key=lambda t: [ord(c) for c in t]))


def _python_treated_phone(phone):
    import re

    text = phone or ""
    if text.startswith("+1"):
        text = re.sub(r"^\+1\s*", "", text)
    return "".join(ch for ch in text if ch.isdecimal())


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.text(alphabet=st.sampled_from(list("aZ9_ -,.éßÆ漢١２+\t\r\n!") + ["Ω", "ǅ"]), max_size=30),
        min_size=1,
        max_size=30,
    )
)
def test_key_expressions_follow_their_rules(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [(r.s, r.p) for r in df.select(token_sorted("k").alias("s"), treated_phone("k").alias("p")).collect()]
    assert got == [(_python_token_sorted(k), _python_treated_phone(k)) for k in keys]


def test_hot_keys_are_combined_before_the_shuffle(spark, sf001):
    # A company holding a large share of the reviews is reduced inside each task first.
    for df in (Q.review_rollup(spark, sf001), Q.review_dedup(spark, sf001), Q.profile_dedup(spark, sf001)):
        plan = _plan(df)
        assert "partial_" in plan
        assert plan.index("partial_") > plan.index("Exchange")
