"""Sentiment scorers on hand-sized cases and against a plain-Python scorer."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from haulstat.operators import sentiment
from haulstat.plans import queries as Q

LEXICON = [
    ("en", "good", 0.6), ("en", "great", 0.8), ("en", "bad", -0.6), ("en", "terrible", -1.0),
    ("en", "slow", -0.4), ("es", "excelente", 1.0),
]
INTENSIFIERS = [("very", 1.5)]
STOP_WORDS = [("en", "the"), ("en", "and"), ("es", "el"), ("es", "fue"), ("en", "on")]

REVIEWS = [
    ("r1", "a", "Great crew, very good price"),
    ("r2", "a", "Not good"),
    ("r3", "b", "Terrible and slow!"),
    ("r4", "b", None),
    ("r5", "b", ""),
    ("r6", "c", "El servicio fue excelente"),
    ("r7", "c", "Good packing, bad timing"),
    ("r8", "c", " "),
    ("r9", None, "Not very good"),
]


@pytest.fixture(scope="module")
def tables(spark):
    lex = spark.createDataFrame(LEXICON, "lang string, word string, polarity double")
    ints = spark.createDataFrame(INTENSIFIERS, "word string, intensity double")
    sw = spark.createDataFrame(STOP_WORDS, "lang string, word string")
    reviews = spark.createDataFrame(REVIEWS, "review_id string, google_id string, review_text string")
    return lex, ints, sw, reviews


def test_graded_polarity_cases(tables):
    lex, ints, _, reviews = tables
    got = {r.review_id: r.polarity for r in sentiment.with_review_polarity(reviews, lex, ints).collect()}
    want = {"r1": 0.85, "r2": -0.3, "r3": -0.75, "r4": None, "r5": None, "r6": 0.0, "r7": 0.0, "r8": 0.0, "r9": -0.2}
    for k, v in want.items():
        assert (got[k] is None) if v is None else got[k] == pytest.approx(v), k


def test_sign_polarity_cases(tables):
    lex, _, _, reviews = tables
    tagged = reviews.withColumn("lang", F.when(F.col("review_id") == "r6", "es").otherwise("en"))
    got = {r.review_id: r.polarity for r in sentiment.with_sign_polarity(tagged, lex).collect()}
    want = {"r1": 1.0, "r2": 1.0, "r3": -1.0, "r4": None, "r5": None, "r6": 1.0, "r7": 0.0, "r8": None, "r9": 1.0}
    assert got == want


def test_company_sentiment_cases(tables):
    lex, ints, _, reviews = tables
    got = {r.google_id: r for r in sentiment.company_sentiment(reviews, lex, ints).collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["a"].avg_sentiment_score == pytest.approx(0.275)
    assert got["a"].num_evaluations == 2
    assert got["a"].sentiment_average == pytest.approx(0.058333, abs=1e-6)
    assert got["b"].sentiment_average == pytest.approx(-0.355556, abs=1e-6)
    assert got["c"].num_evaluations == 3
    assert got["c"].sentiment_average == pytest.approx(-0.063333, abs=1e-6)


def test_language_detection_ties_and_misses(spark, tables):
    _, _, sw, _ = tables
    df = spark.createDataFrame(
        [("x1", "the El fue"), ("x2", "the el"), ("x3", "nothing here"), ("x4", None)],
        "review_id string, review_text string",
    )
    got = {r.review_id: r.lang for r in sentiment.with_language(df, sw).collect()}
    assert got == {"x1": "es", "x2": "en", "x3": None, "x4": None}


def test_chunks_round_trip(spark):
    texts = [("t1", "a"), ("t2", "b" * 512), ("t3", "c" * 513), ("t4", "é" * 1025), ("t5", ""), ("t6", None)]
    df = spark.createDataFrame(texts, "review_id string, review_text string")
    chunks = sentiment.chunk_text(df).collect()
    lengths = {}
    for r in sorted(chunks, key=lambda r: (r.review_id, r.chunk_index)):
        lengths.setdefault(r.review_id, []).append(len(r.chunk))
    assert lengths == {"t1": [1], "t2": [512], "t3": [512, 1], "t4": [512, 512, 1]}
    joined = {}
    for r in sorted(chunks, key=lambda r: (r.review_id, r.chunk_index)):
        joined[r.review_id] = joined.get(r.review_id, "") + r.chunk
    assert joined == {k: v for k, v in texts if v}


# Plain-Python statement of the graded rules, used to check the Spark expression on real text.
def _python_graded(text, lex, ints):
    if text is None or text == "":
        return None
    tokens = re.findall(r"[\w']+|!", text.lower())
    tokens = [t for tok in tokens for t in re.findall(r"(?:[^\W_]|')+|!", tok)]
    vals = []
    for i, t in enumerate(tokens):
        if t not in lex:
            continue
        prev = tokens[i - 1] if i >= 1 else ""
        prev2 = tokens[i - 2] if i >= 2 else ""
        inten = ints.get(prev)
        neg_word = prev2 if inten is not None else prev
        neg = neg_word in ("no", "not", "never") or neg_word.endswith("n't")
        v = lex[t]
        if inten is not None:
            v = v / inten * -0.5 if neg else v * inten
        elif neg:
            v = v * -0.5
        if i + 1 < len(tokens) and tokens[i + 1] == "!":
            v *= 1.25
        vals.append(max(-1.0, min(1.0, v)))
    return sum(vals) / len(vals) if vals else 0.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graded_matches_python_on_real_reviews(spark, folder):
    from .conftest import data_dir

    sf001 = data_dir(folder)
    got = Q.review_polarity(spark, sf001)
    lex = {r.word: r.polarity for r in spark.read.parquet(f"{sf001}/sentiment_lexicon.parquet").where("lang='en'").collect()}
    ints = {r.word: r.intensity for r in spark.read.parquet(f"{sf001}/intensifier_words.parquet").collect()}
    texts = spark.read.parquet(f"{sf001}/customer_reviews.parquet").select("review_id", "review_text").collect()
    key = lambda t: (t[0], t[1] is None, t[1] or 0.0)
    want = sorted(((r.review_id, _python_graded(r.review_text, lex, ints)) for r in texts), key=key)
    have = sorted(((r.review_id, r.polarity) for r in got.collect()), key=key)
    assert len(want) == len(have)
    for (ka, a), (kb, b) in zip(want, have):
        assert ka == kb
        assert (a is None and b is None) or a == pytest.approx(b, abs=1e-9)


def test_word_lists_of_any_size_give_the_same_scores(spark, tables):
    """Longer lists, joined by shuffle instead of broadcast, change no score."""
    lex, ints, sw, reviews = tables
    filler = spark.range(20_000).select(F.concat(F.lit("filler"), "id").alias("word"))  # words that no review holds
    long_lex = lex.unionByName(filler.select(F.lit("en").alias("lang"), "word", F.lit(0.5).alias("polarity")))
    long_ints = ints.unionByName(filler.select("word", F.lit(2.0).alias("intensity")))
    long_sw = sw.unionByName(filler.select(F.lit("en").alias("lang"), "word"))

    def scores(lexicon, intensifiers, stop_words):
        tagged = sentiment.with_language(reviews, stop_words)
        signed = sentiment.with_sign_polarity(tagged, lexicon, out="signed", no_hit=0.25)
        graded = sentiment.with_review_polarity(signed, lexicon, intensifiers, out="graded")
        return {r.review_id: (r.lang, r.signed, r.graded and round(r.graded, 12)) for r in graded.collect()}

    short = scores(lex, ints, sw)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert scores(long_lex, long_ints, long_sw) == short
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert short["r4"] == short["r5"] == (None, None, None)
    assert short["r8"] == (None, 0.25, 0.0) and short["r3"][0] == "en"


def test_one_pass_gives_the_scores_of_separate_passes(tables):
    lex, ints, sw, reviews = tables
    apart = sentiment.with_sign_polarity(sentiment.with_language(reviews, sw), lex, out="sign_polarity")
    apart = sentiment.with_review_polarity(apart, lex, ints, out="graded_polarity")
    columns = ["review_id", "sign_polarity", "graded_polarity"]
    together = sentiment.with_both_scores(reviews, lex, ints, sw).select(columns)
    assert sorted(map(str, together.collect())) == sorted(map(str, apart.select(columns).collect()))
    assert {r.review_id: r.sign_polarity for r in together.collect()}["r6"] == 1.0


def _python_tokens(text):
    return re.findall(r"(?:[^\W_]|')+", text.lower()) if text else []


def _python_language(text, stop):
    if text is None or text == "":
        return None
    counts = {}
    for t in _python_tokens(text):
        for lang in stop.get(t, ()):
            counts[lang] = counts.get(lang, 0) + 1
    if not counts:
        return None
    return min(counts, key=lambda lang: (-counts[lang], lang))


def _python_signs(text, lang, signs):
    if text is None or text == "" or lang is None:
        return None
    hits = [signs[lang][t] for t in _python_tokens(text) if t in signs.get(lang, {})]
    return sum(hits) / len(hits) if hits else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_language_and_signs_match_python(spark, folder):
    from .conftest import data_dir

    base = data_dir(folder)
    stop = {}
    for r in spark.read.parquet(f"{base}/stop_words.parquet").collect():
        stop.setdefault(r.word, set()).add(r.lang)
    signs = {}
    for r in spark.read.parquet(f"{base}/sentiment_lexicon.parquet").collect():
        if r.polarity != 0:
            signs.setdefault(r.lang, {})[r.word] = 1.0 if r.polarity > 0 else -1.0
    texts = spark.read.parquet(f"{base}/customer_reviews.parquet").select("review_id", "review_text").collect()
    key = lambda t: (t[0], t[1] or "", t[2] is None, t[2] or 0.0)
    want = sorted(
        (
            (r.review_id, _python_language(r.review_text, stop), _python_signs(r.review_text, _python_language(r.review_text, stop), signs))
            for r in texts
        ),
        key=key,
    )
    got = sorted(((r.review_id, r.lang, r.polarity) for r in Q.multilingual_polarity(spark, base).collect()), key=key)
    assert len(got) == len(want)
    for a, b in zip(want, got):
        assert a[:2] == b[:2]
        assert (a[2] is None and b[2] is None) or a[2] == pytest.approx(b[2], abs=1e-12)


def test_reviews_without_text_spread_over_tasks(spark):
    lexicon = spark.createDataFrame(LEXICON, "lang string, word string, polarity double")
    intensifiers = spark.createDataFrame(INTENSIFIERS, "word string, intensity double")
    reviews = spark.range(4000).select(F.col("id").cast("string").alias("review_id"), F.lit(None).cast("string").alias("review_text"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        scored = sentiment.with_review_polarity(reviews, lexicon, intensifiers)
        sizes = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 4000 and max(sizes) < 1000
