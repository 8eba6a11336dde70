"""Review text scoring: graded English polarity, sign-based multilingual polarity,
stop-word language detection, translation routing, chunking and roll-ups.

Word lists (lexicon, intensifiers, stop words) are tables of any size.  Every scorer explodes the tokens of each text,
joins them to the lists and aggregates the hits, so Spark picks the join by the list's size and all work stays in
generated code.  Scores return to the rows by a digest of the text: equal texts share a score, and nothing depends on
row numbers that a recomputed task could assign anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstat.functions.keys import spread_key
from haulstat.functions.numeric import bayesian_average
from haulstat.functions.text import has_text, word_and_bang_tokens, word_tokens
from haulstat.sources.session import materialize

# Negators: these words, and any token ending in "n't", flip a following hit.
NEGATORS = ("no", "not", "never")


def _is_negator(token: Column) -> Column:
    return F.coalesce(token.isin(*NEGATORS) | token.endswith("n't"), F.lit(False))


def _neighbour_tokens(toks: Column) -> Column:
    """Array of (tok, prev, prev2, next) structs built from shifted copies of ``toks`` (a column reference)."""
    n = F.size(toks)
    empty = F.array(F.lit(""))
    prev = F.concat(empty, F.slice(toks, 1, F.greatest(n - 1, F.lit(0))))
    prev2 = F.concat(empty, empty, F.slice(toks, 1, F.greatest(n - 2, F.lit(0))))
    nxt = F.concat(F.slice(toks, 2, F.greatest(n - 1, F.lit(0))), empty)
    return F.arrays_zip(toks.alias("tok"), prev.alias("prev"), prev2.alias("prev2"), nxt.alias("next"))


def graded_hit_rows(df: DataFrame, keys: list[str], lexicon: DataFrame, intensifiers: DataFrame, text: str = "review_text") -> DataFrame:
    """One row per lexicon hit: ``keys`` plus the hit's value ``v`` under the rules of :func:`with_review_polarity`."""
    tokenized = df.select(*keys, word_and_bang_tokens(text).alias("_toks"))
    toks = tokenized.select(*keys, F.explode(_neighbour_tokens(F.col("_toks"))).alias("t")).select(
        *keys, "t.tok", "t.prev", "t.prev2", "t.next"
    )
    lex = lexicon.where(F.col("lang") == "en").select(F.col("word").alias("tok"), "polarity").dropDuplicates(["tok"])
    ints = intensifiers.select(F.col("word").alias("prev"), "intensity").dropDuplicates(["prev"])
    hits = toks.join(lex, "tok").join(ints, "prev", "left")
    inten, hit = F.col("intensity"), F.col("polarity")
    negated = F.when(inten.isNotNull(), _is_negator(F.col("prev2"))).otherwise(_is_negator(F.col("prev")))
    scaled = (
        F.when(inten.isNull() & ~negated, hit)
        .when(inten.isNull(), hit * -0.5)
        .when(~negated, hit * inten)
        .otherwise(hit / inten * -0.5)
    )
    shouted = F.when(F.col("next") == "!", scaled * 1.25).otherwise(scaled)
    return hits.select(*keys, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shouted)).alias("v"))


def _text_key(text: str) -> Column:
    """Digest of a text; NULL if it is NULL or "", so that such rows meet no score."""
    return F.when(has_text(text), F.sha2(F.col(text), 256))


def _words(df: DataFrame, text: str, *keys: str) -> DataFrame:
    """One row per word: ``_text``, ``keys`` and ``word``.  The digest is taken before the words part, once for each text."""
    texts = df.select(_text_key(text).alias("_text"), *keys, word_tokens(text).alias("_words"))
    # A plain explode would tokenize each text again, to filter out those without words.
    return texts.select("_text", *keys, F.explode_outer("_words").alias("word"))


def _add_scores(df: DataFrame, scores: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """``df`` with the columns that ``scores`` holds for its ``keys``; NULL where it holds none."""
    keys = keys | {"_text": spread_key(keys["_text"], F.struct("*"))}
    return df.withColumns(keys).join(scores, list(keys), "left").drop(*keys)


def _graded_means(df: DataFrame, lexicon: DataFrame, intensifiers: DataFrame, text: str) -> DataFrame:
    """``_text`` and ``_graded``, the mean of its hits, of each distinct text with hits."""
    rows = df.select(text, _text_key(text).alias("_text"), F.monotonically_increasing_id().alias("_row"))
    hits = graded_hit_rows(rows, ["_text", "_row"], lexicon, intensifiers, text)
    # Each row's hits are averaged on their own, so that repeated texts don't change how a mean is rounded.
    means = hits.groupBy("_text", "_row").agg(F.avg("v").alias("_graded"))
    return means.groupBy("_text").agg(F.max("_graded").alias("_graded"))


def _graded_score(text: str) -> Column:
    return F.when(has_text(text), F.coalesce("_graded", F.lit(0.0)))


def _language_signs(df: DataFrame, lexicon: DataFrame, stop_words: DataFrame, text: str) -> DataFrame:
    """``_text``, ``_found`` (its language) and ``_signed`` (mean sign of that language's hits) of each text with stop words."""
    toks = _words(df, text)
    listed = stop_words.select("word", "lang").distinct().withColumn("stop", F.lit(1))
    signs = lexicon.where(F.col("polarity") != 0).dropDuplicates(["word", "lang"]).select("word", "lang", F.signum("polarity").alias("sign"))
    counts = toks.join(listed.unionByName(signs, allowMissingColumns=True), "word").groupBy("_text", "lang").agg(
        F.count("stop").alias("stops"), F.avg("sign").alias("mean")
    )
    best = F.min(F.struct(-F.col("stops"), "lang", "mean"))
    return counts.where("stops > 0").groupBy("_text").agg(best.alias("_b")).select("_text", F.col("_b.lang").alias("_found"), F.col("_b.mean").alias("_signed"))


def with_review_polarity(
    df: DataFrame, lexicon: DataFrame, intensifiers: DataFrame, text: str = "review_text", out: str = "polarity"
) -> DataFrame:
    """Add graded English polarity in [-1, 1]; NULL for NULL or "" text, 0.0 without hits.

    Tokens are lower-cased runs of letters, digits and apostrophes, plus each
    ``!``.  A hit is a token in the English lexicon.  An intensifier right
    before a hit multiplies it; a negator before the hit (or before its
    intensifier) divides by the intensity instead and multiplies by -0.5; a ``!``
    right after multiplies by 1.25.  Hits are clamped to [-1, 1] and averaged.
    """
    scored = _add_scores(df, _graded_means(df, lexicon, intensifiers, text), {"_text": _text_key(text)})
    return scored.withColumn(out, _graded_score(text)).drop("_graded")


def with_language(df: DataFrame, stop_words: DataFrame, text: str = "review_text", out: str = "lang") -> DataFrame:
    """Add the language whose stop words the text uses most (ties to the smallest code); NULL if it uses none."""
    toks = _words(df, text)
    listed = stop_words.select("word", F.col("lang").alias("_lang")).distinct()
    counts = toks.join(listed, "word").groupBy("_text", "_lang").agg(F.count("*").alias("n"))
    best = counts.groupBy("_text").agg(F.min(F.struct(-F.col("n"), "_lang"))["_lang"].alias("_found"))
    return _add_scores(df, best, {"_text": _text_key(text)}).withColumn(out, F.col("_found")).drop("_found")


def with_sign_polarity(
    df: DataFrame,
    lexicon: DataFrame,
    text: str = "review_text",
    lang: str = "lang",
    out: str = "polarity",
    no_hit: float | None = None,
) -> DataFrame:
    """Add the mean sign (+1/-1) of lexicon hits in the row's own language.

    No negation, intensifier or ``!`` rule.  A text without a hit or a language gets ``no_hit`` (NULL by default; with 0.0
    a fallback scorer would never be consulted for it).  NULL and "" texts always give NULL.
    """
    toks = _words(df.withColumn("_lang", F.col(lang)), text, "_lang")
    signs = lexicon.where(F.col("polarity") != 0).dropDuplicates(["lang", "word"])
    signs = signs.select(F.col("lang").alias("_lang"), "word", F.signum("polarity").alias("sign"))
    means = toks.join(signs, ["_lang", "word"]).groupBy("_text", "_lang").agg(F.avg("sign").alias("_mean"))
    scored = _add_scores(df, means, {"_text": _text_key(text), "_lang": F.col(lang)})
    return scored.withColumn(out, F.when(has_text(text), F.coalesce("_mean", F.lit(no_hit).cast("double")))).drop("_mean")


def with_multilingual_polarity(
    df: DataFrame, lexicon: DataFrame, stop_words: DataFrame, text: str = "review_text", lang: str = "lang", out: str = "polarity"
) -> DataFrame:
    """:func:`with_language` and :func:`with_sign_polarity` in one pass over the words."""
    scored = _add_scores(df, _language_signs(df, lexicon, stop_words, text), {"_text": _text_key(text)})
    return scored.withColumns({lang: F.col("_found"), out: F.col("_signed")}).drop("_found", "_signed")


def with_both_scores(
    df: DataFrame, lexicon: DataFrame, intensifiers: DataFrame, stop_words: DataFrame, text: str = "review_text"
) -> DataFrame:
    """Add ``sign_polarity`` in the detected language and ``graded_polarity`` by the English rules."""
    signs = _language_signs(df, lexicon, stop_words, text).drop("_found")
    scores = signs.join(_graded_means(df, lexicon, intensifiers, text), "_text", "full")
    scored = _add_scores(df, scores, {"_text": _text_key(text)})
    return scored.withColumns({"sign_polarity": F.col("_signed"), "graded_polarity": _graded_score(text)}).drop("_signed", "_graded")


def route_translation(
    df: DataFrame, translations: DataFrame, text: str = "review_text", lang: str = "lang", out: str = "text_en"
) -> DataFrame:
    """Use the English translation of non-English text where one exists, else the original.

    Translations are keyed by review_id (one row each); the join is an ordinary
    equi-join that Spark broadcasts or shuffles by size.
    """
    tr = translations.where(F.col("translated").isNotNull()).select(
        F.col("review_id").alias("_tr_id"), F.col("translated").alias("_translated")
    )
    joined = df.join(tr, df["review_id"] == tr["_tr_id"], "left")
    use = F.col(lang).isNotNull() & (F.col(lang) != "en") & F.col("_translated").isNotNull()
    return joined.withColumn(out, F.when(use, F.col("_translated")).otherwise(F.col(text))).drop("_tr_id", "_translated")


def chunk_text(df: DataFrame, id_column: str = "review_id", text: str = "review_text", size: int = 512) -> DataFrame:
    """One row per consecutive piece of ``size`` code points: id, chunk_index (from 0), chunk."""
    n = F.ceil(F.length(text) / F.lit(size)).cast("int")
    return (
        df.where(has_text(text))
        .select(id_column, text, F.explode(F.sequence(F.lit(0), n - 1)).alias("chunk_index"))
        .select(
            id_column,
            F.col("chunk_index").cast("int"),
            F.substring(F.col(text), F.col("chunk_index") * size + 1, F.lit(size)).alias("chunk"),
        )
    )


def score_rollup(scored: DataFrame, score: str, key: str = "google_id") -> DataFrame:
    """Per non-null key: mean and count of non-null scores (repeated rows count)."""
    return (
        scored.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(score).alias("avg_sentiment_score"), F.count(score).alias("num_evaluations"))
    )


def smoothed_sentiment(rollup: DataFrame) -> DataFrame:
    """Add ``sentiment_average`` shrinking each mean toward the table-wide prior.

    The company-grain rollup is materialized first: the priors read it, and
    recomputing it would score every review again.
    """
    rollup = materialize(rollup)
    priors = rollup.select(
        F.struct(
            F.avg("avg_sentiment_score").alias("m"),
            F.avg(F.col("num_evaluations").cast("double")).alias("c"),
        )
    ).scalar()
    with_priors = rollup.withColumn("_priors", priors)
    return with_priors.withColumn(
        "sentiment_average",
        bayesian_average(F.col("_priors.c"), F.col("_priors.m"), F.col("num_evaluations"), F.col("avg_sentiment_score")),
    ).drop("_priors")


def company_sentiment(reviews: DataFrame, lexicon: DataFrame, intensifiers: DataFrame) -> DataFrame:
    """Graded polarity of each review with text, rolled up and smoothed per company.

    A review's score is the mean of its hits, 0.0 without hits, so a company's
    mean score is (sum over its reviews of their hit means) / (its reviews with
    text).  The hit means come from :func:`graded_hit_rows` grouped by a
    per-row id; the review counts from one aggregation of the reviews; the two
    meet at company grain.  No review-grain join is needed.
    """
    texts = reviews.where(has_text("review_text") & F.col("google_id").isNotNull()).select("google_id", "review_text")
    counted = texts.groupBy("google_id").agg(F.count(F.lit(1)).alias("num_evaluations"))
    rows = texts.withColumn("_rid", F.monotonically_increasing_id())
    hits = graded_hit_rows(rows, ["_rid", "google_id"], lexicon, intensifiers)
    per_review = hits.groupBy("_rid", "google_id").agg(F.avg("v").alias("_mean"))
    per_company = per_review.groupBy("google_id").agg(F.sum("_mean").alias("_sum"))
    rollup = counted.join(per_company, "google_id", "left").select(
        "google_id",
        (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("num_evaluations")).alias("avg_sentiment_score"),
        "num_evaluations",
    )
    return smoothed_sentiment(rollup).select("google_id", "avg_sentiment_score", "num_evaluations", "sentiment_average")


def company_sentiment_combined(
    reviews: DataFrame, translations: DataFrame, lexicon: DataFrame, intensifiers: DataFrame, stop_words: DataFrame
) -> DataFrame:
    """Both scorers: sign-based score in the detected language, else graded score of the English text.

    Only texts without a sign-based score are translated and graded.
    """
    texts = reviews.where(has_text("review_text") & F.col("google_id").isNotNull()).select(
        "google_id", "review_id", "review_text"
    )
    signed = materialize(with_multilingual_polarity(texts, lexicon, stop_words, out="score"), "signed")
    unsigned = route_translation(signed.where("score is null"), translations).drop("score")
    graded = with_review_polarity(unsigned, lexicon, intensifiers, text="text_en", out="score")
    scored = signed.where("score is not null").select("google_id", "score").unionByName(graded.select("google_id", "score"))
    return smoothed_sentiment(score_rollup(scored, "score")).select(
        "google_id", "avg_sentiment_score", "num_evaluations", "sentiment_average"
    )
