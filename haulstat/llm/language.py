"""Language identification that looks words up first and backs off to character n-grams.

A word seen in training adds its log frequency in each language.  An unseen word is scored by its longest
character n-grams that training knows: all its 5-grams if any is known, else its 4-grams, down to single letters.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.llm.text import sum_by_text, text_slices, token_arrays

WORD = regex.compile(r"\p{L}+")
NGRAM_LENGTHS = (5, 4, 3, 2, 1)
UNDETERMINED = "und"


def words_of(text: str | None) -> list[str]:
    """Lower-cased runs of letters."""
    return WORD.findall((text or "").lower())


def ngrams(word: str, n: int) -> Iterator[str]:
    """Character n-grams of the word between boundary marks (single letters without marks).

    They come one by one, as a clause in a script without spaces is a single long word.
    """
    marked = word if n == 1 else f"^{word}$"
    return (marked[i : i + n] for i in range(len(marked) - n + 1))


@dataclass(frozen=True)
class LanguageModel:
    """Languages in sorted order, and for known words and n-grams their rows in tables of log frequencies by language."""

    languages: list[str]
    words: dict[str, int]
    word_logs: np.ndarray
    grams: dict[str, int]
    gram_logs: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log frequencies of each word, or the mean over its longest known n-grams; 0 if it has none."""
        rows = np.fromiter((self.words.get(word, -1) for word in words), np.int64, len(words))
        out = np.zeros((len(words), len(self.languages)))
        out[rows >= 0] = self.word_logs[rows[rows >= 0]]
        unseen, find = np.flatnonzero(rows < 0).tolist(), self.grams.get
        for n in NGRAM_LENGTHS:
            found = [[row for gram in ngrams(words[i], n) if (row := find(gram)) is not None] for i in unseen]
            starts = np.cumsum([0, *map(len, found)])
            filled = np.diff(starts) > 0
            if filled.any():
                logs = self.gram_logs[np.fromiter((row for rows in found for row in rows), np.int64, starts[-1])]
                out[np.array(unseen)[filled]] = (sum_by_text(logs, starts) / np.maximum(np.diff(starts), 1)[:, None])[filled]
            unseen = [i for i, hit in zip(unseen, filled, strict=True) if not hit]
        return out


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            counts = Counter()
            for text in texts:
                counts.update(words_of(text))
            yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, rows in batch.groupby("lang"):
            counts = Counter()
            for word, n in zip(rows["word"], rows["n"], strict=True):
                for size in NGRAM_LENGTHS:
                    for gram in ngrams(word, size):
                        counts[gram] += n
            yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})


def _table(counts: pd.DataFrame, languages: list[str], smooth: float, sizes: np.ndarray) -> tuple[dict[str, int], np.ndarray]:
    """Row numbers by term, and rows of log relative frequencies with ``smooth`` added to every count."""
    terms = pd.Index(counts["word"].unique())
    table = np.full((len(terms), len(languages)), smooth, np.float32)
    columns = {lang: i for i, lang in enumerate(languages)}
    table[terms.get_indexer(counts["word"]), counts["lang"].map(columns).to_numpy(int)] += counts["n"].to_numpy()
    return dict(zip(terms, range(len(terms)), strict=True)), np.log(table / (sizes + smooth * len(terms)))


def fit_language(train: DataFrame, *, rows_per_language: int = 2_000, min_count: int = 3) -> LanguageModel:
    """Learn from ``train`` (``doc_id``, ``text``, ``lang``; rows with a null in either of the last two teach nothing).

    About ``rows_per_language`` texts at most are used for each language, which bounds the model's size.  Every word and
    n-gram with at least ``min_count`` occurrences in a language counts as known.
    """
    train = train.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {row["lang"]: row["count"] for row in train.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, np.empty((0, 0)), {}, np.empty((0, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / sizes[lang]))])
    point = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    words = (
        train.where(point < share[F.col("lang")])
        .select("lang", "text")
        .mapInPandas(_count, "lang string, word string, n long")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
        .persist()
    )
    try:
        grams = words.mapInPandas(_count_grams, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()
        tables = []
        for counted, smooth in ((words, 0.1), (grams, 0.5)):
            total = {row["lang"]: row["n"] for row in counted.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
            kept = counted.where(F.col("n") >= min_count).orderBy("lang", F.desc("n"), "word").toPandas()
            tables += _table(kept, languages, smooth, np.array([total.get(lang, 0) for lang in languages]))
        grams.unpersist()
    finally:
        words.unpersist()
    return LanguageModel(languages, *tables)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (the language's share of the likelihood, 0 to 1) to ``docs``.

    A text that is null or has no letter gets ``und`` with score 0, as does every text when the model knows no
    language.  Ties go to the language first in order.  All rows are kept; columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for texts in batches:
            texts = texts.tolist()
            best, shares = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            for part in text_slices(texts) if known.languages else ():
                words, ids, starts = token_arrays(map(words_of, texts[part]))
                if not words:
                    continue
                sums = sum_by_text(known.score_words(words)[ids], starts)
                sums = np.exp(sums - sums.max(1, keepdims=True))
                filled = np.diff(starts) > 0
                best[part][filled] = sums.argmax(1)[filled]
                shares[part][filled] = (sums.max(1) / sums.sum(1))[filled]
            yield pd.DataFrame({"lang": names[best], "score": shares})

    return docs.withColumn("_language", predict("text")).withColumns(
        {"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")}
    ).drop("_language")
