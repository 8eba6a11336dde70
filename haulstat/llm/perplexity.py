"""Language-model scores by context-tree weighting over bytes.

A text is read as its words, lower-cased, each followed by a space, and a final line feed.  Each byte is
decomposed into eight binary decisions.  Every decision has a tree of contexts, the 0 to ``DEPTH`` bytes before
it, with a Krichevsky-Trofimov estimate at each node; the estimates of all depths are mixed by the weights that
context-tree weighting gives them on the training texts.

All training texts are counted and every context that occurs in them is a node, so the tree grows with the corpus.
It is never in one place.  The subtrees below contexts of ``TOP`` bytes are weighed side by side from a stored table of
counts; only the shorter contexts, whose number the alphabet bounds, are weighed together.  The most frequent byte
sequences are sent to every task with their probabilities, and those of all others are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.llm.text import HashTable, sum_by_text, text_slices, token_arrays
from haulstat.sources.session import materialize

DEPTH = 5
TOP = 3
SLICE = 3_000_000
# Subtrees are weighed together in parts of about this many grams.
GRAMS_AT_ONCE = 200_000
END = b"\n"
GRAM, WORD = 0, 1


def tokens_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words of a text, split at ASCII white space, and the end token."""
    return [*(text or "").encode().lower().split(), END]


def _word_keys(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def gram_keys(token_lists: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts, the byte and the ``DEPTH`` before it packed into a long; and where texts start.

    The byte itself is lowest and the oldest one highest.  Before a text stand line feeds.
    """
    streams = [b" ".join(tokens[:-1]) + b" \n" if len(tokens) > 1 else END for tokens in token_lists]
    sizes = np.fromiter(map(len, streams), np.int64, len(streams))
    data = np.frombuffer(END * DEPTH + (END * DEPTH).join(streams), np.uint8).astype(np.int64)
    keys = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= data[DEPTH - back : len(data) - back] << (8 * back)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    inside = np.ones(len(keys), bool)
    gaps = starts[1:-1] + DEPTH * np.arange(len(streams) - 1)
    inside[(gaps[:, None] + np.arange(DEPTH)).ravel()] = False
    return keys[inside], starts


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive ``x``, by Stirling's series at ``x + 8``."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - sum(np.log(x + k) for k in range(8))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted key in the sorted ``keys``, -1 where absent."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _decisions(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight nodes (1 to 255) of the byte's binary decomposition, and the bit taken at each."""
    shifts = np.arange(8, 0, -1)
    return (256 | symbols[:, None]) >> shifts, (symbols[:, None] >> (shifts - 1)) & 1


def _mask(size: int) -> int:
    """Selects the last ``size`` bytes of a packed gram or context."""
    return (1 << 8 * size) - 1


def _above(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same decisions in the contexts that lack the oldest of ``depth`` bytes."""
    return ((nodes >> 8) & _mask(depth - 1)) << 8 | (nodes & 255)


@dataclass(frozen=True)
class Level:
    """Sorted decisions in the contexts of one depth, each with its estimate of P(1) and the share that stopping there gets."""

    nodes: np.ndarray
    estimate: np.ndarray
    stop: np.ndarray


@dataclass(frozen=True)
class Mixture:
    """Sorted decisions of one depth with P(1) where no longer context is known, the part of P(1) mixed so far and the share left."""

    nodes: np.ndarray
    ones: np.ndarray
    mixed: np.ndarray
    left: np.ndarray


def weigh_levels(
    keys: np.ndarray, counts: np.ndarray, depths: range, below: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[list[Level], tuple[np.ndarray, np.ndarray]]:
    """Levels of the ``depths`` from grams and their counts, and the log weights that they hand to the depth above.

    Handed weights are a pair: the decisions above that they belong to, and the weights.  ``below`` is what the
    depth under the last one hands up.
    """
    levels = []
    for depth in reversed(depths):
        grams, inverse = np.unique(keys & _mask(depth + 1), return_inverse=True)
        decision, bit = _decisions(grams & 255)
        nodes, at = np.unique(((grams >> 8)[:, None] << 8 | decision).ravel(), return_inverse=True)
        n = np.repeat(np.bincount(inverse, counts, len(grams)), 8)
        ones = np.bincount(at, n * bit.ravel(), len(nodes))
        zeros = np.bincount(at, n, len(nodes)) - ones
        own = weight = _log_kt(zeros, ones)
        stop = np.ones(len(nodes))
        if below is not None:
            split = np.bincount(_find(nodes, below[0]), below[1], len(nodes))
            weight = np.logaddexp(own, split) - np.log(2)
            stop = np.exp(own - np.log(2) - weight)
        levels.append(Level(nodes, (ones + 0.5) / (zeros + ones + 1), stop))
        below = _above(nodes, depth) if depth else nodes, weight
    return levels[::-1], below


def mix_levels(levels: list[Level], depths: range, above: Mixture | None = None) -> list[Mixture]:
    """Mix the estimates from the shortest contexts down; ``above`` is the depth before the first."""
    mixtures = []
    for depth, level in zip(depths, levels, strict=True):
        mixed, left = np.zeros(len(level.nodes)), np.ones(len(level.nodes))
        if above is not None:
            at = _find(above.nodes, _above(level.nodes, depth))
            mixed, left = above.mixed[at], above.left[at]
        above = Mixture(level.nodes, mixed + left * level.estimate, mixed + left * level.stop * level.estimate, left * (1 - level.stop))
        mixtures.append(above)
    return mixtures


def log10_of(keys: np.ndarray, mixtures: list[Mixture]) -> np.ndarray:
    """Log10 probability of each gram's last byte; each of its decisions uses the longest context that knows it."""
    nodes, bits = _decisions(keys & 255)
    p = np.full(nodes.shape, 0.5)
    for depth, mixture in enumerate(mixtures):
        context = (keys >> 8) & _mask(depth)
        at = _find(mixture.nodes, (context[:, None] << 8 | nodes).ravel()).reshape(nodes.shape)
        if len(mixture.nodes):
            p = np.where(at >= 0, mixture.ones[at], p)
    return np.log10(np.where(bits == 1, p, 1 - p)).sum(1)


def _whole_subtrees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``root`` in parts that hold all rows of each root."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= GRAMS_AT_ONCE and batch["root"].iloc[-1] != held[0]["root"].iloc[0]:
            rows = pd.concat(held)
            open_ = rows["root"] == rows["root"].iloc[-1]
            yield rows[~open_]
            held, size = [rows[open_]], int(open_.sum())
    if size:
        yield pd.concat(held)


def _by_subtree(grams: DataFrame) -> DataFrame:
    """Rows with a gram ``key`` dealt out and sorted by ``root``, the last ``TOP`` bytes of the context."""
    root = F.shiftright("key", 8).bitwiseAND(F.lit(_mask(TOP)))
    return grams.withColumn("root", root).repartition("root").sortWithinPartitions("root")


def weigh_top(grams: DataFrame) -> list[Mixture]:
    """Mixtures of the contexts shorter than ``TOP``, from all ``grams`` (``key``, ``n``)."""

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_subtrees(batches):
            nodes, weights = weigh_levels(rows["key"].to_numpy(), rows["n"].to_numpy(), range(TOP, DEPTH + 1))[1]
            yield pd.DataFrame({"node": nodes, "weight": weights})

    handed = _by_subtree(grams).mapInPandas(weigh, "node long, weight double").groupBy("node").agg(F.sum("weight").alias("weight")).toPandas()
    short = grams.groupBy(F.col("key").bitwiseAND(F.lit(_mask(TOP))).alias("key")).agg(F.sum("n").alias("n")).toPandas()
    below = handed["node"].to_numpy(np.int64), handed["weight"].to_numpy(float)
    levels, _ = weigh_levels(short["key"].to_numpy(np.int64), short["n"].to_numpy(float), range(TOP), below)
    return mix_levels(levels, range(TOP))


def gram_logs(grams: DataFrame, top: list[Mixture], wanted: DataFrame) -> DataFrame:
    """Log10 probability (``log``) of the last byte of each ``wanted`` gram (``key``, distinct), seen in training or not."""
    shared = grams.sparkSession.sparkContext.broadcast(top)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_subtrees(batches):
            asked, counted = rows.loc[rows["n"] == 0, "key"].to_numpy(), rows[rows["n"] > 0]
            if len(asked):
                depths = range(TOP, DEPTH + 1)
                levels, _ = weigh_levels(counted["key"].to_numpy(), counted["n"].to_numpy(), depths)
                mixtures = shared.value + mix_levels(levels, depths, shared.value[-1])
                for start in range(0, len(asked), GRAMS_AT_ONCE):
                    part = asked[start : start + GRAMS_AT_ONCE]
                    yield pd.DataFrame({"key": part, "log": log10_of(part, mixtures)})

    rows = grams.select("key", "n").unionByName(wanted.select("key", F.lit(0).cast("long").alias("n")))
    return _by_subtree(rows).mapInPandas(look_up, "key long, log double")


@dataclass(frozen=True)
class LanguageModel:
    """A context tree and the word counts beside it.

    ``gram_counts`` and ``word_counts`` (``key``, ``n``) hold everything seen in training, and ``top`` the mixtures of the
    shortest contexts.  The most frequent grams are also in ``common_grams`` with their log10 probability, the most
    frequent words in the sorted arrays ``common_keys`` and ``common_counts``.
    """

    gram_counts: DataFrame
    top: list[Mixture]
    common_grams: tuple[np.ndarray, np.ndarray]
    word_counts: DataFrame
    common_keys: np.ndarray
    common_counts: np.ndarray
    total: int
    distinct: int


class Counts:
    """Counts by key, gathered over the slices of a task until ``limit`` keys are held."""

    def __init__(self, kind: int, limit: int = 1_500_000):
        self.kind, self.limit, self.parts, self.held = kind, limit, [], 0

    def add(self, keys: np.ndarray, n: np.ndarray) -> Iterator[pd.DataFrame]:
        self.parts.append((keys, n))
        self.held += len(keys)
        if self.held > self.limit:
            yield from self.flush()

    def flush(self) -> Iterator[pd.DataFrame]:
        if self.parts:
            keys, inverse = np.unique(np.concatenate([keys for keys, _ in self.parts]), return_inverse=True)
            n = np.bincount(inverse, np.concatenate([n for _, n in self.parts]), len(keys)).astype(np.int64)
            self.parts, self.held = [], 0
            yield pd.DataFrame({"kind": self.kind, "key": keys, "n": n})


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    grams, words = Counts(GRAM), Counts(WORD)
    for batch in batches:
        texts = batch["text"].tolist()
        for part in text_slices(texts, SLICE):
            token_lists = [tokens_of(text) for text in texts[part]]
            yield from grams.add(*np.unique(gram_keys(token_lists)[0], return_counts=True))
            distinct, ids, _ = token_arrays(token_lists)
            yield from words.add(_word_keys(distinct), np.bincount(ids, minlength=len(distinct)))
    yield from grams.flush()
    yield from words.flush()


def fit_language_model(train: DataFrame, *, min_share: float = 2.0**-23) -> LanguageModel:
    """Count all texts of ``train`` (``text``; null counts as empty) and weigh the contexts.

    Words are counted by a 64-bit hash.  Words and grams with at least ``min_share`` of all occurrences are sent to
    every task; this bounds their number and doesn't change any score.  Without training texts every bit has
    probability one half.
    """
    counts = materialize(
        train.select("text").mapInPandas(_count, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")), "counts"
    )
    words, grams = (counts.where(f"kind = {kind}").select("key", "n") for kind in (WORD, GRAM))
    totals = {row["kind"]: row for row in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("n").alias("distinct")).collect()}
    total, distinct = (totals[WORD]["n"], totals[WORD]["distinct"]) if totals else (0, 0)
    common = words.where(F.col("n") >= max(1.0, min_share * total)).orderBy("key").toPandas()
    top = weigh_top(grams)
    frequent = gram_logs(grams, top, grams.where(F.col("n") >= (min_share * totals[GRAM]["n"] if totals else 0.0))).toPandas()
    common_grams = frequent["key"].to_numpy(np.int64), frequent["log"].to_numpy(float)
    return LanguageModel(grams, top, common_grams, words, common["key"].to_numpy(np.int64), common["n"].to_numpy(), int(total), int(distinct))


def score_texts(docs: DataFrame, model: LanguageModel, key: str = "doc_id") -> DataFrame:
    """Score every row of ``docs`` (``text`` and a ``key`` column): one row for each, repeated rows included.

    Returns the key, ``n_bytes`` (of the text as read), ``n_tokens`` and ``n_known`` (tokens seen in training), both with the end,
    ``score`` (log10 probability of the text), ``bits_per_byte`` (its code length) and ``unigram_score`` (log10
    probability from word counts alone, with 0.1 added to each count).  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.common_grams, model.common_keys, model.common_counts))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common_grams, common_keys, common_counts = shared.value
        table = HashTable(*common_grams, np.nan)
        common_logs = np.log10(common_counts + 0.1)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, ids_out = batch["text"].tolist(), batch["id"]
            for part in text_slices(texts, SLICE):
                token_lists = [tokens_of(text) for text in texts[part]]
                keys, byte_starts = gram_keys(token_lists)
                gram_log = table.lookup(keys)
                open_ = np.flatnonzero(np.isnan(gram_log))
                gram_log[open_] = 0
                ends = np.searchsorted(open_, byte_starts)
                rare_grams = [keys[open_[a:b]] for a, b in zip(ends, ends[1:], strict=False)]
                words, ids, starts = token_arrays(token_lists)
                word_keys = _word_keys(words)
                at = _find(common_keys, word_keys)
                known = at[ids] >= 0
                logs = np.where(at >= 0, common_logs[at] if len(common_logs) else 0.0, 0.0)
                rare_words = [word_keys[own[~seen]] for own, seen in ((ids[a:b], known[a:b]) for a, b in zip(starts, starts[1:], strict=False))]
                yield pd.DataFrame(
                    {
                        "row": row + np.arange(len(token_lists)),
                        "id": ids_out.iloc[part].to_numpy(),
                        "n_bytes": np.diff(byte_starts),
                        "n_tokens": np.diff(starts),
                        "n_common": sum_by_text(known.astype(np.int64), starts).astype(np.int64),
                        "common_log": sum_by_text(logs[ids], starts),
                        "gram_log": sum_by_text(gram_log, byte_starts),
                        "rare_words": rare_words,
                        "rare_grams": rare_grams,
                    }
                )
                row += len(token_lists)

    kind = docs.schema[key].dataType.simpleString()
    fixed = f"row long, id {kind}, n_bytes long, n_tokens long, n_common long, common_log double, gram_log double"
    scored = materialize(
        docs.select(F.col(key).alias("id"), "text").mapInPandas(score, f"{fixed}, rare_words array<long>, rare_grams array<long>"), "scored"
    )
    # Only words and grams below the share that makes them common are left to look up, so no key is hot in this join.
    words, grams = scored.select("row", F.explode("rare_words").alias("key")), scored.select("row", F.explode("rare_grams").alias("key"))
    word_logs = model.word_counts.select(F.lit(WORD).alias("kind"), "key", F.log10(F.col("n") + 0.1).alias("log"))
    logs = word_logs.unionByName(gram_logs(model.gram_counts, model.top, grams.select("key").distinct()).withColumn("kind", F.lit(GRAM)))
    looked_up = words.withColumn("kind", F.lit(WORD)).unionByName(grams.withColumn("kind", F.lit(GRAM))).join(logs, ["kind", "key"])
    is_word = F.col("kind") == WORD
    sums = looked_up.groupBy("row").agg(
        F.count_if(is_word).alias("n_rare"), F.sum(F.when(is_word, F.col("log"))).alias("rare_log"), F.sum(F.when(~is_word, F.col("log"))).alias("rare_gram_log")
    )
    size = F.log10(F.lit(model.total + 0.1 * (model.distinct + 1)))
    n_known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    unknown_log = (F.col("n_tokens") - n_known) * float(np.log10(0.1))
    return (
        scored.drop("rare_words", "rare_grams")
        .join(sums, "row", "left")
        .withColumn("score", F.col("gram_log") + F.coalesce("rare_gram_log", F.lit(0.0)))
        .select(
            F.col("id").alias(key),
            "n_bytes",
            "n_tokens",
            n_known.alias("n_known"),
            "score",
            (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
            (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) + unknown_log - F.col("n_tokens") * size).alias("unigram_score"),
        )
    )
