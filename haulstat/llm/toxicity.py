"""Toxicity scores from a weighted finite-state grammar over clauses.

A lexicon gives each word a class (insult, threat, target, negation, reported speech, clause end, other).  Insult weights are
learned: a word takes the weight of its most telling stem, the log-odds of finding that stem in toxic rather than
in clean training texts.  Five small transducers read classes, write classes, and scale what they let through:

1. *negation*: an insult soon after a negation counts little, a threat not at all;
2. *threat*: a verb of violence is a threat only near a target ("kill you", "dich töten");
3. *insult*: an insult that follows another one closely counts more;
4. *target*: an insult in a clause that names a target counts more;
5. *report*: what follows a verb of speech is quoted and counts half.

They are composed into one table, which reads each clause once and writes its score.  A logistic curve fitted on training
texts turns a text's clause scores into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.llm.text import bounded_sample, sum_by_text, text_slices, token_arrays

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, END = range(7)

# Closed word classes of the grammar, in English, Spanish, French and German.
TARGETS = "you your yourself he she they them tú usted ustedes vosotros tu toi vous ton ihr du dich dir euch sie"
NEGATIONS = "not never isn't aren't nunca jamás jamais pas nicht nie kein keine"
REPORTS = "said says wrote quoted claimed called dijo escribió afirmó llamó dit écrit affirme sagte schrieb behauptete nannte"
THREATS = "kill hurt destroy punish matar matarte destruir tuer frapper détruire töten umbringen vernichten"
# Common insults that count as known before any label is seen.
INSULTS = "idiot idiota imbécile idiotisch moron stupid estúpido stupide dumm fool loser scum worthless pathetic disgusting"

TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.!?;\n]")
THREAT_WEIGHT = 3.0
CLOSED = {
    word: (kind, THREAT_WEIGHT if kind == THREAT else 0.0)
    for kind, words in ((TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS))
    for word in words.split()
} | {mark: (END, 0.0) for mark in ".!?;\n"}
STEM_LENGTHS = range(3, 11)
FEATURES = 4


def stems(word: str) -> list[str]:
    """The word's beginnings, and the whole word marked by a final ``$``."""
    return [word[:n] for n in STEM_LENGTHS if n < len(word)] + [word + "$"]


@dataclass(frozen=True)
class ToxicityModel:
    """Learned stem weights and the coefficients (bias first) of the logistic curve."""

    stem_weights: dict[str, float]
    coefficients: np.ndarray


def classify_word(word: str, weights: dict[str, float]) -> tuple[int, float]:
    """The lexicon transducer: class and weight of one token."""
    if word in CLOSED:
        return CLOSED[word]
    weight = max((weights.get(stem, 0.0) for stem in stems(word)), default=0.0)
    return (INSULT, weight) if weight > 0 else (OTHER, 0.0)


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: for each state and class read, the next state, the class written and a factor.

    State 0 is the start.
    """

    moves: np.ndarray
    writes: np.ndarray
    factors: np.ndarray


def transducer(states: int, arcs: dict[tuple[int, int], tuple[int, int, float]], fade: dict[int, int] | None = None) -> Transducer:
    """``arcs`` maps (state, class read) to (next state, class written, factor).

    Any other class passes unchanged; the state then becomes what ``fade`` has for it, or stays, and is 0 after a clause end.
    """
    rows = [[arcs.get((state, kind), (0 if kind == END else (fade or {}).get(state, state), kind, 1.0)) for kind in range(END + 1)] for state in range(states)]
    moves, writes, factors = np.moveaxis(np.array(rows), 2, 0)
    return Transducer(moves.astype(int), writes.astype(int), factors)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that passes what ``first`` writes to ``second``; factors multiply."""
    size = len(second.moves)
    read = first.writes[:, None, :]
    state = np.arange(size)[None, :, None]
    moves = first.moves[:, None, :] * size + second.moves[state, read]
    shape = (len(first.moves) * size, END + 1)
    return Transducer(moves.reshape(shape), second.writes[state, read].reshape(shape), (first.factors[:, None, :] * second.factors[state, read]).reshape(shape))


def clause_grammar() -> Transducer:
    """The composed grammar.  A fading state counts down the words for which something is still near."""
    near = {2: 1, 1: 0}
    negation = {(state, NEGATION): (2, NEGATION, 1.0) for state in range(3)}
    negation |= {(state, INSULT): (state - 1, INSULT, 0.3) for state in (1, 2)} | {(state, THREAT): (state - 1, OTHER, 1.0) for state in (1, 2)}
    # States 1 to 3: a target was named that many words ago or less; 4 to 6: a verb of violence awaits its target.
    threat = {(state, TARGET): (3, TARGET, 1.0) for state in range(4)} | {(state, TARGET): (3, THREAT, 1.0) for state in (4, 5, 6)}
    threat |= {(state, THREAT): (6, OTHER, 1.0) for state in (0, 4, 5, 6)} | {(state, THREAT): (0, THREAT, 1.0) for state in (1, 2, 3)}
    insult = {(0, INSULT): (2, INSULT, 1.0)} | {(state, INSULT): (2, INSULT, 1.3) for state in (1, 2)}
    target = {(state, TARGET): (1, TARGET, 1.0) for state in (0, 1)} | {(1, INSULT): (1, INSULT, 1.2)}
    report = {(state, REPORT): (1, REPORT, 1.0) for state in (0, 1)} | {(1, kind): (1, kind, 0.5) for kind in (INSULT, THREAT)}
    parts = [
        transducer(3, negation, near),
        transducer(7, threat, {1: 0, 2: 1, 3: 2, 4: 0, 5: 4, 6: 5}),
        transducer(3, insult, near),
        transducer(2, target),
        transducer(2, report),
    ]
    return reduce(compose, parts)


GRAMMAR = clause_grammar()
# Next state, factor of the word's own weight, and weight of a threat that it completes, by state and class.
STEPS = [
    list(zip(moves, np.where(writes == INSULT, factors, 0.0).tolist(), np.where(writes == THREAT, factors * THREAT_WEIGHT, 0.0).tolist(), strict=True))
    for moves, writes, factors in zip(GRAMMAR.moves.tolist(), GRAMMAR.writes, GRAMMAR.factors, strict=True)
]


def clause_scores(kinds: list[int], weights: list[float]) -> list[float]:
    """Scores of the clauses in which the grammar matches an insult or a threat."""
    scores, total, state = [], 0.0, 0
    for kind, weight in zip(kinds, weights, strict=True):
        state, factor, threat = STEPS[state][kind]
        total += weight * factor + threat
        if kind == END and total:
            scores.append(total)
            total = 0.0
    return [*scores, total] if total else scores


def clause_features(texts: list[str | None], stem_weights: dict[str, float]) -> np.ndarray:
    """Per text: summed, largest and per-word clause scores (damped) and the number of matched clauses."""
    out = np.zeros((len(texts), FEATURES))
    for part in text_slices(texts):
        words, ids, starts = token_arrays(TOKEN.findall((text or "").lower()) for text in texts[part])
        classes = [classify_word(word, stem_weights) for word in words]
        kinds = np.array([kind for kind, _ in classes], np.int8)
        weights = np.array([weight for _, weight in classes])
        hits = sum_by_text((weights[ids] > 0).astype(np.int8), starts) if len(words) else np.zeros(len(starts) - 1)
        for i in np.flatnonzero(hits):
            own = ids[starts[i] : starts[i + 1]]
            scores = clause_scores(kinds[own].tolist(), weights[own].tolist())
            if not scores:
                continue
            total = sum(scores)
            out[part.start + i] = (math.log1p(total), max(scores), math.log1p(1000 * total / (len(own) + 50)), math.log1p(len(scores)))
    return out


def _stem_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text, label in zip(batch["text"], batch["label"], strict=True):
            found = {stem for word in set(TOKEN.findall((text or "").lower())) - CLOSED.keys() for stem in stems(word)}
            rows.append(pd.DataFrame({"stem": list(found), "toxic": int(label), "clean": 1 - int(label)}))
        if rows:
            yield pd.concat(rows).groupby("stem", as_index=False).sum()


def learn_stems(train: DataFrame, min_share: float, min_log_odds: float) -> dict[str, float]:
    """Stems found in at least ``min_share`` of the toxic texts whose log-odds reach ``min_log_odds``.

    The share bounds the number of stems: a text of average length holds a fixed number of them.
    """
    totals = train.agg(F.sum("label").alias("toxic"), F.count("label").alias("all")).first()
    toxic, clean = int(totals["toxic"] or 0), int(totals["all"] - (totals["toxic"] or 0))
    weights = {word + "$": 3.0 for word in INSULTS.split()}
    if not toxic:
        return weights
    counted = train.mapInPandas(_stem_counts, "stem string, toxic long, clean long")
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    found = (
        counted.groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= max(2.0, min_share * toxic)) & (odds >= min_log_odds))
        .select("stem", odds.alias("weight"))
        .toPandas()
    )
    return weights | dict(zip(found["stem"], found["weight"], strict=True))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps; bias first."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, *, max_rows: int = 20_000, min_share: float = 0.01, min_log_odds: float = 3.5
) -> ToxicityModel:
    """Learn the grammar's insult stems and the logistic curve.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``label`` (1 toxic, 0 clean; null rows are
    left out).  At most about ``max_rows`` labelled rows are used.  Copies and near copies mostly share their
    smallest word hash; one text of each such set is used, so that copied wording isn't mistaken for insults.
    Two thirds of the texts teach the stems, the rest the curve.  Without toxic labels only the built-in
    insults count.
    """
    sample = bounded_sample(labels.where("label is not null").select("doc_id", F.col("label").cast("int")), "doc_id", max_rows)
    sketch = F.array_min(F.transform(F.split(F.lower("text"), r"\s+"), lambda word: F.xxhash64(word)))
    train = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .withColumn("sketch", F.coalesce(sketch, F.lit(0)))
        .groupBy("sketch", "label")
        .agg(F.min_by("text", "doc_id").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("sketch", F.lit("fold")), F.lit(3)))
        .persist()
    )
    try:
        weights = learn_stems(train.where("fold > 0").select("text", "label"), min_share, min_log_odds)

        def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = clause_features(batch["text"].tolist(), weights)
                yield pd.DataFrame({"label": batch["label"], "x": list(x)})

        rows = train.where("fold = 0").select("text", "label").mapInPandas(featurise, "label int, x array<double>").toPandas()
    finally:
        train.unpersist()
    # Four made-up texts, two without a match and two with strong ones, anchor the curve when labels are few.
    anchors = np.array([np.zeros(FEATURES)] * 2 + [[3.0, 10.0, 4.0, 1.1]] * 2)
    x = np.vstack([anchors, *([np.vstack(rows["x"])] if len(rows) else [])])
    y = np.concatenate([[0, 0, 1, 1], rows["label"].to_numpy(float)])
    return ToxicityModel(weights, fit_logistic(x, y))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``; a null or empty text scores as one without matches.

    Rows, their order of columns and repeated rows are kept; an existing ``toxicity`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        beta = shared.value.coefficients
        for texts in batches:
            x = clause_features(texts.tolist(), shared.value.stem_weights)
            yield pd.Series(1 / (1 + np.exp(-np.clip(beta[0] + x @ beta[1:], -30, 30))))

    return docs.withColumn("toxicity", score("text"))
