"""Document quality by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics (logarithms and logits of lengths, character classes and
repetition).  Each class gets a mean and a covariance shrunk toward the pooled covariance and toward its
diagonal.  The score is the posterior from the difference of the two log densities, whose Mahalanobis
distances use the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.llm.text import bounded_sample

# Byte classes whose shares of a text are features.
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "newline": b"\n",
    "stop": b".,;:",
    "mark": b"!?",
    "symbol": b"#$%&*|@<>{}[]()=+~^_/\\\"'-`",
}
CLASS_OF_BYTE = np.full(256, len(BYTE_CLASSES))
for _number, _members in enumerate(BYTE_CLASSES.values()):
    CLASS_OF_BYTE[list(_members)] = _number


def _logit(share: np.ndarray | float, weight: np.ndarray | float) -> np.ndarray | float:
    """Logit of a share seen over ``weight`` items, pulled off 0 and 1 by half an item."""
    return np.log((share * weight + 0.5) / ((1 - share) * weight + 0.5))


def text_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of one text; null counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    n, n_words = len(data), len(words)
    counts = np.bincount(CLASS_OF_BYTE, np.bincount(np.frombuffer(data, np.uint8), minlength=256), len(BYTE_CLASSES) + 1)
    shares = counts / max(n, 1)
    damped = min(n, 2000)  # beyond that, a longer text makes a share no more extreme
    distinct = len(set(words))
    pairs = len(set(zip(words, words[1:], strict=False)))
    return np.array(
        [
            np.log1p(n_words),
            np.log1p(n / max(n_words, 1)),
            *_logit(shares[:-1], damped),
            _logit(distinct / max(n_words, 1), min(n_words, 500)),
            _logit(pairs / max(n_words - 1, 1) if n_words > 1 else 0.5, min(n_words, 500)),
            _logit(len(set(lines)) / len(lines), min(len(lines), 200)),
            np.log1p(n_words / len(lines)),
        ]
    )


DIMENSION = len(text_statistics(""))


@dataclass(frozen=True)
class QualityModel:
    """Per class (0, 1): log prior, mean, lower Cholesky factor of the covariance and its log determinant."""

    log_priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray

    def posterior(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = []
        for c in (0, 1):
            z = np.linalg.solve(self.factors[c], (x - self.means[c]).T)
            density.append(self.log_priors[c] - 0.5 * ((z * z).sum(0) + self.log_determinants[c]))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def discriminant(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrink: float, ridge: float) -> QualityModel:
    """Model from each class's row count, sum of vectors and sum of outer products.

    A class covariance is mixed with the pooled one by ``shrink`` (more for classes with few rows), and a share
    ``ridge`` of it is replaced by its diagonal.  A class without rows takes the pooled mean, so it can't win.
    """
    d = sums.shape[1]
    total = max(counts.sum(), 1)
    filled = np.maximum(counts, 1)[:, None]
    means = np.where(counts[:, None] > 0, sums / filled, sums.sum(0) / total)
    scatter = squares - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    pooled = scatter.sum(0) / total
    factors = []
    for c in (0, 1):
        weight = max(shrink, d / (counts[c] + d))
        cov = (1 - weight) * scatter[c] / filled[c] + weight * pooled
        cov = (1 - ridge) * cov + ridge * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
        factors.append(np.linalg.cholesky(cov))
    factors = np.array(factors)
    priors = np.log((counts + 0.5) / (total + 1))
    return QualityModel(priors, means, factors, 2 * np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(1))


def fit_quality(docs: DataFrame, labels: DataFrame, *, max_rows: int = 50_000, shrink: float = 0.05, ridge: float = 0.05) -> QualityModel:
    """Fit on ``docs`` (``doc_id``, ``text``) joined to ``labels`` (``doc_id``, ``label`` 0 or 1; null rows are left out).

    At most about ``max_rows`` labelled rows are used.  Tasks return sums of vectors and of outer products only.
    Without labels every text scores 0.5.
    """
    sample = bounded_sample(labels.where("label is not null").select("doc_id", F.col("label").cast("int")), "doc_id", max_rows)

    def moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((2, DIMENSION + 1, DIMENSION + 1))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"], strict=True):
                x = np.append(1.0, text_statistics(text))
                sums[int(label)] += np.outer(x, x)
        at = np.indices(sums.shape).reshape(3, -1)
        yield pd.DataFrame({"label": at[0], "row": at[1], "col": at[2], "value": sums.ravel()})

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("text", "label")
        .mapInPandas(moments, "label int, row int, col int, value double")
        .groupBy("label", "row", "col")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    sums = np.zeros((2, DIMENSION + 1, DIMENSION + 1))
    sums[rows["label"], rows["row"], rows["col"]] = rows["value"]
    return discriminant(sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:], shrink, ridge)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1, higher is better) to ``docs``; a null text scores as an empty one.

    All rows are kept; an existing ``quality`` column is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.posterior(np.array([text_statistics(text) for text in texts]).reshape(-1, DIMENSION)))

    return docs.withColumn("quality", score("text"))
