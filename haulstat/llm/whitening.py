"""Whitening of embeddings by their leading principal components, found by spectrum slicing.

The signs of the pivots of an LDL^T factorisation of a shifted covariance tell how many eigenvalues lie above the shift
(Sylvester's law of inertia).  Halving intervals by such counts isolates each leading eigenvalue, Rayleigh quotient
iteration then converges to it cubically, and two more counts certify that it has the number it was sought by.

Spark adds up the covariance; only that matrix, whose size is the square of the vectors' length, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.sources.session import materialize, release

# Bound of Bunch and Kaufman that limits the growth of entries during a factorisation.
PIVOT_BOUND = (1 + 17**0.5) / 8
EPS = np.finfo(float).eps


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of its shifted LDL^T factorisation.

    A pivot is one diagonal entry, or a block of two with one positive and one negative eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        last = len(rest) - 1
        column = np.abs(rest[:last, last])
        other = int(column.argmax()) if last else 0
        largest = column[other] if last else 0.0
        size = 1
        if abs(rest[last, last]) < PIVOT_BOUND * largest:
            row = np.abs(rest[other])
            row[other] = 0
            if abs(rest[last, last]) * row.max() < PIVOT_BOUND * largest**2:
                size = 1 if abs(rest[other, other]) >= PIVOT_BOUND * row.max() else 2
                to = last if size == 1 else last - 1
                rest[[other, to]] = rest[[to, other]]
                rest[:, [other, to]] = rest[:, [to, other]]
        pivot, link, rest = rest[-size:, -size:], rest[:-size, -size:], rest[:-size, :-size]
        if size == 2:
            above += 1
            rest -= link @ np.linalg.solve(pivot, link.T)
        else:
            above += int(pivot[0, 0] > 0)
            if pivot[0, 0]:
                rest -= link * (link.T / pivot[0, 0])
    return above


def rayleigh_iteration(matrix: np.ndarray, shift: float, known: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the ``known`` vectors (rows)."""
    vector = np.random.default_rng(0).standard_normal(len(matrix))
    best = (np.inf, shift, vector)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + 4 * EPS * scale) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - known.T @ (known @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - value * vector))
        if residual >= best[0] and best[0] <= 1e3 * EPS * scale:
            break
        best = min(best, (residual, value, vector), key=lambda found: found[0])
        if step >= 2:  # the first steps keep the shift, so that they turn to the eigenvalue nearest to it
            shift = value
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that are zero to rounding are left out.  Equal eigenvalues get any vectors at right angles.
    """
    scale = float(np.abs(matrix).sum(1).max()) if len(matrix) else 0.0
    margin = 16 * EPS * scale * max(len(matrix), 1)
    counts = {-margin: len(matrix), scale + margin: 0}
    values, vectors = [], np.empty((0, len(matrix)))
    while scale and len(values) < min(wanted, len(matrix)):
        number = len(values) + 1
        low = max(shift for shift, count in counts.items() if count >= number)
        high = min(shift for shift, count in counts.items() if count < number)
        narrow = high - low <= 4 * margin
        if narrow or counts[low] - counts[high] == 1:
            value, vector = rayleigh_iteration(matrix, (low + high) / 2, vectors, scale)
            if low - margin <= value <= high + margin:
                if value <= margin:
                    break
                if not eigenvalues_above(matrix, value + 4 * margin) < number <= eigenvalues_above(matrix, value - 4 * margin):
                    raise ArithmeticError(f"eigenvalue {number} is not where the counts place it")
                values.append(value)
                vectors = np.vstack([vectors, vector])
                continue
            if narrow:
                raise ArithmeticError(f"eigenvalue {number} was not reached")
        counts[(low + high) / 2] = eigenvalues_above(matrix, (low + high) / 2)
    return np.array(values), vectors


def summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all ``vectors`` of a matrix that ``part`` computes from each batch of them.

    Each partition adds up its own batches; the rows of the matrix are then added up side by side.
    """
    schema = f"row int, entries array<{kind}>"

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                found = part(np.stack(batch["vector"].to_list()))
                total = found if total is None else total + found
        if total is not None:
            yield pd.DataFrame({"row": range(len(total)), "entries": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "entries": [np.sum(rows["entries"].to_list(), axis=0)]})

    rows = vectors.mapInPandas(own, schema).groupBy("row").applyInPandas(add, schema).collect()
    return np.array([row["entries"] for row in sorted(rows, key=lambda row: row["row"])])


@dataclass(frozen=True)
class Whitening:
    """Sums and number of the vectors it was fitted on, its components, and how well it whitens those vectors."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less their mean: whole parts first, so that no digit is lost."""
        return (vectors - self.sums // self.count) - self.sums % self.count / self.count

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.values)


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on each distinct ``vector`` (array of longs) once.

    There are fewer components if the vectors are shorter or don't vary in as many directions.  Vectors of another length than
    the most common one (the longest of several), and empty ones, take no part.  The sums must fit a long.
    """
    distinct = materialize(vectors.where(F.size("vector") > 0).select("vector").distinct(), "distinct")
    length = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        release(distinct)
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    fitted = distinct.where(F.size("vector") == length["length"])
    sums = summed(fitted, lambda rows: rows.sum(0, keepdims=True), "long")[0]
    none = Whitening(length["count"], sums, np.zeros(0), np.zeros((0, len(sums))), np.zeros(0), 0.0)

    def products(rows: np.ndarray) -> np.ndarray:
        return rows.T @ rows

    covariance = summed(fitted, lambda rows: products(none.centred(rows)), "double") / none.count
    values, found = leading_eigenpairs((covariance + covariance.T) / 2, components)
    error = 0.0
    if len(values):
        model = Whitening(none.count, sums, values, found, values, 0.0)
        whitened = summed(fitted, lambda rows: products(model.project(rows)), "double") / none.count
        error = float(np.abs(whitened - np.eye(len(values))).max())
    release(distinct)
    return Whitening(none.count, sums, values, found, values / (np.trace(covariance) or 1.0), error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (one number for each component) and ``deviation`` added.

    ``deviation`` is the squared distance from the mean, times the squared number of fitted vectors: a whole number,
    exact while it fits a long.  Rows of another length than the fitted vectors are left out; repeated rows stay.
    """

    @F.pandas_udf("deviation long, whitened array<double>")
    def projected(batch: pd.Series) -> pd.DataFrame:
        rows = np.stack(batch.to_list()) if len(batch) else np.zeros((0, len(model.sums)), np.int64)
        apart = model.count * (rows - model.sums // model.count) - model.sums % model.count
        return pd.DataFrame({"deviation": (apart**2).sum(1), "whitened": list(model.project(rows))})

    fitting = vectors.where((F.size("vector") == len(model.sums)) & F.lit(model.count > 0))
    both = fitting.select(F.struct(*vectors.columns).alias("row"), projected.asNondeterministic()("vector").alias("made"))
    kept = [F.col("row")[column].alias(column) for column in vectors.columns if column not in ("deviation", "whitened")]
    return both.select(*kept, F.col("made")["deviation"].alias("deviation"), F.col("made")["whitened"].alias("whitened"))
