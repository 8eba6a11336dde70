"""Exact search for the highest inner products by pivot-table elimination.

With the distances of queries and candidates to many pivots at hand, the largest difference of two distances
to the same pivot is a lower bound of the distance between query and candidate, and so gives an upper bound of
their inner product.  Candidates are evaluated in the order of their bounds until no bound reaches the best
scores found.

Queries meet candidates in tiles: blocks of queries against blocks of candidates, each of a bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 32
QUERY_BLOCK = 1_000
CANDIDATE_BLOCK = 20_000
STEP = 512


def integer_vectors(vectors: DataFrame, column: str, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, each component x as floor(scale * x); rows with a missing or non-finite component are left out."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(column, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull() & finite).select("vec_id", whole.alias("vector"))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query, ties to the smaller id; a candidate with the query's id is passed over."""
    reals, query_reals = vectors.astype(float), queries.astype(float)
    pivots = reals[np.linspace(0, len(reals) - 1, min(PIVOTS, len(reals))).astype(int)]
    table, query_table = _distances(reals, pivots).T.copy(), _distances(query_reals, pivots)
    norms, query_norms = (reals**2).sum(1), (query_reals**2).sum(1)
    out = []
    for query_id, query, norm, row in zip(query_ids, queries, query_norms, query_table, strict=True):
        apart = np.zeros(len(ids))
        for own, others in zip(row, table, strict=True):
            np.maximum(apart, np.abs(others - own), out=apart)
        bounds = (norm + norms - apart**2) / 2
        bounds += 1e-9 * (norm + norms) + 1e-6  # more than the rounding of the distances
        order = np.argsort(-bounds)
        best_ids, best = np.empty(0, ids.dtype), np.empty(0, np.int64)
        for start in range(0, len(order), STEP):
            if len(best) == k and bounds[order[start]] < best[-1]:
                break
            some = order[start : start + STEP]
            some = some[ids[some] != query_id]
            best_ids, best = np.concatenate([best_ids, ids[some]]), np.concatenate([best, vectors[some] @ query])
            top = np.lexsort([best_ids, -best])[:k]
            best_ids, best = best_ids[top], best[top]
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(out, ignore_index=True)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's candidates with the highest inner products.

    Both frames have ``vec_id`` (long) and ``vector`` (array of longs).  Vectors are compared with vectors of the
    same length only.  A query id that repeats is searched once, with the smallest of its vectors.  A query with
    fewer candidates gets all of them; one without any has no row.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    query_blocks, candidate_blocks = -(-queries.count() // QUERY_BLOCK), -(-candidates.count() // CANDIDATE_BLOCK)
    if not query_blocks or not candidate_blocks:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score")).limit(0)

    def block(n: int) -> F.Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    tile = ["length", "query_block", "candidate_block"]
    left = queries.select(F.size("vector").alias("length"), block(query_blocks).alias("query_block"), every(candidate_blocks).alias("candidate_block"), "vec_id", "vector")
    right = candidates.select(F.size("vector").alias("length"), every(query_blocks).alias("query_block"), block(candidate_blocks).alias("candidate_block"), "vec_id", "vector")

    def search_tile(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(own) or not len(others):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(own["vec_id"].to_numpy(), np.stack(own["vector"]), others["vec_id"].to_numpy(), np.stack(others["vector"]), k)

    found = left.groupBy(*tile).cogroup(right.groupBy(*tile)).applyInPandas(search_tile, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
