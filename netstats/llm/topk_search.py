"""Exact top-k search by inner product with a three-phase uniform threshold.

A score is the sum of partial scores over segments of the vector. The search
reads the candidates twice, in blocks, against blocks of queries:

1. In every block each query lists its k best partial scores of each segment.
   The whole scores of the listed vectors are gathered, and the k-th best is a
   score that k vectors are known to reach.
2. A vector that reaches it has at least one partial score of that value
   divided by the number of segments. This safe cutoff goes out with the
   queries, and every block collects the vectors with such a partial score.
3. Only the collected vectors are scored in full, and the best k are kept.

Both sides are dealt into blocks of bounded size by a hash of their ids, so no
task holds more than one block of each and nothing passes through the driver.

Nulls and odd rows: a vector that is null or holds a null or non-finite number
takes no part, nor does one without an id. Of rows that repeat an id the
smallest vector counts. Shorter vectors count as if filled up with zeros. Equal
scores rank by id. Extra columns are ignored. Without queries or candidates
there are no rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netstats.operators.iterate import materialize

BLOCK_QUERIES = 16384  # every vector is sent once for each block of queries
BLOCK_VECTORS = 8192
SCORED_QUERIES = 512  # queries of a block that are scored at once
SEGMENTS = 2
UNREACHED = -(1 << 62)  # for queries with fewer than k candidates: below every score
EXACT_FLOAT = 2.0 ** 53  # integers up to here are exact in floating point


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, vector)``: each component x as floor(scale * x), usable vectors only."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & finite)
            .select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * scale))
                    .alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _numbers(queries: pd.DataFrame, vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Both blocks as matrices: floating point where every sum is exact in it, else integers."""
    width = max(1, queries["vector"].map(len).max(), vectors["vector"].map(len).max())
    q, x = _matrix(queries["vector"], width), _matrix(vectors["vector"], width)
    largest = float(np.abs(q).max()) * float(np.abs(x).max()) * width
    return (q.astype(float), x.astype(float)) if largest < EXACT_FLOAT else (q, x)


def _segments(width: int) -> list[slice]:
    edges = np.linspace(0, width, SEGMENTS + 1).astype(int)
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _ranked(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """The k best of one query's scored vectors, without the query itself."""
    other = ids != query
    ids, scores = ids[other], scores[other]
    best = np.lexsort((ids, -scores))[:k]
    return [(query, int(ids[i]), int(scores[i])) for i in best]


def _frame(rows: list[tuple[int, int, int]]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def list_best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Phase 1 in one pair of blocks: whole scores of vectors with a leading partial score."""
    if queries.empty or vectors.empty:
        return _frame([])
    q, x = _numbers(queries, vectors)
    ids = vectors["vec_id"].to_numpy()
    n = min(k + 1, len(ids))  # one more, since the query itself may lead
    listed = np.concatenate([
        np.argpartition(-(q[:, s] @ x[:, s].T), n - 1, axis=1)[:, :n] for s in _segments(q.shape[1])
    ], axis=1)
    rows: list[tuple[int, int, int]] = []
    for i, query in enumerate(queries["vec_id"]):
        chosen = np.unique(listed[i])
        rows += _ranked(query, ids[chosen], x[chosen] @ q[i], k)
    return _frame(rows)


def score_sufficient(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Phases 2 and 3 in one pair of blocks: exact best k of all vectors past the cutoff."""
    if queries.empty or vectors.empty:
        return _frame([])
    q, x = _numbers(queries, vectors)
    ids = vectors["vec_id"].to_numpy()
    cutoff = queries["reached"].to_numpy()[:, None] // SEGMENTS
    enough = np.zeros((len(q), len(x)), bool)
    for s in _segments(q.shape[1]):
        enough |= (q[:, s] @ x[:, s].T) >= cutoff
    rows: list[tuple[int, int, int]] = []
    for i, query in enumerate(queries["vec_id"]):
        chosen = np.flatnonzero(enough[i])
        rows += _ranked(query, ids[chosen], x[chosen] @ q[i], k)
    return _frame(rows)


def _over_blocks(queries: DataFrame, vectors: DataFrame, n_queries: int, n_vectors: int,
                 step, k: int) -> DataFrame:
    """Run ``step`` on every pair of a block of queries and a block of vectors."""
    q_blocks = math.ceil(n_queries / BLOCK_QUERIES)
    v_blocks = math.ceil(n_vectors / BLOCK_VECTORS)

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("qb", block(q_blocks)).withColumn("vb", every(v_blocks))
    right = vectors.withColumn("vb", block(v_blocks)).withColumn("qb", every(q_blocks))

    def run(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([step(q.iloc[i:i + SCORED_QUERIES], v, k)
                          for i in range(0, max(len(q), 1), SCORED_QUERIES)])

    return (left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb"))
            .applyInPandas(run, "query_id long, vec_id long, score long"))


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's best k over all blocks, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k highest inner products.

    Both tables hold ``(vec_id, vector)`` with integer vectors whose products
    fit 64 bits. A vector with the query's own id is no candidate for it.
    """
    n_queries, n_vectors = queries.count(), vectors.count()
    if not n_queries or not n_vectors:
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long")
    listed = _over_blocks(queries, vectors, n_queries, n_vectors, list_best, k)
    reached = _best(listed, k).where(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id"), F.col("score").alias("reached"))
    informed = materialize(queries.join(reached, "vec_id", "left").select(
        "vec_id", "vector", F.coalesce("reached", F.lit(UNREACHED)).alias("reached")))
    found = _over_blocks(informed, vectors, n_queries, n_vectors, score_sufficient, k)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
