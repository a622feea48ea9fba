"""Exact top-k inner products over norm-sorted vectors.

Vectors are range-partitioned by descending length into blocks. Every query first
meets the block of the longest vectors, which gives it a good k-th score. Further
blocks follow in rounds, each of twice as many, and the k-th scores rise from round
to round. A query only goes on to blocks whose longest vector could still reach
its score, as no product exceeds the product of the lengths. Inside a block, vectors are taken
by descending length too. A rotation, from the singular value decomposition of
a sample, puts most of every vector into its first components; the sum over
these plus the product of the lengths of the rest bounds the score
(Cauchy-Schwarz), and only pairs whose bound reaches the query's k-th score are
multiplied out. The rotation only decides how much is pruned, never the result.

A task holds one block of vectors and one of queries, and returns at most k rows
for each query.

Defined results for odd rows: vectors that are NULL or hold a NULL or a
non-finite component take no part. Missing components of shorter vectors count
as zero. Of equal scores the smaller id ranks first. Rows with the query's id
are not its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.common import work_table

BLOCK_VECTORS = 25_000
BLOCK_QUERIES = 4_000
#: Vectors that the rotation is fitted on.
SAMPLE = 4_000
#: Vectors of a block that are compared at a time, after a first small step that sets the scores to beat.
STEP = 2_048


def _matrix(values: pd.Series, size: int) -> np.ndarray:
    """Rows of little-endian doubles, filled up with zeros."""
    if not len(values):
        return np.zeros((0, size))
    rows = [np.frombuffer(v, dtype="<f8") for v in values]
    if all(len(r) == size for r in rows):
        return np.stack(rows)
    out = np.zeros((len(rows), size))
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out


def integer_vectors(table: DataFrame, vector: str, scale: int) -> DataFrame:
    """``vec_id``, ``floor(scale * component)`` as packed doubles, and the length; only valid vectors."""
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.floor(scale * np.asarray(v, dtype=np.float64)) for v in batch["vector"]]
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "vector": [v.astype("<f8").tobytes() for v in found],
                "norm": [float(np.sqrt(v @ v)) for v in found], "size": [len(v) for v in found],
            })

    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    valid = table.select("vec_id", F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", finite)
    )
    return valid.mapInPandas(over, "vec_id long, vector binary, norm double, size int")


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """An orthonormal basis whose first directions hold most of the vectors' weight."""
    sample = _matrix(vectors.select("vector").limit(SAMPLE).toPandas()["vector"], size)
    if not size or not len(sample):
        return np.eye(size)
    return np.linalg.svd(sample.T @ sample)[0]


def _search(size: int, rotation: np.ndarray, k: int):
    """Top k of a block of vectors for a block of queries, each with the score to beat."""
    head = max(1, size // 4)

    def over(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        vectors = vectors.sort_values(["norm", "vec_id"], ascending=[False, True])
        q, x = _matrix(queries["vector"], size), _matrix(vectors["vector"], size)
        q_ids, x_ids, q_norm, x_norm = (t[c].to_numpy() for t, c in ((queries, "vec_id"), (vectors, "vec_id"), (queries, "norm"), (vectors, "norm")))
        q_turned, x_turned = q @ rotation, x @ rotation
        q_rest, x_rest = (np.sqrt((t[:, head:] ** 2).sum(axis=1)) for t in (q_turned, x_turned))
        least = queries["least"].to_numpy(dtype=np.float64).copy()  # the k-th score so far
        last = np.full(len(q), np.iinfo(np.int64).max)  # and the id that has it
        row, ids, scores = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        start, step = 0, 4 * k
        while start < len(x):
            part = slice(start, start + step)
            slack = 1e-9 * (1 + q_norm * x_norm[start])  # the rotated sums are rounded
            live = np.flatnonzero(q_norm * x_norm[start] + slack >= least)
            if not len(live):
                break
            bound = q_turned[live, :head] @ x_turned[part, :head].T + np.outer(q_rest[live], x_rest[part])
            a, b = np.nonzero(bound + slack[live, None] >= least[live, None])
            if 8 * len(a) > bound.size:  # most pairs are left: one product of matrices is quicker
                found = (q[live] @ x[part].T)[a, b]
            else:
                found = np.concatenate([np.empty(0)] + [
                    np.einsum("ij,ij->i", q[live[a[i : i + 100_000]]], x[part][b[i : i + 100_000]]) for i in range(0, len(a), 100_000)
                ])
            a, b = live[a], x_ids[part][b]
            better = ((found > least[a]) | ((found == least[a]) & (b < last[a]))) & (b != q_ids[a])
            if better.any():
                row, ids, scores = (np.concatenate(p) for p in ((row, a[better]), (ids, b[better]), (scores, found[better])))
                order = np.lexsort((ids, -scores, row))
                row, ids, scores = row[order], ids[order], scores[order]
                first = np.searchsorted(row, np.arange(len(q)))
                top = np.arange(len(row)) - first[row] < k
                row, ids, scores = row[top], ids[top], scores[top]
                ends = np.searchsorted(row, np.arange(len(q)), side="right")
                full = np.flatnonzero(ends - np.searchsorted(row, np.arange(len(q))) == k)
                least[full], last[full] = scores[ends[full] - 1], ids[ends[full] - 1]
            start, step = start + step, STEP
        return pd.DataFrame({"query_id": q_ids[row], "vec_id": ids, "score": scores})

    return over


def _best(scores: DataFrame, k: int) -> DataFrame:
    """The k highest scores of every query, with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k)


def still_asked(queries: DataFrame, best: DataFrame, longest: DataFrame, k: int) -> DataFrame:
    """Each query with the blocks that could still hold one of its k best, and the score to reach there.

    ``longest`` has the length of every block's longest vector; a block is out of
    reach if that and the query's length together stay below the k-th score so far.
    """
    reached = best.where(F.col("rank") == k).select("query_id", F.col("score").alias("kth"))
    least = F.coalesce(F.col("kth"), F.lit(float("-inf")))
    return (
        queries.join(reached, F.col("vec_id") == F.col("query_id"), "left").withColumn("least", least)
        .join(longest, F.col("norm") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
        .select("vec_id", "vector", "norm", "part", "block", "least")
    )


def top_k(table: DataFrame, is_query: Column, k: int = 20, vector: str = "embedding", scale: int = 64,
          block_vectors: int = BLOCK_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the k largest inner products of every query.

    Scores are exact while they stay below 2 ** 53.
    """
    vectors = work_table(integer_vectors(table, vector, scale), "vectors")
    n, size = vectors.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    blocks = -(-n // block_vectors) or 1

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = TaskContext.get().partitionId()
        for batch in batches:
            yield batch.assign(block=block)

    columns = "vec_id long, vector binary, norm double"
    by_length = vectors.select("vec_id", "vector", "norm").repartitionByRange(blocks, F.desc("norm"), F.xxhash64("vec_id"))
    blocked = work_table(by_length.mapInPandas(numbered, f"{columns}, block int"), "vector-blocks")
    queries = vectors.where(is_query).select("vec_id", "vector", "norm")
    groups = -(-queries.count() // block_queries) or 1
    queries = queries.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    search = _search(size, _rotation(vectors, size), k)
    found = "query_id long, vec_id long, score double"

    def meet(asked: DataFrame, held: DataFrame) -> DataFrame:
        """Bring each block of vectors together with the parts of the queries that ask for it."""
        parts = asked.select(F.col("part").alias("for_part"), F.col("block").alias("held_in")).distinct()
        brought = held.join(parts, F.col("block") == F.col("held_in")).drop("block")
        return asked.groupBy("part", "block").cogroup(brought.groupBy("for_part", "held_in")).applyInPandas(search, found)

    longest = blocked.groupBy("block").agg(F.max("norm").alias("longest"))
    start = queries.withColumns({"block": F.lit(0), "least": F.lit(float("-inf"))})
    best, done = work_table(_best(meet(start, blocked.where("block = 0")), k), "best-scores"), 1
    while done < blocks:  # each round visits as many blocks as all before it
        this_round = F.col("block").between(done, 2 * done - 1)
        asked = still_asked(queries, best, longest.where(this_round), k)
        best = work_table(_best(best.drop("rank").unionByName(meet(asked, blocked.where(this_round))), k), "best-scores")
        done *= 2
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
