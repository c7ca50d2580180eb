"""Exact nearest vectors by inner product, skipping blocks that can't hold one.

Vectors are cut into chunks, and a chunk's vectors into blocks of similar ones.
Each block keeps its matrix (the forward index) and the greatest and least value
of every component. Summing, over a query's components, the product with the
extreme that is larger bounds the scores of a whole block. A query visits the blocks
in order of their bounds and stops where a bound falls below its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.staging import staged
from navlake.sources.tables import table_path

BLOCK, CHUNK, QUERIES = 128, 8192, 1024
EXACT = 2.0 ** 53  # products and sums below this are exact in double precision


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def best_in_chunk(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query_id, vec_id, score) of each query's ``k`` best vectors but itself; ties to the smaller id."""
    peak = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if peak < EXACT else np.int64
    order = np.lexsort((vectors.max(1, initial=0), np.abs(vectors).argmax(1) if vectors.shape[1] else ids))
    ids, vectors, queries = ids[order], vectors[order].astype(kind), queries.astype(kind)
    starts = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    least = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), least)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = visits[active, turn]
        going = (scores[active, -1] == least) | (bounds[active, block] >= scores[active, -1])
        active, block = active[going], block[going]
        if not len(active):
            break
        for b in np.unique(block):
            at, rows = active[block == b], slice(starts[b], starts[b] + BLOCK)
            new = (queries[at] @ vectors[rows].T).astype(np.int64)
            names = np.broadcast_to(ids[rows], new.shape)
            own = names == query_ids[at][:, None]
            every = np.hstack([scores[at], np.where(own, least, new)])
            named = np.hstack([found[at], np.where(own, np.iinfo(np.int64).max, names)])
            top = np.lexsort((named, ~every), axis=1)[:, :k]
            scores[at], found[at] = np.take_along_axis(every, top, 1), np.take_along_axis(named, top, 1)
    query, place = np.nonzero(found != np.iinfo(np.int64).max)
    return query_ids[query], found[query, place], scores[query, place]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best vectors.

    Both tables have vec_id and vector (array<long>); a shorter vector counts
    as if filled with zeros. Scores must fit a long. A vector isn't compared
    with a query of its own id. Rows with a null are ignored; of rows with one
    id, the least vector counts. Fewer candidates than ``k`` are all returned.
    """
    def prepared(df: DataFrame) -> DataFrame:
        return staged(df.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")

    queries, vectors = prepared(queries), prepared(vectors)
    rows = -(-queries.count() // QUERIES), -(-vectors.count() // CHUNK)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in its own part, once for every part of the other table."""
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(max(1, others) - 1)).cast("array<long>"))))

    def search(query: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        if query.empty or chunk.empty:
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        width = max(map(len, [*query["vector"], *chunk["vector"]]))
        found = best_in_chunk(query["vec_id"].to_numpy(), _matrix(query["vector"], width),
                              chunk["vec_id"].to_numpy(), _matrix(chunk["vector"], width), k)
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], found)))

    left = dealt(queries, "_queries", rows[0], "_chunk", rows[1]).groupBy("_queries", "_chunk")
    right = dealt(vectors, "_chunk", rows[1], "_queries", rows[0]).groupBy("_queries", "_chunk")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("place", "match"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "match.vec_id", (-F.col("match.below")).alias("score")))


def in_steps(vector: Column | str, steps: int = 1024) -> Column:
    """A vector's components as whole numbers of 1/``steps``, rounded down; null if any is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", in_steps(F.col("embedding")).alias("vector"))
    return top_matches(vectors.where("vec_id % 100 = 0"), vectors)
