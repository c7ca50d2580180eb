"""Cluster vectors with Lloyd's algorithm, sharded by dimension, in exact integer arithmetic.

Vectors are stored as blocks: some thousand vectors by some of their
components. A task measures a block against the same components of all
centroids. Adding the blocks of one run of vectors by key gives the whole
distances and with them each vector's nearest centroid. Every shard of
components then moves its own slice of the centroids to the mean of their
vectors. So no task needs whole vectors, whatever their length, and no result
depends on the order or partitioning of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.integers import squared_distances, whole_vectors
from navlake.llm.staging import staged
from navlake.sources.tables import table_path

RUN, SHARD = 4096, 32  # vectors and components of a block


def _narrow(values: np.ndarray, kind: str) -> bytes:
    """The numbers in as few bytes each as they need; ``kind`` is i for signed and u for unsigned ones."""
    return next(values.astype(t) for t in (f"{kind}1", f"{kind}2", f"{kind}4", f"{kind}8")
                if not len(values) or np.iinfo(t).min <= values.min() and values.max() <= np.iinfo(t).max).tobytes()


def _wide(data: bytes, kind: str, rows: int, columns: int) -> np.ndarray:
    size = len(data) // max(1, rows * columns)
    return np.frombuffer(data, f"{kind}{size}").astype(np.int64).reshape(rows, columns) if size else np.zeros((rows, columns), np.int64)


def _blocks(vectors: DataFrame, width: int, steps: int) -> DataFrame:
    """run, shard, size, ids (in a run's first shard only) and components of every block."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            places, whole = whole_vectors(batch.column(1), steps, width)
            ids = batch.column(0).take(pa.array(places))
            for at in range(0, len(whole), RUN):
                some = whole[at:at + RUN]
                starts = range(0, width, SHARD)
                yield pa.record_batch([
                    pa.array([run] * len(starts)), pa.array(range(len(starts)), pa.int32()), pa.array([len(some)] * len(starts), pa.int32()),
                    pa.array([None if s else ids[at:at + RUN].to_pylist() for s in starts], pa.list_(pa.int64())),
                    pa.array([_narrow(some[:, s:s + SHARD].ravel(), "i") for s in starts], pa.binary())],
                    ["run", "shard", "size", "ids", "components"])
                run += 1
    return staged(vectors.select("vec_id", "vector").mapInArrow(cut, "run long, shard int, size int, ids array<long>, components binary"), "vector-blocks")


def _distances(blocks: DataFrame, centroids: np.ndarray, *others: str) -> DataFrame:
    """run, size and ``others`` of every block, with its part of the squared distances to all centroids."""
    shared = blocks.sparkSession.sparkContext.broadcast(centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for shard, size, data in zip(*(batch.column(c).to_pylist() for c in ("shard", "size", "components"))):
                own = shared.value[:, shard * SHARD:(shard + 1) * SHARD]
                parts.append(_narrow(squared_distances(_wide(data, "i", size, own.shape[1]), own).ravel(), "u"))
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(parts, pa.binary())], [*kept, "distances"])

    kept = ["run", "size", *others]
    types = [f"{f.name} {f.dataType.simpleString()}" for f in blocks.select(kept).schema]
    return blocks.select("shard", "components", *kept).mapInArrow(measure, ", ".join([*types, "distances binary"]))


def _added(blocks: pd.DataFrame, count: int) -> np.ndarray:
    return sum(_wide(d, "u", blocks["size"].iat[0], count) for d in blocks["distances"])


def _nearest(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """run and the number of each of its vectors' nearest centroid, the first of equals."""
    count = len(centroids)

    def choose(blocks: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"run": blocks["run"].iloc[:1], "clusters": [_narrow(_added(blocks, count).argmin(1), "u")]})
    return _distances(blocks, centroids).groupBy("run").applyInPandas(choose, "run long, clusters binary")


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; those without a vector stay."""
    count, width = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = np.zeros((2, count, width), np.int64)
        for batch in batches:
            for shard, size, data, clusters in zip(*(batch.column(c).to_pylist() for c in ("shard", "size", "components", "clusters"))):
                own = slice(shard * SHARD, min(width, (shard + 1) * SHARD))
                clusters = _wide(clusters, "u", size, 1)[:, 0]
                np.add.at(sums[:, own], clusters, _wide(data, "i", size, own.stop - own.start))
                uses[:, own] += np.bincount(clusters, minlength=count)[:, None]
        at = np.flatnonzero(uses)
        yield pa.record_batch([pa.array(at), pa.array(sums.ravel()[at]), pa.array(uses.ravel()[at])], ["cell", "total", "vectors"])

    found = (blocks.select("run", "shard", "size", "components").join(_nearest(blocks, centroids), "run")
             .mapInArrow(add_up, "cell long, total long, vectors long")
             .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors")).toPandas())
    moved = centroids.copy()
    moved.reshape(-1)[found["cell"]] = found["total"].to_numpy() // found["vectors"].to_numpy()
    return moved


def clustered(vectors: DataFrame, width: int, count: int, rounds: int, seed: int = 1, steps: int = 256) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable row of ``vectors`` (vec_id, vector), and the centroids.

    A vector is usable if it has ``width`` components, none null or non-finite;
    a component x becomes floor(``steps`` * x). The ``count`` vectors whose id
    has the smallest SHA-256 together with ``seed`` start as centroids 0, 1 and
    so on; there are fewer if the table has fewer. ``distance`` is the squared
    distance to the nearest centroid, the first of equals. Rows that repeat an id are vectors of
    their own. Other columns are ignored.
    """
    usable = (F.size("vector") == width) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (vectors.where(usable).select("vector", draw.alias("draw"))
             .orderBy(F.col("draw").asc_nulls_last(), "vector").limit(count).toArrow()["vector"].combine_chunks())
    _, centroids = whole_vectors(first, steps, width)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    blocks = _blocks(vectors, width, steps)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids)

    def name(blocks: pd.DataFrame) -> pd.DataFrame:
        distances = _added(blocks, len(centroids))
        ids = next(i for i in blocks["ids"] if i is not None)
        return pd.DataFrame({"vec_id": pd.array(ids, "Int64"), "cluster": distances.argmin(1), "distance": distances.min(1)})

    named = _distances(blocks, centroids, "ids").groupBy("run").applyInPandas(name, "vec_id long, cluster int, distance long")
    return staged(named, "clusters"), centroids


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding among 40, with the clusters' inertia and their centroids' digests."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", F.col("embedding").alias("vector"))
    found, centroids = clustered(vectors, width=64, count=40, rounds=5, seed=2)
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    inertia = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    clusters = spark.createDataFrame([(k, inertia.get(k, 0), sum(inertia.values()), digest) for k, digest in digests],
                                     "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
