"""Compress vectors to one byte per part by product quantisation in exact integer arithmetic.

Vectors become whole numbers and are cut into equal parts. Every part position
has a codebook, improved over some rounds by moving each entry to the mean of
the parts nearest to it. Distances come from matrix products of integer limbs
(see ``integers``), so codes don't depend on the machine, the order of rows or
how they are partitioned. Tasks return sums by codebook entry only; the
codebooks' size is fixed by the parameters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.integers import squared_distances, whole_vectors
from navlake.llm.staging import Shared, staged
from navlake.sources.tables import table_path


class Codebooks:
    """The entries of every part position: an int64 array [parts, entries, components of a part]."""

    def __init__(self, entries: np.ndarray, width: int, steps: int):
        self.entries, self.width, self.steps = entries, width, steps

    def parts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(places, parts [vectors, parts, components]) of the usable vectors of a column."""
        places, vectors = whole_vectors(column, self.steps, self.width)
        count, _, size = self.entries.shape
        return places, np.pad(vectors, ((0, 0), (0, count * size - self.width))).reshape(len(vectors), count, size)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codes [vectors, parts], errors): each part's nearest entry, the first of equals, and the summed squared distances."""
        codes, errors = np.zeros(parts.shape[:2], np.int64), np.zeros(len(parts), np.int64)
        for k, entries in enumerate(self.entries):
            distances = squared_distances(parts[:, k], entries)
            codes[:, k] = distances.argmin(1)
            errors += distances[np.arange(len(parts)), codes[:, k]]
        return codes, errors

    def sha256(self) -> str:
        """The digest of all entries' components, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def first_codebooks(vectors: DataFrame, parts: int, entries: int, steps: int) -> Codebooks | None:
    """Codebooks of the parts of the usable vectors with the smallest vec_ids; None without a usable vector."""
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    order = F.col("vec_id").asc_nulls_last(), "vector"
    usable = vectors.where(usable & (F.size("vector") > 0)).select("vec_id", "vector")
    first = usable.orderBy(*order).limit(1).toArrow()
    if not len(first):
        return None
    width = len(first["vector"][0])
    chosen = usable.where(F.size("vector") == width).orderBy(*order).limit(entries).toArrow()["vector"].combine_chunks()
    size = -(-width // parts)
    books = Codebooks(np.zeros((parts, 0, size), np.int64), width, steps)
    books.entries = books.parts(chosen)[1].transpose(1, 0, 2)
    return books


def improved(books: Codebooks, vectors: DataFrame) -> Codebooks:
    """Codebooks with every used entry moved to the mean, rounded down, of the parts nearest to it."""
    shared = Shared(vectors.sparkSession, books)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        count, entries, size = books.entries.shape
        sums, uses = np.zeros(count * entries * size, np.int64), np.zeros(count * entries, np.int64)
        for batch in batches:
            _, parts = books.parts(batch.column(0))
            cell = books.nearest(parts)[0] + np.arange(count) * entries
            np.add.at(uses, cell.ravel(), 1)
            np.add.at(sums, (cell[:, :, None] * size + np.arange(size)).ravel(), parts.ravel())
        at = np.flatnonzero(np.repeat(uses, size))
        yield pa.record_batch([pa.array(at), pa.array(sums[at]), pa.array(uses[at // size])], ["cell", "total", "parts"])

    found = (vectors.select("vector").mapInArrow(add_up, "cell long, total long, parts long")
             .groupBy("cell").agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).toPandas())
    moved = books.entries.copy()
    moved.reshape(-1)[found["cell"]] = found["total"].to_numpy() // found["parts"].to_numpy()
    return Codebooks(moved, books.width, books.steps)


def learn_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, steps: int = 256) -> Codebooks | None:
    """Learn from all of ``vectors`` (vec_id and vector, an array of numbers); None without a usable vector.

    A component x becomes floor(``steps`` * x). The first ``entries`` usable
    vectors by vec_id start the codebooks; there are fewer if the table has
    fewer, and repeated vectors give repeated entries. The first vector sets the
    length; vectors of another length aren't usable. A length that ``parts``
    doesn't divide is filled up with zeros.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte: entries must be from 1 to 256")
    books = first_codebooks(vectors, parts, entries, steps)
    for _ in range(rounds if books else 0):
        books = improved(books, vectors)
    return books


def encoded(vectors: DataFrame, books: Codebooks | None) -> DataFrame:
    """``vectors`` (vector and any others) with code (binary, a byte per part) and error (long) instead of vector.

    ``error`` is the squared distance to the vector that the code stands for.
    Rows without a usable vector are left out. Columns with the added names are replaced.
    """
    vectors = vectors.drop("code", "error")
    schema = vectors.drop("vector").withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    shared = Shared(vectors.sparkSession, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("vector")
            places, parts = shared.value.parts(batch.column(at))
            codes, errors = shared.value.nearest(parts)
            kept = batch.take(pa.array(places))
            others = [kept.column(k) for k in range(kept.num_columns) if k != at]
            yield pa.record_batch([*others, pa.array([c.tobytes() for c in codes.astype(np.uint8)], pa.binary()), pa.array(errors)], schema.names)

    return vectors.mapInArrow(encode, schema)


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's code and error, with the summed error of its label and the codebooks' digest."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "label", F.col("embedding").alias("vector"))
    books = learn_codebooks(vectors)
    codes = staged(encoded(vectors, books), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(books.sha256() if books else None).alias("codebooks_sha256")))
