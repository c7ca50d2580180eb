"""Raw files in folders: list, read and move them inside Spark tasks.

Spark's own readers hide names that start with ``_`` or ``.``, so files are listed and
opened with PyArrow's file systems (local, HDFS, S3, GCS). A folder's direct
subfolders are listed in parallel, then the files found are dealt out evenly for reading.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this package

FILES = "path string, size long, modified long"  # path is relative to its folder, modified in microseconds
BATCH_BYTES = 16 << 20


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    system, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1) if "://" in uri else uri.removeprefix("file:"))
    return system, path.rstrip("/")


def _entries(folder: str, start: str, deep: bool) -> Iterator[pa.RecordBatch]:
    """What lies in a subfolder; at all depths if ``deep``, and then without folders. Folders have no size."""
    system, base = opened(folder)
    found = system.get_file_info(fs.FileSelector(posixpath.join(base, start).rstrip("/"), allow_not_found=True, recursive=deep))
    found = [i for i in found if not deep or i.type == fs.FileType.File]
    for some in (found[at:at + 10_000] for at in range(0, len(found), 10_000)):
        yield pa.record_batch([pa.array([i.path[len(base) + 1:] for i in some]),
                               pa.array([i.size if i.type == fs.FileType.File else None for i in some], pa.int64()),
                               pa.array([i.mtime_ns // 1000 for i in some], pa.int64())], ["path", "size", "modified"])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, size and modified of every file below ``folder``, whatever its name; none if the folder doesn't exist."""
    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _ in range(batch.num_rows):
                yield from _entries(folder, "", False)

    def below(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_file = batch.column("size").is_valid()
            yield batch.filter(is_file)
            for start in batch.filter(pc.invert(is_file)).column("path").to_pylist():
                yield from _entries(folder, start, True)

    return spark.range(1).mapInArrow(top, FILES).repartition(F.xxhash64("path")).mapInArrow(below, FILES)


def read_files(files: DataFrame, folder: str) -> DataFrame:
    """``files`` (path and any others) with content; files that are gone meanwhile are left out."""
    schema = files.withColumn("content", F.lit(b"")).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(folder)

        def made(batch, kept, contents):
            return pa.record_batch([*batch.take(pa.array(kept, pa.int64())).columns, pa.array(contents, pa.binary())], schema.names)

        for batch in batches:
            kept, contents, size = [], [], 0
            for k, path in enumerate(batch.column("path").to_pylist()):
                try:
                    with system.open_input_file(posixpath.join(base, path)) as file:
                        contents.append(file.read())
                except FileNotFoundError:
                    continue
                kept.append(k)
                size += len(contents[-1])
                if size > BATCH_BYTES:
                    yield made(batch, kept, contents)
                    kept, contents, size = [], [], 0
            yield made(batch, kept, contents)

    return files.repartition(F.xxhash64("path")).mapInArrow(read, schema)


def move_files(files: DataFrame, folder: str) -> DataFrame:
    """Move ``files`` (path, size, modified, target) from ``folder`` to their target URIs; returns (path, moved).

    A file that has changed since it was listed stays. Moving again what was
    moved before does nothing, so a lost task can simply run again. Nothing
    moves until the result is computed.
    """
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(folder)
        for batch in batches:
            moved = []
            for row in batch.to_pylist():
                source, target = posixpath.join(base, row["path"]), opened(row["target"])[1]
                now, there = system.get_file_info([source, target])
                same = now.type == fs.FileType.File and (now.size, now.mtime_ns // 1_000_000) == (row["size"], row["modified"] // 1000)
                if same and there.type == fs.FileType.NotFound:
                    system.create_dir(posixpath.dirname(target), recursive=True)
                    system.move(source, target)
                moved.append(there.type == fs.FileType.File or same)
            yield pa.record_batch([batch.column("path"), pa.array(moved, pa.bool_())], ["path", "moved"])
    return files.select("path", "size", "modified", "target").repartition(F.xxhash64("path")).mapInArrow(move, "path string, moved boolean")
