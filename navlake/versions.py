"""Complete versions of a stored table, switched by one small file.

A write puts new files into a folder of its own below ``_loads``, which readers of
plain Parquet folders skip, and then publishes the next version: a JSON file
in ``_versions`` that names the parts the table consists of. A version appears whole or not
at all, so a writer stopped at any point leaves the old table. Of two writers that
start from the same version only one can publish the next; the other gets
``VersionConflict`` and may start again from the new state.

Files of earlier versions stay, as readers may still use them; ``unused_loads`` names
the folders that the newest version no longer needs.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from navlake.session import strip_scheme

LOADS, VERSIONS, LOAD = "_loads", "_versions", "load"
ATTEMPTS = 20  # to publish a change while others publish theirs


class VersionConflict(RuntimeError):
    """Another writer has published this version first."""


def _hadoop(spark: SparkSession, path: str):
    """The path and its file system, as Spark itself reaches it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """The names directly in a folder; none if it doesn't exist."""
    path, fs = _hadoop(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def put_new(spark: SparkSession, path: str, text: str) -> None:
    """Write a file that must not exist yet; it appears with its whole content. Raises ``VersionConflict`` if it exists."""
    folder, name = path.rsplit("/", 1)
    draft, fs = _hadoop(spark, f"{folder}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(text.encode())
    stream.close()
    try:
        if fs.getUri().getScheme() == "file":  # whose rename would replace an existing file
            os.link(strip_scheme(draft.toString()), strip_scheme(path))
        elif fs.exists(_hadoop(spark, path)[0]) or not fs.rename(draft, _hadoop(spark, path)[0]):
            raise VersionConflict(path)
    except FileExistsError as error:
        raise VersionConflict(path) from error
    finally:
        fs.delete(draft, False)


def newest(spark: SparkSession, path: str) -> dict | None:
    """The newest version of the table at ``path``: number, parts (key to folder) and other facts; None without any."""
    names = [n for n in folder_names(spark, f"{path}/{VERSIONS}") if n.endswith(".json") and not n.startswith(".")]
    if not names:
        return None
    file, fs = _hadoop(spark, f"{path}/{VERSIONS}/{names[-1]}")
    stream = fs.open(file)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_load() -> str:
    """A fresh folder name, relative to a table's loads."""
    return f"{LOAD}={uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, path: str, after: dict | None, parts: dict[str, str], **facts) -> None:
    """Make ``parts`` the version that follows ``after``."""
    number = after["number"] + 1 if after else 1
    put_new(spark, f"{path}/{VERSIONS}/{number:012d}.json", json.dumps({"number": number, "parts": parts, **facts}))


def part_paths(path: str, version: dict) -> list[str]:
    return [f"{path}/{LOADS}/{part}" for part in version["parts"].values()]


def read_parts(spark: SparkSession, path: str, version: dict, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a version, or of a selection of its parts."""
    paths = part_paths(path, version)
    if not paths:
        return spark.createDataFrame([], schema or T.StructType())
    reader = spark.read.schema(schema) if schema else spark.read
    found = reader.option("basePath", f"{path}/{LOADS}").parquet(*paths)
    return found.select([f.name for f in schema.fields]) if schema else found.drop(LOAD)


def replace_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as the whole new content of the table at ``path``."""
    spark, load = df.sparkSession, new_load()
    before = newest(spark, path)
    df.write.parquet(f"{path}/{LOADS}/{load}")
    publish(spark, path, before, {"": load})


def add_part(df: DataFrame, path: str, key: str) -> None:
    """Add ``df`` to the table at ``path`` as its part ``key``, in place of an earlier part of that name."""
    spark, load = df.sparkSession, new_load()
    df.write.parquet(f"{path}/{LOADS}/{load}")
    for attempt in range(ATTEMPTS):
        before = newest(spark, path)
        try:
            return publish(spark, path, before, (before["parts"] if before else {}) | {key: load})
        except VersionConflict:
            if attempt == ATTEMPTS - 1:
                raise


def unused_loads(spark: SparkSession, path: str) -> list[str]:
    """Folders that the newest version doesn't use: of earlier versions, of stopped writers and of writers still at work."""
    version = newest(spark, path)
    used = {part.split("/")[0] for part in version["parts"].values()} if version else set()
    return [f"{path}/{LOADS}/{name}" for name in folder_names(spark, f"{path}/{LOADS}") if name not in used]
