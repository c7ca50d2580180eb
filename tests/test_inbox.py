"""Raw payload files: reading whole folders, and clearing an inbox without losing or doubling a file."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from navlake.sources.folder import list_files, move_files, read_files

# All bodies are made up for these tests.
GOOD = '{"meta":{"scheme_code":%d},\n"data":[{"date":"02-01-2024",\n"nav":"%s"},{"date":"31-02-2024","nav":"1"}]}'


def put(folder, files):
    for path, content in files.items():
        file = Path(folder, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content if isinstance(content, bytes) else content.encode())


def report(df):
    return {(r.payload_id, r.file_name): (r.place, r.bytes, r.loaded_rows) for r in df.collect()}


def test_files_that_changed_since_they_were_listed_stay(spark, scratch):
    put(f"{scratch}/in", {"a": "one", "b": "two", "gone": "three"})
    files = spark.createDataFrame(list_files(spark, f"{scratch}/in").withColumn("target", F.concat(F.lit(f"{scratch}/out/"), "path")).collect())
    put(f"{scratch}/in", {"b": "changed"})
    Path(scratch, "in/gone").unlink()
    for _ in range(2):  # moving again changes nothing
        assert {r.path: r.moved for r in move_files(files, f"{scratch}/in").collect()} == {"a": True, "b": False, "gone": False}
    assert Path(scratch, "out/a").read_text() == "one" and Path(scratch, "in/b").read_text() == "changed"
    assert read_files(files.drop("target"), f"{scratch}/in").count() == 1


FILES = {"1/7.json": GOOD % (7, "1.5"), "2/7.json": GOOD % (7, "2.5"), "3/7.json": "{broken", "4/notes.txt": "n", "5/8.json": '{"meta":{"scheme_code":8},"data":[1]}'}
CLEARED = {(1, "7.json"): ("archive", len(FILES["1/7.json"]), 1), (2, "7.json"): ("archive", len(FILES["2/7.json"]), 1),
           (3, "7.json"): ("quarantine", 7, 0), (4, "notes.txt"): ("inbox", 1, 0), (5, "8.json"): ("archive", len(FILES["5/8.json"]), 0)}


def folders(scratch):
    return [f"{scratch}/{name}" for name in ("inbox", "archive", "quarantine", "tables")]
