"""Write pages as WARC archives in which equal payloads are stored once.

Headers are grouped by payload digest; of the pages with one payload, the one
with the smallest page_id is written in full and the others as revisit records
that refer to it. Archives are WARC 1.1 files in which every record is a gzip member of its own, so
that readers can start at any record.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from navlake.llm.staging import staged
from navlake.session import fresh_folder
from navlake.sources.folder import opened
from navlake.sources.tables import table_path

END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 16 << 20


def _record(written_at: str) -> Column:
    """A record's text from page_id, url, payload, digest and refers_to."""
    response = F.col("refers_to").isNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit(END))
    block = F.concat(http, F.when(response, F.col("payload")).otherwise(""))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.when(response, "WARC-Type: response").otherwise(f"WARC-Type: revisit\r\nWARC-Profile: {PROFILE}"),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]+", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(header, F.lit(END), block, F.lit(END))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, file_bytes: int = 256 << 20) -> DataFrame:
    """Write ``pages`` (page_id, url, html) below ``folder``, one record per row; returns the list of archives (path).

    Payloads under ``least_bytes`` are always written in full. A null html is
    an empty payload, a null url gives no target header. Rows that repeat the
    page_id of a payload's original are written in full too, as are pages
    without a page_id when no other page has their payload. Other columns are ignored.
    An archive ends with the record that takes it to ``file_bytes``. A task that runs
    again writes new archives, and only those in the list count.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    headers = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", "digest")
    originals = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    revisits = (headers.join(originals, "digest").where("NOT page_id <=> refers_to")
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "refers_to").distinct())
    same = F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest"))
    written_at = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = opened(folder)
        system.create_dir(base, recursive=True)
        paths, out = [], None
        for batch in batches:
            for record in batch.column(0):
                if out is None:
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz")
                    out = system.open_output_stream(opened(paths[-1])[1], compression=None)
                out.write(gzip.compress(record.as_py().encode("utf-8", "replace"), 6))
                if out.tell() >= file_bytes:
                    out = out.close()
        if out:
            out.close()
        yield pa.record_batch([pa.array(paths, pa.string())], ["path"])

    return staged(pages.join(revisits, same, "left").select(_record(written_at).alias("record")).mapInArrow(write, "path string"), "archives")


def _number(uri: str | None) -> int | None:
    digits = (uri or "").strip("<>").rpartition(":")[2]
    return int(digits) if digits else None


def parse_archive(archive: BinaryIO) -> Iterator[dict]:
    """The records of one uncompressed archive, read one at a time by their Content-Length."""
    while archive.readline():  # the version
        lines = iter(lambda: archive.readline().decode().rstrip("\r\n"), "")
        header = {k.lower(): v for k, _, v in (line.partition(": ") for line in lines)}
        block = archive.read(int(header["content-length"]))
        archive.read(len(END))
        revisit = header["warc-type"] == "revisit"
        yield {"page_id": _number(header["warc-record-id"]), "url": header.get("warc-target-uri"),
               "record_type": header["warc-type"], "refers_to": _number(header.get("warc-refers-to")),
               "payload_digest": header["warc-payload-digest"].removeprefix("sha256:"),
               "payload": None if revisit else block.partition(END.encode())[2]}


def read_archives(files: DataFrame) -> DataFrame:
    """All records of the listed archives: page_id, url, record_type, refers_to, payload_digest and payload (null for a revisit)."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inner = opened(path)
                rows, size = [], 0
                with system.open_input_file(inner) as file, gzip.open(file) as archive:
                    for record in parse_archive(archive):
                        rows.append(record)
                        size += len(record["payload"] or b"")
                        if size > BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return files.select("path").repartition(max(1, files.count())).mapInArrow(
        parse, "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and give each record its full payload's size and digest."""
    files = write_archives(spark.read.parquet(table_path(root, "pages")), fresh_folder(spark, "archives"))
    records = read_archives(files).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
    responses, revisits = (records.where(F.col("record_type") == kind) for kind in ("response", "revisit"))
    sizes = responses.groupBy("payload_digest").agg(F.first("payload_bytes").alias("payload_bytes"))
    return responses.unionByName(revisits.drop("payload_bytes").join(sizes, "payload_digest"))
