"""Sharding, mixing, archives, token files and the pipeline on small tables."""

import hashlib
import importlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from navlake.llm.mixing import keyed, mixed, source_targets
from navlake.llm.sharding import Permutation, sharded
from navlake.llm.token_files import TextEncoder, TokenFile, read_token_files, write_token_files
from navlake.llm.warc import page_archives, read_archives, write_archives


@pytest.mark.parametrize("count", [1, 2, 5, 1000, 4097])
def test_permutation_and_its_inverse(count):
    p = Permutation(count, seed=9)
    places = p.place(np.arange(count))
    assert sorted(places) == list(range(count))
    assert (p.row_number(places) == np.arange(count)).all()


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = [(i, f"t{i}", 5) for i in range(97)] + [(3, "t3", 5), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, slot int")
    got = sharded(df, 10).collect()
    for shard in range(10):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (9, 10)
    key = lambda r: (str(r.doc_id), r.shard, r.slot)
    assert sorted(map(key, got)) == sorted(map(key, sharded(df.repartition(5), 10).collect()))
    assert sharded(df.limit(0), 10).count() == 0
    named = df.withColumnsRenamed({"text": "row_number", "slot": "_part"})
    assert sharded(named, 10).columns == ["doc_id", "row_number", "_part", "shard", "slot"]
    assert Counter(r.row_number for r in sharded(named, 10).collect()) == Counter(r[1] for r in rows)


def test_targets_share_what_is_above_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("é", 1000), (None, 1000), ("z", 0)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, (5.0, 2.0, 1.0), 1.5, 2.0).collect()}
    # a is full at 20; b, z, é and null weigh 2, 1, 5 and 2, and é is full at 2000, z at 0
    assert got["a"] == 20 and got["é"] == 2000 and got["z"] == 0
    assert got["b"] == pytest.approx(got[None]) == pytest.approx((1.5 * 3010 - 2020) / 2)


def test_mix_takes_whole_epochs_first(spark):
    rows = [(i, "word " * (1 + i % 7), "ab"[i % 2]) for i in range(400)] + [(900, None, None), (901, "", "a"), (1, "word word", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixed(df).collect()
    assert len(got) == len(rows) and sorted(r.size for r in got)[:2] == [0, 0]
    for source in "ab":
        own = [r for r in got if r.source == source]
        taken, target = sum(r.copies * r.size for r in own), own[0].target
        assert abs(taken - target) <= 7 and max(r.copies for r in own) - min(r.copies for r in own) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mixed(df.repartition(3)).collect()))
    assert mixed(df.limit(0)).count() == 0


@pytest.mark.parametrize("text", ["word word", "1234 5678", None])  # of high, least and no quality
def test_no_bin_gathers_texts_of_one_quality(spark, text):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit(text).cast("string").alias("text"))
    bins = keyed(docs, seed=1, bins=100).groupBy("_bin").count()
    assert bins.agg(F.max("count")).first()[0] < 6 * 200


def test_archives_hold_equal_payloads_once(spark, scratch):
    long, ending = "<p>ä</p>" * 20, "x\r\n\r\nWARC/1.1\r\n\r\n" * 10
    pages = [(3, "http://a/\r\nx", long), (1, "http://b", long), (2, None, long), (4, "http://c", "short"), (5, "http://d", "short"),
             (6, "", None), (7, "http://e", ending), (8, "http://f", ending)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = write_archives(df, f"{scratch}/warc", file_bytes=400)
    assert files.count() > 1
    got = {r.page_id: r for r in read_archives(files).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: None, 2: 1, 3: 1, 4: None, 5: None, 6: None, 7: None, 8: 7}
    for page_id, _, html in pages:
        assert got[page_id].payload == (None if got[page_id].refers_to else (html or "").encode())
    assert read_archives(write_archives(df.limit(0), f"{scratch}/none")).count() == 0
    for row in files.collect():  # every record is a gzip member that can be read alone
        data, members = Path(row.path.removeprefix("file:")).read_bytes(), 0
        while data:
            member = zlib.decompressobj(31)
            assert member.decompress(data).startswith(b"WARC/1.1\r\n")
            data, members = member.unused_data, members + 1
        assert members >= 1


def test_pages_that_share_an_id_keep_their_own_payloads(spark, scratch):
    one, other = "<p>one</p>" * 20, "<p>another</p>" * 30
    pages = [(1, "a", one), (1, "b", other), (2, "c", one), (3, "d", other), (3, "d", other), (None, "e", one)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = [(r.page_id, r.payload_bytes, r.payload_digest) for r in page_archives(spark, scratch).collect()]
    assert Counter(found) == Counter((i, len(html), hashlib.sha256(html.encode()).hexdigest()) for i, _, html in pages)


TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_encode_as_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, plain = TextEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rng = np.random.default_rng(2)
    parts = ["a", "B", "é", "É", "'s", "'", "_", ".", ",", "?!", "…", "7", "½", "İ", "ς", "́", " ", "\xa0", "\x1c", "\n", "\t ", "<|endoftext|>", "中",
             "Y", "\u030a", "ж", "Ж", "word", "$$$", "-", "ǅ", "ﬁ"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 12))) for _ in range(3000)] + [None, ""]
    for text, got in zip(texts, encoder.encode(texts)):
        assert list(np.frombuffer(got, "<u4")) == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_token_files_give_back_single_documents(spark, scratch):
    rows = [(i, f"Text number {i}, word " * (i % 9)) for i in range(200)] + [(None, "no id"), (500, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    files = write_token_files(df, f"file://{scratch}/tokens", TOKENIZER, end_id=2)
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    plain, start = Tokenizer.from_file(TOKENIZER), 0
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), strict=True):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    first = TokenFile(files.orderBy("part").first().path)
    at = first.doc_ids.index(5)
    assert list(first.tokens(at)) == plain.encode(rows[5][1], add_special_tokens=False).ids + [2]
    assert read_token_files(write_token_files(df.limit(0), f"file://{scratch}/none", TOKENIZER, 2)).count() == 0


def test_pipeline_keeps_columns_and_acts_on_its_decisions(spark, data_dir):
    pipeline = importlib.import_module("corpus_pipeline")
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumnRenamed("n_chars", "score")
    columns, counts = docs.columns, []
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.staged(stage(spark, docs, root), "stage")
        counts.append(docs.count())
        assert docs.columns == columns
    assert 200 >= counts[0] > counts[1] >= counts[2] > 0 and counts[3] > counts[2]
    assert docs.select("doc_id").distinct().count() <= counts[2]
    assert pipeline.STAGES[-1][1](spark, docs, root).columns == [*columns, "shard", "slot"]


def test_pipeline_drops_noise_and_items_without_an_id(spark, scratch):
    pipeline, rng = importlib.import_module("corpus_pipeline"), np.random.default_rng(3)
    item = "Which of the seven rivers that cross the old province flows north into the lake near the mill"  # made up for this test
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    texts = {lang: [" ".join("".join(rng.choice(parts, 3)) for _ in range(40)) for _ in range(80)]
             for lang, parts in {"a": ["ka", "lo", "mi"], "b": ["sch", "ung", "ver"], "c": ["eau", "ille", "ron"], "d": ["ost", "ynd", "wha"]}.items()}
    rows = [(k, t, lang) for lang, ts in texts.items() for k, t in enumerate(ts)] + [(None, item, "a"), (900, "12 34", "a"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = pipeline.identify_language(spark, docs, scratch)
    assert kept.where("lang IS NOT NULL").count() == 321 and kept.where("doc_id = 900 OR text IS NULL").count() == 0
    clean = pipeline.remove_benchmark_items(spark, docs, scratch)
    assert clean.count() == len(rows) - 1 and clean.columns == docs.columns
