"""Operators run on workers that don't have this package."""

import os
import subprocess
import sys
from pathlib import Path

JOB = """
import sys
sys.path.insert(0, sys.argv[1])
from navlake.llm.fingerprints import fingerprinted
from navlake.llm.language import identify, train
from navlake.llm.token_files import read_token_files, write_token_files
from navlake.llm.vector_codes import encoded, learn_codebooks
from navlake.llm.warc import read_archives, write_archives
from navlake.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2)
docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de")], "doc_id long, text string, lang string")
assert identify(docs, train(docs)).count() == 2
assert fingerprinted(docs).count() == 2
vectors = spark.createDataFrame([(1, [0.5, 1.0])], "vec_id long, vector array<double>")
assert encoded(vectors, learn_codebooks(vectors)).count() == 1
assert read_token_files(write_token_files(docs, f"file://{sys.argv[2]}/tokens", sys.argv[3], 2)).count() == 2
pages = docs.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html")
assert read_archives(write_archives(pages, f"{sys.argv[2]}/warc")).count() == 2
"""


def test_operators_bring_their_code_along(scratch):
    repository = str(Path(__file__).parents[2])
    settings = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    done = subprocess.run([sys.executable, "-c", JOB, repository, scratch, tokenizer], cwd=scratch, env=settings, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
