"""Find secrets in texts by known forms and by how little their surroundings explain them.

Passwords, keys and tokens in assignments, access key ids and long hexadecimal
strings are found by pattern. Other strings near a sensitive word are measured:
zstandard compresses each with a dictionary of common identifiers and the text
around it, less other copies of the string. A string that costs nearly all its
bytes even so is new information, as a secret is, and is reported as ``novel``.
Nearly all is what a random string of the same length and alphabet costs.
Compression finds no short repeats, so a string without digits must also be
made of letter sequences that common words and the text around it seldom hold.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from navlake.sources.tables import table_path

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
SENSITIVE = ("password", "passwd", "passphrase", "secret", "token", "apikey", "api_key", "api key", "credential",
             "private key", "access key", "authorization", "bearer")
SENSITIVE_PATTERN = re.compile("|".join(SENSITIVE), re.I | re.A)
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
UNBROKEN = re.compile(r"[A-Za-z0-9]{16,}")
LAST_LINE = re.compile(r"(?:\s|\\[nr])+([A-Za-z0-9+/]++={0,2})(?=(?:\s|\\[nr])*-----END)")
NEARBY, AROUND = 80, 4096
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", ascii_uppercase + "234567", digits + ascii_uppercase,
             digits + ascii_lowercase, digits + ascii_letters, digits + ascii_letters + "+/")
# Names that are common in source code and configuration, against which candidates are compressed.
IDENTIFIERS = """
access_token refresh_token client_id client_secret authorization bearer username password private_key public_key
secret_key api_key session_id user_id request_id content_type application configuration environment development
production connection database localhost 127.0.0.1 https://www.example.com http://localhost:8080 index.html
0123456789 0123456789abcdef ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz changeme your_token_here
your-api-key-here xxxxxxxxxxxxxxxxxxxxxxxx 00000000000000000000000000000000 1234567890 2024-01-01T00:00:00Z
""".encode()
# Frequent words and endings of several languages, whose letter triples make up most other words.
COMMON_WORDS = """
the and that have with this from they would there their what about which when make like time just know people into year
good some could them other than then look only come over think also back after work first well even want because these
give most information international application authentication administration environment development configuration
electric photographic biological chemical counter abstract service provider factory manager controller exception
government management understanding relationship available possible responsibility through between without something
der die und das nicht mit sich auf für ist dem ein eine als auch nach wie über einen werden aus hat dass sie wird bei
schaft keit heit ung lich gesellschaft versicherung wissenschaft geschwindigkeit arbeit unternehmen verordnung
les des est dans pour que qui une sur pas plus par avec tout faire son mettre ment tion eux elle ient aient amment
los las una por con para como pero más este sus entre ción dad mente iendo ados aciones miento
""".lower()
LEAST_FAMILIAR = 0.3


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind in KINDS, end) of every string with a known form."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return spans + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def _around(text: str, start: int, end: int) -> str:
    """The text on both sides of text[start:end], with other copies of that string and of its unbroken parts blanked."""
    string, reach = text[start:end], AROUND + end - start
    parts = set(UNBROKEN.findall(string))

    def blanked(side: str) -> str:
        side = side.replace(string, " " * len(string))
        return UNBROKEN.sub(lambda m: " " * len(m[0]) if m[0] in parts else m[0], side)

    # Copies keep their length and the sides are cut last, so that no copy is left in part at their ends.
    return blanked(text[max(0, start - reach):start])[-AROUND:] + blanked(text[end:end + reach])[:AROUND]


def _cost(string: str, around: str) -> float:
    """Marginal compressed bytes per byte of ``string``, given common identifiers and ``around``."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False)
    return (len(compressor.compress(string.encode())) - len(compressor.compress(b""))) / len(string)


@lru_cache(4096)
def _random_cost(alphabet: str, length: int) -> float:
    """The least cost of some random strings; long ones cost less, as their letters are coded in fewer bits."""
    rng = random.Random(length)
    return min(_cost("".join(rng.choices(alphabet, k=length)), "") for _ in range(16))


def is_novel(text: str, start: int, end: int, least: float = 0.8) -> bool:
    """Whether text[start:end] costs ``least`` bytes per byte, or as much as a random string if that costs less."""
    string = text[start:end]
    cost = _cost(string, _around(text, start, end))
    if cost >= least or len(string) < 48:
        return cost >= least
    value = set(string.rstrip("=").rpartition("=")[2])
    alphabet = next((a for a in ALPHABETS if value <= set(a)), ALPHABETS[-1])
    length = len(string) if len(string) <= 256 else min(4096, 1 << (len(string) - 1).bit_length())
    return cost >= 0.95 * _random_cost(alphabet, length)


def is_wordlike(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] shares enough letter triples with common words, or runs of four with the text around it."""
    string, around = text[start:end].lower(), _around(text, start, end).lower()
    places = [k for k in range(len(string) - 2) if string[k:k + 3].isalpha()]
    known = sum(string[k:k + 3] in COMMON_WORDS or (k + 4 <= len(string) and string[k:k + 4] in around) for k in places)
    return known > 0 and known >= LEAST_FAMILIAR * len(places)


def novel_spans(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings of letters and digits that nothing around explains, within NEARBY characters after a sensitive word or another secret.

    So all lines of a long key are found, also a short last one before its end mark.
    """
    lower, words = text.lower(), []
    if not any(word in lower for word in SENSITIVE):
        return []

    def blank(word: re.Match) -> str:
        words.append(word.end())
        return " " * len(word[0])

    others, spans, last = SENSITIVE_PATTERN.sub(blank, text), [], -NEARBY - 1
    starts = sorted(start for start, _, _ in found)
    reach = list(accumulate((end for _, _, end in sorted(found)), max))
    for m in CANDIDATE.finditer(others):
        start, end = m.span()
        before, earlier = bisect_right(words, start), bisect_left(starts, end)
        if start < last or start - max(last, words[before - 1] if before else last) > NEARBY:
            continue
        if earlier and reach[earlier - 1] > start:
            last = end
        elif is_novel(text, start, end) and (re.search(r"\d", m[0]) or not is_wordlike(text, start, end)):
            spans.append((start, 3, end))
            last = end
            if rest := LAST_LINE.match(others, end):
                spans.append((rest.start(1), 3, rest.end(1)))
                last = rest.end(1)
    return spans


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def scan(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): counts by kind, and every span as kind:start:end in code points.

    Spans are joined by commas in order of start; ``base_sha256`` is the SHA-256
    of those with a known form. A null text is an empty one, and without any
    span the string is empty. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                base = pattern_spans(text)
                every = base + novel_spans(text, base)
                counts = [sum(kind == k for _, kind, _ in every) for k in range(len(KINDS))]
                rows.append((doc_id, *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(every)))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"]
    types = [*[pa.int64()] * 5, pa.string(), pa.string()]
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return scan(spark.read.parquet(table_path(root, "documents")))
