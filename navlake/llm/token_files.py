"""Tokenize documents into files from which single documents can be read.

Each document's token ids are a zstandard frame of their own. The file ends with
the public seekable-format table: every frame's sizes and a checksum of its
content. A reader takes the table from the file's end and decompresses only the
frames it needs. The last data frame holds the documents' ids.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from navlake.llm.staging import Shared, staged
from navlake.session import fresh_folder
from navlake.sources.tables import table_path

SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY, FOOTER = "<III", "<IBI"  # packed, plain size, checksum; frames, flags, magic number
NO_ID = np.iinfo(np.int64).min
CACHED_WORDS = 1_000_000
MARKS = b"!\"#$%&()*+,-./:;<=>?@[]^`{|}~"
LETTERS_BELOW = 0x530  # Latin, Greek and Cyrillic; letters beyond may be joined by normalisation


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with a tokenizer.

    Most tokenizers treat words between white space on their own, and many also
    punctuation after a word and the case of A-Z. Where samples show that,
    each different word is encoded once and remembered. A word of letters that
    the tokenizer only rewrites one by one goes straight to its model.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        probe = ["To", "be,", "or", "not", "'tisé", "to"]
        parts = self._joined(probe)
        self.by_word = all(self._joined([space.join(probe)]) == parts for space in (" ", "\n", " \t "))
        self.any_case = self._joined(["TO Be É"]) == self._joined(["to be É"])
        marks = [chr(m) for m in MARKS] + ["...", "?!", ").", "-$%"]
        self.marks = MARKS if all(self._joined([w + m]) == self._joined([w, m]) for w in ("to", "é", "я") for m in marks) else b""
        self.letters = self._rewritten_letters()
        self.plain = re.compile(f"[{''.join(map(chr, self.letters))}]+" if self.letters else "(?!)")

    def _joined(self, texts: list[str]) -> bytes:
        return b"".join(self._packed(texts))

    def _packed(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(e)}I", *e.ids) for e in encoded]

    def _rewritten_letters(self) -> dict[int, str]:
        """What the model gets for each letter; empty if words aren't simply their letters in a row."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        for end in (LETTERS_BELOW, 128):
            self.letters = {}
            for letter in filter(str.isalpha, map(chr, range(end))):
                plain = normalizer.normalize_str(letter) if normalizer else letter
                pieces = splitter.pre_tokenize_str(plain) if splitter else [(plain, None)]
                if len(pieces) == 1:
                    self.letters[ord(letter)] = pieces[0][0]
            letters = [chr(c) for c in self.letters]
            step = len(letters) // 7
            mixed = ["".join(letters[k::step]) for k in range(step)] + ["".join(letters[k:k + 5]) for k in range(len(letters))]
            if [self._direct(w) for w in mixed] == self._packed(mixed):
                return self.letters
        return {}

    def _direct(self, word: str) -> bytes:
        ids = [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _learn(self, words: list[bytes]) -> None:
        known, rest = self.known, []
        for word in words:
            stem = word.rstrip(self.marks) if self.marks else word
            text, marks = stem.decode(), word[len(stem):]
            if not self.plain.fullmatch(text):
                rest.append(word)
                continue
            if stem not in known:
                known[stem] = self._direct(text)
            if marks:
                if marks not in known:
                    known[marks] = self._joined([marks.decode()])
                known[word] = known[stem] + known[marks]
        known.update(zip(rest, self._packed([w.decode() for w in rest])))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        for text in texts:
            if not self.by_word:
                yield self._joined([text or ""])
                continue
            data = (text or "").encode()
            # An accent after a letter (UTF-8 lead bytes CC and CD) may join the small letter but not the capital.
            any_case = self.any_case and b"\xCC" not in data and b"\xCD" not in data
            words = (data.lower() if any_case else data).split()
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            if new := [w for w in set(words) if w not in self.known]:
                self._learn(new)
            yield b"".join(map(self.known.__getitem__, words))


class TokenFileWriter:
    """Writes one token file: a frame per document, their ids, then the seek table."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        self.out, self.entries, self.ids = system.open_output_stream(inner, compression=None), [], []
        self.compressor = zstandard.ZstdCompressor()

    def _frame(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append(struct.pack(ENTRY, len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        self._frame(tokens)
        self.ids.append(NO_ID if doc_id is None else doc_id)

    def close(self) -> None:
        self._frame(np.array(self.ids, "<i8").tobytes())
        table = b"".join(self.entries) + struct.pack(FOOTER, len(self.entries), CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class TokenFile:
    """Reads a token file: ``doc_ids`` and, for each position, ``tokens``."""

    def __init__(self, path: str):
        system, inner = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(inner)
        size = self.file.size()
        entry, footer = struct.calcsize(ENTRY), struct.calcsize(FOOTER)
        count, flags, magic = struct.unpack(FOOTER, self.file.read_at(footer, size - footer))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError(f"{path} has no seek table with checksums")
        table = self.file.read_at(count * entry, size - footer - count * entry)
        self.entries = np.frombuffer(table, "<u4").reshape(-1, 3)
        self.starts = np.cumsum([0, *self.entries[:, 0]], dtype=np.int64)
        self.decompressor = zstandard.ZstdDecompressor()
        self.doc_ids = [None if i == NO_ID else int(i) for i in np.frombuffer(self._content(count - 1), "<i8")]

    def _content(self, k: int) -> bytes:
        packed, size, check = map(int, self.entries[k])
        data = self.decompressor.decompress(self.file.read_at(packed, int(self.starts[k])), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        return data

    def tokens(self, k: int) -> np.ndarray:
        return np.frombuffer(self._content(k), "<u4")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int) -> DataFrame:
    """Write ``docs`` (doc_id, text) under ``folder`` in doc_id order; return the list of files.

    The list has path, part (files in doc_id order) and tokens. A null or empty
    text has the end id only; null ids come first, and repeated rows are written each time.
    A task that runs again writes a new file, and only files in the list count.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        encoder = Shared(docs.sparkSession, TextEncoder(f.read()))
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer, tokens = f"{folder}/{uuid.uuid4().hex}.tokens.zst", None, 0
        for batch in batches:
            writer = writer or TokenFileWriter(path)
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.value.encode(batch.column(1).to_pylist())):
                writer.add(doc_id, ids + end)
                tokens += len(ids) // 4 + 1
        if writer:
            writer.close()
            yield pa.record_batch([[path], [TaskContext.get().partitionId()], [tokens]], ["path", "part", "tokens"])

    system, inner = fs.FileSystem.from_uri(folder)
    system.create_dir(inner)
    order = ["doc_id", F.xxhash64("text")]
    return staged(docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(write, "path string, part long, tokens long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens and the crc32 of its ids."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                file = TokenFile(path)
                counts = file.entries[:-1, 1].astype(np.int64) // 4
                checks = [zlib.crc32(file.tokens(k)) for k in range(len(counts))]
                yield pa.record_batch([pa.array(file.doc_ids, pa.int64()), start + np.cumsum(counts) - counts, counts,
                                       pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    ahead = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(ahead), F.lit(0)).alias("start"))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenize every document into token files and read back where each one lies and its checksum.

    The tokenizer defaults to word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = fresh_folder(spark, "tokens")
    folder = folder if ":" in folder else f"file://{folder}"
    return read_token_files(write_token_files(spark.read.parquet(table_path(root, "documents")), folder, tokenizer_path, 2))
