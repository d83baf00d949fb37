"""Token ids of documents in files of length-delimited binary records, with an offset index.

A record is: length of the data (8 bytes, little-endian), masked checksum of those 8 bytes (4),
the data, masked checksum of the data (4). The data is the document id (8 bytes) followed by its
token ids, 2 bytes each, or 4 where the vocabulary needs them. Checksums are CRC-32, rotated and
shifted so that a checksum of data that holds checksums stays meaningful.

Every task writes a file under a name of its own and returns its index rows. Only files that the
committed index names belong to the data set; what a lost or repeated task left is never read.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparecast.llm.text import as_text, id_and_text

#: A process keeps the ids of so many distinct chunks of text, each of at most so many bytes.
CACHED_CHUNKS = 1_000_000
CACHED_BYTES = 64
TEXTS_AT_ONCE = 200
#: So many rows travel to a Python process at a time while token ids are written. Spark's default of
#: 10,000 takes hundreds of MB, outside the heap and in Python, where texts are long.
ROWS_AT_ONCE = 1000
#: Hadoop's names for stores of objects, and the ones that Arrow knows them by.
OBJECT_STORES = {"s3a": "s3", "s3n": "s3"}
#: Split from the end of a chunk.
PUNCTUATION = b".,;:!?#$%&*"

INDEX = "shard int, file string, id long, offset long, n_bytes long, n_tokens long, token_bytes int"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    size = struct.pack("<Q", len(data))
    return b"".join([size, struct.pack("<I", masked_crc(size)), data, struct.pack("<I", masked_crc(data))])


def read_record(stream) -> bytes | None:
    """Data of the next record, None at the end; raises ValueError where bytes are damaged."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
        raise ValueError("damaged record length")
    size = struct.unpack("<Q", head[:8])[0]
    data = stream.read(size + 4)
    if len(data) < size + 4 or struct.unpack("<I", data[size:])[0] != masked_crc(data[:size]):
        raise ValueError("damaged record data")
    return data[:size]


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as tasks reach it, and the path within it."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        path = "/" + rest.lstrip("/")
    elif scheme in OBJECT_STORES:
        path = f"{OBJECT_STORES[scheme]}:{rest}"
    return fs.FileSystem.from_uri(path)


class _Letters(dict):
    """How a tokenizer writes each letter before it looks for tokens."""

    def __init__(self, splitter):
        super().__init__()
        self.splitter = splitter

    def __missing__(self, letter: str) -> str:
        self[letter] = written = "".join(part for part, _ in self.splitter.pre_tokenize_str(letter))
        return written


class ChunkEncoder:
    """Encodes texts through the ids of their chunks between ASCII white space.

    Right for tokenizers that drop white space and split between words and punctuation, such as BPE
    with word ends: chunks then never influence each other. Each process encodes a frequent chunk
    once, and punctuation at the end of a chunk apart from the rest, unless other signs stand
    between, as tokenizers take a run of signs together.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.ignores_case = normalizer is not None and normalizer.normalize_str("AZ") == "az"
        self.model = self.tokenizer.model
        self.letters = _Letters(splitter)
        # Then a word of lower-case letters can go straight to the model.
        self.words_stay = self.ignores_case and splitter is not None and all(
            splitter.pre_tokenize_str(w) == [("".join(map(self.letters.__getitem__, w)), (0, len(w)))] for w in ("az", "a\xe9\xf1z"))
        self.cache: dict[bytes, bytes] = {b"": b""}

    def _learn(self, chunks: set[bytes]) -> None:
        kind = "H" if self.dtype.itemsize == 2 else "I"
        rest, write = [], self.letters.__getitem__
        for c in chunks:
            word = c.decode()
            if self.words_stay and word.isalpha() and word.islower() and is_normalized("NFKC", word):
                self.cache[c] = array(kind, [t.id for t in self.model.tokenize("".join(map(write, word)))]).tobytes()
            else:
                rest.append((c, word))
        for at in range(0, len(rest), 10_000):
            part = rest[at:at + 10_000]
            for (c, _), e in zip(part, self.tokenizer.encode_batch_fast([word for _, word in part], add_special_tokens=False)):
                self.cache[c] = array(kind, e.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of ``dtype``."""
        raw = [t.encode() for t in texts]
        # Marks of special tokens are the only place where case matters to such a tokenizer.
        chunks = [(t.lower() if self.ignores_case and b"<" not in t else t).split() for t in raw]
        if len(self.cache) > CACHED_CHUNKS:
            self.cache = {b"": b""}
        cache = self.cache
        fresh = set().union(*chunks).difference(cache)
        whole, parts = set(), []
        for c in fresh:
            word = c.rstrip(PUNCTUATION)
            if len(word) < len(c) and word and word.decode()[-1].isalnum():
                parts.append((c, word, c[len(word):]))
            else:
                whole.add(c)
        self._learn(whole.union(p for _, *both in parts for p in both if p not in cache))
        for c, word, signs in parts:
            cache[c] = cache[word] + cache[signs]
        out = [b"".join(map(cache.__getitem__, doc)) for doc in chunks]
        for c in fresh:
            if len(c) > CACHED_BYTES:
                cache.pop(c, None)
                cache.pop(c.rstrip(PUNCTUATION), None)
        cache[b""] = b""
        return out


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Jobs started inside hand Python at most ``rows`` rows at a time; then the session's own setting holds again."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    return ChunkEncoder(tokenizer_json)


def write_token_records(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Writes the token ids of all documents by ascending id and returns the index.

    ``path`` is a new folder that all executors reach. The index, also stored as Parquet under
    ``path/index``, has a row per record: shard (files in order of ids), file, id, byte offset,
    bytes, tokens and bytes of each token, so a reader can fetch records in any order. ``end_id`` closes each document.
    Null texts count as empty; repeated ids give a record each; ids must not be null.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer.value)
        end = b"" if end_id is None else np.array([end_id], encoder.dtype).tobytes()
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}.rec"
        store, folder = file_system(path)
        first = next(batches, None)
        if first is None:
            return
        store.create_dir(folder, recursive=True)
        at = 0
        with store.open_output_stream(f"{folder}/{name}") as out:
            while first is not None:
                rows = []
                # A few texts at a time: lists of their chunks take many times the memory of the texts.
                encoded = (ids for some in range(0, len(first), TEXTS_AT_ONCE)
                           for ids in encoder.encode([as_text(t) for t in first["text"].iloc[some:some + TEXTS_AT_ONCE]]))
                for ident, ids in zip(first["id"], encoded):
                    record = framed(struct.pack("<q", ident) + ids + end)
                    out.write(record)
                    rows.append((shard, name, ident, at, len(record), (len(ids) + len(end)) // encoder.dtype.itemsize, encoder.dtype.itemsize))
                    at += len(record)
                yield pd.DataFrame(rows, columns=["shard", "file", "id", "offset", "n_bytes", "n_tokens", "token_bytes"])
                first = next(batches, None)

    rows = id_and_text(docs, id_col, text_col).withColumn("id", F.col("id").cast("long"))
    with arrow_batches(spark, ROWS_AT_ONCE):
        index = rows.repartitionByRange("id").sortWithinPartitions("id").mapInPandas(write, INDEX)
        index.write.parquet(f"{path}/index")
    return spark.read.schema(INDEX).parquet(f"{path}/index")


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """What the files under ``path`` hold, a row per record: ``id``, ``start`` (tokens of all records
    before it), ``n_tokens`` and ``ids_crc32``, the CRC-32 of its ids as 4-byte integers."""
    index = spark.read.schema(INDEX).parquet(f"{path}/index")
    files = index.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n"), F.count("*").alias("records"), F.first("token_bytes").alias("width"))
    # One row per file: few enough for a single task.
    files = files.select("file", "records", "width", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = file_system(path)
        for batch in batches:
            for name, records, width, start in zip(batch["file"], batch["records"], batch["width"], batch["start"]):
                rows = []
                with store.open_input_stream(f"{folder}/{name}", buffer_size=1 << 20) as stream:
                    for _ in range(records):
                        data = read_record(stream)
                        if data is None:
                            raise ValueError(f"{name} has fewer records than its index")
                        ids = np.frombuffer(data, f"<u{width}", offset=8)
                        rows.append((struct.unpack_from("<q", data)[0], start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids_crc32"])
                            rows = []
                yield pd.DataFrame(rows, columns=["id", "start", "n_tokens", "ids_crc32"])

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n).mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long")
