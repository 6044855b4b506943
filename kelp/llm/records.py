"""Tokenize documents into length-delimited binary files with an offset index.

A record is one document::

    length    8 bytes   bytes of the payload, little-endian like all numbers
    checksum  4 bytes   masked CRC-32 of the length
    payload             doc_id (8 bytes; the least integer for null), then the ids
    checksum  4 bytes   masked CRC-32 of the payload
    newline   1 byte

Ids take 2 bytes each if all ids of the tokenizer fit, else 4. A masked
checksum is the CRC-32 rotated right by 15 bits plus 0xa282ead8, so that a
checksum over data that holds checksums stays sound. Spark's own writer makes
the files, so they can lie in any store that Spark reaches, and tasks that run
twice leave one copy. In the order of their names, they hold the documents in
ascending order of doc_id, null first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kelp.llm.words import _byte_values, mix, slices, split_words, utf8

NO_ID = -(1 << 63)
HEAD, TAIL = 12, 5  # bytes before and after a payload
KNOWN_WORDS = 2_000_000  # kept by each Python worker

_encoders: dict[int, Encoder] = {}


class Encoder:
    """Encodes texts like the tokenizer, but each distinct word only once.

    Byte-level tokenizers split a text before each word, so a text's ids are
    those of its words, each with the white space before it. A text with two
    white spaces in a row or at its end is encoded as a whole, and so is one that
    holds the string of a special token.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.space = mix(_byte_values("exact") + np.arange(256, dtype=np.uint64))  # of the byte before a word
        self.forget()

    def forget(self) -> None:
        self.key = np.zeros(0, np.uint64)  # of known words, ascending
        self.at = np.zeros(0, np.int64)  # their first id in ids
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.kind)

    def _encode_word(self, word: str) -> list[int]:
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(word)
        return [token.id for part, _ in parts for token in self.tokenizer.model.tokenize(part)]

    def _learn(self, key: np.ndarray, words: list[str]) -> None:
        new = [self._encode_word(word) for word in words]
        size = np.array([len(x) for x in new], np.int64)
        place = np.searchsorted(self.key, key)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(size) - size)
        self.size = np.insert(self.size, place, size)
        self.key = np.insert(self.key, place, key)
        self.ids = np.concatenate([self.ids, np.array([i for x in new for i in x], self.kind)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        at, data = utf8(texts)
        words = split_words(texts, "exact")
        owner = words.text
        before = np.where(words.start > at[owner], self.space[data[words.start - 1]] if len(owner) else 0, np.uint64(0))
        key, first, back = np.unique(mix(words.hash + before), return_index=True, return_inverse=True)
        if len(self.key) > KNOWN_WORDS:
            self.forget()
        known = np.zeros(len(key), bool)
        if len(self.key):
            known = self.key[np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)] == key
        if not known.all():
            raw = data.tobytes()
            start = np.maximum(words.start - 1, at[owner])[first[~known]]
            self._learn(key[~known], [raw[i:j].decode() for i, j in zip(start, words.end[first[~known]])])
        place = np.searchsorted(self.key, key)
        size = self.size[place][back]
        end = np.cumsum(size)
        ids = self.ids[np.arange(end[-1] if len(end) else 0) + np.repeat(self.at[place][back] - (end - size), size)]
        total = np.append(0, end)[words.first]
        out = [ids[i:j] for i, j in zip(total[:-1], total[1:])]
        for i in np.union1d(self._whole(at, data, words), self._special(at, data)).astype(np.int64):
            out[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py() or "", add_special_tokens=False).ids, self.kind)
        return out

    def _special(self, at: np.ndarray, data: np.ndarray) -> list[int]:
        """Texts that hold the string of an added token."""
        raw, found = data.tobytes(), []
        for token in self.added:
            place = raw.find(token)
            while place >= 0:
                found.append(int(np.searchsorted(at, place, "right")) - 1)
                place = raw.find(token, place + 1)
        return found

    @staticmethod
    def _whole(at: np.ndarray, data: np.ndarray, words) -> np.ndarray:
        """Texts that can't be put together from words."""
        if not len(words.start):
            return np.flatnonzero(np.diff(at))
        n, owner = np.diff(words.first), words.text
        last = np.where(n > 0, words.end[np.maximum(words.first[1:] - 1, 0)], at[:-1])
        first = np.arange(len(owner)) == words.first[owner]
        gap = words.start - np.where(first, at[owner], np.append(0, words.end[:-1]))
        # a word that starts with white space beyond ASCII may merge with the space before it
        code = data[words.start]
        odd = np.isin(code, (0xC2, 0xE1, 0xE2, 0xE3)) | (code < 32)
        for w in np.flatnonzero(odd):
            odd[w] = data[words.start[w]: words.end[w]][:4].tobytes().decode("utf-8", "ignore")[:1].isspace()
        return np.unique(np.concatenate([np.flatnonzero(last < at[1:]), owner[(gap > 1) | odd]]))


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """A record with this payload, but for the newline, which the writer adds."""
    length = len(payload).to_bytes(8, "little")
    return b"".join((length, masked_crc(length).to_bytes(4, "little"), payload, masked_crc(payload).to_bytes(4, "little")))


def payload_at(data: bytes | memoryview, offset: int) -> memoryview:
    """The payload of the record at ``offset``. Raises ValueError if a checksum is wrong."""
    data = memoryview(data)
    length = data[offset: offset + 8]
    end = offset + HEAD + int.from_bytes(length, "little")
    if masked_crc(length) != int.from_bytes(data[offset + 8: offset + HEAD], "little"):
        raise ValueError(f"damaged length at byte {offset}")
    payload = data[offset + HEAD: end]
    if masked_crc(payload) != int.from_bytes(data[end: end + 4], "little"):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


def _encoder(tokenizer: str) -> Encoder:
    """This worker's encoder, which keeps its words from task to task."""
    key = zlib.crc32(tokenizer.encode())
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(tokenizer)
    return _encoders[key]


def token_lengths(tokenizer_file: str) -> Callable[[pa.Array], np.ndarray]:
    """A function that counts the ids of each text and one end id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def measure(texts: pa.Array) -> np.ndarray:
        return np.array([len(ids) + 1 for ids in _encoder(tokenizer).encode(texts)], np.int64)

    return measure


def write_records(docs: DataFrame, tokenizer_file: str, path: str, end_id: int, files: int | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into ``path``/records and index them in ``path``/index.

    ``end_id`` follows each document's ids. ``files`` is how many files to
    write: by default as many as the input has partitions or shuffles make,
    whichever is more; a file should stay well below the memory of a task. Null and
    empty texts have only the end id. Repeated rows are written as often as they
    occur, and other columns are left out. Returns the index (see ``read_index``).
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        end = np.array([end_id], encoder.kind).tobytes()
        for batch in slices(batches):
            ids = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([
                frame(doc.to_bytes(8, "little", signed=True) + tokens.tobytes() + end)
                for doc, tokens in zip(ids, encoder.encode(batch.column("text")))], pa.binary())], ["record"])

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    files = files or max(rows.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    (rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(f"{path}/records"))
    width = Encoder(tokenizer).kind.itemsize
    _scan_records(spark, path, width).write.parquet(f"{path}/index")
    return read_index(spark, path)


def _scan_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read every record back, and check it."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                data, at, before, rows = memoryview(content.as_buffer()), 0, 0, []
                while at < len(data):
                    payload = payload_at(data, at)
                    ids = np.frombuffer(payload[8:], f"<u{width}")
                    doc = int.from_bytes(payload[:8], "little", signed=True)
                    rows.append((name, at, None if doc == NO_ID else doc, before, len(ids), zlib.crc32(ids.astype("<u4"))))
                    before += len(ids)
                    at += HEAD + len(payload) + TAIL
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), (
                        pa.string(), *[pa.int64()] * 5))], ["file", "offset", "doc_id", "first", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(f"{path}/records").select(
        F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.mapInArrow(scan, "file string, offset bigint, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: file, offset (its first byte), doc_id, start (ids of all
    records before it), n_tokens, ids_crc32 (of the ids as 4-byte integers).

    To read in random order, shuffle these rows and use ``payload_at``.
    """
    index = spark.read.parquet(f"{path}/index")
    total = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    total = total.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return index.join(total, "file").select(
        "file", "offset", "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
