"""Token ids of documents as length-delimited binary records, with an offset index beside them.

Each document is one record: length (8 bytes), masked checksum of the length (4), the ids, masked
checksum of the ids (4). Ids take two bytes if the vocabulary fits, else four. All numbers are unsigned
and little-endian; the checksum is CRC-32, rotated and offset so that a record may itself hold records.
The index, a Parquet table, gives each record's file, offset and bytes per id, so that a training job can
read documents in any shuffled order.

Files are in document order. A task writes a file of its own for each attempt, and the index rows
are committed by Spark: files of failed or repeated attempts are never referred to.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.words import KEEP, LOWER, Words, blocks, words_of

INDEX_SCHEMA = "doc_id bigint, shard int, file string, offset bigint, n_bytes bigint, first_token bigint, id_bytes int"
RECORD_SCHEMA = "doc_id bigint, shard int, first_token bigint, tokens binary"
READ_BYTES = 2 << 20
CACHED_WORDS, CACHED_IDS = 1 << 20, 10  # 30 MB in each Python worker for a small vocabulary

# Every tokenizer that splits at punctuation parts a letter from one of these marks behind it.
_MARK = np.isin(np.arange(256), list(b".,!?;:#$%&*|"))
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_ACCENTED = np.array([0x80 <= b < 0xC0 and b not in (0x97, 0xB7) for b in range(256)])  # behind a byte 0xC3

_ENCODERS: dict[tuple, "Encoder"] = {}


def masked(checksum: int) -> int:
    return (((checksum >> 15) | (checksum << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((
        length, struct.pack("<I", masked(zlib.crc32(length))),
        payload, struct.pack("<I", masked(zlib.crc32(payload))),
    ))


def unframe(data: bytes, at: int = 0) -> tuple[bytes, int]:
    """The payload of the record at ``at`` and the position after it. Damaged records raise."""
    length = data[at : at + 8]
    if len(length) < 8 or struct.unpack_from("<I", data, at + 8)[0] != masked(zlib.crc32(length)):
        raise ValueError(f"damaged record length at byte {at}")
    end = at + 12 + struct.unpack("<Q", length)[0]
    payload = data[at + 12 : end]
    if len(data) < end + 4 or struct.unpack_from("<I", data, end)[0] != masked(zlib.crc32(payload)):
        raise ValueError(f"damaged record at byte {at}")
    return payload, end + 4


def open_folder(uri: str) -> tuple[pa.fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the folder's path in it."""
    uri = re.sub(r"^file:/+", "/", uri)
    return pa.fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))


def _part_marks(words: Words) -> Words:
    """The same words, with the marks behind a word as words of their own, so that fewer are distinct."""
    data = words.data
    letter = _LETTER[data]
    letter[1:] |= _ACCENTED[data[1:]] & (data[:-1] == 0xC3)
    cuts = np.flatnonzero(letter[:-1] & _MARK[data[1:]]) + 1
    starts, ends = np.sort(np.concatenate((words.starts, cuts))), np.sort(np.concatenate((words.ends, cuts)))
    return replace(words, starts=starts, ends=ends, text=np.searchsorted(words.text_starts, starts, side="right") - 1)


class WordCache:
    """Ids of words by 64-bit hash, in arrays of a fixed size. Each hash has one place, where a newer word
    replaces the older one; words of more than ``CACHED_IDS`` ids are not kept."""

    def __init__(self, dtype: np.dtype):
        self.hashes = np.zeros(CACHED_WORDS, dtype=np.uint64)
        self.sizes = np.zeros(CACHED_WORDS, dtype=np.uint8)
        self.ids = np.zeros((CACHED_WORDS, CACHED_IDS), dtype=dtype)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and whether its word is there."""
        places = (hashes % np.uint64(CACHED_WORDS)).astype(np.int64)
        return places, self.hashes[places] == hashes

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places, one after the other, and the number of each."""
        sizes = self.sizes[places].astype(np.int64)
        return self.ids[places][np.arange(CACHED_IDS) < sizes[:, None]], sizes

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        fits = np.flatnonzero(sizes <= CACHED_IDS)
        places, one = np.unique(self.places(hashes[fits])[0], return_index=True)
        chosen = fits[one]
        columns = np.arange(CACHED_IDS)
        at = (np.cumsum(sizes) - sizes)[chosen, None] + columns
        self.hashes[places], self.sizes[places] = hashes[chosen], sizes[chosen]
        self.ids[places] = np.append(ids, ids.dtype.type(0))[np.minimum(at, len(ids))]


class Encoder:
    """Texts to little-endian ids, with the ``tokenizers`` library.

    With ``by_word``, which fits tokenizers that lower letters, drop white space and never join words, most
    distinct words are encoded once per worker. Words are told apart by 64-bit hashes, and texts are put
    together from the words' ids in numpy.
    """

    def __init__(self, path: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.words = WordCache(self.dtype) if by_word else None

    def _library(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of each."""
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), dtype=self.dtype), np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))

    def _distinct(self, words: Words, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words in any order, and where each word's begin and how many they are."""
        places, known = self.words.places(hashes)
        old, new = np.flatnonzero(known), np.flatnonzero(~known)
        raw = words.data.tobytes()
        spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist())
        kept = self.words.read(places[old])
        made = self._library([raw[a:b].decode("utf-8", "replace") for a, b in spans])
        self.words.add(hashes[new], *made)
        order, sizes = np.concatenate((old, new)), np.concatenate((kept[1], made[1]))
        begins, counts = np.empty(len(hashes), dtype=np.int64), np.empty(len(hashes), dtype=np.int64)
        begins[order], counts[order] = np.cumsum(sizes) - sizes, sizes
        return np.concatenate((kept[0], made[0])), begins, counts

    def encode(self, texts: list[str]) -> list[bytes]:
        if self.words is None:
            out, sizes = self._library(texts)
            edges = np.concatenate(([0], np.cumsum(sizes)))
        else:
            # Texts that may hold a special token, such as <|end|>, are only split at white space.
            special = any("<|" in t for t in texts)
            words = words_of(texts, KEEP) if special else _part_marks(words_of(texts, LOWER))
            hashes, first, which = np.unique(words.hashes(), return_index=True, return_inverse=True)
            ids, begins, sizes = self._distinct(words, hashes, first)
            counts = sizes[which]
            stops = np.cumsum(counts)
            out = ids[np.repeat(begins[which] - stops + counts, counts) + np.arange(stops[-1] if len(stops) else 0)]
            edges = np.concatenate(([0], stops))[words.first_words()]
        data = out.tobytes()
        return [data[a:b] for a, b in pairwise((edges * self.dtype.itemsize).tolist())]


def encoder(path: str, by_word: bool) -> Encoder:
    if (path, by_word) not in _ENCODERS:
        _ENCODERS[path, by_word] = Encoder(path, by_word)
    return _ENCODERS[path, by_word]


def _writer(folder: str, tokenizer: str, end_id: int, by_word: bool) -> Callable:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        shard, name = task.partitionId(), f"records-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        ids_of, store, out = encoder(tokenizer, by_word), open_folder(folder), None
        width, end = ids_of.dtype.itemsize, np.array([end_id], dtype=ids_of.dtype).tobytes()
        offset = first = 0
        try:
            for batch in batches:
                at = 0
                for texts in blocks(batch.column(1)):
                    ids = batch.column(0).slice(at, len(texts))
                    at += len(texts)
                    out = out or store[0].open_output_stream(f"{store[1]}/{name}")
                    offsets, sizes, firsts = [], [], []
                    for tokens in ids_of.encode(texts):
                        record = frame(tokens + end)
                        out.write(record)
                        offsets.append(offset)
                        sizes.append(len(record))
                        firsts.append(first)
                        offset += len(record)
                        first += len(tokens) // width + 1
                    n = len(texts)
                    yield pa.RecordBatch.from_arrays(
                        [
                            ids, pa.array([shard] * n, pa.int32()), pa.array([name] * n), *map(pa.array, (offsets, sizes, firsts)),
                            pa.array([width] * n, pa.int32()),
                        ],
                        ["doc_id", "shard", "file", "offset", "n_bytes", "first_token", "id_bytes"],
                    )
        finally:
            if out:
                out.close()

    return write


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, by_word: bool = False,
    doc_id: str = "doc_id", text: str = "text",
) -> None:
    """Encode every document, in ascending id order, into record files and an index under ``folder``.

    ``end_id`` closes each document. A null text counts as empty; null ids come first; documents that
    repeat an id are ordered by a hash of their text. ``tokenizer`` is a file that every executor can
    open. ``folder`` must be new and on shared storage.
    """
    open_store, path = open_folder(folder)
    open_store.create_dir(path)
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(_writer(folder, tokenizer, end_id, by_word), INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _reader(folder: str) -> Callable:
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            files, offsets, sizes, widths = (batch.column(k).to_pylist() for k in (3, 4, 5, 6))
            begin = 0
            while begin < len(files):  # neighbouring records are read at once
                end = begin + 1
                while (
                    end < len(files) and files[end] == files[begin] and offsets[end] == offsets[end - 1] + sizes[end - 1]
                    and offsets[end] + sizes[end] - offsets[begin] <= READ_BYTES
                ):
                    end += 1
                with store.open_input_file(f"{path}/{files[begin]}") as f:
                    data = f.read_at(offsets[end - 1] + sizes[end - 1] - offsets[begin], offsets[begin])
                tokens = [
                    np.frombuffer(unframe(data, offsets[k] - offsets[begin])[0], f"<u{widths[k]}").astype("<u4").tobytes()
                    for k in range(begin, end)
                ]
                part = batch.slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), part.column(2), pa.array(tokens, pa.binary())],
                    ["doc_id", "shard", "first_token", "tokens"],
                )
                begin = end

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The records of a folder with their document ids, checksums verified. ``tokens`` holds the ids as
    little-endian unsigned 32-bit integers."""
    index = spark.read.parquet(f"{folder}/index").select("doc_id", "shard", "first_token", "file", "offset", "n_bytes", "id_bytes")
    return index.mapInArrow(_reader(folder), RECORD_SCHEMA)


def token_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: position of its first id in the whole corpus, number of ids, and their CRC-32."""
    records = read_token_files(spark, folder).select(
        "doc_id", "shard", "first_token",
        (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )
    last = F.max_by(F.struct("first_token", "n_bytes", "id_bytes"), "offset")
    shards = spark.read.parquet(f"{folder}/index").groupBy("shard").agg(last.alias("last"))
    length = F.col("last.first_token") + (F.col("last.n_bytes") - 16) / F.col("last.id_bytes")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    bases = shards.select(
        F.col("shard"), F.coalesce(F.sum(length.cast("bigint")).over(before), F.lit(0)).alias("base")
    )
    return records.join(bases, "shard").select(
        "doc_id", (F.col("base") + F.col("first_token")).alias("start"), "n_tokens", "ids_crc32"
    )
