"""Token ids of documents in files that can be read document by document.

A file follows the seekable format of Zstandard: independent frames, and behind them
a table with each frame's sizes and checksum in a frame that plain readers skip. Each
frame but the last holds the ids of neighbouring documents, four bytes each, lowest
byte first. The last one lists the documents: id, whether it has one, and where its
ids begin.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tally.llm import words as w
from tally.llm.files import create_file, open_file, written_once
from tally.sources.workdir import new_work_dir

#: Ids gathered in a frame; a longer document has a frame of its own.
FRAME_IDS = 1 << 16
#: Words whose ids a worker remembers before it starts anew.
CACHED_WORDS = 1_000_000

_SKIPPED_FRAME, _SEEK_MAGIC = 0x184D2A5E, 0x8F92EAB1
_DOCUMENT = np.dtype([("id", "<i8"), ("named", "<i8"), ("begin", "<i8")])


class TokenWriter:
    """Writes documents' ids, in the order given, to one file."""

    def __init__(self, sink: pa.NativeFile):
        self.sink, self.compressor = sink, zstandard.ZstdCompressor(level=3)
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[np.ndarray] = []
        self.documents: list[np.ndarray] = []
        self.held = self.ids = 0

    def add(self, names: list[int | None], ids: np.ndarray, first: np.ndarray) -> None:
        """Adds documents; the ids of document i are ``ids[first[i]:first[i + 1]]``."""
        table = np.zeros(len(names), _DOCUMENT)
        table["id"], table["named"] = [n or 0 for n in names], [n is not None for n in names]
        table["begin"] = self.ids + first[:-1]
        self.documents.append(table)
        self.ids += len(ids)
        a = 0
        while a < len(names):
            b = int(np.searchsorted(first, first[a] + FRAME_IDS - self.held, "right")) - 1
            b = min(max(b, a + (self.held == 0)), len(names))
            self.waiting.append(ids[first[a] : first[b]])
            self.held += int(first[b] - first[a])
            if b < len(names):
                self._flush()
            a = b

    def _flush(self) -> None:
        if self.held:
            self._frame(np.concatenate(self.waiting).astype("<u4").tobytes())
            self.waiting, self.held = [], 0

    def _frame(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.frames.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.sink.write(packed)

    def close(self) -> None:
        self._flush()
        self._frame(np.concatenate(self.documents or [np.zeros(0, _DOCUMENT)]).tobytes())
        table = b"".join(struct.pack("<III", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, _SEEK_MAGIC)
        self.sink.write(struct.pack("<II", _SKIPPED_FRAME, len(table)) + table)
        self.sink.close()


class TokenFile:
    """Reads single documents or all of them, a frame at a time."""

    def __init__(self, source: pa.NativeFile):
        self.source, size = source, source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != _SEEK_MAGIC or flags != 0x80:
            raise ValueError("not a seekable token file with checksums")
        table = np.frombuffer(source.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(count, 3).astype(np.int64)
        self.packed = np.concatenate([[0], np.cumsum(table[:, 0])])
        self.plain = np.concatenate([[0], np.cumsum(table[:, 1])])
        self.checksums = table[:, 2]
        self.documents = np.frombuffer(self._frame(count - 1), _DOCUMENT)
        self.begins = np.append(self.documents["begin"], self.plain[count - 1] // 4)

    def _frame(self, k: int) -> bytes:
        packed = self.source.read_at(int(self.packed[k + 1] - self.packed[k]), int(self.packed[k]))
        data = zstandard.ZstdDecompressor().decompress(packed, max_output_size=int(self.plain[k + 1] - self.plain[k]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[k]:
            raise ValueError(f"frame {k} doesn't match its checksum")
        return data

    def ids(self, document: int) -> np.ndarray:
        """The ids of one document. Only the frame that holds them is decompressed."""
        begin, stop = (int(4 * x) for x in self.begins[document : document + 2])
        if begin == stop:
            return np.zeros(0, "<u4")
        frame = int(np.searchsorted(self.plain, begin, "right")) - 1
        at = begin - int(self.plain[frame])
        return np.frombuffer(self._frame(frame), "<u4")[at // 4 : (at + stop - begin) // 4]

    def __iter__(self) -> Iterator[tuple[int | None, int, bytes]]:
        """Every document: its id, how many ids stand before it, and its ids' bytes."""
        frame, data, start = -1, b"", 0
        for k, document in enumerate(self.documents):
            begin, stop = (int(4 * x) for x in self.begins[k : k + 2])
            while stop > start + len(data):
                frame += 1
                start, data = int(self.plain[frame]), self._frame(frame)
            yield int(document["id"]) if document["named"] else None, begin // 4, data[begin - start : stop - start]


class Encoder:
    """Encodes whole texts with a tokenizer file, each followed by an end id."""

    def __init__(self, tokenizer: str, end_id: int, separate_words: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.end_id, self.separate_words = Tokenizer.from_str(tokenizer), end_id, separate_words
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.pool = np.array([self.end_id], np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's begin."""
        if not self.separate_words:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            first = np.concatenate([[0], np.cumsum([len(f) + 1 for f in found])]).astype(np.int64)
            return np.array([i for f in found for i in (*f, self.end_id)], np.uint32), first
        words = w.words_of(texts, w.SPACED)
        distinct, example, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        self._learn(words, distinct, example)
        at = np.searchsorted(self.known, distinct)[place]
        ends = words.first[1:]
        begin, length = np.insert(self.begin[at], ends, 0), np.insert(self.length[at], ends, 1)
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.pool[np.repeat(begin - before[:-1], length) + np.arange(before[-1])]
        return ids, before[np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])]

    def _learn(self, words: w.Words, distinct: np.ndarray, example: np.ndarray) -> None:
        """Encodes the words that aren't known yet."""
        if len(self.known) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        new = np.flatnonzero(new)
        if not len(new):
            return
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.starts[example[new]], words.ends[example[new]], strict=True)]
        ids, length = self._encode_words(texts)
        begin = len(self.pool) + np.cumsum(length) - length
        self.pool = np.concatenate([self.pool, ids])
        self.known, self.begin, self.length = (
            np.insert(old, at[new], more)
            for old, more in ((self.known, distinct[new]), (self.begin, begin), (self.length, length))
        )

    def _encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has.

        Many words are encoded as one text; where an id's characters stand tells its word.
        """
        ids, lengths = [], []
        groups = [texts[i : i + 200] for i in range(0, len(texts), 200)]
        for group, found in zip(
            groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True
        ):
            starts = np.cumsum([0, *[len(t) + 1 for t in group]])
            at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            ids.append(np.array(found.ids, np.uint32))
            lengths.append(np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(group)))
        return np.concatenate(ids), np.concatenate(lengths)


@lru_cache(maxsize=1)
def _encoder(tokenizer: str, end_id: int, separate_words: bool) -> Encoder:
    """Workers run many tasks and keep what they know about words."""
    return Encoder(tokenizer, end_id, separate_words)


def _write(folder: str, tokenizer, end_id: int, separate_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value, end_id, separate_words)
        writer, least = None, None
        for batch in batches:
            texts = w.plain(batch.column(1))
            for i, j in w.text_slices(texts):
                if writer is None:
                    path, sink = create_file(folder, ".tokens.zst")
                    writer, least = TokenWriter(sink), batch.column(0)[0].as_py()
                writer.add(batch.column(0).slice(i, j - i).to_pylist(), *encoder.encode(texts.slice(i, j - i)))
        if writer is not None:
            writer.close()
            columns = [[path], [least], [sum(len(d) for d in writer.documents)], [writer.ids]]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), *[pa.int64()] * 3), strict=True)], names=["file", "least_id", "documents", "ids"])

    return run


def write_token_files(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    separate_words: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encodes whole texts and writes their ids in ascending order of document ids.

    Returns a row per file: ``file``, ``start`` (ids in all files before it),
    ``documents`` and ``ids``. Null texts are empty and have only the end id. Documents
    without an id come last; equal ids are ordered by text.

    ``separate_words`` is for tokenizers that drop white space and never join what it
    separates. Their words are encoded once and remembered, which gives the same ids.
    Texts are shuffled once, into ranges of ids; each range becomes a file.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = spark.sparkContext.broadcast(f.read())
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    order = [F.asc_nulls_last("id"), F.asc_nulls_first("text")]
    files = (
        rows.repartitionByRange(order[0])
        .sortWithinPartitions(*order)
        .mapInArrow(
            _write(new_work_dir(spark, "tokens"), tokenizer, end_id, separate_words),
            "file string, least_id long, documents long, ids long",
        )
    )
    before = Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("least_id")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("ids").over(before), F.lit(0))
    return written_once(files, "token-files").select("file", start.alias("start"), "documents", "ids")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            with open_file(file) as source:
                found = [(name, start + at, len(ids) // 4, zlib.crc32(ids)) for name, at, ids in TokenFile(source)]
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["id", "start", "n_tokens", "ids_crc32"]
            )


def token_file_documents(files: DataFrame) -> DataFrame:
    """What token files hold: a row per document with the place and checksum of its ids."""
    n = max(1, files.count())
    return files.select("file", "start").repartition(n).mapInArrow(
        _digests, "id long, start long, n_tokens long, ids_crc32 long"
    )


def tokenized_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all ``documents`` as token files and lists what the files hold.

    ``tokenizers`` is the folder with ``word_bpe_49k.json``, from ``TOKENIZER_DIR``
    unless given; that tokenizer drops white space. Id 1 ends each document.
    """
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer, end_id=1, separate_words=True)
    return token_file_documents(files).withColumnRenamed("id", "doc_id")
