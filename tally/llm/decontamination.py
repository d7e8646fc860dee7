"""Documents that hold passages of benchmark items, found by Wu-Manber search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import words as w
from tally.llm.rows import row_type, text_and_row
from tally.llm.wu_manber import SequenceSearch

#: Bytes of benchmark text that are broadcast at a time; more go in further passes.
PASS_BYTES = 16 << 20


class Passages:
    """The windows of some benchmark items, ready to be searched for."""

    def __init__(self, items: pa.Table, window: int, least_words: int = 1):
        texts = w.plain(items.column("text"))
        parts = [w.words_of(texts.slice(i, j - i), w.ALPHANUMERIC_FOLDED) for i, j in w.text_slices(texts)]
        known = np.concatenate([np.zeros(0, np.uint64), *(p.hashes for p in parts)])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(p.first) for p in parts)])
        first = np.cumsum(counts) - counts
        lengths = np.where(counts >= max(1, least_words), np.minimum(counts, window), 0)
        self.names = items.column("item").to_pylist()
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item = np.flatnonzero(lengths == length)
            windows = counts[item] - length + 1
            before = np.cumsum(windows) - windows
            starts = np.arange(windows.sum()) + np.repeat(first[item] - before, windows)
            self.searches.append((SequenceSearch(known, starts, length), np.repeat(item, windows)))

    def hits(self, words: w.Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words lie in an occurrence, and per text the items that occur."""
        edge = np.zeros(len(words.hashes) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(words.first) - 1)]
        for search, item in self.searches:
            at, sequence = search.find(words.hashes, words.first)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + search.length, -1)
            text = np.searchsorted(words.first, at, "right") - 1
            for t, i in np.unique(np.stack([text, item[sequence]]), axis=1).T.tolist():
                if self.names[i] is not None:
                    items[t].add(self.names[i])
        return np.cumsum(edge)[:-1] > 0, items


def _scan(passages, last: bool):
    """Adds one pass's hits to those of earlier passes; the last pass sums them up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = w.plain(batch.column(0))
            for i, j in w.text_slices(texts):
                part = batch.slice(i, j - i)
                words = w.words_of(texts.slice(i, j - i), w.ALPHANUMERIC_FOLDED)
                hit, items = passages.value.hits(words)
                spans = list(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True))
                if part.num_columns > 2:
                    for k, (a, b) in enumerate(spans):
                        before = np.frombuffer(part.column(2)[k].as_py(), np.uint8)
                        hit[a:b] |= np.unpackbits(before, count=b - a).astype(bool)
                        items[k].update(part.column(3)[k].as_py())
                if last:
                    covered = np.concatenate([[0], np.cumsum(hit)])
                    yield pa.record_batch(
                        [
                            part.column(1),
                            pa.array(np.diff(words.first)),
                            pa.array(covered[words.first[1:]] - covered[words.first[:-1]]),
                            pa.array([sorted(x) for x in items], pa.list_(pa.string())),
                        ],
                        names=["row", "n_words", "n_hit", "items"],
                    )
                else:
                    bits = pa.array([np.packbits(hit[a:b]).tobytes() for a, b in spans], pa.binary())
                    found = pa.array([sorted(x) for x in items], pa.list_(pa.string()))
                    yield pa.record_batch([*part.columns[:2], bits, found], names=["text", "row", "bits", "items"])

    return run


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    carry: list[str],
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    pass_bytes: int = PASS_BYTES,
    least_words: int = 1,
) -> DataFrame:
    """Marks the words of each document that repeat ``window`` words of an item.

    Returns a row per document: ``row`` (a struct of the ``carry`` columns),
    ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` (ids of items
    with an occurring window, sorted as strings). Words are letters and digits, ASCII
    ones in lower case. An item of fewer words is one window, and one of fewer than
    ``least_words`` is not searched for; a null text has no words, in documents and
    items alike. An item without an id is searched for but
    not named.

    Documents are read once and never shuffled. The benchmark is measured first and
    broadcast in parts of about ``pass_bytes``, so a benchmark of any size is searched
    for whole, in as many passes as it needs.
    """
    spark = documents.sparkSession
    items = benchmark.select(
        F.col(item_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")
    ).where("text IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    rows = text_and_row(documents, text_col, carry)
    kind = row_type(rows)
    for k in range(passes):
        part = items if passes == 1 else items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        passages = spark.sparkContext.broadcast(Passages(part.toArrow(), window, least_words))
        last = k == passes - 1
        found = "n_words long, n_hit long" if last else "bits binary"
        rows = rows.mapInArrow(_scan(passages, last), f"{'' if last else 'text string, '}row {kind}, {found}, items array<string>")
    return rows


def uncontaminated(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that repeat no window of any benchmark item, with all their columns."""
    return benchmark_hits(documents, benchmark, documents.columns, **options).where("n_hit = 0").select("row.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per row of ``documents`` how much of it repeats items of ``benchmark``.

    ``items_sha256`` is the digest of the occurring item ids, sorted as strings and
    joined by commas.
    """
    hits = benchmark_hits(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"), ["doc_id"]
    )
    return hits.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
