"""Removing passages that repeat anywhere, counted exactly in super-k-mer buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import words as w

#: Words of the sequence that decides a window's bucket.
MINIMISER = 8
#: A minimiser that stands in more places is common: its windows are counted one by one,
#: as their strings, all different where the words around a phrase differ, may not fit a task.
COMMON = 20_000
#: Bits of the table that tells which buckets can hold repeats; 2**27 are 16 MB.
TABLE_BITS = 27
#: Bits of one row that Spark's bitmap functions build.
_ROW_BITS = 32768


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values


def _runs(words: w.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows of a text that share their minimiser.

    Returns per run the first window's first word, the number of windows and the
    minimiser's hash, and besides the hashes of all words sequences that are the
    minimiser of some window, one for each place where they stand.
    """
    none = np.zeros(0, np.int64)
    n = len(words.hashes)
    span = min(MINIMISER, window)
    if n < window:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    grams = w.window_hashes(words.hashes, span)
    least = _sliding(grams, window - span + 1, np.minimum)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = text[: n - window + 1] == text[window - 1 :]
    changes = np.ones(len(least), bool)
    changes[1:] = (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])
    starts = np.flatnonzero(changes & whole)
    closes = np.ones(len(least), bool)
    closes[:-1] = changes[1:] | ~whole[1:]
    counts = np.flatnonzero(closes & whole) + 1 - starts
    # A sequence is a minimiser if it is the least of some window around it.
    reach = window - span
    around = np.concatenate([np.zeros(reach, np.uint64), np.where(whole, least, 0), np.zeros(reach, np.uint64)])
    chosen = grams[_sliding(around, reach + 1, np.maximum) == grams]
    return starts, counts, least[starts], chosen


def _minimisers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = w.plain(batch.column(0))
            for i, j in w.text_slices(texts):
                chosen = _runs(w.words_of(texts.slice(i, j - i), w.SPACED), window)[3]
                keys, counts = np.unique(chosen.view(np.int64), return_counts=True)
                yield pa.record_batch([pa.array(keys), pa.array(counts)], names=["bucket", "n"])

    return run


def _single_windows(
    words: w.Words, window: int, starts: np.ndarray, counts: np.ndarray, bucket: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """First word, hash and name of each window of some runs.

    The name is the minimiser behind a space, with which no string of words begins.
    """
    run = np.repeat(np.arange(len(starts)), counts)
    at = starts[run] + np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    names = pa.array([b" %x" % m for m in bucket.tolist()], pa.binary())
    return at, w.window_hashes(words.hashes, window)[at] if len(at) else bucket[:0], names.take(pa.array(run))


def _pack(window: int, table, common):
    """Cuts texts into strings of consecutive windows, one for each run that may repeat.

    Runs of common minimisers become single windows, each in a bucket of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        for batch in batches:
            texts = w.plain(batch.column(2))
            for i, j in w.text_slices(texts):
                words = w.words_of(texts.slice(i, j - i), w.SPACED)
                starts, counts, bucket, _ = _runs(words, window)
                slot = (bucket & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
                may = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                starts, counts, bucket = starts[may], counts[may], bucket[may]
                often = np.isin(bucket, common.value)
                at, hashes, names = _single_windows(words, window, starts[often], counts[often], bucket[often])
                starts, counts, bucket = starts[~often], counts[~often], bucket[~often]
                packed = [
                    b" ".join(words.text(a, b).split()) for a, b in zip(starts, starts + counts + window - 1, strict=True)
                ]
                starts, bucket = np.concatenate([starts, at]), np.concatenate([bucket, hashes])
                text = np.searchsorted(words.first, starts, "right") - 1
                rows = pa.array(text + i)
                yield pa.record_batch(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array(starts - words.first[text]),
                        pa.array(bucket.view(np.int64)),
                        pa.concat_arrays([pa.array(packed, pa.binary()), names]),
                    ],
                    names=["id", "text_hash", "at", "bucket", "packed"],
                )

    return run


def _count(window: int):
    """Counts the windows of whole buckets; tells which windows of each string repeat."""

    def repeated(table: pa.Table) -> Iterator[pa.RecordBatch]:
        single = pc.starts_with(table.column("packed"), " ")
        again = table.filter(pc.and_(single, pc.greater(table.column("copies"), 1))).combine_chunks()
        ends = (pa.array(np.full(len(again), end, np.int64)) for end in (0, window))
        whole = [again.column(c).combine_chunks() for c in ("bucket", "packed_hash")]
        yield pa.record_batch([*whole, *ends], names=["bucket", "packed_hash", "begin", "stop"])
        table = table.filter(pc.invert(single))
        if table.num_rows:
            yield repeated_in_strings(table)

    def repeated_in_strings(table: pa.Table) -> pa.RecordBatch:
        texts = table.column("packed").cast(pa.string()).combine_chunks()
        words = w.words_of(texts, w.SPACED)
        hashes = w.window_hashes(words.hashes, window)
        counts = np.diff(words.first) - window + 1
        string = np.repeat(np.arange(len(texts)), counts)
        place = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = hashes[words.first[string] + place]
        buckets = table.column("bucket").to_numpy()[string]
        copies = table.column("copies").to_numpy()[string]
        order = np.lexsort([hashes, buckets])
        hashes, buckets, copies = hashes[order], buckets[order], copies[order]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (buckets[1:] != buckets[:-1])
        group = np.cumsum(new) - 1
        again = np.zeros(len(order), bool)
        again[order] = np.bincount(group, weights=copies)[group] >= 2
        string, place = string[again], place[again]
        # Neighbouring repeated windows become one span of windows.
        opens = np.ones(len(string), bool)
        opens[1:] = (string[1:] != string[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(opens)
        last = np.flatnonzero(np.append(opens[1:], len(opens) > 0)[: len(opens)])
        rows = pa.array(string[first])
        return pa.record_batch(
            [
                table.column("bucket").combine_chunks().take(rows),
                table.column("packed_hash").combine_chunks().take(rows),
                pa.array(place[first]),
                pa.array(place[last] + window),
            ],
            names=["bucket", "packed_hash", "begin", "stop"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            buckets = batch.column(0).to_numpy()
            cut = int(np.searchsorted(buckets, buckets[-1], "left"))
            if cut:
                yield from repeated(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            elif waiting and waiting[0].column(0)[0].as_py() != buckets[-1]:
                yield from repeated(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield from repeated(pa.Table.from_batches(waiting))

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in w.text_slices(w.plain(batch.column(1))):
            part, out = batch.slice(i, j - i), []
            for text, spans in zip(part.column(1), part.column(2), strict=True):
                words = bytes(text.as_buffer()).split() if text.is_valid else []
                kept = words
                if spans.is_valid:
                    keep = np.ones(len(words), bool)
                    for span in spans.as_py():
                        keep[span["begin"] : span["stop"]] = False
                    kept = [words[k] for k in np.flatnonzero(keep)]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            total, removed, kept = zip(*out, strict=True)
            yield pa.record_batch(
                [part.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["id", "n_words", "n_removed", "kept_text"],
            )


def _repeat_table(docs: DataFrame, window: int, common: int):
    """A bit per slot of minimisers that stand in two places or more, on every executor.

    Besides, the minimisers that stand in more than ``common`` places.

    The table has a fixed size. When it fills up, more strings travel, and results
    stay the same.
    """
    spark = docs.sparkSession
    slot = F.col("bucket").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    repeats = (
        docs.select("text")
        .mapInArrow(_minimisers(window), "bucket long, n long")
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .select(slot.alias("slot"), F.when(F.col("n") > common, F.col("bucket")).alias("common"))
        .groupBy(F.expr(f"slot div {_ROW_BITS}").alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _ROW_BITS).alias("bits"), F.collect_list("common").alias("common"))
    )
    table, often = np.zeros(1 << TABLE_BITS >> 3, np.uint8), []
    for row in repeats.toLocalIterator():
        table[row.part * _ROW_BITS // 8 :][: _ROW_BITS // 8] = np.frombuffer(row.bits, np.uint8)
        often += row.common
    return spark.sparkContext.broadcast(table), spark.sparkContext.broadcast(np.array(often, np.int64).view(np.uint64))


def without_repeated_passages(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, common: int = COMMON
) -> DataFrame:
    """Removes every word that lies in a run of ``window`` words found elsewhere too.

    Returns a row per document: the id, ``n_words``, ``n_removed`` and ``kept_text``,
    the remaining words joined by one space. All copies of a passage go, the first
    included; runs are judged on the input, not on what is left. Words are separated
    by ASCII white space and compared as they stand. Null texts have no words. Ids may
    be null or repeat.

    Windows of neighbouring words that share their minimiser, the sequence of
    :data:`MINIMISER` words with the smallest hash, travel together as one string to
    that minimiser's bucket. A first pass counts minimisers, so that only strings whose
    minimiser stands in two places travel at all. Equal strings are combined before
    the shuffle. Windows whose minimiser stands in more than ``common`` places travel as
    hashes, each counted by itself, so no bucket outgrows a task. In a bucket, sorted
    windows count exactly; what repeats goes back to
    the places the strings came from by an inner join, which can be split where a
    passage is very common.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    kind = docs.schema["id"].dataType.simpleString()
    strings = docs.select("id", "text_hash", "text").mapInArrow(
        _pack(window, *_repeat_table(docs, window, common)),
        f"id {kind}, text_hash long, at long, bucket long, packed binary",
    )
    strings = strings.withColumn("packed_hash", F.xxhash64("packed"))
    counted = (
        strings.groupBy("bucket", "packed_hash", "packed")
        .agg(F.count("*").alias("copies"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("bucket", "packed_hash", "packed", "copies")
        .mapInArrow(_count(window), "bucket long, packed_hash long, begin long, stop long")
    )
    spans = (
        strings.select("id", "text_hash", "at", "bucket", "packed_hash")
        .join(counted, ["bucket", "packed_hash"])
        .select("id", "text_hash", (F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("stop")).alias("stop"))
        .groupBy("id", "text_hash")
        .agg(F.collect_list(F.struct("begin", "stop")).alias("spans"))
        .withColumnsRenamed({"id": "of", "text_hash": "of_hash"})
    )
    joined = docs.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
    out = joined.select("id", "text", "spans").mapInArrow(
        _remove, f"id {kind}, n_words long, n_removed long, kept_text string"
    )
    return out.withColumnRenamed("id", id_col)


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per row of ``documents`` how many words repeated passages take, and a digest of the rest."""
    kept = without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    )
