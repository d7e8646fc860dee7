"""Removing byte strings that stand elsewhere too, found in suffix arrays of bounded buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import words as w
from tally.llm.suffix_order import suffix_order

#: Bytes of the string that decides a window's bucket: its minimiser.
MINIMISER = 48
#: A minimiser whose different strings have more bytes than this together is common: its
#: windows are counted one by one, as the strings may not fit a task.
COMMON = 8 << 20
#: Bits of the tables that tell which minimisers repeat and which are common.
TABLE_BITS = 27
#: Bits of one row that Spark's bitmap functions build.
_PART = 32768
#: Eight bytes begin a phrase if their hash ends in this many zeros: once in 32 places.
PHRASE_BITS = 5
#: Bytes of strings that are sorted together.
SORTED_BYTES = 1 << 20

_BYTE = w.mix(np.arange(1, 257, dtype=np.uint64))


def _extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[reach:], values[:-reach])
        reach *= 2
    return pick(values[width - reach :], values[: len(values) - width + reach]) if reach < width else values


class _Windows:
    """All windows of some texts, in runs of neighbours with the same minimiser."""

    def __init__(self, texts: pa.Array, window: int):
        self.first = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
        self.data = np.frombuffer(b"".join(x.as_buffer() for x in texts), np.uint8)
        self.window, n = window, len(self.data)
        self.starts = self.counts = np.zeros(0, np.int64)
        self.least = self.chosen = np.zeros(0, np.uint64)
        if n < window:
            return
        span = min(MINIMISER, window)
        grams = w.window_hashes(_BYTE[self.data], span)
        least = _extreme(grams, window - span + 1, np.minimum)
        # Windows begin at most ``window`` bytes before the end of their text.
        inside = np.zeros(n + 1, np.int8)
        lengths = np.diff(self.first)
        long = lengths >= window
        inside[self.first[:-1][long]] += 1
        inside[self.first[1:][long] - window + 1] -= 1
        inside = np.cumsum(inside[: len(least)], dtype=np.int8) > 0
        new = inside.copy()
        new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
        new[self.first[:-1][long]] = True
        self.starts = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        self.counts = np.bincount(run[inside], minlength=len(self.starts))
        self.least = least[self.starts]
        # One hash for every place whose string is the least of some window.
        reach = np.zeros(window - span, np.uint64)
        around = np.concatenate([reach, np.where(inside, least, 0), reach])
        self.chosen = grams[_extreme(around, window - span + 1, np.maximum) == grams]


def _minimisers(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = w.plain(batch.column(0))
            for i, j in w.text_slices(texts):
                found = _Windows(texts.slice(i, j - i), window)
                sizes = found.counts + window - 1
                strings = w.stretch_hashes(_BYTE[found.data], found.starts, found.starts + sizes)
                # Each run counts its minimiser's places, or its share where runs have the same one.
                keys, n = np.unique(found.chosen, return_counts=True)
                run = np.searchsorted(keys, found.least)
                n = -(-n // np.maximum(np.bincount(run, minlength=len(n)), 1))
                columns = [found.least.view(np.int64), strings.view(np.int64), sizes, n[run]]
                yield pa.record_batch([pa.array(c) for c in columns], names=["bucket", "string", "size", "n"])

    return run


def _tables(docs: DataFrame, window: int, common: int) -> Broadcast:
    """Two bit tables of fixed size: minimisers in two places or more, and common ones.

    A slot may stand for several minimisers. Then more strings travel, or more windows one
    by one; results stay the same.
    """
    slot = F.col("bucket").bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    parts = (
        docs.select("text")
        .mapInArrow(_minimisers(window), "bucket long, string long, size long, n long")
        .groupBy("bucket", "string")
        .agg(F.sum("n").alias("n"), F.max("size").alias("size"))
        .groupBy(slot.alias("slot"))
        .agg(F.sum("n").alias("n"), F.sum("size").alias("size"))
        .where("n > 1")
        .withColumn("kind", F.explode(F.when(F.col("size") > common, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
        .groupBy("kind", F.expr(f"slot div {_PART}").alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _PART).alias("bits"))
    )
    tables = np.zeros((2, 1 << TABLE_BITS >> 3), np.uint8)
    for row in parts.toLocalIterator():
        tables[row.kind, row.part * _PART // 8 :][: _PART // 8] = np.frombuffer(row.bits, np.uint8)
    return docs.sparkSession.sparkContext.broadcast(tables)


def _cut(window: int, tables: Broadcast):
    """Cuts texts into strings that may repeat, each of all neighbouring windows with one minimiser.

    Of common minimisers each window becomes a row without a string, with its hash as bucket.
    """

    def rows(batch: pa.RecordBatch, i: int, found: _Windows) -> pa.RecordBatch:
        slot = (found.least & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
        again, often = (tables.value[:, slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
        starts, counts, least = (x[again & ~often] for x in (found.starts, found.counts, found.least))
        strings = [found.data[a : a + n + window - 1].tobytes() for a, n in zip(starts, counts, strict=True)]
        single = np.zeros(0, np.int64)
        if often.any():
            n = found.counts[often]
            single = np.repeat(found.starts[often] - np.cumsum(n) + n, n) + np.arange(n.sum())
            least = np.concatenate([least, w.window_hashes(_BYTE[found.data], window)[single]])
        at = np.concatenate([starts, single])
        text = np.searchsorted(found.first, at, "right") - 1
        columns = [batch.column(k).take(pa.array(text + i)) for k in (0, 1)]
        strings = pa.concat_arrays([pa.array(strings, pa.binary()), pa.nulls(len(single), pa.binary())])
        columns += [pa.array(at - found.first[text]), pa.array(least.view(np.int64)), strings]
        return pa.record_batch(columns, names=["id", "text_hash", "at", "bucket", "string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = w.plain(batch.column(2))
            for i, j in w.text_slices(texts):
                yield rows(batch, i, _Windows(texts.slice(i, j - i), window))

    return run


class _Phrases:
    """Strings cut into phrases where their own bytes say so, and the order of what begins there.

    Equal stretches are cut alike wherever they stand. So suffixes are sorted as rows of
    phrases, some thirty times shorter than rows of bytes, and compared by bytes only with
    their neighbours in that order.
    """

    def __init__(self, data: np.ndarray, first: np.ndarray, window: int):
        padded = np.concatenate([data, np.zeros(window, np.uint8)])
        eight = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)]
        begins = w.mix(np.ascontiguousarray(eight).view(np.uint64).ravel()) & np.uint64((1 << PHRASE_BITS) - 1) == 0
        for k in range(1, 8):
            begins[first[1:] - k] = False
        #: Where phrases begin, and how many begin before each byte.
        self.places = np.flatnonzero(begins)
        self.before = np.cumsum(begins) - begins
        string = np.searchsorted(first, self.places, "right") - 1
        last = np.append(string[1:] != string[:-1], len(string) > 0)[: len(string)]
        # A phrase includes the eight bytes that begin the next, so none is the start of another.
        stops = np.where(last, first[string + 1], np.append(self.places[1:], 0)[: len(last)] + 8)
        raw = data.tobytes()
        phrases = pa.array([raw[a:b] for a, b in zip(self.places, stops, strict=True)], pa.binary()).dictionary_encode()
        rank = np.empty(len(phrases.dictionary), np.int64)
        rank[pc.sort_indices(phrases.dictionary).to_numpy()] = np.arange(len(rank)) + 2
        # 1 ends a string, 0 ends them all.
        symbols = np.ones(len(string) + int(last.sum()) + 1, np.int64)
        at = np.arange(len(string)) + np.cumsum(last) - last
        symbols[at] = rank[phrases.indices.to_numpy()]
        symbols[-1] = 0
        phrase = np.full(len(symbols), -1)
        phrase[at] = np.arange(len(at))
        order = phrase[np.array(suffix_order(symbols.tolist()))]
        order = order[order >= 0]
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.common = self._shared_bytes(padded, self.places[order], window)

    @staticmethod
    def _shared_bytes(data: np.ndarray, places: np.ndarray, window: int) -> list[np.ndarray]:
        """For 1, 2, 4 ... neighbours in the order: the bytes, up to a window, that all of them share."""
        views = np.lib.stride_tricks.sliding_window_view(data, window)
        shared = np.empty(max(len(places) - 1, 0), np.int64)
        for i in range(0, len(shared), 1 << 14):
            part = views[places[i : i + (1 << 14) + 1]]
            differ = part[1:] != part[:-1]
            shared[i : i + len(differ)] = np.where(differ.any(axis=1), differ.argmax(axis=1), window)
        levels = [shared]
        while len(levels[-1]) > 1 << (len(levels) - 1):
            reach = 1 << (len(levels) - 1)
            levels.append(np.minimum(levels[-1][reach:], levels[-1][:-reach]))
        return levels

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The bytes that the suffixes of ranks a < b share, up to a window."""
        level = np.frexp((b - a).astype(float))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            now = level == k
            out[now] = np.minimum(self.common[k][a[now]], self.common[k][b[now] - (1 << int(k))])
        return out


def repeated_windows(strings: pa.Array, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tells which windows of some strings stand in two places of them.

    Returns all windows, in order: their string, their place in it, and whether they repeat.
    """
    data = np.frombuffer(b"".join(x.as_buffer() for x in strings), np.uint8)
    lengths = pc.binary_length(strings).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(lengths)])
    counts = np.maximum(lengths - window + 1, 0)
    string = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = first[string] + place
    phrases = _Phrases(data, first, window)
    # What stands before a window's first phrase is compared by hash, the rest by the order.
    nearest = phrases.before[starts] if len(starts) else starts
    head = np.append(phrases.places, len(data) + window)[nearest] - starts
    whole = head > window - 8
    head[whole] = window
    rank = np.where(whole, 0, np.append(phrases.rank, 0)[nearest])
    hashes = w.stretch_hashes(_BYTE[data], starts, starts + head)
    order = np.lexsort([rank, hashes])
    hashes, head, rank, whole = hashes[order], head[order], rank[order], whole[order]
    pair = np.flatnonzero((hashes[1:] == hashes[:-1]) & (head[1:] == head[:-1]))
    differ = pair[rank[pair] != rank[pair + 1]]
    equal = np.zeros(len(order), bool)
    equal[pair] = True
    equal[differ] = phrases.shared(rank[differ], rank[differ + 1]) >= window - head[differ]
    again = equal.copy()
    again[1:] |= equal[:-1]
    found = np.empty(len(order), bool)
    found[order] = again
    return string, place, found


def _count(window: int):
    """Sorts the suffixes of whole buckets; tells which parts of each string stand in two places."""

    def parts(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(waiting).combine_chunks()
        string, place, again = repeated_windows(table.column("string").combine_chunks(), window)
        again |= (table.column("copies").to_numpy() > 1)[string]
        string, place = string[again], place[again]
        opens, closes = np.ones(len(string), bool), np.ones(len(string), bool)
        opens[1:] = (string[1:] != string[:-1]) | (place[1:] != place[:-1] + 1)
        closes[:-1] = opens[1:]
        rows = pa.array(string[opens])
        columns = [table.column(c).combine_chunks().take(rows) for c in ("bucket", "string_hash")]
        columns += [pa.array(place[opens]), pa.array(place[closes] + window)]
        return pa.record_batch(columns, names=["bucket", "string_hash", "begin", "stop"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            buckets = batch.column(0).to_numpy()
            ends = np.append(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(buckets)) if len(buckets) else []
            sizes = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False), dtype=np.int64)
            done = 0
            if waiting and len(buckets) and size >= SORTED_BYTES and waiting[-1].column(0)[-1].as_py() != buckets[0]:
                yield parts(waiting)
                waiting, size = [], 0
            for end in ends[:-1]:  # the last bucket may go on in the next batch
                if size + sizes[end - 1] - (sizes[done - 1] if done else 0) >= SORTED_BYTES:
                    yield parts([*waiting, batch.slice(done, end - done)])
                    waiting, size, done = [], 0, end
            if done < len(buckets):
                waiting.append(batch.slice(done))
                size += int(sizes[-1] - (sizes[done - 1] if done else 0))
        if waiting:
            yield parts(waiting)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2), strict=True):
            text = bytes(text.as_buffer()) if text.is_valid else b""
            kept, at, removed, runs = [], 0, 0, 0
            for begin, stop in sorted((s["begin"], s["stop"]) for s in spans.as_py() or ()):
                if begin > at or runs == 0:
                    kept.append(text[at:begin])
                    runs += 1
                    at = begin
                removed += max(stop - at, 0)
                at = max(at, stop)
            kept.append(text[at:])
            rows.append((len(text), removed, runs, b"".join(kept)))
        columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.int64()] * 3 + [pa.binary()])]
        yield pa.record_batch([batch.column(0), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 400, common: int = COMMON
) -> DataFrame:
    """Removes every byte that lies in a string of ``window`` bytes found elsewhere too.

    Returns a row per document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (unbroken
    stretches removed) and ``kept``, the remaining UTF-8 bytes joined; a removed stretch may
    begin or end within a character. All copies go, the first included, also where they
    overlap or stand in one document. Strings are judged on the input, not on what is left,
    and never reach over two documents. Null texts are empty. Ids may be null or repeat.

    A window belongs to the bucket of its minimiser, the string of :data:`MINIMISER` bytes
    with the smallest hash, and neighbouring windows travel there as one string. Only
    strings whose minimiser stands in two places travel, and equal ones are combined before
    the shuffle. A bucket's strings are put in one suffix array, in which equal windows
    are neighbours. Where the different strings of a minimiser have more than ``common``
    bytes, their windows are counted one by one instead, so no bucket outgrows a task.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    kind = docs.schema["id"].dataType.simpleString()
    strings = docs.select("id", "text_hash", "text").mapInArrow(
        _cut(window, _tables(docs, window, common)), f"id {kind}, text_hash long, at long, bucket long, string binary"
    )
    strings = strings.withColumn("string_hash", F.xxhash64("string"))
    counted = strings.groupBy("bucket", "string_hash", "string").agg(F.count("*").alias("copies"))
    sorted_buckets = (
        counted.where("string IS NOT NULL")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("bucket", "string_hash", "string", "copies")
        .mapInArrow(_count(window), "bucket long, string_hash long, begin long, stop long")
    )
    single = counted.where("string IS NULL AND copies > 1").select(
        "bucket", "string_hash", F.lit(0).cast("long").alias("begin"), F.lit(window).cast("long").alias("stop")
    )
    spans = (
        strings.select("id", "text_hash", "at", "bucket", "string_hash")
        .join(sorted_buckets.union(single), ["bucket", "string_hash"])
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct((F.col("at") + F.col("begin")).alias("begin"), (F.col("at") + F.col("stop")).alias("stop"))).alias("spans"))
        .withColumnsRenamed({"id": "of", "text_hash": "of_hash"})
    )
    joined = docs.join(spans, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
    out = joined.select("id", "text", "spans").mapInArrow(
        _remove, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return out.withColumnRenamed("id", id_col)


def repeated_byte_removal(spark: SparkSession, root: str) -> DataFrame:
    """Per row of ``documents`` how many bytes repeated strings take, and a digest of the rest."""
    kept = without_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
