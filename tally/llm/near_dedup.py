"""Near-duplicate documents by SuperMinHash, banding and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import words as w
from tally.llm.components import connected_components, smallest_linked
from tally.llm.superminhash import band_keys, signatures
from tally.sources.workdir import cut_lineage

#: Bands of a signature and slots in each. Two documents of similarity 0.85 share no
#: band once in 20,000 pairs; for 0.8, 24 bands of 5 slots do as well.
BANDS, SLOTS = 21, 6
#: Documents of one candidate group, and shingles they have together, in a block. A task
#: compares two blocks at once; each shingle takes about 70 bytes meanwhile.
BLOCK, BLOCK_SHINGLES = 1000, 2_000_000
#: Bytes of text signed at once; each word takes several hundred bytes meanwhile.
SIGNED_BYTES = 1 << 18

_SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of all texts, one after the other, and where each begins."""
    found = list(w.shingle_sets(w.words_of(texts, w.SPACED_FOLDED), width))
    first = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)
    return np.concatenate(found), first


def _identity(elements: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """128 bits naming each set: two sums over differently scattered elements."""
    sums = np.zeros((2, len(elements) + 1), np.uint64)
    np.cumsum(w.mix(elements + np.uint64(1)), out=sums[0, 1:])
    np.cumsum(w.mix(elements ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
    a, b = sums[:, first[1:]] - sums[:, first[:-1]]
    return a.view(np.int64), b.view(np.int64)


def _sketch(width: int, n_bands: int, slots: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = w.plain(batch.column(1))
            for i, j in w.text_slices(texts, SIGNED_BYTES):
                elements, first = _sets(texts.slice(i, j - i), width)
                keys = band_keys(signatures(elements, first, n_bands * slots), n_bands)
                bands = pa.ListArray.from_arrays(
                    np.arange(0, keys.size + 1, n_bands, dtype=np.int32), keys.ravel().view(np.int64)
                )
                columns = [batch.column(0).slice(i, j - i), np.diff(first), *_identity(elements, first), bands]
                yield pa.record_batch(
                    [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                    names=["id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return run


def _verify(width: int, least_percent: int):
    """Links between the documents of one block or of a pair of blocks, as a forest."""

    def run(table: pa.Table) -> pa.Table:
        texts = w.plain(table.column("text"))
        parts = [_sets(texts.slice(i, j - i), width) for i, j in w.text_slices(texts)]
        elements = np.concatenate([e for e, _ in parts])
        sizes = np.concatenate([np.diff(f) for _, f in parts])
        first = np.concatenate([[0], np.cumsum(sizes)])
        same = np.stack(_identity(elements, first)) == np.stack(
            [table.column("set_a").to_numpy(), table.column("set_b").to_numpy()]
        )
        # A repeated id may have come with another text, one without shingles too.
        full = sizes > 0
        ids, sizes, same = table.column("rep").to_numpy()[full], sizes[full], same[:, full]
        first = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.unique(elements, return_inverse=True)[1]
        present = np.zeros(len(elements), bool)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        usable = np.flatnonzero(same.all(axis=0))
        for at in usable[:-1]:
            own = codes[first[at] : first[at + 1]]
            present[own] = True
            shared = np.add.reduceat(present[codes[first[at] :]], first[at:-1] - first[at], dtype=np.int64)
            present[own] = False
            union = sizes[at] + sizes[at:] - shared
            linked = at + np.flatnonzero(100 * shared >= least_percent * union)
            linked = linked[same[:, linked].all(axis=0) & (linked > at)]
            found.append((np.full(len(linked), at), linked))
        a, b = (np.concatenate([f[k] for f in found] or [np.zeros(0, int)]) for k in (0, 1))
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), int)
        place[order] = np.arange(len(ids))
        root = ids[order][smallest_linked(len(ids), place[a], place[b])][place]
        moved = root != ids
        return pa.table({"a": ids[moved], "b": root[moved]})

    return run


def block_counts(members: DataFrame) -> DataFrame:
    """Per group ``grp`` the number ``n`` of blocks that its documents are dealt to."""
    n = F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)
    return members.groupBy("grp").agg(F.ceil(n).cast("int").alias("n"))


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    least_percent: int = 85,
    bands: int = BANDS,
    slots: int = SLOTS,
) -> DataFrame:
    """Groups documents whose shingle sets overlap by ``least_percent`` or more.

    Returns a row per document: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (whether it is
    that smallest document). A shingle is ``words`` neighbouring words, ASCII
    letters in lower case; a text with fewer words is one shingle. Null texts and
    texts without words have none and link with nothing. A row without an id is kept
    and has no component. Rows that repeat an id are judged each by its own text.

    Documents with equal sets are first reduced to one, so copies cost no
    comparisons. The others are banded by signature; what shares a band, directly
    or in a chain, is a candidate group, and only documents of such groups are
    shuffled with their text. Every pair within a group is compared on full sets
    inside tasks, in blocks of about :data:`BLOCK` documents or, if they are long,
    :data:`BLOCK_SHINGLES` shingles, and a task hands on at most one link for each
    document.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(docs.mapInArrow(_sketch(words, bands, slots), _SKETCH))
    with_words = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    reps = with_words.groupBy("set_a", "set_b").agg(F.min("id").alias("rep"), F.max("n_shingles").alias("n_shingles"))
    same_band = (
        with_words.join(reps.select("set_a", "set_b", F.col("rep").alias("id")), ["set_a", "set_b", "id"])
        .select("id", F.explode("bands").alias("band"))
    )
    shared = same_band.groupBy("band").agg(F.min("id").alias("other"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(same_band.join(shared, "band").select("id", "other"))
    members = groups.union(groups.select("component", "component").distinct()).toDF("rep", "grp")
    members = members.join(reps, "rep")
    # Each block meets itself and every other block of its group once.
    own = F.pmod(F.xxhash64("rep"), F.col("n")).cast("int")
    placed = (
        members.join(block_counts(members), "grp")
        .withColumn("own", own)
        .select("rep", "set_a", "set_b", "grp", "own", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("other"))
        .select("rep", "set_a", "set_b", "grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    links = (
        docs.withColumnRenamed("id", "rep")
        .join(placed, "rep")
        .groupBy("grp", "i", "j")
        .applyInArrow(_verify(words, least_percent), "a long, b long")
    )
    found = connected_components(cut_lineage(links))
    reps = reps.join(found, F.col("rep") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "rep").alias("component_id")
    )
    matched = with_words.join(reps, ["set_a", "set_b"])
    alone = sketches.where("n_shingles = 0 OR id IS NULL").withColumn("component_id", F.col("id"))
    return (
        matched.select("id", "n_shingles", "component_id")
        .union(alone.select("id", "n_shingles", "component_id"))
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            "component_id",
            F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
