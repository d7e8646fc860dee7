"""The tree of shared beginnings of conversations, for planning prefix caches and packing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.source_mix import word_count
from tally.sources.workdir import cut_lineage

#: Rows of the count-min sketch, and bits that number the counters of a row.
SKETCH_ROWS, SKETCH_BITS = 2, 26
#: Bits of one row that Spark's bitmap functions build.
_PART = 32768
_KEY = 16
_EMPTY = hashlib.sha256(b"").hexdigest()


def _slots(keys: np.ndarray) -> np.ndarray:
    """Per sketch row the counter of each digest. ``keys`` has two 64-bit numbers per digest."""
    rows = np.arange(SKETCH_ROWS, dtype=np.int64)[:, None] << SKETCH_BITS
    return rows + (keys.T[:SKETCH_ROWS] & np.uint64((1 << SKETCH_BITS) - 1)).astype(np.int64)


def _numbers(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, _KEY // 8)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of all prefixes of each conversation, each made from the one before."""
    for batch in batches:
        chains = []
        for turns in batch.column(1).to_pylist():
            key, keys = b"", []
            for turn in turns:
                key = hashlib.blake2b(key + turn, digest_size=_KEY).digest()
                keys.append(key)
            chains.append(keys)
        columns = [batch.column(0), pa.array(chains, pa.list_(pa.binary())), batch.column(2)]
        yield pa.record_batch(columns, names=["conv", "keys", "words"])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slots, n = np.unique(_slots(_numbers(batch.column(0).flatten())), return_counts=True)
        yield pa.record_batch([pa.array(slots), pa.array(n)], names=["slot", "n"])


def _sketch(chains: DataFrame) -> Broadcast:
    """A count-min sketch of all prefixes, of which only "two or more" is kept, as one bit a counter."""
    counters = chains.select("keys").mapInArrow(_count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    parts = (
        counters.where("n > 1")
        .groupBy(F.expr(f"slot div {_PART}").alias("part"))
        .agg(F.bitmap_construct_agg(F.col("slot") % _PART).alias("bits"))
    )
    table = np.zeros(SKETCH_ROWS << SKETCH_BITS >> 3, np.uint8)
    for row in parts.toLocalIterator():
        table[row.part * _PART // 8 :][: _PART // 8] = np.frombuffer(row.bits, np.uint8)
    return chains.sparkSession.sparkContext.broadcast(table)


def _screen(sketch: Broadcast):
    """Finds where each conversation leaves all others for certain: the first estimate of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains = batch.column(1)
            slots = _slots(_numbers(chains.flatten()))
            again = (sketch.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1
            alone = np.append(np.flatnonzero(again.min(axis=0) == 0), slots.shape[1])
            turns = np.asarray(chains.value_lengths()).astype(np.int64)
            first = np.cumsum(turns) - turns
            shared = np.minimum(alone[np.searchsorted(alone, first)] - first, turns)
            yield pa.record_batch([*batch.columns, pa.array(shared)], names=["conv", "keys", "words", "shared"])

    return run


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the sorted ids of each node, as far as a batch has them."""
    for batch in batches:
        keys, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        cuts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(cuts, [*cuts[1:], len(ids)], strict=True)]
        columns = [pa.array([keys[a] for a in cuts], pa.binary()), pa.array([ids[a] for a in cuts], pa.int64())]
        yield pa.record_batch([*columns, pa.array(texts, pa.string())], names=["key", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node of its joined ids, which come in order."""
    at, digest = None, None
    for batch in batches:
        done: list[tuple[bytes, str]] = []
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if key == at:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((at, digest.hexdigest()))
            at, digest = key, hashlib.sha256(ids.encode())
        keys, hashes = ([d[k] for d in done] for k in (0, 1))
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(hashes, pa.string())], names=["key", "ends"])
    if digest:
        yield pa.record_batch([pa.array([at], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends"])


def _ends(members: DataFrame) -> DataFrame:
    """Per node a digest of the ids that end there; many tasks join the ids of a common node."""
    pieces = (
        members.repartitionByRange("key", "conv")
        .sortWithinPartitions("key", "conv")
        .mapInArrow(_join_ids, "key binary, first long, ids string")
    )
    return pieces.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hash_ids, "key binary, ends string")


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The tree whose nodes are the distinct beginnings of conversations, turn by turn.

    A node stands for the first ``depth`` turns (role and text) of its members, the
    conversations that begin so; the root, at depth 0, for all. Returns a row per node:
    ``conv_id`` (the smallest member, which with ``depth`` names the node), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children at or below it), ``saved_tokens`` (words that need
    not be read again if each node at or below it is read once instead of once per member)
    and ``ends_sha256`` (SHA-256 of the ids of the members that end there, ascending and
    joined by commas).

    Turns go by ``turn_col``, null first, those of the same number by their content. Null
    roles and texts are empty. Turns without a conversation id belong to none.
    ``conversations`` may list further ids, which have no turns. Without any conversation
    there is no root.

    A count-min sketch never counts too few, so a prefix with an estimate of one is in one
    conversation only, and so is all that follows it. These tails become nodes on the spot.
    Only prefixes before them are shuffled, and grouped exactly. Per conversation one task
    holds a digest for each turn, not the texts.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(
        F.col(conv_col).cast("long").alias("conv"),
        F.struct(F.col(turn_col).alias("turn"), said.alias("said"), word_count(text).alias("words")).alias("said"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")), allowMissingColumns=True)
    listed = rows.where("conv IS NOT NULL").groupBy("conv").agg(F.array_sort(F.collect_list("said")).alias("said"))
    chains = cut_lineage(
        listed.select("conv", "said.said", "said.words").mapInArrow(_chain, "conv long, keys array<binary>, words array<long>")
    )
    screened = cut_lineage(
        chains.mapInArrow(_screen(_sketch(chains)), "conv long, keys array<binary>, words array<long>, shared long")
    ).withColumns({"shared": F.col("shared").cast("int"), "turns": F.size("keys")})

    maybe = screened.select("conv", "turns", F.posexplode(F.slice("keys", F.lit(1), F.col("shared"))).alias("place", "key"))
    exact = maybe.groupBy("key").agg(F.min("conv").alias("least"), F.max("turns").alias("deepest"))
    known = (
        maybe.join(exact, "key")
        .groupBy("conv")
        .agg(F.array_sort(F.collect_list(F.struct("place", "least", "deepest"))).alias("nodes"))
    )
    smallest, longest = screened.agg(F.min("conv"), F.max("turns")).first()
    # A conversation that is the smallest member of a node is so for all longer beginnings.
    leads = F.size(F.filter("nodes.least", lambda c: c != F.col("conv"))) + 1
    last = F.element_at("nodes", -1)
    is_leaf = (
        F.when(F.col("turns") > F.col("shared"), True)
        .when(F.col("turns") > 0, (last.least == F.col("conv")) & (last.deepest == F.col("turns")))
        .otherwise(F.lit(longest == 0) & (F.col("conv") == F.lit(smallest)))
    )
    none = F.expr("cast(array() AS array<struct<place: int, least: bigint, deepest: int>>)")
    convs = cut_lineage(
        screened.join(known, "conv", "left")
        .withColumn("nodes", F.coalesce("nodes", none))
        .select("conv", "keys", "words", "shared", "turns", F.concat(F.array(F.lit(smallest)), "nodes.least").alias("least"),
                leads.alias("leads"), is_leaf.cast("long").alias("leaf"))
    )

    # Words from a node's depth on, up to where the conversation leads, were read before.
    depth = F.col("depth")
    again = F.slice("words", F.greatest(depth, F.lit(1)), F.greatest(F.col("leads") - F.greatest(depth, F.lit(1)), F.lit(0)))
    member = convs.select("*", F.explode(F.sequence(F.lit(0), F.col("shared"))).alias("depth")).select(
        F.when(depth > 0, F.get("keys", depth - 1)).otherwise(F.lit(b"")).alias("key"),
        "conv",
        "depth",
        F.when(depth > 0, F.get("least", depth - 1)).alias("parent"),
        ((F.col("turns") > depth) & (F.col("leads") <= depth + 1)).cast("long").alias("child"),
        "leaf",
        F.aggregate(again, F.lit(0).cast("long"), lambda a, b: a + b).alias("saved"),
        (F.col("turns") == depth).alias("ends"),
    )
    nodes = member.groupBy("key").agg(
        F.min("conv").alias("conv_id"),
        F.min("depth").cast("long").alias("depth"),
        F.min("parent").alias("parent_conv_id"),
        F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    )
    ends = _ends(member.where("ends").select("key", "conv"))
    shared = nodes.join(ends, "key", "left").drop("key").withColumnRenamed("ends", "ends_sha256").fillna(_EMPTY, "ends_sha256")
    here = F.col("turns") == depth
    tails = (
        convs.where("turns > shared")
        .select("*", F.explode(F.sequence(F.col("shared") + 1, F.col("turns"))).alias("depth"))
        .select(
            F.col("conv").alias("conv_id"),
            depth.cast("long").alias("depth"),
            F.when(depth == F.col("shared") + 1, F.element_at("least", -1)).otherwise(F.col("conv")).alias("parent_conv_id"),
            F.lit(1).cast("long").alias("n_convs"),
            F.when(here, 0).otherwise(1).cast("long").alias("n_children"),
            F.lit(1).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("saved_tokens"),
            F.when(here, F.sha2(F.col("conv").cast("string"), 256)).otherwise(_EMPTY).alias("ends_sha256"),
        )
    )
    return shared.union(tails)
