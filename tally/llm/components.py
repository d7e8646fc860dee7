"""Groups of linked rows, found without gathering the links anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.workdir import cut_lineage


#: Links merged at once in a task; each takes about 100 bytes meanwhile.
LINKS = 1_000_000


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union-find over nodes 0..n-1 and links a-b: per node the smallest it reaches."""
    parent = np.arange(n)
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (up := parent[parent]).tobytes() != parent.tobytes():
            parent = up


def _union_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's links by one link from each node to the smallest it reaches there."""
    a, b = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        a, b = (np.concatenate([x, np.asarray(batch.column(i))]) for i, x in enumerate((a, b)))
        if len(a) >= LINKS:
            yield _stars(a, b)
            a, b = a[:0], b[:0]
    yield _stars(a, b)


def _stars(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = nodes[smallest_linked(len(nodes), place[: len(a)], place[len(a) :])]
    moved = root != nodes
    return pa.record_batch([pa.array(nodes[moved]), pa.array(root[moved])], names=["a", "b"])


def _merged(links: DataFrame) -> DataFrame:
    return links.mapInArrow(_union_within, "a long, b long")


def connected_components(links: DataFrame, links_per_task: int = LINKS) -> DataFrame:
    """Per linked node the smallest node it reaches: columns ``node`` and ``component``.

    ``links`` has two long columns; links to oneself and null ends are ignored, and
    nodes without links don't appear. Each task merges the links it holds by union-find, so
    links that fit one task, ``links_per_task``, are done after one more step. Otherwise
    two steps alternate until nothing changes: every node hands its larger neighbours, and
    then its smaller ones, to the smallest of them. A few rounds turn each group into a
    star around its smallest node, however long the chains were. Minima are combined
    before the shuffle and the joins are inner joins, so a node with very many links is
    spread over tasks. Links are stored in as few parts as their number asks for, as the
    driver keeps records of every task.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b"))
    links, before = cut_lineage(_merged(links.where("a <> b")).distinct()), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        tasks = -(-now[0] // links_per_task)
        if now == before or tasks <= 1:
            done = links if now == before else _merged(links.coalesce(1))
            return done.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        # Every link points from the larger node to the smaller one.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.union(least.where("m < a")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(small.union(least).distinct().coalesce(tasks))
