"""Near-duplicate vectors by spherical k-means cells and blocked cosine products."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm.components import connected_components, smallest_linked
from tally.sources.workdir import cut_lineage

#: Vectors the cells are fitted on, and components they may have together.
SAMPLE_ROWS, SAMPLE_NUMBERS = 10_000, 4_000_000
#: Of n vectors, sqrt(n / CELL_ROOT) cells are made, MOST_CELLS at most. A vector near
#: all borders visits every cell, so their number grows more slowly than that of vectors.
CELL_ROOT, MOST_CELLS = 300, 1000
#: Components of one cell's vectors that a task compares with as many others at once.
BLOCK_NUMBERS = 2_000_000
#: Added to the distance from a border within which vectors visit, for rounding errors.
ROUNDING = 1e-4


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length one in double precision, whatever their magnitude."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 12, seed: int = 7) -> np.ndarray:
    """Unit centres of ``k`` cells; a cell left empty keeps its centre."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), k, replace=False)]
    for _ in range(rounds):
        home = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, width)


def _assign(centres: np.ndarray, least: float):
    """Sends each vector to its nearest centre's cell and to those just across a border.

    The way between two linked vectors is an angle of arccos(least) at most. If it
    crosses a border, one of the two is within half that angle of it, and visits.
    """
    width = centres.shape[1]
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))
    reach = np.sqrt((1 - least) / 2) + ROUNDING

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                near = unit_rows(_matrix(part.column(2), width)) @ centres.T
                home = near.argmax(axis=1)
                beyond = (near[np.arange(len(near)), home][:, None] - near) / apart[home]
                goes = (beyond <= reach) | (np.arange(len(centres)) == home[:, None])
                row, cell = np.nonzero(goes)
                kept = part.take(pa.array(row))
                bits = pa.array([b.tobytes() for b in np.packbits(goes, axis=1)], pa.binary())
                visits = bits.take(pa.array(row, mask=cell != home[row]))
                yield pa.record_batch(
                    [*kept.columns, pa.array(cell.astype(np.int32)), pa.array(home[row].astype(np.int32)), visits],
                    names=["rep", "copies", "vector", "cell", "home", "visits"],
                )

    return run


def _compare(least: float):
    """Links of the home vectors of one block with all vectors of another.

    A link counts at its home vector. It counts at the other one too, unless they also
    meet in that one's home cell, where it counts then.
    """

    def run(key: tuple, table: pa.Table) -> pa.Table:
        width, cell, i, j = (k.as_py() for k in key)
        vectors = unit_rows(_matrix(table.column("vector"), width))
        ids, copies, home = (table.column(c).to_numpy() for c in ("rep", "copies", "home"))
        left = np.flatnonzero((home == cell) & (table.column("own_i").to_numpy() == i))
        right = np.flatnonzero(table.column("own_j").to_numpy() == j)
        visits = table.column("visits").take(pa.array(left)).to_pylist()
        links = np.zeros(len(ids), np.int64)
        order = np.argsort(ids)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        root = np.arange(len(ids))
        for at in range(0, len(left), 500):
            rows = left[at : at + 500]
            goes = np.frombuffer(b"".join(visits[at : at + 500]), np.uint8).reshape(len(rows), -1)
            a, b = np.nonzero(vectors[rows] @ vectors[right].T >= least)
            b = right[b]
            only_here = (goes[a, home[b] >> 3] >> (7 - (home[b] & 7))) & 1 == 0
            a = rows[a]
            only_here, a, b = only_here[a != b], a[a != b], b[a != b]
            links += np.bincount(a, weights=copies[b], minlength=len(ids)).astype(np.int64)
            links += np.bincount(b[only_here], weights=copies[a[only_here]], minlength=len(ids)).astype(np.int64)
            # Earlier links come back as one link from each vector to its smallest.
            root = smallest_linked(
                len(ids), np.concatenate([np.arange(len(ids)), place[a]]), np.concatenate([root, place[b]])
            )
        smallest = ids[order][root][place]
        told = (links > 0) | (smallest != ids)
        return pa.table({"rep": ids[told], "links": links[told], "linked": smallest[told]})

    return run


def near_duplicate_vectors(
    embeddings: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    least: float = 0.9,
    cells: int | None = None,
) -> DataFrame:
    """Groups vectors whose cosine is ``least`` or more, computed in double precision.

    Returns a row per vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable over links, itself included) and
    ``kept`` (whether it is that one). Vectors that are null, empty or zero, or hold
    a null or non-finite number, link with nothing, and neither do vectors of
    different lengths. A row without an id is kept and has no component.

    Equal vectors are first reduced to one. Cells are fitted on a sample of
    :data:`SAMPLE_ROWS` vectors; each vector lives in the cell of its nearest centre
    and also visits cells whose border it is close to, so that all linked vectors
    meet, however the vectors are spread. The number of ``cells`` changes the cost,
    not the result; by default it follows from the number of vectors. Cells are
    compared in blocks, so a cell that holds a large share of the vectors is spread
    over tasks, and tasks hand on counts and one link per vector instead of pairs.
    """
    rows = embeddings.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
    )
    sound = (
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0)
    )
    rows = rows.withColumn("sound", F.coalesce(sound, F.lit(False)))
    # -0.0 and 0.0 group together.
    classes = cut_lineage(
        rows.where("sound").groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
    )
    parts = []
    for width, n in classes.groupBy(F.size("vector")).count().collect():
        own = classes.where(F.size("vector") == width).select("rep", "copies", "vector")
        sample = own.orderBy(F.xxhash64("rep")).limit(max(1, min(SAMPLE_ROWS, SAMPLE_NUMBERS // width)))
        fitted = unit_rows(_matrix(sample.toArrow().column("vector"), width))
        k = min(len(fitted), cells or min(MOST_CELLS, ceil(sqrt(n / CELL_ROOT))))
        schema = "rep long, copies long, vector array<double>, cell int, home int, visits binary"
        placed = own.mapInArrow(_assign(spherical_kmeans(fitted, k), least), schema)
        parts.append(placed.withColumn("width", F.lit(width)))
    if not parts:
        none = F.col("id").alias("component_id")
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), none, F.lit(True).alias("kept"))
    placed = parts[0]
    for part in parts[1:]:
        placed = placed.union(part)
    placed = cut_lineage(placed)
    # Home vectors are dealt to blocks i, and all vectors of the cell to blocks j.
    count = lambda rows: F.greatest(F.lit(1), F.ceil(rows * F.col("width") / BLOCK_NUMBERS)).cast("int")
    blocks = placed.groupBy("width", "cell").agg(
        count(F.count_if(F.col("home") == F.col("cell"))).alias("n_i"), count(F.count("*")).alias("n_j")
    )
    seen = F.transform(F.sequence(F.lit(0), F.col("n_i") - 1), lambda i: F.struct(i.alias("i"), F.col("own_j").alias("j")))
    sees = F.transform(F.sequence(F.lit(0), F.col("n_j") - 1), lambda j: F.struct(F.col("own_i").alias("i"), j.alias("j")))
    met = (
        placed.join(blocks, ["width", "cell"])
        .withColumn("own_i", F.pmod(F.xxhash64("rep"), F.col("n_i")).cast("int"))
        .withColumn("own_j", F.pmod(F.xxhash64("rep"), F.col("n_j")).cast("int"))
        .withColumn("at", F.explode(F.when(F.col("home") == F.col("cell"), F.array_union(seen, sees)).otherwise(seen)))
        .select("width", "cell", "at.i", "at.j", "own_i", "own_j", "home", "visits", "rep", "copies", "vector")
    )
    found = cut_lineage(
        met.groupBy("width", "cell", "i", "j").applyInArrow(_compare(least), "rep long, links long, linked long")
    )
    components = connected_components(found.select("rep", "linked"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    told = (
        classes.join(links, "rep", "left")
        .join(components, F.col("rep") == F.col("node"), "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    columns = ["id", "n_links", "component_id"]
    linked = rows.where("sound").join(told, "vector").select(columns)
    alone = rows.where("NOT sound").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(
        F.col("id").alias(id_col),
        "n_links",
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table at a cosine of 0.9."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
