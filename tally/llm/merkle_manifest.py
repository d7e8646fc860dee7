"""A Merkle tree over the documents of each source, and proofs for single documents.

Three neighbouring nodes become one, until each source has one digest and all sources
together have one root. Only every :data:`STORED`-th level is written. A proof needs
nodes in between as well; they are computed again from the stored nodes below them,
one aligned subtree at a time, and are never stored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.files import written_once
from tally.operators.running import POSITION, running_totals

#: Nodes that become one node of the next level.
RUN = 3
#: Levels from one stored level to the next; a subtree between them has up to 81 nodes.
STORED = 4


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the trees of all sources, lowest first, and of the tree above them.

    A row is a node: ``tree`` (its source's key), ``at`` (its place in the level),
    ``digest`` and ``left`` (levels up to the tree's top). Rows of the lowest level also
    have the document's ``id``.
    """

    sources: list[DataFrame]
    top: list[DataFrame]
    root: str | None


def record_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows read alike.

    A value is written as its number of UTF-8 bytes, a colon and itself; null as ``-``.
    """
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(nodes: Column) -> Column:
    """The digests of every run of neighbouring nodes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(nodes, k * RUN + 1, F.lit(RUN)), ""), 256))


def _subtree(nodes: Column, levels: Column) -> Column:
    """The levels of a subtree, from its stored nodes up to ``levels`` above them."""
    steps = F.slice(F.sequence(F.lit(1), F.lit(STORED)), F.lit(1), levels)
    return F.aggregate(steps, F.array(nodes), lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1)))))


def _subtrees(nodes: DataFrame, *carry: str) -> DataFrame:
    """One row per aligned subtree above stored nodes: its ``members`` in order and its ``levels``."""
    grouped = nodes.where("left > 0").groupBy("tree", F.floor(F.col("at") / RUN**STORED).alias("at"))
    subtrees = grouped.agg(
        F.array_sort(F.collect_list(F.struct("at", "digest", *carry))).alias("members"), F.max("left").alias("left")
    )
    return subtrees.withColumn("levels", _subtree(F.col("members.digest"), F.least("left", F.lit(STORED))))


def _stored_levels(leaves: DataFrame) -> list[DataFrame]:
    """Writes the lowest level of all trees and every :data:`STORED`-th above it."""
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    powers = F.array(*[F.lit(RUN**k) for k in range(40)])
    heights = sizes.select("tree", F.size(F.filter(powers, lambda p: p < F.col("size"))).alias("left"))
    levels = [written_once(leaves.join(heights, "tree"), "manifest")]
    while levels[-1].where("left > 0").limit(1).count():
        above = _subtrees(levels[-1]).select(
            "tree",
            "at",
            F.element_at(F.element_at("levels", -1), 1).alias("digest"),
            F.greatest(F.col("left") - STORED, F.lit(0)).alias("left"),
        )
        levels.append(written_once(above, "manifest"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The top node of every tree, at whichever stored level it stands."""
    tops = levels[0].where("left = 0").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.where("left = 0").select("tree", "digest"))
    return tops


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Numbers the leaves of each tree from 0; a large tree is numbered by many tasks."""
    numbered = running_totals(leaves, "tree", [F.col(c) for c in order], {})
    return numbered.withColumn("at", (F.col(POSITION) - 1).cast("long")).drop(POSITION)


def build_manifest(
    documents: DataFrame, columns: Sequence[str], id_col: str = "doc_id", source_col: str = "source"
) -> Manifest:
    """Digests of all documents and of the trees above them, with ``columns`` as a document's content.

    Documents of a source stand in order of their id, null first; rows that share an id in
    order of their digest. Sources stand in order of their name, null first. The last run
    of a level may have fewer than three nodes, even one. A source with one document has
    that document's digest. An empty table has no root.
    """
    # Null and named sources get keys that differ, sort alike and join by plain equality.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    leaves = documents.select(tree.alias("tree"), F.col(id_col).alias("id"), record_digest(columns).alias("digest"))
    sources = _stored_levels(_placed(leaves, "id", "digest"))
    subroots = _tops(sources).select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest")
    top = _stored_levels(_placed(subroots, "id"))
    root = _tops(top).first()
    return Manifest(sources, top, root and root.digest)


def _steps(place: Column, levels: Column, height: Column) -> Column:
    """What stands before and after a node's ancestors in their runs, level by level."""

    def step(level: Column) -> Column:
        nodes, at = F.element_at(levels, level + 1), F.floor(place / F.pow(F.lit(RUN), level)).cast("int")
        first, own = at - at % RUN + 1, at % RUN
        before, after = F.slice(nodes, first, own), F.slice(nodes, first + own + 1, F.lit(RUN - 1) - own)
        return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))

    return F.transform(F.slice(F.sequence(F.lit(0), F.lit(STORED - 1)), F.lit(1), height), step)


def _with_proofs(levels: list[DataFrame], tops: DataFrame, *carry: str) -> DataFrame:
    """Adds to the lowest nodes ``top``, their tree's digest, and ``proof``, the steps up to the root.

    ``tops`` has both for the top node of each tree. Stored levels are worked through from
    above: each subtree takes the proof of its top and hands longer ones to its members.
    """
    found = None
    for i, level in reversed(list(enumerate(levels))):
        own = carry if i == 0 else ()
        now = level.where("left = 0").join(tops, "tree").select("tree", "at", "digest", *own, "top", "proof")
        if found is not None:
            member = _subtrees(level, *own).join(found.select("tree", "at", "top", "proof"), ["tree", "at"]).select(
                "tree", "levels", "top", "proof", "left", F.posexplode("members").alias("place", "member")
            )
            steps = _steps(F.col("place"), F.col("levels"), F.least("left", F.lit(STORED)))
            now = now.union(
                member.select(
                    "tree", *[F.col(f"member.{c}") for c in ("at", "digest", *own)], "top", F.concat(steps, "proof")
                )
            )
        found = now
    return found


def folded(digest: Column, proof: Column) -> Column:
    """The root that a document's digest and a proof lead to."""
    return F.aggregate(proof, digest, lambda x, step: F.sha2(F.concat(step.before, x, step.after), 256))


def verify_documents(
    manifest: Manifest, received: DataFrame, columns: Sequence[str], id_col: str = "doc_id"
) -> DataFrame:
    """Checks received documents against the manifest, each by its own proof.

    Returns a row per document of the manifest: the id, ``leaf``, ``subroot`` and ``root``
    as stored, ``proof`` (per level what stands before and after in the run),
    ``folded_root`` (the root that the received document leads to) and ``verified``. A
    document that was not received has no folded root and is not verified. Where several
    rows share an id, a leaf is compared with a received row that equals it, or else with
    the one whose digest is smallest.
    """
    got = received.select(F.col(id_col).alias("of"), record_digest(columns).alias("got"))
    same = got.distinct().withColumn("same", F.lit(True))
    any_of = got.groupBy("of").agg(F.min("got").alias("other"))
    leaves = manifest.sources[0]
    leaves = leaves.join(same, F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("got")), "left").drop("of", "got")
    leaves = leaves.join(any_of, F.col("id").eqNullSafe(F.col("of")), "left").drop("of")
    leaves = leaves.withColumn("received", F.when(F.col("same"), F.col("digest")).otherwise(F.col("other")))
    nothing = F.expr("cast(array() AS array<struct<before: string, after: string>>)")
    above = manifest.top[0].sparkSession.range(1).select(F.lit("").alias("tree"), F.lit(manifest.root).alias("top"), nothing.alias("proof"))
    tops = _with_proofs(manifest.top, above, "id").select(F.col("id").alias("tree"), F.col("digest").alias("top"), "proof")
    proven = _with_proofs([leaves, *manifest.sources[1:]], tops, "id", "received")
    root = F.lit(manifest.root).cast("string")
    return proven.withColumn("folded_root", folded(F.col("received"), F.col("proof"))).select(
        F.col("id").alias(id_col),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        root.alias("root"),
        "proof",
        "folded_root",
        F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"),
    )


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
