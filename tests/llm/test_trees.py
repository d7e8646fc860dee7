"""Merkle manifests and prefix trees, against trees built in memory."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from tally.llm.merkle_manifest import build_manifest, verify_documents
from tally.llm.prefix_trie import prefix_trie

COLUMNS = ("doc_id", "source", "text")


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values) -> str:
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and, per leaf, what stands before and after its ancestors."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 3)
        for a in runs:
            run = nodes[a : a + 3]
            for k in range(len(run)):
                for i in under[a + k]:
                    proofs[i].append(("".join(run[:k]), "".join(run[k + 1 :])))
        nodes, under = [_hash(*nodes[a : a + 3]) for a in runs], [sum(under[a : a + 3], []) for a in runs]
    return nodes[0], proofs


def test_manifest_matches_a_tree_in_memory(spark):
    sizes = {None: 1, "": 2, "a": 300, "b": 3, "z": 28, "é": 82}
    rows, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((i * 7 % 1000, source, None if i % 50 == 3 else f"text {i}\nend"))
            i += 1
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit("clash"))
    received = docs.where("doc_id <> 7").withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.lit("changed")).otherwise(F.col("text")))
    manifest = build_manifest(docs, COLUMNS)
    got = {r.doc_id: r for r in verify_documents(manifest, received, COLUMNS).collect()}

    by_source = {s: sorted(r for r in rows if r[1] == s) for s in sizes}
    trees = {s: _tree([_leaf(r) for r in of]) for s, of in by_source.items()}
    root, above = _tree([top for top, _ in trees.values()])
    assert manifest.root == root
    assert len(got) == len(rows)
    for (source, of), more in zip(by_source.items(), above, strict=True):
        for row, proof in zip(of, trees[source][1], strict=True):
            found = got[row[0]]
            assert (found.leaf, found.subroot, found.root) == (_leaf(row), trees[source][0], root)
            assert [tuple(s) for s in found.proof] == proof + more
            assert found.verified == (row[0] % 2 == 1 and row[0] != 7)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    checked = verify_documents(build_manifest(docs, COLUMNS), docs, COLUMNS).collect()
    assert len(checked) == 5 and all(r.verified for r in checked)
    empty = docs.limit(0)
    manifest = build_manifest(empty, COLUMNS)
    assert manifest.root is None
    assert verify_documents(manifest, docs, COLUMNS).count() == 0


def _trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return {
        (
            min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children[node]), leaves[node],
            saved[node], _hash(",".join(str(c) for c in sorted(of) if len(conversations[c]) == len(node))),
        )
        for node, of in members.items()
    }


def test_trie_matches_one_in_memory(spark):
    # Made-up turns; conversations share their beginnings, some end within others.
    said = [("user", "hello there"), ("assistant", ""), ("user", "one two three"), ("", "x")]
    conversations = {c: [said[c // 3**d % 3] for d in range(c % 5)] for c in range(-5, 200)}
    conversations |= {c: said * 2 for c in range(1000, 1400)} | {2000: [("user", "alone")] * 40}
    rows = [(c, k, role or None, text or None, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", "x")], "conv_id long, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, ids).collect()} == _trie(conversations)


def test_tries_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(4,), (3,)], "conv_id long")
    assert {tuple(r) for r in prefix_trie(turns, ids).collect()} == _trie({3: [], 4: []})
