"""Near-duplicate grouping of documents and vectors against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tally.llm import near_dedup
from tally.llm.components import connected_components, smallest_linked
from tally.llm.embedding_dedup import near_duplicate_vectors, unit_rows
from tally.llm.near_dedup import near_duplicates
from tally.llm.superminhash import signatures


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1)))


def groups(ids: list[int], linked) -> dict[int, int]:
    """The smallest id that each id reaches, by comparing all pairs again and again."""
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if found[a] < found[b] and linked(a, b):
                    found[b], changed = found[a], True
    return found


def test_documents_match_all_pairs(spark, documents, sentences):
    rng = random.Random(5)
    rows = []
    for base in range(12):
        words = sentences(base, 120).split()
        for copy in range(5):
            changed = list(words)
            for _ in range(copy * 2):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(1000)}"
            rows.append((base * 10 + copy, " ".join(changed)))
    rows += [(900, "one two"), (901, "One  TWO"), (902, ""), (903, None), (904, " \t\n"), (905, "one two three")]
    rows += [(906, sentences(99, 30_000)), (907, sentences(99, 30_000).upper())]
    sets = {i: shingles(t) for i, t in rows}

    def linked(a, b):
        union = len(sets[a] | sets[b])
        return union and 100 * len(sets[a] & sets[b]) >= 85 * union

    want = groups(list(sets), linked)
    got = near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }
    assert len({want[i] for i in want}) < len(want)


def test_groups_of_long_documents_have_more_blocks(spark, documents, sentences, monkeypatch):
    members = spark.createDataFrame([(i, i % 2, 10 if i % 2 else 16_000) for i in range(1000)], "rep long, grp long, n_shingles long")
    assert {r.grp: r.n for r in near_dedup.block_counts(members).collect()} == {0: 4, 1: 1}
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 500)
    text = sentences(1, 200)
    got = near_duplicates(documents([(i, f"{text} x{i}") for i in range(20)])).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, 0) for i in range(20)}


def test_documents_without_id_and_repeated_rows(documents):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (None, None)]
    got = sorted((r.doc_id is None, r.component_id, r.kept) for r in near_duplicates(documents(rows)).collect() if r.doc_id)
    assert got == [(False, 1, True)] * 2
    assert near_duplicates(documents([])).collect() == []


def test_repeated_id_whose_last_text_is_null(documents, sentences):
    text = sentences(2, 80)
    rows = [(1, text), (2, text + " more"), (2, None), (2, None)]
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(documents(rows)).collect())
    assert got == [(1, 76, 1), (2, 0, 2), (2, 0, 2), (2, 77, 1)]


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    shared, own = rng.integers(0, 2**63, 800, dtype=np.uint64), rng.integers(0, 2**63, 200, dtype=np.uint64)
    a, b = np.concatenate([shared, own[:100]]), np.concatenate([shared, own[100:]])
    found = signatures(np.concatenate([a, b, a[::-1]]), np.array([0, 900, 1800, 2700]), 256)
    assert (found[0] == found[2]).all()
    assert abs((found[0] == found[1]).mean() - 0.8) < 0.08


@pytest.mark.parametrize(("seed", "links_per_task"), [(0, 1_000_000), (1, 20), (2, 100)])
def test_components_of_long_chains(spark, seed, links_per_task):
    rng = random.Random(seed)
    ids = rng.sample(range(10_000), 300)
    links = [(ids[i], ids[i + 1]) for i in range(299) if i % 50 != 49] + [(ids[0], ids[0])]
    got = connected_components(spark.createDataFrame(links, "x long, y long").repartition(7), links_per_task).collect()
    want = {i: min(ids[k : k + 50]) for k in range(0, 300, 50) for i in ids[k : k + 50]}
    assert {r.node: r.component for r in got} == {i: c for i, c in want.items() if i != c}
    root = smallest_linked(5, np.array([4, 3]), np.array([3, 1]))
    assert root.tolist() == [0, 1, 2, 1, 1]


@pytest.mark.parametrize("cells", [None, 20])
def test_vectors_match_all_pairs(spark, cells):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 20, axis=0) + rng.normal(size=(1200, 16)) * 0.25
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    rows += [(2000 + i, v, 0) for i, v in enumerate([None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16])]
    rows += [(2010, rows[7][1], 1), (2011, [1e300, 1.0], 0), (2012, [1e-300, 0.0], 0), (None, rows[7][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = near_duplicate_vectors(table, cells=cells).collect()
    every = unit_rows(np.vstack([vectors, vectors[7]]))
    ids = [*range(1200), 2010]
    close = every @ every.T >= 0.9
    a, b = np.nonzero(close)
    root = smallest_linked(len(ids), a, b)
    want = {i: (int(close[k].sum()) - 1, ids[root[k]]) for k, i in enumerate(ids)}
    want |= {i: (0, i) for i in (2000, 2001, 2002, 2003, 2004)} | {2011: (1, 2011), 2012: (1, 2011), None: (0, None)}
    found = {r.vec_id: (r.n_links, r.component_id) for r in got}
    assert len(got) == len(rows)
    assert found == want


@pytest.mark.parametrize("cells", [1, 25])
def test_links_across_cells_of_unevenly_spread_vectors(spark, cells):
    rng = np.random.default_rng(4)
    spread = 1 / np.arange(1, 65)
    vectors = np.repeat(rng.normal(size=(600, 64)) * spread, 3, axis=0)
    vectors += rng.normal(size=vectors.shape) * spread * 0.3
    every = unit_rows(vectors)
    close = every @ every.T >= 0.9
    root = smallest_linked(len(every), *np.nonzero(close))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(rows, cells=cells).collect()}
    assert got == {i: (int(close[i].sum()) - 1, int(root[i])) for i in range(len(every))}
