"""Benchmark passages and repeated passages against searching word by word."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from corpus_pipeline import drop_benchmark_passages
from tally.llm.decontamination import benchmark_hits, uncontaminated
from tally.llm.repeated_passages import _pack, _repeat_table, without_repeated_passages
from tally.llm.wu_manber import SequenceSearch


def alphanumeric(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("length", [1, 2, 3, 10])
def test_search_finds_every_occurrence(length):
    rng = np.random.default_rng(length)
    hashes = rng.integers(0, 3, 5000).astype(np.uint64)
    first = np.array([0, 0, 7, 1000, 1003, 5000])
    wanted = rng.integers(0, 3, (12, length)).astype(np.uint64)
    at, number = SequenceSearch(wanted.ravel(), length * np.arange(len(wanted)), length).find(hashes, first)
    want = {
        (i, k)
        for a, b in zip(first[:-1], first[1:], strict=True)
        for i in range(a, b - length + 1)
        for k in range(len(wanted))
        if (hashes[i : i + length] == wanted[k]).all()
    }
    assert sorted(zip(at.tolist(), number.tolist(), strict=True)) == sorted(want)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_contamination_matches_word_by_word_search(spark, documents, sentences, pass_bytes):
    items = [(i, sentences(i, 25)) for i in range(8)]
    items += [(20, "short item"), (21, None), (22, "..."), (None, sentences(50, 12)), (1, sentences(51, 11)), (24, items[3][1])]
    rows = [(i, sentences(100 + i, 60)) for i in range(10)]
    rows += [
        (20, sentences(101, 40) + ", " + items[3][1].upper().replace(" ", "--") + "! " + sentences(102, 40)),
        (21, "a Short, item!"),
        (22, " ".join(items[4][1].split()[:9])),
        (23, " ".join(items[4][1].split()[5:15]) + " " + " ".join(items[5][1].split()[-10:])),
        (24, None),
        (25, ""),
        (26, sentences(50, 12)),
        (27, sentences(103, 20_000) + " " + items[0][1]),
        (28, items[0][1] + "é"),
    ]
    windows: dict[tuple, set] = {}
    for name, text in items:
        words = alphanumeric(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(name)
    want = {}
    for doc, text in rows:
        words, hit, found = alphanumeric(text), set(), set()
        for length in {len(k) for k in windows}:
            for i in range(len(words) - length + 1):
                if names := windows.get(tuple(words[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= names
        want[doc] = (len(words), len(hit), sorted(str(n) for n in found if n is not None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = benchmark_hits(documents(rows), benchmark, ["doc_id"], pass_bytes=pass_bytes).collect()
    assert {r.row.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want
    clean = uncontaminated(documents(rows), benchmark, pass_bytes=pass_bytes)
    assert clean.columns == documents(rows).columns
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, n, _) in want.items() if n == 0}


def test_short_items_drop_no_documents_of_the_corpus(spark, documents, tmp_path):
    items = [(1, "yes"), (2, "it is 42 then"), (3, "who wrote the red book")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents([(1, "Yes, it is 42 then."), (2, "Tell me: who wrote the red book?"), (3, "nothing of it")])
    assert {r.doc_id for r in drop_benchmark_passages(spark, docs, str(tmp_path)).collect()} == {1, 3}


def test_no_items_and_no_documents(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in benchmark_hits(documents([(1, "a b")]), none, ["doc_id"]).collect()] == [0]
    assert benchmark_hits(documents([]), none, ["doc_id"]).collect() == []


def test_common_phrase_between_different_words_fills_no_bucket(documents, sentences):
    phrase = sentences(1, 20)
    docs = documents([(i, f"{sentences(2 * i, 30, 10**6)} {phrase} {sentences(2 * i + 1, 30, 10**6)}") for i in range(60)])
    texts = docs.selectExpr("doc_id AS id", "xxhash64(text) AS text_hash", "text")
    pack = _pack(35, *_repeat_table(texts, 35, common=10))
    strings = texts.mapInArrow(pack, "id long, text_hash long, at long, bucket long, packed binary")
    assert strings.count() > 60
    assert strings.groupBy("bucket").count().agg({"count": "max"}).first()[0] <= 10


@pytest.mark.parametrize(("window", "common"), [(35, 20_000), (6, 20_000), (35, 2), (6, 1)])
def test_repeated_passages_match_counting_all_windows(documents, sentences, window, common):
    shared = sentences(7, 50)
    rows = [(i, sentences(200 + i, 150)) for i in range(6)]
    rows += [
        (10, sentences(300, 20) + "\n" + shared + "\t" + sentences(301, 33)),
        (11, shared),
        (12, sentences(302, 60) + " " + shared.replace(" ", "  ")),
        (13, "tick tock " * 60),
        (14, "alone " * 36),
        (15, "alone2 " * 35),
        (16, sentences(303, 40) + " " + sentences(304, 50) + " " + sentences(303, 40)),
        (17, None),
        (18, ""),
        (19, shared.upper()),
        (20, sentences(305, 34) + " " + " ".join(shared.split()[:34])),
        (21, sentences(306, 20_000)),
        (22, "é ü " * 3),
        (23, None),
        (None, shared),
        (11, "a b c"),
    ]
    count = Counter()
    for _, text in rows:
        words = (text or "").encode().split()
        count.update(tuple(words[i : i + window]) for i in range(len(words) - window + 1))
    want = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if count[tuple(words[i : i + window])] > 1:
                gone.update(range(i, i + window))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        want.append((str(doc), len(words), len(gone), kept))
    got = without_repeated_passages(documents(rows), window=window, common=common).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept_text) for r in got) == sorted(want)
    assert without_repeated_passages(documents([])).collect() == []
