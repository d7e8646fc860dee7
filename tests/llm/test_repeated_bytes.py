"""Suffix order and removal of repeated byte strings, against sorting and counting by hand."""

from __future__ import annotations

import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tally.llm.repeated_bytes import repeated_byte_removal, repeated_windows, without_repeated_bytes
from tally.llm.suffix_order import suffix_order


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffixes_are_in_order(symbols, times):
    text = [*symbols * times, 0]
    assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 150), st.binary(max_size=3)), max_size=6), st.sampled_from([60, 100]))
def test_windows_that_repeat(edits, window):
    base = hashlib.shake_128(b"text").digest(300)
    strings = [base[:at] + put + base[at:] for at, put in edits] + [b"a" * 150, b"\x00" * 80]
    string, place, again = repeated_windows(pa.array(strings, pa.binary()), window)
    counts = Counter(s[i : i + window] for s in strings for i in range(len(s) - window + 1))
    assert len(string) == sum(counts.values())
    assert again.tolist() == [counts[strings[i][k : k + window]] > 1 for i, k in zip(string, place, strict=True)]


def _by_hand(texts: list[bytes], window: int) -> list[tuple]:
    counts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    rows = []
    for text in texts:
        keep = [True] * len(text)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                keep[i : i + window] = [False] * window
        kept = bytes(b for b, k in zip(text, keep, strict=True) if k)
        runs = sum(not k and (i == 0 or keep[i - 1]) for i, k in enumerate(keep))
        rows.append((len(text), len(text) - len(kept), runs, kept))
    return rows


@pytest.mark.parametrize("common", [8 << 20, 2000, 0])
def test_removal_matches_counting_all_strings(documents, sentences, common):
    shared = [sentences(s, 60) for s in range(3)]
    texts = [f"{sentences(10 + i, 30)} {shared[i % 3]} ñandú {sentences(40 + i, 20)} {shared[i % 2]}" for i in range(12)]
    texts += [texts[0], texts[0], None, "", "short", "ab" * 400, "ñ" * 300, sentences(1, 9000) + shared[0]]
    rows = [(i if i else None, t) for i, t in enumerate(texts)] + [(3, shared[2]), (3, "again " + shared[1])]
    got = without_repeated_bytes(documents(rows), window=120, common=common)
    found = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect())
    want = _by_hand([(t or "").encode() for _, t in rows], 120)
    assert found == Counter((i, *row) for (i, _), row in zip(rows, want, strict=True))


def test_registered_job_and_empty_table(spark, data_dir, documents):
    root = str(data_dir / "odd")
    rows = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    want = _by_hand([(r.text or "").encode() for r in rows], 400)
    want = {(r.doc_id, *w[:3], hashlib.sha256(w[3]).hexdigest()) for r, w in zip(rows, want, strict=True)}
    assert {tuple(r) for r in repeated_byte_removal(spark, root).collect()} == want
    assert without_repeated_bytes(documents([])).count() == 0
