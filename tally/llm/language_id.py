"""Languages by cross-parsing: how few pieces of known text does a text consist of?"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.llm import words as w
from tally.llm.rows import row_type, text_and_row

#: Labelled text per language: a piece of so many characters from each of so many rows.
PIECES, PIECE = 96, 400
#: Symbols parsed side by side; a longer text is parsed in stretches of this length.
STRETCH = 256

_NEW = np.uint32(1 << 31)


def symbols(data: np.ndarray) -> np.ndarray:
    """Letters as lower-case bytes; every run of anything else as one space."""
    folded = np.arange(256, dtype=np.uint8)
    folded[65:91] += 32
    letter = np.zeros(256, bool)
    letter[97:123] = letter[65:91] = letter[128:] = True
    folded[~letter] = 32
    data = folded[data]
    return data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])] if len(data) else data


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Per state its transitions; the paths from state 0 spell all substrings."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        new = len(following)
        following.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in following[state]:
            following[state][symbol] = new
            state = link[state]
        if state >= 0:
            onto = following[state][symbol]
            if length[onto] == length[state] + 1:
                link[new] = onto
            else:
                copy = len(following)
                following.append(dict(following[onto]))
                length.append(length[state] + 1)
                link.append(link[onto])
                link[onto] = link[new] = copy
                while state >= 0 and following[state].get(symbol) == onto:
                    following[state][symbol] = copy
                    state = link[state]
        last = new
    return following


class Languages:
    """Suffix automata of labelled text, one per language, in one table.

    An entry holds the next state for a state and symbol. Where a symbol begins a new
    phrase, the entry is marked. Behind each automaton stands one more state, from which
    every symbol does; texts begin there, and symbols that a language lacks lead there.
    """

    def __init__(self, samples: dict[str, list[bytes]]):
        self.names = sorted(samples)
        texts = [b" ".join(symbols(np.frombuffer(s, np.uint8)).tobytes() for s in samples[n]) for n in self.names]
        used = sorted({32, *b"".join(texts)})
        self.column = np.full(256, len(used), np.uint8)
        self.column[used] = np.arange(len(used))
        #: Two more columns: symbols that no language has, and the end of a stretch.
        self.width = len(used) + 2
        self.bits = np.array([np.log2(len(t) + 2) for t in texts])
        tables, self.starts = [], []
        for text in texts:
            states = suffix_automaton(text)
            root = sum(len(t) for t in tables)
            fresh = root + len(states)
            self.starts.append(fresh)
            start = np.full(self.width, fresh, np.uint32) | _NEW
            for symbol, state in states[0].items():
                start[self.column[symbol]] = np.uint32(root + state) | _NEW
            table = np.tile(start, (len(states) + 1, 1))
            at = np.repeat(np.arange(len(states)), [len(s) for s in states])
            step = np.array([(self.column[c], t) for s in states for c, t in s.items()], np.int64).reshape(-1, 2)
            table[at, step[:, 0]] = (root + step[:, 1]).astype(np.uint32)
            table[:, -1] = fresh
            tables.append(table)
        self.table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.uint32)

    def bits_per_symbol(self, texts: pa.Array) -> np.ndarray:
        """Per text and language: phrases, each priced at its address, per symbol."""
        lanes, text, lengths = [], [], []
        for i, value in enumerate(texts):
            own = symbols(np.frombuffer(value.as_buffer() or b"", np.uint8))
            n = -(-len(own) // STRETCH)
            padded = np.full(n * STRETCH, self.width - 1, np.uint8)
            padded[: len(own)] = self.column[own]
            lanes.append(padded.reshape(n, STRETCH))
            text.append(np.full(n, i))
            lengths.append(len(own))
        steps = np.ascontiguousarray(np.concatenate(lanes).T) if lanes else np.zeros((0, 0), np.uint8)
        text = np.concatenate(text or [np.zeros(0, int)])
        costs = np.zeros((len(texts), len(self.names)))
        for k, start in enumerate(self.starts):
            state = np.full(steps.shape[1], start, np.uint32)
            phrases = np.zeros(steps.shape[1], np.uint32)
            for symbol in steps:
                entry = self.table[state.astype(np.int64) * self.width + symbol]
                phrases += entry >> np.uint32(31)
                state = entry & ~_NEW
            costs[:, k] = np.bincount(text, weights=phrases, minlength=len(texts)) * self.bits[k]
        return costs / np.maximum(lengths, 1)[:, None]


def _predict(languages):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = languages.value
        for batch in batches:
            texts = w.plain(batch.column(0))
            for i, j in w.text_slices(texts):
                part = batch.slice(i, j - i)
                cost = known.bits_per_symbol(texts.slice(i, j - i))
                best = cost.argmin(axis=1)
                low = np.partition(cost, min(1, cost.shape[1] - 1), axis=1)
                score = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-12) if cost.shape[1] > 1 else np.ones(len(cost))
                told = part.column(2)
                names = pa.array(known.names, pa.string()).take(pa.array(best))
                yield pa.record_batch(
                    [
                        part.column(1),
                        pc.if_else(told, names, "und"),
                        pc.if_else(told, pa.array(np.clip(score, 0, 1)), 0.0),
                    ],
                    names=["row", "lang_pred", "score"],
                )

    return run


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> Languages:
    """Automata from a bounded sample: at most :data:`PIECES` rows of each language.

    Rows are spread over as many slots by a hash of their id, and the smallest hash
    of each slot is taken, so the sample doesn't depend on how the rows are stored.
    """
    number = F.xxhash64(F.col(id_col).cast("string"))
    rows = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        number.alias("number"),
        F.pmod(number, F.lit(PIECES)).alias("slot"),
        F.col(text_col).cast("string").alias("text"),
    )
    chosen = rows.groupBy("lang", "slot").agg(F.min("number").alias("number"))
    begin = F.pmod(F.col("number"), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1).cast("int") + 1
    # At most PIECES rows a language, so the texts stay where they are.
    pieces = rows.join(F.broadcast(chosen), ["lang", "slot", "number"]).where("text IS NOT NULL")
    pieces = pieces.groupBy("lang", "slot").agg(F.min(F.substring("text", begin, F.lit(PIECE))).alias("piece"))
    samples: dict[str, list[bytes]] = {}
    for row in sorted(pieces.collect()):
        samples.setdefault(row.lang, []).append(row.piece.encode())
    return Languages(samples)


def predict_languages(documents: DataFrame, languages: Languages, carry: list[str], text_col: str = "text") -> DataFrame:
    """Names the language whose labelled text each whole text is cheapest to copy from.

    Returns a row per document: ``row`` (a struct of the ``carry`` columns),
    ``lang_pred`` and ``score``, by how much the best language is cheaper than the
    next, from 0 to 1. Null texts, texts without a letter, and all texts when nothing
    was learned, are ``und`` with score 0. Equal costs go to the first name.
    """
    rows = text_and_row(documents, text_col, carry)
    if not languages.names:
        return rows.select("row", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    told = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    kind = f"row {row_type(rows)}, lang_pred string, score double"
    known = documents.sparkSession.sparkContext.broadcast(languages)
    return rows.withColumn("told", told).mapInArrow(_predict(known), kind)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of the ids, by checksum, that no language is learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose language can be told, with all their columns."""
    languages = learn_languages(documents.where(~held_out()))
    return predict_languages(documents, languages, documents.columns).where("lang_pred <> 'und'").select("row.*")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every row of ``documents``.

    Languages are learned from rows that aren't held out; ``held_out`` tells which
    rows measure how well that worked.
    """
    documents = spark.read.parquet(f"{root}/documents.parquet")
    languages = learn_languages(documents.where(~held_out()))
    found = predict_languages(documents.select("doc_id", "text"), languages, ["doc_id"])
    return found.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "lang_pred", "score")
