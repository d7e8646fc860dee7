"""Words and word windows of whole texts, hashed without a Python loop per word.

Tasks receive texts as Arrow arrays. Everything here works on the UTF-8 bytes of
many texts at once: one pass marks where words begin and end, running sums of a
polynomial give each word, and each window of words, a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatters 64-bit values over the whole range; equal values stay equal."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the base and of its inverse, modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(n).bit_length()))


def byte_classes(separators: bytes, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: whether it belongs to words, and the 64-bit value it counts as."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    value = np.arange(256, dtype=np.uint64)
    if fold_case:
        value[65:91] += np.uint64(32)
    return inside, mix(value + np.uint64(1))


#: ASCII white space separates words; everything else belongs to them.
SPACED = byte_classes(bytes([0x20, *range(0x09, 0x0E)]), fold_case=False)
SPACED_FOLDED = byte_classes(bytes([0x20, *range(0x09, 0x0E)]), fold_case=True)
#: Words of letters and digits: every ASCII byte that is neither separates.
ALPHANUMERIC_FOLDED = byte_classes(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)


@dataclass
class Words:
    """The words of some texts, in order. Offsets are byte positions in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Words of text i are those from ``first[i]`` to ``first[i + 1]``.
    first: np.ndarray

    def text(self, a: int, b: int) -> bytes:
        """The stretch of text from word a up to word b, white space included."""
        return self.data[self.starts[a] : self.ends[b - 1]].tobytes()


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``most`` bytes together, or of a single longer one."""
    offsets = _offsets(texts)
    a = 0
    while a < len(texts):
        b = int(np.searchsorted(offsets, offsets[a] + most, side="right")) - 1
        b = min(max(b, a + 1), len(texts))
        yield a, b
        a = b


def _offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def plain(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One string array in which null texts are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.fill_null("") if texts.null_count else texts


def words_of(texts: pa.Array, classes: tuple[np.ndarray, np.ndarray]) -> Words:
    """Splits and hashes the words of every text. ``texts`` holds no nulls."""
    inside, value = classes
    offsets = _offsets(texts)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    word = inside[data]
    cut = np.zeros(n + 1, bool)
    cut[offsets] = True
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1] | cut[1:n]
    closes[:-1] &= ~word[1:] | cut[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, down = _powers_for(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(value[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash per run of ``width`` neighbouring words, whichever text they are in."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64)
    up, down = _powers_for(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * down[: n - width + 1])


def stretch_hashes(hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash per stretch of neighbouring elements; equal stretches of any length hash alike."""
    up, down = _powers_for(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[stops] - sums[starts]) * down[starts])


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Per text its sorted distinct window hashes; a shorter text is one window."""
    windows = window_hashes(words.hashes, width)
    for a, b in zip(words.first[:-1], words.first[1:], strict=True):
        if b - a >= width:
            yield np.unique(windows[a : b - width + 1])
        elif b > a:
            yield window_hashes(words.hashes[a:b], int(b - a)) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)
