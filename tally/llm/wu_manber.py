"""Wu-Manber search for many short word sequences in many texts at once.

The alphabet is words, each a 64-bit hash. For sequences of one length a shift table
says, for the last two words under the search window, how far the window can move
without missing an occurrence. Where it can't move, the hash of the window's last
words selects a bucket of sequences, and these are compared word by word.

All texts are searched side by side: every stretch of at most :data:`LANE` positions
has its own window, and one step moves all windows.
"""

from __future__ import annotations

import numpy as np

from tally.llm.words import mix

LANE = 256
_SUFFIX = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _tail(hashes: np.ndarray, last: np.ndarray, words: int) -> np.ndarray:
    """A hash of the ``words`` words that end at each position ``last``."""
    key = hashes[last]
    for back in range(1, words):
        key = mix(key * _STEP + hashes[last - back])
    return key


class SequenceSearch:
    """Finds sequences of ``length`` words: those that begin at ``starts`` in the array ``known`` of word hashes.

    Sequences may overlap, so each word is stored once however many sequences hold it.
    """

    def __init__(self, known: np.ndarray, starts: np.ndarray, length: int):
        self.known, self.length = known, length
        self.block, self.suffix = min(2, length), min(_SUFFIX, length)
        ends = starts + length - 1
        # There are at most as many different blocks as known words.
        self.mask = np.uint64((1 << max(12, len(known).bit_length() + 3)) - 1)
        farthest = length - self.block + 1
        self.shift = np.full(int(self.mask) + 1, farthest, np.int8 if farthest < 128 else np.int64)
        for back in range(farthest):
            np.minimum.at(self.shift, self._slot(_tail(known, ends - back, self.block)), back)
        keys = _tail(known, ends, self.suffix)
        self.order = np.argsort(keys, kind="stable")
        self.keys, self.starts = keys[self.order], starts[self.order]

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return (mix(key) & self.mask).astype(np.int64)

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: its first word and the number of the sequence.

        Text i holds the words ``first[i]`` to ``first[i + 1]``; no occurrence
        crosses from one text into the next.
        """
        ends = first[1:] - self.length + 1
        lanes = np.maximum(-(-(ends - first[:-1]) // LANE), 0)
        text = np.repeat(np.arange(len(lanes)), lanes)
        at = first[:-1][text] + LANE * (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
        stop = np.minimum(at + LANE, ends[text])
        stays = []
        while len(at):
            jump = self.shift[self._slot(_tail(hashes, at + self.length - 1, self.block))]
            stays.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        at = np.concatenate(stays or [np.zeros(0, np.int64)])
        keys = _tail(hashes, at + self.length - 1, self.suffix)
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        many = high - low
        at = np.repeat(at, many)
        tested = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(len(at))
        for word in range(self.length):
            same = hashes[at + word] == self.known[self.starts[tested] + word]
            at, tested = at[same], tested[same]
        return at, self.order[tested]
