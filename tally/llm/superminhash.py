"""SuperMinHash signatures of sets of 64-bit hashes.

Each element draws one random permutation of the signature's slots and one random
number per step; at step j it offers ``j + random`` to the slot its permutation
names. A slot keeps the smallest offer. Offers of later steps are larger than all
of earlier ones, so once every slot holds an offer of step j or before, no later
step can change the signature and the work stops there. Because an element never
offers to the same slot twice, slots are negatively correlated and the similarity
estimate varies less than with independent hash functions.
"""

from __future__ import annotations

import numpy as np

from tally.llm.words import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)


def signatures(elements: np.ndarray, first: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; equal values mark agreeing slots.

    Set i holds the distinct ``elements[first[i]:first[i + 1]]``. An empty set gets
    the largest value in every slot. The top bits of a value are its step, the rest
    the random number, so that the smallest value is the smallest offer.
    """
    n_sets = len(first) - 1
    out = np.full(n_sets * slots, ~np.uint64(0), np.uint64)
    row = np.repeat(np.arange(n_sets, dtype=np.int64) * slots, np.diff(first))
    sizes = np.diff(first)
    #: Per element still drawing, the slots its permutation has moved so far.
    seeds, order = elements, None
    for step in range(slots):
        draw = mix(seeds + np.uint64((0x9E3779B97F4A7C15 * (step + 1)) & (2**64 - 1)))
        pick = step + ((draw & _LOW) * np.uint64(slots - step) >> np.uint64(32)).astype(np.int64)
        if order is None:
            slot = pick
        else:
            at = np.arange(len(seeds))
            slot = order[at, pick].astype(np.int64)
            order[at, pick] = order[:, step]
        offer = (np.uint64(step) << np.uint64(32)) | (draw >> np.uint64(32))
        np.minimum.at(out, row + slot, offer)
        if step + 1 == slots:
            break
        open_sets = (out.reshape(n_sets, slots) >> np.uint64(32)).max(axis=1) > step
        open_sets &= sizes > 0
        if not open_sets.any():
            break
        going = np.repeat(open_sets, sizes)
        if order is None:
            order = np.broadcast_to(np.arange(slots, dtype=np.uint16), (int(going.sum()), slots)).copy()
            order[np.arange(len(order)), pick[going]] = 0
        elif not going.all():
            order = order[going]
        if not going.all():
            seeds, row = seeds[going], row[going]
            sizes = np.where(open_sets, sizes, 0)
    return out.reshape(n_sets, slots)


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key per set and band: equal where the band's slots all agree."""
    n, slots = signature.shape
    parts = signature.reshape(n, bands, slots // bands)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands)).copy()
    for i in range(parts.shape[2]):
        key = mix(key * _STEP + parts[:, :, i])
    return key
