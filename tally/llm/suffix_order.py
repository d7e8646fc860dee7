"""Suffix sorting in linear time by grouping suffixes that share their Lyndon prefix."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence


def _lyndon_groups(text: Sequence[int]) -> tuple[list[int], list[int]]:
    """Per suffix its group, named by its first place in the order, and the previous smaller suffix.

    Groups start out as suffixes with the same first symbol. From the highest group down,
    each member looks for the nearest suffix before it that is in a lower group. What
    that suffix begins with now reaches over the member, so it moves up within its group,
    the further the more members it reaches over.
    """
    members: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(text):
        members[symbol].append(i)
    group, smaller = [0] * len(text), [-1] * len(text)
    stop: dict[int, int] = {}
    begin: dict[int, int] = {}
    placed: dict[int, list[int]] = {}
    at = 0
    for symbol in sorted(members):
        suffixes = members[symbol]
        for i in suffixes:
            group[i] = at
        placed[at] = suffixes
        stop[at] = at + len(suffixes)
        begin[stop[at]] = at
        at = stop[at]
    while at:
        own = begin[at]
        reached: dict[int, int] = {}
        for i in placed.pop(own):
            if group[i] != own:
                continue  # it has moved up
            j = i - 1
            while j >= 0 and group[j] >= own:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                reached[j] = reached.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = defaultdict(list)
        for j, times in reached.items():
            moves[-times, group[j]].append(j)
        for (_, old), suffixes in sorted(moves.items()) if len(moves) > 1 else moves.items():
            end = stop[old]
            new = end - len(suffixes)
            if new == old:
                continue  # all that is left of the group moves together
            for j in suffixes:
                group[j] = new
            placed[new] = suffixes
            stop[old], stop[new], begin[end], begin[new] = new, end, new, old
        at = own
    return group, smaller


def suffix_order(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order.

    The last symbol must be smaller than all others. Suffixes of a group differ only in
    what follows their common prefix. Going through the order from its smallest suffix,
    those that are followed by the current one are therefore next in their groups.
    """
    group, smaller = _lyndon_groups(text)
    order = [0] * len(text)
    free = list(range(len(text)))
    waiting = [True] * len(text)
    if text:
        order[0] = len(text) - 1
        waiting[-1] = False
    for k in range(len(text)):
        j = order[k] - 1
        while j >= 0 and waiting[j]:
            own = group[j]
            order[free[own]] = j
            free[own] += 1
            waiting[j] = False
            j = smaller[j]
    return order
