"""Suffix arrays by linear grouping: no recursion and no repeated renaming.

A suffix's Lyndon prefix runs up to the next smaller suffix. The first phase groups
suffixes by Lyndon prefix: groups are taken in descending order, and each member extends
the prefix of its previous smaller suffix, which moves up into a new group. The second
phase emits the groups in ascending order. A suffix that was just placed is the next
smaller one of the suffixes that end before it, so each of them takes the next free place
of its group.
"""

from __future__ import annotations

import numpy as np


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """First place of each suffix's group, and each suffix's previous smaller suffix (-1: none)."""
    count = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ordered = symbols[by_symbol]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(np.concatenate([heads, [count]]))
    start = np.empty(count, np.int64)
    start[by_symbol] = np.repeat(heads, sizes)
    size = np.zeros(count, np.int64)
    size[heads] = sizes
    place = np.empty(count, np.int64)
    place[by_symbol] = np.arange(count)
    order, group, members, where = by_symbol.tolist(), start.tolist(), size.tolist(), place.tolist()
    before = [-1] * count
    top = count - 1
    while top >= 0:
        first = group[order[top]]
        extended: dict[int, int] = {}
        for suffix in sorted(order[first:top + 1]) if top > first else (order[top],):
            smaller = suffix - 1
            while smaller >= 0 and group[smaller] >= first:
                smaller = before[smaller]
            before[suffix] = smaller
            if smaller >= 0:
                extended[smaller] = extended.get(smaller, 0) + 1
        top = first - 1
        if not extended:
            continue
        # Prefixes extended more often are larger, so they leave from the top of their group first.
        times = set(extended.values())
        for repeats in sorted(times, reverse=True):
            moved = extended if len(times) == 1 else [s for s, n in extended.items() if n == repeats]
            for suffix in moved:
                head = group[suffix]
                members[head] -= 1
                last, here = head + members[head], where[suffix]
                other = order[last]
                order[here], where[other] = other, here
                order[last], where[suffix] = suffix, last
            heads = [group[suffix] + members[group[suffix]] for suffix in moved]
            for suffix, head in zip(moved, heads):
                group[suffix] = head
                members[head] += 1
    return group, before


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of an integer sequence, in lexicographic order."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    group, before = _lyndon_groups(np.concatenate([symbols - symbols.min() + 1, [0]]))
    count = len(group)
    free = list(range(count))      # next place of the group that begins here
    order = [-1] * count
    placed = bytearray(count)
    order[0] = count - 1
    placed[count - 1] = 1
    for at in range(count):
        suffix = order[at] - 1
        while suffix >= 0 and not placed[suffix]:
            head = group[suffix]
            order[free[head]] = suffix
            free[head] += 1
            placed[suffix] = 1
            suffix = before[suffix]
    return np.array(order[1:], np.int64)
