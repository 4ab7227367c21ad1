"""Suffix arrays in linear time by grouping suffixes on their Lyndon prefixes.

Suffixes start in one group for each first byte.  Groups are taken in
descending order; every member points to the nearest earlier suffix of a
smaller group, whose known prefix is thereby extended by the member's.  What
was extended moves to a new group right above its old one, those extended more
often further up.  When the last group is done, each holds the suffixes with
one Lyndon prefix, and one ascending pass along the same pointers emits the
order inside all groups.  Nothing is sorted or renamed again.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Starts of the suffixes of ``text`` in lexicographic order."""
    n = len(text)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    codes = np.append(np.frombuffer(text, dtype=np.uint8).astype(np.int64) + 1, 0)  # an end below all bytes
    used, group = np.unique(codes, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    members = [part.tolist() for part in np.split(by_group, np.cumsum(np.bincount(group))[:-1])]
    above, below = list(range(1, len(used))) + [-1], list(range(-1, len(used) - 1))
    size = [len(m) for m in members]
    group = group.tolist()
    before, done = _extend_groups(group, members, size, above, below, len(used) - 1)
    return _emit(group, before, done[::-1], size)


def _extend_groups(group: list[int], members: list[list[int]], size: list[int], above: list[int],
                   below: list[int], g: int) -> tuple[list[int], list[int]]:
    """Pointers to the previous smaller group's suffix, and the groups in descending order."""
    unseen = -2
    before, order = [unseen] * len(group), []
    while g >= 0:
        order.append(g)
        extended: dict[int, int] = {}
        # Members stand in text order, and those that moved on are skipped.
        for i in members[g]:
            if group[i] == g:
                j = i - 1
                while j >= 0 and before[j] != unseen:
                    j = before[j]
                before[i] = j
                extended[j] = extended.get(j, 0) + 1
        members[g] = []
        extended.pop(-1, None)
        moving: dict[tuple[int, int], list[int]] = {}
        for j, times in extended.items():
            key = group[j], times
            if key in moving:
                moving[key].append(j)
            else:
                moving[key] = [j]
        # The most extended go first, so that later ones are put between them and the old group.
        for old, times in sorted(moving, reverse=True) if len(moving) > 1 else moving:
            moved = moving[old, times]
            if len(moved) == size[old]:
                continue
            new, up = len(members), above[old]
            members.append(moved)
            size.append(len(moved))
            size[old] -= len(moved)
            above.append(up)
            below.append(old)
            above[old] = new
            if up >= 0:
                below[up] = new
            for j in moved:
                group[j] = new
        g = below[g]
    return before, order


def _emit(group: list[int], before: list[int], ascending: list[int], size: list[int]) -> np.ndarray:
    front, total = [0] * len(size), 0
    for g in ascending:
        front[g] = total
        total += size[g]
    n = len(group) - 1
    order, placed = [n] * (n + 1), bytearray(n + 1)
    for k in range(n + 1):
        i = order[k] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[front[g]] = i
            front[g] += 1
            placed[i] = 1
            i = before[i]
    return np.array(order[1:], dtype=np.int64)
