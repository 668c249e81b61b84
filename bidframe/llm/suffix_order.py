"""Suffix sorting by groups of equal Lyndon prefix, in linear time and without renaming the text recursively.

First pass: groups of suffixes, at first one per leading symbol, are taken from
the largest down.  Every suffix of a group points to the nearest earlier suffix
of a smaller group; a suffix that is pointed at has its Lyndon prefix extended
by the group's, so it moves to a new group right after its old one, further up
the more often it is pointed at.  Second pass: from the smallest suffix up, each
places the suffixes whose next smaller suffix it is at the front of their group.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np


def _by_times(pointed: list[int]) -> list[list[int]]:
    """The distinct suffixes in lists, those pointed at most often first."""
    if len(set(pointed)) == len(pointed):
        return [pointed]
    by_times = defaultdict(list)
    for p, k in Counter(pointed).items():
        by_times[k].append(p)
    return [by_times[k] for k in sorted(by_times, reverse=True)]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in ascending order; the last symbol must be the smallest and occur once."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    stops = np.append(begins[1:], n)
    group_of = np.empty(n, np.int64)
    group_of[order] = np.repeat(begins, stops - begins)
    group = [*group_of.tolist(), -1]  # the group of each suffix, named by its first place; position -1 is smaller than all
    members = {a: set(order[a:b].tolist()) for a, b in zip(begins.tolist(), stops.tolist(), strict=True)}
    ending = dict(zip((stops - 1).tolist(), begins.tolist(), strict=True))  # a group's last place and its first
    smaller = [-1] * n

    end = n - 1
    while end >= 0:
        start = ending[end]
        pointed = []
        for i in sorted(members.pop(start)):
            p = i - 1
            while group[p] >= start:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                pointed.append(p)
        end = start - 1
        for moved in _by_times(pointed):
            leaving = defaultdict(list)
            for p in moved:
                leaving[group[p]].append(p)
            for old, found in leaving.items():  # to the tail of their old group
                rest = members[old]
                if len(found) == len(rest):
                    continue
                last = old + len(rest) - 1
                rest.difference_update(found)
                front = old + len(rest)
                members[front] = set(found)
                ending[last], ending[front - 1] = front, old
                for p in found:
                    group[p] = front

    free = list(range(n))  # the next free place of each group
    result, placed = [0] * n, [False] * n + [True]
    result[0], placed[n - 1] = n - 1, True
    for i in range(n):
        j = result[i] - 1
        while not placed[j]:
            g = group[j]
            spot = free[g]
            result[spot], placed[j], free[g] = j, True, spot + 1
            j = smaller[j]
    return np.array(result)
