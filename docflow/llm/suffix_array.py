"""Suffix arrays by induced sorting, and common prefixes in text order.

Suffixes are larger or smaller than the one that follows them. The leftmost
smaller ones cut the text into substrings; these are sorted and named, names are
paired until they tell their suffixes apart, and the order of all other suffixes
follows from theirs in two sweeps over the alphabet. A sweep moves all suffixes
of one first letter at once.
"""

from __future__ import annotations

import numpy as np

PACK = 6  # letters of ten bits in one number


def smaller(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than their successor; the last one is."""
    n = len(text)
    turn = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    turn = np.repeat(turn, np.diff(np.append(-1, turn)))
    ahead = np.append(text, 0)
    return (text[turn] < ahead[turn + 1]) | (turn == n - 1)


def sorted_cuts(text: np.ndarray, small: np.ndarray, cuts: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost smaller suffixes in order, by their first ``depth`` letters."""
    letters = np.append(text.astype(np.uint64) * np.uint64(2) + small, np.zeros(depth + PACK, np.uint64))
    length = np.minimum(np.diff(np.append(cuts, len(text) - 1)) + 1, depth + 1)
    columns = []
    for at in range(0, int(length.max()), PACK):
        key = np.zeros(len(cuts), np.uint64)
        for k in range(at, at + PACK):
            key = key << np.uint64(10) | np.where(k < length, letters[np.minimum(cuts + k, len(letters) - 1)], np.uint64(0))
        columns.append(key)
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(cuts), bool)
    for key in columns:
        new[1:] |= key[order][1:] != key[order][:-1]
    names = np.empty(len(cuts), np.int64)
    names[order] = np.cumsum(new) + 1
    width = 1
    while names.max() < len(names) and width < depth:
        follow = np.append(names[width:], np.zeros(min(width, len(names)), np.int64))[: len(names)]
        names = np.unique(names * (len(names) + 2) + follow, return_inverse=True)[1] + 1
        width *= 2
    return cuts[np.argsort(names, kind="stable")]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (letters below 512; the last one must
    be 0, and no other), sorted by their first ``depth`` letters at least."""
    small = smaller(text)
    large = ~small
    cuts = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if not len(cuts):
        cuts = np.array([len(text) - 1])
    letters = int(text.max()) + 1
    seeds = by_letter(sorted_cuts(text, small, cuts, depth), text, letters)
    larger: list[list] = [[] for _ in range(letters)]
    for c in range(letters):
        at = 0
        while at < len(larger[c]):
            block = np.concatenate(larger[c][at:])
            at = len(larger[c])
            induce(block, text, large, larger)
        induce(seeds[c], text, large, larger)
    least: list[list] = [[] for _ in range(letters)]  # from the right
    for c in range(letters - 1, -1, -1):
        at = 0
        while at < len(least[c]):
            block = np.concatenate(least[c][at:])
            at = len(least[c])
            induce(block, text, small, least)
        if larger[c]:
            induce(np.concatenate(larger[c])[::-1], text, small, least)
    out = []
    for c in range(letters):
        out += larger[c] + [group[::-1] for group in least[c][::-1]]
    # The last suffix has no successor that it could follow from.
    return np.concatenate([np.array([len(text) - 1]), *out])


def by_letter(starts: np.ndarray, text: np.ndarray, letters: int) -> list[np.ndarray]:
    """Suffixes split by first letter, in the order given."""
    first = text[starts]
    ends = np.cumsum(np.bincount(first, minlength=letters))
    return np.split(starts[np.argsort(first, kind="stable")], ends[:-1])


def induce(group: np.ndarray, text: np.ndarray, kind: np.ndarray, into: list[list]) -> None:
    """Append the suffixes just before those of a group, where they are of the
    given kind, to the lists of their first letters."""
    before = group[group > 0] - 1
    before = before[kind[before]]
    if len(before):
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        counts = np.bincount(first)
        at = 0
        for c in np.flatnonzero(counts):
            into[c].append(before[at : at + counts[c]])
            at += counts[c]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix, in text order, how many letters it shares with the one
    before it in ``order``; at most ``depth``."""
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    # Four letters at a time; where these differ, the letters before that count.
    wide = np.append(text, np.zeros(depth + 4, text.dtype)).astype(np.uint64)
    fours = wide[:-3] | wide[1:-2] << np.uint64(16) | wide[2:-1] << np.uint64(32) | wide[3:] << np.uint64(48)
    shared = np.zeros(len(text), np.int64)
    left = np.flatnonzero(before >= 0)
    for k in range(0, depth, 4):
        apart = fours[left + k] ^ fours[before[left] + k]
        for letters in (1, 2, 3, 4):
            shared[left] += apart << np.uint64(64 - 16 * letters) == 0
        left = left[apart == 0]
    return np.minimum(shared, depth)
