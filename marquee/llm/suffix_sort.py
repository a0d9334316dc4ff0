"""Deep-shallow sorting of many fixed-length suffixes held as rows of big-endian words.

Shallow part: a multikey quicksort on whole words orders the suffixes by their first bytes.
Suffixes still equal there tend to agree for long, so the deep part doesn't go on word
by word: it builds blind tries, which only look at the places where a group branches. All
groups take each step at once, as array operations.
"""

from __future__ import annotations

import numpy as np

#: Words of eight bytes that the shallow part sorts by.
SHALLOW_WORDS = 3


def suffix_words(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Row i: ``length`` bytes from starts[i] as big-endian words, the last filled with zeros."""
    words = -(-length // 8)
    padded = np.concatenate([data, np.zeros(8 * words, np.uint8)])
    at_byte = np.empty(len(data) + 8, np.uint64)
    for shift in range(8):
        part = padded[shift : shift + 8 * ((len(padded) - shift) // 8)].view(">u8")
        room = len(at_byte[shift::8])
        at_byte[shift::8] = np.resize(part[:room], room)
    rows = np.empty((len(starts), words), np.uint64)
    for word in range(words):
        rows[:, word] = at_byte[np.minimum(starts + 8 * word, len(data))]
    if length % 8:
        rows[:, -1] &= ~np.uint64(0) << np.uint64(64 - 8 * (length % 8))
    return rows


def _regroup(order: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group's members by key, keeping ties in order; groups of one are done and leave."""
    by = np.lexsort((key, group))
    order, group, key = order[by], group[by], key[by]
    new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])]
    group = new.cumsum() - 1
    several = np.bincount(group)[group] > 1
    return order[several], group[several]


def equal_groups(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of equal suffixes, as (row numbers, group numbers), rows of a group ascending."""
    order, group = np.arange(len(rows)), np.zeros(len(rows), np.int64)
    for word in range(min(SHALLOW_WORDS, rows.shape[1])):
        if not len(order):
            return []
        order, group = _regroup(order, group, rows[order, word])
    found = []
    while len(order):
        # a trie node: how far all of a group agree with its first member
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(order)])
        differs = rows[order] != rows[np.repeat(order[starts], sizes)]
        branch = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
        branch = np.repeat(np.minimum.reduceat(branch, starts), sizes)
        leaf = branch == rows.shape[1]
        if leaf.any():
            found.append((order[leaf], group[leaf]))
            order, group, branch = order[~leaf], group[~leaf], branch[~leaf]
        if len(order):
            order, group = _regroup(order, group, rows[order, branch])
    return found


def repeats(rows: np.ndarray) -> np.ndarray:
    """Whether an equal row stands before each row."""
    out = np.zeros(len(rows), bool)
    for order, group in equal_groups(rows):
        out[order[1:][group[1:] == group[:-1]]] = True
    return out
