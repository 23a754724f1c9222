"""Sorting all suffixes of a byte string by induction, with queues that spill to disk.

Suffixes are sorted in the usual way of induced sorting: those that start a
rising run (after a fall) are sorted first, and every other suffix gets its
place when the one behind it is taken from its queue.  There is one queue for
each first byte; beyond a given number of waiting entries a queue's contents go
to a temporary file that exists only while the task runs.
"""

from __future__ import annotations

import tempfile

import numpy as np

BYTES = 257  # each byte plus one, and 0 for the end


class Queues:
    """First-in, first-out queues of suffix positions, one for each first byte."""

    def __init__(self, in_memory: int):
        self.parts: list[list] = [[] for _ in range(BYTES)]
        self.waiting, self.in_memory, self.file = 0, in_memory, None

    def push(self, heads: np.ndarray, positions: np.ndarray):
        """Append each position to the queue of its head, in the given order."""
        order = np.argsort(heads, kind="stable")
        heads, positions = heads[order], positions[order]
        starts = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])) if len(heads) else heads
        for start, end in zip(starts, np.append(starts[1:], len(heads))):
            self.parts[heads[start]].append(positions[start:end].copy())
        self.waiting += len(positions)
        if self.waiting > self.in_memory:
            self.spill()

    def spill(self):
        self.file = self.file or tempfile.TemporaryFile()
        for parts in self.parts:
            for i, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    at = self.file.seek(0, 2)
                    part.tofile(self.file)
                    parts[i] = (at, len(part))
        self.waiting = 0

    def take(self, head: int) -> np.ndarray:
        parts, self.parts[head] = self.parts[head], []
        loaded = []
        for part in parts:
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.fromfile(self.file, np.int64, part[1])
            else:
                self.waiting -= len(part)
            loaded.append(part)
        return np.concatenate(loaded) if loaded else np.zeros(0, np.int64)


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one that starts a byte later; the end counts as rising."""
    change = np.sign(text[1:].astype(np.int32) - text[:-1])
    nearest = np.minimum.accumulate(np.where(change != 0, np.arange(len(change)), len(change))[::-1])[::-1]
    return np.append(np.append(change, -1)[nearest] > 0, True)


def induce(text: np.ndarray, rises: np.ndarray, seeds: np.ndarray, in_memory: int) -> np.ndarray:
    """All suffixes in order, given the starts of rising runs (``seeds``) in order within each first byte."""
    falling, up, runs = Queues(in_memory), Queues(in_memory), Queues(in_memory)
    runs.push(text[seeds], seeds)
    falls: list[np.ndarray] = []

    def before(positions: np.ndarray, rise: bool) -> np.ndarray:
        p = positions[positions > 0] - 1
        return p[rises[p] == rise]
    for head in range(BYTES):
        done, batch = [], falling.take(head)
        while len(batch):
            done.append(batch)
            p = before(batch, False)
            same = text[p] == head
            falling.push(text[p[~same]], p[~same])
            batch = p[same]
        p = before(runs.take(head), False)
        falling.push(text[p], p)
        falls.append(np.concatenate(done) if done else np.zeros(0, np.int64))
    ordered: list[np.ndarray] = []
    for head in range(BYTES - 1, -1, -1):
        done, batch = [], up.take(head)
        while len(batch):
            done.append(batch)
            p = before(batch, True)
            same = text[p] == head
            up.push(text[p[~same]], p[~same])
            batch = p[same]
        p = before(falls[head][::-1], True)
        up.push(text[p], p)
        if done:
            ordered.append(np.concatenate(done))
        ordered.append(falls[head][::-1])
    return np.concatenate([*ordered, [len(text) - 1]])[::-1]


def suffix_order(data: np.ndarray, depth: int, in_memory: int = 1 << 24) -> np.ndarray:
    """Starts of all suffixes of the bytes ``data``, sorted by at least their first ``depth`` bytes."""
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    rises = rising(text)
    seeds = np.flatnonzero(rises[1:] & ~rises[:-1]) + 1
    # Sort the stretches between seeds, and name each by its rank among different ones.
    first = induce(text, rises, seeds, in_memory)
    is_seed = np.zeros(len(text), bool)
    is_seed[seeds] = True
    stretches = first[is_seed[first]]
    number = np.cumsum(is_seed) - 1
    ends = np.append(seeds[1:], len(text) - 1)
    length = (ends - seeds + 1)[number[stretches]]
    new = np.ones(len(stretches), bool)
    same = np.flatnonzero(length[1:] == length[:-1]) + 1
    k = 0
    while len(same):  # compare neighbours byte by byte, as long as they agree
        over = k >= length[same]
        new[same[over]] = False
        same = same[~over]
        same = same[text[stretches[same] + k] == text[stretches[same - 1] + k]]
        k += 1
    names = np.empty(len(seeds), np.int64)
    names[number[stretches]] = np.cumsum(new)
    # Ranks of one, two, four ... stretches together; each has two bytes at least.
    reach = 1
    while len(names) and 2 * reach <= 2 * depth and names.max() < len(names):
        pairs = names * (len(names) + 1) + np.append(names[reach:], np.zeros(min(reach, len(names)), np.int64))
        names = np.unique(pairs, return_inverse=True)[1] + 1
        reach *= 2
    return induce(text, rises, seeds[np.argsort(names, kind="stable")], in_memory)


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``starts`` (true or false for each byte) begin ``length`` bytes that also begin at another start."""
    order = suffix_order(data, length)[1:]  # without the empty suffix
    order = order[starts[order]]
    a, b = order[:-1], order[1:]
    if length >= 8:  # compare eight bytes at a time, the last ones first: they differ soonest
        units = np.zeros(max(len(data) - 7, 0), np.uint64)
        for k in range(8):
            units |= data[k:len(data) - 7 + k].astype(np.uint64) << np.uint64(8 * k)
        steps = (length - 8, *range(0, length - 8, 8))
    else:
        units, steps = data, range(length)
    for k in steps:
        same = units[a + k] == units[b + k]
        if not same.all():
            a, b = a[same], b[same]
    found = np.zeros(len(data), bool)
    found[a] = found[b] = True
    return found
