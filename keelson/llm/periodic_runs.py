"""Periodic runs of words: stretches in which the same few words come again and again.

A run is a stretch of words with smallest period q, words q apart being equal, that no
neighbouring word extends, at least ``LEAST`` words and three periods long. Runs are found on
a grammar of the text. Re-Pair replaces repeated pairs of symbols by new ones until nothing
repeats, and what is left is paired up in order, so that one symbol stands for each stretch of
text. Every run then crosses the middle of some symbol that holds all of it. Such runs are
looked for once for each symbol, however often it occurs, and carried over to all places where
it was made; those that go on beyond a symbol merge with the longer ones found above it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from keelson.llm.words import column_function, mixed, split_words

#: Words in the shortest run, and in the stretches that come again wherever a run is.
LEAST = 24
GRAM = LEAST // 3
RUNS = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


class Nodes(NamedTuple):
    """Places of grammar symbols: the ``symbol``, where it starts, and how long it and its left part are."""

    symbol: np.ndarray
    start: np.ndarray
    size: np.ndarray
    left: np.ndarray


def recurring(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of texts that can hold runs.

    From every word of a run but the last few, the next ``GRAM`` words come again in the same
    text, a period later or before. Stretches of such words hold all runs whole.
    """
    count = len(codes) - GRAM + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashed = np.zeros(count, np.uint64)
    for k in range(GRAM):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + count].astype(np.uint64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    hashed = mixed(mixed(hashed) + text[:count].astype(np.uint64))
    order = np.argsort(hashed)
    same = hashed[order[1:]] == hashed[order[:-1]]
    again = np.zeros(count + 2, np.int8)  # with a place free at either end
    again[order[1:][same] + 1] = again[order[:-1][same] + 1] = 1
    again[1:-1][text[:count] != text[GRAM - 1 :]] = 0
    edges = np.diff(again)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + GRAM - 1
    long = ends - starts >= LEAST
    return starts[long], ends[long]


def grammar(words: np.ndarray, last: np.ndarray) -> Nodes:
    """Symbols of at least ``LEAST`` words of a grammar of stretches of words, whose ``last`` words are marked."""
    symbols, last = words.astype(np.int64), last.copy()
    starts, sizes = np.arange(len(words)), np.ones(len(words), np.int64)
    fresh = int(symbols.max(initial=0)) + 1
    nodes, repeats = [], True
    while not last.all():
        if repeats:
            at, made = _repeated_pairs(symbols, last, fresh)
            repeats = len(at) * 50 > len(symbols)
        if not repeats:  # each pair of neighbours is a symbol of its own
            first = np.flatnonzero(np.concatenate([[True], last[:-1]]))
            place = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
            at = np.flatnonzero((place % 2 == 0) & ~last)
            made = np.arange(len(at))
        symbols[at] = fresh + made
        fresh += int(made.max()) + 1
        left = sizes[at]
        sizes[at] += sizes[at + 1]
        last[at] = last[at + 1]
        long = sizes[at] >= LEAST
        nodes.append(Nodes(*(x[long] for x in (symbols[at], starts[at], sizes[at], left))))
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, starts, sizes, last = symbols[kept], starts[kept], sizes[kept], last[kept]
    return Nodes(*(np.concatenate(x) for x in zip(*nodes))) if nodes else Nodes(*[np.zeros(0, np.int64)] * 4)


def _repeated_pairs(symbols: np.ndarray, last: np.ndarray, fresh: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to replace pairs of symbols in one step, and the number of each one's pair.

    Of overlapping pairs the most frequent one is replaced, and every second one where a
    pair overlaps itself; pairs that are left with a single place are not.
    """
    pairs = np.where(last[:-1], -1, symbols[:-1] * fresh + symbols[1:])
    distinct, where, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((mixed(distinct.astype(np.uint64)), counts))] = np.arange(len(distinct))
    rank[(counts < 2) | (distinct < 0)] = -1
    rank = rank[where]
    starts = np.flatnonzero(np.diff(rank, prepend=-2))
    own = np.concatenate([[-1], rank[starts], [-1]])
    best = (own[1:-1] > own[:-2]) & (own[1:-1] > own[2:])
    lengths = np.diff(np.append(starts, len(rank)))
    place = np.arange(len(rank)) - np.repeat(starts, lengths)
    at = np.flatnonzero(np.repeat(best, lengths) & (place % 2 == 0))
    _, where, counts = np.unique(where[at], return_inverse=True, return_counts=True)
    several = counts[where] > 1
    return at[several], (np.cumsum(counts > 1) - 1)[where[several]]


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many first items two arrays share."""
    start, step, size = 0, 32, min(len(a), len(b))
    while start < size:
        stop = min(start + step, size)
        differ = a[start:stop] != b[start:stop]
        first = int(differ.argmax())
        if differ[first]:
            return start + first
        start, step = stop, step * 4
    return size


def runs_across(words: np.ndarray, middle: int) -> list[tuple[int, int, int]]:
    """Start, end and period of the runs in ``words`` around ``middle``.

    One side of the middle has half of a run, one and a half periods or more. So the words
    next to the middle come again on that side a period away, for half a period at least.
    """
    found: dict[tuple[int, int], int] = {}
    for turned in (False, True):
        side, at = (words[::-1], len(words) - middle) if turned else (words, middle)
        most = min(len(side) // 3, (len(side) - at) * 2 // 3)
        periods = np.flatnonzero(side[at + 1 : at + 1 + most] == side[at]) + 1 if most > 0 else np.zeros(0, np.int64)
        for k in range(1, GRAM):
            short, long = periods[periods <= 2 * k], periods[periods > 2 * k]
            if len(long) < 3:
                break
            periods = np.concatenate([short, long[side[at + k + long] == side[at + k]]])
        known: list[tuple[int, int]] = []
        for period in periods.tolist():
            if any(period % shorter == 0 and 3 * period <= size for shorter, size in known):
                continue  # the same run
            after = _alike(side[at:], side[at + period :])
            before = _alike(side[:at][::-1], side[: at + period][::-1])
            size = before + period + after
            if size >= max(LEAST, 3 * period):
                known.append((period, size))
                start = at - before
                span = (len(side) - start - size, len(side) - start) if turned else (start, start + size)
                found[span] = min(period, found.get(span, period))
    return [(*span, period) for span, period in found.items()]


def find_runs(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start (in all words), end and period of every run in texts of numbered words, by start and period."""
    begins, ends = recurring(codes, offsets)
    sizes = ends - begins
    if not len(sizes):
        return np.zeros((0, 3), np.int64)
    stops = np.cumsum(sizes)
    origin = begins - stops + sizes  # from a place in the stretches to one in the texts
    words = codes[np.repeat(origin, sizes) + np.arange(stops[-1])]
    last = np.zeros(len(words), bool)
    last[stops - 1] = True
    nodes = grammar(words, last)
    order = np.argsort(nodes.symbol, kind="stable")
    firsts = np.flatnonzero(np.diff(nodes.symbol[order], prepend=-1))
    found = []
    for places in np.split(nodes.start[order], firsts[1:]) if len(order) else []:
        node = order[firsts[len(found)]]
        start = places[0]
        own = runs_across(words[start : start + nodes.size[node]], int(nodes.left[node]))
        found.append((np.array(own, np.int64).reshape(-1, 1, 3) + np.stack([places, places, 0 * places], 1)).reshape(-1, 3))
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    whole: list[list[int]] = []
    for start, end, period in runs.tolist():
        if whole and whole[-1][2] == period and start + period <= whole[-1][1]:
            whole[-1][1] = max(whole[-1][1], end)  # parts of one run
        else:
            whole.append([start, end, period])
    runs = np.array(whole, np.int64).reshape(-1, 3)
    runs[:, :2] += origin[np.searchsorted(stops, runs[:, 0], "right")][:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of(texts: pa.Array) -> pa.Array:
    """The runs of each text, and its words without their repetitions, as ``RUNS``."""
    offsets, codes, distinct = split_words(texts)
    runs = find_runs(codes, offsets)
    text = np.searchsorted(offsets, runs[:, 0], "right") - 1
    fields = [pa.array(x) for x in (runs[:, 0] - offsets[text], runs[:, 1] - runs[:, 0], runs[:, 2])]
    listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    change = np.zeros(len(codes) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    ends = np.append(0, np.cumsum(kept))[offsets]
    words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), distinct.take(pa.array(codes[kept])))
    return pa.StructArray.from_arrays([listed, pc.binary_join(words, " ")], ["runs", "collapsed"])


def with_runs(docs: DataFrame) -> DataFrame:
    """Add the periodic runs of each text and the text without them.

    ``runs`` has the first word's number (from 0), the words and the period of every run, by
    start, then period. ``collapsed`` has the words joined by single spaces, with only the
    first period of each run. Both take the place of columns of those names. A null or empty
    text has no runs and collapses to an empty one; repeated rows are treated alike.
    """
    found = docs.drop("runs", "collapsed").withColumn("_runs", column_function(runs_of, RUNS)("text"))
    return found.select(*[c for c in found.columns if c != "_runs"], "_runs.runs", "_runs.collapsed")
