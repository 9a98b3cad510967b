"""Pack tokenized documents into sequences of a fixed length.

How documents can share sequences depends only on how many pieces there are of each length,
and there are no more lengths than tokens in a sequence. So Spark counts the pieces by
length, bin completion packs that small table, and Spark then gives each piece its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.encoder import Encoder
from keelson.llm.words import column_function
from keelson.session import run_folder

#: Id that ends each document.
END = 2
PIECES = "array<struct<piece: int, start: bigint, length: int, ids: binary>>"
#: Into how many parts the pieces of one length are dealt, so that no task ranks all of them.
PARTS = 256


def pieces_of(texts: pa.Array, encoder: Encoder, length: int) -> pa.Array:
    """The pieces of each text, as ``PIECES``."""
    ends, numbers, starts, lengths, ids = [0], [], [], [], []
    for own in encoder.texts(texts):
        own = np.append(own, np.uint32(END))
        start, stop = 0, (len(own) - 1) % length + 1
        while start < len(own):
            numbers.append(len(numbers) - ends[-1])
            starts.append(start)
            lengths.append(stop - start)
            ids.append(own[start:stop].astype("<u4").tobytes())
            start, stop = stop, stop + length
        ends.append(len(numbers))
    fields = [pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int32()), pa.array(ids, pa.binary())]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids"]))


def tokenized(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Cut every document into pieces of at most ``length`` tokens.

    ``tokenizer`` is the path of a tokenizer's JSON description. The columns of ``docs`` but
    ``text`` stay; ``piece`` (from 0), ``start`` (tokens of the document before the piece),
    ``length`` and ``ids`` (little-endian unsigned 32-bit token ids) take the place of any
    columns of those names. A null text is empty and still has its end token. Only the first
    piece may be shorter than ``length``.
    """
    with open(tokenizer, encoding="utf-8") as file:
        description = docs.sparkSession.sparkContext.broadcast(file.read())
    encoders: list[Encoder] = []

    def cut(texts: pa.Array) -> pa.Array:
        if not encoders:
            encoders.append(Encoder(description.value))
        return pieces_of(texts, encoders[0], length)

    kept = [c for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    return docs.select(*kept, F.inline(column_function(cut, PIECES)("text")))


class Run(NamedTuple):
    """Pieces of one length that lie alike: ``each`` of them from ``offset`` on, in sequences from ``first`` on."""

    length: int
    rank: int
    each: int
    first: int
    offset: int


def fewest(counts: np.ndarray) -> int:
    """A number of sequences that no packing can beat, from the pieces that cannot share one."""
    room = len(counts) - 1
    sizes = np.arange(room + 1)
    words = counts * sizes
    half = room // 2
    best = -(-int(words.sum()) // room)
    for small in range(1, half + 1):
        alone, large = counts[room - small + 1 :].sum(), counts[half + 1 : room - small + 1].sum()
        free = large * room - words[half + 1 : room - small + 1].sum()
        best = max(best, int(alone + large + max(0, -(-(words[small : half + 1].sum() - free) // room))))
    return best


def fillings(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Undominated ways to fill a sequence around the largest piece: tokens wasted, and pieces by length.

    A filling is dominated if a larger piece that is left could take the place of one of its
    own, so each starts with some piece and goes on with the largest that still fit. The
    least waste comes first; one without waste dominates all that start with a smaller piece.
    """
    room = len(counts) - 1
    left = np.flatnonzero(counts)
    largest = int(left[-1])
    fits = np.maximum.accumulate(np.where(counts > 0, np.arange(room + 1), 0)).tolist()
    found = []
    for start in left[: np.searchsorted(left, room - largest, "right")][::-1].tolist() or [0]:
        free, taken, piece, most = room - largest, {largest: 1}, start, 1
        while piece:
            times = min(int(counts[piece]) - taken.get(piece, 0), free // piece, most)
            if times:
                taken[piece] = taken.get(piece, 0) + times
                free -= piece * times
            piece, most = fits[free if most == 1 else min(free, piece - 1)], room
        found.append((free, taken))
        if not free:
            break
    return sorted(found, key=lambda x: x[0])


def complete_bins(counts: np.ndarray, branches: int = 3, steps: int = 4_000) -> list[tuple[dict[int, int], int]]:
    """Pack pieces, of which there are ``counts[n]`` with n tokens, into as few sequences as it can.

    Returns fillings (how many pieces of each length) and how many sequences are filled so.
    Branch and bound over the fillings around the largest piece left: the best fit is
    followed first, so the first full packing is the best-fit one; others are tried while
    their waste can still save a sequence, for at most ``steps`` fillings after the first.
    """
    room = len(counts) - 1
    total = int((counts * np.arange(room + 1)).sum())
    bound = fewest(counts)
    best: list[tuple[dict[int, int], int]] = []
    least, chosen, taken = None, [], 0
    open_ = [(counts, iter(fillings(counts)[:branches]), 0, 0)] if total else []
    while open_ and (least is None or least > bound and taken < steps):
        left, options, used, waste = open_[-1]
        free, filling = next(options, (0, None))
        if filling is None:
            open_.pop()
            continue
        times = min(int(left[piece]) // each for piece, each in filling.items())
        used, waste = used + times, waste + free * times
        if least is not None and waste > (least - 1) * room - total:
            continue
        taken += least is not None
        left = left.copy()
        for piece, each in filling.items():
            left[piece] -= each * times
        chosen[len(open_) - 1 :] = [(filling, times)]
        if left.any():
            open_.append((left, iter(fillings(left)[:branches]), used, waste))
        elif least is None or used < least:
            best, least = list(chosen), used
    return best


def runs(packing: list[tuple[dict[int, int], int]]) -> list[Run]:
    """Where the pieces of each length go, in the order of their rank from 0."""
    found, ranks, first = [], {}, 0
    for filling, times in packing:
        offset = 0
        for piece, each in sorted(filling.items(), reverse=True):
            found.append(Run(piece, ranks.get(piece, 0), each, first, offset))
            ranks[piece] = ranks.get(piece, 0) + each * times
            offset += piece * each
        first += times
    return sorted(found)


def pack(pieces: DataFrame, length: int, seed: int = 7) -> DataFrame:
    """Give each row of ``pieces``, which is ``length`` tokens long (1 to ``length``), its place.

    Adds ``sequence_id`` and ``offset`` (tokens before the piece in its sequence), in place
    of columns of those names. The pieces are first written below the shared folder, so that
    what made them runs once.
    """
    part = F.floor(F.rand(seed) * PARTS).cast("int")
    folder = run_folder(pieces.sparkSession, "pieces")
    pieces.drop("sequence_id", "offset").withColumn("_part", part).write.parquet(folder)
    saved = pieces.sparkSession.read.parquet(folder)

    by_part = saved.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_count"))
    counts = np.zeros(length + 1, np.int64)
    for own, count in by_part.groupBy("length").agg(F.sum("_count")).collect():  # a row for each length
        counts[own] = count
    plan = runs(complete_bins(counts))
    shared = pieces.sparkSession.sparkContext.broadcast(np.array(plan, np.int64).reshape(-1, len(Run._fields)))

    def place(keys: pa.Array) -> pa.Array:
        own, rank = (x.to_numpy().astype(np.int64) for x in keys.flatten())
        table = shared.value
        row = table[np.searchsorted(table[:, 0] << 40 | table[:, 1], own << 40 | rank, "right") - 1]
        sequence, slot = np.divmod(rank - row[:, 1], np.maximum(row[:, 2], 1))
        return pa.StructArray.from_arrays([pa.array(row[:, 3] + sequence), pa.array(row[:, 4] + slot * own)], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_part")
    starts = by_part.select("length", "_part", (F.sum("_count").over(before) - F.col("_count")).alias("_start"))
    within = Window.partitionBy("length", "_part").orderBy(F.lit(0))
    ranked = saved.withColumn("_rank", F.row_number().over(within)).join(starts, ["length", "_part"])
    placed = ranked.withColumn("_place", F.arrow_udf(place, "sequence_id bigint, offset bigint")(F.struct("length", F.col("_rank") + F.col("_start") - 1)))
    return placed.select(*[c for c in saved.columns if c != "_part"], "_place.sequence_id", "_place.offset")
