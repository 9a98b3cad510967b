"""Words of whole texts as arrays.

Texts repeat their words, so the operators split a slice of texts once, do their work on each
distinct word of the slice, and carry the results back to the texts by position.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Text bytes worked on at a time; one longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
#: The same while a model is trained, when every n-gram of every text is held.
TRAINING_BYTES = 1 << 19


class Words(NamedTuple):
    """Words of some texts: those of text i are ``codes[offsets[i]:offsets[i + 1]]``, numbers of ``distinct``."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut an array of texts into parts of about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def column_function(work: Callable[[pa.Array], pa.Array], returns: str) -> Callable[..., Column]:
    """A column function that runs ``work`` on slices of a text column.

    Whole texts are long rows, so a session that still has Spark's default of 10,000 rows in
    an Arrow batch is set to 1,000: each batch is held by the executor and by Python at once.
    Spark is told that results may differ between calls, or else it would run the work a
    second time for filters on the column.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_ROWS) == "10000":
        conf.set(BATCH_ROWS, "1000")

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([work(part) for part in slices(batch)]) if len(batch) else work(batch)
            pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returns).asNondeterministic()


def split_words(texts: pa.Array) -> Words:
    """Split texts at runs of ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = lists.flatten().dictionary_encode()
    codes, distinct = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    empty = pc.index(distinct, "").as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty word there
        full = codes != empty
        offsets = np.concatenate([[0], np.cumsum(full)])[offsets]
        codes = codes[full]
    return Words(offsets, codes, distinct)


def strings(array: pa.Array) -> list[str]:
    """The strings of an array, faster than to_pylist for large arrays."""
    return array.to_numpy(zero_copy_only=False).tolist()


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Ascending distinct numbers; sorting beats np.unique's hashing on millions of them."""
    numbers = np.sort(numbers)
    return numbers[np.concatenate([[True], numbers[1:] != numbers[:-1]])[: len(numbers)]]


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one for each word) over each text; texts without words get 0."""
    out = np.zeros(len(offsets) - 1)
    full = np.flatnonzero(np.diff(offsets))
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], dtype=np.float64)
    return out


def characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words with one space before, between and after them, and the word that each position belongs to.

    A space belongs to the word after it.
    """
    points = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    return points, np.cumsum(points == 32) - 1


def character_ngrams(words: list[str], lengths: range, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed character n-grams of each word with a space at either end.

    Yields, for each length, the word numbers (ascending) and the n-grams' hashes of ``bits`` bits.
    """
    points, word = characters(words)
    hashed = np.zeros(len(points), np.uint64)
    for n in range(1, lengths.stop):
        width = len(points) - n + 1
        if width <= 0:
            return
        hashed = hashed[:width] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1 :].astype(np.uint64) + np.uint64(n)
        if n in lengths:
            inside = word[max(n - 2, 0) : max(n - 2, 0) + width] == word[:width]
            yield word[:width][inside], mixed(hashed[inside]) >> np.uint64(64 - bits)


def mixed(hashed: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64-bit numbers."""
    hashed = (hashed ^ (hashed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashed = (hashed ^ (hashed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashed ^ (hashed >> np.uint64(31))
