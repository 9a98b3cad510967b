"""Quality scores by supervised subword embeddings.

Every word adds a hashed vector of its own and one for each of its character n-grams. The
mean of a document's vectors goes through a softmax output; vectors and output are learned
together by stochastic gradient descent. A word that repeats the word before it is read as a
ditto mark, so that stuttering text looks alike whatever word it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.words import TRAINING_BYTES, character_ngrams, column_function, mixed, slices, split_words, strings, sums_by_text

BITS = 18
LENGTHS = range(2, 5)
DITTO = "〃"


class QualityModel(NamedTuple):
    """What each hashed feature's vector adds to the good output over the bad one, and the constant of that difference."""

    parts: np.ndarray
    constant: float


def read_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Offsets by text, word numbers with ditto marks, and the distinct words."""
    offsets, codes, distinct = split_words(texts)
    words = strings(distinct) + [DITTO]
    again = np.flatnonzero(codes[1:] == codes[:-1]) + 1
    starts = np.zeros(len(codes) + 1, bool)
    starts[offsets[:-1]] = True
    codes = codes.copy()
    codes[again[~starts[again]]] = len(words) - 1
    return offsets, codes, words


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashed features: the n-grams of each word, and the word itself."""
    pairs = list(character_ngrams(words, LENGTHS, BITS))
    whole = np.zeros(len(words), np.uint64)
    for word, hashed in pairs:
        whole += np.bincount(word, hashed, len(words))[: len(words)].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    pairs.append((np.arange(len(words)), mixed(whole) >> np.uint64(64 - BITS)))
    return np.concatenate([w for w, _ in pairs]), np.concatenate([h.astype(np.int64) for _, h in pairs])


def feature_shares(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct features of each text, and the share that each has of them all."""
    offsets, codes, words = read_words(texts)
    word, hashed = features(words)
    order = np.argsort(word, kind="stable")
    hashed, starts = hashed[order], np.searchsorted(word[order], np.arange(len(words) + 1))
    for start, stop in zip(offsets, offsets[1:]):
        own, times = np.unique(codes[start:stop], return_counts=True)
        lengths = starts[own + 1] - starts[own]
        at = np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        found, where = np.unique(hashed[at], return_inverse=True)
        counts = np.bincount(where, np.repeat(times, lengths), len(found))
        yield found.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def train(texts: list[str], good: list[int], size: int = 12, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn vectors of ``size`` numbers from labelled texts.

    Without texts of both labels every text gets the share of good ones, a half if none is labelled.
    """
    label = np.asarray(good, np.int64)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << BITS, size)).astype(np.float32)
    output = np.zeros((size, 2), np.float32)
    share = (label.sum() + 1) / (len(label) + 2)
    constants = np.log([1 - share, share]).astype(np.float32)
    if not 0 < label.sum() < len(label):
        return QualityModel(np.zeros(1 << BITS, np.float32), float(constants[1] - constants[0]))
    examples, before = [], 0
    for part in slices(pa.array(texts, pa.string()), TRAINING_BYTES):
        examples += [(*found, k) for found, k in zip(feature_shares(part), label[before:]) if len(found[0])]
        before += len(part)
    for step in range(epochs * len(examples)):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        found, shares, k = examples[order[step % len(examples)]]
        mean = shares @ vectors[found]
        chance = np.exp(mean @ output + constants)
        error = chance / chance.sum()
        error[k] -= 1
        speed = np.float32(rate * (1 - step / (epochs * len(examples))))
        slope = output @ error
        output -= speed * np.outer(mean, error)
        constants -= speed * np.float32(0.1) * error
        vectors[found] -= speed * np.outer(shares * np.float32(len(found) ** 0.5), slope)
    # The outputs are linear in the mean vector, so each vector's part of them can be worked out now.
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(constants[1] - constants[0]))


def scores(model: QualityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each text is good; a null or empty text has the constant's."""
    offsets, codes, words = read_words(texts)
    word, hashed = features(words)
    sums = np.bincount(word, model.parts[hashed], len(words))
    sizes = np.bincount(word, minlength=len(words))
    mean = sums_by_text(sums[codes], offsets) / np.maximum(sums_by_text(sizes[codes], offsets), 1)
    return 1 / (1 + np.exp(-np.clip(mean + model.constant, -30, 30)))


def with_quality(docs: DataFrame, model: QualityModel, into: str = "quality") -> DataFrame:
    """Add column ``into``, the probability that the whole text is good, in place of any column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(into, column_function(lambda texts: pa.array(scores(shared.value, texts)), "double")("text"))
