"""Toxicity scores by a linear classifier over character n-grams scaled by naive Bayes.

Each distinct word of a document adds its character n-grams. An n-gram's count is scaled by
the log ratio of how often toxic and other documents hold it, and a logistic regression
weighs the scaled counts. The weights of a word's n-grams add up, so a document's score is a
sum over its distinct words: one insult counts in full, however long the text around it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.words import TRAINING_BYTES, character_ngrams, column_function, distinct, slices, split_words, strings, sums_by_text

BITS = 20
LENGTHS = range(3, 6)


class ToxicityModel(NamedTuple):
    """Weight of each hashed n-gram, and the constant of the linear score."""

    weights: np.ndarray
    constant: float


def distinct_by_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Each text's distinct words: offsets by text, word numbers, and the lower-case words."""
    words = split_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    size = max(len(words.distinct), 1)
    pairs = distinct(text * size + words.codes)
    offsets = np.searchsorted(pairs // size, np.arange(len(texts) + 1))
    return offsets, pairs % size, [word.lower() for word in strings(words.distinct)]


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hashed n-gram and how many distinct words of the text hold it, for every pair of them."""
    offsets, codes, words = distinct_by_text(texts)
    grams = [np.stack([word, hashed.astype(np.int64)]) for word, hashed in character_ngrams(words, LENGTHS, BITS)]
    word, hashed = np.concatenate([np.zeros((2, 0), np.int64), *grams], axis=1)
    order = np.argsort(word, kind="stable")
    hashed, starts = hashed[order], np.searchsorted(word[order], np.arange(len(words) + 1))
    lengths = np.diff(starts)[codes]
    at = np.repeat(starts[:-1][codes] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(offsets)), lengths)
    pairs = np.sort(text << BITS | hashed[at])
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    counts = np.diff(first, append=len(pairs))
    return (pairs[first] >> BITS).astype(np.int32), (pairs[first] & (1 << BITS) - 1).astype(np.int32), counts.astype(np.int32)


def train(texts: list[str], toxic: list[int], least: int = 5, smoothing: float = 1.0, certainty: float = 3.0, strength: float = 1.0, steps: int = 200, rate: float = 0.05) -> ToxicityModel:
    """Fit the classifier to labelled texts.

    N-grams of fewer than ``least`` texts are left out; ``strength`` is that of the L2
    penalty. Without texts of both labels the model gives every text the same score: the
    share of toxic ones among the labelled, a half if there are none.
    """
    label = np.asarray(toxic, np.float64)
    if not 0 < label.sum() < len(label):
        share = float(np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99))
        return ToxicityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    counted, before = [], 0
    for part in slices(pa.array(texts, pa.string()), TRAINING_BYTES):
        text, feature, counts = ngram_counts(part)
        counted.append((text + before, feature, counts))
        before += len(part)
    text, feature, counts = (np.concatenate(x) for x in zip(*counted))

    held = np.bincount(feature, minlength=1 << BITS)
    bad = np.bincount(feature[(label > 0)[text]], minlength=1 << BITS)
    bad, good = bad + smoothing, held - bad + smoothing
    odds = float(np.log(label.mean() / (1 - label.mean())))
    ratio = np.log(bad / good) - odds
    ratio = np.sign(ratio) * np.maximum(np.abs(ratio) - certainty * np.sqrt(1 / bad + 1 / good), 0) * (held >= least)
    kept = (ratio != 0)[feature]
    features, feature = np.unique(feature[kept], return_inverse=True)
    text, ratio, counts = text[kept], ratio[features], counts[kept]
    values = counts * ratio[feature]
    weights, constant = np.zeros(len(features)), odds
    moment, spread = np.zeros(len(features)), np.zeros(len(features))
    for step in range(1, steps + 1):
        score = np.bincount(text, values * weights[feature], len(label)) + constant
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - label
        slope = np.bincount(feature, values * error[text], len(features)) + strength * weights
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1)
        constant -= 0.5 * error.mean()
    table = np.zeros(1 << BITS, np.float32)
    table[features] = weights * ratio
    return ToxicityModel(table, constant)


def scores(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; a null or empty text has the constant's."""
    offsets, codes, words = distinct_by_text(texts)
    by_word = np.zeros(len(words))
    for word, hashed in character_ngrams(words, LENGTHS, BITS) if words else ():
        by_word += np.bincount(word, model.weights[hashed], len(words))[: len(words)]
    return 1 / (1 + np.exp(-np.clip(sums_by_text(by_word[codes], offsets) + model.constant, -30, 30)))


def with_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add column ``into``, the probability that the whole text is toxic, in place of any column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.withColumn(into, column_function(lambda texts: pa.array(scores(shared.value, texts)), "double")("text"))
