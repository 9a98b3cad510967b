"""Language identification by character language models.

Each language has an interpolated Kneser-Ney model of the characters of its words. A text
belongs to the language whose model needs the fewest nats a character to encode it, and is
rejected where even that is far more than texts of the language need.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.words import characters, column_function, mixed, split_words, strings, sums_by_text

ORDER = 5
UNDETERMINED = "und"


class Grams(NamedTuple):
    """N-grams of one length by ascending hash, and the log probability of their last character in each language."""

    hashes: np.ndarray
    logs: np.ndarray


class LanguageModel(NamedTuple):
    """``grams`` and the log back-off weights ``backoff`` of their contexts, by length from 1.

    ``usual`` and ``spread`` are the nats a character that a language's own texts need, and
    their deviation for one character; ``sharpness`` turns cross-entropies into probabilities,
    and texts more than ``furthest`` deviations above the usual are rejected.
    """

    languages: list[str]
    grams: list[Grams]
    backoff: list[Grams]
    unseen: float
    usual: np.ndarray
    spread: np.ndarray
    sharpness: float
    furthest: float


def letters_only(words: list[str]) -> list[str]:
    """Lower-case words without digits, punctuation and signs."""
    points = np.frombuffer("\n".join(words).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    present = np.flatnonzero(np.bincount(points)) if len(points) else points
    kept = np.zeros(int(present[-1]) + 1 if len(present) else 1, bool)
    kept[[c for c in present.tolist() if c == 10 or unicodedata.category(chr(c))[0] in "LM"]] = True
    return points[kept[points]].tobytes().decode("utf-32-le", "surrogatepass").split("\n") if words else []


def hashes(words: list[str]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Of each position: its word, how many characters of the word stand before it, and the hashes of the
    n-grams that end there, by length from 1. Words are read with the space before and after them."""
    points, word = characters(words)
    here = np.arange(len(points))
    space = points == 32
    before = here - np.maximum.accumulate(np.where(space, here, 0))
    before[1:][space[1:]] = before[:-1][space[1:]] + 1  # a space ends the word before it
    word = np.where(space, word - 1, word)
    found, power = [], np.ones(1, np.uint64)
    total = np.zeros(len(points), np.uint64)
    codes = mixed(points.astype(np.uint64) + np.uint64(1))
    for n in range(ORDER):
        total = total.copy()
        total[n:] += codes[: len(points) - n] * power
        power = power * np.uint64(0xD6E8FEB86659FD93)
        found.append(total)
    return word, before, [mixed(h + np.uint64(n)) for n, h in enumerate(found)]


def lookup(grams: Grams, wanted: np.ndarray) -> np.ndarray:
    """Row of each wanted hash, -1 where it is missing."""
    if not len(grams.hashes):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(grams.hashes, wanted), len(grams.hashes) - 1)
    return np.where(grams.hashes[at] == wanted, at, -1)


def train(texts: list[str], langs: list[str], held: int = 5) -> LanguageModel:
    """Learn the languages of labelled texts; every ``held``-th text of each calibrates rejection instead."""
    languages = sorted(set(langs))
    grams = [Grams(np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32)) for _ in range(ORDER)]
    backoff = [Grams(np.zeros(0, np.uint64), np.zeros((0, len(languages)), np.float32)) for _ in range(ORDER)]
    model = LanguageModel(languages, grams, backoff, np.log(1e-4), np.zeros(len(languages)), np.ones(len(languages)), 1.0, np.inf)
    if not languages:
        return model
    numbers = {lang: [i for i, x in enumerate(langs) if x == lang] for lang in languages}
    kept = {lang: [i for k, i in enumerate(own) if len(own) < held or k % held] for lang, own in numbers.items()}
    _count(model, [[texts[i] for i in kept[lang]] for lang in languages])

    rest = [(languages.index(lang), i) for lang in languages for i in sorted({*numbers[lang]} - {*kept[lang]})]
    nats, sizes = cross_entropy(model, pa.array([texts[i] for _, i in rest], pa.string()))
    true = np.array([k for k, _ in rest], np.int64)
    full = sizes > 0
    nats, sizes, true = nats[full], sizes[full], true[full]
    if not len(true):
        return model
    own = nats[np.arange(len(true)), true]
    for k in range(len(languages)):
        if (at := true == k).any():
            model.usual[k] = np.average(own[at], weights=sizes[at])
            model.spread[k] = max(0.1, np.sqrt(np.mean((own[at] - model.usual[k]) ** 2 * sizes[at])))
    far = deviations(model, own, sizes, true)
    tries = np.array([0.02, 0.05, 0.1, 0.2, 0.4, 0.7, 1.0])
    loss = [-np.mean(np.log(chances(nats, sizes, s)[np.arange(len(true)), true] + 1e-12)) for s in tries]
    return model._replace(sharpness=float(tries[np.argmin(loss)]), furthest=float(max(6.0, 2 * far.max())))


def _count(model: LanguageModel, texts: list[list[str]]) -> None:
    """Fill the model's tables from the texts of each language."""
    counted = []
    for own in texts:
        split = split_words(pa.array(own, pa.string()))
        times = np.bincount(split.codes, minlength=len(split.distinct)).astype(np.float64)
        words = letters_only(strings(split.distinct))
        word, before, hashed = hashes(words)
        used = (before > 0) & (np.array([len(w) for w in words] + [0])[word] > 0)
        counted.append((times, word, before, hashed, used))
    # Continuation counts need the next longer n-grams, so count from the longest down.
    tables: list[list[tuple]] = [[] for _ in range(ORDER)]
    for times, word, before, hashed, used in counted:
        longer = None
        for n in range(ORDER, 0, -1):
            at = np.flatnonzero(used & (before >= n - 1))
            gram, first, where = np.unique(hashed[n - 1][at], return_index=True, return_inverse=True)
            place = at[first]
            count = np.bincount(where, times[word[at]], len(gram))
            if longer is not None:
                kinds = np.bincount(np.searchsorted(gram, hashed[n - 1][longer]), minlength=len(gram))
                count = np.where(before[place] == n - 1, count, kinds)  # nothing stands before a word's first space
            longer = place
            context = hashed[n - 2][place - 1] if n > 1 else np.zeros(len(place), np.uint64)
            shorter = hashed[n - 2][place] if n > 1 else np.zeros(len(place), np.uint64)
            tables[n - 1].append((gram, count, context, shorter))
    for n in range(1, ORDER + 1):
        every, first = np.unique(np.concatenate([t[0] for t in tables[n - 1]]), return_index=True)
        context = np.concatenate([t[2] for t in tables[n - 1]])[first]
        shorter = np.concatenate([t[3] for t in tables[n - 1]])[first]
        contexts = np.unique(context)
        logs, weights = np.zeros((len(every), len(texts))), np.zeros((len(contexts), len(texts)))
        for k, (gram, count, own, _) in enumerate(tables[n - 1]):
            once, twice = (count == 1).sum(), (count == 2).sum()
            less = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            at = np.searchsorted(contexts, own)
            total, kinds = np.bincount(at, count, len(contexts)), np.bincount(at, minlength=len(contexts))
            weight = np.where(total > 0, less * kinds / np.maximum(total, 1e-9), 1)
            where = np.searchsorted(contexts, context)
            lower = np.exp(model.grams[n - 2].logs[lookup(model.grams[n - 2], shorter), k]) if n > 1 else np.exp(model.unseen)
            chance = weight[where] * lower
            chance[np.searchsorted(every, gram)] += np.maximum(count - less, 0) / total[at]
            logs[:, k], weights[:, k] = np.log(chance), np.log(weight)
        model.grams[n - 1] = Grams(every, logs.astype(np.float32))
        model.backoff[n - 1] = Grams(contexts, weights.astype(np.float32))


def cross_entropy(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Nats a character of each text in each language, and the characters counted (letters and the end of each word)."""
    split = split_words(texts)
    coded = pa.array(letters_only(strings(split.distinct)), pa.string()).dictionary_encode()
    words, plain = strings(coded.dictionary), coded.indices.to_numpy()
    word, before, hashed = hashes(words)
    full = np.array([len(w) > 0 for w in words] + [False])
    at = np.flatnonzero((before > 0) & full[word])
    by_word = np.zeros((len(model.languages), len(words)))

    def add(places: np.ndarray, found: Grams, rows: np.ndarray) -> None:
        owner, logs = word[places], found.logs[rows]
        for k in range(len(by_word)):
            by_word[k] += np.bincount(owner, logs[:, k], len(words))

    for n in range(ORDER, 0, -1):
        long = before[at] >= n - 1
        short, now = at[~long], at[long]
        row = lookup(model.grams[n - 1], hashed[n - 1][now])
        add(now[row >= 0], model.grams[n - 1], row[row >= 0])
        missed = now[row < 0]
        row = lookup(model.backoff[n - 1], hashed[n - 2][missed - 1] if n > 1 else np.zeros(len(missed), np.uint64))
        add(missed[row >= 0], model.backoff[n - 1], row[row >= 0])
        at = np.concatenate([short, missed])
    by_word += model.unseen * np.bincount(word[at], minlength=len(words))[: len(words)]
    codes = plain[split.codes]
    lengths = np.bincount(word[(before > 0) & full[word]], minlength=len(words))[: len(words)]
    sizes = sums_by_text(lengths[codes], split.offsets)
    total = np.stack([sums_by_text(logs[codes], split.offsets) for logs in by_word], 1) if len(by_word) else np.zeros((len(sizes), 0))
    return -total / np.maximum(sizes[:, None], 1), sizes


def chances(nats: np.ndarray, sizes: np.ndarray, sharpness: float) -> np.ndarray:
    """Probability of each language from the cross-entropies, sharper for longer texts."""
    power = -(nats - nats.min(axis=1, keepdims=True)) * sizes[:, None] * sharpness
    power = np.exp(np.maximum(power, -700))
    return power / power.sum(axis=1, keepdims=True)


def deviations(model: LanguageModel, nats: np.ndarray, sizes: np.ndarray, language: np.ndarray) -> np.ndarray:
    """How far cross-entropies lie above those of the language's own texts of the same length."""
    allowed = model.spread[language] / np.sqrt(np.maximum(sizes, 1)) + 0.02 * model.usual[language]
    return (nats - model.usual[language]) / allowed


def identify(model: LanguageModel, texts: pa.Array) -> pa.Array:
    """Language, its probability and whether it is rejected, for each text.

    A text that is null or has no letter is ``und`` with probability 0, and not rejected as
    foreign: there is nothing to judge. Ties go to the language that sorts first.
    """
    nats, sizes = cross_entropy(model, texts)
    known = (sizes > 0) & bool(model.languages)
    names = np.array([*model.languages, UNDETERMINED], object)
    best = np.where(known, nats.argmin(axis=1) if model.languages else 0, len(names) - 1)
    score, rejected = np.zeros(len(known)), np.zeros(len(known), bool)
    score[known] = chances(nats[known], sizes[known], model.sharpness).max(axis=1, initial=0)
    rejected[known] = deviations(model, nats[known].min(axis=1, initial=np.inf), sizes[known], best[known]) > model.furthest
    return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)], ["lang", "score", "rejected"])


def with_language(docs: DataFrame, model: LanguageModel, into: str = "language") -> DataFrame:
    """Add column ``into``, a struct of ``lang``, ``score`` and ``rejected``, in place of any column of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    find = column_function(lambda texts: identify(shared.value, texts), "lang string, score double, rejected boolean")
    return docs.withColumn(into, find("text"))
