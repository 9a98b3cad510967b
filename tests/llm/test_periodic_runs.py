"""Periodic runs against a plain search of every period, on made-up texts full of repetitions."""

import random

import numpy as np
import pytest

from keelson.llm.periodic_runs import LEAST, with_runs


def plain_runs(words):
    """Every run as (start, length, period), found by comparing the words with themselves at each distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(LEAST, 3 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    words = []
    for _ in range(rng.randint(0, 5)):
        kinds = rng.choice([1, 2, 3, 50])
        part = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 3, 7, 12, 30, 61]))]
        words += (part * rng.randint(1, 12))[: rng.randint(1, 300)]
        if words and rng.random() < 0.3:
            words += words[-rng.randint(1, len(words)) :]
    return rng.choice([" ", "\n", " \t "]).join(words)


@pytest.mark.parametrize("seed", [1, 2])
def test_runs_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    texts = [None, "", " \n", "one", "a " * 23, "a " * 24, " a b c" * 9, "x " * 20_000 + "y", *(repetitive(rng) for _ in range(150))]
    texts += texts[-2:]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string, _runs string")
    found = with_runs(docs.drop("_runs")).orderBy("doc_id").collect()
    assert len(found) == len(texts)
    for text, row in zip(texts, found):
        words = (text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        runs = [tuple(r) for r in row.runs]
        assert runs == (plain_runs(words) if len(words) < 5000 else [(0, 20_000, 1)])
        dropped = np.zeros(len(words), bool)
        for start, length, period in runs:
            dropped[start + period : start + length] = True
        assert row.collapsed == " ".join(w for w, drop in zip(words, dropped) if not drop) and row.text == text
    assert with_runs(docs.limit(0)).count() == 0
