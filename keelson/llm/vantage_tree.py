"""Approximate search for the largest inner products by vantage-point trees.

One more component brings all vectors of a tree to the same length; then the largest inner
product is the smallest distance, and the triangle inequality can rule out branches.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from keelson.llm.vector_search import Best, search

LEAF = 256


class VantageTree(NamedTuple):
    """Points by their distance from a vantage point, from ``least`` to ``most``, as seen from the parent's.

    Inner nodes have a ``vantage`` point (without the component added), and two parts.
    """

    least: float
    most: float
    vantage: np.ndarray | None
    ids: np.ndarray
    points: np.ndarray
    parts: tuple


class VantageShard(NamedTuple):
    """A tree, and the squared length that the added component gives all its vectors."""

    square: float
    tree: VantageTree


def build(ids: np.ndarray, points: np.ndarray) -> VantageShard:
    """Halve the points again and again by their distance from one of them."""
    squares = (points**2).sum(axis=1)
    square = float(squares.max())
    added = np.sqrt(np.maximum(square - squares, 0))
    random = np.random.default_rng(len(ids))

    def split(own: np.ndarray, least: float, most: float) -> VantageTree:
        if len(own) <= LEAF:
            return VantageTree(least, most, None, ids[own], points[own], ())
        vantage = random.choice(own)
        products = points[own] @ points[vantage] + added[own] * added[vantage]
        away = np.sqrt(np.maximum(2 * square - 2 * products, 0))
        order = np.argsort(away, kind="stable")
        halves = order[: len(own) // 2], order[len(own) // 2 :]
        parts = tuple(split(own[half], float(away[half[0]]), float(away[half[-1]])) for half in halves)
        return VantageTree(least, most, np.append(points[vantage], added[vantage]), ids[:0], points[:0], parts)

    return VantageShard(square, split(np.arange(len(ids)), 0.0, np.inf))


def find(shard: VantageShard, queries: np.ndarray, best: Best, factor: float) -> None:
    """Offer the tree's points to the queries, skipping parts that lie too far away.

    A part whose points are all at least ``d`` away is skipped once the worst match kept is
    nearer than ``d / factor``. With factor 1 nothing nearer is missed; smaller ones skip more.
    """
    squares = (queries**2).sum(axis=1) + shard.square

    def visit(node: VantageTree, rows: np.ndarray, away: np.ndarray) -> None:
        reach = np.sqrt(np.maximum(squares[rows] - 2 * best.worst(rows), 0))
        rows = rows[away <= factor * reach + 1e-9]
        if not len(rows):
            return
        if node.vantage is None:
            best.offer(rows, node.ids, queries[rows] @ node.points.T)
            return
        from_vantage = np.sqrt(np.maximum(squares[rows] - 2 * (queries[rows] @ node.vantage[:-1]), 0))
        inner, outer = (np.maximum(np.maximum(part.least - from_vantage, from_vantage - part.most), 0) for part in node.parts)
        first = inner <= outer
        visit(node.parts[0], rows[first], inner[first])
        visit(node.parts[1], rows[~first], outer[~first])
        visit(node.parts[1], rows[first], outer[first])
        visit(node.parts[0], rows[~first], inner[~first])

    every = np.arange(len(queries))
    visit(shard.tree, every, np.zeros(len(queries)))


def nearest_products(vectors: DataFrame, queries: DataFrame, k: int, factor: float = 0.8) -> DataFrame:
    """About the ``k`` largest inner products of each query; see ``find`` for ``factor`` and ``vector_search.search``."""
    return search(vectors, queries, k, build, partial(find, factor=factor))
