"""Exact search for the largest inner products by branch and bound over ball trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from keelson.llm.vector_search import Best, search

LEAF = 256


class BallTree(NamedTuple):
    """A ball around points ``start`` to ``stop``; in a leaf, ``left`` and ``right`` are None."""

    center: np.ndarray
    radius: float
    ids: np.ndarray
    points: np.ndarray
    left: BallTree | None
    right: BallTree | None


def build(ids: np.ndarray, points: np.ndarray) -> BallTree:
    """Halve the points again and again along the line from the one farthest from their center."""
    center = points.mean(axis=0)
    away = np.sqrt(((points - center) ** 2).sum(axis=1))
    if len(ids) <= LEAF:
        return BallTree(center, float(away.max()), ids, points, None, None)
    order = np.argsort(points @ (points[away.argmax()] - center), kind="stable")
    near, far = order[: len(ids) // 2], order[len(ids) // 2 :]
    return BallTree(center, float(away.max()), ids[:0], points[:0], build(ids[near], points[near]), build(ids[far], points[far]))


def find(tree: BallTree, queries: np.ndarray, best: Best) -> None:
    """Offer the tree's points to the queries, skipping balls in which no inner product can reach the worst kept.

    No point of a ball has a larger product with q than ``q * center + |q| * radius``; each
    query looks into the ball with the larger bound first.
    """
    norms = np.sqrt((queries**2).sum(axis=1))

    def bounds(node: BallTree, rows: np.ndarray) -> np.ndarray:
        bound = queries[rows] @ node.center + norms[rows] * node.radius
        return bound + 1e-9 * (np.abs(bound) + norms[rows] * node.radius + 1e-300)  # rounding must not hide a match

    def visit(node: BallTree, rows: np.ndarray, bound: np.ndarray) -> None:
        rows = rows[bound >= best.worst(rows)]
        if not len(rows):
            return
        if node.left is None:
            best.offer(rows, node.ids, queries[rows] @ node.points.T)
            return
        left, right = bounds(node.left, rows), bounds(node.right, rows)
        first = left >= right
        visit(node.left, rows[first], left[first])
        visit(node.right, rows[~first], right[~first])
        visit(node.right, rows[first], right[first])
        visit(node.left, rows[~first], left[~first])

    every = np.arange(len(queries))
    visit(tree, every, bounds(tree, every))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` largest inner products of each query, exactly; see ``vector_search.search``."""
    return search(vectors, queries, k, build, find)
