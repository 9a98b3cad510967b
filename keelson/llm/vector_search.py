"""Search all vectors for the largest inner products, by trees over shards of them.

The vectors are dealt into shards, each with a tree of its own, and the queries into blocks.
A task takes a block through one shard after the other and keeps the best found so far for
each query, so that a good match in one shard spares work in all later ones. Tasks grow in
number with the queries, and a task holds one tree at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.components import saved

FOUND = "query_id long, rank int, vec_id long, score double"


class Best:
    """The ``k`` best matches of each query so far: highest score first, ties to the smaller id."""

    def __init__(self, queries: np.ndarray, k: int) -> None:
        self.queries = queries
        self.scores = np.full((len(queries), k), -np.inf)
        self.ids = np.full((len(queries), k), np.iinfo(np.int64).max)

    def worst(self, rows: np.ndarray) -> np.ndarray:
        """Score that a further match of these queries has to reach."""
        return self.scores[rows, -1]

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take over what is good enough of ``scores``, a row for each query and a column for each id."""
        scores = np.where(ids == self.queries[rows][:, None], -np.inf, scores)
        better = (scores >= self.worst(rows)[:, None]).any(axis=1)
        rows = rows[better]
        scores = np.concatenate([self.scores[rows], scores[better]], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[rows], self.ids[rows] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)

    def rows(self) -> pa.RecordBatch:
        """All matches, as ``FOUND``."""
        query, rank = np.nonzero(self.scores > -np.inf)
        columns = [self.queries[query], (rank + 1).astype(np.int32), self.ids[query, rank], self.scores[query, rank]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "rank", "vec_id", "score"])


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & ~odd, F.lit(False))


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build: Callable[[np.ndarray, np.ndarray], object],
    find: Callable[[object, np.ndarray, Best], None],
    shard_rows: int = 4096,
    block_rows: int = 256,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, as ``FOUND``.

    Both frames have ``id`` and ``vector``, without nulls; vectors meet those of their own
    length only. A query doesn't find vectors of its own id. Repeated rows count one by one.
    ``build`` makes a tree of ids and vectors, ``find`` offers a tree's best matches of a block.
    """

    def dealt(frame: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
        parts = max(1, -(-frame.count() // rows))
        part = F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int")
        return frame.select("id", F.col("vector").cast("array<double>").alias("vector"), F.size("vector").alias("dim"), part.alias(name)), parts

    def gathered(frame: DataFrame, name: str, make: Callable) -> DataFrame:
        def run(key: tuple, rows: pa.Table) -> pa.Table:
            rows = rows.combine_chunks().sort_by("id")
            matrix = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
            blob = cloudpickle.dumps(make(rows["id"].to_numpy(), matrix))
            return pa.table({"dim": [key[0].as_py()], name: pa.array([key[1].as_py()], pa.int32()), f"{name}_data": pa.array([blob], pa.binary())}).cast(
                pa.schema([("dim", pa.int32()), (name, pa.int32()), (f"{name}_data", pa.binary())])
            )

        return frame.groupBy("dim", name).applyInArrow(run, f"dim int, {name} int, {name}_data binary")

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, best, block = None, None, None
        for batch in batches:
            for dim, number, data, tree in zip(*(batch.column(c) for c in ("dim", "block", "block_data", "shard_data"))):
                if (dim.as_py(), number.as_py()) != current:
                    if best is not None:
                        yield best.rows()
                    current = dim.as_py(), number.as_py()
                    ids, block = pickle.loads(data.as_buffer())
                    best = Best(ids, k)
                find(pickle.loads(tree.as_buffer()), block, best)
        if best is not None:
            yield best.rows()

    shards, parts = dealt(vectors, shard_rows, "shard")
    trees = saved(gathered(shards, "shard", build), "trees")
    blocks = gathered(dealt(queries, block_rows, "block")[0], "block", lambda ids, matrix: (ids, matrix))
    # Spark takes the blocks for as small as they are before each is repeated for every shard, and would broadcast them.
    pairs = blocks.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).join(trees.hint("merge"), ["dim", "shard"])
    return pairs.repartition("dim", "block").sortWithinPartitions("dim", "block", "shard").mapInArrow(look, FOUND)
