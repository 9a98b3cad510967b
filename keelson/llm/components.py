"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.session import run_folder


def saved(frame: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write a frame below the shared folder and read it back: its lineage ends there, and Spark knows its size."""
    folder = run_folder(frame.sparkSession, name)
    frame.write.parquet(folder, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node (``component``) that each linked ``node`` reaches over the rows (``a``, ``b``) of ``links``.

    Alternates two steps until only stars around the smallest nodes are left: every node links its larger neighbours to the
    smallest one it knows, then its smaller ones. Each step only needs a minimum for each
    node, so a node with very many links never has them gathered in one place.
    """
    stars = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _all_stars(stars):
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, F.col("a") == F.col("node")).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = saved(large, "links")
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("node")).select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        stars = saved(small.distinct(), "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _all_stars(links: DataFrame) -> bool:
    """Whether every larger node has one link only, to a node that has none to a smaller one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.filter("up > 1 or up = 1 and down = 1").isEmpty()
