"""Mix sources to target weights.

Every source gets a share of the words by its weight, but never more than ``epochs`` times
what it has: such sources are clamped there and the rest is shared among the others by
weight, until none is above. Documents are then taken whole: each as many times as fits the
source's target in full, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.components import saved

#: A document with more than one of so many parts of its source's words is large.
LARGE = 50


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, epochs: int) -> DataFrame:
    """Add ``target`` to one row a source, with ``source_size`` and ``weight``.

    With the sources in order of how soon a rising level fills them (``epochs * size /
    weight``), those clamped are the first ones, and the level that the others share follows
    from running sums. Sources are few, one row each.
    """
    limit = (epochs * F.col("source_size")).cast("double")
    soonest = Window.orderBy(limit / F.col("weight"), "source")
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = free / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = sources.withColumn("_level", level).withColumn("_clamped", limit <= F.col("_level") * F.col("weight"))
    shared = F.max(F.when(~F.col("_clamped"), F.col("_level"))).over(everything)
    return leveled.withColumn("target", F.when(F.col("_clamped"), limit).otherwise(shared * F.col("weight"))).drop("_level", "_clamped")


def mix(docs: DataFrame, weights: list[float], epochs: int = 3, seed: int = 7) -> DataFrame:
    """Add to every document how often the mix takes it.

    ``weights`` go to the sources by code point, a null source last, and repeat if there are
    more sources. Adds ``size`` (words), ``source_size``, ``target`` and ``copies`` (0 to
    ``epochs``), in place of any columns of those names. The documents taken once more are
    the first of the source in the order of a seeded hash, large ones apart from the others,
    up to the one that meets the target, so a source misses it by little more than a small
    document unless large ones are nearly all it has. Repeated rows count one
    by one and are taken alike; an empty or null text is size 0. Only ids, sizes and sources
    are shuffled, never texts.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 2)
    sized = docs.select(F.struct("*").alias("_doc"), docs["source"].alias("source"), count_words(docs["text"]).alias("size"), draw.alias("_draw"))
    drawn = saved(sized.select("source", "_draw", "size", F.shiftright("_draw", 50).alias("_part")), "sizes")

    parts = drawn.groupBy("source", "_part").agg(F.sum("size").alias("_size"))
    sources = parts.groupBy("source").agg(F.sum("_size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rate = F.col("target") / F.greatest("source_size", F.lit(1))
    planned = targets(sources.withColumn("weight", weight), epochs).withColumn("_rate", rate - F.floor(rate))
    # Once saved, the plan's size is known, and Spark sends it to the documents where it is small.
    planned = saved(planned.select(F.col("source").alias("_source"), "source_size", "target", F.floor(rate).alias("_whole"), "_rate"), "plan")
    same_source = F.col("source").eqNullSafe(F.col("_source"))

    # Large documents, at most LARGE of a source, are drawn first, so that small ones can make up for what they miss.
    large = drawn.join(planned, same_source).filter(F.col("size") * LARGE > F.col("source_size"))
    so_far = F.sum("size").over(Window.partitionBy("_source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0))
    all_large = F.sum("size").over(Window.partitionBy("_source"))
    fits = (so_far - F.col("size") / 2 <= F.col("_rate") * all_large) & (so_far <= F.col("_rate") * F.col("source_size"))
    large = large.withColumn("_fits", fits).groupBy("_source").agg(
        F.max(F.when(F.col("_fits"), F.col("_draw"))).alias("_large_cut"), F.sum(F.when(F.col("_fits"), F.col("size")).otherwise(0)).alias("_large_taken")
    )
    planned = _with(planned, large).withColumn("_left", F.col("_rate") * F.col("source_size") - F.coalesce("_large_taken", F.lit(0)))
    planned = saved(planned, "plan")

    # Running sizes of the others in the order of the draw: by parts of the source first, then inside
    # the only part in which they can meet what is left of the target.
    small = drawn.join(planned, same_source).filter(F.col("size") * LARGE <= F.col("source_size"))
    parts = small.groupBy("_source", "_part", "_left").agg(F.sum("size").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("_source").orderBy("_part")) - F.col("_size")
    last = parts.withColumn("_before", before).filter("_before < _left and (_left <= _before + _size)")
    ends = parts.groupBy("_source", "_left").agg(F.sum("_size").alias("_size")).filter("_size < _left").select("_source", F.lit((1 << 62) - 1).alias("_cut"))
    last = last.select(F.col("_source").alias("_last_source"), F.col("_part").alias("_last_part"), "_before")
    inside = small.join(last, F.col("_source").eqNullSafe(F.col("_last_source")) & (F.col("_part") == F.col("_last_part")))
    running = Window.partitionBy("_source").orderBy("_draw").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("_before") + F.sum("size").over(running) - F.col("size") / 2
    cuts = inside.withColumn("_middle", middle).groupBy("_source").agg(
        F.coalesce(F.max(F.when(F.col("_middle") <= F.col("_left"), F.col("_draw"))), F.min(F.shiftleft("_part", 50)) - 1).alias("_cut")
    )
    planned = saved(_with(planned, cuts.union(ends)), "plan")
    cut = F.when(F.col("size") * LARGE > F.col("source_size"), F.col("_large_cut")).otherwise(F.col("_cut"))
    copies = F.col("_whole") + F.coalesce(F.col("_draw") <= cut, F.lit(False)).cast("int")
    added = {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies.cast("int")}
    own = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in added]
    return sized.join(planned, same_source).select(*own, *[value.alias(name) for name, value in added.items()])


def _with(planned: DataFrame, more: DataFrame) -> DataFrame:
    """Add the columns of ``more`` to the sources that it has."""
    own = more.withColumnRenamed("_source", "_more_source")
    return planned.join(own, F.col("_source").eqNullSafe(F.col("_more_source")), "left").drop("_more_source")


def repeat(mixed: DataFrame) -> DataFrame:
    """The documents of the mix, each as many times as it is taken."""
    return mixed.filter("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
