"""Bringing a keyed table back in line with the table it was filled from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.schema import DELETE, OP, UPSERT


def repairs(source: DataFrame, target: DataFrame, compared: Sequence[str], defaults: dict[str, Column], key: str = "id") -> DataFrame:
    """The fewest writes that give ``target`` the keys of ``source`` and its values of ``compared``.

    Both are live rows. Keys gone at the source are deleted. Those that differ (null equals
    null) get the source's values and keep all others; missing ones get the source's row, with
    ``defaults`` for columns that it lacks. Keys already in line have no write.
    """
    theirs = source.select(key, F.struct(*[c for c in source.columns if c != key]).alias("_source"))
    ours = target.select(key, F.struct(*[c for c in target.columns if c != key]).alias("_target"))
    both = theirs.join(ours, key, "full")
    missing, gone = F.col("_target").isNull(), F.col("_source").isNull()
    differ = F.lit(False)
    for c in compared:
        differ = differ | ~F.col(f"_source.{c}").eqNullSafe(F.col(f"_target.{c}"))

    def value(c: str) -> Column:
        new = F.col(f"_source.{c}") if c in source.columns else defaults[c]
        return F.when(gone, None).when(missing | F.lit(c in compared), new).otherwise(F.col(f"_target.{c}")).alias(c)

    written = both.where(missing | gone | differ)
    return written.select(key, *[value(c) for c in target.columns if c != key], F.when(gone, DELETE).otherwise(UPSERT).alias(OP))
