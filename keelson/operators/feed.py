"""Checks on an upstream change feed: rows that break the change rules for their key.

A key starts absent; ``+I`` and ``+U`` make it present, ``-D`` absent, ``-U`` leaves it as
it is. Problems, judged per key in ``(_version, _seq)`` order (faulty rows still change
presence as stated):

* ``insert_present``: ``+I`` while present;
* ``delete_absent``: ``-D`` while absent;
* ``update_absent``: ``-U`` while absent;
* ``lone_after``: ``+U`` not directly preceded by a ``-U`` of the key;
* ``lone_before``: ``-U`` not directly followed by a ``+U`` of the key.

Each row needs its neighbours and the last presence-changing row before it, so this is a
window per key. Hot keys are split as in the changelog: inside a split the window answers,
and the first and last rows of a split take their neighbours from a table with one row per
split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.changelog import HOT_KEY_ROWS, SPLIT_SPAN, hot_keys, split_hot_keys
from keelson.schema import CHANGE, DELETED, INSERT, SEQ, UPDATE_AFTER, UPDATE_BEFORE, VERSION


def feed_problems(feed: DataFrame, key: str = "id", hot_key_rows: int = HOT_KEY_ROWS,
                  split_span: int = SPLIT_SPAN) -> DataFrame:
    """One row per (change row, problem): key, ``_change``, ``_version``, ``_seq``, ``problem``."""
    rows = feed.select(key, CHANGE, VERSION, SEQ).distinct()
    hot = hot_keys(feed.select(key), key, hot_key_rows)
    split = [key, "_sv", "_ss"]
    tagged = split_hot_keys(rows, hot, key, split_span)
    presence = F.when(F.col(CHANGE) != UPDATE_BEFORE, F.col(CHANGE))

    inner = Window.partitionBy(*split).orderBy(VERSION, SEQ)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.select(
        "*",
        F.lag(CHANGE).over(inner).alias("_prev"),
        F.lead(CHANGE).over(inner).alias("_next"),
        F.last(presence, ignorenulls=True).over(before).alias("_state"),
    )

    order = F.struct(VERSION, SEQ)
    per_split = (
        split_hot_keys(feed.select(key, CHANGE, VERSION, SEQ), hot, key, split_span, only_hot=True)
        .groupBy(*split)
        .agg(
            F.min_by(CHANGE, order).alias("_first"),
            F.max_by(CHANGE, order).alias("_last"),
            F.max_by(presence, F.when(presence.isNotNull(), order)).alias("_last_state"),
        )
    )
    across = Window.partitionBy(key).orderBy("_sv", "_ss")
    edges = per_split.select(
        *split,
        F.lag("_last").over(across).alias("_edge_prev"),
        F.lead("_first").over(across).alias("_edge_next"),
        F.last("_last_state", ignorenulls=True)
        .over(across.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_edge_state"),
    )
    full = local.join(edges, on=split, how="left").select(
        key, CHANGE, VERSION, SEQ,
        F.coalesce("_prev", "_edge_prev").alias("prev"),
        F.coalesce("_next", "_edge_next").alias("next"),
        F.coalesce("_state", "_edge_state").alias("state"),
    )
    present = F.coalesce(F.col("state").isin(INSERT, UPDATE_AFTER), F.lit(False))
    change = F.col(CHANGE)
    checks = [
        ("insert_present", (change == INSERT) & present),
        ("delete_absent", (change == DELETED) & ~present),
        ("update_absent", (change == UPDATE_BEFORE) & ~present),
        ("lone_after", (change == UPDATE_AFTER) & ~F.coalesce(F.col("prev") == UPDATE_BEFORE, F.lit(False))),
        ("lone_before", (change == UPDATE_BEFORE) & ~F.coalesce(F.col("next") == UPDATE_AFTER, F.lit(False))),
    ]
    problems = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda p: p.isNotNull()
    )
    return full.select(key, CHANGE, VERSION, SEQ, F.explode(problems).alias("problem"))
