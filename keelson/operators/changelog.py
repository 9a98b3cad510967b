"""Changelog of a keyed table, derived from its writes.

Per key, in write order:

=================  ==========  ==========================================
key before         write       change rows
=================  ==========  ==========================================
absent             UPSERT      ``+I`` new row
live               UPSERT      ``-U`` previous row, then ``+U`` new row
live               DELETE      ``-D`` previous row
absent             DELETE      nothing
=================  ==========  ==========================================

Every change needs the key's previous valid write, so the changelog is a ``lag`` over the
key's writes ordered by ``(_version, _seq)``. A plain ``Window.partitionBy(key)`` would send a
hot key's whole history to one task. Here keys with more than ``hot_key_rows`` writes are
split by ``(_version, _seq div split_span)``: each split is lagged on its own, and the first
row of a split takes the last write of the split before it, found on a table with one row per
split. Any other key takes the ordinary path, with the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions.scalar import as_timestamp
from keelson.operators.snapshot import last_writes
from keelson.schema import (
    CHANGE,
    DELETED,
    FROM,
    INSERT,
    OP,
    PERSON_PAYLOAD,
    SEQ,
    SUB,
    UPDATE_AFTER,
    UPDATE_BEFORE,
    UPSERT,
    VERSION,
    TS,
    write_order,
)
from keelson.sources.tables import valid_writes

# A key with more valid writes than this is split by write batch and _seq range.
HOT_KEY_ROWS = 1_000_000
# Width of one _seq range inside a write batch when a hot key is split.
SPLIT_SPAN = 1_000_000
# Rows that a task is given to put in order, about; it holds them in memory.
TASK_ROWS = 500_000


def hot_keys(rows: DataFrame, key: str = "id", hot_key_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys with more than ``hot_key_rows`` rows, marked.

    A map-side-combined count per key. There is at most one such key for every ``hot_key_rows``
    rows, so they are broadcast: a join by key would gather each hot key's rows in one task.
    """
    counted = rows.groupBy(key).count().where(F.col("count") > hot_key_rows)
    return F.broadcast(counted.select(key, F.lit(True).alias("_hot")))


def dealt(rows: DataFrame, *columns: str, expected: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Deal ``rows``, of which there are about ``expected``, by ``columns``: one partition for every ``task_rows``, and
    no fewer than the session's shuffle partitions.

    So a task gets no more rows to sort when a table grows. Spark would also merge partitions by
    their compressed size, and writes compress so well that many millions could meet in one task.
    """
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, math.ceil(expected / task_rows)), *columns)


def split_hot_keys(rows: DataFrame, hot: DataFrame, key: str = "id", split_span: int = SPLIT_SPAN,
                   only_hot: bool = False) -> DataFrame:
    """Add split columns ``_sv`` and ``_ss``: null for ordinary keys, and for hot keys the
    write batch and the ``_seq`` range of the row, so ``(key, _sv, _ss)`` cuts a hot key's
    ordered history into contiguous pieces.

    With ``only_hot`` the rows of ordinary keys are dropped by a left-semi join, which Spark
    pushes below unions and below aggregates on the key, so upstream work shrinks to the hot
    keys as well.
    """
    batch = F.struct(VERSION, FROM) if FROM in rows.columns else F.col(VERSION)
    if only_hot:
        narrowed = rows.join(hot, on=key, how="left_semi")
        return narrowed.withColumn("_sv", batch).withColumn("_ss", F.expr(f"{SEQ} div {int(split_span)}"))
    return (
        rows.join(hot, on=key, how="left")
        .withColumn("_sv", F.when(F.col("_hot"), batch))
        .withColumn("_ss", F.when(F.col("_hot"), F.expr(f"{SEQ} div {int(split_span)}")))
        .drop("_hot")
    )


def change_rows(previous: Column, payload: Sequence[str]) -> Column:
    """What a valid write changes, given the key's ``previous`` write (a struct with ``op``, or null): an array of
    change kind, order and carried ``row``, null if nothing changes."""
    was_live = F.coalesce(previous["op"] == UPSERT, F.lit(False))
    is_upsert = F.col(OP) == UPSERT
    new_row = F.struct(*[F.col(c).alias(c) for c in payload])
    old_row = F.struct(*[previous[c].alias(c) for c in payload])

    def change(kind: str, row, sub: int):
        return F.struct(F.lit(kind).alias(CHANGE), F.lit(sub).alias(SUB), row.alias("row"))

    return (
        F.when(is_upsert & was_live, F.array(change(UPDATE_BEFORE, old_row, 0), change(UPDATE_AFTER, new_row, 1)))
        .when(is_upsert, F.array(change(INSERT, new_row, 0)))
        .when(was_live, F.array(change(DELETED, old_row, 0)))
    )


def derive_changes(writes: DataFrame, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD,
                   carry: Sequence[str] = (), hot_key_rows: int = HOT_KEY_ROWS,
                   split_span: int = SPLIT_SPAN,
                   hot_writes: Callable[[DataFrame], DataFrame] | None = None,
                   expected: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """Change rows of valid writes (copies of a write allowed).

    Output: ``_change``, key, ``payload`` (the carried row), ``_version`` and ``_seq`` of the
    causing write, ``_sub`` (0, or 1 for the ``+U`` that follows a ``-U``) and ``carry``
    columns of the causing write. ``hot_writes(hot)``, when given, returns the writes of the
    keys in ``hot`` (a DataFrame of keys) more cheaply than filtering ``writes``. ``expected``
    is about the number of writes, from which the number of tasks follows; without it they are counted.

    Copies of a write are dropped by comparing each row's position with the previous one's
    inside the window. Only the writes of hot keys go through ``distinct`` before, which sends a
    write copied many times once per task: it holds all rows of a task in memory.
    """
    payload = list(payload)
    order = write_order(writes.columns)
    carry = [c for c in carry if c not in (key, OP, *order, *payload)]
    base = writes.select(key, OP, *order, *payload, *carry)

    hot = hot_keys(base, key, hot_key_rows)

    split = [key, "_sv", "_ss"]
    state = F.struct(F.col(OP).alias("op"), *[F.col(c) for c in payload], F.struct(*order).alias("at"))
    # Built from the hot keys' writes only, so it stays small.
    hot_base = split_hot_keys(base if hot_writes is None else hot_writes(hot).select(base.columns), hot, key, split_span, only_hot=True)
    ordinary = base.join(hot, key, "left_anti")
    once = ordinary.unionByName(hot_base.distinct(), allowMissingColumns=True)
    parts = dealt(once, *split, expected=writes.count() if expected is None else expected, task_rows=task_rows)
    lagged = parts.withColumn("_prev", F.lag(state).over(Window.partitionBy(*split).orderBy(*order)))
    lagged = lagged.where(F.col("_prev").isNull() | (F.col("_prev.at") != F.struct(*order)))
    # Last write of each split of a hot key, lagged to the split after it (copies do not change a max_by).
    edges = (
        hot_base.groupBy(*split)
        .agg(F.max_by(state, F.struct(*order)).alias("_end"))
        .withColumn("_edge", F.lag("_end").over(Window.partitionBy(key).orderBy("_sv", "_ss")))
        .select(*split, "_edge")
    )
    joined = lagged.join(edges, on=split, how="left")

    rows = change_rows(F.coalesce(F.col("_prev"), F.col("_edge")), payload)
    exploded = joined.select(key, VERSION, SEQ, *carry, F.explode(rows).alias("_c"))
    return exploded.select(
        F.col(f"_c.{CHANGE}").alias(CHANGE),
        key,
        *[F.col(f"_c.row.{c}").alias(c) for c in payload],
        VERSION,
        SEQ,
        F.col(f"_c.{SUB}").alias(SUB),
        *carry,
    )


def changes_between(writes: DataFrame, after: int | None = None, upto: int | None = None,
                    key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD, carry: Sequence[str] = (),
                    hot_key_rows: int = HOT_KEY_ROWS, split_span: int = SPLIT_SPAN,
                    with_snapshot: bool = False, task_rows: int = TASK_ROWS) -> DataFrame:
    """Changes caused by valid writes with ``after < _version <= upto`` (either bound optional).

    ``writes`` are raw writes. Previous rows still come from the whole history, but the
    history before ``after`` is read as one *seed* row per key (its last write up to
    ``after``, an aggregate), so the window only sorts one row per key plus the later writes.
    The seed rows' own changes are the snapshot at ``after``, as ``+I`` rows; they are left
    out unless ``with_snapshot`` is set. ``writes`` are counted first, which for a stored table
    reads no rows, only what its files say of themselves.
    """
    valid = valid_writes(writes, key, dedupe=False)
    if upto is not None:
        valid = valid.where(F.col(VERSION) <= upto)
    hot_writes = None
    if after is None:
        source = valid
    else:
        columns = (OP, *payload, *carry)
        history, tail = valid.where(F.col(VERSION) <= after), valid.where(F.col(VERSION) > after)
        seed = last_writes(history, key, columns)
        source = tail.select(seed.columns).unionByName(seed)

        def hot_writes(hot: DataFrame) -> DataFrame:
            # Narrow to the hot keys before the seed aggregate, not after it.
            def narrow(df):
                return df.join(hot, on=key, how="left_semi")
            hot_seed = last_writes(narrow(history), key, columns)
            return narrow(tail).select(seed.columns).unionByName(hot_seed)

    changes = derive_changes(source, key, payload, carry, hot_key_rows, split_span, hot_writes, writes.count(), task_rows)
    if after is not None and not with_snapshot:
        changes = changes.where(F.col(VERSION) > after)
    return changes


def changelog(writes: DataFrame, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD,
              carry: Sequence[str] = (), **split) -> DataFrame:
    """The whole change history from the earliest write (start position *earliest*)."""
    return changes_between(writes, key=key, payload=payload, carry=carry, **split)


def scan_full(writes: DataFrame, cut: int, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD,
              **split) -> DataFrame:
    """Start position *full*: the snapshot at ``cut`` as ``+I`` rows, then every later change.

    Snapshot rows keep the ``_version`` and ``_seq`` of the UPSERT that wrote them.
    """
    return changes_between(writes, after=cut, key=key, payload=payload, with_snapshot=True, **split)


def scan_latest(writes: DataFrame, cut: int, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD,
                **split) -> DataFrame:
    """Start position *latest*: only changes caused by writes after the saved ``cut``."""
    return changes_between(writes, after=cut, key=key, payload=payload, **split)


def scan_since(writes: DataFrame, start_ts, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD,
               **split) -> DataFrame:
    """Start position *timestamp*: changes whose causing write has ``_ts >= start_ts``
    (a datetime, or epoch microseconds).

    Write time is not ordered with position (late writes exist), so no history can be
    skipped: the changelog is derived in full and filtered on the causing write's ``_ts``.
    """
    changes = changelog(writes, key, payload, carry=(TS,), **split)
    return changes.where(F.col(TS) >= as_timestamp(start_ts))


def change_counts(writes: DataFrame, key: str = "id", **split) -> DataFrame:
    """Number of change rows of each kind over the whole history, plus live keys now.

    Always five rows (a kind with no rows counts 0): the four kinds come from one
    conditional aggregate over the changelog, the live count from the snapshot.
    """
    from keelson.operators.snapshot import snapshot

    changes = changelog(writes, key, payload=(), **split)
    kinds = changes.agg(
        *[F.count(F.when(F.col(CHANGE) == k, 1)).alias(k) for k in (INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETED)]
    )
    stacked = kinds.select(
        F.expr(
            "stack(4, '+I', `+I`, '-U', `-U`, '+U', `+U`, '-D', `-D`) as (kind, n)"
        )
    )
    live = snapshot(writes, key, payload=()).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("live").alias("kind"), "n"
    )
    return stacked.unionByName(live).select("kind", F.col("n").cast("long").alias("n"))
