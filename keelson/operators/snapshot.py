"""Current state of a keyed table, at any version, computed from its writes.

The last write of every key is found with ``max_by`` over ``(_version, _seq)``. That is an
aggregate, so Spark combines on the map side before the shuffle: each task sends at most one
row per key, and a key that holds a large share of all writes never lands whole in one task.
Copies of a write (replayed batches) need no removal here, since they tie with themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.schema import OP, ORDER, PERSON_PAYLOAD, UPSERT, VERSION, key_columns, write_order
from keelson.sources.tables import accepted_appends, valid_writes


def last_writes(writes: DataFrame, key: str | Sequence[str] = "id", columns: Sequence[str] = (OP, *PERSON_PAYLOAD),
                order: Sequence[str] | None = None) -> DataFrame:
    """One row per key (of one or more columns): the key and ``columns`` of its last write by ``order`` (its position)."""
    order = order or write_order(writes.columns)
    keys = key_columns(key)
    cols = [c for c in columns if c not in keys]
    fields = cols + [o for o in order if o not in cols]
    last = writes.groupBy(*keys).agg(F.max_by(F.struct(*fields), F.struct(*order)).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in fields])


def snapshot(writes: DataFrame, key: str | Sequence[str] = "id", payload: Sequence[str] = PERSON_PAYLOAD,
             keep: Sequence[str] = ()) -> DataFrame:
    """Live rows of a keyed table: keys whose last valid write is an UPSERT, with its values.

    ``writes`` are raw writes; invalid ones are ignored. ``keep`` adds further columns of the
    winning write (for instance ``_version`` or ``_ts``). Nulls written by the last UPSERT
    overwrite earlier values; an UPSERT after a DELETE brings a key back.
    """
    last = last_writes(valid_writes(writes, key, dedupe=False), key, (OP, *payload, *keep))
    return last.where(F.col(OP) == UPSERT).select(*key_columns(key), *payload, *keep)


def snapshot_as_of(writes: DataFrame, version: int, key: str = "id",
                   payload: Sequence[str] = PERSON_PAYLOAD, keep: Sequence[str] = ()) -> DataFrame:
    """The table as it stood after write batch ``version``: later writes are not read."""
    return snapshot(writes.where(F.col(VERSION) <= version), key, payload, keep)


def compact_snapshot(writes: DataFrame, version: int, key: str = "id") -> DataFrame:
    """The live writes as of ``version``, whole (all columns), as a compact base.

    Readers that union this base with the writes after ``version`` get the same snapshot as
    from the whole history, while reading one row per live key instead of every old write.
    """
    columns = [c for c in writes.columns if c != key]
    live = last_writes(valid_writes(writes.where(F.col(VERSION) <= version), key, dedupe=False), key, columns)
    return live.where(F.col(OP) == UPSERT).select(*writes.columns)


def latest_appended(rows: DataFrame, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD) -> DataFrame:
    """Keyed view of a log table: each non-null key's most recently appended row.

    Position decides, never write time: a late write with the greatest position wins, and its
    nulls are kept rather than filled from older rows.
    """
    accepted = accepted_appends(rows, dedupe=False).where(F.col(key).isNotNull())
    return last_writes(accepted, key, payload).select(key, *payload, *ORDER)


def snapshot_diff(writes: DataFrame, before: int, after: int, key: str = "id",
                  payload: Sequence[str] = PERSON_PAYLOAD) -> DataFrame:
    """Keys whose state differs between versions ``before`` and ``after``.

    Both states come from one aggregate: the last write up to ``before`` and the last up to
    ``after`` are two ``max_by`` columns of the same group, so the writes are read and
    shuffled once. ``diff`` is 'insert', 'delete' or 'update'; values compare with null equal
    to null and NaN equal to NaN.
    """
    order = F.struct(*write_order(writes.columns))
    row = F.struct(F.col(OP), *payload)
    valid = valid_writes(writes.where(F.col(VERSION) <= after), key, dedupe=False)
    states = valid.groupBy(key).agg(
        F.max_by(row, F.when(F.col(VERSION) <= before, order)).alias("_a"),
        F.max_by(row, order).alias("_b"),
    )
    live_a = F.coalesce(F.col(f"_a.{OP}") == UPSERT, F.lit(False))
    live_b = F.coalesce(F.col(f"_b.{OP}") == UPSERT, F.lit(False))
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}"))
    diff = (
        F.when(~live_a & live_b, F.lit("insert"))
        .when(live_a & ~live_b, F.lit("delete"))
        .when(live_a & live_b & ~same, F.lit("update"))
    )
    out = states.withColumn("diff", diff).where(F.col("diff").isNotNull())
    return out.select(
        key,
        "diff",
        *[F.when(live_a, F.col(f"_a.{c}")).alias(f"old_{c}") for c in payload],
        *[F.when(live_b, F.col(f"_b.{c}")).alias(f"new_{c}") for c in payload],
    )
