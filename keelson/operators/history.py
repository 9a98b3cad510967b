"""Looking up a keyed table's past: rows as they stood at a position, and the periods they were valid.

Both need, for each row, the last earlier (or next later) row of its key that carries a value.
A window over the key finds it, but would send a hot key's whole history to one task. Keys
with more than ``hot_key_rows`` rows are therefore cut into pieces by position: each is
looked through on its own, and what it has not seen comes from a table with one row a piece.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.changelog import HOT_KEY_ROWS, SPLIT_SPAN, TASK_ROWS, dealt, hot_keys
from keelson.schema import FROM, OP, PERSON_PAYLOAD, SEQ, UPSERT, VERSION, write_order
from keelson.sources.tables import accepted_appends, valid_writes


def with_last_seen(rows: DataFrame, value: Column, into: str, key: str = "id", order: Sequence[str] = (VERSION, SEQ),
                   backwards: bool = False, hot_key_rows: int = HOT_KEY_ROWS, split_span: int = SPLIT_SPAN, *,
                   expected: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Add column ``into``: the last ``value`` that is not null among the key's rows before each row.

    ``order`` are whole-number columns; ``backwards`` looks at the rows after instead. Rows
    with a null key see nothing. ``expected`` is about the number of rows, from which the number of tasks follows.
    """
    *first, last = order
    splits = [f"_split{i}" for i in range(len(order))]
    apart = F.col("_hot").isNotNull() | F.col(key).isNull()
    marked = rows.withColumn("_value", value).join(hot_keys(rows, key, hot_key_rows), key, "left")
    marked = marked.withColumns({
        split: F.when(apart, part) for split, part in zip(splits, [*map(F.col, first), F.expr(f"{last} div {int(split_span)}")])
    })

    def before(columns: Sequence[str], *partition: str) -> Window:
        sort = [F.col(c).desc() if backwards else F.col(c).asc() for c in columns]
        return Window.partitionBy(*partition).orderBy(*sort).rowsBetween(Window.unboundedPreceding, -1)

    parts = dealt(marked, key, *splits, expected=expected, task_rows=task_rows)
    inside = parts.withColumn("_inside", F.last("_value", ignorenulls=True).over(before(order, key, *splits)))
    at = F.when(F.col("_value").isNotNull(), F.struct(*order))
    pieces = marked.where("_hot").groupBy(key, *splits).agg((F.min_by if backwards else F.max_by)("_value", at).alias("_end"))
    pieces = pieces.withColumn("_edge", F.last("_end", ignorenulls=True).over(before(splits, key))).drop("_end")
    found = inside.join(pieces, [key, *splits], "left").withColumn(into, F.coalesce("_inside", "_edge"))
    return found.drop("_value", "_hot", "_inside", "_edge", *splits)


def as_of(log: DataFrame, writes: DataFrame, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD,
          prefix: str = "person_", **split) -> DataFrame:
    """Each accepted row of a log table with the row its key had in a keyed table when it was written.

    That is the last valid write up to the log row's batch, if it is an UPSERT: its ``payload`` and
    ``_version`` under names with ``prefix``, or else nulls. Write times play no part.
    """
    appended = accepted_appends(log).select(key, VERSION, F.lit(1).alias("_side"), SEQ, F.struct(*payload).alias("_row"))
    state = F.struct(OP, *payload, F.col(VERSION).alias("version"))
    known = valid_writes(writes, key, dedupe=False).select(key, F.lit(0).alias("_side"), *write_order(writes.columns), state.alias("_state"))
    if FROM in writes.columns:
        appended = appended.withColumn(FROM, F.lit(0).cast("long"))
    both = appended.unionByName(known, allowMissingColumns=True)
    version, *rest = write_order(both.columns)
    split["expected"] = log.count() + writes.count()
    seen = with_last_seen(both, F.col("_state"), "_seen", key, (version, "_side", *rest), **split).where("_side = 1")
    live = F.when(F.col(f"_seen.{OP}") == UPSERT, F.col("_seen"))
    return seen.select(
        key, *[F.col(f"_row.{c}").alias(c) for c in payload], VERSION, SEQ,
        *[live[c].alias(f"{prefix}{c}") for c in (*payload, "version")],
    )


def periods(writes: DataFrame, key: str = "id", payload: Sequence[str] = PERSON_PAYLOAD, **split) -> DataFrame:
    """From when to when each row of a keyed table was valid.

    A period starts with an UPSERT of an absent key, or one that changes a value, and ends
    with the next change or DELETE; ``to_version`` and ``to_seq`` are null while it is open.
    Null equals null, NaN equals NaN, 0.0 equals -0.0.
    """
    order = write_order(writes.columns)
    valid = valid_writes(writes, key, dedupe=False).select(key, OP, *order, *payload)  # a copy changes nothing, so it starts and ends no period
    split["expected"] = writes.count()
    seen = with_last_seen(valid, F.struct(OP, *payload), "_before", key, order, **split)
    live = F.coalesce(F.col(f"_before.{OP}") == UPSERT, F.lit(False))
    same = F.lit(True)
    for c in payload:
        same = same & F.col(c).eqNullSafe(F.col(f"_before.{c}"))
    starts = (F.col(OP) == UPSERT) & ~(live & same)
    turns = seen.where(starts | ((F.col(OP) != UPSERT) & live)).drop("_before")
    ended = with_last_seen(turns, F.struct(VERSION, SEQ), "_end", key, order, backwards=True, **split)
    return ended.where(F.col(OP) == UPSERT).select(
        key, *payload, F.col(VERSION).alias("from_version"), F.col(SEQ).alias("from_seq"),
        F.col(f"_end.{VERSION}").alias("to_version"), F.col(f"_end.{SEQ}").alias("to_seq"),
    )


def population(writes: DataFrame, span: int, key: str = "id", value: str = "score") -> DataFrame:
    """How many keys a keyed table held at the end of each period of ``span`` write batches.

    Returns, for every period with a valid write, its number ``period`` (batches 1 to ``span`` are
    period 0), the live keys at its end (``live``), those that had ``arrived`` and ``departed`` since it
    began, and the ``mean`` of the live keys' finite values (null if there are none). A key sends one
    row for each period in which it was written, however often; each live row is then counted in the
    periods that it lasted, before anything is shuffled.
    """
    period = F.expr(f"({VERSION} - 1) div {int(span)}")
    valid = valid_writes(writes, key, dedupe=False)
    final = valid.agg(F.max(period)).first()[0]
    ends = valid.groupBy(key, period.alias("_from")).agg(F.max_by(F.struct(OP, value), F.struct(*write_order(writes.columns))).alias("_end"))
    of_key = Window.partitionBy(key).orderBy("_from")
    live = F.col(f"_end.{OP}") == UPSERT
    turns = ends.select(
        "_from", live.alias("_live"), F.coalesce(F.lag(live).over(of_key), F.lit(False)).alias("_was"), F.col(f"_end.{value}").alias("_value"),
        F.coalesce(F.lead("_from").over(of_key) - 1, F.lit(final)).alias("_to"),
    )
    lasted = F.sequence("_from", F.when(F.col("_live"), F.col("_to")).otherwise(F.col("_from")))
    counted = turns.withColumn("period", F.explode(lasted))
    starts = F.col("period") == F.col("_from")
    finite = F.col("_live") & ~F.isnan("_value") & (F.abs("_value") != float("inf"))
    totals = counted.groupBy("period").agg(
        F.count_if("_live").alias("live"), F.count_if(starts & F.col("_live") & ~F.col("_was")).alias("arrived"),
        F.count_if(~F.col("_live") & F.col("_was")).alias("departed"), F.avg(F.when(finite, F.col("_value"))).alias("mean"),
        F.bool_or(starts).alias("_written"),
    )
    return totals.where("_written").drop("_written")
