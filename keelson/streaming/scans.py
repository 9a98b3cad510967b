"""Following a table from a start position as a stream.

Start positions: *earliest* (every change), *full* (the snapshot at a cut as ``+I`` rows,
then every later change), *latest* (changes after the table's last version when the job
first started) and *timestamp* (changes caused by writes made at or after a time). The cut
is saved beside the checkpoint at the first start and kept on every restart.

A keyed table's stream keeps each key's last write as state, deleted keys included, and works
out what the writes of a micro-batch change from it. A write that arrives after later ones of
its key corrects the change that follows it. So the changes end the same, whatever files and
micro-batches the writes came through, and a micro-batch costs what its own keys cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.scalar import as_timestamp
from keelson.operators import changelog as cl
from keelson.operators.history import with_last_seen
from keelson.operators.snapshot import last_writes, snapshot
from keelson.schema import APPEND, CHANGE, OP, PERSON, PERSON_PAYLOAD, SEQ, SUB, TS, VERSION
from keelson.sources.tables import KeyedTable, is_valid_write, valid_writes
from keelson.streaming.recovery import is_done, mark_done, saved_start
from keelson.streaming.sinks import append_new_positions, for_each_batch

START_POSITIONS = ("earliest", "full", "latest", "timestamp")


#: Micro-batches after which the state is saved anew, so that no older one is read again.
COMPACT_EVERY = 16


def scan_tables(spark: SparkSession, target: str) -> tuple[KeyedTable, KeyedTable]:
    """The two tables of a keyed scan: the state by key, and by source write what each one changed."""
    write = T.StructType([*PERSON.fields, T.StructField("op", T.StringType()), T.StructField("version", T.LongType()),
                          T.StructField("seq", T.LongType()), T.StructField("ts", T.TimestampType())])
    row = T.StructType([f for f in PERSON.fields if f.name != "id"])
    change = T.StructType([T.StructField(CHANGE, T.StringType()), T.StructField(SUB, T.IntegerType()), T.StructField("row", row)])
    changed = T.StructType([*write.fields, T.StructField("changes", T.ArrayType(change))])
    return KeyedTable(spark, f"{target}/state", write), KeyedTable(spark, f"{target}/changes", changed, key=("id", "version", "seq"))


def follow_changes(batch: DataFrame, state: KeyedTable, changes: KeyedTable, epoch: int) -> None:
    """Write what the valid writes of micro-batch ``epoch`` change, and each key's last write.

    Both go out as version ``epoch`` + 1 and depend on earlier versions only, so a micro-batch
    that runs again writes the same rows at the same positions. Copies of a write meet in the
    order of their key and are dropped there, which takes no shuffle of its own.
    """
    if epoch and epoch % COMPACT_EVERY == 0:
        state.compact(epoch)
    rows = batch.select("id", *PERSON_PAYLOAD, OP, VERSION, SEQ, TS)
    keys = rows.select("id").distinct()
    stored = known = state.last_writes(epoch).select(*state.record.names).join(keys, "id", "left_semi").persist()
    last = known.select("id", F.struct("version", "seq").alias("_last"))
    position = F.struct(F.col(VERSION).alias("version"), F.col(SEQ).alias("seq"))
    placed = rows.join(last, "id", "left").where(F.col("_last").isNull() | (position != F.col("_last")))  # not a copy of the last write
    late = placed.where(position < F.col("_last")).select("id").distinct().persist()
    if not late.isEmpty():  # the writes around a late one are not in the state
        earlier = changes.writes().where(F.col(VERSION) <= epoch).select(*state.record.names).join(late, "id", "left_semi")
        earlier = earlier.dropDuplicates(["id", "version", "seq"])
        known = known.join(late, "id", "left_anti").unionByName(earlier)
        held = earlier.select("id", F.col("version").alias(VERSION), F.col("seq").alias(SEQ))
        placed = placed.join(held, ["id", VERSION, SEQ], "left_anti")  # nor of any other
    known = known.select("id", *PERSON_PAYLOAD, F.col("op").alias(OP), F.col("version").alias(VERSION), F.col("seq").alias(SEQ), F.col("ts").alias(TS))
    both = known.withColumn("_new", F.lit(False)).unionByName(placed.drop("_last").withColumn("_new", F.lit(True)))
    before = F.struct(F.col(OP).alias("op"), *PERSON_PAYLOAD, "_new", position.alias("at"))
    # At most one known write for each new one, unless some are late.
    seen = with_last_seen(both, before, "_before", expected=2 * batch.count()).where(F.col("_new") | F.col("_before._new"))
    seen = seen.where(F.col("_before").isNull() | (F.col("_before.at") != position))
    found = seen.withColumn("changes", cl.change_rows(F.col("_before"), PERSON_PAYLOAD))
    names = {OP: "op", VERSION: "version", SEQ: "seq", TS: "ts"}
    changes.upsert(found.withColumnsRenamed(names).drop("_new", "_before"), version=epoch + 1, seq=F.lit(0))
    newest = placed.where(F.col("_last").isNull() | (position > F.col("_last"))).groupBy("id").agg(F.max_by(F.struct(*PERSON_PAYLOAD, *names), position).alias("_w"))
    state.upsert(newest.select("id", "_w.*").withColumnsRenamed(names), version=epoch + 1, seq=F.lit(0))
    stored.unpersist()
    late.unpersist()


def start_keyed_scan(spark: SparkSession, source: DataFrame, history: DataFrame | None, target: str,
                     checkpoint: str, start: str = "earliest", cut: int | None = None, since: int | None = None,
                     trigger: dict | None = None, query_name: str = "keyed_scan") -> StreamingQuery:
    """Start (or resume) following raw keyed writes ``source`` from ``start``; see :func:`read_keyed_scan`.

    ``history`` (a batch read of the same writes) supplies the rows at the cut for *full* and
    *latest*, and the table's last version for *latest*; ``cut`` fixes the cut for *full* (and
    may fix it for *latest*); ``since`` is the start time for *timestamp*, in epoch microseconds.
    """
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}")

    def first_start():
        first = cut
        if start == "latest" and cut is None:
            first = int(history.agg(F.max(VERSION)).first()[0] or 0)
        return {"start": start, "cut": first, "since": since}

    first = saved_start(spark, checkpoint, first_start)
    state, changes = scan_tables(spark, target)
    valid = source.where(is_valid_write())
    if first["start"] in ("full", "latest"):
        valid = valid.where(F.col(VERSION) > first["cut"])
        marker = f"{checkpoint.rstrip('/')}-seeded"
        if not is_done(spark, marker):
            at_cut = last_writes(valid_writes(history.where(F.col(VERSION) <= first["cut"]), dedupe=False), columns=(OP, *PERSON_PAYLOAD, TS))
            at_cut = at_cut.withColumn("changes", cl.change_rows(F.lit(None).cast(f"struct<op: string, name: string, age: int, score: double>"), PERSON_PAYLOAD))
            at_cut = at_cut.withColumnsRenamed({OP: "op", VERSION: "version", SEQ: "seq", TS: "ts"}).persist()
            changes.upsert(at_cut, version=0, seq=F.lit(0))
            state.upsert(at_cut, version=0, seq=F.lit(0))
            at_cut.unpersist()
            mark_done(spark, marker)
    return (
        valid.writeStream.queryName(query_name)
        .foreachBatch(for_each_batch(lambda batch, epoch: follow_changes(batch, state, changes, epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_keyed_scan(spark: SparkSession, target: str, checkpoint: str) -> DataFrame:
    """The changes that a keyed scan has followed so far, from the start position it was first started with.

    What one micro-batch changed or corrected is version ``epoch`` + 1 of the table of changes.
    Only if a source write is there more than once, corrected or written again, are the rows
    shuffled to find its last one.
    """
    first = saved_start(spark, checkpoint)
    write = ("id", "version", "seq")
    found = scan_tables(spark, target)[1].writes()
    if not found.groupBy(*write).count().where("count > 1").isEmpty():
        found = snapshot(found, write, ("ts", "changes"))
    if first["start"] == "latest":
        found = found.where(F.col("version") > first["cut"])
    elif first["start"] == "timestamp":
        found = found.where(F.col("ts") >= as_timestamp(first["since"]))
    found = found.select("id", "version", "seq", F.explode("changes").alias("_c"))
    return found.select(
        f"_c.{CHANGE}", "id", *[F.col(f"_c.row.{c}").alias(c) for c in PERSON_PAYLOAD],
        F.col("version").alias(VERSION), F.col("seq").alias(SEQ), f"_c.{SUB}",
    )


LOG_START_POSITIONS = ("earliest", "latest", "timestamp")


def start_log_scan(spark: SparkSession, source: DataFrame, history: DataFrame | None, target: str,
                   checkpoint: str, start: str = "earliest", cut: int | None = None, since=None,
                   trigger: dict | None = None, query_name: str = "log_scan") -> StreamingQuery:
    """Start (or resume) following raw log rows ``source`` from ``start`` into ``target``.

    Accepted rows (``_op`` exactly APPEND) are kept once per ``(_version, _seq)``, also when a
    replayed write lands in a later micro-batch: the writer appends only positions the target
    does not hold. *latest* keeps rows after the cut saved at the first start (``cut``, or the
    log's last version then, from ``history``); *timestamp* keeps rows with ``_ts >= since``.
    Equal content under different positions all stays.
    """
    if start not in LOG_START_POSITIONS:
        raise ValueError(f"start must be one of {LOG_START_POSITIONS}")

    def first_cut():
        if start == "latest" and cut is None:
            row = history.agg(F.max(VERSION)).first()
            return {"cut": int(row[0] or 0)}
        return {"cut": cut}

    saved = saved_start(spark, checkpoint, first_cut)["cut"]
    rows = source.where(F.col(OP) == APPEND)
    if start == "latest":
        rows = rows.where(F.col(VERSION) > saved)
    elif start == "timestamp":
        rows = rows.where(F.col(TS) >= as_timestamp(since))
    rows = rows.select("id", *PERSON_PAYLOAD, VERSION, SEQ, TS)

    def handle(batch: DataFrame, epoch: int) -> None:
        append_new_positions(batch.dropDuplicates([VERSION, SEQ]), target, (VERSION, SEQ))

    return (
        rows.writeStream.queryName(query_name)
        .foreachBatch(for_each_batch(handle))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
