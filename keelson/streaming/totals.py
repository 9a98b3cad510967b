"""Totals kept current by streams, in keyed tables.

Micro-batch ``epoch`` writes version ``epoch`` + 1 and reads earlier versions only, so one that
runs again after a failure writes the same rows once more and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.schema import APPEND, OP, SEQ, TS, UPSERT, VERSION
from keelson.sources.tables import KeyedTable, is_valid_write
from keelson.streaming.scans import COMPACT_EVERY
from keelson.streaming.sinks import for_each_batch


def finite(score: Column) -> Column:
    """The score, or null if it is NaN or infinite."""
    return F.when(F.abs(score) < float("inf"), score)


# --- persons and mean score by age --------------------------------------------------------------


def age_tables(spark: SparkSession, target: str) -> tuple[KeyedTable, KeyedTable]:
    """The last write of each person, and totals by age and size of the score.

    Scores of about the same size are added up together, so that one taken back leaves no
    rounding error larger than the scores that stay. ``size`` -1000 has persons without a score.
    """
    last = T.StructType.fromDDL("id bigint, op string, age int, score double, version bigint, seq bigint")
    totals = T.StructType.fromDDL("known boolean, years int, size int, persons bigint, total double")
    return KeyedTable(spark, f"{target}/persons", last), KeyedTable(spark, f"{target}/totals", totals, key=("known", "years", "size"))


def add_to_ages(batch: DataFrame, persons: KeyedTable, totals: KeyedTable, epoch: int) -> None:
    """Move the persons of micro-batch ``epoch`` from the totals they were in to those they belong to now.

    Only a person's newest write counts, so late writes and copies change nothing.
    """
    if epoch and epoch % COMPACT_EVERY == 0:
        persons.compact(epoch)
        totals.compact(epoch)
    position = F.struct(VERSION, SEQ)
    newest = batch.groupBy("id").agg(F.max_by(F.struct(F.col(OP).alias("op"), "age", "score", F.col(VERSION).alias("version"), F.col(SEQ).alias("seq")), position).alias("new"))
    held = persons.last_writes(epoch).select("id", F.struct("op", "age", "score", "version", "seq").alias("old"))
    moved = newest.join(held, "id", "left")
    later = F.struct("new.version", "new.seq") > F.struct("old.version", "old.seq")
    moved = moved.where(F.col("old").isNull() | later).persist()

    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    rows = moved.select(F.explode(sides).alias("side")).select("side.sign", "side.row.*").where(F.col("op") == UPSERT)
    score = finite(F.col("score"))
    size = F.when(score.isNull(), -1000).when(score == 0, 0).otherwise(F.floor(F.log10(F.abs(score)) / 6)).cast("int")
    keys = [F.col("age").isNotNull().alias("known"), F.coalesce("age", F.lit(0)).alias("years"), size.alias("size")]
    change = rows.groupBy(*keys).agg(F.sum("sign").alias("more"), F.sum(F.col("sign") * F.coalesce(score, F.lit(0.0))).alias("added"))
    before = totals.last_writes(epoch).select(*totals.record.names)
    after = change.join(before, ["known", "years", "size"], "left")
    count = F.coalesce("persons", F.lit(0)) + F.col("more")
    total = F.when(count > 0, F.coalesce("total", F.lit(0.0)) + F.col("added")).otherwise(0.0)
    totals.upsert(after.select("known", "years", "size", count.alias("persons"), total.alias("total")), version=epoch + 1)
    persons.upsert(moved.select("id", "new.*"), version=epoch + 1)
    moved.unpersist()


def start_score_by_age(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None, query_name: str = "score_by_age") -> StreamingQuery:
    """Start (or resume) keeping persons and scores by age from raw keyed writes; see :func:`read_score_by_age`."""
    persons, totals = age_tables(spark, target)
    return (
        source.where(is_valid_write()).writeStream.queryName(query_name)
        .foreachBatch(for_each_batch(lambda batch, epoch: add_to_ages(batch, persons, totals, epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_score_by_age(spark: SparkSession, target: str) -> DataFrame:
    """Persons and their mean score for each age that a live person has; a null age is a group of its own."""
    rows = age_tables(spark, target)[1].live_rows().where("persons > 0")
    scored = F.sum(F.when(F.col("size") > -1000, F.col("persons")))
    found = rows.groupBy("known", "years").agg(F.sum("persons").alias("persons"), (F.sum("total") / scored).alias("mean_score"))
    return found.select(F.when(F.col("known"), F.col("years")).alias("age"), "persons", "mean_score")


# --- activity by person and day -----------------------------------------------------------------


def daily_table(spark: SparkSession, target: str) -> KeyedTable:
    """Activity of each person on each day."""
    record = T.StructType.fromDDL("id bigint, day date, appends bigint, scored bigint, total double, mean_score double")
    return KeyedTable(spark, target, record, key=("id", "day"))


def start_daily_metrics(spark: SparkSession, source: DataFrame, target: str, checkpoint: str,
                        trigger: dict | None = None, query_name: str = "daily_metrics") -> StreamingQuery:
    """Start (or resume) counting accepted log rows by person and UTC day of their write time.

    A write counts for its own day, however late it comes, and once, however often it is
    replayed: Spark keeps the positions seen as state of the stream.
    """
    table = daily_table(spark, target)

    def add(batch: DataFrame, epoch: int) -> None:
        if epoch and epoch % COMPACT_EVERY == 0:
            table.compact(epoch)
        score = finite(F.col("score"))
        more = batch.groupBy("id", "day").agg(F.count(F.lit(1)).alias("_appends"), F.count(score).alias("_scored"), F.sum(score).alias("_total"))
        before = table.last_writes(epoch).select("id", "day", "appends", "scored", "total")
        added = more.join(before, ["id", "day"], "left").select(
            "id", "day", *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("appends", "scored", "total")]
        )
        table.upsert(added.withColumn("mean_score", F.when(F.col("scored") > 0, F.col("total") / F.col("scored"))), version=epoch + 1)

    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(TS) / 86_400_000_000).cast("int"))  # in any session's time zone
    rows = source.where((F.col(OP) == APPEND) & F.col("id").isNotNull()).select("id", "score", day.alias("day"), VERSION, SEQ)
    return (
        rows.dropDuplicates([VERSION, SEQ]).writeStream.queryName(query_name)
        .foreachBatch(for_each_batch(add))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
