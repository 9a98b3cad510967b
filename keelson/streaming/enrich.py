"""Continuous enrichment of the person log into the enriched log.

Reads the log from its earliest write and follows new files. Each micro-batch:
quarantines rows whose ``_op`` is not APPEND (side table), keeps accepted writes once per
``(_version, _seq)``, adds 5 to the score of people older than 25, stamps processing time and
appends to the enriched log (partitioned by the source ``_version``). Progress is kept in
the checkpoint; a restart resumes after the last committed micro-batch, and the writers
make a replayed batch add nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keelson.functions.scalar import add_conditional, now_ms
from keelson.schema import OP, PERSON_FIELDS, SEQ, VERSION
from keelson.sources.tables import accepted_appends, quarantined
from keelson.streaming.recovery import batch_clock
from keelson.streaming.sinks import append_new_positions, for_each_batch

ENRICHED_COLUMNS = [*PERSON_FIELDS, "processed_time", VERSION, SEQ]


def enrich(rows: DataFrame, clock_ms: int | None = None) -> DataFrame:
    """Enriched rows: score + 5 when age > 25, processing stamp, source position kept."""
    return rows.select(
        "id", "name", "age", add_conditional("score", "age", 25, 5.0).alias("score"),
        now_ms(clock_ms).alias("processed_time"), VERSION, SEQ,
    )


def start_log_enrichment(source: DataFrame, target: str, quarantine: str, checkpoint: str,
                         clock_ms: int | None = None, trigger: dict | None = None,
                         query_name: str = "job_append_enrich",
                         after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start the enrichment stream from streaming ``source`` (raw person log rows).

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process what is there
    and stop). ``after_write(epoch)`` runs after a batch is written and before it is
    committed, for monitoring.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        append_new_positions(
            quarantined(batch, "person_log", "log"), quarantine, ("id", VERSION, SEQ)
        )
        fresh = enrich(accepted_appends(batch), batch_clock(batch.sparkSession, checkpoint, epoch, clock_ms))
        append_new_positions(fresh, target, (VERSION, SEQ))
        if after_write is not None:
            after_write(epoch)

    return (
        source.writeStream.queryName(query_name)
        .foreachBatch(for_each_batch(handle))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_enriched(spark: SparkSession, target: str) -> DataFrame:
    """The enriched log as stored, in its record layout."""
    return spark.read.parquet(target).select(*ENRICHED_COLUMNS)
