"""Streaming jobs run to the end of the available input, then read back from their targets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.udf import process_rows
from keelson.operators import changelog as cl
from keelson.operators.snapshot import snapshot
from keelson.plans.jobs import (
    FIXED_CLOCK_MS,
    JOB_CHECKPOINTED_UPSERT_SQL,
    accept_writes,
    shared_target,
    target_snapshot,
)
from keelson.plans.feeds import JOB_REPLICATE_FEED_SQL
from keelson.plans.scans import CHANGE_COLUMNS, SCAN_CHANGELOG_EARLIEST_SQL, SCAN_FULL_SQL, SCAN_LATEST_SQL
from keelson.plans.sql import ACCEPTED_LOG_SQL, snapshot_sql
from keelson.schema import APPEND, CHANGE, OP, PERSON_FEED
from keelson.session import run_folder
from keelson.sources.catalog import saved_cut
from keelson.sources.tables import KeyedTable, is_valid_write, read_table, stream_table
from keelson.streaming.enrich import read_enriched, start_log_enrichment
from keelson.streaming.jobs import FEED_PAYLOAD, start_checkpointed_upsert, start_feed_replica
from keelson.streaming.merge import master_table, read_merged, start_merge
from keelson.streaming.recovery import run_with_restarts
from keelson.streaming.scans import read_keyed_scan, start_keyed_scan, start_log_scan
from keelson.streaming.totals import daily_table, read_score_by_age, start_daily_metrics, start_score_by_age

__all__ = ["JOB_CHECKPOINTED_UPSERT_SQL", "JOB_REPLICATE_FEED_SQL"]

JOB_APPEND_ENRICH_SQL = f"""
SELECT id, name, age, CASE WHEN age > 25 AND score IS NOT NULL THEN score + 5.0 ELSE score END AS score,
       {FIXED_CLOCK_MS} AS processed_time, _version, _seq
FROM ({ACCEPTED_LOG_SQL})
"""


def job_append_enrich(spark: SparkSession, folder: str, clock_ms: int | None = FIXED_CLOCK_MS,
                      max_files_per_trigger: int = 16) -> DataFrame:
    """Enrich the person log into ``person_enriched`` as a stream from earliest, checkpointed."""
    run = run_folder(spark, "job_append_enrich")
    schema = read_table(spark, folder, "person_log").schema
    source = stream_table(spark, folder, "person_log", schema, maxFilesPerTrigger=max_files_per_trigger)
    query = start_log_enrichment(source, f"{run}/person_enriched", f"{run}/quarantine", f"{run}/checkpoint", clock_ms)
    query.awaitTermination()
    return read_enriched(spark, f"{run}/person_enriched")


STREAM_CHANGELOG_SQL = SCAN_CHANGELOG_EARLIEST_SQL


def _followed(spark: SparkSession, folder: str, name: str, start: str, cut: int | None = None) -> DataFrame:
    """Follow the keyed person table from ``start`` to the end of what is there, and read its changes."""
    run = run_folder(spark, name)
    history = read_table(spark, folder, "person_writes")
    source = stream_table(spark, folder, "person_writes", history.schema, maxFilesPerTrigger=1000)
    start_keyed_scan(spark, source, history, f"{run}/person_writes", f"{run}/checkpoint", start, cut=cut,
                     query_name=name).awaitTermination()
    return read_keyed_scan(spark, f"{run}/person_writes", f"{run}/checkpoint").select(*CHANGE_COLUMNS)


def stream_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed person table's changes followed as a stream from its earliest write, each write landed
    exactly once under a checkpoint."""
    return _followed(spark, folder, "stream_changelog", "earliest")


def job_checkpointed_upsert(spark: SparkSession, folder: str, clock_ms: int | None = FIXED_CLOCK_MS) -> DataFrame:
    """Upsert score + 0.1 into the shared target from the saved cut, exactly once.

    Starting again on the same checkpoint resumes: the saved cut is kept and committed
    micro-batches are not applied twice.
    """
    run = run_folder(spark, "job_checkpointed_upsert")
    accept_writes(spark, folder, run)
    target = shared_target(spark, folder, f"{run}/person_out_writes")
    cut = saved_cut(spark, folder, "job_checkpointed_upsert", 9009)
    history = read_table(spark, folder, "person_writes")
    source = stream_table(spark, folder, "person_writes", history.schema, maxFilesPerTrigger=1000)
    query = start_checkpointed_upsert(spark, source, history, target, f"{run}/checkpoint", cut, 0.1, clock_ms,
                                      trigger={"availableNow": True})
    query.awaitTermination()
    return target_snapshot(target)


def job_replicate_feed(spark: SparkSession, folder: str, restarts: int = 3, delay_s: float = 10.0) -> DataFrame:
    """Apply the upstream change feed to the keyed replica ``person_mirror`` (upsert mode
    with deletes), restarting from the checkpoint after a failure up to ``restarts`` times."""
    run = run_folder(spark, "job_replicate_feed")
    mirror = KeyedTable(spark, f"{run}/person_mirror", PERSON_FEED)
    schema = read_table(spark, folder, "person_changes").schema
    feed = stream_table(spark, folder, "person_changes", schema, maxFilesPerTrigger=1000)
    run_with_restarts(lambda: start_feed_replica(spark, feed, mirror, f"{run}/checkpoint"), restarts, delay_s)
    return snapshot(mirror.writes(), payload=FEED_PAYLOAD)


def score_events(change: dict):
    """Example user function: one event row per insert or update-after, none for an
    update-before, and a key-only row for a delete."""
    kind = change[CHANGE]
    if kind in ("+I", "+U"):
        yield {"id": change["id"], "name": change["name"], "age": change["age"], "score": change["score"]}
    elif kind == "-D":
        yield {"id": change["id"], "name": None, "age": None, "score": None}


def udf_process(spark: SparkSession, folder: str, fn=score_events) -> DataFrame:
    """A user per-row function applied to every change of the keyed person table, emitting
    zero or more person rows per change."""
    changes = cl.changelog(read_table(spark, folder, "person_writes"))
    return process_rows(changes, fn, "id bigint, name string, age int, score double")


SCAN_FULL_STREAM_SQL = SCAN_FULL_SQL


def scan_full_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The *full* start position as a stream: the snapshot at the cut saved by the
    ``scan_full`` job as ``+I`` rows, then every later change."""
    return _followed(spark, folder, "scan_full_stream", "full", saved_cut(spark, folder, "scan_full"))


SCAN_LATEST_STREAM_SQL = SCAN_LATEST_SQL


def scan_latest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The *latest* start position as a stream: only changes after the cut the ``scan_latest``
    job saved at its first start (kept on restart)."""
    return _followed(spark, folder, "scan_latest_stream", "latest", saved_cut(spark, folder, "scan_latest"))


def log_scan_stream_sql(cut: int = 600, since: str = "2025-06-20 00:00:00") -> str:
    """Accepted log rows that each start position covers."""
    row = "id, name, age, score, _version, _seq, _ts"
    starts = {"earliest": "true", "latest": f"_version > {cut}", "timestamp": f"_ts >= TIMESTAMP '{since}'"}
    return " UNION ALL ".join(f"SELECT '{k}' AS start, {row} FROM ({ACCEPTED_LOG_SQL}) WHERE {v}" for k, v in starts.items())


LOG_SCAN_STREAM_SQL = log_scan_stream_sql()


def log_scan_stream(spark: SparkSession, folder: str, cut: int = 600, since: int = 1_750_377_600_000_000) -> DataFrame:
    """The person log followed as a stream from its earliest write, from after version ``cut`` and from the
    time ``since`` (epoch microseconds), each accepted write once."""
    run = run_folder(spark, "log_scan_stream")
    schema = read_table(spark, folder, "person_log").schema
    found = []
    for start in ("earliest", "latest", "timestamp"):
        source = stream_table(spark, folder, "person_log", schema)
        start_log_scan(spark, source, None, f"{run}/{start}", f"{run}/{start}-checkpoint", start, cut=cut, since=since,
                       query_name=f"log_scan_{start}").awaitTermination()
        rows = spark.read.parquet(f"{run}/{start}")
        found.append(rows.select(F.lit(start).alias("start"), "id", "name", "age", "score", "_version", "_seq", "_ts"))
    return reduce(DataFrame.unionByName, found)


JOB_SCORE_BY_AGE_SQL = f"""
SELECT age, count(*) AS persons, avg(score) FILTER (WHERE isfinite(score)) AS mean_score FROM ({snapshot_sql()}) GROUP BY age
"""


def job_score_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Number of persons and their mean score by age, kept current while the keyed person table is followed."""
    run = run_folder(spark, "job_score_by_age")
    source = stream_table(spark, folder, "person_writes", read_table(spark, folder, "person_writes").schema, maxFilesPerTrigger=1000)
    start_score_by_age(spark, source, f"{run}/ages", f"{run}/checkpoint").awaitTermination()
    return read_score_by_age(spark, f"{run}/ages")


JOB_DAILY_METRICS_SQL = f"""
SELECT id, CAST(_ts AS DATE) AS day, count(*) AS appends, avg(score) FILTER (WHERE isfinite(score)) AS mean_score
FROM ({ACCEPTED_LOG_SQL}) WHERE id IS NOT NULL GROUP BY ALL
"""


def job_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log writes and their mean score by person and day, in a table with both as its key."""
    run = run_folder(spark, "job_daily_metrics")
    source = stream_table(spark, folder, "person_log", read_table(spark, folder, "person_log").schema, maxFilesPerTrigger=1000)
    start_daily_metrics(spark, source, f"{run}/person_daily", f"{run}/checkpoint").awaitTermination()
    return daily_table(spark, f"{run}/person_daily").live_rows().select("id", "day", "appends", "mean_score")


JOB_MERGE_SOURCES_SQL = """
WITH w AS (
  SELECT id, name, age, score, 'person_log' AS source, 0 AS rank, false AS gone, _version, _seq FROM person_log WHERE _op = 'APPEND'
  UNION ALL SELECT id, name, age, score, 'person_changes', 1, _change = '-D', _version, _seq FROM person_changes WHERE _change IN ('+I', '+U', '-D')
  UNION ALL SELECT id, name, age, score, 'person_writes', 2, _op = 'DELETE', _version, _seq FROM person_writes WHERE _op IN ('UPSERT', 'DELETE')
),
last AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, rank DESC, _seq DESC) AS n FROM w WHERE id IS NOT NULL)
SELECT id, name, age, score, source, _version, _seq FROM last WHERE n = 1 AND NOT gone
"""


def job_merge_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The person log, the upstream feed and the keyed person table merged into one master table, the latest write winning."""
    run = run_folder(spark, "job_merge_sources")
    accepted = {"person_log": F.col(OP) == APPEND, "person_changes": F.col(CHANGE).isNotNull(), "person_writes": is_valid_write()}
    sources = {
        name: stream_table(spark, folder, name, read_table(spark, folder, name).schema, maxFilesPerTrigger=1000).where(rows)
        for name, rows in accepted.items()
    }
    master = master_table(spark, f"{run}/person_master")
    start_merge(sources, master, f"{run}/checkpoint", query_name="job_merge_sources").awaitTermination()
    return read_merged(master)
