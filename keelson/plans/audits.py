"""Checks and reports over stored writes: quarantine, replays, key counts, bucket layout,
merged streams and printable records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.projection import print_rows
from keelson.functions.scalar import render_person
from keelson.operators.audit import approx_keys, repeated_rows
from keelson.operators.bucketing import BUCKET, write_bucketed
from keelson.plans.sql import ACCEPTED_LOG_SQL, VALID_WRITES_SQL
from keelson.schema import OP, PERSON_FIELDS, SEQ, UPSERT, VERSION
from keelson.session import run_folder
from keelson.sources.tables import LogTable, accepted_appends, quarantined, read_table, valid_writes

QUARANTINE_INVALID_WRITES_SQL = """
SELECT DISTINCT 'person_writes' AS table_name, id, _op, _version, _seq,
       CASE WHEN _op IS NULL OR _op NOT IN ('UPSERT', 'DELETE') THEN 'bad_op' ELSE 'null_key' END AS reason
FROM person_writes WHERE _op IS NULL OR _op NOT IN ('UPSERT', 'DELETE') OR id IS NULL
UNION ALL
SELECT DISTINCT 'person_log', id, _op, _version, _seq, 'bad_op' FROM person_log WHERE _op IS NULL OR _op <> 'APPEND'
"""


def quarantine_invalid_writes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw writes the keyed and log person tables must refuse, each with its reason.

    They are written to a side table; the remaining rows pass on unchanged (see
    :func:`keelson.sources.tables.valid_writes` and :func:`accepted_appends`).
    """
    run = run_folder(spark, "quarantine_invalid_writes")
    side = LogTable(spark, f"{run}/quarantine")
    side.append(
        quarantined(read_table(spark, folder, "person_writes"), "person_writes", "keyed").unionByName(
            quarantined(read_table(spark, folder, "person_log"), "person_log", "log")
        )
    )
    return side.read().select("table_name", "id", OP, VERSION, SEQ, "reason")


WRITE_TABLES = ("person_writes", "person_log", "person_out_writes", "person_changes")


def _repeats_sql(table: str, columns: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, _version, CAST(sum(n - 1) AS BIGINT) AS repeated_rows FROM "
        f"(SELECT _version, count(*) AS n FROM {table} GROUP BY {columns}) WHERE n > 1 GROUP BY _version"
    )


_WRITE_COLUMNS = "id, name, age, score, _op, _version, _seq, _ts, _batch"
REPLAYED_BATCHES_SQL = " UNION ALL ".join(
    [
        _repeats_sql("person_writes", _WRITE_COLUMNS),
        _repeats_sql("person_log", _WRITE_COLUMNS),
        _repeats_sql("person_out_writes", "id, name, age, score, processed_time, _op, _version, _seq, _ts, _batch"),
        _repeats_sql("person_changes", "id, name, age, score, profile, tags, _change, _version, _seq, _ts"),
    ]
)


def replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Write batches applied more than once, per table: rows beyond the first copy."""
    parts = [repeated_rows(read_table(spark, folder, t), t) for t in WRITE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_keys_per_version(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct persons each write batch's valid writes touched."""
    return approx_keys(valid_writes(read_table(spark, folder, "person_writes"), dedupe=False))


def sink_bucketed(spark: SparkSession, folder: str, group: bool = True, buckets: int = 4) -> DataFrame:
    """Every valid write once, written partitioned by ``_bucket`` (``buckets`` buckets by id)."""
    run = run_folder(spark, "sink_bucketed")
    writes = valid_writes(read_table(spark, folder, "person_writes")).select(*PERSON_FIELDS, OP, VERSION, SEQ)
    write_bucketed(writes, f"{run}/person_bucketed", buckets=buckets, group=group)
    stored = spark.read.parquet(f"{run}/person_bucketed")
    return stored.select(*PERSON_FIELDS, OP, VERSION, SEQ, F.col(BUCKET).cast("int").alias(BUCKET))


UNION_STREAMS_SQL = f"""
SELECT 'person_log' AS source, id, name, age, score, _version, _seq FROM ({ACCEPTED_LOG_SQL})
UNION ALL
SELECT 'person_writes', id, name, age, score, _version, _seq FROM ({VALID_WRITES_SQL}) WHERE _op = 'UPSERT'
"""


def union_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted log rows and valid keyed upserts merged into one shared log target, every
    row kept (no duplicate removal across the two inputs)."""
    run = run_folder(spark, "union_streams")
    columns = [*PERSON_FIELDS, VERSION, SEQ]
    log = accepted_appends(read_table(spark, folder, "person_log")).select(F.lit("person_log").alias("source"), *columns)
    upserts = valid_writes(read_table(spark, folder, "person_writes")).where(F.col(OP) == UPSERT)
    merged = log.unionByName(upserts.select(F.lit("person_writes").alias("source"), *columns))
    target = LogTable(spark, f"{run}/person_union")
    target.append(merged)
    return target.read().select("source", *columns)


def render_record(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted log row as the printable record text of job logs, printed under a label."""
    rows = accepted_appends(read_table(spark, folder, "person_log"))
    lines = rows.select(VERSION, SEQ, F.concat(F.lit("Processed: "), render_person(processed_time=None)).alias("line"))
    return print_rows(lines, F.col("line"), "render")


HOT_KEY_SHARE = 0.01
HOT_KEY_REPORT_SQL = f"""
WITH v AS ({VALID_WRITES_SQL}), c AS (SELECT id, count(*) AS writes FROM v GROUP BY id)
SELECT id, CAST(writes AS BIGINT) AS writes, writes / (SELECT sum(writes) FROM c) AS share
FROM c WHERE writes > {HOT_KEY_SHARE} * (SELECT sum(writes) FROM c)
"""


def hot_key_report(spark: SparkSession, folder: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys whose valid writes (each write once) exceed ``share`` of all valid writes.

    These are the keys a per-key window would load onto a single task; the changelog splits
    such keys by write batch. Counting is a map-side-combined aggregate; only the total
    count comes back to the driver.
    """
    positions = valid_writes(read_table(spark, folder, "person_writes")).select("id", VERSION, SEQ)
    counts = positions.groupBy("id").agg(F.count(F.lit(1)).alias("writes"))
    total = positions.count()
    return counts.where(F.col("writes") > share * total).select(
        "id", "writes", (F.col("writes") / F.lit(float(total))).alias("share")
    )
