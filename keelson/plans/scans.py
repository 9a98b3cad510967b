"""Reading the person tables from each start position, as snapshots and as changelogs.

Start positions of a keyed table: *earliest* (the whole change history), *full* (the
snapshot at a saved cut, then later changes), *latest* (only changes after the saved cut),
*timestamp* (changes caused by writes made at or after a time), plus a version range for
incremental consumers. Log tables are read from earliest, from a cut or from a time.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson.functions.projection import print_rows, project_fields, tap
from keelson.functions.scalar import render_person
from keelson.operators import changelog as cl
from keelson.operators import snapshot as sn
from keelson.plans.sql import ACCEPTED_LOG_SQL, CHANGELOG_SQL, snapshot_sql
from keelson.schema import CHANGE, PERSON_FIELDS, PERSON_OUT, SEQ, TS, VERSION
from keelson.functions.scalar import as_timestamp
from keelson.session import run_folder
from keelson.sources.catalog import saved_cut, start_time
from keelson.sources.tables import accepted_appends, read_table

LOG = logging.getLogger(__name__)

CHANGE_COLUMNS = [CHANGE, *PERSON_FIELDS, VERSION, SEQ]


def _printed(df: DataFrame, line: Column, job: str) -> DataFrame:
    """Print each row's ``line`` under a label and keep the row below the shared folder, so that rows are printed
    once however often the result is read; the number of rows is logged when all are through."""
    seen = Observation(job)
    kept = run_folder(df.sparkSession, job)
    tap(print_rows(df, line, job), seen).write.parquet(kept)
    LOG.info("%s: %d rows seen", job, seen.get["rows"])
    return df.sparkSession.read.schema(df.schema).parquet(kept)


def _print_changes(df: DataFrame, job: str) -> DataFrame:
    return _printed(df, F.concat(F.col(CHANGE), F.lit(" "), render_person(processed_time=None)), job)


# --- keyed table: snapshots --------------------------------------------------------------

SCAN_SNAPSHOT_SQL = snapshot_sql()


def scan_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current contents of the keyed person table: the live row of each key."""
    return sn.snapshot(read_table(spark, folder, "person_writes"))


SNAPSHOT_AS_OF_VERSION = 360
SNAPSHOT_AS_OF_SQL = snapshot_sql(upto=str(SNAPSHOT_AS_OF_VERSION))


def snapshot_as_of(spark: SparkSession, folder: str, version: int = SNAPSHOT_AS_OF_VERSION) -> DataFrame:
    """The keyed person table as it stood after write batch ``version``."""
    return sn.snapshot_as_of(read_table(spark, folder, "person_writes"), version)


DIFF_FROM, DIFF_TO = 240, 480
SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({snapshot_sql(upto=str(DIFF_FROM))}), b AS ({snapshot_sql(upto=str(DIFF_TO))})
SELECT coalesce(a.id, b.id) AS id,
       CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END AS diff,
       a.name AS old_name, a.age AS old_age, a.score AS old_score,
       b.name AS new_name, b.age AS new_age, b.score AS new_score
FROM a FULL OUTER JOIN b ON a.id = b.id
WHERE a.id IS NULL OR b.id IS NULL
   OR a.name IS DISTINCT FROM b.name OR a.age IS DISTINCT FROM b.age
   OR (a.score IS DISTINCT FROM b.score AND NOT (isnan(a.score) AND isnan(b.score)))
"""


def snapshot_diff(spark: SparkSession, folder: str, before: int = DIFF_FROM, after: int = DIFF_TO) -> DataFrame:
    """Persons inserted, deleted or changed between two versions of the keyed table."""
    return sn.snapshot_diff(read_table(spark, folder, "person_writes"), before, after)


# --- keyed table: changelogs ---------------------------------------------------------------

SCAN_CHANGELOG_EARLIEST_SQL = f"SELECT _change, id, name, age, score, _version, _seq FROM ({CHANGELOG_SQL})"


def scan_changelog_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed person table's whole change history, printed under a label and counted."""
    changes = cl.changelog(read_table(spark, folder, "person_writes")).select(*CHANGE_COLUMNS)
    return _print_changes(changes, "scan_changelog_earliest")


RANGE_FROM, RANGE_TO = 240, 480
SCAN_CHANGELOG_RANGE_SQL = (
    f"SELECT _change, id, name, age, score, _version, _seq FROM ({CHANGELOG_SQL}) "
    f"WHERE _version > {RANGE_FROM} AND _version <= {RANGE_TO}"
)


def scan_changelog_range(spark: SparkSession, folder: str, after: int = RANGE_FROM, upto: int = RANGE_TO) -> DataFrame:
    """Changes caused by writes in versions ``after < _version <= upto``."""
    writes = read_table(spark, folder, "person_writes")
    return cl.changes_between(writes, after=after, upto=upto).select(*CHANGE_COLUMNS)


SCAN_FULL_SQL = f"""
WITH c AS (SELECT start_version AS cut FROM job_runs WHERE job_name = 'scan_full'),
s AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, _seq DESC) AS rn
    FROM person_writes WHERE _op IN ('UPSERT', 'DELETE') AND id IS NOT NULL
      AND _version <= (SELECT cut FROM c)
  ) WHERE rn = 1 AND _op = 'UPSERT'
)
SELECT '+I' AS _change, id, name, age, score, _version, _seq FROM s
UNION ALL
SELECT _change, id, name, age, score, _version, _seq FROM ({CHANGELOG_SQL})
WHERE _version > (SELECT cut FROM c)
"""


def scan_full(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot at the cut saved by the ``scan_full`` job, then every later change, printed."""
    cut = saved_cut(spark, folder, "scan_full")
    changes = cl.scan_full(read_table(spark, folder, "person_writes"), cut).select(*CHANGE_COLUMNS)
    return _print_changes(changes, "scan_full")


SCAN_LATEST_SQL = (
    f"SELECT _change, id, name, age, score, _version, _seq FROM ({CHANGELOG_SQL}) "
    "WHERE _version > (SELECT start_version FROM job_runs WHERE job_name = 'scan_latest')"
)


def scan_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Changes made after the ``scan_latest`` job first started (its saved cut), printed."""
    cut = saved_cut(spark, folder, "scan_latest")
    changes = cl.scan_latest(read_table(spark, folder, "person_writes"), cut).select(*CHANGE_COLUMNS)
    return _print_changes(changes, "scan_latest")


SCAN_TIMESTAMP_SQL = (
    f"SELECT _change, id, name, age, score, _version, _seq, _ts FROM ({CHANGELOG_SQL}) "
    "WHERE _ts >= (SELECT start_ts FROM job_runs WHERE job_name = 'scan_timestamp')"
)


def scan_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Changes caused by writes made at or after the ``scan_timestamp`` job's start time."""
    t = start_time(spark, folder, "scan_timestamp")
    changes = cl.scan_since(read_table(spark, folder, "person_writes"), t)
    return changes.select(*CHANGE_COLUMNS, TS)


PROJECT_FIELDS_REQUEST = ("id", "name", "score")
PROJECT_FIELDS_SQL = (
    "SELECT id, name, CAST(NULL AS INTEGER) AS age, score, CAST(NULL AS BIGINT) AS processed_time "
    f"FROM ({SCAN_FULL_SQL})"
)


def projected_persons(writes: DataFrame, cut: int) -> DataFrame:
    """Snapshot at ``cut`` and later changes as records with only id, name and score.

    Keyed state is resolved first (on key, op and position), then the record is projected;
    the unrequested ``age`` is never read from storage.
    """
    payload = [c for c in PROJECT_FIELDS_REQUEST if c != "id"]
    return project_fields(cl.scan_full(writes, cut, payload=payload), PROJECT_FIELDS_REQUEST, PERSON_OUT)


def project_fields_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The *full* scan from the saved cut with only id, name and score requested, printed."""
    projected = projected_persons(read_table(spark, folder, "person_writes"), saved_cut(spark, folder, "scan_full"))
    return _printed(projected, render_person(age=F.lit(None).cast("int")), "project_fields")


CHANGELOG_COUNTS_SQL = f"""
WITH c AS ({CHANGELOG_SQL}), k(kind) AS (VALUES ('+I'), ('-U'), ('+U'), ('-D'))
SELECT k.kind, CAST(count(c._change) AS BIGINT) AS n FROM k LEFT JOIN c ON c._change = k.kind GROUP BY k.kind
UNION ALL
SELECT 'live', CAST(count(*) AS BIGINT) FROM ({snapshot_sql()})
"""


def changelog_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Change rows of each kind over the whole history, and the number of live keys."""
    return cl.change_counts(read_table(spark, folder, "person_writes"))


# --- log table -----------------------------------------------------------------------------

LOG_COLUMNS = [*PERSON_FIELDS, VERSION, SEQ, TS]
SCAN_LOG_EARLIEST_SQL = f"SELECT id, name, age, score, _version, _seq, _ts FROM ({ACCEPTED_LOG_SQL})"


def scan_log_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted row of the person log from its first write; equal content kept."""
    return accepted_appends(read_table(spark, folder, "person_log")).select(*LOG_COLUMNS)


LOG_LATEST_CUT = 600
SCAN_LOG_LATEST_SQL = f"{SCAN_LOG_EARLIEST_SQL} WHERE _version > {LOG_LATEST_CUT}"


def scan_log_latest(spark: SparkSession, folder: str, cut: int = LOG_LATEST_CUT) -> DataFrame:
    """Accepted person log rows appended after the saved start cut (by position, not time)."""
    rows = read_table(spark, folder, "person_log").where(F.col(VERSION) > cut)
    return accepted_appends(rows).select(*LOG_COLUMNS)


SCAN_LOG_TIMESTAMP_SQL = (
    f"{SCAN_LOG_EARLIEST_SQL} WHERE _ts >= (SELECT start_ts FROM job_runs WHERE job_name = 'scan_timestamp')"
)


def scan_log_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted person log rows written at or after the ``scan_timestamp`` start time."""
    t = start_time(spark, folder, "scan_timestamp")
    rows = read_table(spark, folder, "person_log").where(F.col(TS) >= as_timestamp(t))
    return accepted_appends(rows).select(*LOG_COLUMNS)


LOG_LATEST_PER_ID_SQL = f"""
SELECT id, name, age, score, _version, _seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, _seq DESC) AS rn
  FROM ({ACCEPTED_LOG_SQL}) WHERE id IS NOT NULL
) WHERE rn = 1
"""


def log_latest_per_id(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed view of the person log: each person's most recently appended row."""
    return sn.latest_appended(read_table(spark, folder, "person_log"))
