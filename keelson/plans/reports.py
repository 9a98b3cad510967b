"""How many rows each job on the keyed person table passes on."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keelson.functions.projection import tap
from keelson.functions.scalar import below_threshold
from keelson.operators import changelog as cl
from keelson.operators.snapshot import snapshot
from keelson.plans.jobs import DELETE_THRESHOLD, with_retries
from keelson.plans.sql import CHANGELOG_SQL, snapshot_sql
from keelson.sources.tables import read_table

LOG = logging.getLogger(__name__)

#: Batch up to which each job reads a snapshot; later writes reach it as changes.
CUTS = {"scan_full": 15, "project_fields": 15, "job_replicate": 240, "scan_latest": 600}


def _low_changes(writes: DataFrame) -> DataFrame:
    """Changes that make the deleting job delete a key, and those that its own deletions add."""
    low = below_threshold("score", DELETE_THRESHOLD)
    return cl.changelog(writes, payload=("score",)).where(low).select("id").unionByName(snapshot(writes, payload=("score",)).where(low).select("id"))


#: What passes through each job.
PASSED: dict[str, Callable[[DataFrame], DataFrame]] = {
    "scan_changelog_earliest": lambda writes: cl.changelog(writes, payload=()),
    "scan_full": lambda writes: cl.scan_full(writes, CUTS["scan_full"], payload=()),
    "project_fields": lambda writes: cl.scan_full(writes, CUTS["project_fields"], payload=()),
    "job_replicate": lambda writes: cl.scan_full(writes, CUTS["job_replicate"], payload=()),
    "scan_latest": lambda writes: cl.scan_latest(writes, CUTS["scan_latest"], payload=()),
    "job_delete_low_scores": _low_changes,
}


def rows_passed(job: str, rows: Callable[[], DataFrame], attempts: int = 3, delay_s: float = 10.0) -> int:
    """Run a job's rows to their end and report how many there were; a run that failed counts nothing."""

    def run() -> int:
        seen = Observation(job)
        tap(rows(), seen).write.format("noop").mode("overwrite").save()
        return seen.get["rows"]

    count = with_retries(run, attempts, delay_s)
    LOG.info("%s: %d rows seen", job, count)
    return count


def _full_sql(job: str) -> str:
    return (f"SELECT '{job}' AS job_name, (SELECT count(*) FROM ({snapshot_sql(upto=str(CUTS[job]))}))"
            f" + (SELECT count(*) FROM changes WHERE _version > {CUTS[job]}) AS rows_seen")


_LOW = f"score < {DELETE_THRESHOLD} AND NOT isnan(score)"
JOB_RUN_REPORT_SQL = f"""
WITH changes AS ({CHANGELOG_SQL})
SELECT 'scan_changelog_earliest' AS job_name, count(*) AS rows_seen FROM changes
UNION ALL {_full_sql('scan_full')} UNION ALL {_full_sql('project_fields')} UNION ALL {_full_sql('job_replicate')}
UNION ALL SELECT 'scan_latest', count(*) FROM changes WHERE _version > {CUTS['scan_latest']}
UNION ALL SELECT 'job_delete_low_scores', (SELECT count(*) FROM changes WHERE {_LOW}) + (SELECT count(*) FROM ({snapshot_sql()}) WHERE {_LOW})
"""


def job_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each printing, replicating or deleting job with the number of rows that it passed on."""
    writes = read_table(spark, folder, "person_writes")
    counts = [(job, rows_passed(job, lambda: passed(writes))) for job, passed in PASSED.items()]
    return spark.createDataFrame(counts, "job_name string, rows_seen bigint")
