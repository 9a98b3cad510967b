"""Consuming the upstream person change feed: typed reads, validation, and application to
keyed and append-only targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions.projection import conform_positional as conform
from keelson.operators.apply import as_appends, as_upsert_writes, net_writes
from keelson.operators.feed import feed_problems
from keelson.schema import CHANGE, PERSON_FEED, SEQ, UPSERT, VERSION
from keelson.session import run_folder
from keelson.sources.tables import KeyedTable, LogTable, read_table

FEED_PAYLOAD = ("name", "age", "score", "profile", "tags")

CONFORM_POSITIONAL_SQL = "SELECT id, name, age, score, CAST(NULL AS BIGINT) AS processed_time FROM person_changes"


def conform_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored feed row as a typed person record, bound by field position."""
    return conform(read_table(spark, folder, "person_changes"))


VALIDATE_CHANGE_FEED_SQL = """
WITH r AS (SELECT DISTINCT id, _change, _version, _seq FROM person_changes),
w AS (
  SELECT *, lag(_change) OVER o AS prev, lead(_change) OVER o AS next,
    last_value(CASE WHEN _change <> '-U' THEN _change END IGNORE NULLS)
      OVER (PARTITION BY id ORDER BY _version, _seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state
  FROM r WINDOW o AS (PARTITION BY id ORDER BY _version, _seq)
)
SELECT id, _change, _version, _seq, 'insert_present' AS problem FROM w WHERE _change = '+I' AND state IN ('+I', '+U')
UNION ALL SELECT id, _change, _version, _seq, 'delete_absent' FROM w WHERE _change = '-D' AND coalesce(state, '-D') = '-D'
UNION ALL SELECT id, _change, _version, _seq, 'update_absent' FROM w WHERE _change = '-U' AND coalesce(state, '-D') = '-D'
UNION ALL SELECT id, _change, _version, _seq, 'lone_after' FROM w WHERE _change = '+U' AND coalesce(prev, '') <> '-U'
UNION ALL SELECT id, _change, _version, _seq, 'lone_before' FROM w WHERE _change = '-U' AND coalesce(next, '') <> '+U'
"""


def validate_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows that break the change rules for their key, written to a side table."""
    run = run_folder(spark, "validate_change_feed")
    side = LogTable(spark, f"{run}/feed_problems")
    side.append(feed_problems(read_table(spark, folder, "person_changes")))
    return side.read().select("id", CHANGE, VERSION, SEQ, "problem")


def _last_rows_sql(changes: str) -> str:
    return f"""
SELECT id, name, age, score, profile, tags, _change FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, _seq DESC) AS rn
  FROM person_changes WHERE _change IN ({changes})
) WHERE rn = 1
"""


_UPSERT_MODE_ROWS_SQL = _last_rows_sql("'+I', '+U', '-D'")
_UPSERT_ROWS_SQL = _last_rows_sql("'+I', '+U'")
JOB_REPLICATE_FEED_SQL = (
    f"SELECT id, name, age, score, profile, tags FROM ({_UPSERT_MODE_ROWS_SQL}) WHERE _change <> '-D'"
)
APPLY_CHANGELOG_IGNORE_DELETES_SQL = f"SELECT id, name, age, score, profile, tags FROM ({_UPSERT_ROWS_SQL})"


def mirror_table(spark: SparkSession, location: str) -> KeyedTable:
    """An empty keyed table of feed rows (person with profile and tags) at ``location``."""
    return KeyedTable(spark, location, PERSON_FEED)


def apply_feed_upserts(feed: DataFrame, target: KeyedTable, ignore_deletes: bool = False,
                       batch: str | None = None) -> int:
    """Apply a batch of feed rows to a keyed target in upsert mode, one net write per key."""
    writes = net_writes(as_upsert_writes(feed, ignore_deletes), columns=FEED_PAYLOAD)
    writes = writes.select("id", *[F.when(F.col("_op") == UPSERT, F.col(c)).alias(c) for c in FEED_PAYLOAD], "_op")
    return target.write_ops(writes, batch=batch)


def apply_changelog_ignore_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """The feed applied in upsert mode with deletes ignored: deleted persons stay."""
    from keelson.operators.snapshot import snapshot

    run = run_folder(spark, "apply_changelog_ignore_deletes")
    target = mirror_table(spark, f"{run}/person_mirror")
    apply_feed_upserts(read_table(spark, folder, "person_changes"), target, ignore_deletes=True,
                       batch="apply_changelog_ignore_deletes")
    return snapshot(target.writes(), payload=FEED_PAYLOAD)


APPLY_CHANGELOG_APPEND_SQL = """
SELECT DISTINCT ON (id, _version, _seq) id, name, age, score, profile, tags, _change, _version, _seq
FROM person_changes WHERE _change IN ('+I', '+U')
"""


def apply_changelog_append(spark: SparkSession, folder: str, ignore_deletes: bool = True) -> DataFrame:
    """The feed applied to an append-only table: ``+I`` and ``+U`` rows appended once each.

    Without ``ignore_deletes`` the job fails at the first retraction.
    """
    run = run_folder(spark, "apply_changelog_append")
    feed = read_table(spark, folder, "person_changes").dropDuplicates(["id", VERSION, SEQ])
    log = LogTable(spark, f"{run}/person_feed_log")
    log.append(as_appends(feed, ignore_deletes).select("id", *FEED_PAYLOAD, CHANGE, VERSION, SEQ))
    return log.read()
