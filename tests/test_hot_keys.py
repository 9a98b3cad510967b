"""The changelog with hot keys split, on whole tables, against the SQL changelog."""

import pytest
from pyspark.sql import functions as F

from keelson.functions.udf import process_rows
from keelson.operators import changelog as cl
from keelson.operators.history import as_of, periods
from keelson.plans.scans import CHANGE_COLUMNS, SCAN_CHANGELOG_RANGE_SQL, SCAN_CHANGELOG_EARLIEST_SQL
from keelson.plans.streams import score_events
from keelson.schema import PERSON
from keelson.sources.tables import read_table
from tests.compare import assert_same, duck
from tests.people import writes


@pytest.mark.parametrize("hot_key_rows,split_span", [(20, 3), (5, 1)])
def test_split_changelog_matches_sql(spark, odd, hot_key_rows, split_span):
    con = duck(odd)
    writes = read_table(spark, odd, "person_writes")
    split = dict(hot_key_rows=hot_key_rows, split_span=split_span)
    assert_same(cl.changelog(writes, **split).select(*CHANGE_COLUMNS), con, SCAN_CHANGELOG_EARLIEST_SQL)
    ranged = cl.changes_between(writes, after=240, upto=480, **split).select(*CHANGE_COLUMNS)
    assert_same(ranged, con, SCAN_CHANGELOG_RANGE_SQL)


def test_hot_keys_found_are_the_heavy_ones(spark, odd):
    writes = read_table(spark, odd, "person_writes").where("_op in ('UPSERT', 'DELETE') and id is not null")
    hot = {r["id"] for r in cl.hot_keys(writes, hot_key_rows=500).collect()}
    counts = {r["id"]: r["count"] for r in writes.groupBy("id").count().collect()}
    assert hot == {k for k, n in counts.items() if n > 500}
    assert 4242 in hot


def tasks_with_rows(found, key):
    """Number of tasks that hold rows of ``key``."""
    return found.where(F.col("id") == key).select(F.spark_partition_id()).distinct().count()


# Made up for the test: one person written 400 times in 40 batches, among others written once.
BUSY = [(7, "Busy", 30, float(n), "UPSERT", 1 + n // 10, n) for n in range(400)] + [(n, "Calm", 40, 1.0, "UPSERT", 1, n) for n in range(1000, 1100)]


@pytest.mark.parametrize("read", [
    lambda rows, **split: cl.changelog(rows, payload=(), **split),
    lambda rows, **split: cl.changelog(rows, **split),
    lambda rows, **split: cl.scan_full(rows, 2, **split),
    lambda rows, **split: process_rows(cl.changelog(rows, **split), score_events, PERSON),
    lambda rows, **split: cl.scan_latest(rows, 2, payload=(), **split),
    lambda rows, **split: cl.scan_full(rows, 2, payload=("name", "score"), **split),
])
def test_the_changes_of_a_hot_key_are_found_by_several_tasks(spark, read):
    assert tasks_with_rows(read(writes(spark, BUSY), hot_key_rows=100, split_span=50), 7) > 1


def test_the_past_of_a_hot_key_is_looked_up_by_several_tasks(spark):
    rows = writes(spark, BUSY)
    log = rows.where("id = 7").withColumn("_op", F.lit("APPEND"))
    found = as_of(log, rows, hot_key_rows=100, split_span=50)
    assert tasks_with_rows(found, 7) > 1
    assert {r.person_score for r in found.where("_version = 4").collect()} == {39.0}


def tasks(found):
    """Number of tasks that hold rows."""
    return found.select(F.spark_partition_id()).distinct().count()


# Made up for the test: 3,000 persons written once.
MANY = [(n, "Calm", 40, 1.0, "UPSERT", 1 + n % 5, n) for n in range(3000)]


@pytest.mark.parametrize("read", [
    lambda rows, **split: cl.changelog(rows, **split),
    lambda rows, **split: cl.scan_full(rows, 2, **split),
    lambda rows, **split: process_rows(cl.changelog(rows, **split), score_events, PERSON),
    lambda rows, **split: cl.scan_latest(rows, 2, payload=(), **split),
    lambda rows, **split: cl.scan_full(rows, 2, payload=("name", "score"), **split),
])
def test_more_writes_are_followed_by_more_tasks(spark, read):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = writes(spark, MANY)
    assert tasks(read(rows)) <= usual
    assert tasks(read(rows, task_rows=len(MANY) // (3 * usual))) > 2 * usual


def test_more_writes_are_looked_up_by_more_tasks(spark):
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = writes(spark, MANY)
    log = rows.withColumn("_op", F.lit("APPEND"))
    assert tasks(as_of(log, rows, task_rows=len(MANY) // (3 * usual))) > 2 * usual
    assert tasks(periods(rows, task_rows=len(MANY) // (3 * usual))) > 2 * usual
