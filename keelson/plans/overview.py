"""One row per person from all person tables, the keyed ones stored by bucket."""

from __future__ import annotations

from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.snapshot import last_writes, snapshot
from keelson.plans.sql import ACCEPTED_LOG_SQL, snapshot_sql
from keelson.schema import CHANGE, DELETED, UPDATE_BEFORE, VERSION
from keelson.session import run_folder
from keelson.sources.tables import accepted_appends, read_table

JOB_PERSON_OVERVIEW_SQL = f"""
WITH s AS ({snapshot_sql(columns='id, _version, score')}), t AS ({snapshot_sql('person_out_writes', columns='id, _version, score')}),
f AS (
  SELECT id, _version, profile FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, _seq DESC) AS n FROM person_changes WHERE _change <> '-U' AND id IS NOT NULL
  ) WHERE n = 1 AND _change <> '-D'
),
l AS (SELECT id, count(*) AS n FROM ({ACCEPTED_LOG_SQL}) WHERE id IS NOT NULL GROUP BY id),
ids AS (SELECT id FROM s UNION SELECT id FROM t UNION SELECT id FROM f UNION SELECT id FROM l)
SELECT ids.id, s._version AS source_version, s.score AS source_score, t._version AS target_version, t.score AS target_score,
       f._version AS feed_version, f.profile, coalesce(l.n, 0) AS log_appends
FROM ids LEFT JOIN s ON ids.id = s.id LEFT JOIN t ON ids.id = t.id LEFT JOIN f ON ids.id = f.id LEFT JOIN l ON ids.id = l.id
"""


def stored_by_bucket(rows: DataFrame, location: str, buckets: int, key: str = "id") -> DataFrame:
    """Store rows at ``location`` in ``buckets`` buckets of ``key`` and read them back.

    Spark knows the layout, so grouping by the key, or joining with a table of as many buckets,
    moves no data. Every task writes its own part of each bucket: storing needs no shuffle either. The layout is kept in the session
    catalog, under a table name of its own that starts with ``bucketed_``.
    """
    name = f"bucketed_{uuid4().hex}"
    rows.write.bucketBy(buckets, key).option("path", location).saveAsTable(name, format="parquet")
    return rows.sparkSession.table(name)


def read_in_parts(stored: DataFrame, location: str) -> DataFrame:
    """Read a table stored by bucket at ``location`` file by file instead of bucket by bucket.

    A task then holds a part of one file, however few the buckets and many the writes. Grouping by
    the key shuffles again, but only one row for each key and task.
    """
    return stored.sparkSession.read.schema(stored.schema).parquet(location)


def job_person_overview(spark: SparkSession, folder: str) -> DataFrame:
    """State of each person in the keyed table, the shared target and the upstream feed, and how often the log holds them."""
    run = run_folder(spark, "job_person_overview")
    declared = read_table(spark, folder, "table_catalog").where("kind = 'keyed'")
    buckets = {r.table_name: r.bucket_num for r in declared.select("table_name", "bucket_num").collect()}
    source, target, feed = (
        read_in_parts(stored_by_bucket(read_table(spark, folder, name), f"{run}/{name}", buckets[name]), f"{run}/{name}")
        for name in ("person_writes", "person_out_writes", "person_changes")
    )
    live = last_writes(feed.where((F.col(CHANGE) != UPDATE_BEFORE) & F.col("id").isNotNull()), "id", (CHANGE, "profile")).where(F.col(CHANGE) != DELETED)
    appended = accepted_appends(read_table(spark, folder, "person_log")).where("id is not null")
    sides = [
        *(snapshot(rows, payload=("score",), keep=(VERSION,)).select("id", F.col(VERSION).alias(f"{name}_version"), F.col("score").alias(f"{name}_score"))
          for name, rows in (("source", source), ("target", target))),
        live.select("id", F.col(VERSION).alias("feed_version"), "profile"),
        appended.groupBy("id").agg(F.count(F.lit(1)).alias("log_appends")),
    ]
    joined = reduce(lambda a, b: a.join(b, "id", "full"), sides)
    return joined.withColumn("log_appends", F.coalesce("log_appends", F.lit(0)))
