"""Queries over the past of the keyed person table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.history import as_of, periods, population
from keelson.plans.sql import ACCEPTED_LOG_SQL, VALID_WRITES_SQL
from keelson.sources.tables import read_table

JOB_TEMPORAL_ENRICH_SQL = f"""
WITH l AS ({ACCEPTED_LOG_SQL}), w AS ({VALID_WRITES_SQL}),
last AS (
  SELECT l._version, l._seq, arg_max({{'op': w._op, 'name': w.name, 'age': w.age, 'score': w.score, 'version': w._version}},
         {{'v': w._version, 's': w._seq}}) AS p
  FROM l JOIN w ON l.id = w.id AND w._version <= l._version GROUP BY ALL
)
SELECT l.id, l.name, l.age, l.score, l._version, l._seq, p.name AS person_name, p.age AS person_age,
       p.score AS person_score, p.version AS person_version
FROM l LEFT JOIN last ON l._version = last._version AND l._seq = last._seq AND p.op = 'UPSERT'
"""


def job_temporal_enrich(spark: SparkSession, folder: str, **split) -> DataFrame:
    """Every accepted log row with the person's master data as it stood when the row was written."""
    return as_of(read_table(spark, folder, "person_log"), read_table(spark, folder, "person_writes"), **split)


PERSON_HISTORY_SQL = f"""
WITH v AS ({VALID_WRITES_SQL}),
l AS (
  SELECT *, lag(_op) OVER w AS p_op, lag(name) OVER w AS p_name, lag(age) OVER w AS p_age, lag(score) OVER w AS p_score
  FROM v WINDOW w AS (PARTITION BY id ORDER BY _version, _seq)
),
turns AS (
  SELECT * FROM l WHERE CASE WHEN _op = 'DELETE' THEN p_op = 'UPSERT'
    ELSE p_op IS DISTINCT FROM 'UPSERT' OR name IS DISTINCT FROM p_name OR age IS DISTINCT FROM p_age OR score IS DISTINCT FROM p_score END
),
ended AS (
  SELECT *, lead(_version) OVER w AS to_version, lead(_seq) OVER w AS to_seq
  FROM turns WINDOW w AS (PARTITION BY id ORDER BY _version, _seq)
)
SELECT id, name, age, score, _version AS from_version, _seq AS from_seq, to_version, to_seq FROM ended WHERE _op = 'UPSERT'
"""


def person_history(spark: SparkSession, folder: str, **split) -> DataFrame:
    """Which values each person of the keyed table had, from when to when."""
    return periods(read_table(spark, folder, "person_writes"), **split)


#: Write batches are hourly; the first is that of midnight on this day.
BATCHES_A_DAY, FIRST_DAY = 24, "2025-06-01"
JOB_POPULATION_TREND_SQL = f"""
WITH v AS (SELECT *, (_version - 1) // {BATCHES_A_DAY} AS d FROM ({VALID_WRITES_SQL})),
days AS (SELECT DISTINCT d FROM v),
state AS (
  SELECT days.d, id, arg_max({{'live': _op = 'UPSERT', 'score': score}}, {{'v': _version, 's': _seq}}) AS s
  FROM days JOIN v ON v.d <= days.d GROUP BY ALL
),
turns AS (SELECT d, s.live AS live, s.score AS score, coalesce(lag(s.live) OVER (PARTITION BY id ORDER BY d), false) AS was FROM state)
SELECT DATE '{FIRST_DAY}' + CAST(d AS INTEGER) AS day, count(*) FILTER (WHERE live) AS persons, count(*) FILTER (WHERE live AND NOT was) AS arrived,
       count(*) FILTER (WHERE was AND NOT live) AS departed, avg(score) FILTER (WHERE live AND isfinite(score)) AS mean_score
FROM turns GROUP BY d
"""


def job_population_trend(spark: SparkSession, folder: str) -> DataFrame:
    """For each day the persons the keyed table held at its end, how many had come and gone, and their mean score."""
    found = population(read_table(spark, folder, "person_writes"), BATCHES_A_DAY)
    day = F.date_add(F.lit(FIRST_DAY).cast("date"), F.col("period").cast("int"))
    return found.select(day.alias("day"), F.col("live").alias("persons"), "arrived", "departed", F.col("mean").alias("mean_score"))
