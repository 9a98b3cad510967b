"""Upkeep jobs of the person tables: replaying mended writes, and erasing persons."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators.upkeep import deleted_upstream, mended, replay_outcomes, without_keys
from keelson.schema import OP, PERSON, PERSON_OUT, SEQ, VERSION, WRITE_META
from keelson.session import run_folder
from keelson.sources.tables import KeyedTable, LogTable, read_table, refusal_reason, table_path, valid_writes

JOB_REPLAY_QUARANTINE_SQL = """
WITH r AS (
  SELECT DISTINCT ON (id, _version, _seq) id, _op, _version, _seq, upper(regexp_replace(_op, '^\\s+|\\s+$', '', 'g')) AS meant
  FROM person_writes WHERE _op IS NULL OR _op NOT IN ('UPSERT', 'DELETE') OR id IS NULL
),
m AS (SELECT *, id IS NOT NULL AND coalesce(meant IN ('UPSERT', 'DELETE'), false) AS repaired FROM r),
positions AS (
  SELECT id, _version, _seq FROM person_writes WHERE _op IN ('UPSERT', 'DELETE') AND id IS NOT NULL
  UNION ALL SELECT id, _version, _seq FROM m WHERE repaired
),
last AS (SELECT id, max({'v': _version, 's': _seq}) AS p FROM positions GROUP BY id)
SELECT m.id, _op, _version, _seq,
       CASE WHEN NOT repaired THEN 'refused' WHEN {'v': _version, 's': _seq} = last.p THEN 'current' ELSE 'outdated' END AS outcome
FROM m LEFT JOIN last ON m.id = last.id
"""


def replay_quarantine(table: KeyedTable, quarantine: LogTable) -> DataFrame:
    """Mend the refused writes of ``table``, replay them in their old place, and tell what became of each.

    Those that stay refused go to ``quarantine``. Writes that an earlier run replayed are not
    replayed again.
    """
    refused = mended(table.writes())
    quarantine.append(refused.where(F.col("_mended").isNull()).select("id", OP, VERSION, SEQ, refusal_reason("keyed").alias("reason")))
    repaired = refused.where(F.col("_mended").isNotNull()).withColumn(OP, F.col("_mended"))
    place = ["id", VERSION, SEQ]
    replayed = valid_writes(table.writes(), dedupe=False).select(*place).join(repaired.select(*place), place, "left_semi")
    table.replay(repaired.join(replayed, place, "left_anti"))
    return replay_outcomes(refused, table.writes())


def job_replay_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the keyed person table's misspelt writes in their old place; what became of each refused write."""
    run = run_folder(spark, "job_replay_quarantine")
    table = KeyedTable(spark, f"{run}/person_writes", PERSON, base=read_table(spark, folder, "person_writes"))
    return replay_quarantine(table, LogTable(spark, f"{run}/quarantine"))


PERSON_TABLES = ("person_writes", "person_log", "person_out_writes")
STORED = [*PERSON_OUT.names, *WRITE_META.names]
JOB_ERASE_PERSONS_SQL = """
WITH gone AS (
  SELECT id FROM person_changes WHERE _change <> '-U' GROUP BY id HAVING arg_max(_change, {'v': _version, 's': _seq}) = '-D'
)
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, id, name, age, score, {'processed_time' if name == 'person_out_writes' else 'NULL'} AS processed_time, "
    f"_op, _version, _seq, _ts, _batch FROM {name} WHERE id IS NULL OR id NOT IN (SELECT id FROM gone)"
    for name in PERSON_TABLES
)


def erase_persons(spark: SparkSession, folder: str, gone: DataFrame, into: str) -> None:
    """Write the person tables of ``folder`` anew to the table folder ``into``, without the persons ``gone``.

    Files are immutable and may be read by others, so the old folder stays until its owner has
    moved all readers to the new one and deletes it. Bases and quarantined rows are derived
    from these tables; derive them from the new ones.
    """
    for name in PERSON_TABLES:
        without_keys(read_table(spark, folder, name), gone).write.parquet(table_path(into, name))


def job_erase_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row left after erasing the persons deleted upstream from all person tables, history included."""
    run = run_folder(spark, "job_erase_persons")
    deleted_upstream(read_table(spark, folder, "person_changes")).write.parquet(f"{run}/gone")
    erase_persons(spark, folder, spark.read.parquet(f"{run}/gone"), f"{run}/tables")
    left = [read_table(spark, f"{run}/tables", name).withColumn("table_name", F.lit(name)) for name in PERSON_TABLES]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), left)
    return rows.select("table_name", *STORED)
