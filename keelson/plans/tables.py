"""Declaring tables and changing keyed tables with statements: insert, update, delete, compact.

Statements on a keyed table become write batches appended after the table's stored writes;
the stored writes are never modified (a run folder holds the new batches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.operators import changelog as cl
from keelson.operators.snapshot import compact_snapshot as compact_writes
from keelson.operators.snapshot import snapshot
from keelson.plans.sql import VALID_WRITES_SQL, snapshot_sql
from keelson.schema import CHANGE, PERSON, PERSON_FIELDS, SEQ
from keelson.session import run_folder
from keelson.sources.catalog import create_declared_tables, declared_columns
from keelson.sources.tables import KeyedTable, LogTable, read_table

CREATE_DESCRIBE_TABLE_SQL = """
SELECT table_name, CAST(pos AS INTEGER) AS position, c.name AS column_name, c.type AS data_type,
       c.nullable AS nullable, list_contains(key_columns, c.name) AS is_key, kind, bucket_num
FROM (SELECT *, unnest(columns) AS c, unnest(range(1, len(columns) + 1)) AS pos FROM table_catalog)
"""


def create_describe_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create every table declared in ``table_catalog`` empty, then describe their columns.

    Types, names and nullability are reported exactly as declared; ``is_key`` marks key
    columns. Tables are created in the session catalog with their kind, key and bucket count
    as properties.
    """
    run = run_folder(spark, "create_describe_table")
    catalog = read_table(spark, folder, "table_catalog")
    create_declared_tables(spark, catalog, run)
    return declared_columns(catalog)


def person_table(spark: SparkSession, folder: str, name: str) -> KeyedTable:
    """The keyed person table: its stored writes, then this run's."""
    run = run_folder(spark, name)
    return KeyedTable(spark, f"{run}/person_writes", PERSON, base=read_table(spark, folder, "person_writes"))


# Literal rows of the insert statement, in statement order.
INSERTED_PERSONS = [
    (4242, "Probe Account", 31, 88.5),
    (7, "Nel Arro", 29, None),
    (-9, "Vey Lorn", None, 71.0),
]


def _values_sql(rows) -> str:
    def lit(v):
        if v is None:
            return "NULL"
        return f"'{v}'" if isinstance(v, str) else repr(v)
    return ", ".join("(" + ", ".join(lit(v) for v in (*r, i)) + ")" for i, r in enumerate(rows, start=1))


INSERT_VALUES_SQL = snapshot_sql(
    f"""(SELECT id, name, age, score, _op, _version, _seq FROM person_writes
    UNION ALL SELECT CAST(id AS BIGINT), name, CAST(age AS INTEGER), CAST(score AS DOUBLE), 'UPSERT',
      (SELECT max(_version) FROM person_writes) + 1, CAST(seq AS BIGINT)
    FROM (VALUES {_values_sql(INSERTED_PERSONS)}) AS t(id, name, age, score, seq))"""
)


def insert_values(spark: SparkSession, folder: str, rows=tuple(INSERTED_PERSONS)) -> DataFrame:
    """``INSERT INTO person_writes VALUES ...``: upsert literal rows as one batch, in order
    (if a key is named twice the later row wins); returns the snapshot afterwards."""
    table = person_table(spark, folder, "insert_values")
    values = spark.createDataFrame([(*r, i) for i, r in enumerate(rows, start=1)],
                                   "id bigint, name string, age int, score double, _seq bigint")
    table.upsert(values, batch="insert_values")
    return snapshot(table.writes())


UPDATE_MIN_AGE, UPDATE_SCORE = 85, 99.0
UPDATE_WHERE_SQL = f"""
WITH s AS ({snapshot_sql()})
SELECT '-U' AS _change, id, name, age, score FROM s WHERE age > {UPDATE_MIN_AGE}
UNION ALL
SELECT '+U', id, name, age, {UPDATE_SCORE!r} FROM s WHERE age > {UPDATE_MIN_AGE}
"""


def update_where(spark: SparkSession, folder: str, min_age: int = UPDATE_MIN_AGE,
                 score: float = UPDATE_SCORE) -> DataFrame:
    """``UPDATE person_writes SET score = <score> WHERE age > <min_age>`` on the current
    snapshot, as one batch of UPSERTs; returns the changes it emits (``-U`` then ``+U`` per
    matching key, even when the score already was that value)."""
    table = person_table(spark, folder, "update_where")
    before = table.last_version()
    current = snapshot(table.writes())
    updated = current.where(F.col("age") > min_age).withColumn("score", F.lit(float(score)))
    table.upsert(updated, batch="update_where")
    changes = cl.changes_between(table.writes(), after=before)
    return changes.select(CHANGE, *PERSON_FIELDS)


DELETE_BELOW = 87.0
DELETE_WHERE_SQL = f"""
SELECT * FROM ({snapshot_sql()}) WHERE NOT coalesce(score < {DELETE_BELOW} AND NOT isnan(score), FALSE)
"""


def delete_where(spark: SparkSession, folder: str, below: float = DELETE_BELOW) -> DataFrame:
    """``DELETE FROM person_writes WHERE score < <below>`` judged on current state: key-only
    tombstones as one batch; null and NaN scores are kept. Returns what remains."""
    table = person_table(spark, folder, "delete_where")
    current = snapshot(table.writes())
    doomed = current.where(F.coalesce((F.col("score") < below) & ~F.isnan("score"), F.lit(False)))
    table.delete(doomed.select("id"), batch="delete_where")
    return snapshot(table.writes())


COMPACT_CUT = 480
COMPACT_SNAPSHOT_SQL = snapshot_sql(
    f"({VALID_WRITES_SQL})", upto=str(COMPACT_CUT),
    columns="id, name, age, score, _op, _version, _seq, _ts, _batch",
)


def compact_snapshot(spark: SparkSession, folder: str, cut: int = COMPACT_CUT) -> DataFrame:
    """Save the live writes as of ``cut`` as a new compact base table and return it.

    Readers combine the base with the writes after ``cut`` instead of the whole history; the
    original writes stay in place.
    """
    run = run_folder(spark, "compact_snapshot")
    base = LogTable(spark, f"{run}/person_writes_base")
    base.append(compact_writes(read_table(spark, folder, "person_writes"), cut))
    return base.read().select("id", "name", "age", "score", "_op", "_version", SEQ, "_ts", "_batch")


SNAPSHOT_FROM_BASE_SQL = snapshot_sql()


def snapshot_from_base(spark: SparkSession, folder: str, cut: int = COMPACT_CUT) -> DataFrame:
    """The current snapshot read from a compacted base at ``cut`` plus the writes after it.

    The base (the last write per key as of ``cut``) is saved beside the table, which finds it by
    itself from then on and reads no older write.
    """
    table = person_table(spark, folder, "snapshot_from_base")
    table.compact(cut)
    return table.live_rows()
