"""Table declarations and recorded job runs.

``table_catalog`` declares tables (kind, key columns, bucket count, columns in order) and
``job_runs`` records starts and stops of streaming jobs, including the cut a job saved at its
first start. Both are small, fixed-size control tables: reading a single value out of them on
the driver is a parameter lookup, not data movement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.tables import read_table


def job_run(spark: SparkSession, folder: str, job_name: str, run_id: int | None = None):
    """The latest recorded run of ``job_name`` (or run ``run_id``) as a Row."""
    runs = read_table(spark, folder, "job_runs").where(F.col("job_name") == job_name)
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    row = runs.orderBy(F.col("run_id").desc()).first()
    if row is None:
        raise LookupError(f"no recorded run of {job_name!r}")
    return row


def saved_cut(spark: SparkSession, folder: str, job_name: str, run_id: int | None = None) -> int:
    """The start cut (``start_version``) a ``full`` or ``latest`` job saved at its first start."""
    row = job_run(spark, folder, job_name, run_id)
    if row["start_version"] is None:
        raise LookupError(f"{job_name!r} saved no start cut")
    return int(row["start_version"])


def start_time(spark: SparkSession, folder: str, job_name: str) -> int:
    """The start point of a ``timestamp`` job, in epoch microseconds (no time-zone round trip)."""
    runs = read_table(spark, folder, "job_runs").where(F.col("job_name") == job_name)
    row = runs.orderBy(F.col("run_id").desc()).select(F.unix_micros("start_ts")).first()
    if row is None or row[0] is None:
        raise LookupError(f"no recorded start time of {job_name!r}")
    return int(row[0])



def declared_columns(catalog: DataFrame) -> DataFrame:
    """One row per declared column of every catalog table, in declaration order."""
    exploded = catalog.select(
        "table_name", "kind", "bucket_num", "key_columns",
        F.posexplode("columns").alias("pos", "col"),
    )
    return exploded.select(
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.name").alias("column_name"),
        F.col("col.type").alias("data_type"),
        F.col("col.nullable").alias("nullable"),
        F.coalesce(F.array_contains("key_columns", F.col("col.name")), F.lit(False)).alias("is_key"),
        "kind",
        "bucket_num",
    )


def column_ddl(columns) -> str:
    """``name TYPE [NOT NULL], ...`` from declared column structs."""
    parts = []
    for c in columns:
        parts.append(f"`{c['name']}` {c['type']}" + ("" if c["nullable"] else " NOT NULL"))
    return ", ".join(parts)


#: What a stored write has besides its record, as DDL.
WRITE_COLUMNS = "_op STRING, _from BIGINT, _seq BIGINT, _ts TIMESTAMP, _batch STRING, _version BIGINT"


def live_rows_sql(name: str, declaration) -> str:
    """SQL of a declared keyed table's live rows, from its table of writes."""
    keys = [f"`{c}`" for c in declaration["key_columns"]]
    columns = [f"`{c['name']}`" for c in declaration["columns"]]
    rest = [c for c in columns if c not in keys]
    set_keys = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return f"""
SELECT {', '.join(c if c in keys else f'_last.{c}' for c in columns)} FROM (
  SELECT {', '.join(keys)}, max_by(struct({', '.join(['_op', *rest])}), struct(_version, coalesce(_from, 0), _seq)) AS _last
  FROM {name}_writes WHERE _op IN ('UPSERT', 'DELETE') AND {set_keys} GROUP BY {', '.join(keys)}
) WHERE _last._op = 'UPSERT'"""


def create_declared_tables(spark: SparkSession, catalog: DataFrame, location: str,
                           database: str = "keelson") -> list[str]:
    """Create every declared table empty, as a Parquet table in ``database`` stored below
    ``location``.

    Tables are external: replacing a declaration drops only the catalog entry, never data
    written earlier. The key columns, kind and bucket count are kept as table properties;
    :func:`open_declared_table` reads them to give a writer that refuses operations the kind
    does not allow. SQL on a keyed table shows its live rows: the name is that of a view, and
    the writes are in the table ``<name>_writes`` behind it. Declarations are a handful of rows, so they are read on the driver and
    issued as DDL one table at a time.
    """
    from keelson.session import shared_root

    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{shared_root(spark)}/keelson/catalog/{database}.db'")
    created = []
    for decl in catalog.select("table_name", "kind", "key_columns", "bucket_num", "columns", "comment").collect():
        name = f"{database}.{decl['table_name']}"
        props = {
            "keelson.kind": decl["kind"],
            "keelson.key": ",".join(decl["key_columns"] or []),
            "keelson.buckets": str(decl["bucket_num"]),
        }
        prop_sql = ", ".join(f"'{k}' = '{v}'" for k, v in props.items())
        comment = decl["comment"]
        comment_sql = "" if comment is None else " COMMENT '" + comment.replace("'", "\\'") + "'"
        for old in (name, f"{name}_writes"):
            kind = "VIEW" if spark.catalog.tableExists(old) and spark.catalog.getTable(old).tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} IF EXISTS {old}")
        location_sql = f"USING parquet LOCATION '{location}/{decl['table_name']}'"
        if decl["kind"] == "keyed":
            spark.sql(f"CREATE TABLE {name}_writes ({column_ddl(decl['columns'])}, {WRITE_COLUMNS}) {location_sql} PARTITIONED BY (_version)")
            spark.sql(f"CREATE VIEW {name}{comment_sql} TBLPROPERTIES ({prop_sql}) AS {live_rows_sql(name, decl)}")
        else:
            spark.sql(f"CREATE TABLE {name} ({column_ddl(decl['columns'])}) {location_sql}{comment_sql} TBLPROPERTIES ({prop_sql})")
        created.append(name)
    return created


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """Properties of a declared table."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def open_declared_table(spark: SparkSession, name: str):
    """A writer for declared table ``name``: a ``LogTable`` or a ``KeyedTable`` by its kind.

    The writer refuses what the kind does not allow (upserts and deletes on a log table,
    appends on a keyed one) and writes below the table's location; SQL on the table then shows
    what was written.
    """
    from pyspark.sql import types as T

    from keelson.sources.tables import KeyedTable, LogTable

    props = table_properties(spark, name)
    keyed = props.get("keelson.kind") == "keyed"
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}{'_writes' if keyed else ''}").collect()
    location = next(r["data_type"] for r in detail if r["col_name"] == "Location")
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in spark.table(name).schema.fields])
    if keyed:
        table = KeyedTable(spark, location, schema, key=props["keelson.key"].split(","), buckets=int(props.get("keelson.buckets", "1")))
        table.catalog_name = f"{name}_writes"
        return table
    return LogTable(spark, location, schema)
