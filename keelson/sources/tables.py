"""Parquet-backed log tables and keyed tables of writes.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. A *log table*
is a set of appended rows. A *keyed table* is a set of writes: each row is an UPSERT or a
DELETE of one key, positioned by ``(_version, _seq)``. Nothing is ever rewritten in place:
upserts and deletes are new rows, and readers resolve the current state (see
``keelson.operators.snapshot``). A keyed table may sit on top of read-only earlier writes
(``base``) kept elsewhere, so a job can extend a table it may not modify.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.schema import APPEND, BATCH, DELETE, FROM, OP, SEQ, TS, UPSERT, VERSION, key_columns, write_order


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a table folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table of a table folder."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType, **options) -> DataFrame:
    """Streaming read of one table of a table folder, following files as they land.

    The folder is watched and only files named like the table are taken, so a table stored
    as a single file and a table stored as a directory of files both stream.
    """
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    path = table_path(folder, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in (fs.listStatus(hpath) if fs.exists(hpath) else []) if status.isDirectory()]


# ---------------------------------------------------------------------------------------
# What a table accepts
# ---------------------------------------------------------------------------------------


def is_valid_write(key: str | Sequence[str] = "id") -> Column:
    """A keyed-table write is valid when ``_op`` is exactly UPSERT or DELETE and the key is set.

    Case and white space count: ``upsert`` and `` DELETE`` are refused.
    """
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in key_columns(key)], F.col(OP).isin(UPSERT, DELETE))


def valid_writes(writes: DataFrame, key: str | Sequence[str] = "id", dedupe: bool = True) -> DataFrame:
    """The writes a keyed table applies, each once.

    Rows equal in key and position are copies of one write (a replayed batch).
    Copies are dropped with an aggregation that first combines on the map side, so even a
    write copied very many times never reaches one task in full. Pass ``dedupe=False`` when
    the consumer is indifferent to copies (for example a last-write-per-key aggregate).
    """
    valid = writes.where(is_valid_write(key))
    return valid.dropDuplicates([*key_columns(key), *write_order(writes.columns)]) if dedupe else valid


def accepted_appends(rows: DataFrame, dedupe: bool = True) -> DataFrame:
    """The rows a log table holds: ``_op`` exactly APPEND, each write ``(_version, _seq)`` once.

    Null ids are kept: a log table has no key. Equal content written twice under different
    positions stays twice.
    """
    accepted = rows.where(F.col(OP) == APPEND)
    return accepted.dropDuplicates([VERSION, SEQ]) if dedupe else accepted


def refusal_reason(kind: str, key: str = "id") -> Column:
    """Why a raw write must be refused by a table of ``kind`` ('keyed' or 'log'); null if accepted."""
    if kind == "keyed":
        return F.when(~F.coalesce(F.col(OP).isin(UPSERT, DELETE), F.lit(False)), F.lit("bad_op")).when(
            F.col(key).isNull(), F.lit("null_key")
        )
    if kind == "log":
        return F.when(~F.coalesce(F.col(OP) == APPEND, F.lit(False)), F.lit("bad_op"))
    raise ValueError(f"unknown table kind {kind!r}")


def quarantined(rows: DataFrame, table_name: str, kind: str, key: str = "id") -> DataFrame:
    """Raw writes a table refuses, each once, with ``table_name``, position and reason."""
    return (
        rows.select(key, OP, VERSION, SEQ, refusal_reason(kind, key).alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates([key, VERSION, SEQ])
        .select(F.lit(table_name).alias("table_name"), key, OP, VERSION, SEQ, "reason")
    )


# ---------------------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------------------


class TableKindError(ValueError):
    """An operation the table's kind does not allow (upsert on a log table, append on a keyed one)."""


class LogTable:
    """An append-only table stored as Parquet at ``location``."""

    kind = "log"

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType | None = None,
                 partition_by: Sequence[str] = ()):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.partition_by = tuple(partition_by)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as they are."""
        writer = rows.write.mode("append")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(self.location)

    def upsert(self, rows: DataFrame, **_) -> None:
        raise TableKindError("a log table takes appends only; upsert needs a keyed table")

    def delete(self, keys: DataFrame, **_) -> None:
        raise TableKindError("a log table takes appends only; delete needs a keyed table")

    def read(self) -> DataFrame:
        """The stored rows (empty with the declared schema before the first append)."""
        if path_exists(self.spark, self.location):
            return self.spark.read.parquet(self.location)
        if self.schema is None:
            raise FileNotFoundError(self.location)
        return self.spark.createDataFrame([], self.schema)


class KeyedTable:
    """A keyed table: Parquet writes at ``location``, after optional read-only ``base`` writes.

    Each call to :meth:`upsert` or :meth:`delete` is one write batch with the next
    ``_version``; rows of one batch are ordered by ``_from`` (0 if they have none), then ``_seq``. Stored writes are partitioned
    by ``_version`` so readers that start from a version skip older files. The key may have
    several columns. :meth:`compact` saves the last write of every key as a base, which
    :meth:`last_writes` and :meth:`live_rows` find by themselves: they read no older writes. With
    ``group_by_bucket`` (the default) each task writes its rows grouped by bucket of the key;
    turning it off changes only the file layout.
    """

    kind = "keyed"

    def __init__(self, spark: SparkSession, location: str, record: T.StructType, key: str | Sequence[str] = "id",
                 base: DataFrame | None = None, buckets: int = 4, group_by_bucket: bool = True):
        self.spark = spark
        self.location = location
        self.record = record
        self.keys = key_columns(key)
        self.key = self.keys[0] if len(self.keys) == 1 else self.keys
        self.base = base
        self.buckets = buckets
        self.group_by_bucket = group_by_bucket
        self._base_max: int | None = None
        self._view: str | None = None
        #: Catalog table of the stored writes, if it has one; told of each new version.
        self.catalog_name: str | None = None

    # reading -------------------------------------------------------------------------
    def own_writes(self) -> DataFrame | None:
        """The writes stored at this table's location, without the base (None if none yet)."""
        if path_exists(self.spark, self.location):
            return self.spark.read.schema(self._write_schema()).parquet(self.location)
        return None

    def writes(self) -> DataFrame:
        """Every stored write: the base's, then this table's own."""
        parts = [df for df in (self.base, self.own_writes()) if df is not None]
        if not parts:
            return self.spark.createDataFrame([], self._write_schema())
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df, allowMissingColumns=True)
        return out.fillna(0, [FROM]) if FROM in out.columns else out

    def create_view(self, name: str) -> None:
        """Let SQL read the live rows as temporary view ``name``.

        The view follows later writes made through this object; call again to see others'.
        """
        self.live_rows().createOrReplaceTempView(name)
        self._view = name

    def compact(self, version: int | None = None) -> int:
        """Save the last write of every key, deleted ones included, as of ``version`` (the last one) as a base."""
        version = self.last_version() if version is None else version
        if version not in self._bases():
            self.last_writes(version).write.mode("append").parquet(self._base_path(version))
        return version

    def _base_path(self, version: int) -> str:
        return f"{self.location.rstrip('/')}-bases/{version:012d}"

    def _bases(self) -> list[int]:
        """Versions of the bases that were saved whole."""
        folder = f"{self.location.rstrip('/')}-bases"
        return [int(name) for name in folders(self.spark, folder) if path_exists(self.spark, f"{folder}/{name}/_SUCCESS")]

    def last_writes(self, upto: int | None = None) -> DataFrame:
        """Last valid write of every key, deleted ones included, as of version ``upto``: the record, ``_op`` and position."""
        from keelson.operators.snapshot import last_writes

        found = max((v for v in self._bases() if upto is None or v <= upto), default=None)
        writes = self.writes()
        if upto is not None:
            writes = writes.where(F.col(VERSION) <= upto)
        if found is not None:
            saved = self.spark.read.schema(self._write_schema()).parquet(self._base_path(found))
            writes = writes.where(F.col(VERSION) > found).unionByName(saved, allowMissingColumns=True).fillna(0, [FROM])
        return last_writes(valid_writes(writes, self.key, dedupe=False), self.key, (OP, *self.record.names, TS, BATCH))

    def live_rows(self, upto: int | None = None) -> DataFrame:
        """The table's contents, as of version ``upto``."""
        return self.last_writes(upto).where(F.col(OP) == UPSERT).select(*self.record.names)

    def last_version(self) -> int:
        """Highest ``_version`` written so far (0 for an empty table).

        This table's own batches are found from the ``_version=N`` folder names, without
        reading data; the read-only base is aggregated once per table object.
        """
        if self._base_max is None:
            row = self.base.agg(F.max(VERSION)).first() if self.base is not None else None
            self._base_max = int(row[0]) if row is not None and row[0] is not None else 0
        return max([self._base_max, *self._own_versions()])

    def _own_versions(self) -> list[int]:
        return [int(name.split("=", 1)[1]) for name in folders(self.spark, self.location) if name.startswith(f"{VERSION}=")]

    # writing -------------------------------------------------------------------------
    def append(self, rows: DataFrame, **_) -> None:
        raise TableKindError("a keyed table takes upserts and deletes; append needs a log table")

    def upsert(self, rows: DataFrame, version: int | None = None, seq: Column | None = None,
               batch: str | None = None) -> int:
        """Write every row of ``rows`` as an UPSERT in one new batch; returns its version.

        A null key is refused with an error raised by the job, not silently dropped.
        """
        checked = rows.withColumns({
            c: F.when(F.col(c).isNotNull(), F.col(c)).otherwise(
                F.raise_error(F.lit(f"upsert with a null {c}"))
            ).cast(self.record[c].dataType)
            for c in self.keys
        })
        return self._write(checked, F.lit(UPSERT), version, seq, batch)

    def delete(self, keys: DataFrame, version: int | None = None, seq: Column | None = None,
               batch: str | None = None) -> int:
        """Write a key-only DELETE for every non-null key of ``keys``; returns the version."""
        from keelson.functions.projection import project_tombstone

        tombstones = project_tombstone(keys, self.record, self.key)
        if SEQ in keys.columns and seq is None:
            seq = F.lit(0)
        return self._write(tombstones, F.lit(DELETE), version, seq, batch)

    def write_ops(self, rows: DataFrame, version: int | None = None, seq: Column | None = None,
                  batch: str | None = None) -> int:
        """Write rows that already carry their ``_op`` (UPSERT or DELETE) as one batch."""
        bad = ~F.coalesce(is_valid_write(self.key), F.lit(False))
        checked = rows.withColumn(
            OP, F.when(bad, F.raise_error(F.lit("keyed write needs UPSERT or DELETE and a key"))).otherwise(F.col(OP))
        )
        return self._write(checked, F.col(OP), version, seq, batch)

    def replay(self, writes: DataFrame) -> None:
        """Write valid writes that carry their own position: they count as if written there in the first place.

        Saved bases that cover a position get the write too, so later readers don't miss it. Replaying
        the same writes again changes nothing.
        """
        rows = writes if FROM in writes.columns else writes.withColumn(FROM, F.lit(0).cast("long"))
        rows = rows.select(*self._write_schema().names)
        for version in self._bases():
            rows.where(F.col(VERSION) <= version).write.mode("append").parquet(self._base_path(version))
        self._store(rows)

    def _write_schema(self) -> T.StructType:
        return T.StructType(
            list(self.record.fields)
            + [
                T.StructField(OP, T.StringType()),
                T.StructField(FROM, T.LongType()),
                T.StructField(SEQ, T.LongType()),
                T.StructField(TS, T.TimestampType()),
                T.StructField(BATCH, T.StringType()),
                T.StructField(VERSION, T.LongType()),
            ]
        )

    def _write(self, rows: DataFrame, op: Column, version: int | None, seq: Column | None,
               batch: str | None) -> int:
        from keelson.functions.projection import conform_for_sink

        if version is None:
            version = self.last_version() + 1
        if seq is None:
            seq = F.col(SEQ) if SEQ in rows.columns else F.lit(0)
        out = conform_for_sink(
            rows, self.record, op,
            (F.col(FROM) if FROM in rows.columns else F.lit(0)).cast("long").alias(FROM),
            seq.cast("long").alias(SEQ),
            F.current_timestamp().alias(TS),
            F.lit(batch or f"v{version}").alias(BATCH),
            F.lit(version).cast("long").alias(VERSION),
        )
        self._store(out)
        return version

    def _store(self, out: DataFrame) -> None:
        if self.group_by_bucket:
            # Rows of one bucket sit together in each written file; no data moves between tasks.
            bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))
            out = out.sortWithinPartitions(bucket, *self.keys)
        out.write.mode("append").partitionBy(VERSION).parquet(self.location)
        if self._view is not None:
            self.create_view(self._view)
        if self.catalog_name is not None:
            self.spark.catalog.recoverPartitions(self.catalog_name)
