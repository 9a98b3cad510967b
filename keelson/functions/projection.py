"""Schema conformance and projections of whole DataFrames."""

from __future__ import annotations

import sys
import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.schema import OP, PERSON, PERSON_OUT, key_columns


def conform_positional(df: DataFrame, schema: T.StructType = PERSON,
                       target: T.StructType = PERSON_OUT) -> DataFrame:
    """Bind the first fields of ``df`` by position to ``schema``; ignore the rest.

    Values are cast to the declared types and keep their nulls. Fields of ``target`` that
    ``schema`` lacks (``processed_time``) are added as typed nulls.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"need at least {len(schema.fields)} fields, got {len(df.columns)}")
    bound = [F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    names = set(schema.fieldNames())
    padding = [F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields if f.name not in names]
    return df.select(*bound, *padding)


def requested_columns(df_columns: Sequence[str], requested: Sequence[str] | None,
                      record: T.StructType = PERSON) -> list[str]:
    """Requested names that the record has; unknown names are skipped with one warning."""
    known = set(record.fieldNames()) & set(df_columns)
    if requested is None:
        return [c for c in record.fieldNames() if c in known]
    unknown = [c for c in requested if c not in known]
    if unknown:
        warnings.warn(f"skipping unknown projected fields {unknown}", stacklevel=2)
    return [c for c in requested if c in known]


def project_fields(df: DataFrame, requested: Sequence[str] | None,
                   record: T.StructType = PERSON_OUT) -> DataFrame:
    """Keep only ``requested`` fields, with the record's full shape and nulls elsewhere.

    Since only requested columns are referenced, Spark prunes the others at the Parquet scan.
    """
    keep = set(requested_columns(df.columns, requested, record))
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in keep else F.lit(None).cast(f.dataType).alias(f.name)
          for f in record.fields]
    )


def conform_for_sink(df: DataFrame, target: T.StructType, op: Column, *more: Column) -> DataFrame:
    """Rows in the target's column order and types, tagged with their write operation, then ``more`` columns.

    Columns are found by name; those that the target lacks are left out.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.fields], op.alias(OP), *more)


def project_tombstone(df: DataFrame, record: T.StructType = PERSON, key: str | Sequence[str] = "id") -> DataFrame:
    """Key-only delete records: the key kept, every other field null, no row for a null key."""
    keys = key_columns(key)
    return df.dropna(subset=keys).select(
        *[F.col(f.name) if f.name in keys else F.lit(None).cast(f.dataType).alias(f.name) for f in record.fields]
    )


def tap(df: DataFrame, seen: Observation) -> DataFrame:
    """Pass rows through unchanged and count them: ``seen.get["rows"]`` once the first action on them has ended.

    The count is made while the rows are produced, without a second pass.
    """
    return df.observe(seen, F.count(F.lit(1)).alias("rows"))


def print_rows(df: DataFrame, line, label: str, write=None) -> DataFrame:
    """Pass rows through and print each one's ``line`` under ``label`` where it is produced.

    Lines are printed by the tasks that produce them (in executor logs on a cluster), one
    write per Arrow batch, so no row travels to the driver for printing. ``write`` receives
    each batch's lines; by default they go to standard error.
    """
    marked = df.withColumn("_print_line", F.concat(F.lit(f"{label}> "), line))
    schema = df.schema

    def emit(batches):
        out = write
        if out is None:
            def out(lines):
                sys.stderr.write("\n".join(lines) + "\n")
                sys.stderr.flush()
        for batch in batches:
            lines = batch.column("_print_line").to_pylist()
            if lines:
                out(["null" if s is None else s for s in lines])
            yield batch.drop_columns(["_print_line"])

    return marked.mapInArrow(emit, schema)
