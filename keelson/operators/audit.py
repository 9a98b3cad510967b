"""Audits of stored writes: replayed batches and distinct keys touched per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.schema import VERSION


def repeated_rows(rows: DataFrame, table_name: str) -> DataFrame:
    """Rows beyond the first copy, per ``_version``, for rows equal in every column.

    Grouping on every column treats null as equal to null and NaN as equal to NaN; the
    count is combined on the map side, so a row copied many times costs one entry per task.
    Rows equal in content but at a different ``_seq`` are not copies.
    """
    copies = rows.groupBy(*rows.columns).count().where(F.col("count") > 1)
    return copies.groupBy(VERSION).agg(F.sum(F.col("count") - 1).cast("long").alias("repeated_rows")).select(
        F.lit(table_name).alias("table_name"), VERSION, "repeated_rows"
    )


def approx_keys(writes: DataFrame, key: str = "id", relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per ``_version`` (HyperLogLog++ sketches merged per batch).

    With ``relative_sd`` 0.01 the typical error is about 1%; copies of a write add nothing.
    """
    return writes.groupBy(VERSION).agg(
        F.greatest(F.approx_count_distinct(key, rsd=relative_sd), F.lit(1)).cast("long").alias("approx_keys")
    )
