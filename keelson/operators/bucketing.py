"""Bucketing rows by key for grouped writes.

A row's bucket depends only on its key value (``pmod(xxhash64(key), n)``), so a key's writes
always share a bucket, in every run. Grouping by bucket changes only the file layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET = "_bucket"


def bucket_of(key: str = "id", buckets: int = 4) -> Column:
    """Bucket number in ``[0, buckets)`` from the key's 64-bit hash."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def bucketed(rows: DataFrame, key: str = "id", buckets: int = 4, group: bool = True) -> DataFrame:
    """Tag rows with their bucket; with ``group`` cluster each task's rows by bucket.

    Grouping sorts rows by bucket inside each task, so a task writes one file per bucket
    without holding every bucket's writer open. It moves no data between tasks: sending a
    bucket to a single task would make it as large as a quarter of the table.
    """
    tagged = rows.withColumn(BUCKET, bucket_of(key, buckets))
    return tagged.sortWithinPartitions(BUCKET) if group else tagged


def write_bucketed(rows: DataFrame, location: str, key: str = "id", buckets: int = 4, group: bool = True) -> None:
    """Append rows into ``location`` partitioned by ``_bucket``."""
    bucketed(rows, key, buckets, group).write.mode("append").partitionBy(BUCKET).parquet(location)
