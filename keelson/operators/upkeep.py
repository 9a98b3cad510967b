"""Upkeep of stored writes: mending refused ones, and leaving out persons who must be forgotten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.snapshot import last_writes
from keelson.schema import CHANGE, DELETE, DELETED, OP, ORDER, SEQ, UPDATE_BEFORE, UPSERT, VERSION
from keelson.sources.tables import refusal_reason, valid_writes


def mended(writes: DataFrame, key: str = "id") -> DataFrame:
    """The writes that a keyed table refuses, each once, with ``_mended``: the operation meant, or null.

    An operation is mended if only its letter case or white space around it is wrong and the key is set.
    """
    refused = writes.where(refusal_reason("keyed", key).isNotNull()).dropDuplicates([key, VERSION, SEQ])
    meant = F.upper(F.regexp_replace(OP, r"(?U)^\s+|\s+$", ""))
    return refused.withColumn("_mended", F.when(F.col(key).isNotNull() & meant.isin(UPSERT, DELETE), meant))


def replay_outcomes(refused: DataFrame, writes: DataFrame, key: str = "id") -> DataFrame:
    """What became of ``mended`` writes in the keyed table ``writes``, which holds them by now.

    ``outcome`` is 'current' if the write is its key's last valid one, 'outdated' if a later one
    exists, and 'refused' if it couldn't be mended.
    """
    last = last_writes(valid_writes(writes, key, dedupe=False), key, ()).select(key, F.struct(*ORDER).alias("_last"))
    repaired = refused.where(F.col("_mended").isNotNull()).join(last, key)
    outcome = F.when(F.struct(*ORDER) == F.col("_last"), "current").otherwise("outdated")
    columns = [key, OP, VERSION, SEQ]
    kept = refused.where(F.col("_mended").isNull()).select(*columns, F.lit("refused").alias("outcome"))
    return repaired.select(*columns, outcome.alias("outcome")).unionByName(kept)


def deleted_upstream(feed: DataFrame, key: str = "id") -> DataFrame:
    """Keys whose last change in a feed is a delete, even if the feed never inserted them."""
    changes = feed.where(F.col(CHANGE) != UPDATE_BEFORE)
    return last_writes(changes, key, (CHANGE,)).where(F.col(CHANGE) == DELETED).select(key)


def without_keys(rows: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """The rows whose ``key`` is not among ``keys``, unchanged; rows with a null key stay."""
    return rows.join(keys, key, "left_anti").select(*rows.columns)
