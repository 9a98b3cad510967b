"""One keyed master table fed by several sources at once."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keelson.operators.apply import net_writes
from keelson.operators.snapshot import snapshot
from keelson.schema import APPEND, CHANGE, DELETE, DELETED, FROM, INSERT, OP, PERSON, PERSON_PAYLOAD, SEQ, UPDATE_AFTER, UPSERT, VERSION
from keelson.sources.tables import KeyedTable
from keelson.streaming.sinks import for_each_batch

MASTER = T.StructType([*PERSON.fields, T.StructField("source", T.StringType())])
#: Lowest bits of a write's ``_from`` in the master table: its source's rank. The bits above are its batch.
RANK_BITS = 3


def effect(columns: list[str]) -> Column:
    """What a row of a log table, a keyed table or a change feed does to the master table: UPSERT, DELETE or nothing (null)."""
    if CHANGE in columns:
        return F.when(F.col(CHANGE).isin(INSERT, UPDATE_AFTER), UPSERT).when(F.col(CHANGE) == DELETED, DELETE)
    return F.when(F.col(OP).isin(APPEND, UPSERT), UPSERT).when(F.col(OP) == DELETE, DELETE)


def start_merge(sources: Mapping[str, DataFrame], master: KeyedTable, checkpoint: str, trigger: dict | None = None,
                query_name: str = "merge_sources") -> StreamingQuery:
    """Start (or resume) merging streams of writes into ``master``; the latest write of a key wins.

    Writes are ordered by batch, inside a batch by source as listed, then by ``_seq``. That
    place is stored with each row, so neither arrival, files nor replays matter. Sources hold
    only rows that their table accepts.
    """
    if len(sources) > 1 << RANK_BITS:
        raise ValueError(f"at most {1 << RANK_BITS} sources can be merged")
    parts = []
    for rank, (name, rows) in enumerate(sources.items()):
        place = F.col(VERSION) * (1 << RANK_BITS) + rank
        parts.append(rows.select("id", *PERSON_PAYLOAD, F.lit(name).alias("source"), effect(rows.columns).alias(OP), place.alias(FROM), SEQ))
    merged = reduce(DataFrame.unionByName, parts).where(F.col("id").isNotNull() & F.col(OP).isNotNull())

    def handle(batch: DataFrame, epoch: int) -> None:
        writes = net_writes(batch, columns=(*PERSON_PAYLOAD, "source", FROM, SEQ))
        master.write_ops(writes, version=1, batch=f"{query_name}/{epoch:05d}")

    started = merged.writeStream.queryName(query_name).foreachBatch(for_each_batch(handle)).option("checkpointLocation", checkpoint)
    return started.trigger(**(trigger or {"availableNow": True})).start()


def read_merged(master: KeyedTable) -> DataFrame:
    """The master table's rows with the source and position of the write that set each."""
    rows = snapshot(master.writes(), payload=(*PERSON_PAYLOAD, "source"), keep=(FROM, SEQ))
    return rows.select("id", *PERSON_PAYLOAD, "source", F.shiftright(FROM, RANK_BITS).alias(VERSION), SEQ)


def master_table(spark: SparkSession, location: str) -> KeyedTable:
    """The keyed table that ``start_merge`` writes."""
    return KeyedTable(spark, location, MASTER)
