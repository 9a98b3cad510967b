"""Streams equal batch results however the input is split into micro-batches, and stay
exactly once across failures and restarts."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keelson.operators import changelog as cl
from keelson.operators.snapshot import snapshot
from keelson.sources.tables import accepted_appends, read_table
from keelson.streaming.enrich import enrich, read_enriched, start_log_enrichment
from keelson.streaming.scans import read_keyed_scan, start_keyed_scan
from tests.compare import spark_rows
from tests.people import SEED, writes

CHANGE_COLS = ["_change", "id", "name", "age", "score", "_version", "_seq"]


def scratch():
    return tempfile.mkdtemp(prefix="keelson-stream-", dir="/tmp")


def stage(df, folder, parts, where=None):
    """Land rows as ``parts`` files of consecutive version ranges, oldest first, so a stream
    sees several micro-batches and receives each key's writes in order."""
    if where is not None:
        df = df.where(where)
    lo, hi = df.agg(F.min("_version"), F.max("_version")).first()
    if lo is None:
        return
    step = (hi - lo) // parts + 1
    for start in range(lo, hi + 1, step):
        part = df.where((F.col("_version") >= start) & (F.col("_version") < start + step))
        part.coalesce(1).write.mode("append").parquet(folder)


def scatter(df, folder, parts=8):
    """Land rows at random over ``parts`` files, so that later writes of a key often arrive first."""
    df.withColumn("_file", F.floor(F.rand(3) * parts)).repartition(parts, "_file").drop("_file").write.mode("append").parquet(folder)


def test_changes_follow_scattered_files_and_a_restart(spark, sf0_001):
    writes = read_table(spark, sf0_001, "person_writes")
    tmp = scratch()
    src, out, ck = f"{tmp}/src", f"{tmp}/out", f"{tmp}/ck"

    def run():
        source = spark.readStream.schema(writes.schema).option("maxFilesPerTrigger", 2).parquet(src)
        start_keyed_scan(spark, source, None, out, ck).awaitTermination()

    scatter(writes.where("_version > 300"), src)
    run()
    scatter(writes.where("_version <= 300"), src)
    run()
    streamed = read_keyed_scan(spark, out, ck).select(*CHANGE_COLS)
    assert spark_rows(streamed) == spark_rows(cl.changelog(writes).select(*CHANGE_COLS))


@pytest.mark.parametrize("start, cut", [("earliest", None), ("full", 5)])
def test_changes_written_once_are_read_without_a_shuffle(spark, capsys, start, cut):
    tmp = scratch()
    history = writes(spark, SEED * 3).withColumn("_ts", F.lit(0).cast("timestamp"))  # every write three times
    history.coalesce(1).write.parquet(f"{tmp}/src")
    source = spark.readStream.schema(history.schema).parquet(f"{tmp}/src")
    start_keyed_scan(spark, source, history, f"{tmp}/out", f"{tmp}/ck", start, cut=cut).awaitTermination()
    found = read_keyed_scan(spark, f"{tmp}/out", f"{tmp}/ck").select(*CHANGE_COLS)
    found.explain()
    assert "Exchange" not in capsys.readouterr().out
    wanted = cl.changelog(history) if cut is None else cl.scan_full(history, cut)
    assert spark_rows(found) == spark_rows(wanted.select(*CHANGE_COLS))


def far_apart(spark, tail, schema):
    """Three made-up writes of key 1, two of them with the largest ``_seq``, in a file each."""
    tmp = scratch()
    top = (1 << 63) - 1
    for i, (name, version, seq) in enumerate([("last", 3, 0), ("first", 1, top), ("middle", 2, top)]):
        spark.createDataFrame([(1, name, 1, 1.0, *tail, version, seq)], schema).write.parquet(f"{tmp}/src/part={i}")
    return tmp, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp}/src/part=*")


def test_enrichment_is_exactly_once_after_failure(spark, sf0_001):
    log = read_table(spark, sf0_001, "person_log")
    tmp = scratch()
    src, target, quarantine, ck = f"{tmp}/src", f"{tmp}/t", f"{tmp}/q", f"{tmp}/ck"
    stage(log, src, 6)
    failed = []

    def fail_once(epoch):
        if epoch == 1 and not failed:
            failed.append(epoch)
            raise RuntimeError("failure injected after a write, before its commit")

    def start(hook=None):
        source = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 2).parquet(src)
        return start_log_enrichment(source, target, quarantine, ck, 7, after_write=hook)

    with pytest.raises(StreamingQueryException):
        start(fail_once).awaitTermination()
    start().awaitTermination()
    # A replayed source batch landing later adds nothing either.
    stage(log.where(F.col("_version") <= 5), src, 1)
    start().awaitTermination()
    assert failed == [1]
    got = read_enriched(spark, target)
    assert spark_rows(got) == spark_rows(enrich(accepted_appends(log), 7))


@pytest.mark.parametrize("start", ["earliest", "full", "latest", "timestamp"])
def test_keyed_scan_streams_equal_batch_scans(spark, sf0_001, start):
    from datetime import datetime

    writes = read_table(spark, sf0_001, "person_writes")
    tmp = scratch()
    src, target, ck = f"{tmp}/src", f"{tmp}/changes", f"{tmp}/ck"
    since = datetime(2025, 6, 20)
    stage(writes, src, 2, F.col("_version") <= 300)

    def run(cut):
        source = spark.readStream.schema(writes.schema).option("maxFilesPerTrigger", 1).parquet(src)
        history = spark.read.schema(writes.schema).parquet(src)
        start_keyed_scan(spark, source, history, target, ck, start, cut=cut, since=1750377600000000).awaitTermination()

    run(cut=250 if start == "full" else None)
    stage(writes, src, 2, F.col("_version") > 300)
    run(cut=None)
    got = read_keyed_scan(spark, target, ck).select(*CHANGE_COLS)
    want = {
        "earliest": lambda: cl.changelog(writes),
        "full": lambda: cl.scan_full(writes, 250),
        "latest": lambda: cl.scan_latest(writes, 300),
        "timestamp": lambda: cl.scan_since(writes, since),
    }[start]().select(*CHANGE_COLS)
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("start", ["earliest", "latest", "timestamp"])
def test_log_scan_streams_equal_batch_scans(spark, sf0_001, start):
    from datetime import datetime

    from keelson.streaming.scans import start_log_scan

    log = read_table(spark, sf0_001, "person_log")
    tmp = scratch()
    src, target, ck = f"{tmp}/src", f"{tmp}/rows", f"{tmp}/ck"
    since = datetime(2025, 6, 20)
    stage(log, src, 2, F.col("_version") <= 600)

    def run():
        source = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(src)
        history = spark.read.schema(log.schema).parquet(src)
        start_log_scan(spark, source, history, target, ck, start, since=since).awaitTermination()

    run()
    stage(log, src, 2, F.col("_version") > 600)
    stage(log, src, 1, F.col("_version") <= 50)  # a replayed batch landing again later
    run()
    cols = ["id", "name", "age", "score", "_version", "_seq", "_ts"]
    got = spark.read.parquet(target).select(*cols)
    accepted = accepted_appends(log)
    want = {
        "earliest": accepted,
        "latest": accepted.where(F.col("_version") > 600),
        "timestamp": accepted.where(F.col("_ts") >= F.lit(since)),
    }[start].select(*cols)
    assert spark_rows(got) == spark_rows(want)


def test_print_rows_on_a_stream(spark, sf0_001, tmp_path):
    from keelson.functions.projection import print_rows
    from keelson.functions.scalar import render_person

    log = read_table(spark, sf0_001, "person_log")
    tmp = scratch()
    stage(log, f"{tmp}/src", 2)
    printed = tmp_path / "printed.txt"

    def write(lines):
        with open(printed, "a") as f:
            f.write("\n".join(lines) + "\n")

    source = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp}/src")
    shown = print_rows(source.where("_op = 'APPEND'"), render_person(processed_time=None), "log", write)
    q = (shown.writeStream.format("memory").queryName("printed_log")
         .option("checkpointLocation", f"{tmp}/ck").trigger(availableNow=True).start())
    q.awaitTermination()
    lines = printed.read_text().splitlines()
    assert len(lines) == spark.table("printed_log").count() == log.where("_op = 'APPEND'").count()
    assert all(line.startswith("log> Person{id=") for line in lines)
