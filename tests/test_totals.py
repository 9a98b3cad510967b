"""Totals kept by streams and repairs, against SQL and against a recount after late files and a restart."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keelson.plans import streams
from keelson.sources.tables import KeyedTable, read_table
from keelson.streaming import totals
from tests.compare import duck, duck_rows, spark_rows

QUERIES = [
    (streams.job_score_by_age, streams.JOB_SCORE_BY_AGE_SQL),
    (streams.job_daily_metrics, streams.JOB_DAILY_METRICS_SQL),
]


def rounded(rows):
    """Means are sums in some order, so they agree to a few digits less than all."""
    return {tuple(f"{v:.9g}" if isinstance(v, float) else v for v in row): n for row, n in rows.items()}


@pytest.mark.parametrize("which", ["sf0_01", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q[0].__name__ for q in QUERIES])
def test_query_matches_its_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    found = query(spark, folder)
    assert rounded(spark_rows(found)) == rounded(duck_rows(duck(folder), sql, found.columns))


@pytest.mark.parametrize("kind", ["person_writes", "person_log"])
def test_late_files_replays_and_a_failure_change_nothing(spark, sf0_001, monkeypatch, kind):
    rows = read_table(spark, sf0_001, kind)
    tmp = tempfile.mkdtemp(prefix="keelson-totals-", dir="/tmp")
    failed = []
    write = KeyedTable._write

    def fail_once(self, *args):
        version = write(self, *args)
        if version == 2 and not failed:
            failed.append(version)
            raise RuntimeError("failure injected after a write, before its commit")
        return version

    def run():
        source = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 2).parquet(f"{tmp}/src")
        start = totals.start_score_by_age if kind == "person_writes" else totals.start_daily_metrics
        start(spark, source, f"{tmp}/out", f"{tmp}/ck").awaitTermination()

    monkeypatch.setattr(totals, "COMPACT_EVERY", 2)
    monkeypatch.setattr(KeyedTable, "_write", fail_once)
    for part in (rows.where("_version > 300"), rows.where("_version <= 300"), rows.where("_version < 40")):
        part.withColumn("_file", F.floor(F.rand(3) * 4)).repartition(4, "_file").drop("_file").write.mode("append").parquet(f"{tmp}/src")
        try:
            run()
        except StreamingQueryException:
            run()
    assert failed
    found = totals.read_score_by_age(spark, f"{tmp}/out") if kind == "person_writes" else totals.daily_table(spark, f"{tmp}/out").live_rows().select("id", "day", "appends", "mean_score")
    sql = streams.JOB_SCORE_BY_AGE_SQL if kind == "person_writes" else streams.JOB_DAILY_METRICS_SQL
    assert rounded(spark_rows(found)) == rounded(duck_rows(duck(sf0_001), sql, found.columns))
