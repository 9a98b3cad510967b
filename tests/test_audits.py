"""Estimated keys per batch, bucket layout, replays and the user-function job."""

from collections import Counter

from pyspark.sql import functions as F

from keelson.operators.audit import approx_keys, repeated_rows
from keelson.operators.bucketing import bucketed
from keelson.plans import audits
from keelson.plans.streams import score_events, udf_process
from keelson.operators import changelog as cl
from keelson.sources.tables import read_table, valid_writes
from tests.compare import _norm, spark_rows


def test_approx_keys_within_bounds(spark, sf0_01):
    valid = valid_writes(read_table(spark, sf0_01, "person_writes"), dedupe=False)
    exact = {r[0]: r[1] for r in valid.groupBy("_version").agg(F.countDistinct("id")).collect()}
    approx = {r[0]: r[1] for r in approx_keys(valid).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[v] - exact[v]) / exact[v] for v in exact]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(approx.values()) >= 1


def test_sink_bucketed_keeps_each_key_in_one_bucket(spark, sf0_01):
    out = audits.sink_bucketed(spark, sf0_01)
    valid = valid_writes(read_table(spark, sf0_01, "person_writes"))
    assert out.count() == valid.count()
    per_key = out.groupBy("id").agg(F.countDistinct("_bucket").alias("n"), F.min("_bucket"), F.max("_bucket"))
    assert per_key.where("n > 1").count() == 0
    assert per_key.agg(F.min("min(_bucket)"), F.max("max(_bucket)")).first() in [(0, 3), (1, 3), (0, 2)]
    again = bucketed(valid.select("id"), group=False).distinct()
    assert again.join(out.select("id", "_bucket").distinct(), ["id", "_bucket"], "left_anti").count() == 0


def test_repeated_rows_counts_copies_beyond_the_first(spark):
    # Made-up writes: one row three times, one twice, one with equal content at another _seq.
    rows = [(1, "a", 1.0, 5, 1)] * 3 + [(2, "b", float("nan"), 5, 2)] * 2 + [(2, "b", float("nan"), 5, 3), (3, None, None, 6, 1)]
    df = spark.createDataFrame(rows, "id bigint, name string, score double, _version bigint, _seq bigint")
    assert [tuple(r) for r in repeated_rows(df, "t").collect()] == [("t", 5, 3)]


def test_udf_process_matches_brute_force(spark, sf0_01):
    got = spark_rows(udf_process(spark, sf0_01))
    changes = cl.changelog(read_table(spark, sf0_01, "person_writes")).collect()
    brute = Counter(tuple(_norm(v) for v in e.values()) for c in changes for e in score_events(c.asDict()))
    assert got == brute


def test_feed_validation_with_split_keys_matches(spark, odd):
    from keelson.operators.feed import feed_problems

    feed = read_table(spark, odd, "person_changes")
    assert spark_rows(feed_problems(feed)) == spark_rows(feed_problems(feed, hot_key_rows=2, split_span=3))
