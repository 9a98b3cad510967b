"""The walkthrough's seed rows, edge rows and short write histories through each operator."""

import math

from pyspark.sql import functions as F

from keelson.functions.scalar import add_conditional, below_threshold, has_parity
from keelson.operators import changelog as cl
from keelson.operators.snapshot import snapshot
from keelson.streaming.enrich import enrich
from tests.people import EDGE_ROWS, NAN, SEED, history_writes, writes


def scores(df):
    return {r["id"]: r["score"] for r in df.collect()}


def test_seed_changes_are_inserts_updates_and_one_delete(spark):
    changes = cl.changelog(writes(spark, SEED)).collect()
    kinds = sorted(r["_change"] for r in changes)
    assert kinds == ["+I", "+I", "+I", "+I", "+U", "+U", "-D", "-U", "-U"]
    before = {(r["id"], r["_version"]): r["score"] for r in changes if r["_change"] in ("-U", "-D")}
    assert before == {(71, 6): 70.25, (-8, 7): 12.5, (512, 8): 0.75}


def test_seed_log_enrichment(spark):
    log = spark.createDataFrame([(*r[:4], r[5], r[6]) for r in SEED[:3]],
                                "id bigint, name string, age int, score double, _version bigint, _seq bigint")
    assert scores(enrich(log, 0)) == {71: 75.25, -8: 12.5, 512: 5.75}


def test_edge_rows(spark):
    df = spark.createDataFrame(EDGE_ROWS, "id bigint, name string, age int, score double")
    out = df.select(
        "id",
        add_conditional().alias("j1"),
        below_threshold().alias("p4"),
        F.when(has_parity("id", 0), F.col("score") + 5.0).when(has_parity("id", 1), F.col("score") + 10.0).alias("j5"),
    ).collect()
    got = {r["id"]: (r["j1"], r["p4"], r["j5"]) for r in out}
    want = {
        10: (87.0, False, 92.0),
        11: (91.5, True, 96.5),
        12: (50.0, True, 55.0),
        13: (None, False, None),
        -3: (95.0, False, None),
        -4: (95.0, False, 95.0),
        9007199254740993: (95.0, False, 100.0),
        None: (15.0, True, None),
    }
    for key, value in want.items():
        assert got[key] == value, key
    j1, p4, j5 = got[14]
    assert math.isnan(j1) and p4 is False and math.isnan(j5)


def test_write_histories(spark):
    w = history_writes(spark)
    changes = {}
    for r in cl.changelog(w).orderBy("id", "_version", "_sub").collect():
        changes.setdefault(r["id"], []).append((r["_change"], r["score"]))
    assert changes[20] == [("+I", 80.0), ("-U", 80.0), ("+U", 95.0)]
    assert changes[21] == [("+I", 90.0), ("-D", 90.0)]
    assert changes[22] == [("+I", 90.0), ("-D", 90.0), ("+I", 91.0)]
    assert 23 not in changes
    assert changes[24] == [("+I", 90.0), ("-U", 90.0), ("+U", None)]
    assert changes[25] == [("+I", 90.0), ("-U", 90.0), ("+U", 90.0)]
    assert scores(snapshot(w)) == {20: 95.0, 22: 91.0, 24: None, 25: 90.0}


def test_nan_never_below_threshold(spark):
    df = spark.createDataFrame([(NAN,), (None,), (86.9,)], "score double")
    assert [r[0] for r in df.select(below_threshold()).collect()] == [False, False, True]
