"""Scalar functions and projections: record text, clocks, projections, taps and user functions."""

import math
import warnings
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.projection import conform_for_sink, conform_positional, print_rows, project_fields, project_tombstone, tap
from keelson.functions.scalar import now_ms, render_person
from keelson.functions.udf import process_rows
from keelson.schema import PERSON_OUT
from keelson.sources.tables import accepted_appends, read_table


def java_double(x):
    """Shortest round-trip text of a double, in Java's layout (decimal from 10^-3 up to 10^7)."""
    if x is None:
        return "null"
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    t = Decimal(repr(abs(x))).as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp = t.exponent + len(t.digits) - 1
    if 1e-3 <= abs(x) < 1e7:
        if exp >= 0:
            whole, frac = digits[: exp + 1].ljust(exp + 1, "0"), digits[exp + 1:] or "0"
        else:
            whole, frac = "0", "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exp}"


def expected_line(r):
    def val(v):
        return "null" if v is None else str(v)
    name = "null" if r["name"] is None else r["name"]
    return (f"Processed: Person{{id={val(r['id'])}, name='{name}', age={val(r['age'])}, "
            f"score={java_double(r['score'])}, processedTime=null}}")


@pytest.mark.parametrize("which", ["sf0_01", "odd"])
def test_render_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = accepted_appends(read_table(spark, folder, "person_log"))
    out = rows.select("id", "name", "age", "score",
                      F.concat(F.lit("Processed: "), render_person(processed_time=None)).alias("line")).collect()
    assert out
    for r in out:
        assert r["line"] == expected_line(r)


def test_render_odd_values(spark):
    # Made-up values at the edges of the number layout.
    vals = [(1, "x", 1, 95.5), (2, None, None, 1.0e7), (3, " tab\there ", 2, 1.0e-4), (4, "Ünï", 3, float("nan")),
            (None, "", None, None), (5, "q", 4, 9999999.5), (6, "q", 5, 0.001)]
    df = spark.createDataFrame(vals, "id bigint, name string, age int, score double")
    for r in df.select("*", F.concat(F.lit("Processed: "), render_person(processed_time=None)).alias("line")).collect():
        assert r["line"] == expected_line(r)


def test_clock(spark):
    df = spark.range(3)
    assert {r[0] for r in df.select(now_ms(1700000000000)).collect()} == {1700000000000}
    assert df.select(now_ms()).first()[0] > 1700000000000


def test_conform_positional_binds_by_position(spark):
    df = spark.createDataFrame([(1, "a", 3, 4.5, "extra")], "k bigint, n string, a int, s double, more string")
    out = conform_positional(df)
    assert out.columns == ["id", "name", "age", "score", "processed_time"]
    assert tuple(out.first()) == (1, "a", 3, 4.5, None)


def test_project_fields_keeps_shape_and_warns(spark):
    df = spark.createDataFrame([(1, "a", 3, 4.5)], "id bigint, name string, age int, score double")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        out = project_fields(df, ["id", "score", "nickname"], PERSON_OUT)
    assert any("nickname" in str(w.message) for w in caught)
    assert tuple(out.first()) == (1, None, None, 4.5, None)
    assert tuple(project_fields(df, None, PERSON_OUT).first()) == (1, "a", 3, 4.5, None)


def test_tombstones_keep_key_only(spark):
    df = spark.createDataFrame([(1, "a", 3, 4.5), (None, "b", 1, 1.0)], "id bigint, name string, age int, score double")
    assert [tuple(r) for r in project_tombstone(df).collect()] == [(1, None, None, None)]


def test_tap_and_print_pass_rows_through(spark, tmp_path):
    df = spark.range(5).withColumn("s", F.col("id").cast("string"))
    printed = tmp_path / "printed.txt"

    def write(lines):
        with open(printed, "a") as f:
            f.write("\n".join(lines) + "\n")

    seen = Observation("seen")
    out = tap(print_rows(df, F.col("s"), "lbl", write), seen)
    assert sorted(r["id"] for r in out.collect()) == [0, 1, 2, 3, 4]
    assert sorted(printed.read_text().split("\n")[:-1]) == [f"lbl> {i}" for i in range(5)]
    assert seen.get == {"rows": 5}


def test_rows_are_laid_out_for_their_target(spark):
    target = T.StructType.fromDDL("b int, a string")
    out = conform_for_sink(spark.createDataFrame([("7", 1, 2)], "b string, c int, a int"), target, F.lit("UPSERT"), F.lit(3).alias("_version"))
    assert out.columns == ["b", "a", "_op", "_version"] and tuple(out.first()) == (7, "2", "UPSERT", 3)


def test_process_rows_emits_zero_or_more(spark):
    df = spark.createDataFrame([(1, "a b c"), (2, ""), (2**62, "x")], "id bigint, text string")

    def words(row):
        for w in row["text"].split():
            yield {"id": row["id"], "word": w}

    out = sorted(tuple(r) for r in process_rows(df, words, "id bigint, word string").collect())
    brute = sorted((r["id"], w) for r in df.collect() for w in r["text"].split())
    assert out == brute
