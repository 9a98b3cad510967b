"""Table kinds refuse the wrong operations; declared tables keep their key and buckets."""

import tempfile

import pytest
from pyspark.sql import functions as F

from keelson.operators.snapshot import snapshot
from keelson.schema import PERSON
from keelson.sources.catalog import create_declared_tables, table_properties
from keelson.sources.tables import KeyedTable, LogTable, TableKindError, read_table


def scratch():
    return tempfile.mkdtemp(prefix="keelson-table-", dir="/tmp")


def test_kinds_refuse_wrong_operations(spark):
    rows = spark.createDataFrame([(1, "a", 2, 3.0)], "id bigint, name string, age int, score double")
    log = LogTable(spark, f"{scratch()}/log")
    keyed = KeyedTable(spark, f"{scratch()}/keyed", PERSON)
    with pytest.raises(TableKindError):
        log.upsert(rows)
    with pytest.raises(TableKindError):
        log.delete(rows)
    with pytest.raises(TableKindError):
        keyed.append(rows)


def test_null_key_upsert_fails(spark):
    rows = spark.createDataFrame([(None, "a", 2, 3.0)], "id bigint, name string, age int, score double")
    keyed = KeyedTable(spark, f"{scratch()}/keyed", PERSON)
    with pytest.raises(Exception, match="null id"):
        keyed.upsert(rows)


def test_batches_get_increasing_versions_and_later_row_wins(spark):
    keyed = KeyedTable(spark, f"{scratch()}/keyed", PERSON)
    first = spark.createDataFrame([(1, "a", 2, 3.0, 1), (1, "b", 2, 4.0, 2)],
                                  "id bigint, name string, age int, score double, _seq bigint")
    assert keyed.upsert(first) == 1
    assert [tuple(r) for r in snapshot(keyed.writes()).collect()] == [(1, "b", 2, 4.0)]
    assert keyed.delete(spark.createDataFrame([(1,)], "id bigint")) == 2
    assert snapshot(keyed.writes()).count() == 0


def test_declared_tables_are_created_with_properties(spark, sf0_01):
    catalog = read_table(spark, sf0_01, "table_catalog")
    created = create_declared_tables(spark, catalog, scratch(), database="keelson_test")
    assert len(created) == catalog.count()
    props = table_properties(spark, "keelson_test.person_writes")
    assert props["keelson.kind"] == "keyed" and props["keelson.key"] == "id" and props["keelson.buckets"] == "4"
    assert spark.table("keelson_test.person_log").columns == ["id", "name", "age", "score"]
    assert spark.table("keelson_test.person_writes").count() == 0


def test_declared_tables_refuse_what_their_kind_does_not_allow(spark, sf0_01):
    from keelson.sources.catalog import open_declared_table

    create_declared_tables(spark, read_table(spark, sf0_01, "table_catalog"), scratch(), database="keelson_kinds")
    rows = spark.createDataFrame([(1, "a", 2, 3.0)], "id bigint, name string, age int, score double")
    log = open_declared_table(spark, "keelson_kinds.person_log")
    keyed = open_declared_table(spark, "keelson_kinds.person_writes")
    assert isinstance(log, LogTable) and isinstance(keyed, KeyedTable) and keyed.key == "id"
    with pytest.raises(TableKindError):
        log.upsert(rows)
    with pytest.raises(TableKindError):
        keyed.append(rows)
    log.append(rows)
    assert spark.read.parquet(log.location).count() == 1
    assert keyed.upsert(rows) == 1
    assert [tuple(r) for r in snapshot(keyed.writes()).collect()] == [(1, "a", 2, 3.0)]


def test_view_of_a_declared_keyed_table_has_only_live_rows(spark, sf0_01):
    from keelson.sources.catalog import open_declared_table

    create_declared_tables(spark, read_table(spark, sf0_01, "table_catalog"), scratch(), database="keelson_view")
    keyed = open_declared_table(spark, "keelson_view.person_writes")
    keyed.create_view("person_now")
    assert spark.sql("SELECT * FROM person_now").count() == 0
    columns = "id bigint, name string, age int, score double"
    keyed.upsert(spark.createDataFrame([(1, "a", 2, 3.0), (2, "b", 4, 5.0)], columns))
    keyed.upsert(spark.createDataFrame([(1, "c", None, 6.0)], columns))
    keyed.delete(spark.createDataFrame([(2,)], "id bigint"))
    assert [tuple(r) for r in spark.sql("SELECT * FROM person_now").collect()] == [(1, "c", None, 6.0)]


def test_sql_on_a_declared_table_with_two_key_columns_shows_live_rows(spark):
    from keelson.sources.catalog import open_declared_table

    catalog = spark.createDataFrame(
        [("pairs", "keyed", ["a", "b"], 2, [("a", "bigint", False), ("c", "string", True), ("b", "date", False)], "it's paired")],
        "table_name string, kind string, key_columns array<string>, bucket_num int, "
        "columns array<struct<name string, type string, nullable boolean>>, comment string",
    )
    location = scratch()
    for _ in range(2):  # declared again, the table keeps its rows
        create_declared_tables(spark, catalog, location, database="keelson_pairs")
        pairs = open_declared_table(spark, "keelson_pairs.pairs")
        day = lambda rows: spark.createDataFrame(rows, "a bigint, c string, b string").withColumn("b", F.to_date("b"))
        pairs.upsert(day([(1, "x", "2025-01-01"), (1, "y", "2025-01-02"), (2, "z", "2025-01-01")]))
        pairs.upsert(day([(1, None, "2025-01-02")]))
        pairs.delete(day([(2, None, "2025-01-01")]))
        found = spark.sql("SELECT a, c, day(b) FROM keelson_pairs.pairs ORDER BY b").collect()
        assert [tuple(r) for r in found] == [(1, "x", 1), (1, None, 2)]
        assert spark.table("keelson_pairs.pairs").columns == ["a", "c", "b"]
    with pytest.raises(Exception, match="null b"):
        pairs.upsert(day([(1, "x", None)]))


def test_bases_are_found_and_spare_old_writes(spark):
    columns = "id bigint, name string, age int, score double"
    table = KeyedTable(spark, f"{scratch()}/persons", PERSON)
    for version in range(1, 5):
        table.upsert(spark.createDataFrame([(version, "a", version, 1.0), (0, "b", version, 2.0)], columns))
    table.delete(spark.createDataFrame([(2,)], "id bigint"))
    before = {v: sorted(table.live_rows(v).collect()) for v in (None, 1, 3, 5)}
    assert table.compact(3) == 3 and table.compact() == 5 == table.compact()
    table.upsert(spark.createDataFrame([(9, "c", 9, 9.0)], columns))
    assert {v: sorted(table.live_rows(v).collect()) for v in (1, 3, 5)} == {v: before[v] for v in (1, 3, 5)}
    assert sorted(table.live_rows().collect()) == sorted(before[None] + [(9, "c", 9, 9.0)])
    plan = table.live_rows()._jdf.queryExecution().executedPlan().toString()
    assert "_version#" in plan and "> 5)" in plan  # older versions' folders are not read
