"""Replaying mended writes, erasing persons, and merging sources that arrive in parts. All rows are made up for the tests."""

from keelson.operators.upkeep import deleted_upstream, without_keys
from keelson.plans.upkeep import replay_quarantine
from keelson.schema import PERSON
from keelson.sources.tables import KeyedTable, LogTable
from keelson.streaming.merge import master_table, read_merged, start_merge
from tests.people import WRITE_SCHEMA, writes

ROWS = [
    (1, "Ava", 30, 10.0, "UPSERT", 1, 1),
    (1, "Ava", 31, 20.0, " upsert\t", 2, 1),  # later than all others of its key
    (2, "Bo", 40, 10.0, "Upsert", 1, 2),
    (2, "Bo", 41, 30.0, "UPSERT", 3, 1),
    (3, "Cy", 50, 10.0, "UPSERT", 1, 3),
    (3, None, None, None, "delete", 2, 2),
    (4, "Di", 60, 10.0, "MERGE", 1, 4),
    (None, "No", 60, 10.0, "upsert", 1, 5),
]
OUTCOMES = {(1, 2): "current", (2, 1): "outdated", (3, 2): "current", (4, 1): "refused", (None, 1): "refused"}


def stamped(rows):
    return rows.selectExpr("*", "timestamp'2025-06-01 00:00:00' AS _ts", "'made up' AS _batch")


def test_replayed_writes_take_their_old_place_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), PERSON, base=stamped(writes(spark, ROWS)))
    quarantine = LogTable(spark, str(tmp_path / "quarantine"))
    table.compact(2)  # a base saved before the repair must not hide it
    for _ in range(2):
        found = replay_quarantine(table, quarantine)
        assert {(r.id, r._version): r.outcome for r in found.collect()} == OUTCOMES
        assert table.own_writes().count() == 3
        assert sorted((r.id, r.score) for r in table.live_rows().collect()) == [(1, 20.0), (2, 30.0)]
        assert sorted((r.id, r.score) for r in table.live_rows(2).collect()) == [(1, 20.0), (2, 10.0)]
    assert {r.id for r in quarantine.read().collect()} == {4, None}


def test_erasing_keeps_null_keys_and_copies(spark):
    feed = spark.createDataFrame(
        [(1, "+I", 1, 1), (1, "-D", 2, 1), (2, "-D", 1, 1), (2, "+I", 3, 1), (3, "-D", 5, 1), (3, "-U", 6, 1)],
        "id bigint, _change string, _version bigint, _seq bigint",
    )
    gone = deleted_upstream(feed)
    assert {r.id for r in gone.collect()} == {1, 3}
    rows = writes(spark, ROWS + ROWS[2:4])
    assert [r.id for r in without_keys(rows, gone).orderBy("id", "_version").collect()] == [None, 2, 2, 2, 2, 4]


def test_merging_does_not_depend_on_arrival(spark, tmp_path):
    """The later source wins inside a batch, a later batch wins over all, and late files change nothing older."""
    log = [(1, "log", 1, 1.0, "APPEND", 2, 9), (2, "log", 1, 1.0, "APPEND", 3, 1), (3, "log", 1, 1.0, "APPEND", 1, 1)]
    keyed = [(1, "keyed", 1, 1.0, "UPSERT", 2, 1), (2, "keyed", 1, 1.0, "UPSERT", 2, 1), (3, None, None, None, "DELETE", 1, 0)]
    results = []
    for order in (1, -1):
        folder = tmp_path / str(order)
        master = master_table(spark, str(folder / "master"))
        for part in range(3):
            for name, rows in (("log", log), ("keyed", keyed)):
                writes(spark, [rows[::order][part]]).write.mode("append").parquet(str(folder / name))
            streams = {name: spark.readStream.schema(WRITE_SCHEMA).parquet(str(folder / name)) for name in ("log", "keyed")}
            start_merge(streams, master, str(folder / "checkpoint")).awaitTermination()
        results.append(sorted((r.id, r.source, r._version, r._seq) for r in read_merged(master).collect()))
    assert results == [[(1, "keyed", 2, 1), (2, "log", 3, 1)]] * 2


def test_merging_takes_any_position(spark, tmp_path):
    top = (1 << 63) - 1
    rows = {"log": [(1, "a", 1, 1.0, "APPEND", 1 << 40, top)], "keyed": [(1, "b", 1, 1.0, "UPSERT", 1 << 40, 0), (2, "c", 1, 1.0, "UPSERT", 7, top)]}
    for name, batch in rows.items():
        writes(spark, batch).write.parquet(str(tmp_path / name))
    master = master_table(spark, str(tmp_path / "master"))
    streams = {name: spark.readStream.schema(WRITE_SCHEMA).parquet(str(tmp_path / name)) for name in rows}
    start_merge(streams, master, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted((r.id, r.source, r._version, r._seq) for r in read_merged(master).collect()) == [(1, "keyed", 1 << 40, 0), (2, "keyed", 7, top)]
