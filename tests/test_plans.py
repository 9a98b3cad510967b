"""Physical plans: pruned reads, pushed filters, map-side combining, no Python on batch paths."""

from keelson.operators import changelog as cl
from keelson.operators.snapshot import snapshot
from keelson.plans import scans
from keelson.sources.tables import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_reads_only_needed_columns(spark, sf0_01):
    text = plan(scans.projected_persons(read_table(spark, sf0_01, "person_writes"), 15))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("age" not in line.split("ReadSchema")[1] for line in schemas)


def test_snapshot_combines_map_side_and_pushes_filters(spark, sf0_01):
    text = plan(snapshot(read_table(spark, sf0_01, "person_writes")))
    assert "partial_max_by" in text
    assert text.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [In(_op, [DELETE,UPSERT]), IsNotNull(id)]" in text
    assert "Python" not in text and "ArrowEvalPython" not in text


def test_changelog_after_cut_prunes_history_to_one_row_per_key(spark, sf0_01):
    text = plan(cl.changes_between(read_table(spark, sf0_01, "person_writes"), after=480))
    assert "partial_max_by" in text
    assert "LessThanOrEqual(_version,480)" in text and "GreaterThan(_version,480)" in text
    assert "Python" not in text


def test_changelog_plan_has_one_window_input_exchange(spark, sf0_01):
    text = plan(cl.changelog(read_table(spark, sf0_01, "person_writes")))
    assert "Window" in text and "BroadcastExchange" in text


def test_full_scan_takes_the_snapshot_from_the_changelog(spark, sf0_01):
    writes = read_table(spark, sf0_01, "person_writes")
    scans_of = lambda df: plan(df).count("Scan parquet")
    assert scans_of(cl.scan_full(writes, 480)) == scans_of(cl.changes_between(writes, after=480))
