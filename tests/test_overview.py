"""Tables stored by bucket are grouped and joined by their key where they lie."""

from keelson.operators.snapshot import snapshot
from keelson.plans.overview import read_in_parts, stored_by_bucket
from tests.people import SEED, writes


def test_tables_of_as_many_buckets_join_without_a_shuffle(spark, tmp_path, capsys):
    stored = [stored_by_bucket(writes(spark, SEED), str(tmp_path / name), 4) for name in ("left", "right")]
    left, right = (snapshot(rows) for rows in stored)
    joined = left.hint("merge").join(right.select("id", "age"), "id")
    joined.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(r.id for r in joined.collect()) == [71, 90, 512]


def test_few_buckets_do_not_limit_the_tasks_that_group_their_rows(spark, tmp_path, capsys):
    location = str(tmp_path / "writes")
    stored = stored_by_bucket(writes(spark, SEED * 5), location, 1)
    parts = snapshot(read_in_parts(stored, location))
    parts.explain()
    assert "Exchange" in capsys.readouterr().out  # each task combines its part first
    assert sorted(parts.collect()) == sorted(snapshot(stored).collect())
