"""Past rows of the keyed table against SQL, also when most keys count as hot and are cut into pieces."""

import re

import pytest
from pyspark.sql import functions as F

from keelson.operators.changelog import changelog
from keelson.operators.history import periods
from keelson.operators.snapshot import snapshot
from keelson.plans import history
from keelson.sources.tables import read_table
from tests.compare import assert_same, duck, spark_rows


@pytest.mark.parametrize("split", [{}, {"hot_key_rows": 5, "split_span": 3}], ids=["whole", "cut"])
@pytest.mark.parametrize("which", ["sf0_01", "odd"])
@pytest.mark.parametrize("name", ["job_temporal_enrich", "person_history"])
def test_history_matches_its_sql(spark, request, which, name, split):
    folder = request.getfixturevalue(which)
    assert_same(getattr(history, name)(spark, folder, **split), duck(folder), getattr(history, f"{name.upper()}_SQL"))


def test_open_periods_are_the_snapshot(spark, sf0_001):
    writes = read_table(spark, sf0_001, "person_writes")
    found = periods(writes)
    assert spark_rows(found.where("to_version is null").select("id", "name", "age", "score")) == spark_rows(snapshot(writes))
    ends = found.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("from_version", "from_seq").alias("starts"), F.count_if(F.col("to_version").isNull()).alias("open"))
    assert ends.where("n <> starts or open > 1").count() == 0


@pytest.mark.parametrize("which", ["sf0_01", "odd"])
def test_population_trend_matches_its_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    found = history.job_population_trend(spark, folder).withColumn("mean_score", F.round("mean_score", 6))
    assert_same(found, duck(folder), f"SELECT * REPLACE (round(mean_score, 6) AS mean_score) FROM ({history.JOB_POPULATION_TREND_SQL})")


def test_rows_of_ordinary_keys_are_not_held_before_the_window(spark, sf0_001):
    """Dropping copies by an aggregate would keep all rows of a task in memory."""
    writes = read_table(spark, sf0_001, "person_writes")
    for found in (changelog(writes), periods(writes)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "Window" in plan and not re.search(r"Aggregate\(keys=\[[^]]*name|first\(name", plan)
