"""Jobs that change the tables they read."""

import logging

from pyspark.sql import functions as F
from keelson.sources.tables import read_table
from tests.people import writes


def test_a_job_that_fails_first_counts_its_rows_once(spark):
    from keelson.plans.reports import rows_passed

    runs = []

    def rows():
        runs.append(1)
        whole = spark.range(100)
        return whole.where(F.when(F.col("id") == 99, F.raise_error(F.lit("injected"))).otherwise(True)) if len(runs) < 3 else whole

    assert rows_passed("job", rows, delay_s=0) == 100 and len(runs) == 3
