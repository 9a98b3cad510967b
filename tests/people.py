"""Small person tables built by tests. All names and values are made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

WRITE_SCHEMA = "id bigint, name string, age int, score double, _op string, _version bigint, _seq bigint"


def writes(spark: SparkSession, rows) -> DataFrame:
    """Keyed writes from (id, name, age, score, op, version, seq) tuples."""
    return spark.createDataFrame(rows, WRITE_SCHEMA)


# Made up for the tests: four persons, one of whom is written twice, one deleted, one overwritten with a null.
SEED = [
    (71, "Runa", 31, 70.25, "UPSERT", 4, 9),
    (-8, "Osk", 19, 12.5, "UPSERT", 4, 10),
    (512, "Mirelle", 77, 0.75, "UPSERT", 5, 1),
    (71, "Runa", 32, 68.0, "UPSERT", 6, 2),
    (-8, None, None, None, "DELETE", 7, 1),
    (512, "Mirelle", 77, None, "UPSERT", 8, 3),
    (90, "Tove", 26, 33.3, "UPSERT", 8, 4),
]

NAN = float("nan")

# Single rows at the edges of the filters and increments: (id, name, age, score).
EDGE_ROWS = [
    (10, "at_limit", 25, 87.0),
    (11, "over_limit", 26, 86.5),
    (12, None, None, 50.0),
    (13, "no_score", 40, None),
    (14, "nan", 40, NAN),
    (-3, "neg_odd", 30, 90.0),
    (-4, "neg_even", 30, 90.0),
    (9007199254740993, "big_id", 30, 90.0),
    (None, "no_key", 30, 10.0),
]

# Write histories of one key each: scores, or None for a DELETE.
HISTORIES = {
    20: [80.0, 95.0],
    21: [90.0, "DELETE"],
    22: [90.0, "DELETE", 91.0],
    23: ["DELETE"],
    24: [90.0, None],
    25: [90.0, 90.0],
}


def history_writes(spark: SparkSession) -> DataFrame:
    rows = []
    for key, steps in HISTORIES.items():
        for version, step in enumerate(steps, start=1):
            if step == "DELETE":
                rows.append((key, None, None, None, "DELETE", version, key))
            else:
                rows.append((key, f"p{key}", 30, step, "UPSERT", version, key))
    return writes(spark, rows)
