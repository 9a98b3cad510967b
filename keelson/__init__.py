"""keelson: append-only tables, keyed tables and their change streams on Spark.

A log table is a Parquet table of appended rows. A keyed table is a Parquet table of
*writes* (UPSERT or DELETE rows ordered by ``(_version, _seq)``); its current contents,
its snapshot at any version and its changelog are DataFrame queries over those writes.
"""

import sys

from keelson.schema import (
    APPEND,
    DELETE,
    UPSERT,
    INSERT,
    UPDATE_BEFORE,
    UPDATE_AFTER,
    DELETED,
    ORDER,
    PERSON,
    PERSON_OUT,
)

__all__ = [
    "APPEND",
    "DELETE",
    "UPSERT",
    "INSERT",
    "UPDATE_BEFORE",
    "UPDATE_AFTER",
    "DELETED",
    "ORDER",
    "PERSON",
    "PERSON_OUT",
]


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value, so tasks that run them (user
    row functions, the stateful changelog, printing) work on executors where the package is
    not installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
