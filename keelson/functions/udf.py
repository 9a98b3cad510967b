"""User functions over rows.

Column expressions (``df.transform`` with ``pyspark.sql.functions``) are the fast path for
one-to-one maps and filters. For opaque Python logic that emits zero or more rows per input
row, :func:`process_rows` runs the function inside the tasks over Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def process_rows(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn`` to each row (a dict); it yields zero or more output rows (dicts) matching
    ``schema``. Rows are moved as Arrow batches, so integers above 2^53 and nulls keep
    their values."""
    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = out_schema.fieldNames()

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow_schema = to_arrow_schema(out_schema)
        for batch in batches:
            out = {n: [] for n in names}
            for row in batch.to_pylist():
                for produced in fn(row):
                    for n in names:
                        out[n].append(produced.get(n))
            yield pa.RecordBatch.from_pydict(out, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)
