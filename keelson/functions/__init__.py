"""Column functions and row projections used by jobs: clocks, score adjustments, record
rendering, filters and schema conformance. All are built-in Spark expressions."""

from keelson.functions.scalar import (
    add_conditional,
    add_nullable,
    below_threshold,
    has_parity,
    now_ms,
    render_person,
    stamp_processed_time,
)
from keelson.functions.projection import (
    conform_for_sink,
    conform_positional,
    project_fields,
    project_tombstone,
    tap,
)

__all__ = [
    "add_conditional",
    "add_nullable",
    "below_threshold",
    "has_parity",
    "now_ms",
    "render_person",
    "stamp_processed_time",
    "conform_for_sink",
    "conform_positional",
    "project_fields",
    "project_tombstone",
    "tap",
]
