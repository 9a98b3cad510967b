"""Shared SQL building blocks, written for DuckDB over the table folder's tables."""

# Valid writes of the keyed person table, each (id, _version, _seq) once.
VALID_WRITES_SQL = """
SELECT DISTINCT ON (id, _version, _seq) id, name, age, score, _op, _version, _seq, _ts, _batch
FROM person_writes
WHERE _op IN ('UPSERT', 'DELETE') AND id IS NOT NULL
"""

# Whole change history of the keyed person table, with the causing write's _ts.
CHANGELOG_SQL = f"""
WITH v AS ({VALID_WRITES_SQL}),
l AS (
  SELECT *, lag(_op) OVER w AS p_op, lag(name) OVER w AS p_name,
         lag(age) OVER w AS p_age, lag(score) OVER w AS p_score
  FROM v WINDOW w AS (PARTITION BY id ORDER BY _version, _seq)
)
SELECT '+I' AS _change, id, name, age, score, _version, _seq, 0 AS _sub, _ts FROM l
  WHERE _op = 'UPSERT' AND coalesce(p_op, '') <> 'UPSERT'
UNION ALL SELECT '-U', id, p_name, p_age, p_score, _version, _seq, 0, _ts FROM l
  WHERE _op = 'UPSERT' AND p_op = 'UPSERT'
UNION ALL SELECT '+U', id, name, age, score, _version, _seq, 1, _ts FROM l
  WHERE _op = 'UPSERT' AND p_op = 'UPSERT'
UNION ALL SELECT '-D', id, p_name, p_age, p_score, _version, _seq, 0, _ts FROM l
  WHERE _op = 'DELETE' AND p_op = 'UPSERT'
"""


def snapshot_sql(table: str = "person_writes", upto: str | None = None, columns: str = "id, name, age, score") -> str:
    """Live rows of a keyed table of writes, optionally as of ``_version <= upto``."""
    cond = "" if upto is None else f" AND _version <= {upto}"
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY _version DESC, _seq DESC) AS rn
  FROM {table} WHERE _op IN ('UPSERT', 'DELETE') AND id IS NOT NULL{cond}
) WHERE rn = 1 AND _op = 'UPSERT'
"""


# Accepted rows of the person log table, each (_version, _seq) once.
ACCEPTED_LOG_SQL = """
SELECT DISTINCT ON (_version, _seq) id, name, age, score, _op, _version, _seq, _ts, _batch
FROM person_log WHERE _op = 'APPEND'
"""


def changelog_sql(table: str, payload: tuple[str, ...]) -> str:
    """Whole change history of a keyed table of writes ``table`` (a name or a parenthesised
    query with id, _op, _version, _seq and the ``payload`` columns)."""
    cols = ", ".join(payload)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in payload)
    prev = ", ".join(f"p_{c}" for c in payload)
    return f"""
WITH v AS (
  SELECT DISTINCT ON (id, _version, _seq) id, _op, _version, _seq, {cols}
  FROM {table} WHERE _op IN ('UPSERT', 'DELETE') AND id IS NOT NULL
),
l AS (SELECT *, lag(_op) OVER w AS p_op, {lags} FROM v WINDOW w AS (PARTITION BY id ORDER BY _version, _seq))
SELECT '+I' AS _change, id, {cols}, _version, _seq FROM l WHERE _op = 'UPSERT' AND coalesce(p_op, '') <> 'UPSERT'
UNION ALL SELECT '-U', id, {prev}, _version, _seq FROM l WHERE _op = 'UPSERT' AND p_op = 'UPSERT'
UNION ALL SELECT '+U', id, {cols}, _version, _seq FROM l WHERE _op = 'UPSERT' AND p_op = 'UPSERT'
UNION ALL SELECT '-D', id, {prev}, _version, _seq FROM l WHERE _op = 'DELETE' AND p_op = 'UPSERT'
"""
