"""Scalar column expressions: processing clock, score arithmetic, filters, record text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def now_ms(clock_ms: int | None = None) -> Column:
    """Processing time in epoch milliseconds.

    Without ``clock_ms`` this is the query's clock (``current_timestamp``). Streams pass the
    time saved for the micro-batch, so that a replay writes the same rows.
    """
    if clock_ms is None:
        return F.unix_millis(F.current_timestamp())
    return F.lit(int(clock_ms)).cast("long")


def as_timestamp(value) -> Column:
    """A timestamp literal from epoch microseconds (int) or a datetime."""
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    return F.lit(value).cast("timestamp")


def stamp_processed_time(df: DataFrame, clock_ms: int | None = None, column: str = "processed_time") -> DataFrame:
    """Set ``processed_time`` to the processing clock (epoch ms)."""
    return df.withColumn(column, now_ms(clock_ms))


def add_conditional(score: Column | str = "score", age: Column | str = "age", min_age: int = 25,
                    bonus: float = 5.0) -> Column:
    """``score + bonus`` when ``age > min_age``; unchanged when age or score is null (or age is
    not above the limit). NaN stays NaN."""
    score, age = F.col(score) if isinstance(score, str) else score, F.col(age) if isinstance(age, str) else age
    return F.when((age > min_age) & score.isNotNull(), score + F.lit(float(bonus))).otherwise(score)


def add_nullable(score: Column | str = "score", delta: float = 0.0) -> Column:
    """``score + delta`` in double arithmetic, unrounded (92.8 + 0.1 is 92.89999999999999); null stays null."""
    score = F.col(score) if isinstance(score, str) else score
    return score + F.lit(float(delta))


def below_threshold(score: Column | str = "score", threshold: float = 87.0) -> Column:
    """Rows with a score strictly below ``threshold``; null and NaN never qualify."""
    score = F.col(score) if isinstance(score, str) else score
    return F.coalesce((score < F.lit(float(threshold))) & ~F.isnan(score), F.lit(False))


def has_parity(key: Column | str = "id", remainder: int = 0) -> Column:
    """``key % 2 == remainder`` with the truncated remainder of ``%``.

    Negative odd keys have remainder -1 and match neither 0 nor 1; ``pmod`` would give 1.
    """
    key = F.col(key) if isinstance(key, str) else key
    return F.coalesce((key % 2) == remainder, F.lit(False))


# Text of a person record as printed in job logs: the record's fields by name, the name quoted.
PERSON_TEMPLATE = "Person{id=%s, name='%s', age=%s, score=%s, processedTime=%s}"


def render_person(id_: Column | str = "id", name: Column | str = "name", age: Column | str = "age",
                  score: Column | str = "score", processed_time: Column | str | None = "processed_time",
                  label: str | None = None) -> Column:
    """Printable record text, for example ``Person{id=1, name='Runa', age=31, score=70.25, processedTime=null}``.

    ``%s`` prints null as ``null`` and doubles as Java does (``99.0``, ``1.0E7``, ``NaN``),
    so no value makes the whole line null. ``label`` is put in front, followed by ``: ``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (id_, name, age, score)]
    pt = F.lit(None).cast("long") if processed_time is None else (
        F.col(processed_time) if isinstance(processed_time, str) else processed_time
    )
    text = F.format_string(PERSON_TEMPLATE, *cols, pt)
    return text if label is None else F.concat(F.lit(f"{label}: "), text)
