"""Small Column builders. All are built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def parse_day(col: str | Column, name: str = "ingestion_date") -> Column:
    """``yyyyMMdd`` text to DATE; blank text or an invalid day raises.

    ``try_to_date`` keeps the check independent of ANSI mode; the error names
    the offending value.
    """
    c = F.col(col) if isinstance(col, str) else col
    blank = F.nullif(F.trim(c), F.lit("")).isNull()
    parsed = F.try_to_date(c, "yyyyMMdd")
    strict = F.when(F.length(c) == 8, parsed)
    return (
        F.when(blank, F.raise_error(F.lit(f"{name} is blank: a drop day is required")))
        .when(strict.isNull(), F.raise_error(F.concat(F.lit(f"{name} is not a yyyyMMdd day: "), c)))
        .otherwise(strict)
    )


def utc_date(col: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    days = F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_start(day: str | Column) -> Column:
    """TIMESTAMP of 00:00 UTC on a DATE, whatever the session time zone."""
    d = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY))


def parse_utc_text(col: str | Column) -> Column:
    """ISO-8601 text without a zone, read as UTC; NULL when unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c, F.lit("Z")).try_cast("timestamp")


def differs(left: Iterable[Column], right: Iterable[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL (typed comparison)."""
    out = F.lit(False)
    for a, b in zip(left, right, strict=True):
        out = out | ~a.eqNullSafe(b)
    return out


def text_length(col: str | Column) -> Column:
    """Length in characters."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)
