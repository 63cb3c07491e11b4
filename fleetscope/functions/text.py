"""Text column helpers for labels and CSV fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_name(*cols) -> Column:
    """The first column that is neither null nor the empty string (white space counts as a name)."""
    return F.coalesce(*[F.nullif(_col(c), F.lit("")) for c in cols])


def is_ascii(c) -> Column:
    """True when every character is below U+0080."""
    c = _col(c)
    return ~c.rlike(r"[^\x00-\x7F]")


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)), F.lit(24)).cast("int")
