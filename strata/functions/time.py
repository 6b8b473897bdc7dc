"""Calendar helpers; all of them follow the session time zone, which jobs pin to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_date(c: str | Column) -> Column:
    """Epoch seconds to the calendar date in the session time zone."""
    return F.to_date(F.timestamp_seconds(_col(c)))


def epoch_to_year(c: str | Column) -> Column:
    """Epoch seconds to the calendar year in the session time zone."""
    return F.year(F.timestamp_seconds(_col(c)))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp (session time zone)."""
    return F.to_date(_col(c))


def utc_hour(c: str | Column) -> Column:
    """Hour 0-23 of a timestamp (session time zone)."""
    return F.hour(_col(c))
