"""Strict parsers for delivered text.

Deliveries keep values as text; silver and bronze stages type them. Each parser
returns NULL for text that is not in the expected form instead of failing the job,
and never guesses: ``1/2/2024`` is not a day-first date and ``1.5`` is not an id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import unicode_trim

# Exactly two-digit day and month and a four-digit year.
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# ISO 8601 instant: date, 'T', time, optional fraction, then 'Z' or a +hh:mm offset.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"
)

# A whole decimal number with an optional sign.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_first_date(c: str | Column) -> Column:
    """Text ``dd/MM/yyyy`` to a date; other forms and impossible days give NULL."""
    text = _col(c)
    return F.when(text.rlike(DAY_FIRST_PATTERN), F.try_to_date(text, "dd/MM/yyyy"))


def iso_instant(c: str | Column) -> Column:
    """ISO 8601 text with ``Z`` or an offset to a timestamp; other forms give NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(text))


def whole_number(c: str | Column) -> Column:
    """Trimmed text read as a 64-bit whole number; ``n/a``, ``1.5`` or overflow give NULL."""
    text = unicode_trim(_col(c))
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("bigint"))
