"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from strata.functions.parsing import (
    day_first_date,
    iso_instant,
    whole_number,
)
from strata.functions.text import (
    genre_tokens,
    normalized_tag,
    unicode_trim,
)
from strata.functions.time import epoch_to_date, epoch_to_year, utc_date, utc_hour

__all__ = [
    "day_first_date",
    "epoch_to_date",
    "epoch_to_year",
    "genre_tokens",
    "iso_instant",
    "normalized_tag",
    "unicode_trim",
    "utc_date",
    "utc_hour",
    "whole_number",
]
