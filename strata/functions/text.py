"""Text helpers: Unicode-aware trimming, tag folding and genre tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space ((?U) makes \s match every White_Space code point).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# Movie genres are one pipe-separated string; '(no genres listed)' is an ordinary token.
GENRE_SEPARATOR = "|"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (Spark's trim removes only ' ')."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalized_tag(c: str | Column) -> Column:
    """Fold a tag for counting: trim Unicode white space, lower-case; empty becomes NULL."""
    folded = F.lower(unicode_trim(c))
    return F.when(folded != "", folded)


def genre_tokens(c: str | Column) -> Column:
    """Split a pipe-separated genre string into an array of tokens (NULL stays NULL)."""
    return F.split(_col(c), r"\|")
