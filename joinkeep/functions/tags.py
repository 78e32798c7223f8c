"""Text-to-int conversion for batch tags.

A tag converts when, after trimming leading and trailing ASCII spaces, it is an
optional sign followed by ASCII digits and fits in a 32-bit int.  Spark's own
cast is more lenient (it trims tabs and other whitespace), so the pattern is
checked first and the cast only decides the range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then one or more ASCII digits, nothing else.
INT_TAG_PATTERN = r"\A[+-]?[0-9]+\z"


def _trimmed(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    # Spark's trim removes only the ASCII space character.
    return F.trim(c)


def int_tag(col: Column | str) -> Column:
    """The tag as an int, or null when it does not follow the int rule."""
    t = _trimmed(col)
    return F.when(t.rlike(INT_TAG_PATTERN), t.try_cast("int"))


def is_int_tag(col: Column | str) -> Column:
    """True when the tag converts by the int rule; false for null or bad text."""
    return F.coalesce(int_tag(col).isNotNull(), F.lit(False))
