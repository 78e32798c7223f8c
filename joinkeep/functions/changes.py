"""Change types of a row-level change feed and their order within a version."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four change types a feed row can carry.
INSERT = "insert"
UPDATE_PREIMAGE = "update_preimage"
UPDATE_POSTIMAGE = "update_postimage"
DELETE = "delete"


def change_rank(col: Column | str = "_change_type") -> Column:
    """Order of change types within one commit: a before-image comes first."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == UPDATE_PREIMAGE, F.lit(0)).otherwise(F.lit(1))


def is_after_image(col: Column | str = "_change_type") -> Column:
    """True for rows that carry a row's state after its commit (not pre-images)."""
    c = F.col(col) if isinstance(col, str) else col
    return c != UPDATE_PREIMAGE
