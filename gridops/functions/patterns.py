"""Occupancy strings: one character per column of a grid row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIVE_CHAR = "X"
INACTIVE_CHAR = "."


def gap_segment(c: Column, previous: Column, first: Column) -> Column:
    """The text from just after the previous active column through column ``c``.

    Dots for the inactive columns in between, then 'X'. ``previous`` is null
    for the first active column of a row, which then starts at ``first``.
    """
    start = F.coalesce(previous, first - 1)
    return F.concat(F.repeat(F.lit(INACTIVE_CHAR), (c - start - 1).cast("int")), F.lit(ACTIVE_CHAR))


def inactive_run(length: Column) -> Column:
    """``length`` inactive characters (none when length <= 0)."""
    return F.repeat(F.lit(INACTIVE_CHAR), F.greatest(length, F.lit(0)).cast("int"))
