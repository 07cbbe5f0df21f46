"""Binning of timestamps into fixed time slots, free of time-zone shifts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def six_hour_slot(ts: Column, origin: dt.date) -> Column:
    """Six-hour slot number since midnight of ``origin``: 4 per day, 0-based.

    Uses the calendar fields of the timestamp (its date and hour), not epoch
    seconds, so a ``timestamp_ntz`` bins the same way in every session time zone.
    """
    days = F.datediff(F.to_date(ts), F.lit(origin))
    return (days.cast("bigint") * 4 + F.floor(F.hour(ts) / 6)).cast("bigint")
