"""The events grid: users by six-hour slot of January 2024.

Row ``r`` is the user id and column ``c`` the six-hour slot since
2024-01-01 (four per day). The bounds are rows 0..max(user_id) and the 120
slots of the first thirty days. Neighbouring user ids stand in for a
position axis, so the grid shows which users were active in bursts of
adjacent slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.bounds import Bounds
from gridops.functions.slots import six_hour_slot
from gridops.operators.cells import points_to_cells
from gridops.sources.tables import read_table

ORIGIN = dt.date(2024, 1, 1)
SLOTS = 120


def event_cells(events: DataFrame) -> DataFrame:
    """Distinct occupied (r, c) of the events table; not clipped."""
    return points_to_cells(events, F.col("user_id"), six_hour_slot(F.col("ts"), ORIGIN))


def event_bounds(events: DataFrame) -> Bounds:
    """Bounds 0..max(user_id) x 0..119; no rows when the table has no user.

    The maximum is a single scalar aggregate; fixing the bounds as literals
    lets a crop reach the Parquet scan as a pushed filter.
    """
    top = events.agg(F.max("user_id")).first()[0]
    return Bounds(0, int(top) if top is not None and top >= 0 else -1, 0, SLOTS - 1)


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events").select("user_id", "ts")
