"""Boards over time: when cells filled and emptied, and how occupied each board was day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.plans.inputs import BOARD_CTE, KEYS, board_inputs

CELL = [*KEYS, "r", "c"]


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(board_id, r, c, marked_at, state) of every usable mark. Re-sent marks repeat a reading, which changes nothing below."""
    return board_inputs(spark, data_dir).checked_marks().where(F.col("reason").isNull()).select(*CELL, "marked_at", "state")


def cell_periods(readings: DataFrame) -> DataFrame:
    """(board_id, r, c, since, until, state): each cell's readings as periods of being occupied (1) or empty (0).

    Readings of one moment are first reduced to one, and occupied wins. A period starts where the state differs
    from the reading before; it ends where the next one starts, and the last one has no end.
    """
    moments = readings.groupBy(*CELL, "marked_at").agg(F.max("state").alias("state"))
    by_cell = Window.partitionBy(*CELL).orderBy("marked_at")
    starts = moments.withColumn("before", F.lag("state").over(by_cell)).where(F.col("before").isNull() | (F.col("before") != F.col("state")))
    return starts.select(*CELL, F.col("marked_at").alias("since"), F.lead("marked_at").over(by_cell).alias("until"), F.col("state").cast("int"))


def cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board cell's periods of being occupied or empty."""
    return cell_periods(clean_readings(spark, data_dir))


def daily_changes(readings: DataFrame) -> DataFrame:
    """(board_id, r, c, day, now, before): each cell's state at the end of every day on which it was read, and before that day."""
    last = readings.groupBy(*CELL, F.to_date("marked_at").alias("day")).agg(F.max(F.struct("marked_at", "state"))["state"].alias("now"))
    by_cell = Window.partitionBy(*CELL).orderBy("day")
    return last.withColumn("before", F.coalesce(F.lag("now").over(by_cell), F.lit(0)))


def daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and day with readings: occupied cells at its end, and cells filled or emptied since the board's day before.

    A cell changes only on a day on which it is read, so the occupied cells are a running total of a board's few
    daily sums, and no cell is carried from day to day.
    """
    changes = daily_changes(clean_readings(spark, data_dir))
    days = changes.groupBy(*KEYS, "day").agg(
        F.count_if(F.col("now") > F.col("before")).alias("filled"), F.count_if(F.col("now") < F.col("before")).alias("emptied")
    )
    total = F.sum(F.col("filled") - F.col("emptied")).over(Window.partitionBy(*KEYS).orderBy("day"))
    return days.select(*KEYS, "day", total.cast("bigint").alias("occupied"), F.col("filled").cast("bigint"), F.col("emptied").cast("bigint"))


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over views boards, cell_rules and marks.

_HISTORY_CTE = (
    BOARD_CTE
    + """, moments AS (
  SELECT board_id, r, c, marked_at, max(state) AS state FROM checked WHERE reason IS NULL GROUP BY ALL
), starts AS (
  SELECT * FROM moments QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY board_id, r, c ORDER BY marked_at)
), periods AS (
  SELECT board_id, r, c, marked_at AS since, lead(marked_at) OVER (PARTITION BY board_id, r, c ORDER BY marked_at) AS until, state FROM starts
)
"""
)
CELL_HISTORY_SQL = _HISTORY_CTE + "SELECT board_id, r, c, since, until, state FROM periods"
DAILY_OCCUPANCY_SQL = (
    _HISTORY_CTE
    + """, days AS (
  SELECT board_id, day, lag(day) OVER (PARTITION BY board_id ORDER BY day) AS previous
  FROM (SELECT DISTINCT board_id, CAST(marked_at AS DATE) AS day FROM moments)
), held AS (
  SELECT d.board_id, d.day, coalesce(CAST(p.since AS DATE) <= d.day AND (p.until IS NULL OR CAST(p.until AS DATE) > d.day), FALSE) AS now,
         coalesce(CAST(p.since AS DATE) <= d.previous AND (p.until IS NULL OR CAST(p.until AS DATE) > d.previous), FALSE) AS before, p.r, p.c
  FROM days d LEFT JOIN periods p ON p.board_id = d.board_id AND p.state = 1
), cell_days AS (
  SELECT board_id, day, r, c, bool_or(now) AS now, bool_or(before) AS before FROM held GROUP BY ALL
)
SELECT board_id, day, count(*) FILTER (WHERE now) AS occupied, count(*) FILTER (WHERE now AND NOT before) AS filled,
       count(*) FILTER (WHERE before AND NOT now) AS emptied
FROM cell_days GROUP BY board_id, day"""
)
