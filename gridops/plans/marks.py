"""Jobs on the raw mark feed: verdicts, quarantine, clean marks, the cell table.

Each job replaces its tables, which ``gridops.plans.output.load_table`` reads,
and returns the table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.plans.inputs import BOARD_CTE, board_inputs, cells_from_checked, normalised
from gridops.plans.output import save_table
from gridops.sources.tables import read_table

MARK_COLUMNS = ["mark_id", "board_id", "r", "c", "state", "marked_at", "ingested_at", "source", "note"]


def quarantined(checked: DataFrame) -> DataFrame:
    """(mark_id, board_id, reason): one row per rejected mark_id.

    Re-sent copies of a mark are identical, so they share the reason and
    collapse to one row.
    """
    return checked.where(F.col("reason").isNotNull()).select("mark_id", "board_id", "reason").distinct()


def clean(checked: DataFrame) -> DataFrame:
    """One row per clean mark_id, source trimmed and lower-cased."""
    rows = checked.where(F.col("reason").isNull()).withColumn("source", normalised(F.col("source")))
    return rows.dropDuplicates(["mark_id"]).select(*MARK_COLUMNS)


def validate_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the board verdict table: (board_id, valid, reason)."""
    inputs = board_inputs(spark, data_dir)
    verdicts = inputs.verdicts.select("board_id", "valid", "reason")
    return save_table(spark, data_dir, "board_verdicts", verdicts)


def quarantine_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine and clean mark tables; return the quarantine.

    Reads marks with a declared schema. One row per rejected mark_id with the
    first reason that applies.
    """
    inputs = board_inputs(spark, data_dir)
    checked = inputs.checked_marks()
    # Two scans: the first reads only the few columns that decide.
    rejected = save_table(spark, data_dir, "mark_quarantine", quarantined(checked))
    save_table(spark, data_dir, "mark_clean", clean(checked))
    return rejected


def clean_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the clean mark table: one row per usable mark."""
    inputs = board_inputs(spark, data_dir)
    return save_table(spark, data_dir, "mark_clean", clean(inputs.checked_marks()))


def load_board_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cell table, partitioned by board_id.

    Rows are range-partitioned on (board_id, r) before the write, so the
    busiest board is split over several tasks and each task writes few
    board folders.
    """
    inputs = board_inputs(spark, data_dir)
    cells = inputs.cells()
    return save_table(spark, data_dir, "board_cells", cells, partition_by=["board_id"], range_by=["board_id", "r"])


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised source: rows, distinct marks, rejected marks, cells supported.

    Rows are first reduced per (source, mark_id), which also folds re-sent
    copies, then per source; cells are the distinct board cells with a clean
    state-1 mark of the source.
    """
    inputs = board_inputs(spark, data_dir)
    checked = inputs.checked_marks().withColumn("source", normalised(F.col("source")))
    per_mark = checked.groupBy("source", "mark_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.col("reason").isNotNull().cast("int")).alias("rejected")
    )
    per_source = per_mark.groupBy("source").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("marks"), F.sum("rejected").alias("quarantined")
    )
    supported = (
        checked.where(F.col("reason").isNull() & (F.col("state") == 1))
        .select("source", "board_id", "r", "c")
        .distinct()
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("cells"))
    )
    return per_source.join(supported, "source", "left").select(
        "source",
        F.col("rows").cast("bigint"),
        F.col("marks").cast("bigint"),
        F.col("quarantined").cast("bigint"),
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
    )


def cell_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board cell: distinct supporting marks, first and last marked, sources.

    Copies of a mark are identical rows, so the clean state-1 rows are made
    distinct first; then one grouping per (cell, source) and one per cell.
    """
    inputs = board_inputs(spark, data_dir)
    support = (
        inputs.checked_marks()
        .where(F.col("reason").isNull() & (F.col("state") == 1))
        .select("board_id", "r", "c", "mark_id", "marked_at", normalised(F.col("source")).alias("source"))
        .distinct()
    )
    per_source = support.groupBy("board_id", "r", "c", "source").agg(
        F.count(F.lit(1)).alias("marks"), F.min("marked_at").alias("first_marked"), F.max("marked_at").alias("last_marked")
    )
    return per_source.groupBy("board_id", "r", "c").agg(
        F.sum("marks").cast("bigint").alias("marks"),
        F.min("first_marked").alias("first_marked"),
        F.max("last_marked").alias("last_marked"),
        F.count(F.lit(1)).cast("bigint").alias("sources"),
    )


# A mark counts as late when it arrives more than this long after it was made.
LATE_AFTER_SECONDS = 3600
# Relative rank accuracy of the lag percentiles (the sketch keeps about this many entries).
LAG_ACCURACY = 10_000


def arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised source: how late its marks arrive.

    One row per source: distinct marks, how many arrived more than an hour
    after they were made (``late``), how many carry an arrival time before
    their mark time (``early``), and the median, 95th percentile and largest
    lag in seconds. Re-sent copies count once. The percentiles come from a
    bounded-size sketch per source (rank error at most 1/10,000 of the
    source's marks), so a source holding a large share of the feed never
    gathers its lags in one place. This sizes how long a stream must wait
    for stragglers; the stream jobs themselves never drop late marks.
    """
    marks = read_table(spark, data_dir, "marks").select(
        "mark_id", normalised(F.col("source")).alias("source"), "marked_at", "ingested_at"
    )
    # Difference of the stored wall-clock values, so no session time zone shifts it.
    lag = F.timestamp_diff("MICROSECOND", F.col("marked_at"), F.col("ingested_at")) / 1e6
    once = marks.dropDuplicates(["mark_id"]).select("source", lag.alias("lag"))
    return once.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("marks"),
        F.count_if(F.col("lag") > LATE_AFTER_SECONDS).cast("bigint").alias("late"),
        F.count_if(F.col("lag") < 0).cast("bigint").alias("early"),
        F.percentile_approx("lag", 0.5, LAG_ACCURACY).alias("p50_lag_s"),
        F.percentile_approx("lag", 0.95, LAG_ACCURACY).alias("p95_lag_s"),
        F.max("lag").alias("max_lag_s"),
    )


def board_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board cells, computed without writing a table."""
    return cells_from_checked(board_inputs(spark, data_dir).checked_marks())


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over views boards, cell_rules and marks.

BOARD_VERDICTS_SQL = BOARD_CTE + "SELECT board_id, reason IS NULL AS valid, reason FROM verdict"
MARK_QUARANTINE_SQL = BOARD_CTE + "SELECT DISTINCT mark_id, board_id, reason FROM checked WHERE reason IS NOT NULL"
CLEAN_MARKS_SQL = (
    BOARD_CTE
    + """SELECT DISTINCT mark_id, board_id, r, c, state, marked_at, ingested_at, lower(trim(source)) AS source, note
FROM checked WHERE reason IS NULL"""
)
BOARD_CELLS_SQL = BOARD_CTE + "SELECT board_id, r, c FROM cells"
SOURCE_PROFILE_SQL = (
    BOARD_CTE
    + """, src AS (SELECT *, lower(trim(source)) AS src FROM checked)
SELECT s.src AS source, count(*) AS rows, count(DISTINCT mark_id) AS marks,
       count(DISTINCT mark_id) FILTER (WHERE reason IS NOT NULL) AS quarantined,
       coalesce((SELECT count(*) FROM (SELECT DISTINCT board_id, r, c FROM src t
                 WHERE t.src = s.src AND t.reason IS NULL AND t.state = 1)), 0) AS cells
FROM src s GROUP BY s.src"""
)
CELL_SUPPORT_SQL = (
    BOARD_CTE
    + """SELECT board_id, r, c, count(DISTINCT mark_id) AS marks, min(marked_at) AS first_marked,
       max(marked_at) AS last_marked, count(DISTINCT lower(trim(source))) AS sources
FROM checked WHERE reason IS NULL AND state = 1 GROUP BY board_id, r, c"""
)
