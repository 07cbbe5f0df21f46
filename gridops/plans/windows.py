"""Regions of interest: each window of a valid board, cut, summarised, printed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.bounds import area_of
from gridops.functions.patterns import inactive_run
from gridops.operators import cells_in_windows, neighbour_pairs, window_extents, window_rows
from gridops.operators.rows import occupied_row_strings
from gridops.operators.tiles import PLACE, TILE, tile_of
from gridops.plans.evolve import EVOLVE_CTE, run_evolution
from gridops.plans.inputs import BOARD_CTE, KEYS, board_inputs

ID = "window_id"


def _extents(inputs) -> DataFrame:
    return window_extents(inputs.table("windows"), inputs.grids, ID)


def window_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board cells inside each window: (window_id, board_id, r, c)."""
    inputs = board_inputs(spark, data_dir)
    rows = window_rows(_extents(inputs), ID)
    return cells_in_windows(inputs.cells(), rows, KEYS, ID).select(ID, *KEYS, "r", "c")


def window_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: in-bounds area, active cells, mean neighbour count.

    The sum of neighbour counts over the area equals the number of (cell,
    adjacent coordinate) pairs whose coordinate lies in the area, so it is
    counted from the cells' neighbour pairs by the same band join; cells
    outside the window but inside the bounds contribute too.
    """
    inputs = board_inputs(spark, data_dir)
    extents = _extents(inputs)
    rows = window_rows(extents, ID)
    cells = inputs.cells()
    active = cells_in_windows(cells, rows, KEYS, ID).groupBy(ID).agg(F.count(F.lit(1)).alias("active"))
    pairs = neighbour_pairs(cells, KEYS).select(*KEYS, F.col("nr").alias("r"), F.col("nc").alias("c"))
    n_sum = cells_in_windows(pairs, rows, KEYS, ID).groupBy(ID).agg(F.count(F.lit(1)).alias("n_sum"))
    area = area_of(F.col("r_from"), F.col("r_to"), F.col("c_from"), F.col("c_to"))
    return (
        extents.select(ID, *KEYS, area.alias("area"))
        .join(active, ID, "left")
        .join(n_sum, ID, "left")
        .select(
            ID,
            *KEYS,
            F.col("area").cast("bigint"),
            F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
            F.when(F.col("area") > 0, F.coalesce("n_sum", F.lit(0)) / F.col("area")).cast("double").alias("mean_n"),
        )
    )


def window_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window row as an occupancy string over the window's columns."""
    inputs = board_inputs(spark, data_dir)
    rows = window_rows(_extents(inputs), ID)
    inside = cells_in_windows(inputs.cells(), rows.withColumn("first", F.col("c_from")).withColumn("last", F.col("c_to")), KEYS, ID)
    occupied = occupied_row_strings(inside, [ID, "r"], "first", "last")
    return rows.join(occupied, [ID, "r"], "left").select(
        ID, "r", F.coalesce("pattern", inactive_run(F.col("c_to") - F.col("c_from") + 1)).alias("pattern")
    )


def window_tiles(extents: DataFrame) -> DataFrame:
    """(window_id, board_id, tr, tc, top, height, columns): the part of every tile that a window covers.

    ``top`` and ``height`` give its rows within the tile, ``columns`` has a bit for each of its columns.
    """
    covered = lambda low, high: F.explode(F.sequence(tile_of(low), tile_of(high)))
    tiles = extents.where("r_from <= r_to AND c_from <= c_to").withColumn("tr", covered("r_from", "r_to")).withColumn("tc", covered("c_from", "c_to"))
    begin = lambda low, tile: F.when(tile_of(low) == F.col(tile), F.col(low).bitwiseAND(TILE - 1)).otherwise(0).cast("int")
    end = lambda high, tile: F.when(tile_of(high) == F.col(tile), F.col(high).bitwiseAND(TILE - 1)).otherwise(TILE - 1).cast("int")
    parts = tiles.select(ID, *KEYS, *PLACE, begin("r_from", "tr").alias("top"), end("r_to", "tr").alias("bottom"), begin("c_from", "tc").alias("left"), end("c_to", "tc").alias("right"))
    return parts.select(ID, *KEYS, *PLACE, "top", (F.col("bottom") - F.col("top") + 1).alias("height"), F.expr("shiftleft(shiftrightunsigned(-1L, 63 - (right - left)), left)").alias("columns"))


def window_profile(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per window and pass of the main job: active cells inside the window.

    The whole board is evolved (cells outside the window still act as
    neighbours); only the count is cut to the window. The stored passes are
    read in one scan and joined, tile by tile, to the windows that touch them.
    """
    inputs = board_inputs(spark, data_dir)
    runner = run_evolution(inputs, run_dir)
    extents = _extents(inputs)
    stored = runner.tiles().where((F.col("pass_no") >= 1) & (F.col("active") > 0)).select(*KEYS, *PLACE, "pass_no", "rows")
    counts = stored.join(window_tiles(extents), [*KEYS, *PLACE]).groupBy(ID, "pass_no").agg(
        F.sum(F.aggregate(F.slice("rows", F.col("top") + 1, F.col("height")), F.lit(0), lambda n, bits: n + F.bit_count(bits.bitwiseAND(F.col("columns"))))).alias("active")
    )
    spine = inputs.grids.attach(extents.select(ID, *KEYS), ["passes"]).select(
        ID, *KEYS, F.explode(F.when(F.col("passes") >= 1, F.sequence(F.lit(1), F.col("passes")))).alias("pass_no")
    ).where(F.col("pass_no") >= 1)
    return spine.join(counts, [ID, "pass_no"], "left").select(
        ID, "pass_no", *KEYS, F.coalesce("active", F.lit(0)).cast("bigint").alias("active")
    )


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over views boards, cell_rules, marks and windows.

_WINDOW_CTE = """, wx AS (
  SELECT w.window_id, w.board_id, greatest(w.r_lo, v.r_min) AS r_from, least(w.r_hi, v.r_max) AS r_to,
         greatest(w.c_lo, v.c_min) AS c_from, least(w.c_hi, v.c_max) AS c_to
  FROM windows w JOIN vb v ON v.board_id = w.board_id
)"""

WINDOW_CELLS_SQL = (
    BOARD_CTE
    + _WINDOW_CTE
    + """
SELECT w.window_id, x.board_id, x.r, x.c
FROM wx w JOIN cells x ON x.board_id = w.board_id AND x.r BETWEEN w.r_from AND w.r_to AND x.c BETWEEN w.c_from AND w.c_to"""
)
WINDOW_COUNTS_SQL = (
    BOARD_CTE
    + _WINDOW_CTE
    + """
SELECT w.window_id, w.board_id, count(x.r) AS active
FROM wx w LEFT JOIN cells x ON x.board_id = w.board_id AND x.r BETWEEN w.r_from AND w.r_to AND x.c BETWEEN w.c_from AND w.c_to
GROUP BY w.window_id, w.board_id"""
)
WINDOW_DENSITY_SQL = (
    BOARD_CTE
    + _WINDOW_CTE
    + """
SELECT w.window_id, w.board_id,
       CAST(greatest(w.r_to - w.r_from + 1, 0) * greatest(w.c_to - w.c_from + 1, 0) AS BIGINT) AS area,
       count(f.r) FILTER (WHERE f.state = 1) AS active,
       avg(f.n) AS mean_n
FROM wx w LEFT JOIN focal f
  ON f.board_id = w.board_id AND f.r BETWEEN w.r_from AND w.r_to AND f.c BETWEEN w.c_from AND w.c_to
GROUP BY w.window_id, w.board_id, w.r_from, w.r_to, w.c_from, w.c_to"""
)
WINDOW_STRINGS_SQL = (
    BOARD_CTE
    + _WINDOW_CTE
    + """
SELECT w.window_id, f.r, string_agg(CASE WHEN f.state = 1 THEN 'X' ELSE '.' END, '' ORDER BY f.c) AS pattern
FROM wx w JOIN focal f
  ON f.board_id = w.board_id AND f.r BETWEEN w.r_from AND w.r_to AND f.c BETWEEN w.c_from AND w.c_to
GROUP BY w.window_id, f.r"""
)
WINDOW_EVOLVE_PROFILE_SQL = (
    EVOLVE_CTE
    + """SELECT w.window_id, s.pass_no, w.board_id,
       (SELECT count(*) FROM ev e WHERE e.board_id = w.board_id AND e.pass_no = s.pass_no
          AND e.r BETWEEN w.r_lo AND w.r_hi AND e.c BETWEEN w.c_lo AND w.c_hi) AS active
FROM windows w JOIN pass_spine s ON s.board_id = w.board_id"""
)
