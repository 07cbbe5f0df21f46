"""Stored totals that answer later questions cheaply: running sums for any rectangle, and overview levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridops.functions.bounds import BOUND_COLUMNS
from gridops.operators import Grids, grid_rows
from gridops.operators.grids import DOMAIN_BLOCK
from gridops.plans.inputs import BOARD_CTE, KEYS, board_inputs
from gridops.plans.output import save_table


def running_totals(cells: DataFrame, grids: Grids) -> DataFrame:
    """(keys, r, c, total) for every in-bounds coordinate: the cells whose row and column are both no greater.

    Along a row the total changes only at cells, so it is computed for them and for one mark in every 1,024 columns,
    and then spread over the columns up to the next. The dense grid is shuffled once, by column, to add up the rows.
    """
    keys = list(grids.keys)
    blocks = F.explode(F.sequence("c_min", "c_max", F.lit(DOMAIN_BLOCK).cast("bigint")))
    marks = grid_rows(grids).select(*keys, "r", blocks.alias("c"), F.lit(0).alias("n"))
    steps = marks.unionByName(grids.clip(cells.select(*keys, "r", "c")).withColumn("n", F.lit(1))).groupBy(*keys, "r", "c").agg(F.sum("n").alias("n"))
    by_row = Window.partitionBy(*keys, "r").orderBy("c")
    spans = steps.select(*keys, "r", "c", F.sum("n").over(by_row).alias("in_row"), F.lead("c").over(by_row).alias("next"))
    last = F.coalesce(F.col("next") - 1, F.col("c_max"))
    dense = grids.attach(spans, ["c_max"]).select(*keys, "r", F.explode(F.sequence("c", last)).alias("c"), "in_row")
    by_column = Window.partitionBy(*keys, "c").orderBy("r")
    return dense.select(*keys, "r", "c", F.sum("in_row").over(by_column).cast("bigint").alias("total"))


def cells_in_rectangles(totals: DataFrame, rectangles: DataFrame, id_col: str, keys: list[str]) -> DataFrame:
    """(id, active): the cells in each rectangle (id, keys, r_from, r_to, c_from, c_to), from four stored totals.

    Rectangles lie within their grid's bounds; an empty one (from > to) counts 0. Corners just outside the bounds
    have no total and count as 0, so the cost is the same for every size and overlap.
    """
    corner = lambda r, c, sign: F.struct(r.alias("r"), c.alias("c"), F.lit(sign).alias("sign"))
    top, left = F.col("r_from") - 1, F.col("c_from") - 1
    bottom, right = F.col("r_to"), F.col("c_to")
    corners = F.array(corner(bottom, right, 1), corner(top, right, -1), corner(bottom, left, -1), corner(top, left, 1))
    empty = (F.col("r_from") > F.col("r_to")) | (F.col("c_from") > F.col("c_to"))
    looked_up = rectangles.select(id_col, *keys, F.inline(corners), empty.alias("empty")).join(totals, [*keys, "r", "c"], "left")
    part = F.when(F.col("empty"), 0).otherwise(F.col("sign") * F.coalesce("total", F.lit(0)))
    return looked_up.groupBy(id_col).agg(F.sum(part).cast("bigint").alias("active"))


def board_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the running cell totals of every valid board."""
    inputs = board_inputs(spark, data_dir)
    return save_table(spark, data_dir, "board_totals", running_totals(inputs.cells(), inputs.grids))


def tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, level and tile with cells: how many, and their share of the tile's in-bounds coordinates.

    A tile of level k spans 2^k rows and columns, counted from the board's corner; the last level has one tile.
    Cells are first counted in the tiles of level 1, and those counts are added up for all higher levels at once.
    """
    inputs = board_inputs(spark, data_dir)
    tile = lambda value, start, level: F.floor((value - start) / F.expr(f"shiftleft(1L, {level})")).cast("bigint")
    placed = inputs.grids.attach(inputs.cells())
    lowest = placed.groupBy(
        *KEYS, tile(F.col("r"), F.col("r_min"), "1").alias("tile_r"), tile(F.col("c"), F.col("c_min"), "1").alias("tile_c")
    ).agg(F.count(F.lit(1)).alias("cells"))
    # The binary digits of a side less one tell how often it can be halved.
    levels = F.length(F.bin(F.greatest(F.col("r_max") - F.col("r_min"), F.col("c_max") - F.col("c_min"))))
    raised = inputs.grids.attach(lowest).select(*KEYS, "tile_r", "tile_c", "cells", F.explode(F.sequence(F.lit(1), levels)).alias("level"))
    up = lambda c: F.expr(f"shiftright({c}, level - 1)").alias(c)
    tiles = raised.select(*KEYS, "level", up("tile_r"), up("tile_c"), "cells").groupBy(*KEYS, "level", "tile_r", "tile_c").agg(F.sum("cells").alias("cells"))

    def extent(number: str, low: str, high: str):
        first = F.col(low) + F.expr(f"shiftleft({number}, level)")
        return F.least(first + F.expr("shiftleft(1L, level)") - 1, F.col(high)) - first + 1

    area = extent("tile_r", "r_min", "r_max") * extent("tile_c", "c_min", "c_max")
    return inputs.grids.attach(tiles, BOUND_COLUMNS).select(
        *KEYS, F.col("level").cast("int"), "tile_r", "tile_c", F.col("cells").cast("bigint"), (F.col("cells") / area).alias("density")
    )


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over views boards, cell_rules and marks.

BOARD_TOTALS_SQL = (
    BOARD_CTE
    + """, by_row AS (
  SELECT d.board_id, d.r, d.c, count(x.r) OVER (PARTITION BY d.board_id, d.r ORDER BY d.c) AS n
  FROM dom d LEFT JOIN cells x ON x.board_id = d.board_id AND x.r = d.r AND x.c = d.c
)
SELECT board_id, r, c, CAST(sum(n) OVER (PARTITION BY board_id, c ORDER BY r) AS BIGINT) AS total FROM by_row"""
)
TILE_PYRAMID_SQL = (
    BOARD_CTE
    + """, levels AS (
  SELECT board_id, r_min, r_max, c_min, c_max, CAST(unnest(range(1, 64)) AS INTEGER) AS level FROM vb
), tiled AS (
  SELECT l.board_id, l.level, (d.r - l.r_min) >> l.level AS tile_r, (d.c - l.c_min) >> l.level AS tile_c, count(x.r) AS cells, count(*) AS area
  FROM levels l JOIN dom d ON d.board_id = l.board_id LEFT JOIN cells x ON x.board_id = d.board_id AND x.r = d.r AND x.c = d.c
  WHERE l.level = 1 OR (greatest(l.r_max - l.r_min, l.c_max - l.c_min) >> (l.level - 1)) > 0
  GROUP BY ALL
)
SELECT board_id, level, tile_r, tile_c, cells, cells / area AS density FROM tiled WHERE cells > 0"""
)
