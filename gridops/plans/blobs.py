"""Connected groups of board cells: how large they are, and which shapes recur."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.operators.blobs import blob_shapes, blob_sizes
from gridops.plans.boards import board_reference_ten
from gridops.plans.inputs import BOARD_CTE, KEYS, board_inputs


def board_blobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group of adjacent board cells, by its first cell, with its size; specks are groups of one."""
    return blob_sizes(board_inputs(spark, data_dir).cells(), KEYS)


def shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shapes left after ten passes of the 'reference' rule: their cells, how many there are, on how many boards.

    Shapes that differ only by place, rotation or mirroring are one.
    """
    shapes = blob_shapes(board_reference_ten(spark, data_dir), KEYS)
    per_board = shapes.groupBy("shape", "cells", *KEYS).agg(F.count(F.lit(1)).alias("objects"))
    return per_board.groupBy("shape", "cells").agg(
        F.sum("objects").cast("bigint").alias("objects"), F.count(F.lit(1)).cast("bigint").alias("boards")
    )


# ----------------------------------------------------------------------
# The same result in DuckDB SQL, over views boards, cell_rules and marks: each cell takes the
# smallest cell of its neighbours until nothing changes.

BOARD_BLOBS_SQL = (
    BOARD_CTE.replace("WITH verdict AS", "WITH RECURSIVE verdict AS", 1)
    + """, near AS (
  SELECT a.board_id, a.r, a.c, b.r AS r2, b.c AS c2
  FROM cells a JOIN cells b ON b.board_id = a.board_id AND b.r BETWEEN a.r - 1 AND a.r + 1 AND b.c BETWEEN a.c - 1 AND a.c + 1
), reach(board_id, r, c, r0, c0) AS (
  SELECT board_id, r, c, r, c FROM cells
  UNION
  SELECT n.board_id, n.r2, n.c2, x.r0, x.c0 FROM reach x JOIN near n ON n.board_id = x.board_id AND n.r = x.r AND n.c = x.c
  WHERE (x.r0, x.c0) < (n.r2, n.c2)
), named AS (
  SELECT board_id, r, c, min((r0, c0)) AS first FROM reach GROUP BY board_id, r, c
)
SELECT board_id, first[1] AS r, first[2] AS c, count(*) AS cells FROM named GROUP BY board_id, first"""
)
