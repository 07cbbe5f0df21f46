"""Cell sets: from points, dense and back, crops, counts and ordering.

A *cell set* has the key columns, ``r`` and ``c`` (bigint), unique and never
null. A *dense grid* adds ``state`` (int, 0 or 1) and has one row for every
in-bounds coordinate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridops.functions.bounds import Bounds
from gridops.operators.grids import Grids


def _as_column(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def points_to_cells(df: DataFrame, row: str | Column, col: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """The distinct occupied cells of a table of points.

    ``row`` and ``col`` are any integer expressions over ``df``; rows where
    either (or a key) is null are dropped, and repeated points give one cell.
    The result is not clipped to any bounds.
    """
    keys = list(keys)
    cells = df.select(
        *keys,
        _as_column(row).cast("bigint").alias("r"),
        _as_column(col).cast("bigint").alias("c"),
    )
    return cells.dropna().distinct()


def crop(df: DataFrame, window: Bounds) -> DataFrame:
    """Rows of ``df`` whose (r, c) lies in the inclusive ``window``.

    Over a plain column the range reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col("r").between(window.r_min, window.r_max) & F.col("c").between(window.c_min, window.c_max))


def active_cells(grid: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Dense grid to cell set: the coordinates with state 1."""
    return grid.where(F.col("state") == 1).select(*keys, "r", "c")


def densify(cells: DataFrame, grids: Grids) -> DataFrame:
    """Dense grid: every in-bounds coordinate, state 1 where a cell is, else 0.

    The domain rows (state 0) and the clipped cells (state 1) are unioned and
    reduced with ``max`` per coordinate: one shuffle, hash-partitioned on the
    full coordinate, so a large grid spreads over all partitions.
    """
    keys = list(grids.keys)
    domain = grids.domain().select(*keys, "r", "c", F.lit(0).alias("state"))
    present = grids.clip(cells.select(*keys, "r", "c")).select(*keys, "r", "c", F.lit(1).alias("state"))
    return domain.unionByName(present).groupBy(*keys, "r", "c").agg(F.max("state").cast("int").alias("state"))


def active_count(cells: DataFrame, grids: Grids | None = None, keys: Sequence[str] = ()) -> DataFrame:
    """Number of cells, as ``active`` (bigint).

    Without keys the result is one row, 0 for an empty set. With keyed
    ``grids`` every grid gets a row, 0 when it has no cell.
    """
    if grids is None or not grids.keys:
        return cells.agg(F.count(F.lit(1)).cast("bigint").alias("active"))
    keys = list(grids.keys)
    counts = cells.groupBy(*keys).agg(F.count(F.lit(1)).alias("active"))
    return (
        grids.key_table()
        .join(counts, keys, "left")
        .select(*keys, F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
    )


def active_count_dense(grid: DataFrame) -> DataFrame:
    """Number of state-1 rows of a dense grid; one row, even when empty."""
    return grid.agg(F.count_if(F.col("state") == 1).cast("bigint").alias("active"))


def sorted_cells(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cells in ascending key, then row-major order (a distributed range sort)."""
    return cells.orderBy(*keys, "r", "c")
