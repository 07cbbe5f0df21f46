"""Row-wise views of a grid: occupancy strings, recurring patterns, runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridops.functions.patterns import gap_segment, inactive_run
from gridops.operators.grids import Grids


def grid_rows(grids: Grids) -> DataFrame:
    """(keys, r, c_min, c_max): one row per grid row within the bounds."""
    if not grids.keys:
        b = grids.bounds
        return grids.spark.range(b.r_min, b.r_max + 1).select(
            F.col("id").cast("bigint").alias("r"),
            F.lit(b.c_min).cast("bigint").alias("c_min"),
            F.lit(b.c_max).cast("bigint").alias("c_max"),
        )
    keys = list(grids.keys)
    return grids.param_table(("r_min", "r_max", "c_min", "c_max")).select(
        *keys, F.explode(F.sequence("r_min", "r_max")).alias("r"), "c_min", "c_max"
    )


def occupied_row_strings(cells: DataFrame, row_keys: Sequence[str], first: str, last: str) -> DataFrame:
    """(row_keys, pattern) for rows with cells: 'X' at active columns, '.' elsewhere.

    ``cells`` carries the row keys, ``c`` and the row's first and last
    column. Sparse: each cell contributes the dots since the previous active
    column (a ``lag`` over the row) plus its 'X'; the segments are joined in
    column order and the row is padded up to ``last``. The window and the
    grouping share one partitioning by row, so this is one shuffle.
    """
    keys = list(row_keys)
    by_row = Window.partitionBy(*keys).orderBy("c")
    segments = cells.select(
        *keys, "c", first, last, gap_segment(F.col("c"), F.lag("c").over(by_row), F.col(first)).alias("segment")
    )
    rows = segments.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("c", "segment"))).alias("parts"),
        F.max("c").alias("last_active"),
        F.first(last).alias("row_last"),
    )
    body = F.array_join(F.col("parts").getField("segment"), "")
    return rows.select(*keys, F.concat(body, inactive_run(F.col("row_last") - F.col("last_active"))).alias("pattern"))


def row_strings(cells: DataFrame, grids: Grids) -> DataFrame:
    """(keys, r, pattern): each grid row as a string, 'X' active and '.' not.

    The i-th character stands for column c_min + i. Rows without cells are
    all dots. The strings are built from the active cells only.
    """
    keys = list(grids.keys)
    clipped = grids.attach(grids.clip(cells.select(*keys, "r", "c")), ("c_min", "c_max"))
    occupied = occupied_row_strings(clipped, [*keys, "r"], "c_min", "c_max")
    return (
        grid_rows(grids)
        .join(occupied, [*keys, "r"], "left")
        .select(
            *keys,
            "r",
            F.coalesce("pattern", inactive_run(F.col("c_max") - F.col("c_min") + 1)).alias("pattern"),
        )
    )


def pattern_groups(strings: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, pattern, rows, first_r): identical row strings grouped."""
    keys = list(keys)
    return strings.groupBy(*keys, "pattern").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.min("r").cast("bigint").alias("first_r")
    )


def longest_runs(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, r, longest_run, cells): longest horizontal run of cells per row.

    Gaps and islands: within a row ordered by column, ``c - row_number`` is
    constant along a run of adjacent cells. The window is partitioned by row,
    so each task holds at most one grid row at a time; the later groupings
    reuse that partitioning without another shuffle.
    """
    keys = list(keys)
    by_row = Window.partitionBy(*keys, "r").orderBy("c")
    runs = cells.select(*keys, "r", "c").withColumn("run", F.col("c") - F.row_number().over(by_row))
    lengths = runs.groupBy(*keys, "r", "run").agg(F.count(F.lit(1)).alias("length"))
    return lengths.groupBy(*keys, "r").agg(
        F.max("length").cast("bigint").alias("longest_run"), F.sum("length").cast("bigint").alias("cells")
    )
