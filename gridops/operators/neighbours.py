"""Neighbourhood operators: adjacency pairs, neighbour counts, local density.

All of them scatter active cells over their neighbourhood with a literal
offset array and aggregate per target coordinate. Nothing looks a neighbour
up from a dense grid, so the cost follows the number of active cells, except
where the output itself is dense.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.functions.rules import branch_label, next_state
from gridops.functions.stencil import neighbour_offsets, stencil_offsets
from gridops.operators.grids import Grids
from gridops.operators.tiles import cells_to_tiles, tile_neighbour_counts


def neighbour_pairs(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Eight rows per cell: (keys, r, c, nr, nc) for each adjacent coordinate.

    The pairs are not clipped to any bounds; they are equi-join keys for
    neighbourhood work.
    """
    keys = list(keys)
    return cells.select(*keys, "r", "c", F.inline(neighbour_offsets())).select(
        *keys,
        "r",
        "c",
        (F.col("r") + F.col("dr")).alias("nr"),
        (F.col("c") + F.col("dc")).alias("nc"),
    )


def neighbour_counts(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """For every coordinate adjacent to a cell: (keys, r, c, n), n in 1..8.

    The coordinate's own state does not count, coordinates with no adjacent
    cell are absent, and nothing is clipped. The cells are counted in tiles,
    so no task holds a table of all coordinates.
    """
    return tile_neighbour_counts(cells_to_tiles(cells, keys), list(keys))


def stencil_sums(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, r, c, state, n) for every coordinate a cell touches, itself included.

    ``state`` is 1 where the coordinate is a cell; ``n`` counts its adjacent
    cells. Coordinates that are neither a cell nor next to one are absent:
    they have state 0 and n 0. Not clipped.
    """
    keys = list(keys)
    scattered = cells.select(*keys, "r", "c", F.inline(stencil_offsets())).select(
        *keys,
        (F.col("r") + F.col("dr")).alias("r"),
        (F.col("c") + F.col("dc")).alias("c"),
        "centre",
    )
    return scattered.groupBy(*keys, "r", "c").agg(
        F.max("centre").cast("int").alias("state"),
        (F.count(F.lit(1)) - F.max("centre")).cast("bigint").alias("n"),
    )


def focal_sum(cells: DataFrame, grids: Grids) -> DataFrame:
    """Dense local density: every in-bounds coordinate with (state, n).

    ``n`` counts active cells among the eight adjacent coordinates; cells
    outside the bounds do not exist, so they never count. Domain rows, cells
    and neighbour contributions are unioned and summed per coordinate in one
    shuffle; a coordinate that is not in the domain (outside the bounds) is
    dropped after the sum.
    """
    keys = list(grids.keys)
    clipped = grids.clip(cells.select(*keys, "r", "c"))
    domain = grids.domain().select(*keys, "r", "c", F.lit(1).alias("in_domain"), F.lit(0).alias("state"), F.lit(0).alias("n"))
    touched = stencil_sums(clipped, keys).select(*keys, "r", "c", F.lit(0).alias("in_domain"), "state", "n")
    summed = domain.unionByName(touched).groupBy(*keys, "r", "c").agg(
        F.max("in_domain").alias("in_domain"),
        F.max("state").cast("int").alias("state"),
        F.sum("n").cast("bigint").alias("n"),
    )
    return summed.where(F.col("in_domain") == 1).select(*keys, "r", "c", "state", "n")


def classify(focal: DataFrame, grids: Grids) -> DataFrame:
    """Focal rows plus the branch of the rule each takes and the next state."""
    keys = list(grids.keys)
    cols = focal.columns
    with_rule = grids.attach(focal, ("keep_lo", "keep_hi", "fill_lo", "fill_hi"))
    return with_rule.select(
        *cols,
        branch_label(F.col("state"), F.col("n")).alias("label"),
        next_state(F.col("state"), F.col("n")).cast("int").alias("new_state"),
    ).select(*keys, *[c for c in cols if c not in keys], "label", "new_state")


def state_histogram(cells: DataFrame, grids: Grids) -> DataFrame:
    """(keys, state, n, cells): how many in-bounds coordinates have each (state, n).

    Computed from the active cells only: touched coordinates are counted from
    the scattered stencil, and the rest of each grid's area is one (0, 0)
    group, so the cost follows the cells, not the area. Per grid the counts
    add up to its area.
    """
    keys = list(grids.keys)
    clipped = grids.clip(cells.select(*keys, "r", "c"))
    inside = F.col("r").between(F.col("r_min"), F.col("r_max")) & F.col("c").between(F.col("c_min"), F.col("c_max"))
    touched = grids.attach(stencil_sums(clipped, keys)).where(inside)
    touched_groups = touched.groupBy(*keys, "state", "n").agg(F.count(F.lit(1)).alias("cells"))
    area = (F.col("r_max") - F.col("r_min") + 1) * (F.col("c_max") - F.col("c_min") + 1)
    if keys:
        touched_total = touched_groups.groupBy(*keys).agg(F.sum("cells").alias("touched"))
        untouched = (
            grids.param_table(("r_min", "r_max", "c_min", "c_max"))
            .join(touched_total, keys, "left")
            .select(*keys, (area - F.coalesce("touched", F.lit(0))).alias("cells"))
        )
    else:
        b = grids.bounds
        untouched = touched_groups.agg((F.lit(b.area) - F.coalesce(F.sum("cells"), F.lit(0))).alias("cells"))
    empty_groups = untouched.where(F.col("cells") > 0).select(
        *keys, F.lit(0).alias("state"), F.lit(0).cast("bigint").alias("n"), "cells"
    )
    return touched_groups.unionByName(empty_groups).select(
        *keys, F.col("state").cast("int"), F.col("n").cast("bigint"), F.col("cells").cast("bigint")
    )


def label_counts(histogram: DataFrame, grids: Grids) -> DataFrame:
    """(keys, label, cells): how many coordinates take each branch of the rule.

    Works on ``state_histogram`` rows, at most eighteen per grid, instead of
    one row per coordinate.
    """
    keys = list(grids.keys)
    labelled = grids.attach(histogram, ("keep_lo", "keep_hi", "fill_lo", "fill_hi")).select(
        *keys, branch_label(F.col("state"), F.col("n")).alias("label"), "cells"
    )
    return labelled.groupBy(*keys, "label").agg(F.sum("cells").cast("bigint").alias("cells"))


def edge_blocked(cells: DataFrame, grids: Grids) -> DataFrame:
    """Coordinates outside the bounds that the rule would fill if the grid were larger.

    (keys, r, c, n) where n, the number of adjacent cells, lies in the fill
    range. Grids whose rule never fills give no rows.
    """
    keys = list(grids.keys)
    counts = neighbour_counts(cells, keys)
    outside = ~(F.col("r").between(F.col("r_min"), F.col("r_max")) & F.col("c").between(F.col("c_min"), F.col("c_max")))
    fills = F.col("fill_lo").isNotNull() & F.col("n").between(F.col("fill_lo"), F.col("fill_hi"))
    return (
        grids.attach(counts, ("r_min", "r_max", "c_min", "c_max", "fill_lo", "fill_hi"))
        .where(outside & fills)
        .select(*keys, "r", "c", "n")
    )
