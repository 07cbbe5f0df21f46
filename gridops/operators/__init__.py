"""DataFrame-to-DataFrame grid operators, chainable with ``DataFrame.transform``."""

from gridops.operators.cells import (
    active_cells,
    active_count,
    active_count_dense,
    crop,
    densify,
    points_to_cells,
    sorted_cells,
)
from gridops.operators.compare import cell_membership, reconcile
from gridops.operators.grids import Grids
from gridops.operators.neighbours import (
    classify,
    edge_blocked,
    focal_sum,
    label_counts,
    neighbour_counts,
    neighbour_pairs,
    state_histogram,
    stencil_sums,
)
from gridops.operators.passes import PassRunner, density_filter, density_pass, filter_profile, pass_states
from gridops.operators.rows import grid_rows, longest_runs, pattern_groups, row_strings

__all__ = [
    "Grids",
    "PassRunner",
    "active_cells",
    "active_count",
    "active_count_dense",
    "cell_membership",
    "classify",
    "crop",
    "densify",
    "density_filter",
    "density_pass",
    "edge_blocked",
    "filter_profile",
    "focal_sum",
    "grid_rows",
    "label_counts",
    "longest_runs",
    "neighbour_counts",
    "neighbour_pairs",
    "pass_states",
    "pattern_groups",
    "points_to_cells",
    "reconcile",
    "row_strings",
    "sorted_cells",
    "state_histogram",
    "stencil_sums",
]
