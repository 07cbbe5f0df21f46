"""Column expressions: bounds, rules, neighbourhood offsets, slots, strings."""

from gridops.functions.bounds import BIGINT_MAX, BIGINT_MIN, BOUND_COLUMNS, Bounds, area_of, bounds_problem, inside, inside_bounds
from gridops.functions.patterns import gap_segment, inactive_run
from gridops.functions.rules import (
    DESPECKLE,
    LABELS,
    MAJORITY,
    REFERENCE,
    RULE_COLUMNS,
    Rule,
    branch_label,
    next_state,
    rule_problem,
    stays_active,
)
from gridops.functions.slots import six_hour_slot
from gridops.functions.stencil import NEIGHBOUR_OFFSETS, neighbour_offsets, stencil_offsets

__all__ = [
    "BIGINT_MAX",
    "BIGINT_MIN",
    "BOUND_COLUMNS",
    "Bounds",
    "DESPECKLE",
    "LABELS",
    "MAJORITY",
    "NEIGHBOUR_OFFSETS",
    "REFERENCE",
    "RULE_COLUMNS",
    "Rule",
    "area_of",
    "bounds_problem",
    "branch_label",
    "inside",
    "inside_bounds",
    "neighbour_offsets",
    "next_state",
    "gap_segment",
    "inactive_run",
    "rule_problem",
    "six_hour_slot",
    "stays_active",
    "stencil_offsets",
]
