"""Neighbour-count rules: which cells stay active and which become active."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_COLUMNS = ("keep_lo", "keep_hi", "fill_lo", "fill_hi")

# Branch labels of a rule: active cells are 'sparse', 'crowded' or 'kept';
# inactive cells are 'filled' or 'empty'.
SPARSE, CROWDED, KEPT, FILLED, EMPTY = "sparse", "crowded", "kept", "filled", "empty"
LABELS = (SPARSE, CROWDED, KEPT, FILLED, EMPTY)


@dataclass(frozen=True)
class Rule:
    """Inclusive neighbour-count ranges.

    An active cell stays active when ``keep[0] <= n <= keep[1]``; an inactive
    cell becomes active when ``fill[0] <= n <= fill[1]``; ``fill=None`` never
    fills. A fill range that contains 0 is rejected: the passes work on active
    cells and their neighbours only, so they never see an inactive cell with no
    active neighbour, and such a rule would fill the whole grid anyway.
    """

    keep: tuple[int, int]
    fill: tuple[int, int] | None = None

    def __post_init__(self) -> None:
        lo, hi = self.keep
        if not 0 <= lo <= hi <= 8:
            raise ValueError(f"keep range {self.keep} must satisfy 0 <= lo <= hi <= 8")
        if self.fill is not None:
            flo, fhi = self.fill
            if not 1 <= flo <= fhi <= 8:
                raise ValueError(f"fill range {self.fill} must satisfy 1 <= lo <= hi <= 8")

    def columns(self) -> dict[str, Column]:
        fill_lo, fill_hi = self.fill if self.fill is not None else (None, None)
        return {
            "keep_lo": F.lit(self.keep[0]).cast("int"),
            "keep_hi": F.lit(self.keep[1]).cast("int"),
            "fill_lo": F.lit(fill_lo).cast("int"),
            "fill_hi": F.lit(fill_hi).cast("int"),
        }


# The three named rules. 'reference' is the classic birth-on-3, survive-on-2-or-3
# rule; 'despeckle' removes cells without any active neighbour; 'majority' is
# 3 x 3 majority smoothing.
REFERENCE = Rule(keep=(2, 3), fill=(3, 3))
DESPECKLE = Rule(keep=(1, 8), fill=None)
MAJORITY = Rule(keep=(4, 8), fill=(5, 8))


def rule_problem() -> Column:
    """Null when keep_lo..fill_hi columns form a usable rule, else ``'bad_rule'``."""
    keep_ok = (
        F.col("keep_lo").isNotNull()
        & F.col("keep_hi").isNotNull()
        & (F.col("keep_lo") >= 0)
        & (F.col("keep_lo") <= F.col("keep_hi"))
        & (F.col("keep_hi") <= 8)
    )
    never_fills = F.col("fill_lo").isNull() & F.col("fill_hi").isNull()
    fill_ok = never_fills | (
        F.col("fill_lo").isNotNull()
        & F.col("fill_hi").isNotNull()
        & (F.col("fill_lo") >= 1)
        & (F.col("fill_lo") <= F.col("fill_hi"))
        & (F.col("fill_hi") <= 8)
    )
    return F.when(~(F.coalesce(keep_ok, F.lit(False)) & F.coalesce(fill_ok, F.lit(False))), F.lit("bad_rule"))


def _fills(n: Column) -> Column:
    # A null fill range compares as null, which coalesces to "never fills".
    return F.coalesce(n.between(F.col("fill_lo"), F.col("fill_hi")), F.lit(False))


def next_state(state: Column, n: Column) -> Column:
    """The state after one pass, from the current state, count and rule columns."""
    keeps = n.between(F.col("keep_lo"), F.col("keep_hi"))
    return F.when(state == 1, keeps.cast("int")).otherwise(_fills(n).cast("int"))


def stays_active(state: Column, n: Column) -> Column:
    """Boolean form of ``next_state(...) == 1``."""
    keeps = n.between(F.col("keep_lo"), F.col("keep_hi"))
    return F.when(state == 1, keeps).otherwise(_fills(n))


def branch_label(state: Column, n: Column) -> Column:
    """Which branch of the rule a cell takes."""
    return (
        F.when((state == 1) & (n < F.col("keep_lo")), F.lit(SPARSE))
        .when((state == 1) & (n > F.col("keep_hi")), F.lit(CROWDED))
        .when(state == 1, F.lit(KEPT))
        .when(_fills(n), F.lit(FILLED))
        .otherwise(F.lit(EMPTY))
    )
