"""Inclusive rectangular bounds of a grid, as a literal value or as columns."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest and largest values of a Spark bigint. Bounds that touch them are
# rejected: a neighbour offset of +-1 would overflow under ANSI arithmetic.
BIGINT_MIN = -(2**63)
BIGINT_MAX = 2**63 - 1

BOUND_COLUMNS = ("r_min", "r_max", "c_min", "c_max")


@dataclass(frozen=True)
class Bounds:
    """Inclusive bounds ``r_min <= r <= r_max`` and ``c_min <= c <= c_max``.

    An empty range on one axis (``max == min - 1``) is allowed and describes a
    grid without cells, such as the grid of an empty table.
    """

    r_min: int
    r_max: int
    c_min: int
    c_max: int

    def __post_init__(self) -> None:
        for name in BOUND_COLUMNS:
            value = getattr(self, name)
            if not isinstance(value, int) or isinstance(value, bool):
                raise TypeError(f"{name} must be an int, got {value!r}")
            if value <= BIGINT_MIN or value >= BIGINT_MAX:
                raise ValueError(f"{name}={value} touches the bigint limit")
        if self.r_max < self.r_min - 1 or self.c_max < self.c_min - 1:
            raise ValueError(f"inverted bounds {self}")

    @property
    def height(self) -> int:
        return self.r_max - self.r_min + 1

    @property
    def width(self) -> int:
        return self.c_max - self.c_min + 1

    @property
    def area(self) -> int:
        return max(self.height, 0) * max(self.width, 0)

    def intersect(self, other: Bounds) -> Bounds:
        """The cells in both rectangles; an empty range when they do not meet."""
        r_min, r_max = max(self.r_min, other.r_min), min(self.r_max, other.r_max)
        c_min, c_max = max(self.c_min, other.c_min), min(self.c_max, other.c_max)
        if r_max < r_min or c_max < c_min:
            return Bounds(r_min, r_min - 1, c_min, c_min - 1)
        return Bounds(r_min, r_max, c_min, c_max)

    def columns(self) -> dict[str, Column]:
        """The four bounds as literal bigint columns."""
        return {name: F.lit(getattr(self, name)).cast("bigint") for name in BOUND_COLUMNS}


def inside(r: Column, c: Column, r_min: Column, r_max: Column, c_min: Column, c_max: Column) -> Column:
    """True when ``(r, c)`` lies within the inclusive bounds."""
    return r.between(r_min, r_max) & c.between(c_min, c_max)


def inside_bounds(r: str = "r", c: str = "c") -> Column:
    """``inside`` against the conventional bound columns r_min..c_max."""
    return inside(F.col(r), F.col(c), F.col("r_min"), F.col("r_max"), F.col("c_min"), F.col("c_max"))


def bounds_problem() -> Column:
    """Null when the bound columns describe a usable grid, else ``'bad_bounds'``.

    Inverted ranges and bounds that equal the smallest or largest bigint are
    unusable; nulls are treated as unusable too.
    """
    cols = [F.col(name) for name in BOUND_COLUMNS]
    touches_limit = F.lit(False)
    for col in cols:
        touches_limit = touches_limit | col.isNull() | (col == F.lit(BIGINT_MIN)) | (col == F.lit(BIGINT_MAX))
    inverted = (F.col("r_min") > F.col("r_max")) | (F.col("c_min") > F.col("c_max"))
    return F.when(touches_limit | inverted, F.lit("bad_bounds"))


def area_of(r_lo: Column, r_hi: Column, c_lo: Column, c_hi: Column) -> Column:
    """Number of cells in an inclusive rectangle, 0 when it is empty or inverted."""
    height = F.greatest(r_hi - r_lo + 1, F.lit(0))
    width = F.greatest(c_hi - c_lo + 1, F.lit(0))
    return height * width
