"""The 3 x 3 neighbourhood as literal offset arrays, expanded with ``inline``.

Expanding with a generator keeps the neighbourhood inside whole-stage codegen:
Catalyst folds the offsets into one literal array, and each cell becomes eight
(or nine) rows without any Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight adjacent positions, centre excluded: every (dr, dc) in {-1, 0, 1}^2
# except (0, 0).
NEIGHBOUR_OFFSETS = tuple((dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1) if (dr, dc) != (0, 0))


def neighbour_offsets() -> Column:
    """Array of the eight ``struct(dr, dc)`` offsets."""
    return F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in NEIGHBOUR_OFFSETS])


def stencil_offsets() -> Column:
    """Array of nine ``struct(dr, dc, centre)`` offsets; ``centre`` is 1 only at (0, 0).

    Scattering every active cell over its 3 x 3 stencil and summing per target
    gives, in one aggregation, whether the target is active (the centre row)
    and how many active neighbours it has (the other rows).
    """
    offsets = [(0, 0, 1)] + [(dr, dc, 0) for dr, dc in NEIGHBOUR_OFFSETS]
    return F.array(
        *[
            F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"), F.lit(centre).alias("centre"))
            for dr, dc, centre in offsets
        ]
    )
