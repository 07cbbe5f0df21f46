"""Set comparison of two cell sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNT_COLUMNS = ("matched", "missing", "unexpected")


def cell_membership(actual: DataFrame, expected: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, r, c, in_actual, in_expected) for every cell of either set.

    Both sides are tagged and unioned, then reduced per cell: one shuffle on
    the full coordinate instead of a full outer join.
    """
    keys = list(keys)
    a = actual.select(*keys, "r", "c", F.lit(1).alias("in_actual"), F.lit(0).alias("in_expected"))
    e = expected.select(*keys, "r", "c", F.lit(0).alias("in_actual"), F.lit(1).alias("in_expected"))
    return a.unionByName(e).groupBy(*keys, "r", "c").agg(
        F.max("in_actual").alias("in_actual"), F.max("in_expected").alias("in_expected")
    )


def _counts():
    both = (F.col("in_actual") == 1) & (F.col("in_expected") == 1)
    only_expected = (F.col("in_actual") == 0) & (F.col("in_expected") == 1)
    only_actual = (F.col("in_actual") == 1) & (F.col("in_expected") == 0)
    return [
        F.count_if(both).alias("matched"),
        F.count_if(only_expected).alias("missing"),
        F.count_if(only_actual).alias("unexpected"),
    ]


def reconcile(actual: DataFrame, expected: DataFrame, keys: Sequence[str] = (), spine: DataFrame | None = None) -> DataFrame:
    """(keys, matched, missing, unexpected, ok) comparing two cell sets.

    ``matched`` counts cells in both, ``missing`` cells only in ``expected``,
    ``unexpected`` cells only in ``actual``; ``ok`` when neither of the last
    two is positive. Without keys the result is one row, (0, 0, 0, true) for
    two empty sets. With keys, ``spine`` lists the keys to report, with zeros
    where neither set has a cell.
    """
    keys = list(keys)
    members = cell_membership(actual, expected, keys)
    counts = members.groupBy(*keys).agg(*_counts()) if keys else members.agg(*_counts())
    if keys and spine is not None:
        counts = spine.select(*keys).join(counts, keys, "left")
    counted = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    return counts.select(*keys, *counted).withColumn(
        "ok", (F.col("missing") == 0) & (F.col("unexpected") == 0)
    )
