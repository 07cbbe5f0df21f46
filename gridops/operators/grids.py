"""A set of grids: key columns plus each grid's bounds, rule and pass count.

Operators work on many independent grids at once (for example one per board),
identified by key columns. ``Grids.single`` describes one grid with literal
parameters and no key; ``Grids.keyed`` reads the parameters from a table with
one row per grid. Operators call ``attach`` to put the parameters next to
their rows: literals for a single grid, a join on the keys otherwise. The join
is broadcast only when the parameter table's row count is under a bound.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.bounds import BOUND_COLUMNS, Bounds
from gridops.functions.rules import RULE_COLUMNS, Rule
from gridops.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, join_parameters

# Domain rows are generated in column blocks of this width, so no single
# generator call produces more than this many rows from one input row.
DOMAIN_BLOCK = 1024
# Target number of generated domain cells per task.
DOMAIN_CELLS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Grids:
    spark: SparkSession
    keys: tuple[str, ...]
    frame: DataFrame | None = None
    bounds: Bounds | None = None
    rule: Rule | None = None
    passes: int | None = None
    broadcast: bool = True
    _param_columns: tuple[str, ...] = field(default=())

    @classmethod
    def single(cls, spark: SparkSession, bounds: Bounds, rule: Rule | None = None, passes: int | None = None) -> Grids:
        """One grid with literal bounds, optional rule and pass count, and no key."""
        if passes is not None and passes < 0:
            raise ValueError("passes must be >= 0")
        return cls(spark=spark, keys=(), bounds=bounds, rule=rule, passes=passes)

    @classmethod
    def keyed(
        cls,
        frame: DataFrame,
        keys: Sequence[str],
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    ) -> Grids:
        """Grids described by ``frame``: one row per key with r_min..c_max.

        Optional columns keep_lo..fill_hi give each grid its rule and
        ``passes`` its pass count. The frame's keys must be unique and its
        bounds valid; ``gridops.plans.inputs.board_inputs`` builds a checked one.
        """
        keys = tuple(keys)
        if not keys:
            raise ValueError("keyed grids need at least one key column")
        missing = [c for c in (*keys, *BOUND_COLUMNS) if c not in frame.columns]
        if missing:
            raise ValueError(f"grid table lacks columns {missing}")
        params = tuple(c for c in (*BOUND_COLUMNS, *RULE_COLUMNS, "passes") if c in frame.columns)
        frame = frame.select(*keys, *params)
        frame, small = bounded_broadcast(frame, max_broadcast_rows)
        return cls(spark=frame.sparkSession, keys=keys, frame=frame, broadcast=small, _param_columns=params)

    # ------------------------------------------------------------------
    def with_rule(self, rule: Rule) -> Grids:
        """The same grids, all under one literal rule."""
        return replace(self, rule=rule)

    def with_passes(self, passes: int) -> Grids:
        """The same grids, all run for one literal number of passes."""
        if passes < 0:
            raise ValueError("passes must be >= 0")
        return replace(self, passes=passes)

    @property
    def has_rule(self) -> bool:
        return self.rule is not None or set(RULE_COLUMNS) <= set(self._param_columns)

    def _literal_columns(self, wanted: Sequence[str]) -> dict[str, Column]:
        literals: dict[str, Column] = {}
        if self.bounds is not None:
            literals.update({k: v for k, v in self.bounds.columns().items() if k in wanted})
        if self.rule is not None:
            literals.update({k: v for k, v in self.rule.columns().items() if k in wanted})
        if self.passes is not None and "passes" in wanted:
            literals["passes"] = F.lit(self.passes).cast("int")
        return literals

    def attach(self, df: DataFrame, wanted: Sequence[str] = BOUND_COLUMNS) -> DataFrame:
        """``df`` with the parameter columns ``wanted`` added.

        Literal parameters (of a single grid, or set with ``with_rule`` /
        ``with_passes``) become literal columns. The rest come from the grid
        table by an inner join on the keys, which also drops rows of unknown
        grids.
        """
        literals = self._literal_columns(wanted)
        from_frame = [c for c in wanted if c not in literals]
        if from_frame:
            if self.frame is None:
                raise ValueError(f"no source for parameters {from_frame}")
            absent = [c for c in from_frame if c not in self._param_columns]
            if absent:
                raise ValueError(f"grid table lacks columns {absent}")
            df = join_parameters(df, self.frame.select(*self.keys, *from_frame), list(self.keys), self.broadcast)
        return df.withColumns(literals) if literals else df

    def clip(self, cells: DataFrame) -> DataFrame:
        """Cells (keys, r, c) that lie within their grid's bounds."""
        cols = cells.columns
        inside = F.col("r").between(F.col("r_min"), F.col("r_max")) & F.col("c").between(F.col("c_min"), F.col("c_max"))
        return self.attach(cells).where(inside).select(*cols)

    def key_table(self) -> DataFrame:
        """One row per grid with its key columns (keyed grids only)."""
        if self.frame is None:
            raise ValueError("a single grid has no key table")
        return self.frame.select(*self.keys)

    def param_table(self, wanted: Sequence[str]) -> DataFrame:
        """One row per grid with its keys and the parameter columns ``wanted``."""
        if self.frame is None:
            raise ValueError("a single grid has no parameter table")
        literals = self._literal_columns(wanted)
        from_frame = [c for c in wanted if c not in literals]
        absent = [c for c in from_frame if c not in self._param_columns]
        if absent:
            raise ValueError(f"grid table lacks columns {absent}")
        table = self.frame.select(*self.keys, *from_frame)
        return table.withColumns(literals).select(*self.keys, *wanted) if literals else table

    def max_passes(self) -> int:
        """Largest pass count over the grids (a scalar aggregate)."""
        if self.passes is not None:
            return self.passes
        if self.frame is None or "passes" not in self._param_columns:
            raise ValueError("no pass count given")
        value = self.frame.agg(F.max("passes")).first()[0]
        return int(value or 0)

    def total_area(self) -> int:
        if self.bounds is not None and self.frame is None:
            return self.bounds.area
        area = (F.col("r_max") - F.col("r_min") + 1).cast("double") * (F.col("c_max") - F.col("c_min") + 1).cast("double")
        value = self.frame.agg(F.sum(area)).first()[0]
        return int(value or 0)

    # ------------------------------------------------------------------
    def domain(self) -> DataFrame:
        """Every in-bounds coordinate of every grid, once: (keys, r, c).

        A single grid numbers its cells with ``range`` and splits the number
        into row and column, so the work spreads over tasks evenly. Keyed grids
        first emit one row per grid row and column block, spread those over a
        number of tasks sized from the total area, then emit the cells; a grid
        far larger than the others is therefore split over many tasks.
        """
        spark = self.spark
        area = self.total_area()
        tasks = max(spark.sparkContext.defaultParallelism, math.ceil(area / DOMAIN_CELLS_PER_TASK), 1)
        if self.frame is None:
            b = self.bounds
            if b.area == 0:
                return spark.range(0).select(F.col("id").alias("r"), F.col("id").alias("c"))
            ids = spark.range(0, b.area, 1, min(tasks, max(1, b.area)))
            return ids.select(
                (F.lit(b.r_min) + F.floor(F.col("id") / b.width)).cast("bigint").alias("r"),
                (F.lit(b.c_min) + F.col("id") % b.width).cast("bigint").alias("c"),
            )
        keys = list(self.keys)
        bands = (
            self.param_table(BOUND_COLUMNS)
            .select(*keys, F.explode(F.sequence("r_min", "r_max")).alias("r"), "c_min", "c_max")
            .select(*keys, "r", F.explode(F.sequence("c_min", "c_max", F.lit(DOMAIN_BLOCK).cast("bigint"))).alias("c0"), "c_max")
            .repartition(tasks, *keys, "r", "c0")
        )
        last = F.least(F.col("c0") + (DOMAIN_BLOCK - 1), F.col("c_max"))
        return bands.select(*keys, "r", F.explode(F.sequence("c0", last)).alias("c"))
