"""Density passes: recompute every cell from its neighbour count, repeatedly.

A pass is sparse. Each active cell is scattered over its 3 x 3 stencil with
the centre flagged; one aggregation per target coordinate gives its state
and neighbour count; the rule and the bounds then keep the new active cells.
That is one shuffle per pass and no join of the cells with themselves, so
the plan grows by one stage per pass instead of doubling.

Several passes run on tiles (``gridops.operators.tiles``), up to sixteen for
one shuffle. ``PassRunner`` writes every pass to a folder and, when run again
on the same folder, resumes after the last finished pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.bounds import BOUND_COLUMNS
from gridops.functions.rules import RULE_COLUMNS, stays_active
from gridops.operators.cells import active_count
from gridops.operators.grids import Grids
from gridops.operators.neighbours import stencil_sums
from gridops.operators.tiles import COUNTS, HALO, PLACE, cells_to_tiles, count_cells, surroundings, tile_passes, tiles_to_cells
from gridops.session import CHECKPOINT_DIR_CONF, can_checkpoint
from gridops.storage import child_names, claim_folder, committed_version, new_version

PASS_COLUMNS = (*BOUND_COLUMNS, *RULE_COLUMNS)
# Part of every input digest: raise it when passes or their files change, so that old ones are not reused.
PASS_VERSION = 3


def density_pass(cells: DataFrame, grids: Grids, carry: Sequence[str] = ()) -> DataFrame:
    """One pass of each grid's rule: the active cells (keys, r, c) afterwards.

    The input cells must lie within their bounds (``Grids.clip``). Outside
    coordinates are dropped after the aggregation, so they never become cells
    and never count as neighbours on the next pass. Grid parameters listed in
    ``carry`` are kept as columns of the result.
    """
    if not grids.has_rule:
        raise ValueError("a density pass needs a rule")
    keys = list(grids.keys)
    touched = stencil_sums(cells.select(*keys, "r", "c"), keys)
    inside = F.col("r").between(F.col("r_min"), F.col("r_max")) & F.col("c").between(F.col("c_min"), F.col("c_max"))
    wanted = list(dict.fromkeys([*PASS_COLUMNS, *carry]))
    return (
        grids.attach(touched, wanted)
        .where(inside & stays_active(F.col("state"), F.col("n")))
        .select(*keys, "r", "c", *carry)
    )


def density_filter(cells: DataFrame, grids: Grids, passes: int) -> DataFrame:
    """``passes`` passes of the rule from the clipped cells; the cells after the last. Zero passes return the clipped input."""
    if passes < 0:
        raise ValueError("passes must be >= 0")
    keys = list(grids.keys)
    clipped = grids.clip(cells.select(*keys, "r", "c"))
    if passes == 0:
        return clipped
    tiles = cells_to_tiles(clipped, keys)
    for first in range(1, passes + 1, HALO):
        last = min(first + HALO - 1, passes)
        near = surroundings(grids.attach(tiles, PASS_COLUMNS), [*keys, *PASS_COLUMNS])
        tiles = tile_passes(near, keys, first, last, every_state=False).where(F.col("pass_no") == last)
        if last < passes and can_checkpoint(cells.sparkSession):
            tiles = tiles.checkpoint()
    return tiles_to_cells(tiles, keys)


def pass_states(cells: DataFrame, grids: Grids, passes: int) -> list[DataFrame]:
    """The cells after each of passes 1..``passes``, each checkpointed once."""
    spark = cells.sparkSession
    if not can_checkpoint(spark):
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF}: each pass is checkpointed there")
    state = grids.clip(cells.select(*grids.keys, "r", "c"))
    states = []
    for _ in range(passes):
        state = density_pass(state, grids).checkpoint(eager=True)
        states.append(state)
    return states


def filter_profile(cells: DataFrame, grids: Grids, passes: int) -> DataFrame:
    """(keys, pass_no, active): cells left after each pass, 0 for an emptied grid.

    Each pass is counted on its own, so a pass that leaves nothing still gives
    its row.
    """
    if passes < 1:
        raise ValueError("a profile needs at least one pass")
    keys = list(grids.keys)
    parts = [
        active_count(state, grids).select(*keys, F.lit(p).cast("int").alias("pass_no"), "active")
        for p, state in enumerate(pass_states(cells, grids, passes), start=1)
    ]
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------------------
# Stored passes with resume


def cell_fingerprint(cells: DataFrame, columns: Sequence[str]) -> str:
    """Order-free digest of a set of rows: row count plus two xor-folded hashes."""
    cols = [F.col(c) for c in columns]
    row = cells.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64(*cols)).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("gridops"), *reversed(cols))).alias("h2"),
    ).first()
    return f"{row['n']}-{(row['h1'] or 0) & (2**64 - 1):016x}-{(row['h2'] or 0) & (2**64 - 1):016x}"


def inputs_digest(tiles: DataFrame, grids: Grids) -> str:
    """Digest of starting tiles and of every grid's bounds, rule and pass count."""
    digest = f"v{PASS_VERSION}-" + cell_fingerprint(tiles, [*grids.keys, *PLACE, "rows"])
    if grids.keys:
        params = grids.param_table([*PASS_COLUMNS, "passes"])
        return digest + "-" + cell_fingerprint(params, [*grids.keys, *PASS_COLUMNS, "passes"])
    literal = repr((grids.bounds, grids.rule, grids.passes)).encode()
    return digest + "-" + hashlib.sha256(literal).hexdigest()[:16]


class PassRunner:
    """Runs the passes of many grids and keeps every finished pass in a folder.

    Pass ``p`` holds the tiles, after ``p`` passes, of every grid whose pass
    count is at least ``p``; pass 0 holds the clipped starting cells. Rows are
    (keys, tr, tc, passes, pass_no, active, born, died, rows), and those of
    grids that end with their pass lie in a sub-folder of their own. Up to
    ``HALO`` passes are one Spark write into an attempt folder; they count as
    finished once a write committed. Running again on the same folder skips
    finished passes, so a stopped run resumes from the last one. Nothing is
    ever deleted.

    The folder is ``root`` when given; it records a digest of its inputs (the
    starting cells and every grid's bounds, rule and pass count) and refuses
    to resume with other inputs. Without ``root`` the folder is named after
    that digest under ``base``, so runs over the same inputs share their
    finished passes and runs over other inputs never meet.
    """

    def __init__(self, cells: DataFrame, grids: Grids, root: str | None = None, base: str | None = None):
        if not grids.has_rule:
            raise ValueError("passes need a rule")
        if root is None and base is None:
            raise ValueError("give a folder (root) or a parent folder (base)")
        self.spark = cells.sparkSession
        self.grids = grids
        self.root = root.rstrip("/") if root else None
        self.base = base.rstrip("/") if base else None
        self.keys = list(grids.keys)
        self.cells = cells.select(*self.keys, F.col("r").cast("bigint").alias("r"), F.col("c").cast("bigint").alias("c"))
        self.max_passes = grids.max_passes()
        self._paths: dict[int, str] = {}

    # -- folders --------------------------------------------------------
    def _claim(self, digest: str) -> None:
        if self.root is None:
            self.root = f"{self.base}/inputs-{hashlib.sha256(digest.encode()).hexdigest()[:24]}"
        claim_folder(self.spark, self.root, digest)

    def committed(self, p: int) -> str | None:
        """The folder that holds finished pass ``p``, shared with the passes written together with it."""
        if p not in self._paths:
            for name in child_names(self.spark, self.root):
                first, last = map(int, name.split("-")[1:]) if name.startswith("passes-") else (0, -1)
                found = committed_version(self.spark, f"{self.root}/{name}") if first <= p <= last else None
                if found:
                    self._paths |= dict.fromkeys(range(first, last + 1), found)
                    break
        return self._paths.get(p)

    def _write(self, first: int, last: int, df: DataFrame) -> None:
        path = new_version(self.spark, f"{self.root}/passes-{first:05d}-{last:05d}")
        stored = df.select(*self.keys, *PLACE, "passes", "pass_no", *COUNTS[:3], "rows", (F.col("passes") == F.col("pass_no")).alias("finished"))
        stored.write.partitionBy("finished").parquet(path)
        self._paths |= dict.fromkeys(range(first, last + 1), path)

    def _stored_grids(self) -> Grids:
        """The grid parameters, written once per run so passes read a small file."""
        if not self.grids.keys:
            return self.grids
        folder = f"{self.root}/grids"
        path = committed_version(self.spark, folder)
        if path is None:
            path = new_version(self.spark, folder)
            self.grids.param_table([*PASS_COLUMNS, "passes"]).write.parquet(path)
        return Grids.keyed(self.spark.read.parquet(path), self.keys)

    # -- running --------------------------------------------------------
    def run(self, upto: int | None = None) -> PassRunner:
        """Compute every pass not yet finished, or only those up to ``upto``."""
        keys = self.keys
        start = cells_to_tiles(self.grids.clip(self.cells), keys).persist()
        try:
            self._claim(inputs_digest(start, self.grids))
            if self.committed(0) is None:
                numbers = {"pass_no": F.lit(0), "active": count_cells(F.col("rows")), "born": F.lit(0), "died": F.lit(0)}
                self._write(0, 0, self.grids.attach(start, ["passes"]).withColumns(numbers))
        finally:
            start.unpersist()
        grids = self._stored_grids()
        last = self.max_passes if upto is None else min(upto, self.max_passes)
        p = 1
        while p <= last:
            if self.committed(p) is None:
                end = next((q - 1 for q in range(p + 1, min(p + HALO, last + 1)) if self.committed(q)), min(p + HALO - 1, last))
                previous = self._scan(self.committed(p - 1), finished=[False]).where((F.col("pass_no") == p - 1) & (F.col("active") > 0))
                carry = [*keys, *PASS_COLUMNS, "passes"]
                near = surroundings(grids.attach(previous.select(*keys, *PLACE, "passes", "rows"), PASS_COLUMNS), carry)
                self._write(p, end, tile_passes(near, [*keys, "passes"], p, end))
            p += 1
        return self

    def _schema(self) -> str:
        keys = ", ".join(f"`{k}` {self.cells.schema[k].dataType.simpleString()}" for k in self.keys)
        return f"{keys + ', ' if keys else ''}tr bigint, tc bigint, passes int, pass_no int, active int, born int, died int, rows array<bigint>"

    def _scan(self, *paths: str, finished: Sequence[bool] = (True, False)) -> DataFrame:
        """The stored rows of grids that end with their pass (``finished``), of those that go on, or of both."""
        wanted = {f"finished={str(f).lower()}" for f in finished}
        folders = [f"{path}/{name}" for path in paths for name in child_names(self.spark, path) if name in wanted]
        if not folders:
            return self.spark.createDataFrame([], self._schema())
        return self.spark.read.schema(self._schema()).parquet(*folders)

    def read(self, p: int) -> DataFrame:
        """The cells after pass ``p``: (keys, r, c, passes, pass_no)."""
        path = self.committed(p)
        if path is None:
            raise ValueError(f"pass {p} has not been run")
        return tiles_to_cells(self._scan(path).where(F.col("pass_no") == p), [*self.keys, "passes", "pass_no"])

    def _all_paths(self) -> list[str]:
        paths = [self.committed(p) for p in range(0, self.max_passes + 1)]
        if any(path is None for path in paths):
            raise ValueError("run the passes first")
        return list(dict.fromkeys(paths))

    def tiles(self) -> DataFrame:
        """Every stored pass 0..max in one scan: (keys, tr, tc, passes, pass_no, active, born, died, rows)."""
        return self._scan(*self._all_paths())

    # -- results --------------------------------------------------------
    def final_cells(self) -> DataFrame:
        """Each grid's cells after its own number of passes: (keys, r, c). Only their files are read."""
        return tiles_to_cells(self._scan(*self._all_paths(), finished=[True]), self.keys)

    def _totals(self, *columns: str) -> DataFrame:
        """(keys, pass_no, columns) for passes 1..passes of every grid: counts summed over its tiles, 0 when empty."""
        by = [*self.keys, "pass_no"]
        sums = self.tiles().where(F.col("pass_no") >= 1).groupBy(*by).agg(*(F.sum(c).alias(c) for c in columns))
        return self.pass_spine().join(sums, by, "left").select(*by, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in columns))

    def profile(self) -> DataFrame:
        """(keys, pass_no, active) for passes 1..passes of every grid, 0 when empty."""
        return self._totals("active")

    def changes(self) -> DataFrame:
        """(keys, pass_no, born, died, active) for passes 1..passes of every grid."""
        return self._totals("born", "died", "active")

    def pass_spine(self) -> DataFrame:
        """(keys, pass_no) for every grid and every pass 1..its passes."""
        if self.grids.keys:
            return self.grids.param_table(["passes"]).select(
                *self.keys, F.explode(F.when(F.col("passes") >= 1, F.sequence(F.lit(1), F.col("passes")))).alias("pass_no")
            ).where(F.col("pass_no") >= 1)
        return self.spark.range(1, self.max_passes + 1).select(F.col("id").cast("int").alias("pass_no"))
