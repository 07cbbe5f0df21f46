"""Passes and neighbour counts in tiles: right across tile borders, and few shuffles and writes."""

from __future__ import annotations

import random
from pathlib import Path

import brute
from comparisons import data_root

from gridops.functions import Bounds, Rule
from gridops.operators import Grids, PassRunner, density_filter, edge_blocked, neighbour_counts
from gridops.plans import evolve, sweeps, windows
from gridops.plans.inputs import board_inputs

REFERENCE = Rule((2, 3), (3, 3))
BOUNDS = (-70, 69, 60, 199)


def _cells(n=3000):
    rng = random.Random(5)
    return {(rng.randint(*BOUNDS[:2]), rng.randint(*BOUNDS[2:])) for _ in range(n)}


def _frame(spark, cells):
    return spark.createDataFrame(sorted(cells), "r long, c long")


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_many_passes_cross_tile_borders(spark):
    grids = Grids.single(spark, Bounds(*BOUNDS), REFERENCE)
    expected = brute.run(_cells(), BOUNDS, (2, 3), (3, 3), 18)[-1]
    assert {tuple(r) for r in density_filter(_frame(spark, _cells()), grids, 18).collect()} == expected


def test_ten_passes_take_one_exchange_of_tiles(spark):
    grids = Grids.single(spark, Bounds(*BOUNDS), REFERENCE)
    assert _shuffles(density_filter(_frame(spark, _cells()), grids, 10)) <= 3


def test_neighbour_counts_hold_no_table_of_coordinates(spark):
    cells = _cells(500) | {(63, 63), (-65, 128)}
    around = [(r + dr, c + dc) for r, c in cells for dr, dc in brute.OFFSETS]
    counts = neighbour_counts(_frame(spark, cells))
    assert {tuple(r) for r in counts.collect()} == {(*x, around.count(x)) for x in set(around)}
    assert "count(1)" not in counts._jdf.queryExecution().executedPlan().toString()


def test_passes_are_written_together(spark, scratch_dir):
    runner = PassRunner(_frame(spark, _cells()), Grids.single(spark, Bounds(*BOUNDS), REFERENCE, passes=18), root=f"{scratch_dir}/together").run()
    assert len({runner.committed(p) for p in range(19)}) == 3
    states = brute.run(_cells(), BOUNDS, (2, 3), (3, 3), 18)
    assert {r["pass_no"]: r["active"] for r in runner.profile().collect()} == {p: len(states[p]) for p in range(1, 19)}


def test_cycle_detection_writes_blocks_of_passes(spark, scratch_dir):
    run = Path(scratch_dir, "blocks")
    evolve.cycle_detect(spark, str(data_root() / "sf0.001"), passes=20, run_dir=str(run))
    assert len([f for f in run.iterdir() if f.name.startswith(("pass-", "tiles-"))]) <= 3


def test_all_rules_share_one_exchange_of_tiles(spark):
    inputs = board_inputs(spark, str(data_root() / "sf0.001"))
    counts = sweeps.run_rules(inputs.cells(), inputs.grids, sweeps.inlined_ranges(sweeps.usable_rules(inputs.rules)), 10)
    assert _shuffles(counts) <= 6


def test_windows_are_cut_into_tiles(spark):
    extents = spark.createDataFrame([(1, 7, 60, 130, -3, 0), (2, 7, 5, 4, 0, 0)], "window_id long, board_id long, r_from long, r_to long, c_from long, c_to long")
    parts = {(r["tr"], r["tc"]): (r["top"], r["height"], r["columns"] % 2**64) for r in windows.window_tiles(extents).collect()}
    left = {(0, -1): (60, 4, 7 << 61), (1, -1): (0, 64, 7 << 61), (2, -1): (0, 3, 7 << 61)}
    assert parts == left | {(tr, 0): (top, height, 1) for (tr, _), (top, height, _) in left.items()}


def test_blocked_growth_is_counted_in_tiles(spark):
    row = _frame(spark, {(BOUNDS[0], c) for c in (126, 127, 128, 129)})
    blocked = edge_blocked(row, Grids.single(spark, Bounds(*BOUNDS), REFERENCE))
    assert sorted(map(tuple, blocked.collect())) == [(BOUNDS[0] - 1, 127, 3), (BOUNDS[0] - 1, 128, 3)]
    assert "count(1)" not in blocked._jdf.queryExecution().executedPlan().toString()
