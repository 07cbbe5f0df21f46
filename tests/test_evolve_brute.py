"""The multi-pass board jobs against a brute-force simulation of every board."""

from __future__ import annotations

import brute
import pytest
from comparisons import data_root
from pyspark.sql import functions as F

from gridops.plans import evolve, windows
from gridops.plans.inputs import board_inputs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    path = str(data_root() / request.param)
    inputs = board_inputs(spark, path)
    wanted = ["r_min", "r_max", "c_min", "c_max", "keep_lo", "keep_hi", "fill_lo", "fill_hi", "passes"]
    params = {row["board_id"]: row for row in inputs.grids.param_table(wanted).collect()}
    cells: dict[int, set] = {}
    for row in inputs.cells().collect():
        cells.setdefault(row["board_id"], set()).add((row["r"], row["c"]))
    states = {}
    for board, p in params.items():
        fill = None if p["fill_lo"] is None else (p["fill_lo"], p["fill_hi"])
        bounds = (p["r_min"], p["r_max"], p["c_min"], p["c_max"])
        states[board] = brute.run(cells.get(board, set()), bounds, (p["keep_lo"], p["keep_hi"]), fill, max(p["passes"], 50))
    return path, params, states


def test_final_cells_profile_and_changes(spark, case):
    path, params, states = case
    final = {(b, r, c) for b, p in params.items() for r, c in states[b][p["passes"]]}
    profile = {(b, k, len(states[b][k])) for b, p in params.items() for k in range(1, p["passes"] + 1)}
    changes = {
        (b, k, len(states[b][k] - states[b][k - 1]), len(states[b][k - 1] - states[b][k]), len(states[b][k]))
        for b, p in params.items()
        for k in range(1, p["passes"] + 1)
    }
    assert {tuple(r) for r in evolve.evolve_boards(spark, path).collect()} == final
    assert {tuple(r) for r in evolve.evolve_profile(spark, path).collect()} == profile
    assert {tuple(r) for r in evolve.evolve_changes(spark, path).collect()} == changes
    assert [tuple(r) for r in evolve.evolve_sorted(spark, path).collect()] == sorted(final)
    stable = {(b, r, c) for b, p in params.items() for r, c in set.intersection(*states[b][: p["passes"] + 1])}
    assert {tuple(r) for r in evolve.evolve_stable_cells(spark, path).collect()} == stable


def test_cycle_detection(spark, case):
    path, params, states = case
    expected = {(b, *brute.first_repeat(states[b][:51])) for b in params}
    assert {tuple(r) for r in evolve.cycle_detect(spark, path).collect()} == expected


def test_target_check(spark, case):
    path, params, states = case
    targets = spark.read.parquet(f"{path}/targets.parquet").collect()
    drawn = {t["board_id"] for t in targets if t["board_id"] in params}
    expected = set()
    for b in drawn:
        p = params[b]
        mask = {
            (t["r"], t["c"])
            for t in targets
            if t["board_id"] == b and t["r"] is not None and t["c"] is not None
            and p["r_min"] <= t["r"] <= p["r_max"] and p["c_min"] <= t["c"] <= p["c_max"]
        }
        final = states[b][p["passes"]]
        missing, unexpected = len(mask - final), len(final - mask)
        expected.add((b, len(mask & final), missing, unexpected, missing == 0 and unexpected == 0))
    assert {tuple(r) for r in evolve.check_targets(spark, path).collect()} == expected


def test_window_profile(spark, case):
    path, params, states = case
    expected = set()
    for w in spark.read.parquet(f"{path}/windows.parquet").where(F.col("board_id").isNotNull()).collect():
        b = w["board_id"]
        if b not in params:
            continue
        for k in range(1, params[b]["passes"] + 1):
            inside = {(r, c) for r, c in states[b][k] if w["r_lo"] <= r <= w["r_hi"] and w["c_lo"] <= c <= w["c_hi"]}
            expected.add((w["window_id"], k, b, len(inside)))
    assert {tuple(r) for r in windows.window_profile(spark, path).collect()} == expected
