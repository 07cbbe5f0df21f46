"""Rule sweeps over several passes, and their match with the drawn masks, against a simulation in plain Python."""

from __future__ import annotations

import brute
import pytest
from comparisons import data_root
from pyspark.sql import functions as F

from gridops.functions.rules import rule_problem
from gridops.plans import evolve, sweeps
from gridops.plans.inputs import board_inputs

PASSES = 4
SIDE = 60  # larger boards are left to the comparison with the one-pass sweep


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    """Every board small enough for plain Python, with its cells after each pass of every valid rule."""
    path = str(data_root() / request.param)
    inputs = board_inputs(spark, path)
    rules = {r["rule_id"]: r for r in inputs.rules.where(rule_problem().isNull()).collect()}
    cells: dict[int, set] = {}
    for b, r, c in inputs.cells().collect():
        cells.setdefault(b, set()).add((r, c))
    states = {}
    for b in inputs.grids.param_table(["r_min", "r_max", "c_min", "c_max", "passes"]).collect():
        if max(b["r_max"] - b["r_min"], b["c_max"] - b["c_min"]) < SIDE:
            for i, rule in rules.items():
                fill = None if rule["fill_lo"] is None else (rule["fill_lo"], rule["fill_hi"])
                start = cells.get(b["board_id"], set())
                states[b["board_id"], i] = brute.run(start, tuple(b)[1:5], (rule["keep_lo"], rule["keep_hi"]), fill, PASSES)
    return path, states


def test_rules_run_for_several_passes(spark, case):
    path, states = case
    rows = sweeps.rule_sweep_passes(spark, path, PASSES).collect()
    expected = {(b, i, p, len(s[p]), len(s[p] ^ s[p - 1])) for (b, i), s in states.items() for p in range(1, PASSES + 1)}
    assert {tuple(r) for r in rows if (r["board_id"], r["rule_id"]) in states} == expected and expected
    one_pass = sorted(map(tuple, evolve.rule_sweep(spark, path).collect()))
    assert sorted((r["board_id"], r["rule_id"], r["active"]) for r in rows if r["pass_no"] == 1) == one_pass
    assert len(rows) == PASSES * len(one_pass)


def test_scores_against_drawn_masks(spark, case, monkeypatch):
    path, states = case
    boards = {b for b, _ in states}
    small = lambda inputs, find=sweeps.boards_with_targets: find(inputs).where(F.col("board_id").isin(*boards))
    masks = lambda inputs, find=sweeps.target_cells: find(inputs).where(F.col("board_id").isin(*boards))
    monkeypatch.setattr(sweeps, "boards_with_targets", small)
    monkeypatch.setattr(sweeps, "target_cells", masks)
    inputs = board_inputs(spark, path)
    drawn: dict[int, set] = {r["board_id"]: set() for r in small(inputs).collect()}
    for b, r, c in masks(inputs).collect():
        drawn[b].add((r, c))
    expected = []
    for rule in {i for _, i in states}:
        for p in range(1, PASSES + 1):
            pairs = [(states[b, rule][p], mask) for b, mask in drawn.items()]
            counts = [sum(len(x) for x in part) for part in ([a & m for a, m in pairs], [m - a for a, m in pairs], [a - m for a, m in pairs])]
            expected.append((rule, p, *counts, pytest.approx(counts[0] / sum(counts)) if sum(counts) else None))
    found = sorted(map(tuple, sweeps.rule_target_score(spark, path, PASSES).collect()))
    assert drawn and found == sorted(expected, key=lambda x: x[:2])


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_closest_pass_is_never_worse_than_the_last(spark, name):
    path = str(data_root() / name)
    found = {r["board_id"]: r for r in sweeps.target_distance(spark, path).collect()}
    checked = evolve.check_targets(spark, path).collect()
    assert len(found) == len(checked) > 0
    passes = dict(map(tuple, board_inputs(spark, path).grids.param_table(["passes"]).collect()))
    for row in checked:
        best = found[row["board_id"]]
        last = row["missing"] + row["unexpected"]
        assert best["difference"] <= last and (best["difference"] == last or best["best_pass"] < passes[row["board_id"]])
