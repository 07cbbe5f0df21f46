"""Operators on small literal grids: known answers, edge cases and properties."""

from __future__ import annotations

import brute
import pytest
from pyspark.sql import functions as F

from gridops.functions import BIGINT_MAX, DESPECKLE, MAJORITY, REFERENCE, Bounds
from gridops.operators import (
    Grids,
    PassRunner,
    active_cells,
    active_count,
    classify,
    densify,
    density_filter,
    density_pass,
    filter_profile,
    focal_sum,
    longest_runs,
    neighbour_counts,
    neighbour_pairs,
    points_to_cells,
    reconcile,
    row_strings,
    sorted_cells,
    state_histogram,
)
from gridops.plans.inputs import board_verdicts

# Five cells that move by (+1, +1) every four passes under the reference rule.
SEED = [(1, 2), (2, 3), (3, 1), (3, 2), (3, 3)]


def cells_of(spark, points, keys=()):
    schema = ", ".join([*(f"{k} bigint" for k in keys), "r bigint", "c bigint"])
    return spark.createDataFrame(points, schema)


def as_set(df):
    return {tuple(row) for row in df.collect()}


@pytest.mark.parametrize(
    ("bounds", "passes", "expected"),
    [
        (Bounds(1, 8, 1, 8), 20, {(6, 7), (7, 8), (8, 6), (8, 7), (8, 8)}),
        (Bounds(0, 15, 0, 15), 10, {(4, 5), (5, 3), (5, 5), (6, 4), (6, 5)}),
        (Bounds(1, 8, 1, 8), 10, {(4, 5), (5, 3), (5, 5), (6, 4), (6, 5)}),
        (Bounds(1, 4, 1, 4), 1, {(2, 1), (2, 3), (3, 2), (3, 3), (4, 2)}),
    ],
)
def test_reference_rule_known_answers(spark, bounds, passes, expected):
    grids = Grids.single(spark, bounds, REFERENCE)
    assert as_set(density_filter(cells_of(spark, SEED), grids, passes)) == expected


def test_one_pass_worked_example(spark):
    grids = Grids.single(spark, Bounds(1, 4, 1, 4), REFERENCE)
    seed = cells_of(spark, SEED)
    assert [tuple(r) for r in row_strings(seed, grids).orderBy("r").collect()] == [
        (1, ".X.."),
        (2, "..X."),
        (3, "XXX."),
        (4, "...."),
    ]
    counts = {(r, c): n for r, c, _, n in focal_sum(seed, grids).collect()}
    assert [[counts[(r, c)] for c in range(1, 5)] for r in range(1, 5)] == [
        [1, 1, 2, 1],
        [3, 5, 3, 2],
        [1, 3, 2, 2],
        [2, 3, 2, 1],
    ]
    assert neighbour_pairs(seed).count() == 40
    assert neighbour_counts(seed).count() == 22


@pytest.mark.parametrize(
    ("points", "bounds", "rule", "passes", "expected"),
    [
        ([(0, 0), (0, 1), (0, 2)], Bounds(0, 3, 0, 3), REFERENCE, 2, set()),
        ([(-1, 0), (-1, 1), (-1, 2)], Bounds(0, 3, 0, 3), REFERENCE, 1, set()),
        ([(1, 1), (1, 1), (1, 2)], Bounds(0, 3, 0, 3), REFERENCE, 1, set()),
        ([(1, 1), (None, 2), (2, None), (9, 9)], Bounds(0, 3, 0, 3), REFERENCE, 0, {(1, 1)}),
        ([], Bounds(0, 3, 0, 3), REFERENCE, 1, set()),
        (
            [(r, c) for r in range(3) for c in range(3)],
            Bounds(0, 2, 0, 2),
            REFERENCE,
            1,
            {(0, 0), (0, 2), (2, 0), (2, 2)},
        ),
        ([(1, 1), (2, 2), (2, 6)], Bounds(0, 3, 0, 7), DESPECKLE, 1, {(1, 1), (2, 2)}),
        (
            [(1, 1), (1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (3, 3)],
            Bounds(0, 4, 0, 4),
            MAJORITY,
            1,
            {(1, 2), (2, 1), (2, 2), (2, 3), (3, 2)},
        ),
    ],
    ids=["edge-clip", "outside-input", "duplicates", "nulls-zero-passes", "empty", "crowded", "despeckle", "majority"],
)
def test_edge_cases(spark, points, bounds, rule, passes, expected):
    # Made-up points for the test, including nulls, repeats and points off the grid.
    raw = spark.createDataFrame(points, "x bigint, y bigint")
    cells = points_to_cells(raw, "x", "y")
    grids = Grids.single(spark, bounds, rule)
    assert as_set(density_filter(cells, grids, passes)) == expected


def test_profile_reports_empty_passes(spark):
    grids = Grids.single(spark, Bounds(0, 3, 0, 3), REFERENCE)
    profile = filter_profile(cells_of(spark, [(0, 0), (0, 1), (0, 2)]), grids, 2)
    assert sorted(tuple(r) for r in profile.collect()) == [(1, 2), (2, 0)]


def test_empty_input_counts_and_reconciles(spark):
    empty = cells_of(spark, [])
    grids = Grids.single(spark, Bounds(0, 3, 0, 3), REFERENCE)
    assert [tuple(r) for r in active_count(grids.clip(empty)).collect()] == [(0,)]
    assert [tuple(r) for r in reconcile(empty, empty).collect()] == [(0, 0, 0, True)]


def test_reconcile_counts_differences(spark):
    grids = Grids.single(spark, Bounds(1, 8, 1, 8), REFERENCE)
    seed = cells_of(spark, SEED)
    after_ten = density_filter(seed, grids, 10)
    after_twenty = density_filter(seed, grids, 20)
    assert [tuple(r) for r in reconcile(after_ten, after_twenty).collect()] == [(0, 5, 5, False)]


def test_dense_round_trip_and_sparse_equals_dense(spark):
    points = [(r, c) for r in range(6) for c in range(7) if (r * 7 + c) % 3 != 0] + [(9, 9)]
    cells = cells_of(spark, points)
    grids = Grids.single(spark, Bounds(0, 5, 0, 6), MAJORITY)
    dense = densify(cells, grids)
    assert dense.count() == 42
    assert as_set(active_cells(dense)) == {p for p in points if p != (9, 9)}
    dense_next = classify(focal_sum(cells, grids), grids).where(F.col("new_state") == 1).select("r", "c")
    assert as_set(dense_next) == as_set(density_pass(grids.clip(cells), grids))


def test_passes_compose(spark):
    grids = Grids.single(spark, Bounds(0, 9, 0, 9), REFERENCE)
    seed = cells_of(spark, [(4, 4), (4, 5), (4, 6), (5, 3), (5, 4), (5, 5), (1, 1), (1, 2), (2, 1)])
    two_then_three = density_filter(density_filter(seed, grids, 2), grids, 3)
    assert as_set(two_then_three) == as_set(density_filter(seed, grids, 5))


def test_result_does_not_depend_on_partitioning(spark):
    grids = Grids.single(spark, Bounds(0, 20, 0, 20), MAJORITY)
    points = [(r, c) for r in range(21) for c in range(21) if (r * c + r) % 4 != 1]
    base = as_set(density_filter(cells_of(spark, points), grids, 2))
    for parts in (1, 3, 13):
        assert as_set(density_filter(cells_of(spark, points).repartition(parts), grids, 2)) == base


def test_keyed_grids_match_brute_force(spark):
    # Made-up boards: two grids with their own bounds and rules.
    params = spark.createDataFrame(
        [(1, 0, 7, 0, 9, 2, 3, 3, 3, 4), (2, -3, 3, 10, 15, 4, 8, 5, 8, 2)],
        "g bigint, r_min bigint, r_max bigint, c_min bigint, c_max bigint, "
        "keep_lo int, keep_hi int, fill_lo int, fill_hi int, passes int",
    )
    points = {1: {(1, 2), (2, 3), (3, 1), (3, 2), (3, 3), (6, 8)}, 2: {(r, c) for r in range(-3, 4) for c in range(10, 16) if (r + c) % 3}}
    cells = cells_of(spark, [(g, r, c) for g, pts in points.items() for r, c in pts], keys=["g"])
    grids = Grids.keyed(params, ["g"])
    expected = set()
    for g, (bounds, keep, fill, passes) in {
        1: ((0, 7, 0, 9), (2, 3), (3, 3), 4),
        2: ((-3, 3, 10, 15), (4, 8), (5, 8), 2),
    }.items():
        expected |= {(g, r, c) for r, c in brute.run(points[g], bounds, keep, fill, passes)[-1]}
    runner = PassRunner(cells, grids, base=f"{spark.conf.get('spark.checkpoint.dir')}/test-keyed").run()
    assert as_set(runner.final_cells()) == expected
    hist = {(g, s, n): k for g, s, n, k in state_histogram(cells, grids).collect()}
    assert sum(v for (g, _, _), v in hist.items() if g == 1) == 80
    assert sum(v for (g, _, _), v in hist.items() if g == 2) == 42


def test_pass_runner_resumes_after_a_stop(spark, scratch_dir):
    grids = Grids.single(spark, Bounds(1, 8, 1, 8), REFERENCE, passes=20)
    seed = cells_of(spark, SEED)
    root = f"{scratch_dir}/resume"
    PassRunner(seed, grids, root=root).run(upto=7)
    resumed = PassRunner(seed, grids, root=root)
    first_seven = [resumed.committed(p) for p in range(8)]
    assert all(first_seven) and resumed.committed(8) is None
    resumed.run()
    assert [resumed.committed(p) for p in range(8)] == first_seven
    assert as_set(resumed.final_cells()) == {(6, 7), (7, 8), (8, 6), (8, 7), (8, 8)}
    other = Grids.single(spark, Bounds(1, 8, 1, 8), MAJORITY, passes=20)
    with pytest.raises(ValueError):
        PassRunner(seed, other, root=root).run()


def test_rows_and_runs(spark):
    cells = cells_of(spark, [(0, 0), (0, 1), (0, 2), (0, 5), (1, 3), (1, 4), (3, 0)])
    grids = Grids.single(spark, Bounds(0, 3, 0, 5), REFERENCE)
    assert [tuple(r) for r in row_strings(cells, grids).orderBy("r").collect()] == [
        (0, "XXX..X"),
        (1, "...XX."),
        (2, "......"),
        (3, "X....."),
    ]
    assert sorted(tuple(r) for r in longest_runs(cells).collect()) == [(0, 3, 4), (1, 2, 2), (3, 1, 1)]
    assert [tuple(r) for r in sorted_cells(cells).collect()] == sorted(as_set(cells))


def test_pass_plan_is_one_exchange_and_jvm_only(spark):
    grids = Grids.single(spark, Bounds(0, 99, 0, 99), MAJORITY)
    plan = density_pass(cells_of(spark, SEED), grids)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_unbroadcast_parameter_table_gives_the_same_passes(spark):
    # Made-up grids; a zero row bound forces the shuffle join used for very large grid tables.
    params = spark.createDataFrame(
        [(1, 0, 9, 0, 9, 2, 3, 3, 3), (2, 0, 5, 0, 5, 4, 8, 5, 8)],
        "g bigint, r_min bigint, r_max bigint, c_min bigint, c_max bigint, keep_lo int, keep_hi int, fill_lo int, fill_hi int",
    )
    points = [(1, r, c) for r in range(10) for c in range(10) if (r * 3 + c) % 4 == 0] + [
        (2, r, c) for r in range(6) for c in range(6) if (r + c) % 3
    ]
    cells = cells_of(spark, points, keys=["g"])
    small = Grids.keyed(params, ["g"])
    large = Grids.keyed(params, ["g"], max_broadcast_rows=0)
    assert small.broadcast and not large.broadcast
    assert as_set(density_pass(cells, large)) == as_set(density_pass(cells, small))
    assert as_set(focal_sum(cells, large)) == as_set(focal_sum(cells, small))


def test_domain_of_wide_and_tall_grids(spark):
    params = spark.createDataFrame(
        [(1, 0, 2, -2000, 2999), (2, 10, 14, 7, 7)], "g bigint, r_min bigint, r_max bigint, c_min bigint, c_max bigint"
    )
    domain = Grids.keyed(params, ["g"]).domain()
    assert domain.count() == 3 * 5000 + 5
    assert domain.distinct().count() == 3 * 5000 + 5
    bounds = domain.groupBy("g").agg(F.min("r"), F.max("r"), F.min("c"), F.max("c"))
    assert sorted(tuple(r) for r in bounds.collect()) == [(1, 0, 2, -2000, 2999), (2, 10, 14, 7, 7)]
    single = Grids.single(spark, Bounds(-3, 4, 100, 2200)).domain()
    assert single.count() == 8 * 2101 and single.distinct().count() == 8 * 2101


def test_board_verdicts_take_the_first_failing_check(spark):
    # Made-up boards and rules, one per verdict, in check order.
    rules = spark.createDataFrame(
        [(1, "ok", 2, 3, 3, 3), (2, "fills from 0", 2, 3, 0, 3), (3, "keep beyond 8", 2, 9, None, None), (4, "one fill bound", 1, 8, 3, None)],
        "rule_id bigint, rule_name string, keep_lo int, keep_hi int, fill_lo int, fill_hi int",
    )
    boards = spark.createDataFrame(
        [
            (1, 1, 5, 0, 9, 0, 9),
            (2, 1, 5, 9, 0, 0, 9),
            (3, 1, 5, 0, 9, 0, BIGINT_MAX),
            (4, None, 5, 0, 9, 0, 9),
            (5, 7, 5, 0, 9, 0, 9),
            (6, 2, 5, 0, 9, 0, 9),
            (7, 3, 5, 0, 9, 0, 9),
            (8, 4, 5, 0, 9, 0, 9),
            (9, 1, -1, 0, 9, 0, 9),
            (10, 1, None, 0, 9, 0, 9),
            (11, 2, None, 5, 1, 0, 9),
        ],
        "board_id bigint, rule_id bigint, passes int, r_min bigint, r_max bigint, c_min bigint, c_max bigint",
    )
    verdicts = {r["board_id"]: (r["valid"], r["reason"]) for r in board_verdicts(boards, rules).collect()}
    assert verdicts == {
        1: (True, None),
        2: (False, "bad_bounds"),
        3: (False, "bad_bounds"),
        4: (False, "no_rule"),
        5: (False, "no_rule"),
        6: (False, "bad_rule"),
        7: (False, "bad_rule"),
        8: (False, "bad_rule"),
        9: (False, "bad_passes"),
        10: (False, "bad_passes"),
        11: (False, "bad_bounds"),
    }


def test_busy_grid_is_spread_without_broadcast(spark):
    """One grid's cells land in many partitions when the grid table is too large to broadcast."""
    params = spark.createDataFrame([(1, 0, 99, 0, 99)], "g long, r_min long, r_max long, c_min long, c_max long")
    cells = spark.range(10_000).selectExpr("1L as g", "id div 100 as r", "id % 100 as c")
    auto, coalesce = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.coalescePartitions.enabled"
    before = {c: spark.conf.get(c) for c in (auto, coalesce)}
    try:
        spark.conf.set(auto, "-1")
        spark.conf.set(coalesce, "false")
        clipped = Grids.keyed(params, ["g"], max_broadcast_rows=0).clip(cells)
        for found in (clipped, clipped.groupBy("g", "r", "c").count()):
            sizes = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
            assert sum(sizes) == 10_000 and len(sizes) > 4 and max(sizes) < 5_000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
