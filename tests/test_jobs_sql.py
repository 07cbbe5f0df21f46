"""Every job that has equivalent SQL, against DuckDB over the same tables.

Run on the smallest shared data set and on the copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import math

import pytest
from comparisons import assert_matches_sql, data_root, duck

from gridops.plans import boards, evolve, marks, targets, windows
from gridops.plans import events as ev
from gridops.streaming import stream_board_cells, stream_board_counts

JOBS = [
    (ev.despeckled_event_cells, ev.EVENTS_DESPECKLE_SQL),
    (ev.event_grid_cells, ev.GRID_FROM_POINTS_SQL),
    (ev.event_grid_domain, ev.GRID_DOMAIN_SQL),
    (ev.event_grid_dense, ev.GRID_DENSIFY_SQL),
    (ev.event_grid_active_cells, ev.GRID_ACTIVE_CELLS_SQL),
    (ev.event_grid_crop, ev.GRID_CROP_SQL),
    (ev.event_grid_neighbour_pairs, ev.GRID_NEIGHBOR_PAIRS_SQL),
    (ev.event_grid_neighbour_counts, ev.GRID_NEIGHBOR_COUNTS_SQL),
    (ev.event_grid_focal_sum, ev.GRID_FOCAL_SUM_SQL),
    (ev.event_grid_classify, ev.GRID_CLASSIFY_SQL),
    (ev.event_grid_active_count, ev.GRID_ACTIVE_COUNT_SQL),
    (ev.event_grid_sorted_cells, ev.GRID_SORTED_CELLS_SQL),
    (ev.event_grid_reconcile, ev.GRID_RECONCILE_SQL),
    (ev.event_grid_row_strings, ev.GRID_ROW_STRINGS_SQL),
    (ev.event_grid_majority_filter, ev.GRID_DENSITY_FILTER_SQL),
    (ev.event_grid_majority_profile, ev.GRID_FILTER_PROFILE_SQL),
    (ev.event_grid_reference_pass, ev.EVENTS_REFERENCE_PASS_SQL),
    (ev.event_grid_label_counts, ev.EVENTS_LABEL_COUNTS_SQL),
    (marks.validate_boards, marks.BOARD_VERDICTS_SQL),
    (marks.quarantine_marks, marks.MARK_QUARANTINE_SQL),
    (marks.clean_marks, marks.CLEAN_MARKS_SQL),
    (marks.load_board_cells, marks.BOARD_CELLS_SQL),
    (marks.source_profile, marks.SOURCE_PROFILE_SQL),
    (marks.cell_support, marks.CELL_SUPPORT_SQL),
    (boards.board_domain, boards.BOARD_DOMAIN_SQL),
    (boards.board_dense, boards.BOARD_DENSE_SQL),
    (boards.board_focal, boards.BOARD_FOCAL_SQL),
    (boards.board_pairs, boards.BOARD_PAIRS_SQL),
    (boards.board_neighbour_counts, boards.BOARD_NEIGHBOUR_COUNTS_SQL),
    (boards.board_labels, boards.BOARD_LABELS_SQL),
    (boards.board_label_counts, boards.BOARD_LABEL_COUNTS_SQL),
    (boards.board_density_histogram, boards.BOARD_HISTOGRAM_SQL),
    (boards.board_active_counts, boards.BOARD_ACTIVE_COUNT_SQL),
    (boards.board_despeckled, boards.BOARD_DESPECKLE_SQL),
    (boards.board_isolated, boards.BOARD_ISOLATED_SQL),
    (boards.board_majority_smoothed, boards.BOARD_MAJORITY_SQL),
    (boards.board_majority_profile, boards.BOARD_MAJORITY_PROFILE_SQL),
    (boards.board_reference_ten, boards.BOARD_REFERENCE_TEN_SQL),
    (boards.board_cleanup, boards.BOARD_CLEANUP_SQL),
    (boards.board_cleanup_delta, boards.BOARD_CLEANUP_DELTA_SQL),
    (boards.board_rows, boards.BOARD_ROWS_SQL),
    (boards.board_row_patterns, boards.BOARD_ROW_PATTERNS_SQL),
    (boards.board_row_runs, boards.BOARD_ROW_RUNS_SQL),
    (boards.board_edge_blocked, boards.BOARD_EDGE_BLOCKED_SQL),
    (evolve.rule_sweep, evolve.BOARD_RULE_SWEEP_SQL),
    (evolve.evolve_boards, evolve.BOARD_EVOLVE_SQL),
    (evolve.evolve_profile, evolve.BOARD_EVOLVE_PROFILE_SQL),
    (evolve.evolve_sorted, evolve.BOARD_EVOLVE_SORTED_SQL),
    (evolve.evolve_changes, evolve.BOARD_PASS_CHANGES_SQL),
    (evolve.evolve_stable_cells, evolve.BOARD_STABLE_CELLS_SQL),
    (evolve.check_targets, evolve.BOARD_TARGET_CHECK_SQL),
    (windows.window_profile, windows.WINDOW_EVOLVE_PROFILE_SQL),
    (targets.reconcile_targets, targets.TARGET_RECONCILE_SQL),
    (targets.reviewer_agreement, targets.REVIEWER_AGREEMENT_SQL),
    (windows.window_cells, windows.WINDOW_CELLS_SQL),
    (windows.window_density, windows.WINDOW_DENSITY_SQL),
    (windows.window_strings, windows.WINDOW_STRINGS_SQL),
    (stream_board_cells, marks.BOARD_CELLS_SQL),
    (stream_board_counts, boards.BOARD_ACTIVE_COUNT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    path = str(data_root() / request.param)
    return path, duck(path)


@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    path, con = folder
    assert_matches_sql(job(spark, path), con, sql)


def test_sorted_cells_come_in_row_major_order(spark):
    path = str(data_root() / "odd")
    rows = [tuple(r) for r in ev.event_grid_sorted_cells(spark, path).collect()]
    assert rows == sorted(rows)


def test_flagship_counts(spark):
    path = str(data_root() / "sf0.001")
    assert ev.event_grid_cells(spark, path).count() == 773
    assert ev.despeckled_event_cells(spark, path).count() == 756


@pytest.mark.parametrize("name", FOLDERS)
def test_arrival_profile_against_exact_lags(spark, name):
    path = str(data_root() / name)
    raw = spark.read.parquet(f"{path}/marks.parquet").toPandas().drop_duplicates("mark_id")
    raw["source"] = raw["source"].str.strip().str.lower()
    raw["lag"] = (raw["ingested_at"] - raw["marked_at"]).dt.total_seconds()
    got = {r["source"]: r for r in marks.arrival_profile(spark, path).collect()}
    assert set(got) == set(raw["source"])
    for source, group in raw.groupby("source"):
        row = got[source]
        lags = sorted(group["lag"])
        assert row["marks"] == len(lags)
        assert row["late"] == sum(v > 3600 for v in lags)
        assert row["early"] == sum(v < 0 for v in lags)
        assert row["max_lag_s"] == pytest.approx(lags[-1])
        for q, value in ((0.5, row["p50_lag_s"]), (0.95, row["p95_lag_s"])):
            slack = max(1, len(lags) // 10_000)
            rank = max(0, math.ceil(q * len(lags)) - 1)
            assert lags[max(0, rank - slack)] <= value <= lags[min(len(lags) - 1, rank + slack)]


def test_crop_reaches_the_parquet_scan(spark):
    df = ev.event_grid_crop(spark, str(data_root() / "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(user_id,2)" in plan and "LessThanOrEqual(user_id,11)" in plan
