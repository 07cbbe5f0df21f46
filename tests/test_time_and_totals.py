"""Histories, daily reports and stored totals against SQL and against each other."""

from __future__ import annotations

import pytest
from comparisons import assert_matches_sql, data_root, duck
from gridops.plans import history, marks, totals
from gridops.plans.inputs import KEYS

JOBS = [
    (history.cell_history, history.CELL_HISTORY_SQL),
    (history.daily_occupancy, history.DAILY_OCCUPANCY_SQL),
    (totals.board_totals, totals.BOARD_TOTALS_SQL),
    (totals.tile_pyramid, totals.TILE_PYRAMID_SQL),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_matches_sql(spark, name, job, sql):
    path = str(data_root() / name)
    assert_matches_sql(job(spark, path), duck(path), sql)


def test_occupied_periods_are_the_board_cells(spark):
    path = str(data_root() / "odd")
    occupied = history.cell_history(spark, path).where("state = 1").select(*KEYS, "r", "c").distinct()
    assert sorted(map(tuple, occupied.collect())) == sorted(map(tuple, marks.board_cells(spark, path).collect()))
