"""The stored final cells after late marks, compared with evolving everything anew."""

from __future__ import annotations

from pathlib import Path

import pytest
from comparisons import data_root
from pyspark.sql import functions as F

from gridops.operators import Grids
from gridops.plans import evolve
from gridops.plans.refresh import FinalCells, board_digests, refresh_evolution, stored_final_cells

BOARD = "board_id long, r_min long, r_max long, c_min long, c_max long, keep_lo int, keep_hi int, fill_lo int, fill_hi int, passes int"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _files(folder):
    return {f: f.stat().st_mtime_ns for f in Path(folder.removeprefix("file:")).rglob("*.parquet")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_refresh_equals_the_main_job(spark, name):
    path = str(data_root() / name)
    report, table = _rows(refresh_evolution(spark, path)), stored_final_cells(spark, path)
    final = _rows(evolve.evolve_boards(spark, path))
    assert _rows(table.cells()) == final and report and all(new > 0 for _, new, _, _ in report)
    before = _files(table.folder)
    assert _rows(refresh_evolution(spark, path)) == report
    assert _files(table.folder) == before and _rows(table.cells()) == final


def test_only_changed_boards_are_written(spark, scratch_dir):
    reference = (2, 3, 3, 3)
    boards = lambda *ids: Grids.keyed(spark.createDataFrame([(i, 0, 7, 0, 7, *reference, 1) for i in ids], BOARD), ["board_id"])
    bars = lambda *cells: spark.createDataFrame(cells, "board_id long, r long, c long")
    bar = lambda i: [(i, 3, c) for c in (2, 3, 4)]
    table = FinalCells(spark, f"{scratch_dir}/layers")
    refresh = lambda cells, grids: table.refresh(cells, grids, board_digests(cells, grids))
    refresh(bars(*bar(1), *bar(2)), boards(1, 2, 3))
    first = _files(table.folder)
    turned = lambda i: [(i, r, 3) for r in (2, 3, 4)]
    assert _rows(table.cells()) == turned(1) + turned(2)
    refresh(bars(*bar(1), (2, 0, 0)), boards(1, 2, 3))  # board 2 dies out
    assert _rows(table.cells()) == turned(1)
    assert {f: t for f, t in _files(table.folder).items() if f in first} == first
    assert {r.board_id for r in table.layers().where(F.col("layer") == 2).collect()} == {2}
    refresh(bars(*bar(3)), boards(2, 3))  # board 1 has gone
    assert _rows(table.cells()) == turned(3)
