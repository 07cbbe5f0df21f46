"""Written tables: reruns replace them, and stopped runs go on where they stopped."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote

import pytest
from comparisons import data_root
from pyspark.sql import functions as F

from gridops.functions import Bounds, Rule
from gridops.operators import Grids, PassRunner
from gridops.plans import evolve, marks
from gridops.plans.inputs import normalised
from gridops.plans.output import load_table, table_folder
from gridops.storage import claim_folder, committed_version, replace_table, write_once


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_last_finished_version_is_read(spark, scratch_dir):
    folder = f"{scratch_dir}/versions"
    replace_table(spark.range(3), folder)
    stopped = Path(folder) / "version-00000002-stopped"
    stopped.mkdir()
    (stopped / "part-0.parquet").write_bytes(b"half a file, made up for the test")
    assert spark.read.parquet(committed_version(spark, folder)).count() == 3
    assert _rows(write_once(spark.range(9), folder)) == [(0,), (1,), (2,)]
    assert replace_table(spark.range(5), folder).count() == 5
    assert spark.read.parquet(committed_version(spark, folder)).count() == 5


def test_rerun_leaves_one_copy(spark):
    data = str(data_root() / "sf0.001")
    first = _rows(marks.load_board_cells(spark, data))
    marks.load_board_cells(spark, data)
    assert _rows(load_table(spark, data, "board_cells").select("board_id", "r", "c")) == first
    with pytest.raises(ValueError):
        load_table(spark, data, "never_written")


def test_evolution_goes_on_after_a_stop_anywhere(spark, scratch_dir):
    data, run = str(data_root() / "sf0.001"), f"{scratch_dir}/evolution"
    Path(run, "passes", "inputs").mkdir(parents=True)  # stopped before the inputs were recorded
    Path(run, "final_cells", "version-00000001-stopped").mkdir(parents=True)  # stopped in the last write
    expected = _rows(evolve.evolve_boards(spark, data))
    assert _rows(evolve.evolve_boards(spark, data, run)) == expected
    assert _rows(evolve.evolve_boards(spark, data, run)) == expected


def test_folder_of_other_inputs_is_refused(spark, scratch_dir):
    claim_folder(spark, f"{scratch_dir}/claimed", "a")
    claim_folder(spark, f"{scratch_dir}/claimed", "a")
    with pytest.raises(ValueError):
        claim_folder(spark, f"{scratch_dir}/claimed", "b")


def test_final_cells_read_only_finished_grids(spark, scratch_dir):
    table = spark.createDataFrame([(1, 0, 7, 0, 7, 2, 3, 3, 3, 1), (2, 0, 7, 0, 7, 2, 3, 3, 3, 2)], "k long, r_min long, r_max long, c_min long, c_max long, keep_lo int, keep_hi int, fill_lo int, fill_hi int, passes int")
    bar = spark.createDataFrame([(k, 3, c) for k in (1, 2) for c in (2, 3, 4)], "k long, r long, c long")
    final = PassRunner(bar, Grids.keyed(table, ["k"]), root=f"{scratch_dir}/finished").run().final_cells()
    assert _rows(final) == [(1, 2, 3), (1, 3, 3), (1, 4, 3), (2, 3, 2), (2, 3, 3), (2, 3, 4)]
    assert final.inputFiles() and all("/finished=true/" in unquote(f) for f in final.inputFiles())


def test_cycle_detection_repeats_a_finished_run(spark, scratch_dir):
    data, run = str(data_root() / "sf0.001"), f"{scratch_dir}/cycles"
    first = _rows(evolve.cycle_detect(spark, data, passes=5, run_dir=run).fillna(-1))
    assert _rows(evolve.cycle_detect(spark, data, passes=5, run_dir=run).fillna(-1)) == first
    with pytest.raises(ValueError):
        evolve.cycle_detect(spark, data, passes=6, run_dir=run)


def test_names_lose_all_outer_white_space(spark):
    names = spark.createDataFrame([("\tScan-01 \n",), ("scan-01",), (" a b ",)], "s string")
    assert {r[0] for r in names.select(normalised(F.col("s"))).collect()} == {"scan-01", "a b"}


def test_single_grid_passes_are_stored(spark, scratch_dir):
    grid = Grids.single(spark, Bounds(0, 7, 0, 7), Rule((2, 3), (3, 3)), passes=1)
    bar = spark.createDataFrame([(3, 2), (3, 3), (3, 4)], "r long, c long")
    assert _rows(PassRunner(bar, grid, root=f"{scratch_dir}/single").run().final_cells()) == [(2, 3), (3, 3), (4, 3)]


def test_tables_of_two_folders_stay_apart(spark):
    assert table_folder(spark, "/a", "t") != table_folder(spark, "/b", "t") == table_folder(spark, "/b/", "t")
