"""The streaming cell and count tables across stops and restarts."""

from __future__ import annotations

from pathlib import Path

from comparisons import data_root
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridops.plans.inputs import board_inputs
from gridops.plans.marks import board_cells
from gridops.sources.tables import MARKS_SCHEMA
from gridops.storage import ReplacedTable, committed_version, committed_versions, replace_table
from gridops.plans.windows import window_cells
from gridops.streaming import (
    read_cell_table,
    read_count_table,
    read_window_table,
    start_cell_table,
    start_count_table,
    start_window_table,
)


def _write_batches(spark, folder: Path, path: str, batches: int) -> None:
    """Split the marks into arrival-ordered files; each later file re-sends rows of the one before."""
    marks = spark.read.schema(MARKS_SCHEMA).parquet(f"{path}/marks.parquet")
    ranked = marks.withColumn("k", F.row_number().over(Window.orderBy("ingested_at", "mark_id")))
    size = ranked.count() // batches + 1
    for i in range(batches):
        part = ranked.where(F.col("k").between(i * size + 1, (i + 1) * size))
        if i > 0:
            part = part.unionByName(ranked.where(F.col("k").between((i - 1) * size + 1, (i - 1) * size + 25)))
        part.drop("k").coalesce(1).write.parquet(str(folder / f"staging-{i:03d}"))


def _arrive(staging: Path, inbox: Path, i: int) -> None:
    inbox.mkdir(exist_ok=True)
    for part in sorted(staging.glob("part-*.parquet")):
        (inbox / f"arrival-{i:03d}-{part.name}").write_bytes(part.read_bytes())


def test_cell_and_count_streams_survive_restarts(spark, scratch_dir):
    path = str(data_root() / "odd")
    root = Path(scratch_dir) / "stream"
    root.mkdir()
    _write_batches(spark, root, path, 3)
    inbox = root / "inbox"
    table, checkpoint = str(root / "cells"), str(root / "cells-checkpoint")
    count_table, count_checkpoint = str(root / "counts"), str(root / "counts-checkpoint")
    windows, windows_checkpoint = str(root / "windows"), str(root / "windows-checkpoint")
    for i in range(3):
        _arrive(root / f"staging-{i:03d}", inbox, i)
        start_cell_table(spark, path, str(inbox), table, checkpoint, files_per_batch=1).awaitTermination()
        start_count_table(spark, path, str(inbox), count_table, count_checkpoint, files_per_batch=1).awaitTermination()
        start_window_table(spark, path, str(inbox), windows, windows_checkpoint, files_per_batch=1).awaitTermination()
    cells = read_cell_table(spark, table)
    expected = {tuple(r) for r in board_cells(spark, path).collect()}
    assert cells.count() == len(expected)
    assert {tuple(r) for r in cells.collect()} == expected
    counts = {tuple(r) for r in read_count_table(spark, count_table).collect()}
    per_board: dict[int, int] = {}
    for b, _, _ in expected:
        per_board[b] = per_board.get(b, 0) + 1
    valid = {r[0] for r in board_inputs(spark, path).grids.key_table().collect()}
    assert counts == {(b, per_board.get(b, 0)) for b in valid}
    held = {(r["window_id"], r["board_id"]): r["n"] for r in window_cells(spark, path).groupBy("window_id", "board_id").agg(F.count("r").alias("n")).collect()}
    listed = [(r["window_id"], r["board_id"]) for r in board_inputs(spark, path).table("windows").collect() if r["board_id"] in valid]
    assert sorted(map(tuple, read_window_table(spark, windows).collect())) == sorted((*w, held.get(w, 0)) for w in listed)


def test_old_versions_are_removed(spark, scratch_dir):
    folder = f"{scratch_dir}/replaced"
    replace_table(spark.range(1), folder)
    table = ReplacedTable(folder, keep=2)
    for n in range(2, 8):
        table.replace(spark.range(n))
        assert spark.read.parquet(committed_version(spark, folder)).count() == n
    assert len(committed_versions(spark, folder)) == 3
