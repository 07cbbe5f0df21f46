"""Board cells maintained incrementally while marks arrive as a stream.

Marks files land in a folder; Structured Streaming reads them in arrival
order. Boards and rules are static. A mark becomes a cell exactly as in the
batch job: its board is valid, its coordinates are set and inside the
bounds, and its state is 1. No watermark is set, so late and out-of-order
marks still count; the deduplication state remembers every cell ever seen,
so a re-sent mark or a repeated point in a later batch adds nothing. Both
queries keep their progress in a checkpoint folder and resume from it after
a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridops.functions.bounds import BOUND_COLUMNS
from gridops.operators import cells_in_windows, window_extents, window_rows
from gridops.plans.inputs import KEYS, BoardInputs, board_inputs
from gridops.session import bounded_broadcast, join_parameters, new_run_dir
from gridops.sources.tables import MARKS_SCHEMA, read_marks_stream
from gridops.storage import ReplacedTable, committed_version

# Cells of every board are kept as streaming state; RocksDB keeps that state
# on local disk with changelog checkpoints instead of on the JVM heap.
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

CELLS_SCHEMA = "board_id bigint, r bigint, c bigint"
COUNTS_SCHEMA = "board_id bigint, active bigint"
WINDOW_COUNTS_SCHEMA = "window_id bigint, board_id bigint, active bigint"


def _use_disk_state(spark: SparkSession) -> None:
    if spark.conf.get(STATE_STORE_CONF, None) in (None, ""):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def stream_cells(marks: DataFrame, inputs: BoardInputs) -> DataFrame:
    """Streaming cells (board_id, r, c), each emitted once, from a marks stream."""
    boards = inputs.grids.param_table(BOUND_COLUMNS)
    boards, small = bounded_broadcast(boards)
    inside = F.col("r").between(F.col("r_min"), F.col("r_max")) & F.col("c").between(F.col("c_min"), F.col("c_max"))
    points = marks.where((F.col("state") == 1) & F.col("r").isNotNull() & F.col("c").isNotNull()).select(*KEYS, "r", "c")
    usable = join_parameters(points, boards, KEYS, small).where(inside).select(*KEYS, "r", "c")
    return usable.dropDuplicates([*KEYS, "r", "c"])


def start_cell_table(
    spark: SparkSession,
    data_dir: str,
    marks_folder: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start appending new board cells to the Parquet table at ``table_path``.

    Boards and rules are read from ``data_dir``; marks from the files of
    ``marks_folder``. The file sink and the checkpoint together write every
    batch exactly once, so a restart neither loses nor repeats a cell. The
    sink is not partitioned by board: a micro-batch touches many boards, and
    per-board folders would collect one tiny file per board and batch.
    """
    _use_disk_state(spark)
    inputs = board_inputs(spark, data_dir)
    marks = read_marks_stream(spark, marks_folder, file_glob, files_per_batch)
    writer = (
        stream_cells(marks, inputs)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


def read_cell_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(CELLS_SCHEMA).parquet(table_path).select(*KEYS, "r", "c")


def _start_counts(spark: SparkSession, counts: DataFrame, spine: DataFrame, table_path: str, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Keep a table of ``active`` counts, one row for each row of ``spine``, current with a stream of changed counts.

    Each batch replaces the table with the new counts put in. A batch that is retried after a failure puts in the
    same counts again.
    """
    keys, table = spine.columns, ReplacedTable(table_path)
    schema = spine.withColumn("active", F.lit(0).cast("bigint")).schema
    zero = F.lit(0)

    def put_in(changed: DataFrame, batch_id: int) -> None:
        before = spark.read.schema(schema).parquet(committed_version(spark, table_path)).withColumnRenamed("active", "before")
        # Counted first: a join may stop reading early, and then parts of the stream's state would not be committed.
        changed = changed.select(*keys, "active").persist()
        changed.count()
        known = spine.join(before, keys, "left").join(changed, keys, "left")
        table.replace(known.select(*keys, F.coalesce("active", "before", zero).cast("bigint").alias("active")))
        changed.unpersist()

    if committed_version(spark, table_path) is None:
        table.replace(spine.withColumn("active", zero.cast("bigint")))
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(put_in)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_count_table(
    spark: SparkSession,
    data_dir: str,
    marks_folder: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping active-cell counts per board up to date.

    The table at ``table_path`` holds one row per valid board, 0 included,
    from the start; ``read_count_table`` reads it.
    """
    _use_disk_state(spark)
    inputs = board_inputs(spark, data_dir)
    marks = read_marks_stream(spark, marks_folder, file_glob, files_per_batch)
    counts = stream_cells(marks, inputs).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("active"))
    return _start_counts(spark, counts, inputs.grids.key_table(), table_path, checkpoint_path, available_now)


def start_window_table(
    spark: SparkSession,
    data_dir: str,
    marks_folder: str,
    table_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping the number of active cells inside every window up to date.

    The table at ``table_path`` holds one row per window of a valid board, 0 included, from the start
    (``read_window_table``). Windows are expanded to the grid rows that they cover once, before the stream starts;
    each new cell then meets only the windows of its own board and row, and counts in all that hold it.
    """
    _use_disk_state(spark)
    inputs = board_inputs(spark, data_dir)
    extents = window_extents(inputs.table("windows"), inputs.grids).checkpoint()
    rows = window_rows(extents).checkpoint()
    cells = stream_cells(read_marks_stream(spark, marks_folder, file_glob, files_per_batch), inputs)
    counts = cells_in_windows(cells, rows, KEYS).groupBy("window_id", *KEYS).agg(F.count(F.lit(1)).alias("active"))
    return _start_counts(spark, counts, extents.select("window_id", *KEYS), table_path, checkpoint_path, available_now)


def read_window_table(spark: SparkSession, table_path: str) -> DataFrame:
    """(window_id, board_id, active) for every window of a valid board, as of the last finished batch."""
    return spark.read.schema(WINDOW_COUNTS_SCHEMA).parquet(committed_version(spark, table_path))


def read_count_table(spark: SparkSession, table_path: str) -> DataFrame:
    """(board_id, active) for every valid board, as of the last finished batch."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(committed_version(spark, table_path))


def _marks_folder(data_dir: str) -> tuple[str, str]:
    return data_dir.rstrip("/"), "marks.parquet"


def stream_board_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cell-table stream over the marks of ``data_dir`` until caught up.

    A new run folder holds the table and its checkpoint; the stream reads the
    folder's marks file as its source, then stops. Returns the table.
    """
    run = new_run_dir(spark, "cells_stream")
    folder, glob = _marks_folder(data_dir)
    query = start_cell_table(spark, data_dir, folder, f"{run}/cells", f"{run}/checkpoint", file_glob=glob)
    query.awaitTermination()
    return read_cell_table(spark, f"{run}/cells")


def stream_board_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-board count stream over the marks of ``data_dir`` until caught up."""
    run = new_run_dir(spark, "count_stream")
    folder, glob = _marks_folder(data_dir)
    query = start_count_table(spark, data_dir, folder, f"{run}/counts", f"{run}/checkpoint", file_glob=glob)
    query.awaitTermination()
    return read_count_table(spark, f"{run}/counts")


def stream_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-window count stream over the marks of ``data_dir`` until caught up."""
    run = new_run_dir(spark, "window_stream")
    folder, glob = _marks_folder(data_dir)
    query = start_window_table(spark, data_dir, folder, f"{run}/counts", f"{run}/checkpoint", file_glob=glob)
    query.awaitTermination()
    return read_window_table(spark, f"{run}/counts")


__all__ = [
    "MARKS_SCHEMA",
    "read_cell_table",
    "read_count_table",
    "read_window_table",
    "start_cell_table",
    "start_count_table",
    "start_window_table",
    "stream_board_cells",
    "stream_board_counts",
    "stream_cells",
    "stream_window_counts",
]
