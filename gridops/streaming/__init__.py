"""Structured Streaming jobs that keep the board cell table and its counts current."""

from gridops.streaming.cells_stream import (
    read_cell_table,
    read_count_table,
    read_window_table,
    start_cell_table,
    start_count_table,
    start_window_table,
    stream_board_cells,
    stream_board_counts,
    stream_cells,
    stream_window_counts,
)

__all__ = [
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
