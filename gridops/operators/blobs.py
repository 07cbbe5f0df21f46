"""Blobs: groups of cells that hang together, diagonals included, and their shapes.

Cells are first grouped within tiles of 64 x 64 cells, where a task handles some hundred tiles at a time. Only
groups that touch across the edge of a tile are the nodes of a graph, whose connected components join them. So the
graph follows the cells along the edges, not all cells, and a winding line inside a tile is one node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridops.operators.components import connected_components
from gridops.operators.tiles import PLACE, TILE, TILES_AT_ONCE, cells_to_tiles, unpacked
from gridops.session import new_run_dir

# Half of the eight neighbours: each pair of touching cells is met once.
ONWARD = ((0, 1), (1, -1), (1, 0), (1, 1))
TEXT_AT_ONCE = 1 << 24  # characters of drawings that a task holds at a time, or one larger drawing


def _smallest_reachable(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``nodes`` numbers the smallest one that the links ``a``-``b`` lead to."""
    root = np.arange(nodes)
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, up := root[root]):
            root = up
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return root


def _tile_groups(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The groups of touching cells within each of some tiles: (tile, begin, places).

    ``places`` lists the cells group by group, each group in row-major order; ``begin`` has where each group starts.
    """
    at = np.flatnonzero(cells)
    number = np.full((len(cells), TILE + 1, TILE + 2), -1)  # one empty row below, one empty column on each side
    number[:, :TILE, 1:-1][cells > 0] = np.arange(len(at))
    near = [number[:, dr : TILE + dr, 1 + dc : 1 + dc + TILE][cells > 0] for dr, dc in ONWARD]
    links = [(np.flatnonzero(other >= 0), other[other >= 0]) for other in near]
    root = _smallest_reachable(len(at), *(np.concatenate(x) for x in zip(*links)))
    order = np.argsort(root, kind="stable")
    begin = np.flatnonzero(np.diff(root[order], prepend=-1))
    return at[order[begin]] // TILE**2, begin, at[order] % TILE**2


def blob_parts(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, tr, tc, places): the groups of touching cells within each tile.

    ``places`` has a number for each cell, 64 times its row within the tile plus its column, in ascending order.
    """
    kept = [*keys, *PLACE]
    tiles = cells_to_tiles(cells, keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, TILES_AT_ONCE):
                some = batch.slice(first, TILES_AT_ONCE)
                tile, begin, places = _tile_groups(unpacked(some.column("rows")))
                lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(places)), pa.int32()), pa.array(places, pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.select(kept).take(pa.array(tile)).columns, lists], [*kept, "places"])

    return tiles.mapInArrow(run, T.StructType([*(tiles.schema[c] for c in kept), T.StructField("places", T.ArrayType(T.IntegerType()))]))


def _coordinates(place) -> list:
    """``r`` and ``c`` of a place in a tile."""
    return [(F.shiftleft("tr", 6) + F.shiftright(place, 6)).alias("r"), (F.shiftleft("tc", 6) + F.col(place).bitwiseAND(TILE - 1)).alias("c")]


def _links(parts: DataFrame, keys: list[str]) -> DataFrame:
    """(a, b): the numbers of parts in different tiles that touch."""
    i, j = F.shiftright("place", 6), F.col("place").bitwiseAND(TILE - 1)
    edge = parts.select(*keys, *PLACE, "part", F.explode("places").alias("place")).where(i.isin(0, TILE - 1) | j.isin(0, TILE - 1))
    edge = edge.select(*keys, *_coordinates("place"), i.alias("i"), j.alias("j"), "part")
    nothing = F.lit(None).cast("bigint")
    own = edge.select(*keys, "r", "c", F.col("part").alias("own"), nothing.alias("other"))
    steps = F.inline(F.array(*(F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr, dc in ONWARD)))
    leaves = (F.col("i") + F.col("dr") == TILE) | ~(F.col("j") + F.col("dc")).between(0, TILE - 1)
    reached = edge.select("*", steps).where(leaves).select(
        *keys, (F.col("r") + F.col("dr")).alias("r"), (F.col("c") + F.col("dc")).alias("c"), nothing.alias("own"), F.col("part").alias("other")
    )
    # A cell is reached from four others at most.
    touching = own.unionByName(reached).groupBy(*keys, "r", "c").agg(F.max("own").alias("a"), F.collect_set("other").alias("others"))
    return touching.where(F.col("a").isNotNull()).select("a", F.explode("others").alias("b")).distinct()


def _joined_parts(cells: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, tr, tc, places, blob): the groups within tiles; those of one blob share its number."""
    folder = new_run_dir(cells.sparkSession, "blobs")
    # Written, so that a part keeps its number.
    blob_parts(cells, keys).withColumn("part", F.monotonically_increasing_id()).write.parquet(f"{folder}/parts")
    parts = cells.sparkSession.read.parquet(f"{folder}/parts")
    roots = connected_components(_links(parts, keys)).withColumnRenamed("node", "part")
    # A part without links is a blob of its own.
    return parts.join(roots, "part", "left").select(*keys, *PLACE, "places", F.coalesce("root", "part").alias("blob"))


def _sized(parts: DataFrame, keys: list[str]) -> DataFrame:
    """(blob, keys, r, c, cells): each blob's first cell in row-major order and its number of cells."""
    first = parts.select("blob", *keys, F.size("places").alias("n"), F.col("places")[0].alias("place"), *PLACE)
    # The first cell of a part is the first in its tile's rows, so the smallest of them is the first of the blob.
    found = first.groupBy("blob", *keys).agg(F.min(F.struct(*_coordinates("place"))).alias("first"), F.sum("n").cast("bigint").alias("cells"))
    return found.select("blob", *keys, "first.*", "cells")


def blob_sizes(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, r, c, cells): every blob by its first cell in row-major order, with its number of cells."""
    keys = list(keys)
    return _sized(_joined_parts(cells, keys), keys).drop("blob")


def blob_cells(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, r, c, blob_r, blob_c): every cell with the first cell of its blob."""
    keys = list(keys)
    parts = _joined_parts(cells, keys)
    names = _sized(parts, keys).select("blob", F.col("r").alias("blob_r"), F.col("c").alias("blob_c"))
    return parts.join(names, "blob").select(*keys, *PLACE, F.explode("places").alias("place"), "blob_r", "blob_c").select(
        *keys, *_coordinates("place"), "blob_r", "blob_c"
    )


def _texts(begin: np.ndarray, y: np.ndarray, x: np.ndarray, height: np.ndarray, width: np.ndarray) -> pa.Array:
    """For each blob the smallest of its eight drawings; ``begin`` has where its cells start in ``y`` and ``x``."""
    owner = np.repeat(np.arange(len(begin)), np.diff(begin, append=len(y)))
    best = None
    for down, across, rows, columns in ((y, x, height, width), (x, y, width, height)):
        ends = np.cumsum(rows * (columns + 1) - 1)
        start = np.append(0, ends[:-1])
        empty = np.full(ends[-1], ord("."), np.uint8)
        line = np.repeat(np.arange(len(rows)), rows - 1)  # one for each '/', which ends every row but the last
        nth = np.arange(1, len(line) + 1) - np.repeat(np.cumsum(rows - 1) - (rows - 1), rows - 1)
        empty[start[line] + nth * (columns[line] + 1) - 1] = ord("/")
        for i in (down, rows[owner] - 1 - down):
            for j in (across, columns[owner] - 1 - across):
                text = empty.copy()
                text[start[owner] + i * (columns[owner] + 1) + j] = ord("X")
                drawn = pa.StringArray.from_buffers(len(rows), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(text))
                best = drawn if best is None else pc.min_element_wise(best, drawn)
    return best


def _drawn(parts: pa.ListArray) -> Iterator[tuple[int, int, list]]:
    """Some blobs at a time, from the parts of each: (first, last, columns r, c, cells and shape)."""
    tr, tc, places = parts.flatten().flatten()
    sizes = pc.list_value_length(places).to_numpy()
    place = places.flatten().to_numpy()
    r, c = (np.repeat(tr.to_numpy(), sizes) << 6) + (place >> 6), (np.repeat(tc.to_numpy(), sizes) << 6) + (place & (TILE - 1))
    part = np.append(0, np.cumsum(pc.list_value_length(parts).to_numpy()))
    bounds = np.append(0, np.cumsum(sizes))[part]
    begin, cells = bounds[:-1], np.diff(bounds)
    top, left = np.minimum.reduceat(r, begin), np.minimum.reduceat(c, begin)
    height, width = np.maximum.reduceat(r, begin) - top + 1, np.maximum.reduceat(c, begin) - left + 1
    y, x = r - np.repeat(top, cells), c - np.repeat(left, cells)
    first = left + np.minimum.reduceat(np.where(y == 0, x, np.repeat(width, cells)), begin)
    turn = np.cumsum(height * (width + 1)) // TEXT_AT_ONCE
    cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1), len(begin)]
    for a, b in pairwise(cuts):
        own = slice(bounds[a], bounds[b])
        shape = _texts(begin[a:b] - bounds[a], y[own], x[own], height[a:b], width[a:b])
        yield a, b, [*map(pa.array, (top[a:b], first[a:b], cells[a:b])), shape]


def blob_shapes(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, r, c, cells, shape): every blob drawn in the one way that all its rotations and mirror images share.

    A drawing has the rows of the blob's smallest enclosing rectangle, 'X' for its cells and '.' for all else, joined
    by '/'. Of the eight drawings the smallest text is taken. A task draws many blobs at a time, straight from their
    parts, so cells are never rows of their own.
    """
    keys = list(keys)
    whole = _joined_parts(cells, keys).groupBy(*keys, "blob").agg(F.collect_list(F.struct(*PLACE, "places")).alias("parts"))
    numbers = [T.StructField(name, T.LongType()) for name in ("r", "c", "cells")]
    schema = T.StructType([*(whole.schema[k] for k in keys), *numbers, T.StructField("shape", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for a, b, columns in _drawn(batch.column("parts")):
                    yield pa.RecordBatch.from_arrays([*batch.select(keys).slice(a, b - a).columns, *columns], schema.names)

    return whole.mapInArrow(run, schema)
