"""Grids cut into square tiles, and many passes over them for one shuffle.

A tile covers 64 x 64 coordinates and is one row: its place (``tr``, ``tc``: the coordinates without their
last six bits) and ``rows``, 64 numbers of 64 bits, one bit for each cell. Before a run of passes every tile
receives what its neighbours hold. The border of ``HALO`` cells around it is then enough for as many passes,
since a cell's influence moves by one cell a pass. Spark deals the tiles out; a task works on arrays of some
hundred tiles at a time. Only tiles with cells, and their neighbours, exist, so the cost follows the cells.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridops.functions.bounds import BOUND_COLUMNS
from gridops.functions.rules import RULE_COLUMNS

TILE = 64
HALO = 16
SIDE = TILE + 2 * HALO
TILES_AT_ONCE = 128
PLACE = ("tr", "tc")
COUNTS = ("active", "born", "died", "matched")
NEVER_FILLS = 9  # no cell has nine neighbours


# ----------------------------------------------------------------------
# Between cells and tiles


def tile_of(coordinate: str | Column) -> Column:
    """The tile row or column that a coordinate lies in."""
    return F.shiftright(coordinate, 6)


def cells_to_tiles(cells: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, tr, tc, rows) from cells (keys, r, c); repeated cells count once."""
    place = [*keys, *PLACE]
    bit = F.expr("shiftleft(1L, CAST(c & 63 AS INT))")
    lines = cells.select(*keys, tile_of("r").alias("tr"), tile_of("c").alias("tc"), F.col("r").bitwiseAND(63).cast("int").alias("i"), bit.alias("bits"))
    lines = lines.groupBy(*place, "i").agg(F.bit_or("bits").alias("bits"))
    found = lines.groupBy(*place).agg(F.map_from_entries(F.collect_list(F.struct("i", "bits"))).alias("found"))
    rows = F.transform(F.sequence(F.lit(0), F.lit(TILE - 1)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0).cast("bigint")))
    return found.select(*place, rows.alias("rows"))


def tile_lines(tiles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """(carry, tr, tc, i, bits): the rows of tiles that hold cells."""
    return tiles.select(*carry, *PLACE, F.posexplode("rows").alias("i", "bits")).where("bits <> 0")


def lines_to_cells(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """(carry, r, c) for every bit that is set in some rows of tiles."""
    bits = lines.select("*", F.explode(F.sequence(F.lit(0), F.lit(TILE - 1))).alias("j")).where("getbit(bits, j) = 1")
    return bits.select(*carry, (F.shiftleft("tr", 6) + F.col("i")).alias("r"), (F.shiftleft("tc", 6) + F.col("j")).alias("c"))


def tiles_to_cells(tiles: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """(carry, r, c) for every cell of the tiles."""
    return lines_to_cells(tile_lines(tiles, carry), carry)


def count_cells(rows: Column) -> Column:
    """How many cells the rows of a tile hold."""
    return F.aggregate(rows, F.lit(0), lambda total, bits: total + F.bit_count(bits))


# ----------------------------------------------------------------------
# Passes


def _sent(tiles: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Every tile for itself and the eight around it: ``tr``, ``tc`` name the receiver, ``dr``, ``dc`` where the sender lies from there."""
    steps = F.array(*(F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc")) for dr in (-1, 0, 1) for dc in (-1, 0, 1)))
    return tiles.select(*carry, *PLACE, "rows", F.inline(steps)).withColumns({"tr": F.col("tr") - F.col("dr"), "tc": F.col("tc") - F.col("dc")})


def _received(sent: DataFrame, carry: Sequence[str]) -> DataFrame:
    return sent.groupBy(*carry, *PLACE).agg(F.collect_list(F.struct("dr", "dc", "rows")).alias("near"))


def surroundings(tiles: DataFrame, carry: Sequence[str]) -> DataFrame:
    """(carry, tr, tc, near): every tile that cells can reach, with all tiles around it that hold some.

    ``carry`` names the keys and what is fixed for each grid; its bounds must be among it. Tiles outside them are left out.
    """
    inside = F.col("tr").between(tile_of("r_min"), tile_of("r_max")) & F.col("tc").between(tile_of("c_min"), tile_of("c_max"))
    return _received(_sent(tiles, carry).where(inside), carry)


def tile_neighbour_counts(tiles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys, r, c, n) for every coordinate next to a cell, without any bounds."""
    kept = [*keys, *PLACE]
    # A neighbour needs a tile only if a cell lies in the row, column or corner that faces it.
    facing_row = F.when(F.col("dr") == 1, F.col("rows")[0]).when(F.col("dr") == -1, F.col("rows")[TILE - 1])
    facing_row = facing_row.otherwise(F.aggregate("rows", F.lit(0).cast("bigint"), lambda found, bits: found.bitwiseOR(bits)))
    facing_column = F.expr("CASE dc WHEN 1 THEN 1L WHEN -1 THEN shiftleft(1L, 63) ELSE -1L END")
    near = _received(_sent(tiles, keys).where(facing_row.bitwiseAND(facing_column) != 0), keys)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TILES_AT_ONCE):
                part = batch.slice(at, TILES_AT_ONCE)
                n = neighbour_sums(_joined_tiles(part.column("near")))[:, HALO:-HALO, HALO:-HALO].reshape(part.num_rows, -1)
                tile, place = np.nonzero(n)
                ends = np.concatenate([[0], np.cumsum(np.bincount(tile, minlength=part.num_rows))])
                found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(place * 16 + n[tile, place], pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.select(kept).columns, found], [*kept, "found"])

    schema = T.StructType([*(near.schema[c] for c in kept), T.StructField("found", T.ArrayType(T.IntegerType()))])
    found = near.mapInArrow(run, schema).select(*kept, F.explode("found").alias("x"))
    return found.select(
        *keys,
        (F.shiftleft("tr", 6) + F.shiftright("x", 10)).alias("r"),
        (F.shiftleft("tc", 6) + F.shiftright("x", 4).bitwiseAND(TILE - 1)).alias("c"),
        F.col("x").bitwiseAND(15).cast("bigint").alias("n"),
    )


def tile_passes(near: DataFrame, carry: Sequence[str], first: int, last: int, every_state: bool = True) -> DataFrame:
    """(carry, tr, tc, pass_no, active, born, died, matched, rows) for passes ``first``..``last``, at most ``HALO`` of them.

    ``near`` comes from ``surroundings`` and has each grid's bounds and rule. With a column ``passes`` a grid stops
    after so many. ``matched`` counts the active cells that a column ``drawn`` (rows of a tile) holds. Tiles that stay
    empty have no row. Without ``every_state`` only the last pass keeps its ``rows``; they are empty for the others.
    """
    if not first <= last < first + HALO:
        raise ValueError(f"from 1 to {HALO} passes can run at once")
    kept = [*carry, *PLACE]
    fields = [near.schema[c] for c in kept] + [T.StructField(c, T.IntegerType()) for c in ("pass_no", *COUNTS)]
    schema = T.StructType([*fields, T.StructField("rows", T.ArrayType(T.LongType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.full(batch.num_rows, last)
            if "passes" in batch.schema.names:
                ends = np.minimum(ends, batch.column("passes").to_numpy(zero_copy_only=False))
            order = np.argsort(ends, kind="stable")  # tiles that stop early run together
            for at in range(0, len(order), TILES_AT_ONCE):
                chosen = order[at : at + TILES_AT_ONCE]
                yield _run_tiles(batch.take(pa.array(chosen)), kept, ends[chosen], first, last, every_state)

    return near.mapInArrow(run, schema)


def _joined_tiles(near: pa.ListArray) -> np.ndarray:
    """Each tile with its border, one byte a cell."""
    parts = {-1: (slice(0, HALO), slice(TILE - HALO, TILE)), 0: (slice(HALO, HALO + TILE), slice(0, TILE)), 1: (slice(HALO + TILE, SIDE), slice(0, HALO))}
    owner = np.repeat(np.arange(len(near)), pc.list_value_length(near).to_numpy())
    dr, dc, rows = near.flatten().flatten()
    cells = unpacked(rows)
    joined = np.zeros((len(near), SIDE, SIDE), np.uint8)
    for y, (to_r, from_r) in parts.items():
        for x, (to_c, from_c) in parts.items():
            chosen = (dr.to_numpy() == y) & (dc.to_numpy() == x)
            joined[owner[chosen], to_r, to_c] = cells[chosen, from_r, from_c]
    return joined


def _bits(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, TILE)


def unpacked(rows: pa.ListArray) -> np.ndarray:
    """Tiles with one byte a cell, from their rows."""
    return np.unpackbits(_bits(rows).view(np.uint8).reshape(-1, TILE, 8), axis=2, bitorder="little")


def _within(low: np.ndarray, high: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Which of a tile's ``SIDE`` rows or columns lie from ``low`` to ``high``; far bounds are drawn near, so nothing overflows."""
    local = lambda bound: (np.clip((bound >> 6) - tile, -2, 2) * TILE + (bound & (TILE - 1)))[:, None]
    places = np.arange(-HALO, TILE + HALO)
    return (places >= local(low)) & (places <= local(high))


def neighbour_sums(cells: np.ndarray) -> np.ndarray:
    """The number of active neighbours of every cell. Rows and tiles run into each other at the outermost border, whose counts are wrong."""
    flat = cells.reshape(-1)
    across = flat.copy()
    across[1:] += flat[:-1]
    across[:-1] += flat[1:]
    sums = across - flat
    sums[SIDE:] += across[:-SIDE]
    sums[:-SIDE] += across[SIDE:]
    return sums.reshape(cells.shape)


def _run_tiles(batch: pa.RecordBatch, kept: list[str], ends: np.ndarray, first: int, last: int, every_state: bool) -> pa.RecordBatch:
    column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
    rule = {c: pc.fill_null(batch.column(c), NEVER_FILLS).to_numpy().astype(np.uint8)[:, None] for c in RULE_COLUMNS}
    r_min, r_max, c_min, c_max = (column(c) for c in BOUND_COLUMNS)
    inside = (_within(r_min, r_max, column("tr"))[:, :, None] & _within(c_min, c_max, column("tc"))[:, None, :]).reshape(len(ends), -1).view(np.uint8)
    state = _joined_tiles(batch.column("near")).reshape(len(ends), -1) & inside
    drawn = _bits(pc.fill_null(batch.column("drawn"), [0] * TILE)) if "drawn" in batch.schema.names else None
    core = lambda s: np.packbits(s.reshape(-1, SIDE, SIDE)[:, HALO:-HALO, HALO:-HALO], axis=2, bitorder="little").view("<i8")[:, :, 0]
    count = lambda bits: np.bitwise_count(bits.view(np.uint64)).sum(axis=1, dtype=np.int32)  # of signed numbers it takes the absolute value
    before, found = core(state), []
    for p in range(first, min(last, int(ends.max())) + 1):
        n = neighbour_sums(state)
        # Unsigned numbers below the range wrap round to large ones.
        keeps = (n - rule["keep_lo"] <= rule["keep_hi"] - rule["keep_lo"]).view(np.uint8)
        fills = (n - rule["fill_lo"] <= rule["fill_hi"] - rule["fill_lo"]).view(np.uint8)
        state = (fills ^ ((fills ^ keeps) & state)) & inside
        after = core(state)
        counts = [count(after), count(after & ~before), count(before & ~after), count(after & drawn) if drawn is not None else np.zeros(len(ends), np.int32)]
        at = np.flatnonzero((p <= ends) & ((counts[0] > 0) | (counts[2] > 0)))
        found.append((at, np.full(len(at), p, np.int32), *(c[at] for c in counts), after[at] if every_state or p == last else after[:0]))
        before = after
    if not found:
        found = [(np.zeros(0, np.int64), *(np.zeros(0, np.int32) for _ in range(1 + len(COUNTS))), before[:0])]
    at, *numbers = (np.concatenate(x) for x in list(zip(*found))[:-1])
    lengths = np.concatenate([np.full(len(x[0]), TILE if len(x[-1]) else 0) for x in found])
    rows = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), np.concatenate([x[-1] for x in found]).reshape(-1))
    same = batch.select(kept).take(pa.array(at))
    return pa.RecordBatch.from_arrays([*same.columns, *map(pa.array, numbers), rows], [*kept, "pass_no", *COUNTS, "rows"])
