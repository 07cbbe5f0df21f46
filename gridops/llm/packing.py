"""Best-fit packing of tokenised documents into fixed-length sequences by a grouping genetic algorithm.

Pieces are dealt at random into cells of about ``CELL`` pieces, and every cell is packed by two
islands, which are separate tasks. An island's solutions are lists of bins. Crossover injects the
well-filled bins of one solution whole into another, drops the other's bins that hold an injected
piece (so none is there twice), and puts the displaced pieces back by best fit, longest first. Then
each island's best solution migrates: one more task for each cell crosses the elites and keeps the
best result. A task never holds more than one cell, whatever the size of the corpus.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridops.llm.batches import slices, texts_of
from gridops.llm.byte_bpe import encoder_for
from gridops.session import workspace

CELL, ISLANDS = 8192, 2
Bins = list[list[int]]  # pieces by number, a list for each bin


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids_crc32`` of every document's ids with ``end_id`` behind them.

    Only documents of more than ``capacity`` tokens are cut, from their end, so only piece 0 may be
    shorter. A null or empty text is ``end_id`` alone. Repeated rows are packed as often as they occur.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, 1):
            rows = []
            for row, ids in enumerate(encoder.encode(texts_of(batch, 1))):
                ids += end
                total = len(ids) // 4
                first = total % capacity or capacity
                for piece, start in enumerate([0, *range(first, total, capacity)]):
                    length = capacity if piece else min(first, total)
                    rows.append((row, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            row, *columns = (np.array(c, np.int64) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], ["key", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("key", key)


def best_fit(bins: Bins, pieces: Iterable[int], lengths: list[int], capacity: int) -> Bins:
    """Put each piece, longest first, into the bin that it fills best; open a bin where none has room."""
    free = sorted((room, i) for i, b in enumerate(bins) if (room := capacity - sum(lengths[p] for p in b)))
    for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
        at = bisect_left(free, (lengths[piece], -1))
        if at == len(free):
            room, i = capacity, len(bins)
            bins.append([])
        else:
            room, i = free.pop(at)
        bins[i].append(piece)
        if room > lengths[piece]:
            insort(free, (room - lengths[piece], i))
    return bins


def cross(giver: Bins, taker: Bins, lengths: list[int], capacity: int, rng: np.random.Generator) -> Bins:
    """Inject a random share of the giver's well-filled bins into the taker."""
    fills = np.array([sum(lengths[p] for p in b) for b in giver])
    good = np.flatnonzero(fills >= np.median(fills))
    given = [list(giver[i]) for i in good[rng.random(len(good)) < rng.uniform(0.2, 0.8)]]
    there = {p for b in given for p in b}
    clean = [list(b) for b in taker if there.isdisjoint(b)]
    displaced = [p for b in taker if not there.isdisjoint(b) for p in b if p not in there]
    return best_fit(given + clean, displaced, lengths, capacity)


def evolve(lengths: list[int], capacity: int, population: list[Bins], generations: int, rng: np.random.Generator) -> Bins:
    """The best solution after some generations; fewest bins first, then the emptiest last bins."""

    def cost(bins: Bins) -> tuple[int, int]:
        return len(bins), -sum(sum(lengths[p] for p in b) ** 2 for b in bins)

    fewest = -(-sum(lengths) // capacity)
    ranked = sorted(((cost(b), i, b) for i, b in enumerate(population)), key=lambda x: x[:2])
    for turn in range(generations):
        if ranked[0][0][0] == fewest or len(ranked) < 2:
            break
        giver, taker = rng.choice(len(ranked), 2, replace=False)
        child = cross(ranked[giver][2], ranked[taker][2], lengths, capacity, rng)
        ranked = sorted([*ranked[:-1], min((cost(child), len(population) + turn, child), ranked[-1], key=lambda x: x[:2])], key=lambda x: x[:2])
    return ranked[0][2]


def _settle(lengths: list[int], capacity: int, seed: int) -> Bins:
    """One island: solutions by best fit, from different starting bins, and their descendants."""
    rng = np.random.default_rng(seed)
    population = [best_fit([], range(len(lengths)), lengths, capacity)]
    for _ in range(3):
        seeds = rng.permutation(len(lengths))[: len(lengths) // 8].tolist()
        first = best_fit([], seeds, lengths, capacity)
        population.append(best_fit(first, set(range(len(lengths))).difference(seeds), lengths, capacity))
    return evolve(lengths, capacity, population, 6, rng)


def _numbers(bins: Bins, size: int) -> np.ndarray:
    found = np.empty(size, np.int64)
    for i, b in enumerate(bins):
        found[b] = i
    return found


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Append ``sequence_id`` and ``offset`` to rows that hold ``length`` (1 to ``capacity``).

    The offsets of a sequence leave no gap. The packing depends only on the rows' order numbers, so a
    retried task repeats it. An empty table stays empty.
    """
    workspace(pieces.sparkSession)
    # The numbers must not change between the two groupings, so they are stored.
    numbered = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    short = numbered.where(F.col("length") < capacity)
    cells = max(1, -(-short.count() // CELL))
    dealt = short.withColumn("_cell", F.pmod(F.xxhash64("_row"), F.lit(cells))).withColumn("_island", F.explode(F.array(*map(F.lit, range(ISLANDS)))))

    def island(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_row")
        bins = _settle(rows["length"].tolist(), capacity, int(rows["_island"].iloc[0]))
        return rows.assign(_bin=_numbers(bins, len(rows)))

    def migrate(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_island", "_row"])
        elites = [[g.tolist() for g in np.split(np.argsort(b, kind="stable"), np.cumsum(np.bincount(b))[:-1])] for b in (x["_bin"].to_numpy() for _, x in rows.groupby("_island"))]
        rows = rows[rows["_island"] == 0]
        lengths = rows["length"].tolist()
        bins = _numbers(evolve(lengths, capacity, elites, 4, np.random.default_rng(ISLANDS)), len(rows))
        before = rows["length"].groupby(bins).cumsum() - rows["length"]
        return rows.assign(sequence_id=rows["_cell"] * (CELL * 16) + bins, offset=before)[[*names, "sequence_id", "offset"]]

    names = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    settled = dealt.groupBy("_cell", "_island").applyInPandas(island, f"{fields}, _row long, _cell long, _island int, _bin long")
    packed = settled.groupBy("_cell").applyInPandas(migrate, f"{fields}, sequence_id long, offset long")
    full = numbered.where(F.col("length") >= capacity).select(*names, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return packed.unionByName(full)
