"""Exact top-k search over vectors with multi-resolution segment statistics.

Vectors are cut into segments, and each segment is described by its mean and deviation. They bound the
squared distance from below, and so the inner product from above: over a segment of length L,
``|q - x|^2 >= L * ((mean_q - mean_x)^2 + (dev_q - dev_x)^2)``. The bounds are looked at coarse to
fine; only rows that could still enter a query's best k are compared component by component.

Queries are taken in blocks of bounded size, which are sent to all tasks; rows are read where they lie
and never shuffled. Each task returns at most k rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridops.session import workspace

QUERY_BLOCK = 4096
PAIRS = 1 << 20  # of query and row that are looked at together
SCALE = 1024


def whole_vector(vector: str) -> Column:
    """floor(1024 * x) of every component; null if the vector or a component is null, or a component is not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(F.col(vector).isNotNull() & ~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of ``segments`` parts, scaled so that their products bound inner products from above."""
    cuts = np.linspace(0, vectors.shape[1], segments + 1).astype(int)
    parts = [vectors[:, a:b] for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([np.stack([p.mean(1) * p.shape[1] ** 0.5, p.std(1) * p.shape[1] ** 0.5], 1) for p in parts], 1)


def resolutions(size: int) -> list[int]:
    """1, 4, 16 ... segments, up to a quarter of the components."""
    return [4**i for i in range(10) if 4**i <= max(1, size // 4)]


class Best:
    """The best k rows of every query so far: highest score first, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.rows = k, np.empty((3, 0), np.int64)  # query, score, id
        self.least = np.full(queries, -np.inf)  # a row below this score can't enter

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([self.rows, np.stack([query, score, ids])], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        place = np.arange(rows.shape[1]) - first
        self.rows = rows[:, place < self.k]
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = last[1]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Look at a block of rows for all queries; a query's own row (same id) is left out."""
    left = query_ids[:, None] != ids[None, :]
    for segments in resolutions(vectors.shape[1]) if vectors.shape[1] else []:
        bound = segment_statistics(queries, segments) @ segment_statistics(vectors, segments).T
        left &= bound + 1e-6 * np.abs(bound) + 1 >= best.least[:, None]  # rounding must not lose a row
        some = left.any(axis=0)
        vectors, ids, left = vectors[some], ids[some], left[:, some]
    query, row = np.nonzero(left)
    if not len(query):
        return
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    kind = np.float64 if most < 2**53 else np.int64  # both exact; floating point is faster
    score = (queries.astype(kind) @ vectors.astype(kind).T)[query, row].astype(np.int64)
    enters = score >= best.least[query]
    best.add(query[enters], score[enters], ids[row[enters]])


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score``: each query's ``k`` highest inner products.

    Components are whole numbers (see ``whole_vector``), so scores are exact as long as they fit 64 bits.
    Candidates are all other rows with as many components as the query; ties go to the smaller key.
    Vectors that are null or hold null or non-finite components, and rows without a key, take no part.
    A repeated query counts once, a repeated row as often as it occurs.
    """
    spark = vectors.sparkSession
    workspace(spark)
    rows = vectors.select(F.col(key).cast("long").alias("id"), whole_vector(vector).alias("v"), is_query.alias("is_query")).where("id is not null and v is not null")
    queries = rows.where("is_query").select("id", "v").distinct().checkpoint()
    blocks = -(-queries.count() // (QUERY_BLOCK // 2))  # hashed blocks are about half full
    found = []
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)) == block).toPandas()
        by_size = {n: (g["id"].to_numpy(), np.stack(g["v"]).astype(np.int64).reshape(len(g), n)) for n, g in asked.groupby(asked["v"].map(len))}

        def run(batches: Iterable[pa.RecordBatch], by_size=by_size) -> Iterator[pa.RecordBatch]:
            best = {n: Best(len(ids), k) for n, (ids, _) in by_size.items()}
            for batch in batches:
                ids, lists = batch.column(0).to_numpy(), batch.column(1)
                sizes, values = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
                ends = np.cumsum(sizes)
                for n in set(sizes.tolist()) & best.keys():
                    query_ids, asked = by_size[n]
                    same, step = np.flatnonzero(sizes == n), max(1, PAIRS // len(asked))
                    for at in range(0, len(same), step):
                        part = same[at : at + step]
                        search_block(asked, query_ids, values[(ends[part] - n)[:, None] + np.arange(n)], ids[part], best[n])
            for n, b in best.items():
                yield pa.RecordBatch.from_pydict({"query_id": by_size[n][0][b.rows[0]], "id": b.rows[2], "score": b.rows[1]})

        found.append(rows.select("id", "v").mapInArrow(run, "query_id long, id long, score long").checkpoint())
    empty = spark.createDataFrame([], "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, found, empty).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")
