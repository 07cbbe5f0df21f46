"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

A fingerprint has a bit set where more than half of the text's shingle hashes have it. Two
documents are linked if their fingerprints differ in at most ``radius`` bits, and components
of links are classes of near copies.

Finding the links. Cut 64 bits into ``radius + 2`` blocks: fingerprints within the radius agree
on two blocks at least. So every distinct fingerprint goes to one shard for each pair of blocks,
and each shard gets a BK-tree: a node's children are keyed by their Hamming distance to it, and
a search follows only the edges within the radius of the distance that it measured. Every pair
within the radius meets in a shard, so no link is lost. A shard of very many fingerprints (a
large group of near copies) is cut into parts; each part's tree is searched by every part, in
tasks of bounded size. A task returns a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridops.llm.batches import slices
from gridops.llm.components import connected_components
from gridops.session import workspace

PART = 4096  # fingerprints in one tree of a large shard
_PAIRS = 1 << 21  # pairs of search and node that are looked at together


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The 64-bit SimHash of a text, unsigned; 0 if it has no word.

    Words are what ASCII white space separates, A-Z in lower case; a shingle is ``words`` of them
    joined by one space, or all of them if there are fewer. Repeated shingles count each time.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[words - 1 :].tolist() or [len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        set_bits += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """``key`` and ``fp`` (the fingerprint's bits as a signed long) for every row of ``docs``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            values = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "fp": pa.array(values.view(np.int64))})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, fp long").withColumnRenamed("key", key)


class BkForest:
    """One BK-tree for each value of ``tree`` (integers from 0), all built and searched level by level."""

    def __init__(self, values: np.ndarray, tree: np.ndarray):
        order = np.argsort(tree, kind="stable")
        self.values, group = values[order], tree[order].astype(np.int64)
        nodes, edges, left, top = [], [], np.arange(len(order)), True
        while len(left):
            first = np.r_[True, group[1:] != group[:-1]]
            node = left[first][np.cumsum(first) - 1]  # the first of each group becomes the node
            if top:
                self.trees, self.root_nodes, top = group[first], left[first], False
            else:
                edges.append(group[first])
                nodes.append(left[first])
            left, node = left[~first], node[~first]
            group = node * 65 + np.bitwise_count(self.values[left] ^ self.values[node])
            order = np.argsort(group, kind="stable")
            left, group = left[order], group[order]
        edge = np.concatenate([np.empty(0, np.int64), *edges])
        order = np.argsort(edge)
        self.edges, self.children = edge[order], np.concatenate([np.empty(0, np.int64), *nodes])[order]

    def search(self, queries: np.ndarray, tree: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (index of the query, value found) within ``radius``; queries look only at their own ``tree``."""
        at = np.searchsorted(self.trees, tree)
        known = (at < len(self.trees)) & (self.trees[np.minimum(at, len(self.trees) - 1)] == tree)
        stack = [(np.flatnonzero(known), self.root_nodes[at[known]])]
        while stack:
            query, node = stack.pop()
            if len(query) > _PAIRS:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            yield query[near], self.values[node[near]]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0), "left")
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
            width = high - low
            if total := int(width.sum()):
                child = np.repeat(low - np.cumsum(width) + width, width) + np.arange(total)
                stack.append((np.repeat(query, width), self.children[child]))


def _union(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of ``a[i]`` and ``b[i]``; ``parent`` maps every item to its class's smallest item."""
    while len(a):
        a, b = parent[a], parent[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, jumped := parent[parent]):
            parent = jumped
    return parent


def _links(batches: Iterable[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows of whole shards, sorted by shard, to a spanning forest of the links within them."""
    kept: list[pa.RecordBatch] = []

    def found(table: pa.Table) -> pa.RecordBatch:
        shard = np.unique(np.stack([table["shard"].to_numpy(), table["cell"].to_numpy()]), axis=1, return_inverse=True)[1].ravel()
        values, member = table["fp"].to_numpy().view(np.uint64), table["member"].to_numpy()
        busy = np.bincount(shard)[shard] > 1
        shard, values, member = shard[busy], values[busy], member[busy]
        distinct, index = np.unique(values, return_inverse=True)
        parent = np.arange(len(distinct))
        if len(distinct):
            for query, other in BkForest(values[member], shard[member]).search(values, shard, radius):
                parent = _union(parent, index[query], np.searchsorted(distinct, other))
        joined = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.RecordBatch.from_pydict({"a": pa.array(distinct[joined].view(np.int64)), "b": pa.array(distinct[parent[joined]].view(np.int64))})

    for batch in batches:
        kept.append(batch)
        if sum(b.num_rows for b in kept) >= 1 << 17:
            table = pa.Table.from_batches(kept)
            shard, cell = table["shard"].to_numpy(), table["cell"].to_numpy()
            whole = np.flatnonzero((shard != shard[-1]) | (cell != cell[-1]))
            if len(whole):  # the last shard may go on in the next batch
                end = int(whole[-1]) + 1
                yield found(table.slice(0, end))
                kept = table.slice(end).to_batches()
    if kept:
        yield found(pa.Table.from_batches(kept))


def near_links(distinct: DataFrame, radius: int = 4) -> DataFrame:
    """Edges ``a``, ``b`` whose components are those of all pairs of ``fp`` within ``radius`` bits."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    bits = lambda i: F.shiftrightunsigned("fp", cuts[i]).bitwiseAND(F.lit((1 << (cuts[i + 1] - cuts[i])) - 1))
    shards = [F.lit(n << 40) + F.shiftleft(bits(i), 20) + bits(j) for n, (i, j) in enumerate(combinations(range(blocks), 2))]
    rows = distinct.select("fp", F.explode(F.array(*shards)).alias("shard"))
    large = rows.groupBy("shard").count().where(F.col("count") > PART).select("shard", F.ceil(F.col("count") / PART).alias("parts")).checkpoint()
    if large.isEmpty():
        rows = rows.select("shard", F.lit(0).alias("cell"), F.lit(True).alias("member"), "fp")
    else:
        rows = rows.join(large, "shard", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
        own = F.pmod(F.xxhash64("fp"), "parts")
        rows = rows.select("shard", "fp", "parts", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other"))
        tree = F.least("own", "other")
        rows = rows.select("shard", (tree * F.col("parts") + F.greatest("own", "other")).cast("int").alias("cell"), (F.col("own") == tree).alias("member"), "fp")
    return rows.repartition("shard", "cell").sortWithinPartitions("shard", "cell").mapInArrow(lambda batches: _links(batches, radius), "a long, b long")


def _join_classes(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """Join each row to the one row of ``classes`` with its ``key``; both are stored tables.

    A group of copies may hold a third of all rows. Fewer than a thousand keys can hold more than a
    thousandth of the rows each, so their classes are broadcast and the rows stay where they are.
    """
    busy = F.broadcast(rows.groupBy(key).count().where(F.col("count") * 1000 > rows.count()).select(key).checkpoint())
    large = rows.join(F.broadcast(classes.join(busy, key, "left_semi")), key)
    return large.union(rows.join(busy, key, "left_anti").join(classes, key))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``key``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key that links lead to, the row's own included; null if every
    such key is null. Texts without words (null, empty) have fingerprint zero and are linked like
    any other. Repeated rows stay, with equal results. Other columns are not read.
    """
    workspace(docs.sparkSession)
    marked = fingerprints(docs, key, text, words).withColumnRenamed(key, "key").checkpoint()
    classes = marked.groupBy("fp").agg(F.min("key").alias("least")).checkpoint()
    roots = connected_components(near_links(classes.select("fp"), radius)).withColumnRenamed("node", "fp")
    joined = classes.join(roots, "fp").checkpoint()
    least = joined.groupBy("root").agg(F.min("least").alias("component_id")).checkpoint()
    linked = _join_classes(joined, least, "root").select("fp", "component_id")
    known = classes.join(linked, "fp", "left").select("fp", F.coalesce("component_id", "least").alias("component_id")).checkpoint()
    return _join_classes(marked, known, "fp").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each class of near copies, the one with the smallest key.

    Rows are told apart by key and text, so different texts that share a key, or have none, are different
    documents. A row without a key stays only if no near copy has one. Texts without words are one class.
    """
    own = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.xxhash64(text).alias("hash"))
    classes = near_duplicates(docs.select(own.alias("own"), F.col(text).alias("text")), "own", "text", words, radius)
    copies = classes.where(F.col("own") != F.col("component_id")).select("own").distinct()
    rows = docs.select(own.alias("own"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(copies, "own", "left_anti").dropDuplicates(["own"]).select("row.*")
