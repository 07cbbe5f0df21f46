"""Blobs and their shapes against a flood fill in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from brute import OFFSETS
from comparisons import data_root

from gridops.operators import blobs as operators
from gridops.operators.blobs import blob_cells, blob_shapes, blob_sizes
from gridops.operators.components import connected_components
from gridops.plans import blobs, boards
from gridops.plans.marks import board_cells


def flood(cells: set) -> list[set]:
    """The groups of cells that touch, corners included; cells are (key, r, c)."""
    left, groups = set(cells), []
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            k, r, c = todo.pop()
            group.add((k, r, c))
            near = {(k, r + dr, c + dc) for dr, dc in OFFSETS} & left
            left -= near
            todo += near
        groups.append(group)
    return groups


def drawing(group: set) -> str:
    """The smallest of the eight ways to draw a group."""
    points = [(r, c) for _, r, c in group]
    texts = []
    for _ in range(4):
        points = [(c, -r) for r, c in points]
        for side in (1, -1):
            turned = {(r, side * c) for r, c in points}
            rows, columns = [r for r, _ in turned], [c for _, c in turned]
            texts.append("/".join("".join(".X"[(r, c) in turned] for c in range(min(columns), max(columns) + 1)) for r in range(min(rows), max(rows) + 1)))
    return min(texts)


def snake(height: int, width: int) -> set:
    """One long winding line of cells: full rows joined at alternating ends."""
    cells = {(7, r, c) for r in range(0, height, 2) for c in range(width)}
    return cells | {(7, r, width - 1 if r % 4 == 1 else 0) for r in range(1, height - 1, 2)}


def _frame(spark, cells):
    return spark.createDataFrame(sorted(cells), "k long, r long, c long")


def test_blobs_and_shapes_equal_a_flood_fill(spark):
    rng = random.Random(3)
    cells = {(k, rng.randint(-9, 9), rng.randint(-9, 9)) for k in range(3) for _ in range(60 + 60 * k)} | snake(41, 12)
    groups = flood(cells)
    expected = sorted((*min(g), len(g)) for g in groups)
    assert sorted(map(tuple, blob_sizes(_frame(spark, cells), ["k"]).collect())) == expected
    assert expected[-1][:3] == (7, 0, 0) and expected[-1][3] == len(snake(41, 12))
    shapes = sorted((*min(g), len(g), drawing(g)) for g in groups)
    assert sorted(map(tuple, blob_shapes(_frame(spark, cells), ["k"]).collect())) == shapes
    first = sorted((*cell, *min(g)[1:]) for g in groups for cell in g)
    assert sorted(map(tuple, blob_cells(_frame(spark, cells), ["k"]).collect())) == first


def test_shapes_are_drawn_without_a_row_for_each_cell(spark):
    plan = blob_shapes(_frame(spark, snake(9, 70)), ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Window" not in plan


def test_shapes_are_drawn_some_at_a_time(monkeypatch):
    # A line across the corner where four tiles meet, one cell, and a hook far from the origin.
    blobs = [[(0, 0, [4031, 4095]), (1, 1, [0])], [(0, 0, [5])], [(-3, 2**40, [0, 1, 64, 128])]]
    part = pa.struct([("tr", pa.int64()), ("tc", pa.int64()), ("places", pa.list_(pa.int32()))])
    parts = pa.array(blobs, pa.list_(part))
    groups = [{(0, 64 * tr + p // 64, 64 * tc + p % 64) for tr, tc, places in blob for p in places} for blob in blobs]
    expected = [(*min(g)[1:], len(g), drawing(g)) for g in groups]
    for at_once, turns in ((operators.TEXT_AT_ONCE, 1), (1, 3)):
        monkeypatch.setattr(operators, "TEXT_AT_ONCE", at_once)
        drawn = [list(zip(*(c.to_pylist() for c in columns))) for _, _, columns in operators._drawn(parts)]
        assert len(drawn) == turns and sum(drawn, []) == expected


def test_only_groups_at_the_edge_of_a_tile_are_linked(spark, monkeypatch):
    links = []
    monkeypatch.setattr(operators, "connected_components", lambda edges: links.append(edges.count()) or connected_components(edges))
    rng = random.Random(5)
    cells = {(1, rng.randint(-100, 100), rng.randint(-100, 100)) for _ in range(12_000)} | {(2, r, c) for r in range(1, 63) for c in range(1, 63)}
    assert sorted(map(tuple, blob_sizes(_frame(spark, cells), ["k"]).collect())) == sorted((*min(g), len(g)) for g in flood(cells))
    along_edges = sum(k == 1 and (r % 64 in (0, 63) or c % 64 in (0, 63)) for k, r, c in cells)
    assert 0 < links[0] < along_edges


def test_blobs_without_keys_or_cells(spark):
    one = _frame(spark, {(1, 0, 0), (1, 1, 1), (1, 5, 5)}).drop("k")
    assert sorted(map(tuple, blob_sizes(one).collect())) == [(0, 0, 2), (5, 5, 1)]
    assert blob_sizes(one.limit(0)).collect() == [] and blob_shapes(one.limit(0)).collect() == []


def test_long_chain_is_one_component(spark):
    chain = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    labels = connected_components(chain).collect()
    assert len(labels) == 3001 and len({r.root for r in labels}) == 1


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_board_groups_and_census(spark, name):
    path = str(data_root() / name)
    groups = flood({tuple(r) for r in board_cells(spark, path).collect()})
    assert sorted(map(tuple, blobs.board_blobs(spark, path).collect())) == sorted((*min(g), len(g)) for g in groups)
    left = flood({tuple(r) for r in boards.board_reference_ten(spark, path).collect()})
    shapes, where = Counter(), defaultdict(set)
    for g in left:
        shapes[drawing(g), len(g)] += 1
        where[drawing(g)].add(min(g)[0])
    expected = sorted((shape, size, n, len(where[shape])) for (shape, size), n in shapes.items())
    assert sorted(map(tuple, blobs.shape_census(spark, path).collect())) == expected
