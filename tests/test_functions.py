"""Literal parameter types and column expressions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridops.functions import BIGINT_MAX, Bounds, Rule, gap_segment, inactive_run, six_hour_slot


def test_bounds_reject_inverted_and_limit_values():
    with pytest.raises(ValueError):
        Bounds(5, 3, 0, 1)
    with pytest.raises(ValueError):
        Bounds(0, BIGINT_MAX, 0, 1)
    assert Bounds(0, -1, 0, 119).area == 0
    assert Bounds(2, 11, 8, 35).area == 280


def test_rules_reject_unusable_ranges():
    with pytest.raises(ValueError):
        Rule(keep=(3, 2))
    with pytest.raises(ValueError):
        Rule(keep=(2, 9))
    with pytest.raises(ValueError):
        Rule(keep=(2, 3), fill=(0, 3))
    assert Rule(keep=(0, 8)).fill is None


def test_six_hour_slot_uses_calendar_fields(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0),), (dt.datetime(2024, 1, 1, 23, 59),), (dt.datetime(2024, 1, 30, 18, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    slots = [r[0] for r in df.select(six_hour_slot(F.col("ts"), dt.date(2024, 1, 1))).collect()]
    assert slots == [0, 3, 119]


def test_gap_segments(spark):
    df = spark.createDataFrame([(3, None, 0), (7, 3, 0), (1, None, 1)], "c bigint, prev bigint, first bigint")
    out = [r[0] for r in df.select(gap_segment(F.col("c"), F.col("prev"), F.col("first"))).collect()]
    assert out == ["...X", "...X", "X"]
    assert spark.range(1).select(inactive_run(F.lit(-2)), inactive_run(F.lit(3))).first() == ("", "...")


def test_bounds_intersection():
    assert Bounds(0, 14, 0, 119).intersect(Bounds(2, 11, 8, 35)) == Bounds(2, 11, 8, 35)
    assert Bounds(0, 1, 0, 119).intersect(Bounds(2, 11, 8, 35)).area == 0
