"""Labelled rows for fitting: one label for each key, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(key: str, folds: int) -> Column:
    """crc32 of the key as text, modulo ``folds``; null for a null key."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def one_label(labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """``key`` and ``label`` (0 or 1) once for each key; a key with both labels counts as 1, nulls are left out."""
    known = labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
    return known.groupBy(key).agg(F.max(label).cast("int").alias(label))


def bounded_sample(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` rows by a hash of the key, or all if there are fewer; marked for broadcast, which the bound allows."""
    share = most / max(most, rows.count())
    return F.broadcast(rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))))
