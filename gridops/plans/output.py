"""Where jobs keep the tables that they write.

Each table has one fixed place for each data folder. A rerun replaces it, and ``load_table`` reads
what the last finished run left there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridops.session import workspace
from gridops.storage import committed_version, replace_table


def table_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The fixed place of table ``name`` made from ``data_dir``, under the session's workspace."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{workspace(spark)}/gridops/tables/{source}/{name}"


def save_table(
    spark: SparkSession, data_dir: str, name: str, df: DataFrame, partition_by: Sequence[str] = (), range_by: Sequence[str] = ()
) -> DataFrame:
    """Replace table ``name`` with ``df`` and return what was written."""
    return replace_table(df, table_folder(spark, data_dir, name), partition_by, range_by)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` as the last finished run over ``data_dir`` left it."""
    path = committed_version(spark, table_folder(spark, data_dir, name))
    if path is None:
        raise ValueError(f"no finished run has written {name} for {data_dir}")
    return spark.read.parquet(path)
