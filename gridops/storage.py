"""Folders of table versions: a version counts once its write has committed.

A table is a folder that holds one sub-folder for each write. Readers take the last one that
committed, so a rerun replaces the table in one step and a stopped run leaves the earlier version
in use. Old versions stay until their owner removes them; ``ReplacedTable`` does so for its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The file system of ``path`` and the path, as Hadoop objects."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, sorted; none if it does not exist."""
    fs, hpath = hadoop_path(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _is_finished(spark: SparkSession, path: str) -> bool:
    fs, marker = hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def committed_version(spark: SparkSession, folder: str) -> str | None:
    """The last sub-folder of ``folder`` that a finished Spark write left (``_SUCCESS``)."""
    paths = (f"{folder}/{name}" for name in reversed(child_names(spark, folder)))
    return next((path for path in paths if _is_finished(spark, path)), None)


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """All sub-folders of ``folder`` that a finished Spark write left, the oldest first."""
    paths = (f"{folder}/{name}" for name in child_names(spark, folder))
    return [path for path in paths if _is_finished(spark, path)]


def new_version(spark: SparkSession, folder: str) -> str:
    """An unused sub-folder that sorts behind all others, finished or not."""
    last = max((int(n.split("-")[1]) for n in child_names(spark, folder) if n.startswith("version-")), default=0)
    return f"{folder}/version-{last + 1:08d}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, folder: str, partition_by: Sequence[str] = (), range_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as the new version of the table ``folder`` and read that version back.

    ``range_by`` range-partitions the rows first, so that each task holds a contiguous run of keys
    and a partitioned write makes about one file per key and task boundary. The frame returned has
    the column order and types of ``df``.
    """
    path = new_version(df.sparkSession, folder)
    writer = (df.repartitionByRange(*range_by) if range_by else df).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class ReplacedTable:
    """A table that one run replaces again and again, keeping its last few versions.

    The run removes only versions that it wrote itself; what earlier runs left stays. A reader that has just
    looked up the table can finish, since ``keep`` versions are always there.
    """

    def __init__(self, folder: str, keep: int = 3):
        self.folder, self.keep = folder, keep
        self._written: list[str] = []

    def replace(self, df: DataFrame) -> None:
        path = new_version(df.sparkSession, self.folder)
        df.write.parquet(path)
        self._written.append(path)
        while len(self._written) > self.keep:
            fs, old = hadoop_path(df.sparkSession, self._written.pop(0))
            fs.delete(old, True)


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """The table ``folder`` if an earlier run finished it, else ``df`` written there."""
    path = committed_version(df.sparkSession, folder)
    if path is None:
        return replace_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def claim_folder(spark: SparkSession, folder: str, digest: str) -> None:
    """Record that ``folder`` holds work on the inputs with this digest; refuse a folder of other inputs.

    A folder whose record was never finished counts as unclaimed.
    """
    claims = child_names(spark, f"{folder}/inputs")
    if not claims:
        fs, marker = hadoop_path(spark, f"{folder}/inputs/{digest}")
        fs.create(marker).close()
    elif digest not in claims:
        raise ValueError(f"{folder} holds passes of other inputs; use a new folder")
