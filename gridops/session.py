"""Session helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Parameter tables (one row per grid) are broadcast only below this many rows.
# A row holds about ten numbers, so the bound keeps a broadcast under ~50 MB.
DEFAULT_BROADCAST_ROWS = 500_000

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """Root folder for written tables and pass checkpoints.

    It is the cluster's shared checkpoint folder, read from the session
    (``spark.checkpoint.dir``, or the folder set with ``setCheckpointDir``).
    Only a local-mode session without either gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach; "
            "pass checkpoints and written tables go there"
        )
    folder = tempfile.mkdtemp(prefix="gridops-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the workspace."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace(spark)}/gridops/{job}/run-{stamp}-{uuid.uuid4().hex[:10]}"


def can_checkpoint(spark: SparkSession) -> bool:
    """True when ``DataFrame.checkpoint`` has a reliable folder to write to.

    The folder is the session's checkpoint folder; a local-mode session
    without one gets a temporary folder (see ``workspace``).
    """
    try:
        workspace(spark)
    except RuntimeError:
        return False
    return spark.sparkContext.getCheckpointDir() is not None


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count is the size check. Above the bound the frame is returned as is;
    ``join_parameters`` then keeps a busy key from landing in one task.
    """
    rows = df.count()
    if rows <= max_rows:
        return F.broadcast(df), True
    return df, False


SALTS = 32


def join_parameters(rows: DataFrame, params: DataFrame, keys: list[str], broadcast: bool, how: str = "inner") -> DataFrame:
    """Join one parameter row per key to ``rows``.

    Without a broadcast, a key's rows are dealt over ``SALTS`` partitions by a
    hash of their coordinates (of all columns, if they have none, so that no
    more columns are read than the caller uses), and each parameter row is
    repeated for all of them. What groups by finer keys afterwards has to
    shuffle again, so the rows of one busy key never stay together.
    """
    if broadcast:
        return rows.join(params, keys, how)
    spread = [c for c in ("r", "c", "tr", "tc") if c in rows.columns] or rows.columns
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(SALTS)).cast("int"))
    copies = params.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return salted.join(copies, [*keys, "_salt"], how).drop("_salt")
