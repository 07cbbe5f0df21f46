"""Keep the main job's result up to date when marks arrive late.

The stored result is a folder of layers. Each layer holds the final cells of some boards, with a digest of
the cells and parameters that they came from. A refresh compares every board's digest with its last layer,
evolves only the boards that differ and adds one layer for them; files of other boards are never touched.
A board's last layer counts, so a layer takes effect as a whole once its write has committed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.bounds import BOUND_COLUMNS
from gridops.functions.rules import RULE_COLUMNS
from gridops.operators import Grids, PassRunner, reconcile
from gridops.plans.evolve import EVOLVE_CTE
from gridops.plans.inputs import KEYS, BoardInputs, board_inputs
from gridops.plans.output import table_folder
from gridops.session import bounded_broadcast, join_parameters, new_run_dir, workspace
from gridops.storage import child_names, committed_versions

# Marks that arrived from here on count as late, unless the caller names another time.
LATE_FROM = dt.datetime(2026, 3, 29)
PARAMETERS = [*BOUND_COLUMNS, *RULE_COLUMNS, "passes"]
LAYER_SCHEMA = "board_id bigint, layer int, digest string, r bigint, c bigint"


def board_digests(cells: DataFrame, grids: Grids) -> DataFrame:
    """(board_id, digest) for every board: its number of cells and order-free hashes of them and its parameters."""
    sets = cells.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("r", "c")).alias("h1"), F.bit_xor(F.xxhash64(F.lit("cells"), "c", "r")).alias("h2")
    )
    hashes = [F.hex(F.coalesce(c, F.lit(0))) for c in ("n", "h1", "h2")]
    parameters = F.hex(F.xxhash64(*(F.coalesce(F.col(c).cast("bigint"), F.lit(-1)) for c in PARAMETERS)))
    return grids.param_table(PARAMETERS).join(sets, KEYS, "left").select(*KEYS, F.concat_ws("-", *hashes, parameters).alias("digest"))


def _of_boards(cells: DataFrame, boards: DataFrame) -> DataFrame:
    """The cells whose board (and layer, if given) is listed; a busy board's cells stay spread."""
    listed, small = bounded_broadcast(boards)
    return join_parameters(cells, listed, boards.columns, small, "left_semi")


class FinalCells:
    """The stored final cells of many boards, in layers under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _read(self, part: str) -> DataFrame:
        name = f"part={part}"  # missing where all boards of a layer are empty
        found = [f"{path}/{name}" for path in committed_versions(self.spark, self.folder) if name in child_names(self.spark, path)]
        return self.spark.read.schema(LAYER_SCHEMA).parquet(*found) if found else self.spark.createDataFrame([], LAYER_SCHEMA)

    def layers(self) -> DataFrame:
        """(board_id, layer, digest): every layer that holds a board; no digest marks a board that has gone."""
        return self._read("boards").select(*KEYS, "layer", "digest")

    def current(self) -> DataFrame:
        """(board_id, layer, digest): the last layer of every board that has not gone."""
        last = self.layers().groupBy(*KEYS).agg(F.max_by(F.struct("layer", "digest"), "layer").alias("last"))
        return last.select(*KEYS, "last.*").where(F.col("digest").isNotNull())

    def cells(self, boards: DataFrame | None = None) -> DataFrame:
        """(board_id, r, c): the final cells, of the current layers or of the given (board_id, layer)."""
        wanted = (self.current() if boards is None else boards).select(*KEYS, "layer")
        return _of_boards(self._read("cells"), wanted).select(*KEYS, "r", "c")

    def layers_of(self, digests: DataFrame) -> DataFrame:
        """(board_id, layer): a layer that holds each board as these digests have it."""
        return self.layers().join(digests, [*KEYS, "digest"], "left_semi").groupBy(*KEYS).agg(F.max("layer").alias("layer"))

    def store(self, cells: DataFrame, grids: Grids, boards: DataFrame, gone: DataFrame | None = None) -> None:
        """Evolve ``boards`` (board_id, digest) from ``cells`` and add a layer for them and the boards that have ``gone``."""
        boards = boards.checkpoint()
        headers = boards if gone is None else boards.unionByName(gone.select(*KEYS, F.lit(None).cast("string").alias("digest")))
        if headers.isEmpty():
            return
        chosen = Grids.keyed(grids.param_table(PARAMETERS).join(boards, KEYS, "left_semi"), KEYS)
        base = f"{workspace(self.spark)}/gridops/board_evolve_passes"
        final = PassRunner(_of_boards(cells, boards.select(*KEYS)), chosen, base=base).run().final_cells()
        known = committed_versions(self.spark, self.folder)
        layer = 1 + max((int(path.rsplit("layer-", 1)[1][:8]) for path in known), default=0)
        empty = F.lit(None).cast("bigint")
        rows = headers.select(*KEYS, "digest", empty.alias("r"), empty.alias("c"), F.lit("boards").alias("part")).unionByName(
            final.select(*KEYS, F.lit(None).cast("string").alias("digest"), "r", "c", F.lit("cells").alias("part"))
        )
        name = new_run_dir(self.spark, "layer").rsplit("-", 1)[1]  # two writers never share a folder
        rows.withColumn("layer", F.lit(layer)).write.partitionBy("part").parquet(f"{self.folder}/layer-{layer:08d}-{name}")

    def refresh(self, cells: DataFrame, grids: Grids, digests: DataFrame) -> None:
        """Bring every board to the state of ``cells``; boards whose cells and parameters are unchanged are left alone."""
        current = self.current()
        changed = digests.join(current, [*KEYS, "digest"], "left_anti")
        self.store(cells, grids, changed, current.join(digests, KEYS, "left_anti"))


def stored_final_cells(spark: SparkSession, data_dir: str) -> FinalCells:
    """The final cells that refreshes over ``data_dir`` keep, in their fixed place."""
    return FinalCells(spark, table_folder(spark, data_dir, "board_final_layers"))


def cells_by_arrival(inputs: BoardInputs, late_from: dt.datetime) -> DataFrame:
    """(board_id, r, c, late): the board cells; ``late`` if no mark of theirs arrived before ``late_from``."""
    clean = inputs.checked_marks().where(F.col("reason").isNull() & (F.col("state") == 1))
    arrived = clean.groupBy(*KEYS, "r", "c").agg(F.min("ingested_at").alias("first"))
    return arrived.select(*KEYS, "r", "c", (F.col("first") >= F.to_timestamp_ntz(F.lit(late_from.isoformat(sep=" ")))).alias("late"))


def refresh_evolution(spark: SparkSession, data_dir: str, late_from: dt.datetime = LATE_FROM) -> DataFrame:
    """What late marks change in the main job's result, for each board that they give new cells.

    ``new_cells`` counts the cells known only from late marks, ``appeared`` and ``vanished`` the final cells that
    come or go with them. The stored final cells then equal those of all marks. The first run stores what the
    earlier marks give; after that only boards with other cells than before are evolved, so a rerun writes nothing.
    """
    inputs = board_inputs(spark, data_dir)
    cells = cells_by_arrival(inputs, late_from).checkpoint()
    earlier = cells.where(~F.col("late"))
    table = stored_final_cells(spark, data_dir)
    before, now = board_digests(earlier, inputs.grids).checkpoint(), board_digests(cells, inputs.grids).checkpoint()
    table.store(earlier, inputs.grids, before.join(table.layers(), [*KEYS, "digest"], "left_anti"))
    table.refresh(cells, inputs.grids, now)
    added = cells.where("late").groupBy(*KEYS).agg(F.count(F.lit(1)).alias("new_cells")).checkpoint()
    final = lambda digests: table.cells(table.layers_of(digests.join(added, KEYS, "left_semi")))
    return reconcile(final(now), final(before), KEYS, spine=added).join(added, KEYS).select(
        *KEYS, F.col("new_cells").cast("bigint"), F.col("unexpected").alias("appeared"), F.col("missing").alias("vanished")
    )


# ----------------------------------------------------------------------
# The same result in DuckDB SQL, over views boards, cell_rules and marks: the main job is stated twice,
# over the earlier marks and over all of them.

_EARLIER = EVOLVE_CTE.replace("FROM marks m", f"FROM (SELECT * FROM marks WHERE ingested_at < TIMESTAMP '{LATE_FROM}') m")
EVOLVE_REFRESH_SQL = f"""WITH old_final AS ({_EARLIER} SELECT * FROM final), new_final AS ({EVOLVE_CTE} SELECT * FROM final),
old_cells AS ({_EARLIER} SELECT * FROM cells), new_cells AS ({EVOLVE_CTE} SELECT * FROM cells),
added AS (SELECT board_id, count(*) AS new_cells FROM (SELECT * FROM new_cells EXCEPT SELECT * FROM old_cells) GROUP BY board_id)
SELECT a.board_id, a.new_cells,
       (SELECT count(*) FROM (SELECT * FROM new_final EXCEPT SELECT * FROM old_final) n WHERE n.board_id = a.board_id) AS appeared,
       (SELECT count(*) FROM (SELECT * FROM old_final EXCEPT SELECT * FROM new_final) o WHERE o.board_id = a.board_id) AS vanished
FROM added a"""
