"""Drawn target masks compared with the observed board cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.operators import active_count, reconcile
from gridops.plans.evolve import boards_with_targets, target_cells
from gridops.plans.inputs import BOARD_CTE, KEYS, board_inputs, normalised


def reconcile_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid board with a mask: observed cells against the drawn mask, before any pass."""
    inputs = board_inputs(spark, data_dir)
    return reconcile(inputs.cells(), target_cells(inputs), KEYS, spine=boards_with_targets(inputs))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid board and reviewer: the reviewer's cells against the observed cells.

    Each reviewer's distinct cells are matched to the board cells by an equi-
    join on the full coordinate; ``unexpected`` is the board's cell count
    less the matches, so no board cell is paired with every reviewer.
    """
    inputs = board_inputs(spark, data_dir)
    cells = inputs.cells()
    drawn = target_cells(inputs, by_reviewer=True)
    marked = cells.select(*KEYS, "r", "c", F.lit(1).alias("hit"))
    per_reviewer = (
        drawn.join(marked, [*KEYS, "r", "c"], "left")
        .groupBy(*KEYS, "reviewer")
        .agg(F.count(F.lit(1)).alias("expected"), F.count("hit").alias("matched"))
    )
    reviewers = (
        inputs.table("targets")
        .select(*KEYS, normalised(F.col("drawn_by")).alias("reviewer"))
        .distinct()
        .join(inputs.grids.key_table(), KEYS, "left_semi")
    )
    totals = active_count(cells, inputs.grids)
    return (
        reviewers.join(per_reviewer, [*KEYS, "reviewer"], "left")
        .join(totals, KEYS, "left")
        .select(
            *KEYS,
            "reviewer",
            F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
            (F.coalesce("expected", F.lit(0)) - F.coalesce("matched", F.lit(0))).cast("bigint").alias("missing"),
            (F.coalesce("active", F.lit(0)) - F.coalesce("matched", F.lit(0))).cast("bigint").alias("unexpected"),
        )
    )


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over views boards, cell_rules, marks and targets.

_TARGETS_CTE = """, tgt AS (
  SELECT DISTINCT t.board_id, lower(trim(t.drawn_by)) AS reviewer, t.r, t.c
  FROM targets t JOIN vb v ON v.board_id = t.board_id
  WHERE t.r IS NOT NULL AND t.c IS NOT NULL AND t.r BETWEEN v.r_min AND v.r_max AND t.c BETWEEN v.c_min AND v.c_max
), mask AS (
  SELECT DISTINCT board_id, r, c FROM tgt
)"""

TARGET_RECONCILE_SQL = (
    BOARD_CTE
    + _TARGETS_CTE
    + """
SELECT board_id, matched, missing, unexpected, missing = 0 AND unexpected = 0 AS ok FROM (
  SELECT b.board_id,
         (SELECT count(*) FROM mask m JOIN cells x USING (board_id, r, c) WHERE m.board_id = b.board_id) AS matched,
         (SELECT count(*) FROM mask m WHERE m.board_id = b.board_id
            AND NOT EXISTS (SELECT 1 FROM cells x WHERE x.board_id = m.board_id AND x.r = m.r AND x.c = m.c)) AS missing,
         (SELECT count(*) FROM cells x WHERE x.board_id = b.board_id
            AND NOT EXISTS (SELECT 1 FROM mask m WHERE x.board_id = m.board_id AND x.r = m.r AND x.c = m.c)) AS unexpected
  FROM (SELECT DISTINCT board_id FROM targets WHERE board_id IN (SELECT board_id FROM vb)) b
)"""
)
REVIEWER_AGREEMENT_SQL = (
    BOARD_CTE
    + _TARGETS_CTE
    + """
SELECT p.board_id, p.reviewer,
       (SELECT count(*) FROM tgt t JOIN cells x USING (board_id, r, c)
         WHERE t.board_id = p.board_id AND t.reviewer = p.reviewer) AS matched,
       (SELECT count(*) FROM tgt t WHERE t.board_id = p.board_id AND t.reviewer = p.reviewer
          AND NOT EXISTS (SELECT 1 FROM cells x WHERE x.board_id = t.board_id AND x.r = t.r AND x.c = t.c)) AS missing,
       (SELECT count(*) FROM cells x WHERE x.board_id = p.board_id
          AND NOT EXISTS (SELECT 1 FROM tgt t WHERE t.board_id = x.board_id AND t.reviewer = p.reviewer
                          AND t.r = x.r AND t.c = x.c)) AS unexpected
FROM (SELECT DISTINCT board_id, lower(trim(drawn_by)) AS reviewer FROM targets
      WHERE board_id IN (SELECT board_id FROM vb)) p"""
)
