"""Board verdicts, mark checks and the shared inputs of every board job.

Boards are checked once: bounds, rule and pass count. Only valid boards
become grids, so invalid boards never reach a grid job. Marks are checked
against their board; a mark that passes every check is clean, and the
distinct clean marks of state 1 are the board cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.bounds import BOUND_COLUMNS, bounds_problem
from gridops.functions.rules import RULE_COLUMNS, rule_problem
from gridops.operators.grids import Grids
from gridops.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast, can_checkpoint, join_parameters
from gridops.sources.tables import read_table

KEYS = ["board_id"]

# Quarantine reasons, in the order they are checked.
UNKNOWN_BOARD = "unknown_board"
INVALID_BOARD = "invalid_board"
NULL_COORDINATE = "null_coordinate"
BAD_STATE = "bad_state"
OUT_OF_BOUNDS = "out_of_bounds"


def normalised(text: Column) -> Column:
    """Source or reviewer name: white space trimmed, lower-cased."""
    return F.lower(F.btrim(text, F.lit(" \t\n\r\x0b\x0c")))


def board_verdicts(boards: DataFrame, rules: DataFrame) -> DataFrame:
    """(board_id, valid, reason, bounds, rule, passes) for every board.

    ``reason`` is the first failing check: 'bad_bounds', 'no_rule',
    'bad_rule' or 'bad_passes'; null when the board is valid. The rule table
    is small and fixed, and is broadcast after a size check.
    """
    rule_side = rules.select("rule_id", *RULE_COLUMNS, F.lit(True).alias("rule_found"))
    rule_side, _ = bounded_broadcast(rule_side)
    joined = boards.select("board_id", "rule_id", "passes", *BOUND_COLUMNS).join(rule_side, "rule_id", "left")
    no_rule = F.when(F.col("rule_id").isNull() | F.col("rule_found").isNull(), F.lit("no_rule"))
    bad_passes = F.when(F.col("passes").isNull() | (F.col("passes") < 0), F.lit("bad_passes"))
    reason = F.coalesce(bounds_problem(), no_rule, rule_problem(), bad_passes)
    return joined.select(
        "board_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        *BOUND_COLUMNS,
        *RULE_COLUMNS,
        "passes",
    )


def mark_reasons(marks: DataFrame, verdicts: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every marks row with ``reason``: the first check it fails, or null.

    Checks, in order: unknown board, invalid board, null coordinate, state
    other than 0 or 1, point outside the board's bounds. The board side is
    broadcast when its row count is bounded; otherwise the join spreads each
    board's marks over several partitions.
    """
    board_side = verdicts.select("board_id", "valid", *BOUND_COLUMNS, F.lit(True).alias("known"))
    board_side, small = bounded_broadcast(board_side, max_broadcast_rows)
    joined = join_parameters(marks, board_side, ["board_id"], small, "left")
    inside = F.col("r").between(F.col("r_min"), F.col("r_max")) & F.col("c").between(F.col("c_min"), F.col("c_max"))
    reason = (
        F.when(F.col("known").isNull(), F.lit(UNKNOWN_BOARD))
        .when(~F.col("valid"), F.lit(INVALID_BOARD))
        .when(F.col("r").isNull() | F.col("c").isNull(), F.lit(NULL_COORDINATE))
        .when(F.col("state").isNull() | ~F.col("state").isin(0, 1), F.lit(BAD_STATE))
        .when(~inside, F.lit(OUT_OF_BOUNDS))
    )
    return joined.select(*marks.columns, reason.alias("reason"))


def marked_cells(checked: DataFrame) -> DataFrame:
    """(board_id, r, c) of every clean mark with state 1; a cell marked twice is there twice."""
    return checked.where(F.col("reason").isNull() & (F.col("state") == 1)).select("board_id", "r", "c")


def cells_from_checked(checked: DataFrame) -> DataFrame:
    """Board cells: distinct (board_id, r, c) of clean marks with state 1."""
    return marked_cells(checked).distinct()


@dataclass
class BoardInputs:
    """The tables of one data folder, checked, as every board job needs them."""

    spark: SparkSession
    data_dir: str
    boards: DataFrame
    rules: DataFrame
    verdicts: DataFrame
    grids: Grids

    def marks(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "marks")

    def checked_marks(self) -> DataFrame:
        return mark_reasons(self.marks(), self.verdicts)

    def cells(self) -> DataFrame:
        """The board cells, computed from the raw marks."""
        return cells_from_checked(self.checked_marks())

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)


def board_inputs(spark: SparkSession, data_dir: str) -> BoardInputs:
    """Read and check the board tables of ``data_dir``; valid boards become grids."""
    boards = read_table(spark, data_dir, "boards")
    rules = read_table(spark, data_dir, "cell_rules")
    verdicts = board_verdicts(boards, rules)
    if can_checkpoint(spark):
        # One row per board: checked once, then read by every join of the job.
        verdicts = verdicts.checkpoint(eager=True)
    valid = verdicts.where(F.col("valid")).select("board_id", *BOUND_COLUMNS, *RULE_COLUMNS, "passes")
    return BoardInputs(spark, data_dir, boards, rules, verdicts, Grids.keyed(valid, KEYS))


# ----------------------------------------------------------------------
# DuckDB SQL shared by the board queries, over views named boards,
# cell_rules and marks. ``verdict`` checks every board, ``vb`` keeps the
# valid ones, ``checked`` gives every marks row its reason, ``cells`` holds
# the board cells and ``dom`` every in-bounds coordinate of a valid board.

BOARD_CTE = """
WITH verdict AS (
  SELECT b.board_id, b.r_min, b.r_max, b.c_min, b.c_max, b.passes,
         r.keep_lo, r.keep_hi, r.fill_lo, r.fill_hi,
         CASE
           WHEN b.r_min > b.r_max OR b.c_min > b.c_max
                OR least(b.r_min, b.r_max, b.c_min, b.c_max) = -9223372036854775808
                OR greatest(b.r_min, b.r_max, b.c_min, b.c_max) = 9223372036854775807 THEN 'bad_bounds'
           WHEN b.rule_id IS NULL OR r.rule_id IS NULL THEN 'no_rule'
           WHEN r.keep_lo IS NULL OR r.keep_hi IS NULL
                OR NOT (0 <= r.keep_lo AND r.keep_lo <= r.keep_hi AND r.keep_hi <= 8) THEN 'bad_rule'
           WHEN NOT ((r.fill_lo IS NULL AND r.fill_hi IS NULL)
                OR (r.fill_lo IS NOT NULL AND r.fill_hi IS NOT NULL
                    AND 1 <= r.fill_lo AND r.fill_lo <= r.fill_hi AND r.fill_hi <= 8)) THEN 'bad_rule'
           WHEN b.passes IS NULL OR b.passes < 0 THEN 'bad_passes'
         END AS reason
  FROM boards b LEFT JOIN cell_rules r ON r.rule_id = b.rule_id
), vb AS (
  SELECT * FROM verdict WHERE reason IS NULL
), checked AS (
  SELECT m.*,
         CASE WHEN v.board_id IS NULL THEN 'unknown_board'
              WHEN v.reason IS NOT NULL THEN 'invalid_board'
              WHEN m.r IS NULL OR m.c IS NULL THEN 'null_coordinate'
              WHEN m.state IS NULL OR m.state NOT IN (0, 1) THEN 'bad_state'
              WHEN NOT (m.r BETWEEN v.r_min AND v.r_max AND m.c BETWEEN v.c_min AND v.c_max) THEN 'out_of_bounds'
         END AS reason
  FROM marks m LEFT JOIN verdict v ON v.board_id = m.board_id
), cells AS (
  SELECT DISTINCT board_id, r, c FROM checked WHERE reason IS NULL AND state = 1
), board_rows AS (
  SELECT board_id, unnest(range(r_min, r_max + 1)) AS r, c_min, c_max FROM vb
), dom AS (
  SELECT board_id, r, unnest(range(c_min, c_max + 1)) AS c FROM board_rows
), focal AS (
  SELECT d.board_id, d.r, d.c,
         CAST(count(x.r) FILTER (WHERE x.r = d.r AND x.c = d.c) AS INTEGER) AS state,
         CAST(count(x.r) FILTER (WHERE NOT (x.r = d.r AND x.c = d.c)) AS BIGINT) AS n
  FROM dom d LEFT JOIN cells x
    ON x.board_id = d.board_id AND x.r BETWEEN d.r - 1 AND d.r + 1 AND x.c BETWEEN d.c - 1 AND d.c + 1
  GROUP BY d.board_id, d.r, d.c
)
"""


def board_pass_sql(source: str, target: str, keep: tuple[int, int] | None = None, fill: tuple[int, int] | None = None) -> str:
    """One pass over every valid board as a CTE named ``target``.

    Each domain coordinate looks up its neighbours in ``source``. With
    ``keep`` given the literal rule (``keep``, ``fill``) applies; otherwise
    each board's own rule.
    """
    if keep is not None:
        keeps = f"n BETWEEN {keep[0]} AND {keep[1]}"
        fills = f"n BETWEEN {fill[0]} AND {fill[1]}" if fill else "FALSE"
    else:
        keeps = "n BETWEEN keep_lo AND keep_hi"
        fills = "coalesce(n BETWEEN fill_lo AND fill_hi, FALSE)"
    return f""", {target} AS (
  SELECT board_id, r, c FROM (
    SELECT d.board_id, d.r, d.c, v.keep_lo, v.keep_hi, v.fill_lo, v.fill_hi,
           count(x.r) FILTER (WHERE x.r = d.r AND x.c = d.c) AS state,
           count(x.r) FILTER (WHERE NOT (x.r = d.r AND x.c = d.c)) AS n
    FROM dom d JOIN vb v ON v.board_id = d.board_id
    LEFT JOIN {source} x
      ON x.board_id = d.board_id AND x.r BETWEEN d.r - 1 AND d.r + 1 AND x.c BETWEEN d.c - 1 AND d.c + 1
    GROUP BY d.board_id, d.r, d.c, v.keep_lo, v.keep_hi, v.fill_lo, v.fill_hi
  ) WHERE CASE WHEN state = 1 THEN {keeps} ELSE {fills} END
)"""
