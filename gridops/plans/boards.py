"""Neighbourhood jobs over every valid board at once.

Boards are independent grids keyed by ``board_id``; their bounds, rule and
pass count come from the checked board table. Every job starts from the
board cells (distinct clean marks of state 1) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.rules import DESPECKLE, MAJORITY, REFERENCE
from gridops.operators import (
    active_count,
    classify,
    densify,
    density_filter,
    density_pass,
    edge_blocked,
    filter_profile,
    focal_sum,
    label_counts,
    longest_runs,
    neighbour_counts,
    neighbour_pairs,
    pattern_groups,
    reconcile,
    row_strings,
    state_histogram,
    stencil_sums,
)
from gridops.plans.inputs import BOARD_CTE, KEYS, board_inputs, board_pass_sql, marked_cells

MAJORITY_PROFILE_PASSES = 3
REFERENCE_PASSES = 10


def board_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-bounds coordinate of every valid board."""
    return board_inputs(spark, data_dir).grids.domain()


def board_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense grid of every valid board: (board_id, r, c, state)."""
    inputs = board_inputs(spark, data_dir)
    return densify(inputs.cells(), inputs.grids)


def board_focal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-bounds cell of every valid board with its state and neighbour count."""
    inputs = board_inputs(spark, data_dir)
    return focal_sum(inputs.cells(), inputs.grids)


def board_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each board cell with its eight adjacent coordinates, not clipped."""
    return neighbour_pairs(board_inputs(spark, data_dir).cells(), KEYS)


def board_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every coordinate next to a board cell, how many cells of the board surround it."""
    return neighbour_counts(board_inputs(spark, data_dir).cells(), KEYS)


def board_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-bounds cell labelled by the branch of its board's own rule."""
    inputs = board_inputs(spark, data_dir)
    return classify(focal_sum(inputs.cells(), inputs.grids), inputs.grids)


def board_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and branch of its own rule, how many cells take it."""
    inputs = board_inputs(spark, data_dir)
    return label_counts(state_histogram(inputs.cells(), inputs.grids), inputs.grids)


def board_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, how many in-bounds cells have each (state, neighbour count)."""
    inputs = board_inputs(spark, data_dir)
    return state_histogram(inputs.cells(), inputs.grids)


def board_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cells per valid board, 0 included."""
    inputs = board_inputs(spark, data_dir)
    return active_count(inputs.cells(), inputs.grids)


def board_despeckled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board cells that touch another cell of their board (one despeckle pass)."""
    inputs = board_inputs(spark, data_dir)
    return density_pass(inputs.cells(), inputs.grids.with_rule(DESPECKLE))


def board_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board cells without any active neighbour: what despeckling removes."""
    touched = stencil_sums(board_inputs(spark, data_dir).cells(), KEYS)
    return touched.where((F.col("state") == 1) & (F.col("n") == 0)).select(*KEYS, "r", "c")


def board_majority_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board after one 3 x 3 majority pass."""
    inputs = board_inputs(spark, data_dir)
    return density_pass(inputs.cells(), inputs.grids.with_rule(MAJORITY))


def board_majority_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of each board left after each of three majority passes."""
    inputs = board_inputs(spark, data_dir)
    return filter_profile(inputs.cells(), inputs.grids.with_rule(MAJORITY), MAJORITY_PROFILE_PASSES)


def board_reference_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board after ten passes of the 'reference' rule (birth on 3, survival on 2 or 3)."""
    inputs = board_inputs(spark, data_dir)
    # Tiles hold a cell once however often it was marked, so the marks need no shuffle of their own before.
    return density_filter(marked_cells(inputs.checked_marks()), inputs.grids.with_rule(REFERENCE), REFERENCE_PASSES)


def cleanup(cells: DataFrame, grids) -> DataFrame:
    """One despeckle pass, then one majority pass."""
    despeckled = density_pass(cells, grids.with_rule(DESPECKLE))
    return density_pass(despeckled, grids.with_rule(MAJORITY))


def board_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every board cleaned: isolated cells removed, then holes closed by majority."""
    inputs = board_inputs(spark, data_dir)
    return cleanup(inputs.cells(), inputs.grids)


def board_cleanup_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, how many cells the cleanup kept, removed and added."""
    inputs = board_inputs(spark, data_dir)
    before = inputs.cells()
    after = cleanup(before, inputs.grids)
    compared = reconcile(after, before, KEYS, spine=inputs.grids.key_table())
    return compared.select(
        *KEYS,
        F.col("matched").alias("kept"),
        F.col("missing").alias("removed"),
        F.col("unexpected").alias("added"),
    )


def board_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row of every valid board as an occupancy string."""
    inputs = board_inputs(spark, data_dir)
    return row_strings(inputs.cells(), inputs.grids)


def board_row_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical board rows grouped: pattern, how many rows, first row."""
    return pattern_groups(board_rows(spark, data_dir), KEYS)


def board_row_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each board row with cells, its longest horizontal run and cell count."""
    return longest_runs(board_inputs(spark, data_dir).cells(), KEYS)


def board_edge_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside coordinates each board's own rule would fill if the board were larger."""
    inputs = board_inputs(spark, data_dir)
    return edge_blocked(inputs.cells(), inputs.grids)


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over views boards, cell_rules and marks. Neighbours
# are looked up from the dense domain with range joins.

_LABEL_SQL = """CASE WHEN state = 1 AND n < keep_lo THEN 'sparse' WHEN state = 1 AND n > keep_hi THEN 'crowded'
            WHEN state = 1 THEN 'kept' WHEN coalesce(n BETWEEN fill_lo AND fill_hi, FALSE) THEN 'filled'
            ELSE 'empty' END"""
_RING_SQL = """(SELECT a AS dr, b AS dc FROM range(-1, 2) t1(a), range(-1, 2) t2(b) WHERE NOT (a = 0 AND b = 0))"""

BOARD_DOMAIN_SQL = BOARD_CTE + "SELECT board_id, r, c FROM dom"
BOARD_DENSE_SQL = BOARD_CTE + "SELECT board_id, r, c, state FROM focal"
BOARD_FOCAL_SQL = BOARD_CTE + "SELECT board_id, r, c, state, n FROM focal"
BOARD_PAIRS_SQL = BOARD_CTE + f"SELECT x.board_id, x.r, x.c, x.r + o.dr AS nr, x.c + o.dc AS nc FROM cells x, {_RING_SQL} o"
BOARD_NEIGHBOUR_COUNTS_SQL = (
    BOARD_CTE
    + f""", ring AS (SELECT DISTINCT x.board_id, x.r + o.dr AS r, x.c + o.dc AS c FROM cells x, {_RING_SQL} o)
SELECT g.board_id, g.r, g.c, count(*) AS n
FROM ring g JOIN cells x ON x.board_id = g.board_id AND x.r BETWEEN g.r - 1 AND g.r + 1
                        AND x.c BETWEEN g.c - 1 AND g.c + 1 AND NOT (x.r = g.r AND x.c = g.c)
GROUP BY g.board_id, g.r, g.c"""
)
BOARD_LABELS_SQL = (
    BOARD_CTE
    + f"""SELECT f.board_id, f.r, f.c, f.state, f.n, {_LABEL_SQL} AS label,
       CAST(CASE WHEN state = 1 THEN n BETWEEN keep_lo AND keep_hi
                 ELSE coalesce(n BETWEEN fill_lo AND fill_hi, FALSE) END AS INTEGER) AS new_state
FROM focal f JOIN vb USING (board_id)"""
)
BOARD_LABEL_COUNTS_SQL = (
    BOARD_CTE + f"SELECT board_id, {_LABEL_SQL} AS label, count(*) AS cells FROM focal JOIN vb USING (board_id) GROUP BY 1, 2"
)
BOARD_HISTOGRAM_SQL = BOARD_CTE + "SELECT board_id, state, n, count(*) AS cells FROM focal GROUP BY 1, 2, 3"
BOARD_ACTIVE_COUNT_SQL = (
    BOARD_CTE + "SELECT v.board_id, count(x.r) AS active FROM vb v LEFT JOIN cells x USING (board_id) GROUP BY v.board_id"
)
BOARD_DESPECKLE_SQL = BOARD_CTE + board_pass_sql("cells", "s1", (1, 8), None) + "\nSELECT board_id, r, c FROM s1"
BOARD_ISOLATED_SQL = (
    BOARD_CTE + "SELECT board_id, r, c FROM cells EXCEPT SELECT board_id, r, c FROM (" + BOARD_DESPECKLE_SQL + ")"
)
BOARD_MAJORITY_SQL = BOARD_CTE + board_pass_sql("cells", "s1", (4, 8), (5, 8)) + "\nSELECT board_id, r, c FROM s1"
BOARD_MAJORITY_PROFILE_SQL = (
    BOARD_CTE
    + board_pass_sql("cells", "s1", (4, 8), (5, 8))
    + board_pass_sql("s1", "s2", (4, 8), (5, 8))
    + board_pass_sql("s2", "s3", (4, 8), (5, 8))
    + """
SELECT v.board_id, p.pass_no,
       CASE p.pass_no WHEN 1 THEN (SELECT count(*) FROM s1 WHERE s1.board_id = v.board_id)
                      WHEN 2 THEN (SELECT count(*) FROM s2 WHERE s2.board_id = v.board_id)
                      ELSE (SELECT count(*) FROM s3 WHERE s3.board_id = v.board_id) END AS active
FROM vb v, (SELECT CAST(range AS INTEGER) AS pass_no FROM range(1, 4)) p"""
)
BOARD_REFERENCE_TEN_SQL = (
    BOARD_CTE
    + "".join(board_pass_sql("cells" if p == 1 else f"s{p - 1}", f"s{p}", (2, 3), (3, 3)) for p in range(1, 11))
    + "\nSELECT board_id, r, c FROM s10"
)
_CLEANUP_PASSES = board_pass_sql("cells", "s1", (1, 8), None) + board_pass_sql("s1", "s2", (4, 8), (5, 8))
BOARD_CLEANUP_SQL = BOARD_CTE + _CLEANUP_PASSES + "\nSELECT board_id, r, c FROM s2"
BOARD_CLEANUP_DELTA_SQL = (
    BOARD_CTE
    + _CLEANUP_PASSES
    + """
SELECT v.board_id,
       (SELECT count(*) FROM s2 JOIN cells x USING (board_id, r, c) WHERE s2.board_id = v.board_id) AS kept,
       (SELECT count(*) FROM cells x WHERE x.board_id = v.board_id
          AND NOT EXISTS (SELECT 1 FROM s2 WHERE s2.board_id = x.board_id AND s2.r = x.r AND s2.c = x.c)) AS removed,
       (SELECT count(*) FROM s2 WHERE s2.board_id = v.board_id
          AND NOT EXISTS (SELECT 1 FROM cells x WHERE s2.board_id = x.board_id AND s2.r = x.r AND s2.c = x.c)) AS added
FROM vb v"""
)
BOARD_ROWS_SQL = (
    BOARD_CTE
    + """SELECT board_id, r, string_agg(CASE WHEN state = 1 THEN 'X' ELSE '.' END, '' ORDER BY c) AS pattern
FROM focal GROUP BY board_id, r"""
)
BOARD_ROW_PATTERNS_SQL = (
    "SELECT board_id, pattern, count(*) AS rows, min(r) AS first_r FROM (" + BOARD_ROWS_SQL + ") GROUP BY 1, 2"
)
BOARD_ROW_RUNS_SQL = (
    BOARD_CTE
    + """, starts AS (
  SELECT x.board_id, x.r, x.c FROM cells x
  WHERE NOT EXISTS (SELECT 1 FROM cells y WHERE y.board_id = x.board_id AND y.r = x.r AND y.c = x.c - 1)
), runs AS (
  SELECT s.board_id, s.r, s.c,
         (SELECT min(e.c) FROM cells e WHERE e.board_id = s.board_id AND e.r = s.r AND e.c >= s.c
            AND NOT EXISTS (SELECT 1 FROM cells f WHERE f.board_id = e.board_id AND f.r = e.r AND f.c = e.c + 1))
         - s.c + 1 AS length
  FROM starts s
)
SELECT board_id, r, max(length) AS longest_run, CAST(sum(length) AS BIGINT) AS cells FROM runs GROUP BY board_id, r"""
)
BOARD_EDGE_BLOCKED_SQL = (
    BOARD_CTE
    + f""", ring AS (SELECT DISTINCT x.board_id, x.r + o.dr AS r, x.c + o.dc AS c FROM cells x, {_RING_SQL} o)
SELECT g.board_id, g.r, g.c, count(*) AS n
FROM ring g JOIN vb v ON v.board_id = g.board_id
JOIN cells x ON x.board_id = g.board_id AND x.r BETWEEN g.r - 1 AND g.r + 1
            AND x.c BETWEEN g.c - 1 AND g.c + 1 AND NOT (x.r = g.r AND x.c = g.c)
WHERE NOT (g.r BETWEEN v.r_min AND v.r_max AND g.c BETWEEN v.c_min AND v.c_max) AND v.fill_lo IS NOT NULL
GROUP BY g.board_id, g.r, g.c, v.fill_lo, v.fill_hi
HAVING count(*) BETWEEN v.fill_lo AND v.fill_hi"""
)
