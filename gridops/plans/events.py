"""Jobs over the events grid (users by six-hour slot), one function per question.

Each job takes the folder holding ``events.parquet`` and returns a
DataFrame. The ``*_SQL`` constants state the same results in DuckDB SQL over
a view named ``events``; they look neighbours up from the dense domain with
range joins, while the jobs scatter from the active cells, so the two
methods do not share a mistake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridops.functions.bounds import Bounds
from gridops.functions.rules import DESPECKLE, MAJORITY, REFERENCE, Rule
from gridops.operators import (
    Grids,
    active_cells,
    active_count,
    classify,
    crop,
    densify,
    density_filter,
    density_pass,
    filter_profile,
    focal_sum,
    label_counts,
    neighbour_counts,
    neighbour_pairs,
    reconcile,
    row_strings,
    sorted_cells,
    state_histogram,
)
from gridops.sources.events_grid import event_bounds, event_cells, load_events

# The inclusive window of rows 2..11 and slots 8..35 cut out by grid_crop.
CROP_WINDOW = Bounds(2, 11, 8, 35)
FILTER_PASSES = 3


def _grid(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Grids]:
    events = load_events(spark, data_dir)
    return event_cells(events), Grids.single(spark, event_bounds(events))


def _clipped(spark: SparkSession, data_dir: str, rule: Rule | None = None) -> tuple[DataFrame, Grids]:
    cells, grids = _grid(spark, data_dir)
    if rule is not None:
        grids = grids.with_rule(rule)
    return grids.clip(cells), grids


def despeckled_event_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied cells of the events grid that touch another one (one despeckle pass)."""
    cells, grids = _clipped(spark, data_dir, DESPECKLE)
    return density_pass(cells, grids)


def event_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct occupied (r, c) of the events table, not clipped."""
    return event_cells(load_events(spark, data_dir))


def event_grid_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coordinate within the events grid's bounds."""
    _, grids = _grid(spark, data_dir)
    return grids.domain()


def event_grid_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense events grid: (r, c, state) for every in-bounds coordinate."""
    cells, grids = _grid(spark, data_dir)
    return densify(cells, grids)


def event_grid_active_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense events grid back to its sparse list of occupied cells."""
    return active_cells(event_grid_dense(spark, data_dir))


def event_grid_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense events grid cut to rows 2..11 and slots 8..35.

    A dense grid has no neighbourhood, so cropping it equals densifying over
    the bounds cut to the window: only the window's coordinates are
    generated, and the window's row range reaches the Parquet scan.
    """
    events = load_events(spark, data_dir)
    window = Grids.single(spark, event_bounds(events).intersect(CROP_WINDOW))
    return crop(densify(event_cells(events), window), CROP_WINDOW)


def event_grid_neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each occupied events cell with its eight adjacent coordinates."""
    return neighbour_pairs(event_grid_cells(spark, data_dir))


def event_grid_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each coordinate next to an occupied events cell, how many surround it."""
    return neighbour_counts(event_grid_cells(spark, data_dir))


def event_grid_focal_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-bounds events cell with its state and occupied-neighbour count."""
    cells, grids = _grid(spark, data_dir)
    return focal_sum(cells, grids)


def event_grid_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every events grid cell labelled by the branch of the 'reference' rule it takes."""
    cells, grids = _grid(spark, data_dir)
    grids = grids.with_rule(REFERENCE)
    return classify(focal_sum(cells, grids), grids)


def event_grid_active_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of occupied in-bounds cells; one row, 0 for an empty table."""
    cells, _ = _clipped(spark, data_dir)
    return active_count(cells)


def event_grid_sorted_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupied events cells in row-major order."""
    return sorted_cells(event_grid_cells(spark, data_dir))


def event_grid_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One majority pass of the events grid compared with the unsmoothed cells."""
    cells, grids = _clipped(spark, data_dir, MAJORITY)
    return reconcile(density_pass(cells, grids), cells)


def event_grid_row_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each events grid row as a 120-character occupancy string."""
    cells, grids = _grid(spark, data_dir)
    return row_strings(cells, grids)


def event_grid_majority_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events grid after three passes of 3 x 3 majority smoothing."""
    cells, grids = _grid(spark, data_dir)
    return density_filter(cells, grids.with_rule(MAJORITY), FILTER_PASSES)


def event_grid_majority_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells left after each of three majority passes over the events grid."""
    cells, grids = _grid(spark, data_dir)
    return filter_profile(cells, grids.with_rule(MAJORITY), FILTER_PASSES)


def event_grid_reference_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events grid after one pass of the 'reference' rule (birth on 3, survival on 2 or 3)."""
    cells, grids = _clipped(spark, data_dir, REFERENCE)
    return density_pass(cells, grids)


def event_grid_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many events grid cells take each branch of the 'reference' rule."""
    cells, grids = _grid(spark, data_dir)
    grids = grids.with_rule(REFERENCE)
    return label_counts(state_histogram(cells, grids), grids)


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over a view named ``events``.

EVENTS_GRID_CTE = """
WITH pts AS (
  SELECT DISTINCT CAST(user_id AS BIGINT) AS r,
         CAST(date_diff('day', DATE '2024-01-01', CAST(ts AS DATE)) * 4 + hour(ts) // 6 AS BIGINT) AS c
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), lim AS (
  SELECT coalesce(max(user_id), -1) AS r_max FROM events
), cells AS (
  SELECT p.r, p.c FROM pts p, lim WHERE p.r BETWEEN 0 AND lim.r_max AND p.c BETWEEN 0 AND 119
), dom AS (
  SELECT CAST(rr.r AS BIGINT) AS r, CAST(cc.c AS BIGINT) AS c
  FROM (SELECT unnest(range(0, (SELECT r_max FROM lim) + 1)) AS r) rr, range(0, 120) cc(c)
), focal AS (
  SELECT d.r, d.c,
         CAST(count(x.r) FILTER (WHERE x.r = d.r AND x.c = d.c) AS INTEGER) AS state,
         CAST(count(x.r) FILTER (WHERE NOT (x.r = d.r AND x.c = d.c)) AS BIGINT) AS n
  FROM dom d LEFT JOIN cells x
    ON x.r BETWEEN d.r - 1 AND d.r + 1 AND x.c BETWEEN d.c - 1 AND d.c + 1
  GROUP BY d.r, d.c
)
"""


def _pass_sql(source: str, target: str, keep: tuple[int, int], fill: tuple[int, int] | None) -> str:
    """One pass as a CTE: the domain looks up its neighbours in ``source``."""
    fills = f"n BETWEEN {fill[0]} AND {fill[1]}" if fill else "FALSE"
    return f""", {target} AS (
  SELECT r, c FROM (
    SELECT d.r, d.c,
           count(x.r) FILTER (WHERE x.r = d.r AND x.c = d.c) AS state,
           count(x.r) FILTER (WHERE NOT (x.r = d.r AND x.c = d.c)) AS n
    FROM dom d LEFT JOIN {source} x
      ON x.r BETWEEN d.r - 1 AND d.r + 1 AND x.c BETWEEN d.c - 1 AND d.c + 1
    GROUP BY d.r, d.c
  ) WHERE CASE WHEN state = 1 THEN n BETWEEN {keep[0]} AND {keep[1]} ELSE {fills} END
)"""


def _passes_sql(rule: Rule, passes: int) -> str:
    parts = [_pass_sql("cells" if p == 1 else f"s{p - 1}", f"s{p}", rule.keep, rule.fill) for p in range(1, passes + 1)]
    return "".join(parts)


_LABEL_SQL = """CASE WHEN state = 1 AND n < 2 THEN 'sparse' WHEN state = 1 AND n > 3 THEN 'crowded'
            WHEN state = 1 THEN 'kept' WHEN n = 3 THEN 'filled' ELSE 'empty' END"""

EVENTS_DESPECKLE_SQL = EVENTS_GRID_CTE + _passes_sql(DESPECKLE, 1) + "\nSELECT r, c FROM s1"
GRID_FROM_POINTS_SQL = EVENTS_GRID_CTE + "SELECT r, c FROM pts"
GRID_DOMAIN_SQL = EVENTS_GRID_CTE + "SELECT r, c FROM dom"
GRID_DENSIFY_SQL = EVENTS_GRID_CTE + "SELECT r, c, state FROM focal"
GRID_ACTIVE_CELLS_SQL = EVENTS_GRID_CTE + "SELECT r, c FROM focal WHERE state = 1"
GRID_CROP_SQL = EVENTS_GRID_CTE + "SELECT r, c, state FROM focal WHERE r BETWEEN 2 AND 11 AND c BETWEEN 8 AND 35"
GRID_NEIGHBOR_PAIRS_SQL = (
    EVENTS_GRID_CTE
    + """SELECT p.r, p.c, p.r + o.dr AS nr, p.c + o.dc AS nc
FROM pts p, (SELECT a AS dr, b AS dc FROM range(-1, 2) t1(a), range(-1, 2) t2(b) WHERE NOT (a = 0 AND b = 0)) o"""
)
GRID_NEIGHBOR_COUNTS_SQL = (
    EVENTS_GRID_CTE
    + """, ring AS (
  SELECT DISTINCT p.r + o.dr AS r, p.c + o.dc AS c
  FROM pts p, (SELECT a AS dr, b AS dc FROM range(-1, 2) t1(a), range(-1, 2) t2(b) WHERE NOT (a = 0 AND b = 0)) o
)
SELECT g.r, g.c, count(*) AS n
FROM ring g JOIN pts x ON x.r BETWEEN g.r - 1 AND g.r + 1 AND x.c BETWEEN g.c - 1 AND g.c + 1
                       AND NOT (x.r = g.r AND x.c = g.c)
GROUP BY g.r, g.c"""
)
GRID_FOCAL_SUM_SQL = EVENTS_GRID_CTE + "SELECT r, c, state, n FROM focal"
GRID_CLASSIFY_SQL = (
    EVENTS_GRID_CTE
    + f"""SELECT r, c, state, n, {_LABEL_SQL} AS label,
       CAST(CASE WHEN state = 1 THEN n BETWEEN 2 AND 3 ELSE n = 3 END AS INTEGER) AS new_state
FROM focal"""
)
GRID_ACTIVE_COUNT_SQL = EVENTS_GRID_CTE + "SELECT count(*) FILTER (WHERE state = 1) AS active FROM focal"
GRID_SORTED_CELLS_SQL = EVENTS_GRID_CTE + "SELECT r, c FROM pts ORDER BY r, c"
GRID_RECONCILE_SQL = (
    EVENTS_GRID_CTE
    + _passes_sql(MAJORITY, 1)
    + """
SELECT count(*) FILTER (WHERE a.r IS NOT NULL AND e.r IS NOT NULL) AS matched,
       count(*) FILTER (WHERE a.r IS NULL) AS missing,
       count(*) FILTER (WHERE e.r IS NULL) AS unexpected,
       count(*) FILTER (WHERE a.r IS NULL OR e.r IS NULL) = 0 AS ok
FROM s1 a FULL OUTER JOIN cells e ON a.r = e.r AND a.c = e.c"""
)
GRID_ROW_STRINGS_SQL = (
    EVENTS_GRID_CTE
    + """SELECT r, string_agg(CASE WHEN state = 1 THEN 'X' ELSE '.' END, '' ORDER BY c) AS pattern
FROM focal GROUP BY r"""
)
GRID_DENSITY_FILTER_SQL = EVENTS_GRID_CTE + _passes_sql(MAJORITY, FILTER_PASSES) + "\nSELECT r, c FROM s3"
GRID_FILTER_PROFILE_SQL = (
    EVENTS_GRID_CTE
    + _passes_sql(MAJORITY, FILTER_PASSES)
    + """
SELECT 1 AS pass_no, (SELECT count(*) FROM s1) AS active
UNION ALL SELECT 2, (SELECT count(*) FROM s2)
UNION ALL SELECT 3, (SELECT count(*) FROM s3)"""
)
EVENTS_REFERENCE_PASS_SQL = EVENTS_GRID_CTE + _passes_sql(REFERENCE, 1) + "\nSELECT r, c FROM s1"
EVENTS_LABEL_COUNTS_SQL = EVENTS_GRID_CTE + f"SELECT {_LABEL_SQL} AS label, count(*) AS cells FROM focal GROUP BY 1"

__all__ = [name for name in dir() if name.endswith("_SQL") or name.startswith(("event_", "despeckled_"))]

