"""The main job: evolve every valid board under its own rule, and its reports.

Every finished pass is written to a run folder (``PassRunner``), so a stopped
run resumes from the last finished pass, and the reports (profile, changes,
window counts, target check) read the stored passes instead of recomputing
them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.rules import RULE_COLUMNS, next_state, rule_problem
from gridops.operators import PassRunner, reconcile, sorted_cells, state_histogram
from gridops.operators.passes import PASS_COLUMNS, inputs_digest
from gridops.operators.tiles import HALO, PLACE, cells_to_tiles, count_cells, lines_to_cells, surroundings, tile_lines, tile_passes
from gridops.plans.inputs import BOARD_CTE, KEYS, BoardInputs, board_inputs, normalised
from gridops.plans.output import table_folder
from gridops.session import DEFAULT_BROADCAST_ROWS, join_parameters, new_run_dir, workspace
from gridops.storage import claim_folder, replace_table, write_once

CYCLE_PASSES = 50
# Settled boards are looked for after every so many passes.
CYCLE_CHECK_EVERY = 10


def run_evolution(inputs: BoardInputs, run_dir: str | None = None) -> PassRunner:
    """Run (or resume) every valid board's own rule for its own pass count.

    With ``run_dir`` the passes are kept in ``run_dir/passes``. Without it
    they are kept in a folder named after a digest of the inputs, so the
    main job and its reports share the finished passes of identical inputs.
    """
    if run_dir:
        return PassRunner(inputs.cells(), inputs.grids, root=f"{run_dir}/passes").run()
    base = f"{workspace(inputs.spark)}/gridops/board_evolve_passes"
    return PassRunner(inputs.cells(), inputs.grids, base=base).run()


def _report_folder(spark: SparkSession, data_dir: str, name: str, run_dir: str | None) -> str:
    return f"{run_dir}/{name}" if run_dir else table_folder(spark, data_dir, f"board_evolve_{name}")


def evolve_boards(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write and return the final cells of every valid board.

    Passing the ``run_dir`` of a stopped run resumes it after its last
    finished pass. The table is replaced, in ``run_dir`` or in its fixed place.
    """
    runner = run_evolution(board_inputs(spark, data_dir), run_dir)
    return replace_table(runner.final_cells(), _report_folder(spark, data_dir, "final_cells", run_dir))


def evolve_profile(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write and return active cells per board after each of its passes."""
    runner = run_evolution(board_inputs(spark, data_dir), run_dir)
    return replace_table(runner.profile(), _report_folder(spark, data_dir, "profile", run_dir))


def evolve_sorted(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """The final cells of every board in board, then row-major order."""
    runner = run_evolution(board_inputs(spark, data_dir), run_dir)
    return sorted_cells(runner.final_cells(), KEYS)


def evolve_changes(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per board and pass: cells born, cells died, cells active."""
    return run_evolution(board_inputs(spark, data_dir), run_dir).changes()


def evolve_stable_cells(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Cells active at the start and after every pass of the main job: each board's stable core.

    Read from the stored passes in one scan: a cell is stable when all passes
    0..passes of its board hold it. Boards with 0 passes report their
    starting cells.
    """
    runner = run_evolution(board_inputs(spark, data_dir), run_dir)
    seen = tile_lines(runner.tiles(), [*KEYS, "passes"]).groupBy(*KEYS, *PLACE, "i").agg(
        F.bit_and("bits").alias("bits"), F.count(F.lit(1)).alias("times"), F.max("passes").alias("passes")
    )
    return lines_to_cells(seen.where(F.col("times") == F.col("passes") + 1), KEYS)


def target_cells(inputs: BoardInputs, by_reviewer: bool = False) -> DataFrame:
    """Distinct drawn target cells inside their valid board's bounds.

    (board_id[, reviewer], r, c); null and out-of-bounds cells are ignored.
    """
    targets = inputs.table("targets").where(F.col("r").isNotNull() & F.col("c").isNotNull())
    extra = [normalised(F.col("drawn_by")).alias("reviewer")] if by_reviewer else []
    in_board = inputs.grids.clip(targets.select(*KEYS, *extra, "r", "c"))
    return in_board.distinct()


def boards_with_targets(inputs: BoardInputs) -> DataFrame:
    """Valid boards that have at least one targets row."""
    drawn = inputs.table("targets").select(*KEYS).distinct()
    return inputs.grids.key_table().join(drawn, KEYS, "left_semi")


def check_targets(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write and return the comparison of each board's final cells with its target mask."""
    inputs = board_inputs(spark, data_dir)
    final = run_evolution(inputs, run_dir).final_cells()
    checked = reconcile(final, target_cells(inputs), KEYS, spine=boards_with_targets(inputs))
    return replace_table(checked, _report_folder(spark, data_dir, "target_check", run_dir))


def rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active cells of every valid board after one pass of every valid rule.

    A pass's outcome depends only on each coordinate's (state, n), so each
    board is reduced to its (state, n) histogram, at most eighteen rows, and
    the rules are evaluated on it. Rules with equal ranges act alike; only
    their distinct ranges are gathered and inlined. A valid rule has at most
    45 keep ranges and 37 fill ranges, so there are 1,665 at most, however
    many rules the table holds.
    """
    inputs = board_inputs(spark, data_dir)
    ranges = F.concat_ws(" ", *RULE_COLUMNS).alias("ranges")
    rules = inputs.rules.where(rule_problem().isNull()).select("rule_id", *RULE_COLUMNS, ranges)
    distinct = rules.select("ranges", *RULE_COLUMNS).distinct().collect()
    fields = "array<struct<ranges:string,keep_lo:int,keep_hi:int,fill_lo:int,fill_hi:int>>"
    inlined = F.array(*[F.struct(F.lit(row["ranges"]), *[F.lit(row[c]).cast("int") for c in RULE_COLUMNS]) for row in distinct])
    # Untouched coordinates have a histogram row too, so every valid board appears.
    histogram = state_histogram(inputs.cells(), inputs.grids).select("*", F.inline(inlined.cast(fields)))
    outcome = histogram.groupBy(*KEYS, "ranges").agg(
        F.sum(F.when(next_state(F.col("state"), F.col("n")) == 1, F.col("cells")).otherwise(0)).cast("bigint").alias("active")
    )
    return outcome.join(rules.select("rule_id", "ranges"), "ranges").select(*KEYS, "rule_id", "active")


def _tile_digests(tiles: DataFrame, keep_state_of: int) -> DataFrame:
    """(board_id, tr, tc, pass_no, active, h1, h2, rows) of tiles with cells; only one pass keeps its rows."""
    return tiles.where("active > 0").select(
        *KEYS, *PLACE, "pass_no", "active",
        F.xxhash64(*PLACE, "rows").alias("h1"), F.xxhash64(F.lit("cycle"), "rows", *reversed(PLACE)).alias("h2"),
        F.when(F.col("pass_no") == keep_state_of, F.col("rows")).alias("rows"),
    )


def _digests(stored: DataFrame, spine: DataFrame) -> DataFrame:
    """(board_id, pass_no, n, h1, h2): an order-free digest of each board's cell set per pass.

    ``spine`` lists the (board_id, pass_no) to report; a board without cells
    in a pass gets (0, 0, 0). Two independent 64-bit hashes of its tiles are
    xor-folded, so equal digests mean equal sets except with negligible
    probability.
    """
    digest = stored.groupBy(*KEYS, "pass_no").agg(F.sum("active").alias("n"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
    return spine.join(digest, [*KEYS, "pass_no"], "left").select(
        *KEYS, "pass_no", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n", "h1", "h2")]
    )


def cycle_detect(
    spark: SparkSession,
    data_dir: str,
    passes: int = CYCLE_PASSES,
    run_dir: str | None = None,
    check_every: int = CYCLE_CHECK_EVERY,
) -> DataFrame:
    """When each board first repeats an earlier state, within ``passes`` passes.

    ``check_every`` passes (at most ``HALO``) of the still-running boards are
    one write to the run folder. They are then digested per board; a board
    whose digest equals one of its earlier digests has settled, records
    (first_repeat, period, active) and drops out of the later passes, so the
    work shrinks as boards settle. The run stops early once every board has
    settled. With the ``run_dir`` of a stopped run, steps that it finished are
    read instead of repeated.
    """
    inputs = board_inputs(spark, data_dir)
    grids = inputs.grids
    start = cells_to_tiles(inputs.cells(), KEYS)
    if run_dir:
        claim_folder(spark, run_dir, f"{inputs_digest(start, grids)}-{passes}-{check_every}")
    else:
        run_dir = new_run_dir(spark, "board_cycles")
    boards = grids.key_table()
    running = boards
    running_count = boards.count()
    start = start.withColumns({"pass_no": F.lit(0), "active": count_cells(F.col("rows"))})
    state = write_once(_tile_digests(start, 0), f"{run_dir}/tiles-00000")
    digests = [write_once(_digests(state, boards.withColumn("pass_no", F.lit(0))), f"{run_dir}/digest-00000")]
    settled: list[DataFrame] = []
    step = max(1, min(check_every, HALO))
    for first in range(1, passes + 1 if running_count else 1, step):
        p = min(first + step - 1, passes)
        near = surroundings(grids.attach(state.select(*KEYS, *PLACE, "rows"), PASS_COLUMNS), [*KEYS, *PASS_COLUMNS])
        block = write_once(_tile_digests(tile_passes(near, KEYS, first, p), p), f"{run_dir}/tiles-{p:05d}")
        state = block.where(F.col("pass_no") == p)
        spine = running.select(*KEYS, F.explode(F.sequence(F.lit(first), F.lit(p))).alias("pass_no"))
        digests.append(write_once(_digests(block, spine), f"{run_dir}/digest-{p:05d}"))
        # Boards with a repeat among earlier passes have settled, so the later of the two passes is a new one.
        later, earlier = digests[-1].alias("later"), reduce(DataFrame.unionByName, digests).alias("earlier")
        matches = later.join(earlier, [*KEYS, "n", "h1", "h2"], "inner").where(
            F.col("earlier.pass_no") < F.col("later.pass_no")
        )
        first_match = matches.groupBy(*KEYS).agg(
            F.min(F.struct(F.col("later.pass_no").alias("p"), F.col("earlier.pass_no").alias("q"), F.col("n"))).alias("m")
        )
        newly = first_match.select(
            *KEYS,
            F.col("m.p").cast("int").alias("first_repeat"),
            (F.col("m.p") - F.col("m.q")).cast("int").alias("period"),
            F.col("m.n").cast("bigint").alias("active"),
        )
        settled.append(write_once(newly, f"{run_dir}/settled-{p:05d}"))
        running_count -= settled[-1].count()
        running = boards.join(reduce(DataFrame.unionByName, settled).select(*KEYS), KEYS, "left_anti")
        if running_count == 0:
            break
        few = running_count <= DEFAULT_BROADCAST_ROWS
        state = join_parameters(state, F.broadcast(running) if few else running, KEYS, few, "left_semi")
    last = state.groupBy(*KEYS).agg(F.sum("active").alias("n"))
    unsettled = running.join(last, KEYS, "left").select(
        *KEYS,
        F.lit(None).cast("int").alias("first_repeat"),
        F.lit(None).cast("int").alias("period"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("active"),
    )
    return reduce(DataFrame.unionByName, settled, unsettled)


# ----------------------------------------------------------------------
# The same results in DuckDB SQL, over views boards, cell_rules and marks.

BOARD_RULE_SWEEP_SQL = (
    BOARD_CTE
    + """, rules_ok AS (
  SELECT * FROM cell_rules
  WHERE keep_lo IS NOT NULL AND keep_hi IS NOT NULL AND 0 <= keep_lo AND keep_lo <= keep_hi AND keep_hi <= 8
    AND ((fill_lo IS NULL AND fill_hi IS NULL)
         OR (fill_lo IS NOT NULL AND fill_hi IS NOT NULL AND 1 <= fill_lo AND fill_lo <= fill_hi AND fill_hi <= 8))
)
SELECT v.board_id, q.rule_id,
       (SELECT count(*) FROM focal f WHERE f.board_id = v.board_id
          AND CASE WHEN f.state = 1 THEN f.n BETWEEN q.keep_lo AND q.keep_hi
                   ELSE coalesce(f.n BETWEEN q.fill_lo AND q.fill_hi, FALSE) END) AS active
FROM vb v, rules_ok q"""
)

# ``ev`` holds every valid board's cells after each pass 0..passes of its own
# rule: a recursive CTE whose step scatters the previous pass over the 3 x 3
# stencil, as a pass is defined.
EVOLVE_CTE = BOARD_CTE.replace("WITH verdict AS", "WITH RECURSIVE verdict AS", 1) + """, ev(board_id, pass_no, r, c) AS (
  SELECT x.board_id, 0, x.r, x.c FROM cells x
  UNION ALL
  SELECT board_id, pass_no, r, c FROM (
    SELECT e.board_id, e.pass_no + 1 AS pass_no, e.r + o.dr AS r, e.c + o.dc AS c,
           max(CASE WHEN o.dr = 0 AND o.dc = 0 THEN 1 ELSE 0 END) AS state,
           sum(CASE WHEN o.dr = 0 AND o.dc = 0 THEN 0 ELSE 1 END) AS n,
           any_value(v.keep_lo) AS keep_lo, any_value(v.keep_hi) AS keep_hi,
           any_value(v.fill_lo) AS fill_lo, any_value(v.fill_hi) AS fill_hi,
           any_value(v.r_min) AS r_min, any_value(v.r_max) AS r_max,
           any_value(v.c_min) AS c_min, any_value(v.c_max) AS c_max
    FROM ev e JOIN vb v ON v.board_id = e.board_id AND e.pass_no < v.passes,
         (SELECT a AS dr, b AS dc FROM range(-1, 2) t1(a), range(-1, 2) t2(b)) o
    GROUP BY e.board_id, e.pass_no + 1, e.r + o.dr, e.c + o.dc
  ) WHERE r BETWEEN r_min AND r_max AND c BETWEEN c_min AND c_max
      AND CASE WHEN state = 1 THEN n BETWEEN keep_lo AND keep_hi ELSE coalesce(n BETWEEN fill_lo AND fill_hi, FALSE) END
), final AS (
  SELECT e.board_id, e.r, e.c FROM ev e JOIN vb v ON v.board_id = e.board_id WHERE e.pass_no = v.passes
), pass_spine AS (
  SELECT board_id, CAST(unnest(range(1, passes + 1)) AS INTEGER) AS pass_no FROM vb WHERE passes >= 1
)
"""

BOARD_EVOLVE_SQL = EVOLVE_CTE + "SELECT board_id, r, c FROM final"
BOARD_EVOLVE_SORTED_SQL = EVOLVE_CTE + "SELECT board_id, r, c FROM final ORDER BY board_id, r, c"
BOARD_EVOLVE_PROFILE_SQL = (
    EVOLVE_CTE
    + """SELECT s.board_id, s.pass_no, count(e.r) AS active
FROM pass_spine s LEFT JOIN ev e ON e.board_id = s.board_id AND e.pass_no = s.pass_no
GROUP BY s.board_id, s.pass_no"""
)
BOARD_PASS_CHANGES_SQL = (
    EVOLVE_CTE
    + """SELECT s.board_id, s.pass_no,
       (SELECT count(*) FROM ev a WHERE a.board_id = s.board_id AND a.pass_no = s.pass_no
          AND NOT EXISTS (SELECT 1 FROM ev b WHERE b.board_id = a.board_id AND b.pass_no = s.pass_no - 1
                          AND b.r = a.r AND b.c = a.c)) AS born,
       (SELECT count(*) FROM ev b WHERE b.board_id = s.board_id AND b.pass_no = s.pass_no - 1
          AND NOT EXISTS (SELECT 1 FROM ev a WHERE a.board_id = b.board_id AND a.pass_no = s.pass_no
                          AND a.r = b.r AND a.c = b.c)) AS died,
       (SELECT count(*) FROM ev a WHERE a.board_id = s.board_id AND a.pass_no = s.pass_no) AS active
FROM pass_spine s"""
)
BOARD_STABLE_CELLS_SQL = (
    EVOLVE_CTE
    + """SELECT e.board_id, e.r, e.c FROM ev e JOIN vb v ON v.board_id = e.board_id
GROUP BY e.board_id, e.r, e.c, v.passes HAVING count(*) = v.passes + 1"""
)
BOARD_TARGET_CHECK_SQL = (
    EVOLVE_CTE
    + """, mask AS (
  SELECT DISTINCT t.board_id, t.r, t.c FROM targets t JOIN vb v ON v.board_id = t.board_id
  WHERE t.r IS NOT NULL AND t.c IS NOT NULL AND t.r BETWEEN v.r_min AND v.r_max AND t.c BETWEEN v.c_min AND v.c_max
)
SELECT board_id, matched, missing, unexpected, missing = 0 AND unexpected = 0 AS ok FROM (
  SELECT b.board_id,
         (SELECT count(*) FROM mask m JOIN final f USING (board_id, r, c) WHERE m.board_id = b.board_id) AS matched,
         (SELECT count(*) FROM mask m WHERE m.board_id = b.board_id
            AND NOT EXISTS (SELECT 1 FROM final f WHERE f.board_id = m.board_id AND f.r = m.r AND f.c = m.c)) AS missing,
         (SELECT count(*) FROM final f WHERE f.board_id = b.board_id
            AND NOT EXISTS (SELECT 1 FROM mask m WHERE f.board_id = m.board_id AND f.r = m.r AND f.c = m.c)) AS unexpected
  FROM (SELECT DISTINCT board_id FROM targets WHERE board_id IN (SELECT board_id FROM vb)) b
)"""
)
