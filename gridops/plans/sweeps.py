"""Every cleaning rule on every board for several passes: what survives, and which rule meets the drawn masks best.

All rules start from the same tiles of board cells, which are dealt out once. A task then runs every rule on its
tiles for up to sixteen passes and returns only counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridops.functions.bounds import BOUND_COLUMNS
from gridops.functions.rules import RULE_COLUMNS, rule_problem
from gridops.operators import Grids
from gridops.operators.tiles import HALO, NEVER_FILLS, PLACE, cells_to_tiles, count_cells, surroundings, tile_passes
from gridops.plans.evolve import boards_with_targets, run_evolution, target_cells
from gridops.plans.inputs import KEYS, board_inputs
from gridops.session import bounded_broadcast, join_parameters

SWEEP_PASSES = 10
PAIR = [*KEYS, *RULE_COLUMNS]


def usable_rules(rules: DataFrame) -> DataFrame:
    """(rule_id, keep_lo..fill_hi) of every valid rule; a rule that never fills gets a count that never occurs."""
    fills = [F.coalesce(c, F.lit(NEVER_FILLS)).alias(c) for c in RULE_COLUMNS[2:]]
    return rules.where(rule_problem().isNull()).select("rule_id", *RULE_COLUMNS[:2], *fills)


def inlined_ranges(rules: DataFrame) -> Column:
    """The distinct ranges of some usable rules as a literal array: 45 keep by 37 fill ranges at most, whatever the table holds."""
    ranges = rules.select(*RULE_COLUMNS).distinct().collect()
    structs = [F.struct(*(F.lit(row[c]).cast("int").alias(c) for c in RULE_COLUMNS)) for row in ranges]
    return F.array(*structs).cast(f"array<struct<{','.join(f'{c}:int' for c in RULE_COLUMNS)}>>")


def run_rules(cells: DataFrame, grids: Grids, ranges: Column, passes: int, mask: DataFrame | None = None) -> DataFrame:
    """(board_id, keep_lo..fill_hi, pass_no, active, changed, matched) for every board, range and pass with cells before or after it.

    ``active`` counts the cells after the pass, ``changed`` those whose state differs from before, ``matched`` the
    active ones that ``mask`` (board_id, r, c) holds.
    """
    drawn = None if mask is None else cells_to_tiles(mask, KEYS).withColumnRenamed("rows", "drawn").checkpoint()
    tiles, counts = cells_to_tiles(cells, KEYS), []
    for first in range(1, passes + 1, HALO):
        last = min(first + HALO - 1, passes)
        # The first neighbours are those of all rules; later ones are each rule's own.
        own = [] if first == 1 else list(RULE_COLUMNS)
        near = surroundings(grids.attach(tiles), [*KEYS, *own, *BOUND_COLUMNS])
        if drawn is not None:
            near = near.join(drawn, [*KEYS, *PLACE], "left")
        if first == 1:
            near = near.repartition(*KEYS, *PLACE).select("*", F.inline(ranges))
        ran = tile_passes(near, PAIR, first, last, every_state=False)
        if last < passes:
            ran = ran.checkpoint()
            tiles = ran.where((F.col("pass_no") == last) & (F.col("active") > 0)).select(*PAIR, *PLACE, "rows")
        counts.append(ran.groupBy(*PAIR, "pass_no").agg(
            F.sum("active").alias("active"), F.sum(F.col("born") + F.col("died")).alias("changed"), F.sum("matched").alias("matched")
        ))
    return reduce(DataFrame.unionByName, counts)


def rule_sweep_passes(spark: SparkSession, data_dir: str, passes: int = SWEEP_PASSES) -> DataFrame:
    """Active and changed cells of every valid board after each of ten passes of every valid rule; 0 where a board is empty."""
    inputs = board_inputs(spark, data_dir)
    rules = usable_rules(inputs.rules)
    ranges = inlined_ranges(rules)
    counts = run_rules(inputs.cells(), inputs.grids, ranges, passes)
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    spine = inputs.grids.key_table().select(*KEYS, F.inline(ranges)).select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass_no"))
    complete = spine.join(counts, [*PAIR, "pass_no"], "left").select(*PAIR, "pass_no", number("active"), number("changed"))
    return complete.join(rules, list(RULE_COLUMNS)).select(*KEYS, "rule_id", "pass_no", "active", "changed")


def rule_target_score(spark: SparkSession, data_dir: str, passes: int = SWEEP_PASSES) -> DataFrame:
    """How well each valid rule, after each of ten passes, reproduces the drawn masks of all boards together.

    ``score`` is the share of matched cells among all that are drawn, active or both; null if there are none.
    """
    inputs = board_inputs(spark, data_dir)
    rules = usable_rules(inputs.rules)
    ranges = inlined_ranges(rules)
    boards = boards_with_targets(inputs).checkpoint()
    listed, small = bounded_broadcast(boards)
    mask = target_cells(inputs).checkpoint()
    counts = run_rules(join_parameters(inputs.cells(), listed, KEYS, small, "left_semi"), inputs.grids, ranges, passes, mask)
    sums = counts.groupBy(*RULE_COLUMNS, "pass_no").agg(F.sum("active").alias("active"), F.sum("matched").alias("matched"))
    spine = rules.select("*", F.explode(F.sequence(F.lit(1), F.lit(passes))).alias("pass_no"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    scored = spine.join(sums, [*RULE_COLUMNS, "pass_no"], "left").select(
        "rule_id",
        "pass_no",
        number("matched").alias("matched"),
        (F.lit(mask.count()) - number("matched")).alias("missing"),
        (number("active") - number("matched")).alias("unexpected"),
    )
    return scored.withColumn("score", F.try_divide(F.col("matched"), F.col("matched") + F.col("missing") + F.col("unexpected")))


def target_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid board with a mask: the pass of its own rule that comes closest to the mask, and how many cells still differ.

    Read from the stored passes of the main job. The earliest of equally close passes counts; pass 0 is the start.
    """
    inputs = board_inputs(spark, data_dir)
    boards = boards_with_targets(inputs)
    mask = target_cells(inputs).checkpoint()
    drawn = cells_to_tiles(mask, KEYS).withColumnRenamed("rows", "drawn")
    both = F.coalesce(count_cells(F.zip_with("rows", "drawn", lambda a, b: a.bitwiseAND(b))), F.lit(0))
    compared = run_evolution(inputs).tiles().join(drawn, [*KEYS, *PLACE], "left").groupBy(*KEYS, "pass_no").agg(
        F.sum("active").alias("active"), F.sum(both).alias("matched")
    )
    steps = inputs.grids.param_table(["passes"]).join(boards, KEYS, "left_semi")
    expected = mask.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("expected"))
    spine = steps.select(*KEYS, F.explode(F.sequence(F.lit(0), "passes")).alias("pass_no")).join(expected, KEYS, "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    apart = number("active") + number("expected") - 2 * number("matched")
    best = spine.join(compared, [*KEYS, "pass_no"], "left").groupBy(*KEYS).agg(F.min(F.struct(apart.alias("difference"), F.col("pass_no").cast("int").alias("best_pass"))).alias("b"))
    return best.select(*KEYS, "b.best_pass", "b.difference")
