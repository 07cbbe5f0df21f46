"""Cheapest repair of damaged conversations, row by row.

A repaired conversation is empty, or an optional system row followed by pairs of a user and an
assistant row. Rows are kept, given another role or deleted, and empty rows are inserted, each at a
price; a dynamic program over four states (nothing yet, system, user, assistant) finds the cheapest
way. Only a row's role initial and fault matter to it, so equal rows in succession are one run: the
cost from each state to each other is a min-plus matrix, its binary powers are cached, and a run of
n rows takes about log n products. The choices are then unrolled from the costs at the run's halves.

Spark numbers a conversation's rows, marks repeated ones and sorts; Python workers read each
conversation twice in that order, first one symbol for each row, then the texts, of which one is held
at a time. A conversation is repaired by one task, since its digest is a hash over all of it in order,
but that task keeps only a few bytes for each row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridops.llm.batches import slices

DELETE, INSERT, KEEP, REROLE = "DIKR"  # in ASCII order, which settles ties
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
ROLES = {"u": "user", "a": "assistant"}
START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
# Where each role initial leads from each state; a missing one is not allowed there.
NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
FILLER = tuple(next(i for i in steps if i in ROLES) for steps in NEXT)  # the role that an inserted or changed row takes
ACCEPTED = (START, ASSISTANT)
NEVER = float("inf")
FAULTS = ("blank", "duplicate", "truncated")
GONE, FINE = "gone", "fine"  # a row that left no trace but its conversation's id, and one without fault

SPACE = r"[\x20\x09-\x0D]"


def _insertions() -> list[list[float]]:
    """Cost of reaching each state from each other by insertions alone."""
    cost = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        at, price = state, 0
        while cost[state][at] > price:
            cost[state][at] = price
            at, price = NEXT[at][FILLER[at]], price + INSERT_COST
    return cost


def _product(first: tuple, then: tuple) -> tuple:
    return tuple(tuple(min(a + b for a, b in zip(row, column)) for column in zip(*then)) for row in first)


INSERTIONS = tuple(map(tuple, _insertions()))
AFTER_LAST = tuple(min(row[state] for state in ACCEPTED) for row in INSERTIONS)


def _choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for one row, in ASCII order. A symbol is the fault's initial, then the role's."""
    fault, role = symbol[0], symbol[1:]
    yield DELETE, DELETE_COST, state
    if fault in "bd":  # blank and duplicate rows have to go
        return
    extra = TRUNCATED_COST if fault == "t" else 0
    if role in NEXT[state]:
        yield KEEP, extra, NEXT[state][role]
    yield REROLE, REROLE_COST + extra, NEXT[state][FILLER[state]]


@lru_cache(maxsize=None)  # a few symbols, and as many powers as a run's length has binary digits
def power(symbol: str, exponent: int) -> tuple:
    """Min-plus transition of ``2 ** exponent`` equal rows, with any insertions before each."""
    if exponent:
        half = power(symbol, exponent - 1)
        return _product(half, half)
    row = [[NEVER] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _choices(symbol, state):
            row[state][after] = min(row[state][after], cost)
    return _product(INSERTIONS, tuple(map(tuple, row)))


def _before(symbol: str, length: int, costs: tuple) -> tuple:
    """Cheapest cost from each state on, ``length`` equal rows before a place where it is ``costs``."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            costs = tuple(min(a + b for a, b in zip(row, costs)) for row in power(symbol, exponent))
    return costs


def _unroll(symbol: str, length: int, state: int, after: tuple, edits: list[str]) -> int:
    """Append the edits of a run, the ASCII-least of the cheapest; ``after`` holds the costs behind it."""
    if length > 1:
        second = length // 2
        state = _unroll(symbol, length - second, state, _before(symbol, second, after), edits)
        return _unroll(symbol, second, state, after, edits)
    here = _before(symbol, 1, after)
    while True:
        options = {edit: (cost + after[to], to) for edit, cost, to in _choices(symbol, state)}
        to = NEXT[state][FILLER[state]]
        options[INSERT] = (INSERT_COST + here[to], to)
        edit = min(e for e, (cost, _) in options.items() if cost == here[state])
        edits.append(edit)
        state = options[edit][1]
        if edit != INSERT:
            return state


def cheapest_edits(symbols: Iterable[str]) -> tuple[int, str]:
    """The lowest cost of a repair and its edits, one letter each; ties go to the ASCII-least text.

    Each symbol stands for one row: ``b``, ``d``, ``t`` or ``f`` for blank, duplicate, truncated or fine,
    then the initial of its role.
    """
    runs = [(symbol, sum(1 for _ in rows)) for symbol, rows in groupby(symbols)]
    costs = [AFTER_LAST]
    for symbol, length in reversed(runs):
        costs.append(_before(symbol, length, costs[-1]))
    edits: list[str] = []
    total, state = costs.pop()[START], START
    for symbol, length in runs:
        state = _unroll(symbol, length, state, costs.pop(), edits)
    while state not in ACCEPTED:
        edits.append(INSERT)
        state = NEXT[state][FILLER[state]]
    return int(total), "".join(edits)


def repaired_rows(edits: str, rows: Iterator[tuple[str, str]]) -> Iterator[str]:
    """The repaired conversation as ``role:text`` rows."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        initial = role[:1] if edit == KEEP else FILLER[state]
        state = NEXT[state][initial]
        yield f"{role if edit == KEEP else ROLES[initial]}:{text}"


def marked_rows(rows: DataFrame, conversation: str, turn: str, role: str, text: str, present: Column) -> DataFrame:
    """``conv``, ``turn``, ``role``, ``text``, ``place`` and ``fault`` of every row, numbered by turn.

    Null roles and texts become one space. Null turns come first; rows of one turn are ordered by role and text.
    """
    filled = rows.select(
        F.col(conversation).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
        present.alias("present"),
    )
    order = [F.col("present").desc(), F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    copy = F.row_number().over(Window.partitionBy("conv", "present", "role", "text").orderBy("turn"))
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    cut = ~F.col("text").rlike(rf"[.!?]{SPACE}*\z")
    fault = F.when(~F.col("present"), GONE).when(blank, FAULTS[0]).when(F.col("copy") > 1, FAULTS[1]).when(cut, FAULTS[2]).otherwise(FINE)
    place = F.row_number().over(Window.partitionBy("conv").orderBy(*order))
    placed = filled.repartition("conv").withColumn("copy", copy).withColumn("place", place)
    return placed.select("conv", "turn", "role", "text", "place", fault.alias("fault"))


class _Conversation:
    """What one task keeps of the conversation it reads: a symbol for each row, then a running digest."""

    def __init__(self, conv):
        self.conv, self.faults, self.symbols = conv, dict.fromkeys(FAULTS, 0), []
        self.first = self.last = None
        self.turns = self.illegal = 0
        self.digest = hashlib.sha256()

    def see(self, turn, role: str, fault: str) -> None:
        if fault == GONE:
            return
        if fault in self.faults:
            self.faults[fault] += 1
        symbol = fault[0] + (role[:1] if role[:1] in ("s", "u", "a") else "-")
        if self.symbols and self.symbols[-1][1:] + symbol[1:] not in ("su", "ua", "au"):
            self.illegal += 1
        self.symbols.append(symbol)
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1

    def decide(self) -> None:
        self.cost, self.edits = cheapest_edits(self.symbols)
        self.symbols = []

    def write(self, rows: Iterator[tuple[str, str]]) -> None:
        for i, row in enumerate(repaired_rows(self.edits, rows)):
            self.digest.update(("\n" * (i > 0) + row).encode())

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, self.edits, self.digest.hexdigest())


RESULT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
STREAM = ["conv", "step", "place", "turn", "role", "text", "fault"]
_RESULTS_TOGETHER = 4096


def _row_stream(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slices(batches, STREAM.index("text")):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def repair(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", present: Column | None = None
) -> DataFrame:
    """One row for each conversation: its faults, the cheapest repair's cost and edits, and the digest of the result.

    ``gaps`` counts missing turns between the first and the last. Each row counts for its first fault: ``blank``
    (no visible character), ``duplicate`` (role and text seen earlier) or ``truncated`` (its last visible character
    ends no sentence). ``illegal`` counts neighbours whose roles do not follow each other. ``audit`` has one letter
    for each edit in order: Delete, Insert, Keep, Rerole; ``repaired_sha256`` hashes the repaired ``role:text`` rows.

    Null roles and texts read as one space, null turns come first and leave no gap, a null conversation id is one
    conversation, and other columns are not read. Rows where ``present`` is false are passed over, but their
    conversations are still returned: without rows a conversation has zeros and an empty audit. An empty table gives
    no rows.
    """
    marked = marked_rows(rows, conversation, turn, role, text, F.lit(True) if present is None else F.coalesce(present, F.lit(False)))
    # Each row twice: first without its text, to decide, then with it, to write.
    steps = F.when(F.col("fault") == GONE, F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    twice = marked.withColumn("step", F.explode(steps)).withColumn("text", F.when(F.col("step") == 1, F.col("text")))
    kind = rows.schema[conversation].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", *(field.split()[0] for field in RESULT.split(", "))]
        done = []
        for _, steps in groupby(_row_stream(batches), key=lambda row: row[0]):
            found = None
            for step, part in groupby(steps, key=lambda row: row[1]):
                if step == 0:
                    for conv, _, _, turn_no, role_name, _, fault in part:
                        found = found or _Conversation(conv)
                        found.see(turn_no, role_name, fault)
                    found.decide()
                else:
                    found.write((role_name, body) for _, _, _, _, role_name, body, _ in part)
            done.append(dict(zip(names, found.result())))
            if len(done) == _RESULTS_TOGETHER:
                yield pa.RecordBatch.from_pylist(done)
                done = []
        if done:
            yield pa.RecordBatch.from_pylist(done)

    ordered = twice.select(*STREAM).sortWithinPartitions("conv", "step", "place")
    return ordered.mapInArrow(run, f"conv {kind.simpleString()}, {RESULT}").withColumnRenamed("conv", conversation)
