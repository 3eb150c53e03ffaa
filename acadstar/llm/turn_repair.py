"""Repair the turn order of dialogues with the cheapest edits.

A sound dialogue is empty, or turns of user and assistant in alternation that
end with the assistant, after at most one system turn. Turns are kept, given
another role, deleted or inserted, at the prices below.

One shuffle brings a dialogue's turns together. They are first read from the
last to the first: for each of the four states that a dialogue can be in, a
turn gets the first edit of the cheapest way on, a plan of four letters. Spark
then sorts the same partition forwards, and the plans are followed. Both
passes are streams that carry a few numbers from one Arrow batch to the next;
turns and plans wait in Spark's sort, which spills. So a dialogue of any length
needs little memory, though one task reads it from end to end.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, UNFINISHED = 4, 3, 3, 3
SPACES = " \t\n\x0b\f\r"

# States by the turn before: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
EXPECTED = (USER, USER, ASSISTANT, USER)
KEEPABLE = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLE = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)
NO_TURN_LEFT = (0, 2 * INSERT, INSERT, 0)

STEPS = "conv_id string, turn string, edit string, fault string, role string, new_role string, text string"
SUMMARY = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


@cache
def ways_on(ahead: tuple[int, ...], initial: str, fault: str | None) -> tuple[str, tuple[int, ...]]:
    """The best edit in each state before a turn, and what the way on costs from there.

    `ahead` holds the costs after the turn. Of equally cheap ways the letter
    that sorts first wins. Costs are relative to the least, so few tuples occur.
    """
    best = []
    for state in range(4):
        ways = [(DELETE + ahead[state], "D")]
        if fault not in ("blank", "duplicate"):
            price = UNFINISHED if fault else 0
            ways.append((price + REROLE + ahead[EXPECTED[state]], "R"))
            if (state, initial) in KEEPABLE:
                ways.append((price + ahead[KEEPABLE[state, initial]], "K"))
        best.append(min(ways))
    best[USER], best[ASSISTANT] = (min(best[USER], (INSERT + best[ASSISTANT][0], "I")),
                                   min(best[ASSISTANT], (INSERT + best[USER][0], "I")))
    for state in (START, SYSTEM):
        best[state] = min(best[state], (INSERT + best[USER][0], "I"))
    least = min(cost for cost, _ in best)
    return "".join(edit for _, edit in best), tuple(cost - least for cost, _ in best)


def plan_backwards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds `plan` to turns that arrive last turn first."""
    dialogue, ahead = object(), NO_TURN_LEFT
    for rows in batches:
        plans = []
        for conv_id, role, fault in zip(rows.conv_id, rows.role, rows.fault):
            if conv_id != dialogue:
                dialogue, ahead = conv_id, NO_TURN_LEFT
            plan, ahead = ways_on(ahead, role[:1], fault)
            plans.append(plan)
        yield rows.assign(plan=plans)


def follow_plans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per edit, from planned turns that arrive first turn first."""
    columns = [c.split()[0] for c in STEPS.split(", ")]
    dialogue, state = object(), START

    def insert() -> tuple:
        nonlocal state
        state = EXPECTED[state]
        return dialogue, None, "I", None, None, ROLE[state], ""

    for rows in batches:
        steps = []
        for conv_id, turn, role, text, fault, plan in rows.itertuples(index=False):
            if conv_id != dialogue:
                while state not in COMPLETE:
                    steps.append(insert())
                dialogue, state = conv_id, START
            while plan[state] == "I":
                steps.append(insert())
            edit, new_role = plan[state], None
            if edit == "K":
                state, new_role = KEEPABLE[state, role[:1]], role
            elif edit == "R":
                state = EXPECTED[state]
                new_role = ROLE[state]
            steps.append((conv_id, turn, edit, fault, role, new_role, text))
        yield pd.DataFrame(steps, columns=columns)
    steps = []
    while state not in COMPLETE:
        steps.append(insert())
    yield pd.DataFrame(steps, columns=columns)


def fault_of(text: Column, seen: Column) -> Column:
    """The first fault of a turn: blank, duplicate or truncated; null if it has none."""
    end = F.rtrim(text, F.lit(SPACES))
    return (F.when(end == "", "blank").when(seen, "duplicate")
            .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))


def repair(turns: DataFrame) -> DataFrame:
    """The edits of every dialogue: conv_id, turn, edit, fault, role, new_role and text.

    Takes conv_id, turn, role and text; other columns play no part. Rows with
    a new_role are the repaired dialogue. `edit` is K (keep), R (other role), D
    (delete) or I (insert an empty turn, which has no turn number). The rows of
    a dialogue stand together in their new order until the next shuffle.

    Turns count in the order of turn (nulls first), role and text. A null role
    or text is empty. A repeated row is a duplicate and goes. Rows with a null
    conv_id are one dialogue. An empty table gives an empty one.
    """
    types = dict(turns.dtypes)
    typed = [F.col(c).cast(types[c]) for c in ("conv_id", "turn")]
    # Ids pass through pandas as text, since whole numbers beside nulls would lose digits there.
    as_text = [F.col(c).cast("string") for c in ("conv_id", "turn")]
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    backwards = (
        turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id").withColumn("nth", F.row_number().over(alike))
        .sortWithinPartitions(*[F.col(c).desc() for c in ("conv_id", "turn", "role", "text", "nth")]))
    planned = backwards.select(*as_text, "role", "text", fault_of(F.col("text"), F.col("nth") > 1).alias("fault"), "nth")
    planned = planned.mapInPandas(
        plan_backwards, "conv_id string, turn string, role string, text string, fault string, nth int, plan string")
    forwards = (planned.select(*typed, "role", "text", "fault", "nth", "plan")
                .sortWithinPartitions("conv_id", "turn", "role", "text", "nth"))
    steps = forwards.select(*as_text, "role", "text", "fault", "plan").mapInPandas(follow_plans, STEPS)
    return steps.select(*typed, "edit", "fault", "role", "new_role", "text")


class Report:
    """What is known of one dialogue while its edits stream by."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.last_turn, self.first_turn, self.turns = conv_id, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.cost, self.before = 0, 0, None
        self.audit, self.digest, self.joint = io.StringIO(), hashlib.sha256(), b""

    def add(self, turn: str | None, edit: str, fault: str | None, role: str | None, new_role: str | None, text: str) -> None:
        self.audit.write(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit]
        if fault:
            self.faults[fault] += 1
            self.cost += UNFINISHED if fault == "truncated" and edit != "D" else 0
        if edit != "I":
            if self.before is not None:
                self.illegal += self.before + role[:1] not in ("su", "ua", "au")
            self.before = role[:1]
            if turn is not None and int(turn) != self.last_turn:
                self.last_turn, self.turns = int(turn), self.turns + 1
                self.first_turn = self.last_turn if self.first_turn is None else self.first_turn
        if new_role is not None:
            self.digest.update(self.joint + f"{new_role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.getvalue(),
                self.digest.hexdigest())


def report_stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in SUMMARY.split(", ")]
    report = None
    for rows in batches:
        done = []
        for conv_id, *step in rows.itertuples(index=False):
            if report is None or conv_id != report.conv_id:
                if report:
                    done.append(report.row())
                report = Report(conv_id)
            report.add(*step)
        yield pd.DataFrame(done, columns=columns)
    if report:
        yield pd.DataFrame([report.row()], columns=columns)


def summarise(steps: DataFrame) -> DataFrame:
    """One row per dialogue of `repair`, whose rows must come straight from it, in their order.

    gaps counts the turn numbers missing between the first and the last;
    illegal the neighbours that may not follow each other before the repair.
    audit holds the letters of the edits, and repaired_sha256 the digest of
    the repaired turns, written as role:text and joined by line breaks.
    """
    kind = dict(steps.dtypes)["conv_id"]
    rows = steps.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"),
                        "edit", "fault", "role", "new_role", "text").mapInPandas(report_stream, SUMMARY)
    return rows.withColumn("conv_id", F.col("conv_id").cast(kind))
