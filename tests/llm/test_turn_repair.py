"""Dialogues here are made up for the tests."""

import hashlib
import itertools
import random
import re

from acadstar.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?")


def judged(rows):
    """(role, text, fault) of each turn, in order."""
    seen, out = set(), []
    for _, role, text in rows:
        solid = text.rstrip(" \t\n\x0b\f\r")
        fault = ("blank" if not solid else "duplicate" if (role, text) in seen
                 else None if solid[-1] in ".!?" else "truncated")
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def cheapest(turns, most_inserts=4):
    """Every way to edit a short dialogue, tried one by one: cost, audit and repaired turns."""
    ways = []

    def go(i, inserts, cost, audit, made):
        if i == len(turns):
            if SOUND.fullmatch("".join(role[:1] or "-" for role, _ in made)):
                ways.append((cost, audit, made))
        else:
            role, text, fault = turns[i]
            go(i + 1, inserts, cost + 4, audit + "D", made)
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                go(i + 1, inserts, cost + extra, audit + "K", [*made, (role, text)])
                for other in ("user", "assistant"):
                    go(i + 1, inserts, cost + extra + 3, audit + "R", [*made, (other, text)])
        if inserts < most_inserts:
            for other in ("user", "assistant"):
                go(i, inserts + 1, cost + 3, audit + "I", [*made, (other, "")])

    go(0, 0, 0, "", [])
    return min(ways)


def test_cheapest_edits_equal_all_ways_tried(spark):
    rng = random.Random(12)
    roles = ["user", "assistant", "system", "tool", ""]
    texts = ["Yes.", "No!", "and then", " \n", "", "Why? ", "é"]
    talks = {i: sorted((rng.choice([1, 2, 4, 5, 9]), rng.choices(roles, [6, 6, 2, 1, 1])[0], rng.choice(texts))
                       for _ in range(1 + i % 4)) for i in range(160)}
    rows = [(i, *turn, "x") for i, talk in talks.items() for turn in talk]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    got = {r.conv_id: r for r in turn_repair.summarise(turn_repair.repair(turns)).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        faults = judged(talk)
        cost, audit, made = cheapest(faults)
        numbers = [t for t, _, _ in talk]
        r = got[i]
        assert (r.cost, r.audit) == (cost, audit), talk
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in made).encode()).hexdigest()
        assert (r.blank, r.duplicate, r.truncated) == tuple(
            sum(f == kind for _, _, f in faults) for kind in ("blank", "duplicate", "truncated"))
        assert r.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert r.illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _, _), (b, _, _) in itertools.pairwise(faults))


def test_state_passes_from_batch_to_batch(spark):
    """A dialogue far longer than an Arrow batch, with one turn missing in the middle."""
    n = 3000
    rows = [(2**60 + 1, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(n) if i != 1501]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        steps = turn_repair.repair(turns)
        row, = turn_repair.summarise(steps).collect()
        made = steps.where("new_role IS NOT NULL").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert (row.conv_id, row.gaps, row.illegal, row.cost) == (2**60 + 1, 1, 1, 3)
    assert row.audit == "K" * 1501 + "I" + "K" * (n - 1502)
    assert [s.new_role for s in made] == ["user", "assistant"] * (n // 2)


def test_odd_tables(spark):
    kinds = "conv_id long, turn long, role string, text string"
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (1, None, "user", "A."), (1, None, "user", "A."),
            (1, 3, "assistant", "word " * 200_000)]
    got = {r.conv_id: r for r in turn_repair.summarise(turn_repair.repair(spark.createDataFrame(rows, kinds))).collect()}
    assert (got[None].audit, got[None].blank, got[None].gaps) == ("DKI", 1, 0)
    assert (got[1].audit, got[1].duplicate, got[1].truncated, got[1].cost) == ("KDK", 1, 1, 7)
    assert turn_repair.summarise(turn_repair.repair(spark.createDataFrame([], kinds))).count() == 0
