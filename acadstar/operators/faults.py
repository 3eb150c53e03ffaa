"""Planted faults: corrupt a copy of the inputs and see which rules notice.

Each kind of fault hits an exact share of the rows that can have it. A row's
score for a kind is a hash of the seed, the kind and the row's key; the rows
with the smallest scores are hit. The score that divides them is found by
counting leading digits, a pass for every three hexadecimal ones, so nothing
is sorted and the same seed hits the same rows however the table is split.

The scorecard then follows every fault: a rule caught it, or conforming the
tables undid it, or it was missed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acadstar.functions.exprs import norm_id, ratio, trim_ws
from acadstar.operators import conform, quality
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.session import materialize
from acadstar.sources.tables import ARRIVAL, Bundle

SEED = 2024
SCORE_BITS, DIGIT_BITS = 60, 12
ROW_KEYS = {"student": ("student_id",), "grade": ("grade_id",), "conduct": ("file_name", "line_no"),
            "finance": ("file_name", "record_no")}
SUITES = {"student": "students", "grade": "grades", "conduct": "conduct", "finance": "finance"}
LETTERS = "array('A+', 'A', 'B+', 'B', 'C+', 'C', 'D+', 'D', 'F')"
LABELS = "array('excellent', 'good', 'fair', 'average', 'weak', 'poor')"


@dataclass(frozen=True)
class Fault:
    """One kind of fault. `where` and the new values are SQL over the table; `coin` is 0 or 1 by row.

    `rule` is the rule of the table's suite that should catch it. A kind with
    `repeats` adds a second copy of the row instead of changing it."""

    name: str
    table: str
    rate: float
    where: str
    changes: dict[str, str] = field(hash=False)
    rule: str | None = None
    repeats: bool = False


FAULTS = (
    Fault("bad_email", "student", 0.02, "email LIKE '%@%'",
          {"email": "replace(email, '@', if(coin = 0, '', ' @ '))"}, "regex:email"),
    Fault("old_status", "student", 0.015, "status = lower(status)", {"status": "upper(status)"}, "in_set:status"),
    Fault("total_missing", "grade", 0.02, "total IS NOT NULL",
          {"total": "NULL", "letter": "NULL", "points": "NULL", "passed": "NULL"}, "not_null:total"),
    Fault("wrong_letter", "grade", 0.012, f"array_contains({LETTERS}, letter)",
          {"letter": f"{LETTERS}[int((array_position({LETTERS}, letter) + coin) % 9)]"}, "in_set:letter"),
    Fault("flipped_pass", "grade", 0.015, "passed IS NOT NULL", {"passed": "NOT passed"}),
    Fault("points_missing", "grade", 0.008, "points IS NOT NULL", {"points": "NULL"}),
    Fault("final_out_of_range", "grade", 0.005, "final_exam BETWEEN 0 AND 10",
          {"final_exam": "if(coin = 0, 10.5, -1)"}, "between:final_exam"),
    Fault("repeated_line", "conduct", 0.015, "student_id IS NOT NULL AND term_id IS NOT NULL", {},
          "unique:student_id,term_id", repeats=True),
    Fault("blank_score", "conduct", 0.05, "conduct_score RLIKE '[0-9]'",
          {"conduct_score": "if(coin = 0, '', 'N/A')", "conduct_label": "''"}, "between:conduct_score"),
    Fault("text_score", "conduct", 0.01, "conduct_score RLIKE '[0-9]'",
          {"conduct_score": "if(coin = 0, 'chưa nhập', 'NULL')"}, "between:conduct_score"),
    Fault("wrong_label", "conduct", 0.03, f"array_contains({LABELS}, conduct_label)",
          {"conduct_label": f"{LABELS}[int((array_position({LABELS}, conduct_label) + coin) % 6)]"}, "in_set:conduct_label"),
    Fault("careless_id", "conduct", 0.02, "student_id = upper(btrim(student_id)) AND student_id <> lower(student_id)",
          {"student_id": "if(coin = 0, concat(student_id, ' '), lower(student_id))"}, "regex:student_id"),
    Fault("negative_award", "conduct", 0.008, "scholarship_amount RLIKE '^[1-9]'",
          {"scholarship_amount": "concat('-', scholarship_amount)"}, "between:scholarship_amount"),
    Fault("conduct_term", "conduct", 0.005, "term_id LIKE 'HK%-%'",
          {"term_id": "if(coin = 0, replace(term_id, '-', '/'), lower(term_id))"}, "regex:term_id"),
    Fault("wrong_balance", "finance", 0.03, "balance IS NOT NULL",
          {"balance": "balance + if(coin = 0 OR balance < 10000, 1, -1) * (1000 + pmod(coalesce(amount_due, 0), 9000))"}, "between:balance"),
    Fault("other_date", "finance", 0.025, "last_payment_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'",
          {"last_payment_date": "if(coin = 0, replace(last_payment_date, '-', '.'), "
                                "regexp_replace(last_payment_date, '(.*)-(.*)-(.*)', '$3/$2/$1'))"}),
    Fault("overpaid", "finance", 0.01, "amount_due > 0", {"amount_paid": "amount_due + amount_due div 2", "balance": "0"}),
    Fault("finance_term", "finance", 0.025, "term_id LIKE 'HK%-%'",
          {"term_id": "if(coin = 0, replace(term_id, '-', '_'), replace(term_id, 'HK', 'Ky'))"}, "regex:term_id"),
    Fault("negative_waiver", "finance", 0.012, "waiver_amount > 0", {"waiver_amount": "-waiver_amount"}, "between:waiver_amount"),
    Fault("date_missing", "finance", 0.008, "last_payment_date IS NOT NULL", {"last_payment_date": "NULL"}),
)


def dividing_scores(rows: DataFrame, scores: dict[str, Column], rates: dict[str, float]) -> dict[str, int]:
    """For each name, the score up to which max(1, floor(n * rate)) of its n scores lie; -1 where n is 0.

    NULL scores don't count. Each pass counts the next digit of the scores
    that are still undecided, so a few thousand counts reach the driver.
    Equal scores, which only copies of a row have, stay together.
    """
    found = {}
    undecided = {name: (0, SCORE_BITS, None) for name in scores}
    while undecided:
        digits = [F.when(scores[name].between(low, low + (1 << bits) - 1), F.struct(
            F.lit(name).alias("name"), F.shiftright(scores[name] - low, bits - DIGIT_BITS).alias("digit")))
            for name, (low, bits, _) in undecided.items()]
        counts: dict[str, dict[int, int]] = {name: {} for name in undecided}
        for r in rows.select(F.inline(F.array_compact(F.array(*digits)))).groupBy("name", "digit").count().collect():
            counts[r["name"]][r["digit"]] = r["count"]
        for name, (low, bits, wanted) in list(undecided.items()):
            if not counts[name]:
                found[name] = -1
                del undecided[name]
                continue
            wanted = wanted or max(1, int(sum(counts[name].values()) * rates[name]))
            bits -= DIGIT_BITS
            for digit, n in sorted(counts[name].items()):
                if n >= wanted:
                    break
                wanted -= n
            low += digit << bits
            if n == wanted or not bits:
                found[name] = low + (1 << bits) - 1
                del undecided[name]
            else:
                undecided[name] = low, bits, wanted
    return found


def in_turns(faults: list[Fault]) -> list[list[Fault]]:
    """Faults in turns, so that those that change the same column, or repeat the row, come one after another."""
    turns: list[list[Fault]] = []
    for fault in faults:
        after = [i for i, turn in enumerate(turns) if any(clash(fault, other) for other in turn)]
        at = after[-1] + 1 if after else 0
        if at == len(turns):
            turns.append([])
        turns[at].append(fault)
    return turns


def clash(a: Fault, b: Fault) -> bool:
    return a.repeats or b.repeats or bool(a.changes.keys() & b.changes.keys())


def marked(table: DataFrame, key: tuple[str, ...], faults: list[Fault], seed: int) -> DataFrame:
    """The table with a column `hit_<name>` for every fault; no row has two that change the same column."""
    rows, done = table, []
    for turn in in_turns(faults):
        scores = {}
        for fault in turn:
            free = reduce(lambda a, b: a & ~b, [F.col(f"hit_{f.name}") for f in done if clash(f, fault)], F.expr(fault.where))
            score = F.xxhash64(F.lit(seed), F.lit(fault.name), *key).bitwiseAND((1 << SCORE_BITS) - 1)
            scores[fault.name] = F.when(free, score)
        last = dividing_scores(rows, scores, {f.name: f.rate for f in turn})
        rows = rows.withColumns({f"hit_{name}": F.coalesce(score <= last[name], F.lit(False)) for name, score in scores.items()})
        done += turn
    return rows


def record_of(name: str) -> Column:
    """What a row of the table is about, in the form that conforming gives its keys."""
    key = ROW_KEYS[name]
    return F.col(key[0]).cast("string") if len(key) == 1 else F.concat_ws("|", norm_id("student_id"), trim_ws("term_id"))


def corrupt(table: DataFrame, name: str, faults: tuple[Fault, ...] = FAULTS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """A corrupted copy of a table, and the log of its faults.

    The log has table_name, fault, rule, row_key (of the row in the copy),
    record (what the row is about), column_name, old_value and new_value. A
    repeated row gets a position after all others.
    """
    own = [f for f in faults if f.table == name]
    key = ROW_KEYS[name]
    # Repeats go first, as nothing else may change a row that is copied.
    rows = marked(table, key, sorted(own, key=lambda f: not f.repeats), seed)
    hit = lambda fault: F.col(f"hit_{fault.name}")
    coin = F.pmod(F.xxhash64(*key, F.lit(seed)), F.lit(2))
    rows = rows.withColumn("coin", coin)
    kinds = dict(table.dtypes)
    new = lambda fault, column: F.expr(fault.changes[column]).cast(kinds[column])

    values = {c: F.col(c) for c in table.columns}
    for fault in own:
        for column in fault.changes:
            values[column] = F.when(hit(fault), new(fault, column)).otherwise(values[column])
    dirty = rows.select(*[v.alias(c) for c, v in values.items()])

    row_key = F.concat_ws(":", *key)
    entries = []
    for fault in own:
        column = next(iter(fault.changes), None)
        entries.append(F.when(hit(fault), F.struct(
            F.lit(fault.name).alias("fault"), F.lit(fault.rule).cast("string").alias("rule"), row_key.alias("row_key"),
            F.lit(column).cast("string").alias("column_name"),
            (F.col(column) if column else F.lit(None)).cast("string").alias("old_value"),
            (new(fault, column) if column else F.lit(None)).cast("string").alias("new_value"))))
    repeats = [f for f in own if f.repeats]
    if repeats:
        place = key[-1]
        end = table.agg(F.max(place)).first()[0] or 0
        again = (F.col(place) + end).cast(kinds[place])
        copies = rows.where(reduce(lambda a, b: a | b, [hit(f) for f in repeats])).withColumn(place, again)
        dirty = dirty.unionByName(copies.select(*table.columns))
        entries = [e if not f.repeats else e.withField("row_key", F.concat_ws(":", *key[:-1], again)) for f, e in zip(own, entries)]
    log = rows.select(F.lit(name).alias("table_name"), record_of(name).alias("record"), F.inline(F.array_compact(F.array(*entries))))
    return dirty, log.select("table_name", "fault", "rule", "row_key", "record", "column_name", "old_value", "new_value")


def inject_faults(bundle: Bundle, faults: tuple[Fault, ...] = FAULTS, seed: int = SEED) -> tuple[Bundle, DataFrame]:
    """The bundle with corrupted copies of the tables that have faults, and their log. The inputs stay as they are."""
    made = {name: corrupt(bundle[name], name, faults, seed) for name in ROW_KEYS if any(f.table == name for f in faults)}
    stored = {name: materialize(dirty, f"faults-{name}") for name, (dirty, _) in made.items()}
    log = reduce(DataFrame.unionByName, [log for _, log in made.values()])
    return bundle.replace(**stored), materialize(log, "faults-log")


def concerned(bundle: Bundle, records: DataFrame) -> Bundle:
    """The bundle with only those grades and feed rows that are about one of the records (table_name, record).

    Conforming reduces rows of one record to one, so these records come out as they would among all rows."""
    kept = {}
    for name in ("grade", "conduct", "finance"):
        wanted = records.where(F.col("table_name") == name).select(F.col("record").alias("_record"))
        kept[name] = bundle[name].join(wanted, record_of(name) == F.col("_record"), "left_semi")
    return bundle.replace(**kept)


def conformed(bundle: Bundle, name: str, policy: Policy) -> DataFrame:
    """record and a hash of the values that conforming gives it."""
    if name == "student":
        rows = conform.conform_student(bundle)
    elif name == "grade":
        rows = conform.conform_grades(bundle["grade"], bundle["enrollment"], policy)
    elif name == "conduct":
        rows = conform.conform_conduct(bundle["conduct"], policy)
    else:
        rows = conform.conform_finance(bundle["finance"])
    record = F.col(ROW_KEYS[name][0]).cast("string") if len(ROW_KEYS[name]) == 1 else F.concat_ws("|", "student_id", "term_id")
    return rows.select(F.lit(name).alias("table_name"), record.alias("record"),
                       F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns if c not in ARRIVAL])
                       .alias("made"))


def follow_faults(clean: Bundle, dirty: Bundle, log: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The log with the outcome of each fault: caught, handled or missed.

    Caught: its rule rejects the row in the corrupted table, but not in the
    clean one. Handled: conforming gives the record the same values as without
    faults. A record with several faults is handled only if all are undone.
    """
    suites = quality.default_suites(policy)

    def rejected(bundle: Bundle) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            quality.rejected_rows(bundle[name], suites[SUITES[name]], F.concat_ws(":", *key)).withColumn("table_name", F.lit(name))
            for name, key in ROW_KEYS.items()])

    row = ["table_name", "rule", "row_key"]
    seen = log.select(*row).distinct()
    caught = (seen.join(rejected(dirty), row, "left_semi").join(rejected(clean), row, "left_anti")
              .withColumn("caught", F.lit(True)))
    both = ["table_name", "record", "made"]
    records = log.select("table_name", "record").distinct()

    def results(bundle: Bundle) -> DataFrame:
        few = concerned(bundle, records)
        return reduce(DataFrame.unionByName, [conformed(few, name, policy) for name in ROW_KEYS])

    handled = (records.join(results(dirty), ["table_name", "record"]).join(results(clean), both, "left_semi")
               .select("table_name", "record").distinct().withColumn("handled", F.lit(True)))
    outcome = F.when(F.col("caught"), "caught").when(F.col("handled"), "handled").otherwise("missed")
    return (log.join(caught, row, "left").join(handled, ["table_name", "record"], "left")
            .select(*log.columns, outcome.alias("outcome")))


def detection_scorecard(followed: DataFrame) -> DataFrame:
    """Per kind of fault: injected, caught, handled, missed, and the share caught of those that needed a rule.

    detection_pct leaves out handled faults; it is NULL where none is left.
    """
    count = lambda outcome: F.count_if(F.col("outcome") == outcome).alias(outcome)
    return (followed.groupBy("table_name", "fault", "rule").agg(
        F.count("*").alias("injected"), count("caught"), count("handled"), count("missed"))
        .withColumn("detection_pct", ratio(F.col("caught") * 100, F.col("caught") + F.col("missed"), 1, "decimal(4,1)")))
