"""Declarative data-quality rules and the pre-load quality gate.

A suite is a list of `Rule`s over one table. All row-level rules of a suite
are evaluated in a single aggregation pass (one conditional count pair per
rule) and unpivoted into one row per rule; uniqueness rules add one
`groupBy` on the key. Only a few dozen result rows ever reach the driver.

A row-level rule passes when the conforming share of its checked values is at
least `mostly`. NULLs are left out of both counts, except in not-NULL rules,
and a rule with nothing to check passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acadstar.functions.exprs import numeral, trim_ws
from acadstar.policy import DEFAULT_POLICY, Policy


@dataclass(frozen=True)
class Rule:
    kind: str                      # row_count, not_null, between, in_set, regex, unique, columns
    column: str | None = None
    columns: tuple = ()
    min_value: object = None
    max_value: object = None
    values: tuple = ()
    pattern: str | None = None
    mostly: float = 1.0

    @property
    def name(self) -> str:
        target = self.column or ",".join(self.columns)
        return f"{self.kind}:{target}" if target and self.kind != "columns" else self.kind


@dataclass(frozen=True)
class Suite:
    name: str
    table: str
    rules: tuple
    blank_is_null: bool = False          # feed text: empty or white-space fields count as missing
    numeric_text: tuple = field(default=())  # feed text columns read as numbers for range rules


def default_suites(policy: Policy = DEFAULT_POLICY) -> dict[str, Suite]:
    """The four pre-load suites over the raw inputs."""
    p = policy
    students = Suite("students", "student", (
        Rule("row_count", min_value=100),
        *[Rule("not_null", c) for c in ("student_id", "family_name", "given_name", "email", "cohort", "major_id")],
        Rule("unique", columns=("student_id",)),
        Rule("regex", "student_id", pattern=p.student_id_pattern),
        Rule("in_set", "cohort", values=("B21", "B22", "B23", "B24")),
        Rule("in_set", "status", values=p.statuses, mostly=0.97),
        Rule("regex", "email", pattern=p.email_pattern, mostly=0.98),
        Rule("in_set", "major_id", values=("KETOAN", "CNTT", "DTVT")),
        Rule("columns", columns=("student_id", "family_name", "given_name", "birth_date", "gender", "email",
                                 "major_id", "class_id", "cohort", "status")),
    ))
    grades = Suite("grades", "grade", (
        Rule("row_count", min_value=1000),
        Rule("not_null", "enrollment_id"),
        Rule("not_null", "total", mostly=0.97),
        *[Rule("between", c, min_value=0, max_value=10, mostly=0.99) for c in ("attendance", "homework", "midterm")],
        Rule("between", "final_exam", min_value=0, max_value=10, mostly=0.994),
        Rule("between", "total", min_value=0, max_value=10, mostly=0.99),
        Rule("in_set", "letter", values=p.letters, mostly=0.986),
        Rule("between", "points", min_value=0, max_value=4, mostly=0.99),
        Rule("columns", columns=("grade_id", "enrollment_id", "attendance", "homework", "midterm", "final_exam",
                                 "total", "letter", "points", "passed", "retake")),
    ))
    conduct = Suite("conduct", "conduct", (
        Rule("row_count", min_value=1),
        Rule("not_null", "student_id"),
        Rule("not_null", "term_id"),
        Rule("regex", "student_id", pattern=p.student_id_pattern, mostly=0.93),
        Rule("regex", "term_id", pattern=p.term_pattern, mostly=0.993),
        Rule("unique", columns=("student_id", "term_id")),
        Rule("between", "conduct_score", min_value=0, max_value=100, mostly=0.92),
        Rule("in_set", "conduct_label", values=("excellent", "good", "fair", "average", "weak", "poor"),
             mostly=0.88),
        Rule("between", "scholarship_amount", min_value=0, mostly=0.99),
        Rule("columns", columns=("student_id", "term_id", "conduct_score", "conduct_label", "scholarship_type",
                                 "scholarship_amount", "discipline_type", "discipline_reason")),
    ), blank_is_null=True, numeric_text=("conduct_score", "scholarship_amount"))
    finance = Suite("finance", "finance", (
        Rule("row_count", min_value=1),
        Rule("not_null", "student_id"),
        Rule("not_null", "term_id"),
        Rule("regex", "student_id", pattern=p.student_id_pattern, mostly=0.95),
        Rule("regex", "term_id", pattern=p.term_pattern, mostly=0.983),
        Rule("unique", columns=("student_id", "term_id"), mostly=0.98),
        Rule("between", "amount_due", min_value=0, mostly=0.99),
        Rule("between", "amount_paid", min_value=0, mostly=0.99),
        Rule("between", "balance", min_value=0, mostly=0.968),
        Rule("between", "waiver_amount", min_value=0, mostly=0.994),
        Rule("columns", columns=("student_id", "term_id", "amount_due", "amount_paid", "balance", "has_waiver",
                                 "waiver_reason", "waiver_amount", "last_payment_date")),
    ), blank_is_null=True)
    return {s.name: s for s in (students, grades, conduct, finance)}


RESULT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("column_name", T.StringType()), T.StructField("element_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()), T.StructField("mostly", T.DoubleType()),
    T.StructField("min_value", T.LongType()), T.StructField("evaluable", T.BooleanType()),
])


def _value(df: DataFrame, suite: Suite, column: str, numeric: bool) -> Column:
    c = F.col(column)
    if suite.blank_is_null and isinstance(df.schema[column].dataType, T.StringType):
        c = F.when(F.regexp_replace(c, r"\s", "") != "", c)
        if numeric and column in suite.numeric_text:
            c = numeral(c)
    return c


def _checked(df: DataFrame, suite: Suite, r: Rule) -> tuple[Column, Column]:
    """The value that a range, set or pattern rule looks at, and whether it breaks the rule."""
    v = _value(df, suite, r.column, r.kind == "between")
    if r.kind == "between":
        bad = F.lit(False)
        if r.min_value is not None:
            bad = bad | (v < F.lit(r.min_value))
        if r.max_value is not None:
            bad = bad | (v > F.lit(r.max_value))
    elif r.kind == "in_set":
        bad = ~v.isin(list(r.values))
    else:
        bad = ~v.rlike(r.pattern)
    return v, bad


def evaluate(df: DataFrame, suite: Suite) -> DataFrame:
    """Counts for every rule of `suite` over `df`: one row per rule (see RESULT_SCHEMA).

    A rule whose columns are absent is returned with evaluable false."""
    cols = set(df.columns)
    structs: list[Column] = []
    spark = df.sparkSession
    static_rows = []
    unique_frames = []
    for r in suite.rules:
        needed = (r.column,) if r.column else (r.columns if r.kind == "unique" else ())
        if any(c not in cols for c in needed):
            static_rows.append((suite.name, suite.table, r.name, r.kind, r.column, None, None, r.mostly, None, False))
            continue
        if r.kind == "columns":
            static_rows.append((suite.name, suite.table, r.name, r.kind, None, len(r.columns),
                                sum(1 for c in r.columns if c not in cols), r.mostly, None, True))
            continue
        if r.kind == "unique":
            key_null = F.lit(True)
            for c in r.columns:
                key_null = key_null & F.col(c).isNull()
            keyed = df.filter(~key_null).groupBy(*[F.col(c) for c in r.columns]).count()
            unique_frames.append(keyed.agg(
                F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("element_count"),
                F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long").alias(
                    "unexpected_count"),
            ).select(F.lit(suite.name).alias("suite"), F.lit(suite.table).alias("table_name"),
                     F.lit(r.name).alias("rule"), F.lit(r.kind).alias("kind"),
                     F.lit(",".join(r.columns)).alias("column_name"), "element_count", "unexpected_count",
                     F.lit(r.mostly).cast("double").alias("mostly"), F.lit(None).cast("long").alias("min_value"),
                     F.lit(True).alias("evaluable")))
            continue
        if r.kind == "row_count":
            elem, unexp = F.count(F.lit(1)), F.lit(0).cast("long")
        elif r.kind == "not_null":
            v = _value(df, suite, r.column, False)
            elem, unexp = F.count(F.lit(1)), F.count_if(v.isNull())
        else:
            v, bad = _checked(df, suite, r)
            elem, unexp = F.count(v), F.count_if(v.isNotNull() & bad)
        structs.append(F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.column).cast("string").alias(
                "column_name"), elem.cast("long").alias("element_count"),
            unexp.cast("long").alias("unexpected_count"), F.lit(float(r.mostly)).alias("mostly"),
            F.lit(r.min_value if r.kind == "row_count" else None).cast("long").alias("min_value")))
    parts = []
    if structs:
        parts.append(df.agg(F.array(*structs).alias("r")).select(F.inline("r")).select(
            F.lit(suite.name).alias("suite"), F.lit(suite.table).alias("table_name"), "rule", "kind", "column_name",
            "element_count", "unexpected_count", "mostly", "min_value", F.lit(True).alias("evaluable")))
    if static_rows:
        parts.append(spark.createDataFrame(static_rows, RESULT_SCHEMA))
    parts.extend(unique_frames)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_rows(df: DataFrame, suite: Suite, row_key: Column) -> DataFrame:
    """rule and row_key of every row that breaks a rule. Rules on the table as a whole reject no row."""
    broken, repeated = [], []
    for r in suite.rules:
        name = F.lit(r.name)
        if r.kind == "not_null":
            broken.append(F.when(_value(df, suite, r.column, False).isNull(), name))
        elif r.kind in ("between", "in_set", "regex"):
            v, bad = _checked(df, suite, r)
            broken.append(F.when(v.isNotNull() & bad, name))
        elif r.kind == "unique":
            keys = df.groupBy(*r.columns).count().where("count > 1").select(*r.columns)
            repeated.append(df.join(keys, list(r.columns), "left_semi").select(name.alias("rule"), row_key.alias("row_key")))
    rows = df.select(F.explode(F.array_compact(F.array(*broken))).alias("rule"), row_key.alias("row_key"))
    for r in repeated:
        rows = rows.unionByName(r)
    return rows


def with_success(results: DataFrame) -> DataFrame:
    """Adds unexpected_pct and success to rule counts."""
    e, u = F.col("element_count"), F.col("unexpected_count")
    pct = F.when(e > 0, F.lit(100.0) * u / e)
    row_ok = F.when(e == 0, F.lit(True)).otherwise((e - u) / e >= F.col("mostly"))
    success = (F.when(~F.col("evaluable"), F.lit(False))
               .when(F.col("kind") == "row_count", e >= F.col("min_value"))
               .when(F.col("kind") == "columns", u == 0)
               .otherwise(row_ok))
    return results.withColumn("unexpected_pct", pct.cast("double")).withColumn("success", success)


def run_rules(tables: dict[str, DataFrame], suites: dict[str, Suite]) -> DataFrame:
    out = None
    for s in suites.values():
        r = evaluate(tables[s.table], s)
        out = r if out is None else out.unionByName(r)
    return with_success(out)


def _pick_rules(results: DataFrame, kind: str) -> DataFrame:
    return results.filter(F.col("kind") == kind)


def expect_row_count(results: DataFrame) -> DataFrame:
    r = _pick_rules(results, "row_count")
    empty = F.col("element_count") == 0
    return r.select(F.col("suite"), F.col("element_count").alias("observed"), "min_value",
                    F.when(empty, F.lit(None).cast("boolean")).otherwise(F.col("success")).alias("success"),
                    empty.alias("skipped"))


def expect_not_null(results: DataFrame) -> DataFrame:
    return _pick_rules(results, "not_null").select(
        "table_name", "column_name", "element_count", "unexpected_count", "unexpected_pct", "mostly", "success")


def _row_rule(results: DataFrame, kind: str) -> DataFrame:
    return _pick_rules(results, kind).select(
        "table_name", "column_name", "element_count", "unexpected_count", "unexpected_pct", "success")


def expect_between(results: DataFrame) -> DataFrame:
    return _row_rule(results, "between")


def expect_in_set(results: DataFrame) -> DataFrame:
    return _row_rule(results, "in_set")


def expect_regex(results: DataFrame) -> DataFrame:
    return _row_rule(results, "regex")


def expect_unique(results: DataFrame) -> DataFrame:
    return _pick_rules(results, "unique").select(
        "table_name", F.col("column_name").alias("key_columns"), "element_count", "unexpected_count",
        "unexpected_pct", "success")


def expect_columns(tables: dict[str, DataFrame], suites: dict[str, Suite]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for s in suites.values():
        for r in s.rules:
            if r.kind == "columns":
                have = set(tables[s.table].columns)
                missing = [c for c in r.columns if c not in have]
                rows.append((s.table, ",".join(missing), not missing))
    return spark.createDataFrame(rows, "table_name string, missing string, success boolean")


def suite_summary(results: DataFrame) -> DataFrame:
    """Per suite: rules evaluated, passed and failed. A suite over an empty table is skipped."""
    skipped = F.max(F.when(F.col("kind") == "row_count", F.col("element_count") == 0))
    agg = results.groupBy("suite").agg(
        F.count(F.lit(1)).cast("int").alias("_n"), F.count_if(F.col("success")).cast("int").alias("_passed"),
        F.coalesce(skipped, F.lit(False)).alias("skipped"))
    ev = F.when(F.col("skipped"), 0).otherwise(F.col("_n")).cast("int")
    passed = F.when(F.col("skipped"), 0).otherwise(F.col("_passed")).cast("int")
    out = agg.select("suite", ev.alias("evaluated"), passed.alias("passed"), "skipped")
    out = out.withColumn("failed", (F.col("evaluated") - F.col("passed")).cast("int"))
    return out.select(
        "suite", "evaluated", "passed", "failed",
        F.when(F.col("evaluated") > 0, F.lit(100.0) * F.col("passed") / F.col("evaluated")).cast("double").alias(
            "success_pct"),
        (F.col("failed") == 0).alias("success"), "skipped")


def registrar_summary_checks(rs: DataFrame) -> DataFrame:
    """Five checks on the registrar's stored summary (percentages over all rows)."""
    cols = set(rs.columns)
    spark = rs.sparkSession
    col_checks = [(f"has_{c}", c in cols) for c in ("student_id", "gpa_4", "warned")]
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs.append(F.count_if((F.col("gpa_4") < 0) | (F.col("gpa_4") > 4)).alias("gpa_bad") if "gpa_4" in cols
                else F.lit(None).cast("long").alias("gpa_bad"))
    aggs.append(F.count_if(F.col("student_id").isNull()).alias("id_bad") if "student_id" in cols
                else F.lit(None).cast("long").alias("id_bad"))
    a = rs.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("check_name"), F.lit(0).cast("long").alias("u"), F.lit(ok).alias("ok"))
            for name, ok in col_checks]
    rows.append(F.struct(F.lit("gpa_4_range").alias("check_name"), F.col("gpa_bad").cast("long").alias("u"),
                         F.col("gpa_bad").isNotNull().alias("ok")))
    rows.append(F.struct(F.lit("student_id_not_null").alias("check_name"), F.col("id_bad").cast("long").alias("u"),
                         F.col("id_bad").isNotNull().alias("ok")))
    out = a.select("n", F.inline(F.array(*rows)))
    empty = F.col("n") == 0
    u = F.coalesce(F.col("u"), F.lit(0)).cast("long")
    return out.select(
        "check_name", u.alias("unexpected_count"),
        F.when(F.col("n") > 0, F.lit(100.0) * u / F.col("n")).cast("double").alias("unexpected_pct"),
        (empty | (F.col("ok") & (u == 0))).alias("success"),
    )


# ------------------------------------------------------------------ gate

MISSING_MARKERS = ("", "NULL", "null", "N/A")


def _null_markers(c: Column) -> Column:
    return F.when(~trim_ws(c).isin(list(MISSING_MARKERS)), c)


def prepare_gate_inputs(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Inputs as the gate sees them after extraction: conduct reduced to its last
    row per raw key, missing markers as NULL, text scores NULL and NULL amounts 0."""
    from acadstar.operators.dedup import keep_last, not_backup_file
    c = tables["conduct"].filter(not_backup_file(F.col("file_name")))
    c = keep_last(c, ["student_id", "term_id"], ["file_name", "line_no"])
    text = ["student_id", "term_id", "conduct_label", "scholarship_type", "discipline_type", "discipline_reason"]
    c = c.select(
        "file_name", "line_no", *[_null_markers(F.col(t)).alias(t) for t in text],
        numeral(_null_markers(F.col("conduct_score"))).alias("conduct_score"),
        F.coalesce(numeral(_null_markers(F.col("scholarship_amount"))), F.lit(0)).alias("scholarship_amount"),
    )
    f = tables["finance"]
    f = f.select(*[F.coalesce(F.col(x), F.lit(0).cast("long")).alias(x) if x in (
        "amount_due", "amount_paid", "balance", "waiver_amount") else F.col(x) for x in f.columns])
    out = dict(tables)
    out["conduct"] = c
    out["finance"] = f
    return out


def quality_gate(tables: dict[str, DataFrame], policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All 51 pre-load rules; per suite and overall: evaluated, passed, failed, status.

    status is 'no_data' when every input is empty, 'ok' when nothing failed,
    else 'failed'. Only 'ok' lets a load proceed."""
    prepared = prepare_gate_inputs(tables)
    suites = default_suites(policy)
    per_suite = suite_summary(run_rules(prepared, suites)).select("suite", "evaluated", "passed", "failed")
    rs = registrar_summary_checks(prepared["registrar_summary"]).agg(
        F.count(F.lit(1)).cast("int").alias("evaluated"), F.count_if("success").cast("int").alias("passed"))
    rs = rs.select(F.lit("registrar_summary").alias("suite"), "evaluated", "passed",
                   (F.col("evaluated") - F.col("passed")).cast("int").alias("failed"))
    per_suite = per_suite.unionByName(rs)
    # One pass gives the suites and their total; a union of both would evaluate every rule twice.
    rows = per_suite.rollup("suite").agg(*[F.sum(c).cast("int").alias(c) for c in ("evaluated", "passed", "failed")])
    rows = rows.withColumn("suite", F.coalesce("suite", F.lit("all")))
    sizes = None
    for name in ("student", "grade", "conduct", "finance", "registrar_summary"):
        c = tables[name].select(F.lit(1).alias("x")).limit(1)
        sizes = c if sizes is None else sizes.unionByName(c)
    any_rows = sizes.agg(F.count(F.lit(1)).cast("int").alias("evaluated")).select(
        F.lit("__any").alias("suite"), "evaluated", F.lit(0).alias("passed"), F.lit(0).alias("failed"))
    # A window over the handful of result rows spreads the "any input has rows" flag to each of them.
    rows = rows.unionByName(any_rows).withColumn(
        "_has_data", F.max(F.when(F.col("suite") == "__any", F.col("evaluated"))).over(Window.partitionBy()) > 0)
    rows = rows.filter(F.col("suite") != "__any")
    status = (F.when(~F.col("_has_data"), "no_data").when(F.col("failed") == 0, "ok").otherwise("failed"))
    return rows.select(
        "suite", "evaluated", "passed", "failed",
        F.when(F.col("evaluated") > 0, F.lit(100.0) * F.col("passed") / F.col("evaluated")).cast("double").alias(
            "success_pct"),
        status.alias("status"))


class GateFailed(RuntimeError):
    """Raised when the quality gate does not return 'ok' and enforcement is on."""


def enforce(gate: DataFrame) -> dict:
    """Collect the gate's few result rows and stop the load unless the overall status is ok."""
    rows = {r["suite"]: r.asDict() for r in gate.collect()}
    status = rows.get("all", {}).get("status")
    if status != "ok":
        raise GateFailed(f"quality gate status {status}: {rows.get('all')}")
    return rows


def validate_warehouse(summary: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Seven rules on the rebuilt student summary: one row per rule with its violation count."""
    a = summary.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("student_id").isNull()).alias("id_null"),
        F.count_if((F.col("gpa_4") < 0) | (F.col("gpa_4") > 4)).alias("gpa_bad"),
        F.count_if(~F.col("risk").isin(list(policy.risk_labels))).alias("risk_bad"),
        F.count_if(F.col("total_debt") < 0).alias("debt_bad"),
        F.count_if(F.col("warned").isNull()).alias("warned_null"),
    )
    dup = summary.filter(F.col("student_id").isNotNull()).groupBy("student_id").count().agg(
        F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias("dup"))
    rules = [("row_count", F.when(F.col("n") < 100, 1).otherwise(0)), ("student_id_not_null", F.col("id_null")),
             ("student_id_unique", F.col("dup")), ("gpa_4_range", F.col("gpa_bad")),
             ("risk_in_set", F.col("risk_bad")), ("total_debt_non_negative", F.col("debt_bad")),
             ("warned_not_null", F.col("warned_null"))]
    both = a.unionByName(dup, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in (
        "n", "id_null", "gpa_bad", "risk_bad", "debt_bad", "warned_null", "dup")])
    out = both.select(F.inline(F.array(*[F.struct(F.lit(n).alias("rule_name"), e.cast("long").alias(
        "unexpected_count")) for n, e in rules])))
    return out.withColumn("success", F.col("unexpected_count") == 0)
