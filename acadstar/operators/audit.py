"""Cross-source audits: each check is a job returning its violating rows.

Feed ids and term codes are compared raw here (no trimming or case folding),
because the point is to show what the sources actually send. Membership
checks are anti-joins; per-row checks emit one row per violated predicate
with `explode` over an array of `when` expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acadstar.functions.exprs import conduct_label_of, numeral, trim_ws
from acadstar.operators.dedup import not_backup_file
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.sources.tables import Bundle


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def feed_keys(b: Bundle, include_backup: bool = True) -> DataFrame:
    """(source, student_id, term_id) of every raw feed row."""
    c = b["conduct"]
    if not include_backup:
        c = c.filter(not_backup_file(F.col("file_name")))
    return c.select(F.lit("conduct").alias("source"), "student_id", "term_id").unionByName(
        b["finance"].select(F.lit("finance").alias("source"), "student_id", "term_id"))


def audit_orphan_students(b: Bundle) -> DataFrame:
    """Distinct raw feed student ids that equal no registrar student id."""
    ids = feed_keys(b).filter(_present("student_id")).select("source", "student_id").distinct()
    return ids.join(b["student"].select("student_id"), "student_id", "left_anti").select("source", "student_id")


def audit_unenrolled_terms(b: Bundle) -> DataFrame:
    """Raw feed (student, term) pairs with no enrollment in that term, with their row counts."""
    pairs = feed_keys(b).filter(_present("student_id") & _present("term_id")).groupBy(
        "source", "student_id", "term_id").agg(F.count(F.lit(1)).alias("n_rows"))
    enrolled = b["enrollment"].select("student_id", "term_id")
    return pairs.join(enrolled, ["student_id", "term_id"], "left_anti").select(
        "source", "student_id", "term_id", "n_rows")


def cohort_sequences(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """(cohort, term_id, position): each cohort's regular terms from its first term on.

    Built from the term table and the cohort start list, a few dozen rows."""
    spark = b.spark
    starts = spark.createDataFrame(list(policy.cohort_starts), "cohort string, first_term string")
    t = b["term"].select("term_id", "term_name", "start_date")
    first = starts.join(t.select(F.col("term_id").alias("first_term"), F.col("start_date").alias("first_start")),
                        "first_term")
    regular = t.filter(F.col("term_name").isin(list(policy.regular_term_names)))
    seq = first.join(regular, F.col("start_date") >= F.col("first_start"))
    w = Window.partitionBy("cohort").orderBy("start_date", "term_id")
    return seq.select("cohort", "term_id", (F.row_number().over(w) - 1).alias("position"))


def audit_post_dropout(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Dropped students with feed rows in a regular term of their cohort after their last enrollment."""
    seq = cohort_sequences(b, policy)
    dropped = b["student"].filter(F.col("status") == F.lit(policy.dropped_status)).select("student_id", "cohort")
    enrolled = b["enrollment"].select("student_id", "term_id").join(dropped, "student_id").join(
        seq, ["cohort", "term_id"]).groupBy("student_id").agg(F.max("position").alias("last"))
    d = dropped.join(enrolled, "student_id", "left").select(
        "student_id", "cohort", F.coalesce(F.col("last"), F.lit(-1)).alias("last"))
    rows = feed_keys(b).join(d, "student_id").join(seq, ["cohort", "term_id"])
    return rows.filter(F.col("position") > F.col("last")).select("source", "student_id", "term_id").distinct()


def _violations(df: DataFrame, keys: list[str], checks: list[tuple[str, Column]]) -> DataFrame:
    """One row per input row and violated check (copies of a row collapse to one)."""
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    out = df.select(*keys, F.explode(arr).alias("check_name")).filter(F.col("check_name").isNotNull())
    return out.distinct()


def audit_finance(b: Bundle) -> DataFrame:
    """Finance records breaking billing logic, one row per record and violated check."""
    f = b["finance"]
    checks = [
        ("balance_mismatch", F.abs(F.col("balance") - (F.col("amount_due") - F.col("amount_paid"))) > 100),
        ("negative_due", F.col("amount_due") < 0),
        ("negative_paid", F.col("amount_paid") < 0),
        ("waiver_without_amount", (F.col("has_waiver") == F.lit(True)) & (F.col("waiver_amount") <= 0)),
    ]
    return _violations(f, ["file_name", "record_no"], checks)


CONDUCT_SEVERITY = {"score_out_of_range": "error", "label_mismatch": "warning",
                    "scholarship_without_amount": "error", "discipline_without_reason": "error"}


def audit_conduct(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Conduct rows with an impossible score, a label off the six-band scale, or incomplete award data."""
    c = b["conduct"]
    score = numeral("conduct_score")
    amount = numeral("scholarship_amount")
    label = trim_ws("conduct_label")
    six_band = conduct_label_of(score, policy.conduct_audit_bands, policy.conduct_audit_fallback, policy)

    def non_empty(x):
        return F.coalesce(trim_ws(x) != "", F.lit(False))

    checks = [
        ("score_out_of_range", (score < 0) | (score > 100)),
        ("label_mismatch", non_empty("conduct_label") & score.isNotNull() & (label != six_band)),
        ("scholarship_without_amount", non_empty("scholarship_type") & (amount <= 0)),
        ("discipline_without_reason", non_empty("discipline_type") & ~non_empty("discipline_reason")),
    ]
    v = _violations(c, ["file_name", "line_no"], checks)
    sev = F.create_map(*[x for k, s in CONDUCT_SEVERITY.items() for x in (F.lit(k), F.lit(s))])
    return v.select("file_name", "line_no", "check_name", sev[F.col("check_name")].alias("severity"))


def audit_feed_counts(b: Bundle) -> DataFrame:
    """Terms whose conduct and finance row counts differ (an absent side counts 0)."""
    c = b["conduct"].filter(not_backup_file(F.col("file_name"))).groupBy("term_id").agg(
        F.count(F.lit(1)).alias("conduct_rows"))
    f = b["finance"].groupBy(F.col("term_id").alias("f_term")).agg(F.count(F.lit(1)).alias("finance_rows"))
    j = c.join(f, c["term_id"].eqNullSafe(f["f_term"]), "full_outer")
    out = j.select(F.coalesce("term_id", "f_term").alias("term_id"),
                   F.coalesce("conduct_rows", F.lit(0)).cast("long").alias("conduct_rows"),
                   F.coalesce("finance_rows", F.lit(0)).cast("long").alias("finance_rows"))
    return out.filter(F.col("conduct_rows") != F.col("finance_rows")).withColumn("severity", F.lit("warning"))


def audit_id_format(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Registrar student ids failing the strict cohort-campus-major-serial pattern."""
    s = b["student"]
    return s.filter(~F.coalesce(F.col("student_id").rlike(policy.strict_student_id_pattern), F.lit(False))).select(
        "student_id", "major_id")


def audit_gpa_by_status(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Registrar GPA statistics per student status; graduates below 2.0 are an error."""
    rs = b["registrar_summary"].filter(F.col("gpa_4").isNotNull()).select("student_id", "gpa_4")
    j = rs.join(b["student"].select("student_id", "status"), "student_id")
    agg = j.groupBy("status").agg(
        F.count(F.lit(1)).alias("students"),
        (F.sum("gpa_4").cast("double") / F.count("gpa_4")).alias("mean_gpa"),
        F.min("gpa_4").alias("min_gpa"), F.max("gpa_4").alias("max_gpa"),
        F.count_if(F.col("gpa_4") < F.lit(policy.warning_gpa)).alias("below_2_0"),
    )
    sev = F.when((F.col("status") == F.lit(policy.graduated_status)) & (F.col("below_2_0") > 0), "error")
    return agg.select("status", "students", "mean_gpa", F.col("min_gpa").cast("decimal(3,2)"),
                      F.col("max_gpa").cast("decimal(3,2)"), "below_2_0", sev.alias("severity"))


def graduates_below_warning(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    rs = b["registrar_summary"].filter(F.col("gpa_4") < F.lit(policy.warning_gpa)).select("student_id")
    return rs.join(b["student"].filter(F.col("status") == F.lit(policy.graduated_status)).select("student_id"),
                   "student_id")


def duplicate_groups(b: Bundle) -> DataFrame:
    """(source, student_id, term_id, n) for raw feed keys seen more than once."""
    return feed_keys(b, include_backup=False).groupBy("source", "student_id", "term_id").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)


def audit_duplicates(b: Bundle) -> DataFrame:
    """Per source: keys seen more than once and the surplus rows beyond each key's first."""
    g = duplicate_groups(b).groupBy("source").agg(
        F.count(F.lit(1)).alias("duplicate_keys"), F.sum(F.col("n") - 1).cast("long").alias("surplus_rows"))
    sources = b.spark.createDataFrame([("conduct",), ("finance",)], "source string")
    return sources.join(g, "source", "left").select(
        "source", F.coalesce("duplicate_keys", F.lit(0)).cast("long").alias("duplicate_keys"),
        F.coalesce("surplus_rows", F.lit(0)).cast("long").alias("surplus_rows"))


SCORE_COLUMNS = ("attendance", "homework", "midterm", "final_exam", "total")


def audit_grade_values(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Grade rows with a stored score outside 0-10 or an unknown letter, one row per offending column."""
    g = b["grade"]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("stored_value"),
                        ((F.col(c) < 0) | (F.col(c) > 10)).alias("bad")) for c in SCORE_COLUMNS]
    entries.append(F.struct(F.lit("letter").alias("column_name"), F.col("letter").alias("stored_value"),
                            (~F.col("letter").isin(list(policy.letters))).alias("bad")))
    u = g.select("grade_id", F.inline(F.array(*entries)))
    return u.filter(F.coalesce(F.col("bad"), F.lit(False))).select("grade_id", "column_name", "stored_value")


# ------------------------------------------------------------------ report

def _key_text(*cols: str) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in cols])


def audit_checks(b: Bundle, policy: Policy = DEFAULT_POLICY) -> list[tuple[str, str, DataFrame, DataFrame]]:
    """(check_name, severity, violations as key text, count frame) for every audit check."""
    out = []

    def add(name: str, sev: str, keys: DataFrame, count: DataFrame | None = None):
        cnt = count if count is not None else keys.agg(F.count(F.lit(1)).alias("violations"))
        out.append((name, sev, keys, cnt))

    add("audit_orphan_students", "error", audit_orphan_students(b).select(_key_text("source", "student_id").alias("k")))
    add("audit_unenrolled_terms", "error", audit_unenrolled_terms(b).select(
        _key_text("source", "student_id", "term_id").alias("k")))
    add("audit_post_dropout", "error", audit_post_dropout(b, policy).select(
        _key_text("source", "student_id", "term_id").alias("k")))
    fin = audit_finance(b)
    for chk in ("balance_mismatch", "negative_due", "negative_paid", "waiver_without_amount"):
        add(f"audit_finance.{chk}", "error", fin.filter(F.col("check_name") == chk).select(
            _key_text("file_name", "record_no").alias("k")))
    con = audit_conduct(b, policy)
    for chk, sev in CONDUCT_SEVERITY.items():
        add(f"audit_conduct.{chk}", sev, con.filter(F.col("check_name") == chk).select(
            _key_text("file_name", "line_no").alias("k")))
    add("audit_feed_counts", "warning", audit_feed_counts(b).select(_key_text("term_id").alias("k")))
    add("audit_id_format", "error", audit_id_format(b, policy).select(_key_text("student_id").alias("k")))
    add("audit_gpa_by_status", "error", graduates_below_warning(b, policy).select(_key_text("student_id").alias("k")))
    dup = duplicate_groups(b)
    add("audit_duplicates", "error", dup.select(_key_text("source", "student_id", "term_id").alias("k")),
        dup.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")))
    add("audit_grade_values", "error", audit_grade_values(b, policy).select(
        _key_text("grade_id", "column_name").alias("k")))
    return out


def audit_report(b: Bundle, policy: Policy = DEFAULT_POLICY, examples: int = 5) -> DataFrame:
    """Per check: severity, violation count and up to five example keys.

    Examples come from `distinct().limit(n)` per check, so no check's
    violations are ever gathered into one task; only n keys per check are."""
    parts = []
    for name, sev, keys, cnt in audit_checks(b, policy):
        ex = keys.distinct().limit(examples).agg(F.collect_list("k").alias("examples"))
        both = cnt.select(F.col("violations").cast("long"), F.lit(None).cast("array<string>").alias("examples"))
        both = both.unionByName(ex.select(F.lit(None).cast("long").alias("violations"), "examples"))
        parts.append(both.agg(F.max("violations").alias("violations"), F.max("examples").alias("examples")).select(
            F.lit(name).alias("check_name"), F.lit(sev).alias("severity"),
            F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ constraints

PK = {"faculty": "faculty_id", "major": "major_id", "instructor": "instructor_id", "class_group": "class_id",
      "student": "student_id", "course": "course_id", "term": "term_id", "enrollment": "enrollment_id",
      "grade": "grade_id", "registrar_summary": "student_id"}
UNIQUE = (("course", ("subject_code",)), ("instructor", ("email",)), ("student", ("email",)),
          ("enrollment", ("student_id", "course_id", "term_id")), ("grade", ("enrollment_id",)))
FK = (("major", "faculty_id", "faculty", "faculty_id"), ("instructor", "faculty_id", "faculty", "faculty_id"),
      ("course", "faculty_id", "faculty", "faculty_id"), ("class_group", "major_id", "major", "major_id"),
      ("class_group", "advisor_id", "instructor", "instructor_id"), ("student", "major_id", "major", "major_id"),
      ("student", "class_id", "class_group", "class_id"), ("enrollment", "student_id", "student", "student_id"),
      ("enrollment", "course_id", "course", "course_id"), ("enrollment", "term_id", "term", "term_id"),
      ("enrollment", "instructor_id", "instructor", "instructor_id"),
      ("grade", "enrollment_id", "enrollment", "enrollment_id"),
      ("registrar_summary", "student_id", "student", "student_id"))
NOT_NULL = (("faculty", ("faculty_name",)), ("major", ("major_name",)),
            ("instructor", ("family_name", "given_name", "email")), ("class_group", ("class_name", "cohort")),
            ("student", ("family_name", "given_name", "birth_date", "email", "cohort")),
            ("course", ("subject_code", "course_name", "credits")), ("term", ("academic_year", "term_name")))


def _checks() -> list[tuple[str, str, Column]]:
    c = F.col
    out = [("student", "gender", ~c("gender").isin("Nam", "Nu", "Khac")),
           ("student", "birth_date", c("birth_date") > F.lit("2010-01-01").cast("date")),
           ("course", "credits", (c("credits") < 1) | (c("credits") > 12)),
           ("course", "suggested_term", (c("suggested_term") < 1) | (c("suggested_term") > 12))]
    out += [("grade", s, (c(s) < 0) | (c(s) > 10)) for s in SCORE_COLUMNS]
    return out


def audit_constraints(b: Bundle) -> DataFrame:
    """Violations of the registrar schema's constraints, one row per constraint (0 included)."""
    parts = []
    # not-NULL, CHECK and primary-key NULLs: one aggregation per table
    per_table: dict[str, list[tuple[str, Column]]] = {}
    for t, cols in NOT_NULL:
        for col in cols:
            per_table.setdefault(t, []).append((f"{t}.notnull.{col}", F.count_if(F.col(col).isNull())))
    for t, col, bad in _checks():
        per_table.setdefault(t, []).append((f"{t}.check.{col}", F.count_if(F.coalesce(bad, F.lit(False)))))
    for t, col in PK.items():
        per_table.setdefault(t, []).append((f"_pknull.{t}", F.count_if(F.col(col).isNull())))
    for t, items in per_table.items():
        agg = b[t].agg(*[e.alias(f"c{i}") for i, (_, e) in enumerate(items)])
        arr = F.array(*[F.struct(F.lit(n).alias("constraint_name"), F.col(f"c{i}").cast("long").alias("violations"))
                        for i, (n, _) in enumerate(items)])
        parts.append(agg.select(F.inline(arr)))
    # primary keys: NULL keys plus every row of a repeated key
    for t, col in PK.items():
        g = b[t].filter(F.col(col).isNotNull()).groupBy(col).count()
        parts.append(g.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long").alias(
            "violations")).select(F.lit(f"_pkdup.{t}").alias("constraint_name"), "violations"))
    for t, cols in UNIQUE:
        nn = F.lit(True)
        for col in cols:
            nn = nn & F.col(col).isNotNull()
        g = b[t].filter(nn).groupBy(*cols).count()
        parts.append(g.agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long").alias(
            "violations")).select(F.lit(f"{t}.unique.{','.join(cols)}").alias("constraint_name"), "violations"))
    for t, col, target, tcol in FK:
        child = b[t].filter(F.col(col).isNotNull()).select(F.col(col).alias("_k"))
        parent = b[target].select(F.col(tcol).alias("_k"))
        parts.append(child.join(parent, "_k", "left_anti").agg(F.count(F.lit(1)).cast("long").alias(
            "violations")).select(F.lit(f"{t}.fk.{col}").alias("constraint_name"), "violations"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    # fold the two primary-key parts into one row per table
    name = (F.when(F.col("constraint_name").startswith("_pk"),
                   F.concat(F.regexp_extract("constraint_name", r"^_pk[a-z]+\.(.*)$", 1), F.lit(".pk.")))
            .otherwise(F.col("constraint_name")))
    pkcol = F.create_map(*[x for t, c in PK.items() for x in (F.lit(f"{t}.pk."), F.lit(c))])
    full = F.when(F.col("constraint_name").startswith("_pk"), F.concat(name, pkcol[name])).otherwise(name)
    return u.select(full.alias("constraint_name"), "violations").groupBy("constraint_name").agg(
        F.sum("violations").cast("long").alias("violations"))
