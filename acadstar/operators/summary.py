"""The per-student summary and the stages it is built from.

Every stage aggregates one fact table per student before anything is joined,
so each join is one-row-per-student on student_id. The grade facts arrive
partitioned by student_id, so the student-keyed stages reuse that layout. Means
and ratios use exact integer arithmetic (see `ratio`), so a result that lies
on a rounding tie is rounded half up as the registrar's database would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.functions.exprs import gpa_band, hundredths, ratio
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.session import materialize as materialize_table


def best_attempt(gf: DataFrame, *by: str) -> DataFrame:
    """Best result per student and course: independent maxima of points, total and credits.

    Columns named in `by` divide a student's facts further and come last."""
    return per_course(gf, None, *by).select(*BEST_ATTEMPT_COLUMNS, *by)


BEST_ATTEMPT_COLUMNS = ("student_id", "course_id", "best_points", "best_total", "credits", "passed_any",
                        "retake_any")


def per_course(gf: DataFrame, terms: DataFrame | None, *by: str) -> DataFrame:
    """One row per student, course and columns `by`, carrying every measure the student stages need.

    Fusing best attempt and attempt history into one aggregation reads the
    grade facts once. Only fixed-width aggregation buffers are used, so Spark
    runs it as a hash aggregation with a map-side partial step. The latest
    term is tracked as its start day (term start dates are distinct) and
    mapped back to the term id after the student-level aggregation.
    """
    g = gf
    if terms is not None:
        g = gf.join(terms.select("term_id", F.unix_date("start_date").alias("_start_day")), "term_id", "left")
    graded = F.col("total").isNotNull()
    aggs = [
        F.max("points").alias("best_points"),
        F.max("total").alias("best_total"),
        F.max(F.coalesce(F.col("credits"), F.lit(0))).cast("int").alias("credits"),
        F.coalesce(F.bool_or(F.col("passed")), F.lit(False)).alias("passed_any"),
        F.coalesce(F.bool_or(F.coalesce(F.col("retake"), F.lit(False))), F.lit(False)).alias("retake_any"),
        F.coalesce(F.bool_or((F.col("retake") == F.lit(True)) & graded), F.lit(False)).alias("_retaken_graded"),
        F.sum(F.when((F.col("retake") == F.lit(False)) & (F.col("passed") == F.lit(False)) & graded,
                     F.coalesce(F.col("credits"), F.lit(0)).cast("long"))).alias("_first_fail"),
    ]
    if terms is not None:
        aggs.append(F.max("_start_day").alias("_latest_day"))
    return g.groupBy("student_id", "course_id", *by).agg(*aggs)


CGPA_COLUMNS = ("student_id", "gpa_4", "gpa_10", "credits_registered", "credits_passed", "credits_failed",
                "courses_registered", "courses_passed", "courses_failed", "pass_rate")
HISTORY_COLUMNS = ("student_id", "courses_retaken", "latest_term_id", "first_fail_credits")


def per_student(pc: DataFrame, terms: DataFrame) -> DataFrame:
    """Cumulative GPA and attempt history per student from the per-course rows."""
    graded = F.col("best_points").isNotNull()
    cr = F.col("credits").cast("long")
    passed = graded & F.col("passed_any")
    failed = graded & ~F.col("passed_any")
    agg = pc.groupBy("student_id").agg(
        F.sum(F.when(graded, hundredths("best_points") * cr)).alias("_q4"),
        F.sum(F.when(graded, hundredths("best_total") * cr)).alias("_q10"),
        F.sum(F.when(graded, cr)).alias("_gc"),
        F.sum(cr).alias("credits_registered"),
        F.sum(F.when(passed, cr).otherwise(0)).alias("credits_passed"),
        F.sum(F.when(failed, cr).otherwise(0)).alias("credits_failed"),
        F.count(F.lit(1)).alias("courses_registered"),
        F.count_if(passed).alias("courses_passed"),
        F.count_if(failed).alias("courses_failed"),
        F.count_if(F.col("_retaken_graded")).alias("courses_retaken"),
        F.max("_latest_day").alias("_latest_day"),
        F.coalesce(F.sum("_first_fail"), F.lit(0)).cast("long").alias("first_fail_credits"),
    )
    days = terms.select(F.col("term_id").alias("latest_term_id"), F.unix_date("start_date").alias("_latest_day"))
    agg = agg.join(days, "_latest_day", "left")
    return agg.select(
        "student_id",
        ratio("_q4", F.col("_gc") * 100, 2, "decimal(3,2)").alias("gpa_4"),
        ratio("_q10", F.col("_gc") * 100, 2, "decimal(4,2)").alias("gpa_10"),
        F.col("credits_registered").cast("long"),
        F.col("credits_passed").cast("long"),
        F.col("credits_failed").cast("long"),
        F.col("courses_registered").cast("long"), F.col("courses_passed").cast("long"),
        F.col("courses_failed").cast("long"),
        ratio(F.col("credits_passed") * 100, "_gc", 2, "decimal(5,2)").alias("pass_rate"),
        F.col("courses_retaken").cast("long"), "latest_term_id", "first_fail_credits",
    )


def cumulative_gpa(gf: DataFrame, terms: DataFrame) -> DataFrame:
    """Credit-weighted GPA on both scales over graded best attempts, with counts and pass rate."""
    return per_student(per_course(gf, terms), terms).select(*CGPA_COLUMNS)


def attempt_history(gf: DataFrame, terms: DataFrame) -> DataFrame:
    """Distinct graded retaken courses, latest term (by start date) and first-attempt failed credits."""
    return per_student(per_course(gf, terms), terms).select(*HISTORY_COLUMNS)


def conduct_rollup(cf: DataFrame, terms: DataFrame) -> DataFrame:
    """Mean conduct (half up to 2 places, then to 1) and the label of the latest term."""
    t = terms.select("term_id", "start_date")
    c = cf.join(t, "term_id", "left")
    agg = c.groupBy("student_id").agg(
        F.sum(F.col("conduct_score").cast("long")).alias("_s"),
        F.count("conduct_score").alias("_n"),
        F.max_by("conduct_label", "start_date").alias("latest_conduct_label"),
    )
    return agg.select(
        "student_id",
        F.round(ratio("_s", "_n", 2, "decimal(6,2)"), 1).cast("decimal(4,1)").alias("conduct_avg"),
        "latest_conduct_label",
    )


def debt_rollup(ff: DataFrame) -> DataFrame:
    """Total outstanding balance and whether a waiver was ever granted."""
    return ff.groupBy("student_id").agg(
        F.sum("balance").cast("long").alias("total_debt"),
        F.coalesce(F.bool_or("has_waiver"), F.lit(False)).alias("has_waiver"),
    )


def program_credits(students: DataFrame, cgpa: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Estimated programme size per major from registered credits.

    First non-NULL of: the most credits registered by a graduate; the most
    registered in the oldest cohort that still has a non-graduate; the most
    registered by anyone. Built as two aggregations (major × cohort, then
    major), so no window ever holds a whole major.
    """
    grad = F.col("status") == F.lit(policy.graduated_status)
    nongrad = F.col("status").isNotNull() & (F.col("status") != F.lit(policy.graduated_status))
    s = students.select("student_id", "major_id", "cohort", "status")
    withc = s.join(cgpa.select("student_id", "credits_registered"), "student_id", "left")
    has = F.col("credits_registered").isNotNull()
    per_cohort = withc.groupBy("major_id", "cohort").agg(
        F.max(F.when(has, F.col("credits_registered"))).alias("cohort_max"),
        F.max(F.when(has & grad, F.col("credits_registered"))).alias("grad_max"),
        F.bool_or(nongrad).alias("has_nongrad"),
        F.bool_or(has).alias("has_gpa"),
    )
    oldest = F.when(F.col("has_nongrad") & F.col("cohort").isNotNull() & F.col("major_id").isNotNull(),
                    F.struct("cohort", "cohort_max"))
    per_major = per_cohort.groupBy("major_id").agg(
        F.max("grad_max").alias("g"),
        F.min(oldest).alias("o"),
        F.max("cohort_max").alias("a"),
        F.bool_or("has_gpa").alias("has_gpa"),
    )
    return per_major.filter("has_gpa").select(
        "major_id", F.coalesce("g", F.col("o.cohort_max"), "a").cast("long").alias("program_size"))


def degree_class(students: DataFrame, cgpa: DataFrame, hist: DataFrame, prog: DataFrame,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Base and final degree class; a class drops one step when first-attempt failures exceed 5%."""
    s = students.select("student_id", "major_id")
    j = (s.join(cgpa.select("student_id", "gpa_4"), "student_id", "left")
         .join(hist.select("student_id", "first_fail_credits"), "student_id", "left")
         .join(prog, "major_id", "left"))
    g = F.coalesce(F.col("gpa_4"), F.lit(0).cast("decimal(3,2)"))
    f = F.coalesce(F.col("first_fail_credits"), F.lit(0)).cast("long")
    p = F.col("program_size")
    known = p.isNotNull() & (p != 0)
    over = known & (f * 100 > p * policy.degree_fail_pct)
    base = gpa_band(g, None, policy)
    labels = [lab for _, lab in policy.standing_bands]  # excellent, very_good, good, average
    final = (F.when(g < F.lit(policy.warning_gpa), F.lit(None).cast("string"))
             .when(over & (base == labels[0]), labels[1])
             .when(over & (base == labels[1]), labels[2])
             .otherwise(base))
    downgraded = (F.when(g < F.lit(policy.scholarship_gpa), F.lit(False))
                  .when(~known, F.lit(None).cast("boolean"))
                  .otherwise(over))
    return j.select(
        "student_id",
        F.when(known, ratio(f * 100, p, 2)).otherwise(F.lit(0)).cast("decimal(5,2)").alias("first_fail_pct"),
        base.alias("degree_base"), final.alias("degree_final"), downgraded.alias("downgraded"),
    )


SUMMARY_COLUMNS = (
    "student_id", "gpa_4", "gpa_10", "standing", "credits_registered", "credits_passed", "credits_failed",
    "pass_rate", "courses_registered", "courses_passed", "courses_failed", "courses_retaken", "conduct_avg",
    "latest_conduct_label", "total_debt", "has_debt", "has_waiver", "risk", "warned", "latest_term_id",
    "first_fail_credits", "first_fail_pct", "degree_base", "degree_final", "downgraded",
)


@dataclass
class SummaryStages:
    students: DataFrame   # per-student GPA and attempt history
    conduct: DataFrame
    debt: DataFrame
    program: DataFrame
    degree: DataFrame


def summary_stages(students: DataFrame, gf: DataFrame, cf: DataFrame, ff: DataFrame, terms: DataFrame,
                   policy: Policy = DEFAULT_POLICY, materialize: bool = True) -> SummaryStages:
    """The summary's inputs, each aggregated per student (or per major) before any join.

    With `materialize`, the per-student GPA table is written once to the
    shared checkpoint folder: it feeds both the programme-size estimate and the
    final join, and writing it keeps the grade-fact join from being
    computed twice and cuts the lineage a lost executor would replay.
    """
    ps = per_student(per_course(gf, terms), terms)
    if materialize:
        ps = materialize_table(ps, "per-student")
    prog = program_credits(students, ps, policy)
    return SummaryStages(ps, conduct_rollup(cf, terms), debt_rollup(ff), prog,
                         degree_class(students, ps, ps, prog, policy))


def risk_of(gpa, has_debt, policy: Policy = DEFAULT_POLICY):
    vh, h, m, low = policy.risk_labels
    return (F.when(gpa < F.lit(policy.risk_very_high_gpa), vh)
            .when(gpa < F.lit(policy.risk_high_gpa), h)
            .when((gpa < F.lit(policy.warning_gpa)) & has_debt, h)
            .when(gpa < F.lit(policy.warning_gpa), m)
            .otherwise(low))


def student_summary(students: DataFrame, gf: DataFrame, cf: DataFrame, ff: DataFrame, terms: DataFrame,
                    policy: Policy = DEFAULT_POLICY, stages: SummaryStages | None = None) -> DataFrame:
    """One row per current student: GPA, standing, credits, conduct, debt, risk and degree class."""
    st = stages or summary_stages(students, gf, cf, ff, terms, policy)
    j = (students.select("student_id")
         .join(st.students, "student_id", "left")
         .join(st.conduct, "student_id", "left")
         .join(st.debt, "student_id", "left")
         .join(st.degree, "student_id", "left"))
    zero = F.lit(0).cast("long")
    gpa4 = F.coalesce(F.col("gpa_4"), F.lit(0).cast("decimal(3,2)"))
    debt = F.coalesce(F.col("total_debt"), zero)
    out = j.select(
        "student_id",
        gpa4.alias("gpa_4"),
        F.coalesce(F.col("gpa_10"), F.lit(0).cast("decimal(4,2)")).alias("gpa_10"),
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("credits_registered", "credits_passed", "credits_failed")],
        "pass_rate",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("courses_registered", "courses_passed", "courses_failed",
                                                         "courses_retaken")],
        "conduct_avg", "latest_conduct_label", debt.alias("total_debt"),
        F.coalesce(F.col("has_waiver"), F.lit(False)).alias("has_waiver"),
        "latest_term_id", F.coalesce(F.col("first_fail_credits"), zero).alias("first_fail_credits"),
        "first_fail_pct", "degree_base", "degree_final", "downgraded",
    )
    out = out.withColumn("standing", gpa_band("gpa_4", policy.standing_fallback, policy)) \
             .withColumn("has_debt", F.col("total_debt") > 0) \
             .withColumn("warned", F.col("gpa_4") < F.lit(policy.warning_gpa))
    out = out.withColumn("risk", risk_of(F.col("gpa_4"), F.col("has_debt"), policy))
    return out.select(*SUMMARY_COLUMNS)
