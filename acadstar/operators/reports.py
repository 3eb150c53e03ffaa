"""Analytical views over the star.

Each view is a function of a `Star` returning a DataFrame, so it can be
written out, shown, or registered as a temporary view. Student-sized inputs
join on student_id (both sides already partitioned on it); course, term and
instructor attributes come from size-checked broadcasts. Windows appear only
over per-term aggregates (a handful of rows), never over a fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acadstar.functions.exprs import gpa_band, hundredths, ratio
from acadstar.operators.star import Star


def student_performance(s: Star) -> DataFrame:
    """Grade detail with student, course, term and optional instructor attributes."""
    st = s.students.select("student_id", "full_name", "cohort", "faculty_name", "major_id", "major_name",
                           "class_name", "status")
    c = s.courses.select("course_id", "course_name", F.col("credits").alias("course_credits"), "required",
                         "course_type")
    t = s.terms.select("term_id", "academic_year", "term_name")
    i = s.instructors.select("instructor_id", F.col("full_name").alias("instructor_name"), "title")
    g = (s.grade_facts.join(st, "student_id").join(c, "course_id").join(t, "term_id")
         .join(i, "instructor_id", "left"))
    return g.select(
        "student_id", "full_name", "cohort", "faculty_name", "major_id", "major_name", "class_name", "status",
        "course_id", "course_name", "course_credits", "required", "course_type", "instructor_name", "title",
        "term_id", "academic_year", "term_name", "attendance", "homework", "midterm", "final_exam", "total",
        "letter", "points", "passed", "retake", "credits", "quality_points",
    )


def at_risk_students(s: Star) -> DataFrame:
    """Warned or high-risk students, lowest GPA first."""
    sm = s.summary.filter(F.col("warned") | (F.col("risk") == "high"))
    st = s.students.select("student_id", "full_name", "faculty_name", "major_name", "class_name", "cohort",
                           "status", "advisor_name")
    return sm.join(st, "student_id").select(
        "student_id", "full_name", "faculty_name", "major_name", "class_name", "cohort", "status",
        "advisor_name", "gpa_4", "gpa_10", "standing", "risk", "courses_failed", "courses_retaken", "pass_rate",
        "warned",
    ).orderBy(F.col("gpa_4").asc_nulls_last(), F.col("student_id").asc())


def _graded_measures():
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct("student_id").alias("students"),
        F.sum(hundredths("total")).alias("_st"),
        F.sum(hundredths("points")).alias("_sp"),
        F.count("points").alias("_np"),
        F.count_if(F.col("passed")).alias("passes"),
        F.count_if(~F.col("passed")).alias("fails"),
    ]


def _graded_outputs():
    return [
        ratio("_st", F.col("attempts") * 100, 2, "decimal(4,2)").alias("avg_total"),
        ratio("_sp", F.col("_np") * 100, 2, "decimal(3,2)").alias("avg_points"),
        ratio(F.col("passes") * 100, "attempts", 2, "decimal(5,2)").alias("pass_pct"),
    ]


def course_statistics(s: Star) -> DataFrame:
    """Per course over graded attempts. A course holding a large share of the
    attempts is fine: counts and sums combine map-side, and the distinct-student
    count is split into a (course, student) stage before the per-course one."""
    g = s.grade_facts.filter(F.col("total").isNotNull())
    agg = g.groupBy("course_id").agg(*_graded_measures())
    c = s.courses.select("course_id", "course_name", "credits", "required", "faculty_name", "course_type")
    return agg.join(c, "course_id").select(
        "course_id", "course_name", "credits", "required", "faculty_name", "course_type", "attempts", "students",
        *_graded_outputs()[:2], "passes", "fails", _graded_outputs()[2],
    )


def cohort_summary(s: Star) -> DataFrame:
    """Per cohort, faculty and major: students, mean GPA, standing counts and warnings."""
    p = s.policy
    j = s.summary.select("student_id", "gpa_4", "standing", "warned").join(
        s.students.select("student_id", "cohort", "faculty_name", "major_name"), "student_id")
    labels = [lab for _, lab in p.standing_bands] + [p.standing_fallback]
    names = ["n_excellent", "n_very_good", "n_good", "n_average", "n_weak"]
    agg = j.groupBy("cohort", "faculty_name", "major_name").agg(
        F.count_distinct("student_id").alias("students"),
        F.sum(hundredths("gpa_4")).alias("_sg"), F.count("gpa_4").alias("_ng"),
        *[F.count_if(F.col("standing") == lab).alias(n) for lab, n in zip(labels, names)],
        F.count_if(F.col("warned")).alias("n_warned"),
    )
    return agg.select("cohort", "faculty_name", "major_name", "students",
                      ratio("_sg", F.col("_ng") * 100, 2, "decimal(3,2)").alias("avg_gpa"), *names, "n_warned")


def term_performance(s: Star) -> DataFrame:
    """Per term (summer included) over graded attempts, by start date."""
    g = s.grade_facts.filter(F.col("total").isNotNull())
    agg = g.groupBy("term_id").agg(*_graded_measures())
    t = s.terms.select("term_id", "academic_year", "term_name", "start_date")
    return agg.join(t, "term_id").select(
        "term_id", "academic_year", "term_name", "start_date", "students", "attempts", *_graded_outputs()[:2],
        "passes", "fails", _graded_outputs()[2],
    ).orderBy(F.col("start_date").asc_nulls_last(), "term_id")


def combined_risk(s: Star, levels=None) -> DataFrame:
    """High- and medium-risk students scored 0-3 on low GPA, low conduct and debt."""
    p = s.policy
    levels = list(levels or p.combined_risk_levels)
    sm = s.summary.filter(F.col("risk").isin(levels))
    st = s.students.select("student_id", "full_name", "cohort", "major_name", "class_name", "advisor_name")
    low_gpa = F.col("gpa_4") < F.lit(p.warning_gpa)
    low_conduct = F.coalesce(F.col("conduct_avg") < p.low_conduct, F.lit(False))
    in_debt = F.coalesce(F.col("has_debt"), F.lit(False))
    out = sm.join(st, "student_id").select(
        "student_id", "full_name", "cohort", "major_name", "class_name", "advisor_name", "gpa_4", "standing",
        "courses_failed", "warned", "conduct_avg", "latest_conduct_label", "total_debt", "has_debt", "risk",
        low_gpa.alias("low_gpa"), low_conduct.alias("low_conduct"), in_debt.alias("in_debt"),
    ).withColumn("risk_score", (F.col("low_gpa").cast("int") + F.col("low_conduct").cast("int")
                                + F.col("in_debt").cast("int")).cast("int"))
    return out.orderBy(F.col("risk_score").desc(), F.col("gpa_4").asc_nulls_last(), "student_id")


def disciplined_students(s: Star) -> DataFrame:
    return s.conduct_facts.filter(F.col("disciplined")).select("student_id").distinct()


def scholarship_eligibility(s: Star) -> DataFrame:
    """Proposed tier for GPA ≥ 3.2, eligible with conduct ≥ 80, no debt and no discipline."""
    p = s.policy
    sm = s.summary.filter(F.col("gpa_4") >= F.lit(p.scholarship_gpa))
    disc = disciplined_students(s).withColumn("_disc", F.lit(True))
    st = s.students.select("student_id", "full_name", "cohort", "major_name", "class_name")
    j = sm.join(st, "student_id").join(disc, "student_id", "left")
    eligible = (F.coalesce(F.col("conduct_avg") >= p.scholarship_conduct, F.lit(False))
                & ~F.col("has_debt") & F.col("_disc").isNull())
    return j.select(
        "student_id", "full_name", "cohort", "major_name", "class_name", "gpa_4", "standing", "conduct_avg",
        "latest_conduct_label", "has_debt", "has_waiver",
        F.when(F.col("gpa_4") >= F.lit(p.scholarship_tier1_gpa), "tier_1").otherwise("tier_2").alias(
            "proposed_tier"),
        eligible.alias("eligible"),
    ).orderBy(F.col("gpa_4").desc(), F.col("conduct_avg").desc_nulls_first(), "student_id")


def finance_vs_academics(s: Star) -> DataFrame:
    """Tuition totals and debt terms beside GPA, grouped as paid, light or heavy debt."""
    f = s.finance_facts.groupBy("student_id").agg(
        F.sum("amount_due").cast("long").alias("total_due"),
        F.sum("amount_paid").cast("long").alias("total_paid"),
        F.sum("balance").cast("long").alias("total_debt"),
        F.count_if(F.col("balance") > 0).alias("terms_in_debt"),
        F.bool_or("has_waiver").alias("has_waiver"),
    )
    st = s.students.select("student_id", "full_name", "cohort", "major_name")
    j = s.summary.select("student_id", "gpa_4", "standing", "pass_rate").join(st, "student_id").join(
        f, "student_id", "left")
    group = (F.when(F.col("total_debt") == 0, "paid").when(F.col("terms_in_debt") <= 1, "light")
             .otherwise("heavy"))
    return j.select("student_id", "full_name", "cohort", "major_name", "gpa_4", "standing", "pass_rate",
                    "total_due", "total_paid", "total_debt", F.col("terms_in_debt").cast("long"), "has_waiver",
                    group.alias("finance_group"))


def term_gpa(s: Star) -> DataFrame:
    """Credit-weighted GPA per student and term over every graded attempt."""
    g = s.grade_facts.filter(F.col("points").isNotNull() & (F.col("credits") > 0))
    cr = F.col("credits").cast("long")
    agg = g.groupBy("student_id", "term_id").agg(
        F.sum(hundredths("points") * cr).alias("_q"),
        F.count(F.lit(1)).alias("courses"),
        F.sum(cr).alias("term_credits"),
        F.count_if(F.col("passed")).alias("passes"),
        F.count_if(~F.col("passed")).alias("fails"),
    )
    return agg.select("student_id", "term_id",
                      ratio("_q", F.col("term_credits") * 100, 2, "decimal(3,2)").alias("term_gpa"),
                      "courses", F.col("term_credits").cast("long"), "passes", "fails")


def regular_terms(s: Star) -> DataFrame:
    return s.terms.filter(F.col("term_name") != F.lit(s.policy.summer_term_name))


def warning_trend(s: Star) -> DataFrame:
    """Per regular term: students graded, counts below GPA thresholds and the warned share's change.

    The lag runs over the per-term aggregate (one row per term), so a global
    window is safe here."""
    p = s.policy
    tg = term_gpa(s).join(s.students.filter(F.col("status").isin(list(p.statuses))).select("student_id"),
                          "student_id", "left_semi")
    rt = regular_terms(s).select("term_id", "academic_year", "term_name", "start_date")
    agg = tg.join(rt, "term_id", "left_semi").groupBy("term_id").agg(
        F.count_distinct("student_id").alias("students"),
        F.count_if(F.col("term_gpa") < 2.0).alias("below_2_0"),
        F.count_if(F.col("term_gpa") < 1.5).alias("below_1_5"),
        F.count_if(F.col("term_gpa") < 1.0).alias("below_1_0"),
        F.sum(hundredths("term_gpa")).alias("_s"), F.count("term_gpa").alias("_n"),
    )
    j = agg.join(rt, "term_id").select(
        "term_id", "academic_year", "term_name", "start_date", "students", "below_2_0", "below_1_5", "below_1_0",
        ratio("_s", F.col("_n") * 100, 2, "decimal(3,2)").alias("avg_gpa"),
        ratio(F.col("below_2_0") * 100, "students", 1, "decimal(4,1)").alias("warned_pct"),
    )
    w = Window.orderBy(F.col("start_date").asc_nulls_last(), "term_id")
    j = j.withColumn("prev_warned", F.lag("below_2_0").over(w)).withColumn(
        "prev_warned_pct", F.lag("warned_pct").over(w))
    change = F.col("below_2_0") - F.col("prev_warned")
    trend = (F.when(F.col("prev_warned").isNull(), "first").when(change < 0, "improved")
             .when(change > 0, "worse").otherwise("unchanged"))
    return j.select("*", change.cast("long").alias("warned_change"), trend.alias("trend")).orderBy(
        F.col("start_date").asc_nulls_last(), "term_id")


def degree_downgrades(s: Star) -> DataFrame:
    """Graduates whose first-attempt failures exceed 5% of a fixed programme size."""
    p = s.policy
    sizes = F.broadcast(s.b.spark.createDataFrame(list(p.program_sizes), "major_id string, program_credits int"))
    st = s.students.filter(F.col("status") == F.lit(p.graduated_status)).select(
        "student_id", "full_name", "major_id", "major_name", "cohort")
    sm = s.summary.select("student_id", "gpa_4", "first_fail_credits").filter(F.col("gpa_4") >= F.lit(p.warning_gpa))
    j = st.join(sizes, "major_id").join(sm, "student_id")
    f = F.col("first_fail_credits").cast("long")
    pc = F.col("program_credits").cast("long")
    j = j.filter(f * 100 > pc * p.degree_fail_pct)
    labels = [lab for _, lab in p.standing_bands]
    base = gpa_band("gpa_4", labels[3], p)
    one_down = (F.when(base == labels[0], labels[1]).when(base == labels[1], labels[2])
                .otherwise(labels[3]))
    final = F.when(f * 100 > pc * p.degree_cap_pct, labels[3]).otherwise(one_down)
    return j.select(
        "student_id", "full_name", "major_name", "cohort", "gpa_4", base.alias("degree_base"),
        f.alias("first_fail_credits"), F.col("program_credits").cast("int"),
        ratio(f * 100, pc, 1, "decimal(4,1)").alias("first_fail_pct"), final.alias("degree_final"),
        F.lit(True).alias("downgraded"),
    ).orderBy(F.col("first_fail_pct").desc(), "student_id")


def warning_followup(s: Star) -> DataFrame:
    """Each student warned in a regular term, and what happened in the calendar's next regular term.

    The next term comes from `lead` over the term table (a few rows), not over
    the student's own terms, so a gap in a student's record is not skipped."""
    p = s.policy
    rt = regular_terms(s).select("term_id", "start_date")
    nxt = rt.select("term_id", "start_date",
                    F.lead("term_id").over(Window.orderBy(F.col("start_date").asc_nulls_last(), "term_id")).alias(
                        "next_term_id"))
    tg = term_gpa(s)
    warned = tg.filter(F.col("term_gpa") < F.lit(p.warning_gpa)).join(nxt, "term_id")
    later = tg.select("student_id", F.col("term_id").alias("next_term_id"), F.col("term_gpa").alias("next_term_gpa"))
    j = warned.join(later, ["student_id", "next_term_id"], "left")
    st = s.students.select("student_id", "full_name", "major_id", "major_name", "cohort", "status")
    j = j.join(st, "student_id")
    ng, tgc = F.col("next_term_gpa"), F.col("term_gpa")
    outcome = (F.when(F.col("next_term_id").isNull(), "no_next_term")
               .when(ng.isNull() & F.col("status").isin(p.dropped_status, "on_leave", p.graduated_status),
                     F.col("status"))
               .when(ng.isNull(), "no_next_grades")
               .when(ng >= F.lit(p.warning_gpa), "recovered")
               .when(ng > tgc, "improving").when(ng < tgc, "worse").otherwise("unchanged"))
    return j.select(
        "student_id", "full_name", "major_id", "major_name", "cohort", "status", "term_id", "start_date",
        "term_gpa", "term_credits", F.col("fails").alias("term_fails"), "next_term_id", "next_term_gpa",
        outcome.alias("outcome"), (ng - tgc).cast("decimal(4,2)").alias("gpa_change"),
    )


def weekly_kpis(s: Star, summary: DataFrame | None = None, statuses: DataFrame | None = None,
                grade_facts: DataFrame | None = None) -> DataFrame:
    """One row: warned, scholarship-ready and high-risk active students, downgrades and pass %."""
    p = s.policy
    sm = summary if summary is not None else s.summary
    st = statuses if statuses is not None else s.students.select("student_id", "status")
    j = sm.join(st, "student_id", "left")
    active = F.col("status") == F.lit(p.active_status)
    kpis = ("warned_active", "scholarship_ready", "high_risk_active", "downgraded")
    counts = j.agg(
        F.count_if(active & F.col("warned")).alias(kpis[0]),
        F.count_if(active & (F.col("gpa_4") >= F.lit(p.scholarship_gpa))
                   & (F.coalesce(F.col("conduct_avg"), F.lit(0)) >= p.scholarship_conduct)
                   & ~F.col("has_debt")).alias(kpis[1]),
        F.count_if(active & F.col("risk").isin(p.risk_labels[0], p.risk_labels[1])).alias(kpis[2]),
        F.count_if(F.coalesce(F.col("downgraded"), F.lit(False))).alias(kpis[3]),
    ).select(*kpis, F.lit(None).cast("long").alias("_n"), F.lit(None).cast("long").alias("_p"))
    gf = grade_facts if grade_facts is not None else s.grade_facts
    graded = gf.filter(F.col("total").isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("passed")).alias("_p"))
    # Two one-row aggregates stacked and folded into one row (no cross join).
    both = counts.unionByName(graded, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in kpis + ("_n", "_p")])
    pct = F.coalesce(ratio(F.col("_p") * 100, "_n", 1), F.lit(0)).cast("decimal(4,1)")
    return both.select(*kpis, pct.alias("pass_pct"))


# Reference SQL (DuckDB, raw tables as views) for the hardest-courses report: an
# independent statement of the same rule, used by the tests.
HARDEST_COURSES_SQL = """
WITH e AS (
  SELECT enrollment_id, upper(trim(student_id, ' 	')) AS student_id, course_id,
         trim(term_id, ' 	') AS term_id
  FROM enrollment
), g AS (
  SELECT gr.grade_id, e.enrollment_id, e.student_id, e.course_id, e.term_id,
         coalesce(gr.total,
                  CASE WHEN gr.attendance IS NOT NULL AND gr.homework IS NOT NULL AND gr.midterm IS NOT NULL
                            AND gr.final_exam IS NOT NULL
                       THEN round(0.1 * gr.attendance + 0.1 * gr.homework + 0.2 * gr.midterm
                                  + 0.6 * gr.final_exam, 2) END) AS total
  FROM grade gr JOIN e USING (enrollment_id)
), f AS (
  SELECT g.*, row_number() OVER (PARTITION BY student_id, course_id, term_id
                                 ORDER BY enrollment_id, grade_id) AS rn
  FROM g
  WHERE student_id IN (SELECT student_id FROM student)
    AND course_id IN (SELECT course_id FROM course)
    AND term_id IN (SELECT term_id FROM term)
), graded AS (
  SELECT c.course_name, f.total >= 4.00 AS passed
  FROM f JOIN (SELECT DISTINCT course_id, course_name FROM course) c USING (course_id)
  WHERE f.rn = 1 AND f.total IS NOT NULL
), per_name AS (
  SELECT course_name, count(*) AS n, count(*) FILTER (WHERE NOT passed) AS fails
  FROM graded GROUP BY course_name HAVING count(*) >= 20
), rated AS (
  SELECT course_name, CAST(((2 * fails * 1000 + n) // (2 * n)) AS DECIMAL(18, 0)) * 0.1 AS fail_pct
  FROM per_name
)
SELECT CAST(row_number() OVER (ORDER BY fail_pct DESC, course_name) AS INTEGER) AS place,
       course_name, CAST(fail_pct AS DECIMAL(4, 1)) AS fail_pct
FROM rated ORDER BY fail_pct DESC, course_name LIMIT 5
"""


def hardest_courses(s: Star, top: int = 5, min_attempts: int = 20, grade_facts: DataFrame | None = None) -> DataFrame:
    """Top course names by fail percentage among names with enough graded attempts."""
    names = s.courses.select("course_id", "course_name")
    g = (grade_facts if grade_facts is not None else s.grade_facts).filter(F.col("total").isNotNull()).join(names, "course_id")
    agg = g.groupBy("course_name").agg(F.count(F.lit(1)).alias("_n"), F.count_if(~F.col("passed")).alias("_f"))
    agg = agg.filter(F.col("_n") >= min_attempts).select(
        "course_name", ratio(F.col("_f") * 100, "_n", 1, "decimal(4,1)").alias("fail_pct"))
    ranked = agg.orderBy(F.col("fail_pct").desc(), F.col("course_name").asc()).limit(top)
    w = Window.orderBy(F.col("fail_pct").desc(), F.col("course_name").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("place"), "course_name", "fail_pct")
