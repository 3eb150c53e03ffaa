"""Fact rows resolved against the dimensions, and key resolution with reasons.

A fact row survives only when its student, course (where it has one) and term
exist. Course and term are fixed lookups, broadcast after a size check;
students grow with the data, so the student check is a shuffled semi-join on
student_id. That shuffle leaves the facts partitioned by student_id, which the
per-student aggregations downstream reuse without shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.operators.conform import (
    conform_conduct, conform_term,
)
from acadstar.operators.conform import conform_enrollments, conform_finance, conform_grades
from acadstar.operators.dedup import keep_first
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.sources.tables import Bundle

GRADE_FACT_COLUMNS = (
    "student_id", "course_id", "term_id", "enrollment_id", "instructor_id", "attendance", "homework", "midterm",
    "final_exam", "total", "letter", "points", "passed", "retake", "credits", "quality_points",
)


def student_ids(b: Bundle) -> DataFrame:
    return b["student"].select("student_id")


def term_ids(b: Bundle) -> DataFrame:
    return b["term"].select("term_id").distinct()


def course_credits(b: Bundle) -> DataFrame:
    return b.first("course", "course_id").select("course_id", "credits")


def quality_points(points, credits):
    """points × credits to 2 places; NULL for a NULL or zero grade point."""
    p = F.col(points) if isinstance(points, str) else points
    c = F.col(credits) if isinstance(credits, str) else credits
    return F.when(p.isNull() | (p == 0), F.lit(None).cast("decimal(5,2)")).otherwise(
        F.round(p * c, 2).cast("decimal(5,2)"))


def grade_facts_from(conformed: DataFrame, b: Bundle) -> DataFrame:
    """Resolve conformed grades (with instructor_id) and keep one per student, course and term."""
    g = conformed.join(term_ids(b), "term_id", "left_semi").join(course_credits(b), "course_id", "inner")
    g = g.join(student_ids(b), "student_id", "left_semi")
    # keep_first carries whole rows through its shuffle, so what no fact holds goes before.
    g = keep_first(g.drop("graded_at"), ["student_id", "course_id", "term_id"], ["enrollment_id", "grade_id"])
    return g.select(
        *[c for c in GRADE_FACT_COLUMNS if c != "quality_points"],
        quality_points("points", "credits").alias("quality_points"),
    )


def grade_facts(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The grade fact rows of the warehouse, keyed by natural keys."""
    return grade_facts_from(conform_grades(b["grade"], b["enrollment"], policy, keep_enrollment_cols=True), b)


ENROLLMENT_FACT_COLUMNS = (
    "student_id", "course_id", "term_id", "enrollment_id", "enrollment_status", "instructor_id", "enrolled_on",
    "credits",
)


def enrollment_facts_from(conformed: DataFrame, b: Bundle) -> DataFrame:
    """Resolve conformed enrollments; an unknown or NULL instructor keeps the row with NULL."""
    inst = b["instructor"].select(F.col("instructor_id").alias("known_instructor")).distinct()
    e = conformed.join(term_ids(b), "term_id", "left_semi").join(course_credits(b), "course_id", "inner")
    e = e.join(inst, F.col("instructor_id") == F.col("known_instructor"), "left")
    e = e.join(student_ids(b), "student_id", "left_semi")
    return e.select(
        "student_id", "course_id", "term_id", "enrollment_id", "enrollment_status",
        F.col("known_instructor").alias("instructor_id"), "enrolled_on", "credits",
    )


def enrollment_facts(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return enrollment_facts_from(conform_enrollments(b["enrollment"], policy), b)


def resolve_surrogate_keys(conformed: DataFrame, b: Bundle) -> DataFrame:
    """Every conformed feed row with `reason`: NULL when resolved, else why it was rejected.

    The student check is checked first, then the term check. Nothing is
    repaired and nothing is dropped, so resolved plus rejected equals input.
    """
    known_s = student_ids(b).distinct().select(F.col("student_id").alias("_sid"), F.lit(True).alias("_s_ok"))
    known_t = term_ids(b).select(F.col("term_id").alias("_tid"), F.lit(True).alias("_t_ok"))
    r = conformed.join(known_t, F.col("term_id") == F.col("_tid"), "left").join(
        known_s, F.col("student_id") == F.col("_sid"), "left")
    reason = (F.when(F.col("_s_ok").isNull(), "unknown_student")
              .when(F.col("_t_ok").isNull(), "unknown_term"))
    return r.select(*conformed.columns, reason.alias("reason"))


def conduct_facts(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Conformed conduct rows whose student and term resolve."""
    c = conform_conduct(b["conduct"], policy)
    return c.join(term_ids(b), "term_id", "left_semi").join(student_ids(b), "student_id", "left_semi")


def finance_facts(b: Bundle) -> DataFrame:
    """Conformed finance records whose student and term resolve."""
    f = conform_finance(b["finance"])
    return f.join(term_ids(b), "term_id", "left_semi").join(student_ids(b), "student_id", "left_semi")


def term_dim(b: Bundle) -> DataFrame:
    """Term attributes, deduplicated, hinted for broadcast after the size check."""
    return conform_term(b["term"])
