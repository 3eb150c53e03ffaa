"""Conforming: raw registrar and feed rows into dimension and fact attributes.

Each function is DataFrame in, DataFrame out, keyed by natural keys only.
Lookups that come from the fixed reference tables are deduplicated first (so a
repeated key never fans rows out) and broadcast only when the bundle has
checked their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.functions.exprs import (
    blank_to_null, conduct_label_of, letter_of, non_blank, norm_id, numeral_int, numeral_long,
    passed_of, points_of, trim_ws, weighted_total,
)
from acadstar.operators.dedup import keep_first, keep_last, latest_conduct
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.sources.tables import Bundle, first_row_per_key


first_by_table_order = first_row_per_key


def full_name(family, given):
    """Trimmed family name, one space, trimmed given name; NULL if either part is NULL."""
    return F.concat(trim_ws(family), F.lit(" "), trim_ws(given))


# ---------------------------------------------------------------- dimensions

def conform_term(term: DataFrame) -> DataFrame:
    t = first_by_table_order(term, "term_id")
    return t.select(
        "term_id", "academic_year", "term_name", "start_date", "end_date",
        F.year("start_date").alias("start_year"), F.year("end_date").alias("end_year"),
    )


def faculty_names(b: Bundle) -> DataFrame:
    return b.first("faculty", "faculty_id").select("faculty_id", "faculty_name")


def conform_instructor(b: Bundle) -> DataFrame:
    ins = b.first("instructor", "instructor_id")
    fac = faculty_names(b)
    return ins.join(fac, "faculty_id", "left").select(
        "instructor_id", full_name("family_name", "given_name").alias("full_name"), "email", "phone",
        "title", "work_status", "faculty_id", "faculty_name",
    )


def conform_course(b: Bundle) -> DataFrame:
    c = b.first("course", "course_id")
    fac = faculty_names(b)
    return c.join(fac, "faculty_id", "left").select(
        "course_id", "subject_code", "course_name", "credits", "lecture_hours", "lab_hours",
        "suggested_term", "required", "faculty_id",
        F.when(F.col("required"), "required").otherwise("elective").alias("course_type"),
        "faculty_name",
    )


def conform_student(b: Bundle) -> DataFrame:
    """Student attributes with major, faculty, class and advisor flattened on.

    The student side is the large one: it is deduplicated by student_id (a
    shuffle on that key, which later student joins reuse); the four lookups are
    deduplicated and broadcast when small, so no student row is dropped or
    repeated.
    """
    s = b.first("student", "student_id")
    major = b.first("major", "major_id").select(
        "major_id", "major_name", F.col("faculty_id").alias("m_faculty_id"))
    fac = faculty_names(b).withColumnRenamed("faculty_id", "m_faculty_id")
    cls = b.first("class_group", "class_id").select(
        "class_id", "class_name", "advisor_id")
    adv = b.first("instructor", "instructor_id").select(
        F.col("instructor_id").alias("advisor_id"),
        full_name("family_name", "given_name").alias("advisor_name"))
    out = (
        s.join(major, "major_id", "left")
        .join(fac, "m_faculty_id", "left")
        .join(cls, "class_id", "left")
        .join(adv, "advisor_id", "left")
    )
    return out.select(
        "student_id", full_name("family_name", "given_name").alias("full_name"), "family_name", "given_name",
        "birth_date", "gender", "email", "major_id", "major_name", F.col("m_faculty_id").alias("faculty_id"),
        "faculty_name", "class_id", "class_name", "advisor_id", "advisor_name", "cohort", "status",
    )


# ---------------------------------------------------------------- grades

def grade_scale(grade: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Letter, points and pass flag from the stored total (no filling)."""
    return grade.select(
        "grade_id", "total", letter_of("total", policy).alias("letter"),
        points_of("total", policy).alias("points"), passed_of("total", policy).alias("passed"),
    )


def conform_grades(grade: DataFrame, enrollment: DataFrame, policy: Policy = DEFAULT_POLICY,
                   keep_enrollment_cols: bool = False) -> DataFrame:
    """Grades with their enrollment's keys and a recomputed letter, points and pass flag.

    enrollment_id is the enrollment table's primary key, so the join on it
    (the one large shuffle here) never fans a grade out.
    """
    e = enrollment.select(
        "enrollment_id", norm_id("student_id").alias("student_id"), "course_id",
        trim_ws("term_id").alias("term_id"), "instructor_id",
    )
    g = grade.join(e, "enrollment_id", "inner")
    total = F.coalesce(
        F.col("total"), weighted_total("attendance", "homework", "midterm", "final_exam", policy)
    ).alias("total")
    g = g.select(
        "grade_id", "enrollment_id", "student_id", "course_id", "term_id", "attendance", "homework",
        "midterm", "final_exam", total, "retake", *(["instructor_id", "graded_at"] if keep_enrollment_cols else []),
    )
    out = g.select(
        "grade_id", "enrollment_id", "student_id", "course_id", "term_id", "attendance", "homework", "midterm",
        "final_exam", "total", letter_of("total", policy).alias("letter"), points_of("total", policy).alias("points"),
        passed_of("total", policy).alias("passed"), "retake",
        *(["instructor_id", "graded_at"] if keep_enrollment_cols else []),
    )
    return out


# ---------------------------------------------------------------- enrollments

def normalised_enrollments(enrollment: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return enrollment.select(
        "enrollment_id", norm_id("student_id").alias("student_id"), "course_id",
        trim_ws("term_id").alias("term_id"), "instructor_id", "enrolled_on",
        F.coalesce(F.col("enrollment_status"), F.lit(policy.default_enrollment_status)).alias("enrollment_status"),
    )


def conform_enrollments(enrollment: DataFrame, policy: Policy = DEFAULT_POLICY, count_as: str | None = None) -> DataFrame:
    """One enrollment per (student, course, term) after normalising: the lowest enrollment_id.

    With `count_as`, each row also carries how many duplicates it absorbed;
    their sum is the number of rows dropped."""
    e = normalised_enrollments(enrollment, policy)
    return keep_first(e, ["student_id", "course_id", "term_id"], ["enrollment_id"], count_as=count_as)


# ---------------------------------------------------------------- feeds

def conform_conduct(conduct: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Typed conduct rows, one per normalised student and term (the last to arrive)."""
    c = latest_conduct(conduct)
    score = numeral_int("conduct_score")
    label = blank_to_null(trim_ws("conduct_label"))
    typed = c.select(
        "student_id", "term_id", score.alias("conduct_score"), label.alias("label_in"),
        blank_to_null("scholarship_type").alias("scholarship_type"),
        F.coalesce(numeral_long("scholarship_amount"), F.lit(0).cast("long")).alias("scholarship_amount"),
        blank_to_null("discipline_type").alias("discipline_type"),
        blank_to_null("discipline_reason").alias("discipline_reason"),
        non_blank("scholarship_type").alias("has_scholarship"),
        non_blank("discipline_type").alias("disciplined"),
    )
    return typed.select(
        "student_id", "term_id", "conduct_score",
        F.coalesce(F.col("label_in"), conduct_label_of("conduct_score", policy=policy)).alias("conduct_label"),
        "scholarship_type", "scholarship_amount", "discipline_type", "discipline_reason",
        "has_scholarship", "disciplined",
    )


def _clip0(c: str):
    return F.greatest(F.coalesce(F.col(c), F.lit(0).cast("long")), F.lit(0).cast("long")).cast("long").alias(c)


def latest_finance(finance: DataFrame) -> DataFrame:
    """Last finance record per normalised (student, term) in file then record order, with every raw field."""
    keyed = finance.withColumnRenamed("student_id", "raw_student_id").withColumnRenamed(
        "term_id", "raw_term_id").select(
        norm_id("raw_student_id").alias("student_id"), trim_ws("raw_term_id").alias("term_id"), "*")
    return keep_last(keyed, ["student_id", "term_id"], ["file_name", "record_no"])


def conform_finance(finance: DataFrame) -> DataFrame:
    """Typed finance records, one per normalised student and term (the last to arrive)."""
    iso = F.col("last_payment_date")
    return latest_finance(finance).select(
        "student_id", "term_id", _clip0("amount_due"), _clip0("amount_paid"), _clip0("balance"),
        F.coalesce(F.col("has_waiver"), F.lit(False)).alias("has_waiver"), "waiver_reason", _clip0("waiver_amount"),
        F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(iso, "yyyy-MM-dd")).alias(
            "last_payment_date"),
    ).withColumn("has_balance", F.col("balance") > 0)
