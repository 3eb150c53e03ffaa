"""Rows that a load refuses, with the reason, for the registrar to correct."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acadstar.functions.exprs import norm_id, trim_ws
from acadstar.operators.conform import conform_conduct, conform_enrollments, conform_finance
from acadstar.operators.facts import student_ids, term_ids
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.sources.tables import Bundle


def load_rejects(b: Bundle, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """One row per candidate of the four fact tables whose keys don't resolve.

    reason is the first that applies: no_enrollment (grades only),
    unknown_student, unknown_course (grades and enrollments), unknown_term.
    Keys are compared after normalising and are never repaired. A grade that
    repeats another's student, course and term is no reject.

    Rows with equal keys are refused alike, so the few refused rows are found
    first and only those are reduced to one per key.
    """
    known = {key: ids.distinct().select(F.col(key).alias("_known"), F.lit(True).alias(f"{key}_known")) for key, ids in (
        ("student_id", student_ids(b)), ("course_id", b["course"].select("course_id")), ("term_id", term_ids(b)))}

    def marked(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
        for key, value in keys.items():
            rows = rows.join(known[key], value == F.col("_known"), "left").drop("_known")
        return rows

    def refused(name: str, *more: str) -> DataFrame:
        keys = {"student_id": norm_id("student_id"), "term_id": trim_ws("term_id"), **{key: F.col(key) for key in more}}
        some = " OR ".join(f"{key}_known IS NULL" for key in keys)
        return marked(b[name], keys).where(some).select(*b[name].columns)

    e = b["enrollment"].select("enrollment_id", norm_id("student_id").alias("student_id"), "course_id",
                               trim_ws("term_id").alias("term_id"), F.lit(True).alias("enrolled"))
    grades = b["grade"].select("grade_id", "enrollment_id").join(e, "enrollment_id", "left")

    def candidates(name: str, df: DataFrame, source_id, course_id, enrolled=F.lit(True)) -> DataFrame:
        return df.select(F.lit(name).alias("fact_table"), source_id.cast("long").alias("source_id"), "student_id",
                         course_id.cast("string").alias("course_id"), "term_id", enrolled.alias("enrolled"))

    rows = (candidates("grade", grades, F.col("grade_id"), F.col("course_id"), F.col("enrolled"))
            .unionByName(candidates("enrollment", conform_enrollments(refused("enrollment", "course_id"), policy),
                                    F.col("enrollment_id"), F.col("course_id")))
            .unionByName(candidates("conduct", conform_conduct(refused("conduct"), policy), F.lit(None), F.lit(None)))
            .unionByName(candidates("finance", conform_finance(refused("finance")), F.lit(None), F.lit(None))))
    rows = marked(rows, {key: F.col(key) for key in known})
    has_course = F.col("fact_table").isin("grade", "enrollment")
    reason = (F.when(F.col("enrolled").isNull(), "no_enrollment")
              .when(F.col("student_id_known").isNull(), "unknown_student")
              .when(has_course & F.col("course_id_known").isNull(), "unknown_course")
              .when(F.col("term_id_known").isNull(), "unknown_term"))
    return rows.withColumn("reason", reason).where("reason IS NOT NULL").select(
        "fact_table", "source_id", "student_id", "course_id", "term_id", "reason")
