"""Who of a cohort is still studying, term by term."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acadstar.functions.exprs import ratio
from acadstar.operators.star import Star


def cohort_retention(s: Star) -> DataFrame:
    """One row per cohort, major and regular term in which any of the group's students is enrolled.

    entered counts the group's students enrolled in this or an earlier term.
    Each of them is enrolled (now), paused (back in a later term), graduated or
    lost. Withdrawn enrollments don't count; a NULL major is a group of its own.

    A student's first and last terms say all that matters, so students are
    counted once per group and term, and the rest is running sums over a
    group's few terms.
    """
    day = F.coalesce(F.unix_date("start_date"), F.lit(-2**31))
    terms = s.terms.where(F.col("term_name").isin(list(s.policy.regular_term_names))).select(
        "term_id", F.struct(day.alias("day"), "term_id").alias("term"))
    people = s.b.first("student", "student_id").select(
        "student_id", "cohort", "major_id", F.coalesce(F.col("status") == "graduated", F.lit(False)).alias("finished"))
    studies = (s.enrollment_facts.where("enrollment_status <> 'withdrawn'").join(terms, "term_id")
               .groupBy("student_id").agg(F.collect_set("term").alias("terms")).join(people, "student_id"))
    last = F.col("term") == F.array_max("terms")
    counts = (studies.select("*", F.explode("terms").alias("term")).groupBy("cohort", "major_id", "term").agg(
        F.count(F.lit(1)).alias("enrolled"), F.count_if(F.col("term") == F.array_min("terms")).alias("new"),
        F.count_if(last).alias("last"), F.count_if(last & F.col("finished")).alias("last_finished")))
    group = Window.partitionBy("cohort", "major_id").orderBy("term")
    earlier = group.rowsBetween(Window.unboundedPreceding, -1)

    def before(c: str):
        return F.coalesce(F.sum(c).over(earlier), F.lit(0))

    return (counts.select("*", (before("new") + F.col("new")).alias("entered"), before("last").alias("gone"),
                          before("last_finished").alias("graduated"))
            .withColumn("lost", F.col("gone") - F.col("graduated"))
            .select("cohort", "major_id", "term.term_id", "entered", "enrolled",
                    (F.col("entered") - F.col("gone") - F.col("enrolled")).alias("paused"), "graduated", "lost",
                    ratio((F.col("entered") - F.col("lost")) * 100, "entered", 1, "decimal(4,1)").alias("retention_pct")))
