"""Student transcripts: results per term, with the standing as it was then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acadstar.functions.exprs import hundredths, ratio
from acadstar.operators.reports import term_gpa
from acadstar.operators.star import Star
from acadstar.operators.summary import best_attempt


def standing_to_date(s: Star) -> DataFrame:
    """gpa_to_date and credits_to_date per student and term, from that term's facts and those of earlier terms.

    Every fact counts in the student's own later terms too, so rows grow with
    the length of a study, not with the number of students in a term. Facts are
    dealt out by student before that, and the added rows are never shuffled. A
    term without a start date comes before all others.
    """
    day = F.coalesce(F.unix_date("start_date"), F.lit(-2**31))
    days = s.terms.select("term_id", day.alias("day"))
    facts = s.grade_facts.select("student_id", "course_id", "term_id", "points", "total", "credits", "passed",
                                 "retake").join(days, "term_id")
    terms = F.collect_set(F.struct("term_id", "day")).over(Window.partitionBy("student_id"))
    later = F.filter("terms", lambda t: (t["term_id"] == F.col("term_id")) | (t["day"] > F.col("day")))
    seen = facts.withColumn("terms", terms).withColumn("upto", F.explode(later)).withColumn("upto", F.col("upto.term_id"))
    best = best_attempt(seen, "upto")
    credits, graded = F.col("credits").cast("long"), F.col("best_points").isNotNull()
    return best.groupBy("student_id", "upto").agg(
        F.sum(F.when(graded, hundredths("best_points") * credits)).alias("quality"),
        F.sum(F.when(graded, credits)).alias("graded"),
        F.sum(F.when(graded & F.col("passed_any"), credits).otherwise(0)).cast("long").alias("credits_to_date"),
    ).select("student_id", F.col("upto").alias("term_id"), "credits_to_date",
             ratio("quality", F.col("graded") * 100, 2, "decimal(3,2)").alias("gpa_to_date"))


def student_transcript(s: Star) -> DataFrame:
    """One row per student and term with any grade fact, summer included."""
    line = F.concat_ws(" ", "course_id", "letter")
    courses = s.grade_facts.groupBy("student_id", "term_id").agg(
        F.sort_array(F.collect_list(F.struct("course_id", line.alias("line")))).alias("lines"))
    key = ["student_id", "term_id"]
    return (courses.join(standing_to_date(s), key)
            .join(term_gpa(s).select(*key, "term_gpa"), key, "left")
            .join(s.conduct_facts.select(*key, "conduct_score"), key, "left")
            .join(s.finance_facts.select(*key, "balance"), key, "left")
            .join(s.students.select("student_id", "full_name", "major_name"), "student_id")
            .select(*key, "full_name", "major_name", F.col("lines.line").alias("courses"), "term_gpa", "gpa_to_date",
                    "credits_to_date", "conduct_score", "balance"))
