"""Which instructors grade harder or milder than their courses and students explain."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.functions.exprs import hundredths
from acadstar.operators.star import Star
from acadstar.session import materialize


def course_effects(cells: DataFrame, students: DataFrame) -> DataFrame:
    """course_id and course_effect, the course's part in its grades.

    With the students' effects put in terms of the courses', one equation per
    course is left. Spark sums up the equations; only they, a square of the fixed
    list of courses, reach the driver to be solved.
    """
    each = students.select("courses", "over", (1 / (F.col("taken") + 1)).alias("share"), F.explode("courses").alias("a"))
    side = each.groupBy("a.course_id").agg(
        F.sum("a.n").alias("n"), F.sum(F.col("a.over") - F.col("a.n") * F.col("over") * F.col("share")).alias("over")).collect()
    shared = (each.select("a", "share", F.explode("courses").alias("b"))
              .groupBy(F.col("a.course_id").alias("a"), F.col("b.course_id").alias("b"))
              .agg(F.sum(F.col("a.n") * F.col("b.n") * F.col("share")).alias("weight")).collect())
    place = {r.course_id: i for i, r in enumerate(side)}
    equations = np.diag([r.n + 1.0 for r in side]) if side else np.zeros((0, 0))
    for r in shared:
        equations[place[r.a], place[r.b]] -= r.weight
    effects = np.linalg.solve(equations, np.array([r.over for r in side], float))
    return cells.sparkSession.createDataFrame([(c, float(effects[i])) for c, i in place.items()],
                                              "course_id string, course_effect double")


def grading_severity(s: Star) -> DataFrame:
    """One row per course and instructor: grades, their mean total, and the mean that is expected of them.

    A total is explained as the mean of all totals plus an effect of the student
    and one of the course, which together minimise the squared errors plus the
    squared effects. A mean below the expected one means harsh grading. Every
    attempt with a total counts. A NULL instructor is a group of its own.
    """
    key = ["student_id", "course_id", "term_id"]
    grades = materialize(
        s.grade_facts.where("total IS NOT NULL").select(*key, hundredths("total").cast("long").alias("total"))
        .join(s.enrollment_facts.select(*key, "instructor_id"), key, "left"), "severity")
    count, total = grades.agg(F.count(F.lit(1)), F.sum("total")).first()
    mean = total / count if count else 0.0
    cells = grades.groupBy("student_id", "course_id").agg(
        F.count(F.lit(1)).alias("n"), (F.sum("total") - F.count(F.lit(1)) * mean).alias("over"))
    students = cells.groupBy("student_id").agg(
        F.sum("n").alias("taken"), F.sum("over").alias("over"),
        F.collect_list(F.struct("course_id", "n", "over")).alias("courses"))
    courses = course_effects(cells, students)
    by_courses = cells.join(courses, "course_id").groupBy("student_id").agg(
        (F.sum(F.col("over") - F.col("n") * F.col("course_effect")) / (F.sum("n") + 1)).alias("student_effect"))
    return (grades.join(courses, "course_id").join(by_courses, "student_id").groupBy("course_id", "instructor_id").agg(
        F.count(F.lit(1)).alias("grades"), (F.sum("total") / F.count(F.lit(1)) / 100).alias("mean_total"),
        ((F.avg(F.col("student_effect") + F.col("course_effect")) + mean) / 100).alias("expected_total")))
