import random

import numpy as np
import pytest

from acadstar.operators.severity import grading_severity
from acadstar.operators.star import Star
from tests.helpers import D, bundle


def test_expected_totals_match_a_dense_solution(spark):
    rng = random.Random(6)
    keys = sorted({(rng.randrange(12), rng.randrange(5), rng.randrange(3)) for _ in range(70)})
    teachers = [rng.choice(("I1", "I2", None)) for _ in keys]
    totals = [rng.randrange(0, 1001) / 100 if rng.random() < 0.9 else None for _ in keys]
    b = bundle(spark, student=[{"student_id": f"S{i}", "family_name": "N"} for i in range(12)],
               course=[{"course_id": f"C{i}", "course_name": "c", "credits": 1} for i in range(5)],
               term=[{"term_id": f"T{i}", "term_name": "HK1", "academic_year": "-"} for i in range(3)],
               instructor=[{"instructor_id": i, "family_name": "N"} for i in ("I1", "I2")],
               enrollment=[{"enrollment_id": i, "student_id": f"S{s}", "course_id": f"C{c}", "term_id": f"T{t}",
                            "instructor_id": teachers[i]} for i, (s, c, t) in enumerate(keys)],
               grade=[{"grade_id": i, "enrollment_id": i, "total": None if v is None else D(f"{v:.2f}")}
                      for i, v in enumerate(totals)])
    used = [i for i, v in enumerate(totals) if v is not None]
    y = np.array([totals[i] for i in used])
    x = np.zeros((len(used), 17))
    for row, i in enumerate(used):
        x[row, keys[i][0]] = x[row, 12 + keys[i][1]] = 1
    explained = y.mean() + x @ np.linalg.solve(x.T @ x + np.eye(17), x.T @ (y - y.mean()))
    groups = {}
    for row, i in enumerate(used):
        groups.setdefault((f"C{keys[i][1]}", teachers[i]), []).append((y[row], explained[row]))
    got = {(r.course_id, r.instructor_id): (r.grades, r.mean_total, r.expected_total)
           for r in grading_severity(Star(b)).collect()}
    assert got.keys() == groups.keys()
    for k, v in groups.items():
        assert got[k] == pytest.approx((len(v), *np.mean(v, axis=0)))


def test_no_grades(spark):
    assert grading_severity(Star(bundle(spark))).count() == 0
