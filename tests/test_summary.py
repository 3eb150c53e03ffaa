from datetime import date
from decimal import Decimal as D

from acadstar.operators import reports, summary
from acadstar.operators.star import Star
from tests.helpers import bundle

TERMS = [{"term_id": "HK1-2021-22", "academic_year": "2021-2022", "term_name": "HK1", "start_date": date(2021, 9, 5)},
         {"term_id": "HK2-2021-22", "academic_year": "2021-2022", "term_name": "HK2", "start_date": date(2022, 2, 13)},
         {"term_id": "HK1-2022-23", "academic_year": "2022-2023", "term_name": "HK1", "start_date": date(2022, 9, 5)}]
COURSES = [{"course_id": "C3", "course_name": "Three", "credits": 3, "subject_code": "S3"},
           {"course_id": "C2", "course_name": "Two", "credits": 2, "subject_code": "S2"}]


def _star(spark, students, enrollments, grades, conduct=()):
    return Star(bundle(spark, term=TERMS, course=COURSES, student=students, enrollment=enrollments, grade=grades,
                       conduct=list(conduct)))


def test_retaken_course_counts_best_attempt(spark):
    students = [{"student_id": "S1", "family_name": "A", "cohort": "B21", "status": "active", "major_id": "CNTT"},
                {"student_id": "S2", "family_name": "B", "cohort": "B21", "status": "active", "major_id": "CNTT"}]
    enr = [{"enrollment_id": 1, "student_id": "S1", "course_id": "C3", "term_id": "HK1-2021-22"},
           {"enrollment_id": 2, "student_id": "S1", "course_id": "C2", "term_id": "HK1-2021-22"},
           {"enrollment_id": 3, "student_id": "S1", "course_id": "C3", "term_id": "HK2-2021-22"}]
    grades = [{"grade_id": 1, "enrollment_id": 1, "total": D("3.00"), "retake": False},   # F, 0.0
              {"grade_id": 2, "enrollment_id": 2, "total": D("9.60"), "retake": False},   # A+, 4.0
              {"grade_id": 3, "enrollment_id": 3, "total": D("7.50"), "retake": True}]    # B, 3.0
    s = _star(spark, students, enr, grades)
    cg = {r["student_id"]: r for r in summary.cumulative_gpa(s.grade_facts, s.terms).collect()}
    assert cg["S1"]["gpa_4"] == D("3.40")
    assert cg["S1"]["credits_registered"] == 5 and cg["S1"]["courses_failed"] == 0
    hist = {r["student_id"]: r for r in summary.attempt_history(s.grade_facts, s.terms).collect()}
    assert hist["S1"]["first_fail_credits"] == 3 and hist["S1"]["courses_retaken"] == 1
    assert hist["S1"]["latest_term_id"] == "HK2-2021-22"
    tg = {(r["student_id"], r["term_id"]): r["term_gpa"] for r in reports.term_gpa(s).collect()}
    assert tg[("S1", "HK1-2021-22")] == D("1.60")
    sm = {r["student_id"]: r for r in s.summary.collect()}
    # a student with no facts: GPA 0, weak, warned, very high risk
    assert (sm["S2"]["gpa_4"], sm["S2"]["standing"], sm["S2"]["warned"], sm["S2"]["risk"]) == (
        D("0.00"), "weak", True, "very_high")
    assert sm["S1"]["standing"] == "very_good"


def test_conduct_mean_is_rounded_twice(spark):
    students = [{"student_id": "S1", "family_name": "A", "cohort": "B21", "status": "active"}]
    # 189 scores of 80 and 11 of 79 average 79.945: 79.95 at two places, then 80.0
    rows = [{"file_name": f"ctsv_HK1_2021_22_b{i:03d}.csv", "line_no": 2, "student_id": "S1",
             "term_id": "HK1-2021-22", "conduct_score": "80" if i < 189 else "79"} for i in range(200)]
    s = _star(spark, students, [], [], rows)
    # all rows share one key, so only the last file's row survives as a fact
    assert s.conduct_facts.count() == 1
    many = spark.createDataFrame([("S1", f"T{i}", 80 if i < 189 else 79, "good") for i in range(200)],
                                              "student_id string, term_id string, conduct_score int, "
                                              "conduct_label string")
    terms = spark.createDataFrame([(f"T{i}", date(2020, 1, 1)) for i in range(200)],
                                               "term_id string, start_date date")
    out = summary.conduct_rollup(many, terms).first()
    assert out["conduct_avg"] == D("80.0")


def test_degree_exactly_five_percent_is_not_downgraded(spark):
    sp = spark
    students = sp.createDataFrame([("S1", "M", "B21", "graduated"), ("S2", "M", "B21", "active")],
                                  "student_id string, major_id string, cohort string, status string")
    cg = sp.createDataFrame([("S1", D("3.70"), 100), ("S2", D("3.70"), 100)],
                            "student_id string, gpa_4 decimal(3,2), credits_registered long")
    hist = sp.createDataFrame([("S1", 5), ("S2", 6)], "student_id string, first_fail_credits long")
    prog = summary.program_credits(students, cg)
    assert {r["major_id"]: r["program_size"] for r in prog.collect()} == {"M": 100}
    got = {r["student_id"]: r for r in summary.degree_class(students, cg, hist, prog).collect()}
    assert (got["S1"]["degree_final"], got["S1"]["downgraded"]) == ("excellent", False)
    assert (got["S2"]["degree_final"], got["S2"]["downgraded"]) == ("very_good", True)
    assert got["S2"]["first_fail_pct"] == D("6.00")
