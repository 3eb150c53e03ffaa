import datetime as dt

from acadstar.operators.rejects import load_rejects
from acadstar.operators.star import Star
from acadstar.operators.summary import cumulative_gpa
from acadstar.operators.transcript import student_transcript
from acadstar.plans import jobs
from acadstar.plans.warehouse import Warehouse
from acadstar.sources.feeds import FINANCE_FIELDS, FINANCE_ITEM, finance_answers
from acadstar.sources.tables import load_bundle
from tests.helpers import D, bundle, frame

COURSES = [{"course_id": "A", "course_name": "a", "credits": 3}, {"course_id": "B", "course_name": "b", "credits": 1}]
TERMS = [{"term_id": t, "term_name": "HK1", "academic_year": "2023-2024", "start_date": dt.date(2023, m, 1)}
         for t, m in (("T1", 1), ("T2", 6))]


def enrolled(i, student, course, term):
    return {"enrollment_id": i, "student_id": student, "course_id": course, "term_id": term}


def test_each_refused_row_has_its_first_reason(spark):
    b = bundle(spark, student=[{"student_id": "S1"}], course=COURSES, term=TERMS,
               enrollment=[enrolled(1, " s1 ", "A", "T1"), enrolled(2, "S9", "X", "T9"), enrolled(3, "S1", "X", "T9"),
                           enrolled(4, "S1", "A", "T9")],
               grade=[{"grade_id": 10 + i, "enrollment_id": e} for i, e in enumerate((1, 2, 7, None))],
               conduct=[{"file_name": "f", "line_no": 2, "student_id": "S1", "term_id": "T_1"}],
               finance=[{"file_name": "f", "record_no": 0, "student_id": None, "term_id": "T1"}])
    got = {(r.fact_table, r.source_id): r.reason for r in load_rejects(b).collect()}
    assert got == {("grade", 11): "unknown_student", ("grade", 12): "no_enrollment", ("grade", 13): "no_enrollment",
                   ("enrollment", 2): "unknown_student", ("enrollment", 3): "unknown_course",
                   ("enrollment", 4): "unknown_term", ("conduct", None): "unknown_term",
                   ("finance", None): "unknown_student"}


def test_a_retake_counts_from_its_own_term_on(spark):
    b = bundle(spark, student=[{"student_id": "S1", "family_name": "N"}], course=COURSES, term=TERMS,
               enrollment=[enrolled(1, "S1", "A", "T1"), enrolled(2, "S1", "B", "T1"), enrolled(3, "S1", "A", "T2")],
               grade=[{"grade_id": i, "enrollment_id": i, "total": D(t), "retake": i == 3}
                      for i, t in ((1, "2.00"), (2, "9.50"), (3, "9.50"))])
    first, second = student_transcript(Star(b)).orderBy("term_id").collect()
    assert first.courses == ["A F", "B A+"] and second.courses == ["A A+"]
    assert (first.gpa_to_date, first.credits_to_date) == (D("1.00"), 1)
    assert (second.gpa_to_date, second.credits_to_date, second.term_gpa) == (D("4.00"), 4, D("4.00"))


def test_the_latest_transcript_row_equals_the_cumulative_gpa(spark, data_dir):
    s = Star(load_bundle(spark, f"{data_dir}/sf0.001"))
    days = {r.term_id: r.start_date for r in s.terms.collect()}
    latest = {}
    for r in student_transcript(s).collect():
        if r.student_id not in latest or days[r.term_id] > days[latest[r.student_id].term_id]:
            latest[r.student_id] = r
    assert {k: (r.gpa_to_date, r.credits_to_date) for k, r in latest.items()} == {
        r.student_id: (r.gpa_4, r.credits_passed) for r in cumulative_gpa(s.grade_facts, s.terms).collect()}


def test_a_failed_or_empty_answer_falls_back_to_the_file(spark):
    def record(student, due):
        return tuple({"student_id": student, "term_id": "T", "amount_due": due}.get(f) for f in FINANCE_FIELDS)
    answers = spark.createDataFrame(
        [("T1", "f1", 200, [record("S1", 1), None, record("S1", 2)]), ("T2", "f2", 500, [record("S2", 3)]),
         ("T3", "f3", 200, []), ("T4", "f4", None, None)],
        f"requested_term string, fallback_file string, status int, data array<{FINANCE_ITEM.simpleString()}>")
    files = frame(spark, "finance", [{"file_name": f"f{i}", "record_no": 0, "student_id": f"S{i}", "term_id": "T",
                                      "amount_due": 10 * i} for i in range(1, 5)])
    assert sorted((r.requested_term, r.source, r.amount_due) for r in finance_answers(answers, files).collect()) == [
        ("T1", "portal", 2), ("T2", "file", 20), ("T3", "file", 30), ("T4", "file", 40)]


def test_a_full_load_keeps_its_rejects_and_metrics(spark, data_dir, tmp_path):
    b, wh = load_bundle(spark, f"{data_dir}/sf0.001"), Warehouse(spark, f"{tmp_path}/warehouse")
    jobs.full_load(spark, b, wh, f"{tmp_path}/zones", enforce_gate=False)
    metrics = {(r.metric, r.label): r.value for r in wh.read("run_metrics").collect()}
    for fact in ("enrollment", "conduct", "finance"):
        assert metrics["rows_loaded", f"fact_{fact}"] == wh.read(f"fact_{fact}").count()
    assert wh.read("load_rejects").count() == sum(v for (m, _), v in metrics.items() if m == "rows_refused") > 0


def small_bundle(spark, **more):
    """Two students with one grade each; rows are made up for the test."""
    return bundle(spark, course=COURSES, term=TERMS, student=[{"student_id": s} for s in ("S1", "S2")],
                  enrollment=[enrolled(1, "S1", "A", "T1"), enrolled(2, "S2", "B", "T2")],
                  grade=[{"grade_id": i, "enrollment_id": i, "total": D("7.00")} for i in (1, 2)], **more)


def test_a_full_load_takes_feeds_without_rows(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    jobs.full_load(spark, small_bundle(spark), wh, f"{tmp_path}/zones", enforce_gate=False)
    assert (wh.read("fact_grade").count(), wh.read("fact_finance").count()) == (2, 0)


def test_a_first_load_writes_its_facts_once(spark, tmp_path):
    wh, s, log = Warehouse(spark, f"{tmp_path}/warehouse"), Star(small_bundle(spark)), jobs.RunLog("r")
    jobs.load_dimensions(wh, jobs.dimension_batches(s), dt.date(2025, 1, 1), log)
    jobs.load_facts(wh, {"fact_grade": s.grade_facts}, log)
    assert not (tmp_path / "warehouse" / "_staging").exists()
    jobs.load_facts(wh, {"fact_grade": s.grade_facts}, log)
    assert sorted(r.student_id for r in wh.read("fact_grade").collect()) == ["S1", "S2"]


def test_a_full_load_goes_on_from_its_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "_load_from", lambda spark, given, *rest: given)
    given = jobs.full_load(spark, bundle(spark, grade=[{"grade_id": 1}]), None, str(tmp_path), run_id="run")
    assert [r.grade_id for r in given["grade"].collect()] == [1]
    assert given["grade"].inputFiles() and all("raw/grade/run_id=run" in f for f in given["grade"].inputFiles())


def test_the_weekly_report_takes_grades_from_the_warehouse(spark, tmp_path):
    """Twenty made-up students with one failed grade each; the tables given to the refresh have no grades."""
    ids = [f"S{i}" for i in range(20)]
    b = bundle(spark, course=COURSES, term=TERMS, student=[{"student_id": s, "status": "active"} for s in ids],
               enrollment=[enrolled(i, s, "A", "T1") for i, s in enumerate(ids)],
               grade=[{"grade_id": i, "enrollment_id": i, "total": D("2.00")} for i in range(20)])
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    jobs.full_load(spark, b, wh, f"{tmp_path}/zones", enforce_gate=False, as_of=dt.date(2025, 1, 1))
    later = b.replace(grade=frame(spark, "grade", []))
    _, _, hardest = jobs.weekly_refresh(wh, b["student"].select("student_id", "status"), dt.date(2025, 6, 1), Star(later))
    assert [tuple(r) for r in hardest.collect()] == [(1, "a", D("100.0"))]
