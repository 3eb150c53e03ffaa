import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from acadstar.operators.merge import assign_keys
from acadstar.operators.monitoring import AlertRule, metric_alerts
from acadstar.operators.star import Star
from acadstar.plans import jobs
from acadstar.plans.warehouse import EmptyTermError, Warehouse
from tests.helpers import bundle


def test_keys_stay_unique_in_large_loads(spark):
    new = spark.range(84_000).select(F.concat(F.lit("S"), F.col("id") * 7919 % 84_000).alias("student_id")).repartition(13)
    got = assign_keys(new, ["student_id"], "student_key", 100)
    assert got.agg(F.count_distinct("student_key"), F.min("student_key"), F.max("student_key")).first() == (84_000, 101, 84_100)


def test_a_broken_write_is_neither_seen_nor_in_the_way(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert not wh.exists("dim_term")
    wh.publish("dim_term", spark.range(3))
    broken = tmp_path / "dim_term" / "v2-half"
    broken.mkdir()
    (broken / "part-0.parquet").write_bytes(b"half a file")
    assert wh.read("dim_term").count() == 3
    wh.publish("dim_term", spark.range(5))
    assert wh.read("dim_term").count() == 5


def fact_rows(spark, *rows):
    return spark.createDataFrame(rows, "student_id string, course_id string, term_id string, total int")


@pytest.fixture
def loaded(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.publish("dim_student", spark.createDataFrame([("S1", 1, True), ("S2", 2, True)], "student_id string, student_key long, is_current boolean"))
    first = fact_rows(spark, ("S1", "C", "T1", 5), ("S1", "C", "T2", 5))
    jobs.load_facts(wh, {"fact_grade": first, "fact_enrollment": first}, jobs.RunLog("first"))
    return wh


def totals(wh, name):
    return sorted((r.student_id, r.term_id, r.total) for r in wh.read(name).collect())


def test_a_refused_reload_changes_no_table(spark, loaded):
    again = fact_rows(spark, ("S1", "C", "T1", 9))
    with pytest.raises(EmptyTermError):
        jobs.load_facts(loaded, {"fact_grade": again, "fact_enrollment": again.limit(0)}, jobs.RunLog("again"), ["T1"])
    for name in ("fact_grade", "fact_enrollment"):
        assert totals(loaded, name) == [("S1", "T1", 5), ("S1", "T2", 5)]


def test_a_reload_replaces_its_term_and_adds_late_rows_of_others(spark, loaded):
    again = fact_rows(spark, ("S2", "C", "T1", 9), ("S1", "C", "T2", 0), ("S2", "C", "T2", 7))
    jobs.load_facts(loaded, {"fact_grade": again}, jobs.RunLog("again"), ["T1"])
    assert totals(loaded, "fact_grade") == [("S1", "T2", 5), ("S2", "T1", 9), ("S2", "T2", 7)]


def test_alerts_fire_for_samples_without_a_label_too(spark):
    at = lambda s: dt.datetime(2024, 1, 1) + dt.timedelta(seconds=s)
    series = [(0, 200), (30, 200), (70, 200), (90, 200), (100, 1), (110, 200), (120, 200)]
    samples = [("error", label, at(s), float(v), i) for label in (1, None) for i, (s, v) in enumerate(series)]
    got = metric_alerts(spark.createDataFrame(samples, "metric string, label long, ts timestamp, value double, seq long"),
                        AlertRule("error", ">", 100, 60)).collect()
    assert sorted((r.label or 0, r.run_start, r.fires_at, r.run_end, r.samples) for r in got) == [
        (label, at(0), at(70), at(90), 4) for label in (0, 1)]


def test_only_terms_with_facts_of_closed_versions_are_written_again(spark, loaded, tmp_path):
    jobs.load_facts(loaded, {"fact_grade": fact_rows(spark, ("S2", "C", "T3", 1))}, jobs.RunLog("more"))
    files = lambda term: sorted(p.name for p in (tmp_path / "fact_grade" / f"term_id={term}").glob("*.parquet"))
    before = {t: files(t) for t in ("T1", "T3")}
    dim = spark.createDataFrame([("S1", 1, False), ("S1", 5, True), ("S2", 2, True)], "student_id string, student_key long, is_current boolean")
    jobs.rekey_facts(loaded, dim, "moved")
    assert files("T3") == before["T3"] and files("T1") != before["T1"]
    for name in ("fact_grade", "fact_enrollment"):
        assert {(r.student_id, r.student_key) for r in loaded.read(name).collect()} <= {("S1", 5), ("S2", 2)}
    assert loaded.read("fact_grade").count() == 3


def test_a_refused_term_load_publishes_nothing(spark, tmp_path):
    """Made-up registrar with one student; the slice has a new course but no grades for the term."""
    course = {"course_id": "C", "course_name": "c", "credits": 3}
    before = bundle(spark, student=[{"student_id": "S1"}], course=[course], term=[{"term_id": "T1"}])
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    jobs.load_dimensions(wh, jobs.dimension_batches(Star(before)), dt.date(2025, 1, 1), jobs.RunLog("first"))
    again = before.replace(course=bundle(spark, course=[course, {**course, "course_id": "D"}])["course"])
    with pytest.raises(EmptyTermError):
        jobs.incremental_term_load(spark, again, wh, "T1")
    assert wh.read("dim_course").count() == 1 and not wh.exists("fact_grade")


def test_a_type_1_dimension_keeps_its_keys_and_counts_what_it_did(spark, tmp_path):
    wh, log = Warehouse(spark, str(tmp_path)), jobs.RunLog("courses")
    columns = "course_id string, course_name string, credits int, faculty_id string, faculty_name string, lab_hours int"
    load = lambda *rows: jobs.load_dimension(wh, "dim_course", spark.createDataFrame(rows, columns), log)
    load(("B", "b", 1, "F", "f", 5), (" ", "blank", 1, "F", "f", 5), (None, "none", 1, "F", "f", 5))
    got = {r.course_id: r for r in load(("A", "a", 2, "F", "f", 7), ("B", "new", 2, "F", "f", 7)).collect()}
    assert (got["B"].course_key, got["B"].course_name, got["B"].credits, got["B"].lab_hours) == (1, "new", 2, 5)
    assert (got["A"].course_key, got["A"].lab_hours, len(got)) == (2, 7, 2)
    assert [(m[2], m[4]) for m in log.metrics] == [("rows_inserted", 1), ("rows_updated", 0), ("rows_inserted", 1), ("rows_updated", 1)]
