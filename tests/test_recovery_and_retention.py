import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from acadstar.operators.retention import cohort_retention
from acadstar.operators.star import Star
from acadstar.plans import jobs
from acadstar.plans.recovery import mend_terms, recover_rejects
from acadstar.plans.warehouse import Warehouse
from tests.helpers import bundle, frame

TERMS = [{"term_id": f"HK{n}-2023-24", "term_name": f"HK{n}", "academic_year": "2023-2024",
          "start_date": dt.date(2023 + n // 2, 9 - 4 * (n // 2) - n // 3, 1)} for n in (1, 2, 3)]


def test_term_codes_are_mended_only_if_they_mean_one_term(spark):
    codes = {"HK1-2023-24": "HK1-2023-24", " HK1-2023-24 ": " HK1-2023-24 ", "hk 1_2023-2024": "HK1-2023-24",
             "HK2/2023/24": "HK2-2023-24", "HK9-2023-24": "HK9-2023-24", "": "", "--": "--", None: None,
             "x1": "x1", "x-1": "x-1", "X.1": "X.1"}
    feed = frame(spark, "conduct", [{"file_name": "f", "line_no": i, "term_id": c} for i, c in enumerate(codes)])
    terms = frame(spark, "term", TERMS + [{"term_id": "x1"}, {"term_id": "x-1"}])
    got = {r.line_no: r.term_id for r in mend_terms(feed, terms).collect()}
    assert got == dict(enumerate(codes.values()))


def test_refused_rows_are_won_back(spark, tmp_path):
    def conduct(line, student, term, score):
        return {"file_name": "f", "line_no": line, "student_id": student, "term_id": term, "conduct_score": score}

    b = bundle(spark, term=TERMS, student=[{"student_id": s, "family_name": s} for s in ("S1", "S2", "S3", "S4")],
               conduct=[conduct(2, "S1", "HK1-2023-24", "70"), conduct(3, "s1 ", "hk1 2023 24", "80"),
                        conduct(4, "S2", "HK1_2023_2024", "90"), conduct(5, "S9", "HK1_2023_24", "90"),
                        conduct(6, "S3", "HK1_2023_24", "50"), conduct(7, "S3", "HK1-2023-24", "60"),
                        conduct(8, "S4", "HK1-2023-24", "75"), conduct(9, "S4", "HK1_2023_24", "75")],
               finance=[{"file_name": "f", "record_no": 0, "student_id": "S1", "term_id": "HK3 2023-24", "amount_due": 5}])
    wh, log = Warehouse(spark, f"{tmp_path}/wh"), jobs.RunLog("test")
    s = Star(b)
    jobs.load_dimensions(wh, jobs.dimension_batches(s), dt.date(2025, 1, 1), log)
    batches = jobs.fact_batches(s)
    jobs.load_facts(wh, {n: batches[n] for n in ("fact_conduct", "fact_finance")}, log)
    got = sorted(tuple(r) for r in recover_rejects(wh, b, log).collect())
    assert got == [("conduct", "S1", "HK1-2023-24", "hk1 2023 24", "changed"),
                   ("conduct", "S2", "HK1-2023-24", "HK1_2023_2024", "gained"),
                   ("finance", "S1", "HK3-2023-24", "HK3 2023-24", "gained")]
    assert {r.student_id: r.conduct_score for r in wh.read("fact_conduct").collect()} == {
        "S1": 80, "S2": 90, "S3": 60, "S4": 75}
    assert [(r.student_id, r.reason) for r in wh.read("load_rejects").collect()] == [("S9", "unknown_student")]


def test_retention_matches_a_count_by_hand(spark):
    rng = random.Random(2)
    terms = [{"term_id": f"T{i}", "term_name": "HK3" if i == 3 else "HK1", "academic_year": "-",
              "start_date": None if i == 4 else dt.date(2020 + i, 1, 1)} for i in range(6)]
    order = ["T4", "T0", "T1", "T2", "T5"]
    students = [{"student_id": f"S{i}", "cohort": rng.choice(("B21", "B22")), "major_id": rng.choice(("M", None)),
                 "status": rng.choice(("active", "graduated", "Graduated", None))} for i in range(60)]
    rows = [{"enrollment_id": i, "student_id": f"S{rng.randrange(60)}", "course_id": rng.choice("AB"),
             "term_id": f"T{rng.randrange(6)}", "enrollment_status": rng.choice(("registered", None, "withdrawn"))}
            for i in range(150)]
    b = bundle(spark, term=terms, student=students, enrollment=rows,
               course=[{"course_id": c, "course_name": c, "credits": 1} for c in "AB"])
    first = {}
    for r in rows:
        first.setdefault((r["student_id"], r["course_id"], r["term_id"]), r)
    taken = {}
    for r in first.values():
        if r["enrollment_status"] != "withdrawn" and r["term_id"] in order:
            taken.setdefault(r["student_id"], set()).add(order.index(r["term_id"]))
    want = set()
    for group in {(s["cohort"], s["major_id"]) for s in students}:
        members = [(taken[s["student_id"]], s["status"]) for s in students
                   if (s["cohort"], s["major_id"]) == group and s["student_id"] in taken]
        for t in set().union(*(m for m, _ in members)):
            entered = [(m, status) for m, status in members if min(m) <= t]
            now = sum(t in m for m, _ in entered)
            paused = sum(t not in m and max(m) > t for m, _ in entered)
            graduated = sum(max(m) < t and status == "graduated" for m, status in entered)
            lost = len(entered) - now - paused - graduated
            share = (Decimal(100 * (len(entered) - lost)) / len(entered)).quantize(Decimal("0.1"), ROUND_HALF_UP)
            want.add((*group, order[t], len(entered), now, paused, graduated, lost, share))
    got = cohort_retention(Star(b))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    assert got.where(F.col("lost") > 0).count() and got.where(F.col("paused") > 0).count()
