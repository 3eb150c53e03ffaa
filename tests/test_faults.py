"""All records here are made up; the faults are planted on purpose."""

from pyspark.sql import functions as F

from acadstar.operators import faults
from acadstar.operators.faults import FAULTS
from tests.helpers import D, bundle

TERMS = [{"term_id": "HK1-2023-24"}]


def inputs(spark, n=400):
    ids = [f"B21DCCN{i:07}" for i in range(n)]
    return bundle(
        spark, term=TERMS,
        student=[{"student_id": s, "email": f"s{i}@uni.example.vn" if i % 2 else None, "status": "active", "cohort": "B21"}
                 for i, s in enumerate(ids)],
        enrollment=[{"enrollment_id": i, "student_id": s, "course_id": "C", "term_id": "HK1-2023-24"} for i, s in enumerate(ids)],
        grade=[{"grade_id": 10_000 + i, "enrollment_id": i, "final_exam": D("7.00"), "total": D("7.00"), "letter": "B",
                "points": D("3.00"), "passed": True, "retake": False} for i in range(n)],
        conduct=[{"file_name": "ctsv_HK1.csv", "line_no": i + 2, "student_id": s, "term_id": "HK1-2023-24", "conduct_score": "85",
                  "conduct_label": "good", "scholarship_amount": "3600000" if i < 50 else "0"} for i, s in enumerate(ids)],
        finance=[{"file_name": "taichinh_HK1.json", "record_no": i, "student_id": s, "term_id": "HK1-2023-24", "amount_due": 5_000_000,
                  "amount_paid": 1_000_000, "balance": 4_000_000, "waiver_amount": 0, "has_waiver": False,
                  "last_payment_date": "2023-10-02"} for i, s in enumerate(ids)])


def test_each_kind_hits_its_exact_share_and_nothing_else_changes(spark):
    clean = inputs(spark)
    dirty, log = faults.inject_faults(clean)
    entries = log.collect()
    counts = {f.name: sum(e.fault == f.name for e in entries) for f in FAULTS}
    # Half of the students have an address, 50 an award and none a waiver. Faults of one column share its rows.
    able = dict.fromkeys(counts, 400) | {"bad_email": 200, "negative_award": 50, "negative_waiver": 0}
    able |= dict.fromkeys(["wrong_letter", "flipped_pass", "points_missing"], 400 - counts["total_missing"])
    able |= dict.fromkeys(["blank_score", "careless_id", "conduct_term"], 400 - counts["repeated_line"])
    able |= dict.fromkeys(["text_score", "wrong_label"], able["blank_score"] - counts["blank_score"])
    able |= {"overpaid": 400 - counts["wrong_balance"], "date_missing": 400 - counts["other_date"]}
    assert counts == {f.name: max(1, int(able[f.name] * f.rate)) if able[f.name] else 0 for f in FAULTS}

    for name, key in faults.ROW_KEYS.items():
        before = {":".join(str(r[k]) for k in key): r.asDict() for r in clean[name].collect()}
        after = {":".join(str(r[k]) for k in key): r.asDict() for r in dirty[name].collect()}
        own = [e for e in entries if e.table_name == name]
        assert {k for k, r in after.items() if r != before.get(k)} == {e.row_key for e in own}
        for e in own:
            if e.column_name:
                assert str(before[e.row_key][e.column_name]).lower() == e.old_value.lower()
                assert after[e.row_key][e.column_name] != before[e.row_key][e.column_name]


def test_the_seed_alone_decides_which_rows_are_hit(spark):
    clean = inputs(spark)
    again = clean.replace(**{name: clean[name].repartition(7) for name in faults.ROW_KEYS})
    first, same, other = (sorted(map(str, faults.inject_faults(b, seed=s)[1].collect())) for b, s in ((clean, 1), (again, 1), (clean, 2)))
    assert first == same != other


def test_dividing_scores_where_many_share_their_first_digits(spark):
    rows = spark.createDataFrame([(i * 3 + (1 << 50),) for i in range(1000)] + [(None,)], "s long")
    found = faults.dividing_scores(rows, {"a": F.col("s"), "b": F.when(F.col("s") < 0, 1)}, {"a": 0.25, "b": 1.0})
    assert found["b"] == -1 and rows.where(F.col("s") <= found["a"]).count() == 250


def test_outcomes_of_planted_faults(spark):
    """One fault that a rule rejects, one that conforming undoes, and one that nobody notices."""
    planted = (faults.Fault("bad_status", "student", 0.001, "true", {"status": "'gone'"}, "in_set:status"),
               faults.Fault("flipped_pass", "grade", 0.001, "true", {"passed": "NOT passed"}),
               faults.Fault("less_paid", "finance", 0.001, "true", {"amount_paid": "amount_paid - 1"}, "between:amount_paid"))
    clean = inputs(spark, 30)
    followed = faults.follow_faults(clean, *faults.inject_faults(clean, planted))
    card = {r.fault: (r.injected, r.caught, r.handled, r.missed, r.detection_pct)
            for r in faults.detection_scorecard(followed).collect()}
    assert card == {"bad_status": (1, 1, 0, 0, D("100.0")), "flipped_pass": (1, 0, 1, 0, None), "less_paid": (1, 0, 0, 1, D("0.0"))}


def test_only_records_with_faults_are_conformed_again(spark):
    """A record is known by its normalised keys, however a feed writes them."""
    clean = inputs(spark, 5)
    careless = clean.replace(conduct=clean["conduct"].withColumn("student_id", F.concat(F.lit(" "), F.lower("student_id"))))
    few = faults.concerned(careless, spark.createDataFrame(
        [("grade", "10002"), ("conduct", "B21DCCN0000001|HK1-2023-24")], "table_name string, record string"))
    assert [r.grade_id for r in few["grade"].collect()] == [10_002] and [r.line_no for r in few["conduct"].collect()] == [3]
    assert (few["finance"].count(), few["student"].count()) == (0, 5)
