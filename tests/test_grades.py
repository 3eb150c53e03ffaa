from decimal import Decimal as D

from pyspark.sql import functions as F

from acadstar.functions.exprs import ratio
from acadstar.operators import conform
from tests.helpers import frame


def test_grade_scale_band_edges(spark):
    totals = [("1", "3.99"), ("2", "4.00"), ("3", "9.49"), ("4", "9.50"), ("5", None), ("6", "10.50"), ("7", "-0.50"),
              ("8", "10.00")]
    g = frame(spark, "grade", [{"grade_id": int(i), "total": D(t) if t else None} for i, t in totals])
    got = {r["grade_id"]: (r["letter"], r["points"], r["passed"]) for r in conform.grade_scale(g).collect()}
    assert got[1] == ("F", D("0.00"), False)
    assert got[2] == ("D", D("1.00"), True)
    assert got[3] == ("A", D("3.70"), True)
    assert got[4] == ("A+", D("4.00"), True)
    assert got[5] == (None, None, False)          # a missing total is never passed
    assert got[6] == ("F", D("0.00"), True)       # above the scale: F, yet passed
    assert got[7] == ("F", D("0.00"), False)
    assert got[8] == ("A+", D("4.00"), True)


def test_missing_total_filled_from_complete_parts_only(spark):
    g = frame(spark, "grade", [
        {"grade_id": 1, "enrollment_id": 10, "attendance": D("10"), "homework": D("8"), "midterm": D("7"),
         "final_exam": D("6")},
        {"grade_id": 2, "enrollment_id": 11, "attendance": D("10"), "homework": None, "midterm": D("7"),
         "final_exam": D("6")},
        {"grade_id": 3, "enrollment_id": 99, "total": D("5.00")},  # no enrollment: dropped
    ])
    e = frame(spark, "enrollment", [
        {"enrollment_id": 10, "student_id": " b21dccn0000001\t", "course_id": "C1", "term_id": " HK1-2021-22 "},
        {"enrollment_id": 11, "student_id": "B21DCCN0000002", "course_id": "C1", "term_id": "HK1-2021-22"},
    ])
    got = {r["grade_id"]: r for r in conform.conform_grades(g, e).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["total"], got[1]["letter"], got[1]["points"], got[1]["passed"]) == (D("6.80"), "C+", D("2.50"), True)
    assert got[1]["student_id"] == "B21DCCN0000001" and got[1]["term_id"] == "HK1-2021-22"
    assert got[2]["total"] is None and got[2]["passed"] is False


def test_ratio_is_exact_half_up(spark):
    pairs = [(n, d) for d in (1, 3, 7, 8, 40, 200, 999, 12345) for n in range(0, 3 * d + 1, max(1, d // 7))]
    pairs += [(-5, 8), (-1, 8), (15989, 200), (1, 200), (5, 1000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", ratio("n", "d", 2).alias("r")).collect()
    for r in got:
        exact = D(r["n"]) / D(r["d"])
        want = exact.quantize(D("0.01"), rounding="ROUND_HALF_UP")
        assert r["r"] == want, (r["n"], r["d"], r["r"], want)
    assert df.select(ratio(F.lit(1), F.lit(0), 2).alias("r")).first()["r"] is None
