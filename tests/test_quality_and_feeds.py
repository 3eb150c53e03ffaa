from decimal import Decimal as D

from acadstar.operators import dedup, quality
from tests.helpers import frame


def test_between_rule_mostly_and_nulls(spark):
    vals = [D("5")] * 98 + [D("11")] * 2 + [None] * 100
    g = frame(spark, "grade", [{"grade_id": i, "total": v} for i, v in enumerate(vals)])
    suite = quality.Suite("t", "grade", (quality.Rule("between", "total", min_value=0, max_value=10, mostly=0.98),))
    r = quality.with_success(quality.evaluate(g, suite)).first()
    assert (r["element_count"], r["unexpected_count"], r["success"]) == (100, 2, True)
    assert abs(r["unexpected_pct"] - 2.0) < 1e-9


def test_unique_counts_every_member_of_a_duplicate_group(spark):
    c = frame(spark, "conduct", [{"file_name": "f", "line_no": i, "student_id": k, "term_id": "T"}
                                 for i, k in enumerate(["a", "a", "a", "b"])])
    suite = quality.Suite("t", "conduct", (quality.Rule("unique", columns=("student_id", "term_id")),))
    r = quality.with_success(quality.evaluate(c, suite)).first()
    assert (r["element_count"], r["unexpected_count"], r["success"]) == (4, 3, False)


def test_keep_last_normalises_ids_and_counts_removed(spark):
    rows = [{"file_name": "ctsv_HK1_2021_22_b000.csv", "line_no": 2, "student_id": " a1 ", "term_id": "HK1-2021-22",
             "conduct_score": "70"},
            {"file_name": "ctsv_HK1_2021_22_b000.csv", "line_no": 9, "student_id": "A1", "term_id": "HK1-2021-22 ",
             "conduct_score": "80"},
            {"file_name": "ctsv_all_terms_backup_b000.csv", "line_no": 2, "student_id": "A1",
             "term_id": "HK1-2021-22", "conduct_score": "10"},
            {"file_name": "ctsv_HK1_2021_22_b000.csv", "line_no": 3, "student_id": None, "term_id": None,
             "conduct_score": "N/A"}]
    out = {(r["student_id"], r["term_id"]): r for r in dedup.dedup_by_order(frame(spark, "conduct", rows)).collect()}
    assert out[("A1", "HK1-2021-22")]["conduct_score"] == "80"
    assert out[("A1", "HK1-2021-22")]["removed"] == 1
    assert (None, None) in out
    assert sum(r["removed"] for r in out.values()) + len(out) == 3


def test_gate_reports_no_data_on_empty_inputs(spark):
    tables = {n: frame(spark, n, []) for n in ("student", "grade", "conduct", "finance", "registrar_summary")}
    rows = {r["suite"]: r["status"] for r in quality.quality_gate(tables).collect()}
    assert set(rows.values()) == {"no_data"} and "all" in rows
