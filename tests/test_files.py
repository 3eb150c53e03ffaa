"""Feed files: standard CSV by hand, exported files read back, and the portal's answers replayed."""

import json
import re
from pathlib import Path

import pytest

from acadstar.session import shared_dir
from acadstar.sources import feeds, portal, term_files
from acadstar.sources.named_files import NamedFiles
from tests.helpers import frame


def conduct_row(student, term, reason=None, kind=None):
    return {"student_id": student, "term_id": term, "conduct_score": "80", "discipline_type": kind, "discipline_reason": reason}


def test_quotes_and_line_breaks_in_csv(spark, tmp_path):
    header = "student_id,term_id,conduct_score,conduct_label,scholarship_type,scholarship_amount,discipline_type,discipline_reason"
    (tmp_path / "ctsv_HK1_2023_24.csv").write_text(
        f'{header}\nS1,T1,80,,,0,warning,"said ""no"", then left"\nS2,T1,N/A,,,0,warning,"first line\nsecond, line"\n')
    (tmp_path / "ctsv_all.csv").write_text(f"{header}\nS9,T9,1,,,,,\n")
    rows, missing = feeds.read_conduct_csv(spark, str(tmp_path))
    got = [(r.student_id, r.conduct_score, r.discipline_reason) for r in rows.orderBy("_line").collect()]
    assert got == [("S1", "80", 'said "no", then left'), ("S2", None, "first line\nsecond, line")]
    assert missing == {}


def test_exported_files_read_back_as_written(spark, tmp_path):
    odd = ['said "no", then left', "two\nlines", " padded ", "back\\slash", "đi muộn, 'x'", None]
    conduct = frame(spark, "conduct", [conduct_row(f"S{i}", f"HK{1 + 2 * (i % 2)}-2023-24", reason, "warning")
                                       for i, reason in enumerate(odd)])
    finance = frame(spark, "finance", [{"student_id": f"S{i}", "term_id": f"HK{1 + 2 * (i % 2)}-2023-24", "amount_due": 10**12 + i,
                                        "has_waiver": i == 2, "waiver_reason": reason, "last_payment_date": "2024-01-02"}
                                       for i, reason in enumerate(odd)])
    folder = str(tmp_path / "out")
    files = {(r.kind, r.term_id): (r.record_count, r.includes_hk3)
             for r in term_files.export_term_files(conduct, finance, folder).collect()}
    assert files == {("csv", None): (6, None), ("csv", "HK1-2023-24"): (3, None), ("csv", "HK3-2023-24"): (3, None),
                     ("json", None): (6, True), ("json", "HK1-2023-24"): (3, False), ("json", "HK3-2023-24"): (3, True)}
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == [
        "ctsv_HK1_2023_24.csv", "ctsv_HK3_2023_24.csv", "ctsv_all.csv",
        "taichinh_HK1_2023_24.json", "taichinh_HK3_2023_24.json", "taichinh_all.json"]

    fields = feeds.CONDUCT_COLUMNS
    assert sorted(feeds.read_conduct_csv(spark, folder)[0].select(*fields).collect()) == sorted(conduct.select(*fields).collect())
    fields = feeds.FINANCE_FIELDS
    for names in ["taichinh_all.json"], ["taichinh_HK1_2023_24.json", "taichinh_HK3_2023_24.json"]:
        back = feeds.read_finance_json(spark, [f"{folder}/{n}" for n in names])
        assert sorted(back.select(*fields).collect()) == sorted(finance.select(*fields).collect())
    envelope = json.loads((tmp_path / "out" / "taichinh_HK1_2023_24.json").read_text())
    assert envelope["metadata"] == {"term_id": "HK1-2023-24", "record_count": 3, "includes_hk3": False}


def test_a_large_file_is_sorted_in_pieces(spark, tmp_path):
    pieces = lambda: set(Path(re.sub("^file:/+", "/", shared_dir(spark))).glob("acadstar/file-pieces-*/*taichinh_all.json"))
    earlier, students = pieces(), [f"S{i:03}" for i in range(200)]
    finance = frame(spark, "finance", [{"student_id": s, "term_id": "HK1-2023-24"} for s in [*students[::-1], "S000"]])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        term_files.export_finance(finance, str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(pieces() - earlier) > 1
    written = json.loads((tmp_path / "out" / "taichinh_all.json").read_text())
    assert [r["student_id"] for r in written["data"]] == ["S000", *students]


def test_a_refused_write_leaves_files_as_they_were(spark, tmp_path):
    (tmp_path / "a.txt").write_text("old")
    spark.dataSource.register(NamedFiles)
    rows = spark.createDataFrame([("a.txt", "new"), ("b.txt", "new")], "file_name string, text string").coalesce(1)
    with pytest.raises(Exception, match="exist already"):
        rows.write.format("named_files").mode("append").save(str(tmp_path))
    assert [(p.name, p.read_text()) for p in tmp_path.iterdir()] == [("a.txt", "old")]


def test_terms_without_an_answer_come_from_their_files(spark):
    answers = {"T1": (200, json.dumps({"metadata": {}, "data": [{"student_id": "S1", "term_id": "T1", "amount_due": 1}, "x", None]})),
               "T2": (503, json.dumps([{"student_id": "S2", "term_id": "T2"}])), "T3": (200, '{"data": []}'),
               "T5": (200, '[{"student_id": "S5", "term_id": "T5", "amount_due": 5}]')}

    def fetch(term_id):
        if term_id == "T4":
            raise TimeoutError
        return answers[term_id]

    files = frame(spark, "finance", [{"file_name": f"f{i}", "record_no": 0, "student_id": f"S{i}", "term_id": f"T{i}",
                                      "amount_due": 10 * i} for i in range(1, 7)])
    got = portal.fetch_finance(spark, fetch, {f"T{i}": f"f{i}" for i in range(1, 6)}, files)
    assert sorted((r.requested_term, r.source, r.amount_due) for r in got.collect()) == [
        ("T1", "portal", 1), ("T2", "file", 20), ("T3", "file", 30), ("T4", "file", 40), ("T5", "portal", 5)]
    assert portal.fetch_finance(spark, fetch, {}, files).count() == 0
