from acadstar.operators.changes import run_changes, table_changes
from acadstar.sources.snapshots import write_snapshot
from tests.helpers import frame


def courses(spark, *rows):
    return frame(spark, "course", [dict(zip(("course_id", "course_name", "credits", "required"), r)) for r in rows])


def listed(changes):
    return sorted((r.row_key, r.change, r.changed_columns) for r in changes.collect())


def test_added_removed_and_changed_rows(spark):
    old = courses(spark, ("A", "a", 3, True), ("B", "b", None, None), ("C", None, 1, None), ("D", "d", 2, None), ("E", "e", 1, True))
    new = courses(spark, ("A", "a", 3, True), ("B", "b ", 2, None), ("C", "C", 1, None), ("E", "e", 1, None), ("F", "f", 1, None))
    assert listed(table_changes("course", old, new)) == [
        ("B", "changed", ["course_name", "credits"]), ("C", "changed", ["course_name"]), ("D", "removed", []),
        ("E", "changed", ["required"]), ("F", "added", [])]
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert listed(table_changes("course", new, old)) == [
        (k, swapped[c], cols) for k, c, cols in listed(table_changes("course", old, new))]
    assert listed(table_changes("course", old, old)) == []


def test_a_value_that_moves_to_another_column_is_a_change(spark):
    old = frame(spark, "faculty", [{"faculty_id": "F"}]).selectExpr("faculty_id", "'x' AS a", "CAST(NULL AS STRING) AS b")
    new = old.selectExpr("faculty_id", "b AS a", "a AS b")
    assert listed(table_changes("t", old, new)) == [("F", "changed", ["a", "b"])]


def test_runs_are_read_from_their_snapshots(spark, tmp_path):
    zone = f"{tmp_path}/raw"
    write_snapshot({"course": courses(spark, ("A", "a", 3, True))}, zone, "2026-01-01_02-00")
    write_snapshot({"course": courses(spark, ("A", "a", 4, True))}, zone, "2026-01-02_02-00")
    got = run_changes(spark, zone, ("course", "term"), "2026-01-01_02-00", "2026-01-02_02-00").collect()
    assert [tuple(r) for r in got] == [("course", "A", "changed", ["credits"])]
