"""Which steps shuffle rows, read from the plans of jobs over large tables."""

import pytest

from acadstar.operators.changes import table_changes
from acadstar.operators.star import Star
from acadstar.operators.transcript import standing_to_date
from acadstar.sources.snapshots import roundtrip_report
from tests.helpers import bundle, frame


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_snapshot_is_compared_in_one_shuffle(spark):
    written = frame(spark, "faculty", [{"faculty_id": "A"}, {"faculty_id": "A"}, {"faculty_id": None}])
    same, other = written.orderBy("faculty_id"), written.distinct().union(written.where("faculty_id IS NULL"))
    report = roundtrip_report({"same": written, "other": written, "typed": written},
                              {"same": same, "other": other, "typed": written.selectExpr("1 AS faculty_id")})
    assert [tuple(r) for r in report.collect()] == [("same", 3, 3, True), ("other", 3, 3, False), ("typed", 3, 3, False)]
    assert plan(roundtrip_report({"t": written}, {"t": written})).count("Exchange hashpartitioning") == 1


def test_rows_that_did_not_change_are_not_shuffled_whole(spark, large_tables):
    old = frame(spark, "faculty", [{"faculty_id": "A", "faculty_name": "a"}, {"faculty_id": "B"}])
    new = frame(spark, "faculty", [{"faculty_id": "A", "faculty_name": "b"}, {"faculty_id": "B"}])
    changes = table_changes("faculty", old, new)
    assert [r.row_key for r in changes.collect()] == ["A"]
    joins = [line for line in plan(changes).splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_the_past_of_every_term_is_not_shuffled(spark, large_tables):
    after_widening = plan(standing_to_date(Star(bundle(spark)))).split("Generate explode")
    assert len(after_widening) == 2 and "Exchange" not in after_widening[0]
