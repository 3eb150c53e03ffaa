import duckdb

from acadstar import catalog
from acadstar.operators.reports import HARDEST_COURSES_SQL
from acadstar.sources.tables import ALL_TABLES
from tests.helpers import rows_of


def _duck(base_dir):
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def test_hardest_courses_matches_reference_sql(spark, data_dir):
    for sf in ("sf0.001", "sf0.01"):
        base = f"{data_dir}/{sf}"
        got = rows_of(catalog.hardest_courses(spark, base).collect())
        want = rows_of(_duck(base).execute(HARDEST_COURSES_SQL).fetchall())
        assert got == want


def test_summary_on_odd_tables_keeps_one_row_per_student(spark, data_dir):
    base = f"{data_dir}/odd"
    sm = catalog.student_summary(spark, base)
    n = sm.count()
    assert n == sm.select("student_id").distinct().count()
    assert n == spark.read.parquet(f"{base}/student.parquet").select("student_id").distinct().count()
