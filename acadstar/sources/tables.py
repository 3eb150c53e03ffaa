"""The raw bundle: the ten registrar tables and the two feeds as DataFrames.

A bundle is a lazy `name -> DataFrame` mapping. Loading one reads nothing;
Catalyst prunes columns and pushes filters into each Parquet scan when a
job runs.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRAR_TABLES = (
    "faculty", "major", "instructor", "class_group", "student",
    "course", "term", "enrollment", "grade", "registrar_summary",
)
FEED_TABLES = ("conduct", "finance")
ALL_TABLES = REGISTRAR_TABLES + FEED_TABLES
# Reference tables that do not grow with enrollment volume.
LOOKUP_TABLES = ("faculty", "major", "instructor", "class_group", "course", "term")
# Tables whose "first row per key" follows table order.
ORDERED_TABLES = LOOKUP_TABLES + ("student",)

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
DT = T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "faculty": _schema(("faculty_id", S), ("faculty_name", S)),
    "major": _schema(("major_id", S), ("major_name", S), ("faculty_id", S)),
    "instructor": _schema(
        ("instructor_id", S), ("family_name", S), ("given_name", S), ("email", S), ("phone", S),
        ("title", S), ("work_status", S), ("hire_date", DT), ("faculty_id", S),
    ),
    "class_group": _schema(("class_id", S), ("class_name", S), ("cohort", S), ("major_id", S), ("advisor_id", S)),
    "term": _schema(("term_id", S), ("academic_year", S), ("term_name", S), ("start_date", DT), ("end_date", DT)),
    "course": _schema(
        ("course_id", S), ("subject_code", S), ("course_name", S), ("credits", I), ("lecture_hours", I),
        ("lab_hours", I), ("suggested_term", I), ("required", B), ("faculty_id", S),
    ),
    "student": _schema(
        ("student_id", S), ("family_name", S), ("given_name", S), ("birth_date", DT), ("gender", S),
        ("email", S), ("major_id", S), ("class_id", S), ("cohort", S), ("status", S),
    ),
    "enrollment": _schema(
        ("enrollment_id", L), ("student_id", S), ("course_id", S), ("term_id", S), ("instructor_id", S),
        ("enrolled_on", DT), ("enrollment_status", S),
    ),
    "grade": _schema(
        ("grade_id", L), ("enrollment_id", L), ("attendance", T.DecimalType(4, 2)), ("homework", T.DecimalType(4, 2)),
        ("midterm", T.DecimalType(4, 2)), ("final_exam", T.DecimalType(4, 2)), ("total", T.DecimalType(4, 2)),
        ("letter", S), ("points", T.DecimalType(3, 2)), ("passed", B), ("retake", B),
        ("graded_at", T.TimestampNTZType()),
    ),
    "registrar_summary": _schema(
        ("student_id", S), ("program_credits", I), ("earned_credits", I), ("gpa_10", T.DecimalType(4, 2)),
        ("gpa_4", T.DecimalType(3, 2)), ("warned", B),
    ),
    "conduct": _schema(
        ("file_name", S), ("line_no", L), ("student_id", S), ("term_id", S), ("conduct_score", S),
        ("conduct_label", S), ("scholarship_type", S), ("scholarship_amount", S), ("discipline_type", S),
        ("discipline_reason", S),
    ),
    "finance": _schema(
        ("file_name", S), ("record_no", I), ("student_id", S), ("term_id", S), ("amount_due", L),
        ("amount_paid", L), ("balance", L), ("has_waiver", B), ("waiver_reason", S), ("waiver_amount", L),
        ("last_payment_date", S),
    ),
}

ARRIVAL_FILE = "_src_file"
ARRIVAL_ROW = "_src_row"
ARRIVAL = (ARRIVAL_FILE, ARRIVAL_ROW)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; reference tables and students carry their table order."""
    df = spark.read.parquet(table_path(base_dir, name))
    if name in ORDERED_TABLES:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ARRIVAL_FILE),
            F.col("_metadata.row_index").alias(ARRIVAL_ROW),
        )
    return df


def with_arrival(df: DataFrame) -> DataFrame:
    """Ensure the table-order columns exist (frames built in memory get scan order)."""
    if ARRIVAL_FILE in df.columns:
        return df
    return df.select("*", F.lit("").alias(ARRIVAL_FILE), F.monotonically_increasing_id().alias(ARRIVAL_ROW))


def drop_arrival(df: DataFrame) -> DataFrame:
    return df.drop(*ARRIVAL)


def first_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, the first in table order."""
    from acadstar.operators.dedup import keep_first
    return drop_arrival(keep_first(with_arrival(df), [key], list(ARRIVAL)))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


class Bundle(Mapping):
    """A named set of raw tables."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self._frames = dict(frames)

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, names=ALL_TABLES) -> "Bundle":
        frames = {}
        for name in names:
            if os.path.exists(table_path(base_dir, name)) or "://" in base_dir:
                frames[name] = read_table(spark, base_dir, name)
            else:
                frames[name] = empty_table(spark, name)
        return cls(spark, frames)

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def replace(self, **frames: DataFrame) -> "Bundle":
        merged = dict(self._frames)
        merged.update(frames)
        return Bundle(self.spark, merged)

    def first(self, name: str, key: str) -> DataFrame:
        """Table `name` with one row per `key`, the first in table order (built once per bundle)."""
        memo = self.__dict__.setdefault("_firsts", {})
        if (name, key) not in memo:
            memo[(name, key)] = first_row_per_key(self._frames[name], key)
        return memo[(name, key)]


def load_bundle(spark: SparkSession, base_dir: str, names=ALL_TABLES) -> Bundle:
    """Raw bundle over `<base_dir>/<table>.parquet` files."""
    return Bundle.from_dir(spark, base_dir, names)
