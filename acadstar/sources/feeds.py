"""Student-affairs CSV files and finance JSON files.

CSV files may differ in header spelling (case, padding) and column order, so
files are grouped by their header line, each group is read with Spark's CSV
reader as text, its columns are renamed to the trimmed lower-case header, and
the groups are unioned by name. Arrival order is (file name, position in
file).

A finance JSON file is an envelope `{metadata, data: [...]}`, a bare array,
or JSON Lines. One whole file is one document, so parallelism comes from the
number of files; items are exploded with their position and non-objects are
dropped.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acadstar.operators.dedup import keep_last
from acadstar.sources.tables import SCHEMAS

MISSING_MARKERS = ("", "NULL", "null", "N/A")
CONDUCT_COLUMNS = ("student_id", "term_id", "conduct_score", "conduct_label", "scholarship_type",
                   "scholarship_amount", "discipline_type", "discipline_reason")
FINANCE_FIELDS = tuple(f for f in SCHEMAS["finance"].fieldNames() if f not in ("file_name", "record_no"))


def list_files(spark: SparkSession, folder: str, prefix: str, suffix: str) -> list[str]:
    """Names of the files in `folder` with that prefix and suffix, sorted by name (byte order)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [st.getPath().getName() for st in fs.listStatus(p)]
    return sorted((n for n in names if n.startswith(prefix) and n.endswith(suffix)), key=lambda n: n.encode())


def _norm_header(h: str) -> str:
    return h.strip().lower()


def read_conduct_csv(spark: SparkSession, folder: str) -> tuple[DataFrame, dict[str, list[str]]]:
    """Conduct rows from `ctsv_*.csv` files (names containing 'all' skipped).

    Returns (rows, missing) where rows has source_file, the eight feed columns
    as text (missing markers as NULL) and the arrival position `_line`, and
    `missing` maps a file to the required columns its header lacks."""
    files = [f for f in list_files(spark, folder, "ctsv_", ".csv") if "all" not in f]
    groups: dict[tuple, list[str]] = {}
    for f in files:
        header = spark.read.text(f"{folder.rstrip('/')}/{f}").filter(F.length("value") > 0).first()
        cols = tuple(next(csv.reader([header[0]]))) if header else ()
        groups.setdefault(cols, []).append(f)
    parts = []
    missing: dict[str, list[str]] = {}
    for cols, names in groups.items():
        normed = [_norm_header(c) for c in cols]
        absent = [c for c in CONDUCT_COLUMNS if c not in normed]
        for n in names:
            if absent:
                missing[n] = absent
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(cols))])
        df = (spark.read.option("header", True).option("enforceSchema", True).option("encoding", "UTF-8")
              .option("escape", '"').option("multiLine", True).schema(schema).csv([f"{folder.rstrip('/')}/{n}" for n in names]))
        df = df.select(*[F.col(f"_c{i}").alias(c) for i, c in enumerate(normed)],
                       F.regexp_extract("_metadata.file_path", r"(ctsv_[^/]*\.csv)", 1).alias("source_file"),
                       F.monotonically_increasing_id().alias("_line"))
        parts.append(df)
    if not parts:
        empty = T.StructType([T.StructField(c, T.StringType()) for c in ("source_file",) + CONDUCT_COLUMNS]
                             + [T.StructField("_line", T.LongType())])
        return spark.createDataFrame([], empty), missing
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    for c in CONDUCT_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    out = out.select("source_file", "_line", *[F.when(~F.col(c).isin(list(MISSING_MARKERS)), F.col(c)).alias(c)
                                               for c in CONDUCT_COLUMNS])
    return out, missing


def latest_conduct_rows(rows: DataFrame) -> DataFrame:
    """The last row per raw (student_id, term_id) in arrival order (file name, then line)."""
    last = keep_last(rows, ["student_id", "term_id"], ["source_file", "_line"])
    return last.select("source_file", *CONDUCT_COLUMNS)


FINANCE_ITEM = T.StructType([T.StructField(f, SCHEMAS["finance"][f].dataType) for f in FINANCE_FIELDS])


def json_items(text: Column) -> Column:
    """The items of an envelope's data, of a bare array or of JSON Lines, each as text."""
    doc = F.trim(text)
    data = F.get_json_object(doc, "$.data")
    as_array = F.when(doc.startswith("["), doc).when(doc.startswith("{") & data.isNotNull(), data)
    return F.when(as_array.isNotNull(), F.from_json(as_array, "array<string>")).when(
        F.length(doc) > 0, F.split(doc, r"\r?\n"))


def json_objects(text: Column) -> Column:
    """The items of `json_items` that are objects."""
    return F.filter(json_items(text), lambda item: F.trim(item).startswith("{"))


def read_finance_json(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Finance records with their file and position: envelopes, bare arrays or JSON Lines.

    Items that are not JSON objects are dropped; absent fields read as NULL."""
    docs = spark.read.text(paths, wholetext=True).select(
        F.regexp_extract("_metadata.file_path", r"([^/]*\.json)(/[^/]*)?$", 1).alias("file_name"), "value")
    exploded = docs.select("file_name", F.posexplode(json_items(F.col("value"))).alias("record_no", "item"))
    objects = exploded.filter(F.trim("item").startswith("{"))
    parsed = objects.select("file_name", F.col("record_no").cast("int"),
                            F.from_json("item", FINANCE_ITEM).alias("r"))
    return parsed.select("file_name", "record_no", *[F.col(f"r.{f}").alias(f) for f in FINANCE_FIELDS])


def latest_finance_per_file(records: DataFrame) -> DataFrame:
    """Within each file, the last record per raw (student_id, term_id)."""
    last = keep_last(records, ["file_name", "student_id", "term_id"], ["record_no"])
    return last.select("file_name", *FINANCE_FIELDS)


def finance_answers(answers: DataFrame, files: DataFrame) -> DataFrame:
    """Finance records per requested term: the portal's answer, or that term's file where it has none to give.

    An answer counts when its status is a success and it holds a record; one
    that failed halfway is set aside whole. Of records that share a raw
    student and term within an answer or file, the last stays. `source` tells
    where a record came from ('portal' or 'file').
    """
    records = F.filter("data", lambda r: r.isNotNull())
    asked = answers.select("requested_term", "fallback_file", records.alias("records"), F.coalesce(
        F.col("status").between(200, 299) & (F.size(records) > 0), F.lit(False)).alias("answered"))
    portal = asked.where("answered").select("requested_term", F.posexplode("records").alias("record_no", "r")).select(
        "requested_term", F.lit("portal").alias("source"), "record_no", *[F.col(f"r.{f}").alias(f) for f in FINANCE_FIELDS])
    missing = asked.where("NOT answered").select("requested_term", F.col("fallback_file").alias("file_name"))
    from_file = files.join(missing, "file_name").select(
        "requested_term", F.lit("file").alias("source"), "record_no", *FINANCE_FIELDS)
    last = keep_last(portal.unionByName(from_file), ["requested_term", "student_id", "term_id"], ["record_no"])
    return last.select("requested_term", "source", *FINANCE_FIELDS)
