"""Export of conduct and finance rows as the files that the feeds send: one per term, and one of all terms.

Conduct rows become CSV files with a header, finance records JSON envelopes
`{metadata, data}`. The readers in `acadstar.sources.feeds` give back exactly
what was written; like the feeds' own, files of all terms have 'all' in their
name and are passed over there.

All tasks sort and write pieces of the files. Then one task for each file
copies its pieces one after another, so that none sorts or holds a whole file.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.session import run_dir
from acadstar.sources.feeds import CONDUCT_COLUMNS, FINANCE_FIELDS
from acadstar.sources.named_files import NamedFiles, open_folder

HEAD, FIRST, RECORD, TAIL = range(4)
KEY = ("term_id", "student_id")


def csv_line(columns: tuple[str, ...]) -> Column:
    """Standard CSV: text in quotes, a quote doubled; a NULL is an empty field without quotes."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c).cast("string"), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    return F.concat_ws(",", *[F.coalesce(q, F.lit("")) for q in quoted])


def filed(rows: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Every row twice: for the file of its term, and for that of all terms."""
    own = F.concat(F.lit(prefix), F.translate("term_id", "-", "_"), F.lit(suffix))
    return rows.withColumn("file_name", F.explode(F.array(own, F.lit(f"{prefix}all{suffix}"))))


def summarised(rows: DataFrame, kind: str, all_name: str, policy: Policy) -> DataFrame:
    """kind, file_name, term_id (NULL for all terms), record_count and includes_hk3 of every file."""
    return rows.groupBy("file_name").agg(
        F.when(F.col("file_name") != all_name, F.min("term_id")).alias("term_id"),
        F.count("*").alias("record_count"),
        F.max(F.col("term_id").startswith(policy.summer_term_name)).alias("includes_hk3"),
    ).select(F.lit(kind).alias("kind"), "file_name", "term_id", "record_count", "includes_hk3")


def save(lines: DataFrame, folder: str) -> None:
    """Write lines (file_name, part, key and text) in the order of part and key."""
    spark, pieces = lines.sparkSession, run_dir(lines.sparkSession, "file-pieces")
    spark.dataSource.register(NamedFiles)
    order = ["file_name", "part", *KEY]
    piece = F.format_string("%08d-%s", F.spark_partition_id(), "file_name")
    (lines.repartitionByRange(*order).sortWithinPartitions(*order).select(piece.alias("file_name"), "text")
     .write.format("named_files").mode("append").save(pieces))
    files, root = open_folder(pieces)
    names = [f.base_name for f in files.get_file_info(fs.FileSelector(root, allow_not_found=True))]
    (spark.createDataFrame([(n.split("-", 1)[1], f"{pieces}/{n}") for n in names], "file_name string, text string")
     .repartition("file_name").sortWithinPartitions("file_name", "text")
     .write.format("named_files").option("join", "true").mode("append").save(folder))


def export_conduct(conduct: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write conduct rows as CSV files; returns what `summarised` says of them, without includes_hk3."""
    rows = filed(conduct.select(*CONDUCT_COLUMNS), "ctsv_", ".csv")
    files = summarised(rows, "csv", "ctsv_all.csv", policy).withColumn("includes_hk3", F.lit(None).cast("boolean"))
    nothing = [F.lit(None).cast("string").alias(k) for k in KEY]
    heads = files.select("file_name", F.lit(HEAD).alias("part"), *nothing, F.lit(",".join(CONDUCT_COLUMNS)).alias("text"))
    save(heads.unionByName(rows.select("file_name", F.lit(RECORD).alias("part"), *KEY, csv_line(CONDUCT_COLUMNS).alias("text"))),
         folder)
    return files


def export_finance(finance: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write finance records as JSON envelopes; returns what `summarised` says of them."""
    rows = filed(finance.select(*FINANCE_FIELDS), "taichinh_", ".json")
    files = summarised(rows, "json", "taichinh_all.json", policy)
    nothing = [F.lit(None).cast("string").alias(k) for k in KEY]
    metadata = F.to_json(F.struct("term_id", "record_count", "includes_hk3"))
    heads = files.select("file_name", F.lit(HEAD).alias("part"), *nothing,
                         F.concat(F.lit('{"metadata": '), metadata, F.lit(', "data": [')).alias("text"))
    tails = files.select("file_name", F.lit(TAIL).alias("part"), *nothing, F.lit("]}").alias("text"))
    records = rows.select("file_name", *KEY, F.to_json(F.struct(*FINANCE_FIELDS)).alias("text"))
    # Every record but the first, which follows the head, starts with a comma. Only copies of the first are numbered.
    row = F.struct(*KEY, "text")
    records = records.join(F.broadcast(records.groupBy("file_name").agg(F.min(row).alias("least"))), "file_name")
    copy = F.row_number().over(Window.partitionBy("file_name").orderBy("text"))
    first = records.where(row.eqNullSafe(F.col("least"))).withColumn("part", F.when(copy == 1, FIRST).otherwise(RECORD))
    records = first.unionByName(records.where(~row.eqNullSafe(F.col("least"))).withColumn("part", F.lit(RECORD)))
    text = F.when(F.col("part") == RECORD, F.concat(F.lit(","), F.col("text"))).otherwise(F.col("text"))
    save(heads.unionByName(records.select("file_name", "part", *KEY, text.alias("text"))).unionByName(tails), folder)
    return files


def export_term_files(conduct: DataFrame, finance: DataFrame, folder: str, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Write both kinds of files into a folder; one row per file. A table without rows has no files."""
    return export_conduct(conduct, folder, policy).unionByName(export_finance(finance, folder, policy))
