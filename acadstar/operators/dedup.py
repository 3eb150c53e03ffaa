"""Order-aware deduplication.

`dropDuplicates` keeps an arbitrary row, which is wrong where the first or last
row in arrival order must win. These helpers express "first/last row per key"
as one aggregation: `min`/`max` of a struct whose leading fields are the order
columns. The aggregation combines map-side, so a key holding a large share of
the rows is reduced inside every task before the shuffle and never lands whole
in one task, unlike a `row_number()` window partitioned by that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acadstar.functions.exprs import norm_id, trim_ws

_ROW = "__row"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], agg, count_as: str | None) -> DataFrame:
    payload = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])
    aggs = [agg(packed).alias(_ROW)]
    if count_as:
        aggs.append((F.count(F.lit(1)) - 1).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"{_ROW}.{c}").alias(c) for c in list(order) + payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols).select(*df.columns, *([count_as] if count_as else []))


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the one with the smallest `order` tuple. NULL keys group together.

    With `count_as`, adds the number of other rows that shared the key."""
    return _pick(df, keys, order, F.min, count_as)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str | None = None) -> DataFrame:
    """One row per key: the one with the greatest `order` tuple."""
    return _pick(df, keys, order, F.max, count_as)


def not_backup_file(file_name: Column) -> Column:
    """Consolidated backup files (names containing 'all') are not part of the feed."""
    return ~F.coalesce(file_name.contains("all"), F.lit(False))


def latest_conduct(conduct: DataFrame) -> DataFrame:
    """Last conduct row per normalised (student, term) in file then line order.

    Keeps every raw field, replaces student_id and term_id with the normalised
    key and adds `removed`, the number of other rows that shared the key."""
    feed = conduct.filter(not_backup_file(F.col("file_name")))
    keyed = feed.withColumnRenamed("student_id", "raw_student_id").withColumnRenamed("term_id", "raw_term_id").select(
        norm_id("raw_student_id").alias("student_id"), trim_ws("raw_term_id").alias("term_id"), "*"
    )
    return keep_last(keyed, ["student_id", "term_id"], ["file_name", "line_no"], count_as="removed")


def dedup_by_order(conduct: DataFrame) -> DataFrame:
    """Keep the last conduct row per normalised student and term and count the removed rows."""
    return latest_conduct(conduct).select(
        "student_id", "term_id", "file_name", "line_no", "conduct_score", "conduct_label", "removed"
    )
