"""Warehouse maintenance as joins: surrogate keys, SCD1 and SCD2 merges,
re-keying facts, and upserts on a fact grain.

Merges are computed as DataFrames (the next version of a table) and never
mutate their inputs; `acadstar.plans.warehouse` publishes them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acadstar.functions.exprs import trim_ws
from acadstar.session import materialize


def assign_keys(new_rows: DataFrame, natural: list[str], key: str, start: int) -> DataFrame:
    """Give `new_rows` surrogate keys start+1, start+2, … in natural-key order.

    The rank is computed without a global window: rows are range-partitioned
    on the natural key, each part numbers its own rows, and a small table of
    part sizes gives each part its offset. The parts are written once and both
    sizes and ranks are read from that copy: range bounds are sampled, so
    partitioning twice could put a row in two different parts."""
    r = materialize(new_rows.repartitionByRange(*natural).withColumn("_part", F.spark_partition_id()), "new-keys")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = r.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = r.withColumn("_i", F.row_number().over(Window.partitionBy("_part").orderBy(*natural)))
    return ranked.join(offsets, "_part").withColumn(
        key, (F.lit(start) + F.col("_off") + F.col("_i")).cast("long")).drop("_part", "_off", "_i")


def max_key(df: DataFrame, key: str) -> int:
    row = df.agg(F.max(key)).first()
    return int(row[0]) if row and row[0] is not None else 0


# ------------------------------------------------------------------ SCD type 1

def scd1_upsert(current: DataFrame, batch: DataFrame, natural: str, key: str, update_cols: list[str]
                ) -> tuple[DataFrame, dict]:
    """Next version of a type-1 dimension.

    Blank natural keys are skipped. A matched key overwrites `update_cols`
    and keeps every other attribute; a new key is inserted with all its
    attributes and a surrogate key above every existing one. Nothing is
    deleted. Returns the table and the inserted and updated counts (lazy)."""
    b = batch.filter(F.col(natural).isNotNull() & (trim_ws(natural) != ""))
    cur_cols = [c for c in current.columns if c != key]
    cur = current.select(key, *[F.col(c).alias(f"_c_{c}") for c in cur_cols])
    j = b.join(cur, b[natural] == cur[f"_c_{natural}"], "full_outer")
    matched = j.filter(F.col(key).isNotNull() & F.col(natural).isNotNull())
    only_cur = j.filter(F.col(natural).isNull())
    only_new = j.filter(F.col(key).isNull()).select(*b.columns)
    kept = [F.col(key)] + [
        (F.col(c) if c in update_cols else F.col(f"_c_{c}")).alias(c) for c in cur_cols]
    updated = matched.select(*kept)
    unchanged = only_cur.select(F.col(key), *[F.col(f"_c_{c}").alias(c) for c in cur_cols])
    start = max_key(current, key)
    inserted = assign_keys(only_new, [natural], key, start).select(key, *cur_cols)
    out = unchanged.unionByName(updated).unionByName(inserted)
    return out, {"inserted": inserted, "updated": updated}


# ------------------------------------------------------------------ SCD type 2

NULL_WORDS = ("", "none", "nan")


def _cmp(c: Column) -> Column:
    """Comparison form of a tracked value: trimmed, with empty/'none'/'nan' (any case) as NULL."""
    t = trim_ws(c)
    return F.when(~F.lower(t).isin(list(NULL_WORDS)), t)


def scd2_merge(dim: DataFrame, batch: DataFrame, tracked: list[str], in_place: list[str], as_of: _dt.date,
               natural: str = "student_id", key: str = "student_key") -> DataFrame:
    """Merge a batch into a type-2 dimension as of a date.

    New natural key: version 1. A tracked column changed (an incoming NULL is
    no change): the current row is closed (valid_to = as_of) and version + 1
    opens with every batch attribute. Otherwise `in_place` columns are
    overwritten in the current row. Validity is half-open [valid_from, valid_to).
    """
    day = F.lit(as_of).cast("date")
    history = dim.filter(~F.col("is_current"))
    cur = dim.filter(F.col("is_current"))
    attrs = [c for c in batch.columns if c != natural]
    cur_p = cur.select(*[F.col(c).alias(f"_c_{c}") for c in cur.columns])
    j = batch.join(cur_p, batch[natural] == cur_p[f"_c_{natural}"], "full_outer")
    changed = F.lit(False)
    for c in tracked:
        new, old = _cmp(F.col(c)), _cmp(F.col(f"_c_{c}"))
        changed = changed | (new.isNotNull() & ~new.eqNullSafe(old))
    j = j.withColumn("_changed", changed)
    dim_cols = cur.columns
    is_new = F.col(f"_c_{key}").isNull()
    is_old_only = F.col(natural).isNull()

    def cur_row(overrides: dict[str, Column]) -> list[Column]:
        return [overrides.get(c, F.col(f"_c_{c}")).alias(c) for c in dim_cols]

    untouched = j.filter(is_old_only).select(*cur_row({}))
    same = j.filter(~is_new & ~is_old_only & ~F.col("_changed")).select(
        *cur_row({c: F.col(c) for c in in_place}))
    closed = j.filter(~is_new & ~is_old_only & F.col("_changed")).select(
        *cur_row({"valid_to": day, "is_current": F.lit(False)}))
    opened = j.filter(~is_new & ~is_old_only & F.col("_changed")).select(
        natural, *attrs, (F.col("_c_version") + 1).cast("int").alias("version"))
    fresh = j.filter(is_new).select(natural, *attrs, F.lit(1).alias("version"))
    start = max_key(dim, key)
    born = assign_keys(opened.unionByName(fresh), [natural, "version"], key, start)
    born = born.select(*[
        (F.col(c) if c in born.columns else
         (day if c == "valid_from" else F.lit(None).cast("date") if c == "valid_to"
          else F.lit(True) if c == "is_current" else F.lit(None).cast(dim.schema[c].dataType))).alias(c)
        for c in dim_cols])
    return history.unionByName(untouched).unionByName(same).unionByName(closed).unionByName(born)


def sync_status(dim: DataFrame, source: DataFrame, as_of: _dt.date, natural: str = "student_id",
                key: str = "student_key", column: str = "status") -> DataFrame:
    """Version current rows whose source status is non-NULL and differs exactly; copy every other attribute.

    Students absent from the dimension are not added."""
    day = F.lit(as_of).cast("date")
    history = dim.filter(~F.col("is_current"))
    cur = dim.filter(F.col("is_current"))
    src = source.select(F.col(natural).alias("_sid"), F.col(column).alias("_src"))
    j = cur.join(src, cur[natural] == src["_sid"], "left")
    diff = F.col("_src").isNotNull() & ~F.col("_src").eqNullSafe(F.col(column))
    j = j.withColumn("_diff", diff)
    keep = j.filter(~F.col("_diff")).select(*dim.columns)
    closed = j.filter(F.col("_diff")).withColumn("valid_to", day).withColumn("is_current", F.lit(False)).select(
        *dim.columns)
    opened = j.filter(F.col("_diff")).withColumn(column, F.col("_src")).withColumn(
        "version", (F.col("version") + 1).cast("int")).withColumn("valid_from", day).withColumn(
        "valid_to", F.lit(None).cast("date")).withColumn("is_current", F.lit(True)).drop(key)
    opened = assign_keys(opened.select(*[c for c in dim.columns if c != key]), [natural, "version"], key,
                         max_key(dim, key)).select(*dim.columns)
    return history.unionByName(keep).unionByName(closed).unionByName(opened)


def key_moves(dim: DataFrame, natural: str = "student_id", key: str = "student_key") -> DataFrame:
    """(old_key, new_key): every non-current version's key mapped to its student's current key."""
    cur = dim.filter(F.col("is_current")).select(natural, F.col(key).alias("new_key"))
    old = dim.filter(~F.col("is_current")).select(natural, F.col(key).alias("old_key"))
    return old.join(cur, natural).select("old_key", "new_key")


def rekey(facts: DataFrame, moves: DataFrame, key: str = "student_key") -> DataFrame:
    """Point facts of closed versions at the current version; other facts are unchanged."""
    j = facts.join(moves, facts[key] == moves["old_key"], "left")
    return j.select(*[F.coalesce(F.col("new_key"), F.col(key)).alias(key) if c == key else F.col(c)
                      for c in facts.columns])


# ------------------------------------------------------------------ fact upserts

def upsert(target: DataFrame, batch: DataFrame, grain: list[str], update_cols: list[str]) -> DataFrame:
    """Rows of target and batch merged on `grain`.

    A conflict takes `update_cols` from the batch and keeps every other column
    of the target (for example the enrollment id and the load time). New grain
    values are inserted with the batch's columns; untouched target rows stay.
    The full outer join is the one shuffle, on the grain."""
    tcols = target.columns
    b = batch.withColumn("_in_batch", F.lit(True))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in tcols], F.lit(True).alias("_in_target"))
    cond = None
    for g in grain:
        c = b[g].eqNullSafe(t[f"_t_{g}"])
        cond = c if cond is None else cond & c
    j = b.join(t, cond, "full_outer")
    from_batch = F.col("_in_batch").isNotNull()
    from_target = F.col("_in_target").isNotNull()
    out = []
    for c in tcols:
        if c not in batch.columns:
            out.append(F.col(f"_t_{c}").alias(c))
        elif c in grain or c in update_cols:
            out.append(F.when(from_batch, F.col(c)).otherwise(F.col(f"_t_{c}")).alias(c))
        else:
            out.append(F.when(from_target, F.col(f"_t_{c}")).otherwise(F.col(c)).alias(c))
    return j.select(*out)
