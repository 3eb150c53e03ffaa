"""What changed in a table between two runs, matched by its first column.

Rows are first compared by two hashes, so only keys and hashes are shuffled.
The keys that differ are stored; whole rows are fetched for those that both
runs have, and without a shuffle unless there are very many. Both hashes take
in which fields are NULL, as a hash by itself passes over them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acadstar.session import materialize
from acadstar.sources.snapshots import read_snapshot
from acadstar.sources.tables import drop_arrival

# Keys that every task can hold beside its own work.
BROADCAST_KEYS = 500_000


def table_changes(name: str, earlier: DataFrame, later: DataFrame) -> DataFrame:
    """table_name, row_key, change ('added', 'removed' or 'changed') and changed_columns of every key that differs."""
    key, *rest = later.columns
    nulls = [F.col(c).isNull() for c in later.columns]

    def hashed(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(F.col(key).alias("key"), F.struct(*[
            F.xxhash64(F.lit(salt), *later.columns, *nulls).alias(f"h{salt}") for salt in (1, 2)]).alias(side))

    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = materialize(hashed(earlier, "old").join(hashed(later, "new"), "key", "full_outer").where("NOT old <=> new")
                        .select("key", kind.alias("change")), f"changes-{name}")
    moved = found.where("change <> 'changed'").withColumn("changed_columns", F.array().cast("array<string>"))
    both = found.where("change = 'changed'")
    if both.count() <= BROADCAST_KEYS:
        both = F.broadcast(both)
    rows = lambda table, side: table.select(F.col(key).alias("key"), F.struct(*later.columns).alias(side))
    old, new = (rows(table, side).join(both.select("key"), "key", "left_semi")
                for table, side in ((earlier, "old"), (later, "new")))
    altered = (both.join(old, "key").join(new, "key")
               .select("key", "change", F.array_compact(F.array(*[
                   F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in rest])).alias("changed_columns")))
    return moved.unionByName(altered).select(
        F.lit(name).alias("table_name"), F.col("key").cast("string").alias("row_key"), "change", "changed_columns")


def run_changes(spark, zone: str, tables: tuple[str, ...], earlier: str, later: str) -> DataFrame:
    """The changes of all tables between two runs, read from their stored snapshots."""
    runs = [read_snapshot(spark, zone, tables, run)[1] for run in (earlier, later)]
    return reduce(DataFrame.unionByName, [table_changes(t, *(drop_arrival(run[t]) for run in runs)) for t in tables])
