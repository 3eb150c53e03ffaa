"""Winning back feed rows that a load refused for a malformed term code."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acadstar.functions.exprs import norm_id, trim_ws
from acadstar.operators import facts
from acadstar.operators.conform import latest_finance
from acadstar.operators.dedup import latest_conduct
from acadstar.plans import jobs
from acadstar.plans.warehouse import Warehouse
from acadstar.session import materialize
from acadstar.sources.tables import Bundle


def term_meaning(code: Column) -> Column:
    """What a term code says, whatever its case, separators and length of the second year: HK1202324."""
    signs = F.regexp_replace(F.upper(code), "[^A-Z0-9]", "")
    return F.regexp_replace(signs, "([0-9]{4})[0-9]{2}([0-9]{2})$", "$1$2")


def mend_terms(feed: DataFrame, terms: DataFrame) -> DataFrame:
    """The feed with mended term codes, and each row's trimmed code as received in `given_code`.

    A code that is no term's id takes the id of the one term that it means.
    A code that means no term, or several, stays, and so does a NULL.
    """
    ids = terms.select("term_id").distinct()
    known = ids.select(F.col("term_id").alias("given_code"), F.lit(True).alias("is_term"))
    meant = (ids.groupBy(term_meaning(F.col("term_id")).alias("meaning"))
             .agg(F.min("term_id").alias("meant"), F.count(F.lit(1)).alias("n")).where("n = 1 AND meaning <> ''"))
    mended = F.when(F.col("is_term").isNull() & F.col("meant").isNotNull(), F.col("meant")).otherwise(F.col("term_id"))
    rows = feed.withColumn("given_code", trim_ws("term_id"))
    return (rows.join(known, "given_code", "left")
            .join(meant, term_meaning(F.col("given_code")) == F.col("meaning"), "left")
            .select(*[mended.alias(c) if c == "term_id" else c for c in feed.columns], "given_code"))


def recover_rejects(wh: Warehouse, b: Bundle, log: jobs.RunLog) -> DataFrame:
    """Load the feeds of `b` again with mended term codes; one row per fact gained or changed by that.

    `wh` holds the facts of the feeds as given. Only facts that a mended row
    belongs to are loaded again. Rows that stay refused, such as those of unknown
    students, are kept with their reason in the table load_rejects.
    """
    none = F.lit(False)
    mended = b.replace(grade=b["grade"].where(none), enrollment=b["enrollment"].where(none),
                       **{t: materialize(mend_terms(b[t], b["term"]), f"mended-{t}") for t in ("conduct", "finance")})
    found = []
    for table, batch, latest in (("conduct", facts.conduct_facts, latest_conduct),
                                 ("finance", facts.finance_facts, latest_finance)):
        name, key = f"fact_{table}", jobs.FEED_GRAIN
        touched = mended[table].where(trim_ws("term_id") != F.col("given_code")).select(
            norm_id("student_id").alias("student_id"), trim_ws("term_id").alias("term_id")).distinct()
        measures = F.struct(*[c for c in jobs.FACT_SPECS[name][1] if c != "student_key"])
        # Stored apart, as the load replaces the partitions that it is read from.
        old = materialize(wh.read(name).join(touched, key, "left_semi").select(*key, measures.alias("old")), "recovery")
        jobs.load_facts(wh, {name: batch(mended).join(touched, key, "left_semi")}, log)
        new = wh.read(name).join(touched, key, "left_semi").select(*key, measures.alias("new"))
        change = F.when(F.col("old").isNull(), "gained").when(F.col("old") != F.col("new"), "changed")
        winners = latest(mended[table]).select(*key, "given_code")
        found.append(new.join(old, key, "left").withColumn("change", change).where("change IS NOT NULL")
                     .join(winners, key).select(F.lit(table).alias("fact_table"), *key, "given_code", "change"))
    jobs.store_rejects(wh, mended, log)
    return reduce(DataFrame.unionByName, found)
