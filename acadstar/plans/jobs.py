"""End-to-end jobs: the daily full load, the per-term incremental load, the
resume from a raw snapshot and the weekly refresh.

Each job is a plain composition of the operators: extract (or read a
snapshot), gate on quality rules, conform, load dimensions then facts into
the `Warehouse`, rebuild the student summary, and record run metrics. Only
small results (gate rows, metrics, counts) reach the driver.
"""

from __future__ import annotations

import datetime as _dt
import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acadstar.operators import conform, merge, quality, reports, summary
from acadstar.operators.rejects import load_rejects
from acadstar.operators.star import Star
from acadstar.plans.warehouse import FACT_TABLES, EmptyTermError, Warehouse
from acadstar.policy import DEFAULT_POLICY, Policy
from acadstar.session import materialize
from acadstar.sources import snapshots
from acadstar.sources.tables import ALL_TABLES, ORDERED_TABLES, Bundle

STUDENT_TRACKED = ["status", "major_id", "class_id", "faculty_id"]
STUDENT_IN_PLACE = ["full_name", "email", "advisor_id", "advisor_name", "major_name", "faculty_name", "class_name"]
GRADE_GRAIN = ["student_id", "course_id", "term_id"]
FEED_GRAIN = ["student_id", "term_id"]
GRADE_UPDATES = ["attendance", "homework", "midterm", "final_exam", "total", "letter", "points", "passed", "retake",
                 "credits", "quality_points", "student_key", "instructor_id"]
ENROLLMENT_UPDATES = ["enrollment_status", "enrolled_on", "instructor_id", "credits", "student_key"]
CONDUCT_UPDATES = ["conduct_score", "conduct_label", "scholarship_type", "scholarship_amount", "discipline_type",
                   "discipline_reason", "has_scholarship", "disciplined", "student_key"]
FINANCE_UPDATES = ["amount_due", "amount_paid", "balance", "has_waiver", "waiver_reason", "waiver_amount",
                   "last_payment_date", "has_balance", "student_key"]
FACT_SPECS = {
    "fact_grade": (GRADE_GRAIN, GRADE_UPDATES, "registrar"),
    "fact_enrollment": (GRADE_GRAIN, ENROLLMENT_UPDATES, "registrar"),
    "fact_conduct": (FEED_GRAIN, CONDUCT_UPDATES, "conduct_csv"),
    "fact_finance": (FEED_GRAIN, FINANCE_UPDATES, "finance_api"),
}


@dataclass
class RunLog:
    """What a run did: gate rows, metrics and the tables it touched."""
    run_id: str
    metrics: list = field(default_factory=list)
    gate: dict | None = None

    def metric(self, name: str, label: str, value: float) -> None:
        self.metrics.append((self.run_id, _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), name, label,
                             float(value)))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.metrics, "run_id string, ts timestamp_ntz, metric string, label string, "
                                                   "value double")


# ------------------------------------------------------------------ dimensions

def dimension_batches(s: Star) -> dict[str, DataFrame]:
    """Conformed dimension rows of a bundle (natural keys, no surrogates yet)."""
    return {"dim_term": conform.conform_term(s.b["term"]), "dim_course": conform.conform_course(s.b),
            "dim_instructor": conform.conform_instructor(s.b), "dim_student": conform.conform_student(s.b)}


SCD1 = {"dim_term": ("term_id", "term_key", None),
        "dim_instructor": ("instructor_id", "instructor_key", ["full_name", "title", "work_status", "faculty_id",
                                                               "faculty_name"]),
        "dim_course": ("course_id", "course_key", ["course_name", "credits", "faculty_id", "faculty_name"])}


def load_dimension(wh: Warehouse, name: str, batch: DataFrame, log: RunLog) -> DataFrame:
    """Upsert a type-1 dimension and publish it as a new version; the log gets its inserted and updated rows."""
    natural, key, updates = SCD1[name]
    cols = [c for c in batch.columns if c != natural] if updates is None else updates
    current = wh.read(name, _with_key(batch, key).schema)
    before = current.count()
    nxt, parts = merge.scd1_upsert(current, batch, natural, key, cols)
    stored = wh.publish(name, nxt.select(*_with_key(batch, key).columns))
    log.metric("rows_inserted", name, stored.count() - before)
    log.metric("rows_updated", name, parts["updated"].count() if before else 0)
    return stored


def load_dimensions(wh: Warehouse, batches: dict[str, DataFrame], as_of: _dt.date, log: RunLog) -> None:
    for name in SCD1:
        load_dimension(wh, name, batches[name], log)
    load_students(wh, batches["dim_student"], as_of)


def load_students(wh: Warehouse, batch: DataFrame, as_of: _dt.date) -> DataFrame:
    """Merge students into their versioned dimension and publish it."""
    dim = wh.read("dim_student", empty_student_dim(batch).schema)
    return wh.publish("dim_student", merge.scd2_merge(dim, batch, STUDENT_TRACKED, STUDENT_IN_PLACE, as_of))


def _with_key(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.lit(0).cast("long").alias(key), *df.columns)


def empty_student_dim(batch: DataFrame) -> DataFrame:
    return batch.select(F.lit(0).cast("long").alias("student_key"), *batch.columns,
                        F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"),
                        F.lit(True).alias("is_current"), F.lit(1).cast("int").alias("version")).limit(0)


# ------------------------------------------------------------------ facts

def fact_batches(s: Star) -> dict[str, DataFrame]:
    """Resolved fact rows of a bundle, keyed by natural keys."""
    return {"fact_grade": s.grade_facts, "fact_enrollment": s.enrollment_facts,
            "fact_conduct": s.conduct_facts, "fact_finance": s.finance_facts}


def keyed(batch: DataFrame, dim_student: DataFrame, source: str, loaded_at: _dt.datetime) -> DataFrame:
    cur = dim_student.filter(F.col("is_current")).select("student_id", "student_key")
    return batch.join(cur, "student_id").withColumn("loaded_at", F.lit(loaded_at).cast("timestamp_ntz")) \
        .withColumn("source", F.lit(source))


def load_facts(wh: Warehouse, batches: dict[str, DataFrame], log: RunLog, replace_terms: list[str] | None = None,
               allow_empty: bool = False) -> None:
    """Upsert each fact batch into the term partitions it touches, or replace whole terms (`replace_terms`).

    A table's first load is written straight to its partitions. Later ones are
    staged, so that neither finding their terms nor merging computes them again."""
    dim = wh.read("dim_student")
    loaded_at = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = {name: keyed(batch, dim, FACT_SPECS[name][2], loaded_at) for name, batch in batches.items()}
    if replace_terms is not None:
        replace_term_facts(wh, rows, log, replace_terms, allow_empty)
        return
    for name, b in rows.items():
        grain, updates, _ = FACT_SPECS[name]
        if wh.exists(name):
            b = wh.stage(f"{name}-batch", b, log.run_id)
            touched = [r[0] for r in b.select("term_id").distinct().collect()]
            current = wh.read(name).filter(F.col("term_id").isin(touched))
            b = wh.stage(name, merge.upsert(current, b.select(*current.columns), grain, updates), log.run_id)
        wh.replace_partitions(name, b)


def missing_terms(name: str, rows: DataFrame, terms: list[str], allow_empty: bool) -> list[str]:
    """The terms without rows, which are an error unless `allow_empty` is set."""
    present = {r[0] for r in rows.filter(F.col("term_id").isin(terms)).select("term_id").distinct().collect()}
    missing = [t for t in terms if t not in present]
    if missing and not allow_empty:
        raise EmptyTermError(f"{name}: no rows for {missing}; pass allow_empty to empty them")
    return missing


def replace_term_facts(wh: Warehouse, rows: dict[str, DataFrame], log: RunLog, terms: list[str], allow_empty: bool
                       ) -> None:
    """Rebuild the partitions of `terms` from the batch alone, and add late rows of other terms.

    All tables are staged and checked before the first one changes, so a
    refused reload leaves every old row in place. A late row is one of another
    term whose key the warehouse lacks; it is added without rewriting that
    term. A term without rows fails unless `allow_empty` is set."""
    inside = F.col("term_id").isin(terms)
    staged, late, missing = {}, {}, {}
    for name, b in rows.items():
        staged[name] = wh.stage(name, b, log.run_id)
        missing[name] = missing_terms(name, staged[name], terms, allow_empty)
        others = staged[name].filter(~inside)
        if wh.exists(name):
            grain, held = FACT_SPECS[name][0], [r[0] for r in others.select("term_id").distinct().collect()]
            known = wh.read(name).filter(F.col("term_id").isin(held)).select(*grain)
            others = others.join(known, grain, "left_anti").select(*staged[name].columns)
        late[name] = wh.stage(f"{name}-late", others, log.run_id)
    for name, b in staged.items():
        if len(missing[name]) < len(terms):
            wh.replace_partitions(name, b.filter(inside))
        for t in missing[name]:
            if wh.exists(name):
                wh.empty_partition(name, t)
        if not late[name].isEmpty():
            wh.append(name, late[name])


def store_rejects(wh: Warehouse, bundle: Bundle, log: RunLog, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Keep what the load refused in the table load_rejects, and its counts per fact table and reason in the log."""
    stored = wh.publish("load_rejects", load_rejects(bundle, policy))
    for r in stored.groupBy("fact_table", "reason").count().collect():
        log.metric("rows_refused", f"{r['fact_table']}/{r['reason']}", r["count"])
    return stored


def store_metrics(wh: Warehouse, log: RunLog) -> None:
    """Add the run's metrics to the table run_metrics."""
    new = log.frame(wh.spark)
    wh.publish("run_metrics", wh.read("run_metrics").unionByName(new) if wh.exists("run_metrics") else new)


# ------------------------------------------------------------------ summary

def rebuild_summary(wh: Warehouse, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Rebuild the per-student summary from the warehouse and publish it (a full overwrite)."""
    dim = wh.read("dim_student").filter(F.col("is_current"))
    terms = wh.read("dim_term")
    sm = summary.student_summary(dim, wh.read("fact_grade"), wh.read("fact_conduct"), wh.read("fact_finance"),
                                 terms, policy)
    sm = sm.join(dim.select("student_id", "student_key"), "student_id").withColumn(
        "updated_at", F.current_timestamp().cast("timestamp_ntz"))
    return wh.publish("student_summary", sm)


# ------------------------------------------------------------------ jobs

def _bundle_from(spark: SparkSession, frames: dict[str, DataFrame]) -> Bundle:
    return Bundle(spark, frames)


def full_load(spark: SparkSession, bundle: Bundle, wh: Warehouse, zones: str, run_id: str | None = None,
              enforce_gate: bool = True, as_of: _dt.date | None = None, stop_after_snapshot: bool = False,
              policy: Policy = DEFAULT_POLICY) -> RunLog:
    """Extract → raw snapshot → gate → conform → staging snapshot → dimensions → facts → summary.

    Once stored, the large tables are read from the snapshot, not from their
    sources again. Tables whose rows count in their order stay as given."""
    run_id = run_id or snapshots.new_run_id()
    log = RunLog(run_id)
    t0 = time.perf_counter()
    written = snapshots.write_snapshot({n: bundle[n] for n in ALL_TABLES if n in bundle}, f"{zones}/raw", run_id)
    log.metric("stage_seconds", "extract", time.perf_counter() - t0)
    if stop_after_snapshot:
        return log
    stored = {n: snapshots.read_snapshot_table(spark, f"{zones}/raw", n, run_id)
              for n, present in written.items() if present and n not in ORDERED_TABLES}
    return _load_from(spark, bundle.replace(**stored), wh, zones, log, enforce_gate, as_of, policy)


def _load_from(spark, bundle: Bundle, wh: Warehouse, zones: str, log: RunLog, enforce_gate: bool,
               as_of: _dt.date | None, policy: Policy) -> RunLog:
    t0 = time.perf_counter()
    gate = quality.quality_gate({n: bundle[n] for n in ("student", "grade", "conduct", "finance",
                                                        "registrar_summary")}, policy)
    rows = {r["suite"]: r.asDict() for r in gate.collect()}
    log.gate = rows
    for suite, r in rows.items():
        log.metric("rules_evaluated", suite, r["evaluated"])
        log.metric("rules_passed", suite, r["passed"])
        log.metric("rules_failed", suite, r["failed"])
    log.metric("stage_seconds", "validate", time.perf_counter() - t0)
    if enforce_gate and rows.get("all", {}).get("status") != "ok":
        log.metric("run_status", "failed", 1)
        store_metrics(wh, log)
        raise quality.GateFailed(f"quality gate: {rows.get('all')}")
    t0 = time.perf_counter()
    s = Star(bundle, policy)
    dims = dimension_batches(s)
    fbs = fact_batches(s)
    snapshots.write_snapshot({**dims, **fbs}, f"{zones}/staging", log.run_id, skip_empty=False)
    staged_run = log.run_id
    _, dims = snapshots.read_snapshot(spark, f"{zones}/staging", list(dims), staged_run)
    _, fbs = snapshots.read_snapshot(spark, f"{zones}/staging", list(fbs), staged_run)
    log.metric("stage_seconds", "transform", time.perf_counter() - t0)
    t0 = time.perf_counter()
    load_dimensions(wh, dims, as_of or _dt.date.today(), log)
    load_facts(wh, fbs, log)
    for name, rows in {**dims, **fbs}.items():
        log.metric("rows_loaded", name, rows.count())
    store_rejects(wh, bundle, log, policy)
    rebuild_summary(wh, policy)
    log.metric("stage_seconds", "load", time.perf_counter() - t0)
    log.metric("run_status", "success", 1)
    store_metrics(wh, log)
    return log


def resume_from_snapshot(spark: SparkSession, wh: Warehouse, zones: str, run_id: str | None = None,
                         enforce_gate: bool = True, as_of: _dt.date | None = None,
                         policy: Policy = DEFAULT_POLICY) -> RunLog:
    """Replay a raw snapshot (the latest when none is named) through the rest of the full load."""
    rid, frames = snapshots.read_snapshot(spark, f"{zones}/raw", ALL_TABLES, run_id)
    return _load_from(spark, _bundle_from(spark, frames), wh, zones, RunLog(rid), enforce_gate, as_of, policy)


def incremental_term_load(spark: SparkSession, slice_bundle: Bundle, wh: Warehouse, term_id: str,
                          allow_empty: bool = False, as_of: _dt.date | None = None,
                          policy: Policy = DEFAULT_POLICY) -> RunLog:
    """Upsert all dimensions, replace one term's facts from its slice, rebuild the summary.

    The facts are staged and checked before the first dimension is published,
    so a refused load leaves every table as it was."""
    log = RunLog(snapshots.new_run_id() + f"_{term_id}")
    s = Star(slice_bundle, policy)
    batches = {name: wh.stage(f"{name}-slice", batch, log.run_id) for name, batch in fact_batches(s).items()}
    for name, batch in batches.items():
        missing_terms(name, batch, [term_id], allow_empty)
    load_dimensions(wh, dimension_batches(s), as_of or _dt.date.today(), log)
    load_facts(wh, batches, log, replace_terms=[term_id], allow_empty=allow_empty)
    store_rejects(wh, slice_bundle, log, policy)
    rebuild_summary(wh, policy)
    log.metric("run_status", "success", 1)
    store_metrics(wh, log)
    return log


def weekly_refresh(wh: Warehouse, source_students: DataFrame, as_of: _dt.date, star: Star,
                   policy: Policy = DEFAULT_POLICY) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sync status into new versions, re-key facts, rebuild and validate the summary, report.

    Returns (weekly KPIs, validation rows, hardest courses), each as stored in
    its table: weekly_kpis, weekly_validation and hardest_courses."""
    dim = merge.sync_status(wh.read("dim_student"), source_students, as_of)
    dim = wh.publish("dim_student", dim)
    rekey_facts(wh, dim, tag=f"sync-{as_of.isoformat()}")
    sm = rebuild_summary(wh, policy)
    checks = quality.validate_warehouse(sm, policy)
    statuses = dim.filter(F.col("is_current")).select("student_id", "status")
    grades = wh.read("fact_grade")
    kpis = reports.weekly_kpis(star, summary=sm, statuses=statuses, grade_facts=grades)
    return (wh.publish("weekly_kpis", kpis), wh.publish("weekly_validation", checks),
            wh.publish("hardest_courses", reports.hardest_courses(star, grade_facts=grades)))


def rekey_facts(wh: Warehouse, dim: DataFrame, tag: str) -> None:
    """Move every fact of a closed student version onto the student's current version.

    Only terms that hold such facts are written again."""
    moves = materialize(merge.key_moves(dim), "key-moves")
    for name in FACT_TABLES:
        if not wh.exists(name):
            continue
        facts = wh.read(name)
        held = facts.join(moves, facts["student_key"] == moves["old_key"], "left_semi").select("term_id").distinct()
        terms = [r[0] for r in held.collect()]
        if terms:
            wh.replace_partitions(name, wh.stage(name, merge.rekey(facts.filter(F.col("term_id").isin(terms)), moves), tag))


def rekey_summary(wh: Warehouse, dim: DataFrame) -> DataFrame:
    """The same for the stored summary, where no rebuild follows."""
    return wh.publish("student_summary", merge.rekey(wh.read("student_summary"), merge.key_moves(dim)))
