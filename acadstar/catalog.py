"""Named jobs over a directory of raw tables.

Each function takes a SparkSession and the directory holding the raw tables
(`<dir>/<table>.parquet`) and returns a lazy DataFrame. They are the entry
points a scheduler or notebook calls; the operators they compose live in
`acadstar.operators`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acadstar.operators import (
    audit, conform, dedup, facts, faults, quality, reports, retention, rules, severity, summary, transcript,
)
from acadstar.operators.star import Star
from acadstar.policy import DEFAULT_POLICY
from acadstar.sources.tables import Bundle, load_bundle

_BUNDLES: dict[tuple[str, str], Bundle] = {}


def bundle(spark: SparkSession, base_dir: str) -> Bundle:
    """The raw bundle of a directory, shared by the jobs of one application."""
    key = (spark.sparkContext.applicationId, base_dir)
    if key not in _BUNDLES:
        _BUNDLES[key] = load_bundle(spark, base_dir)
    return _BUNDLES[key]


def star(spark: SparkSession, base_dir: str) -> Star:
    return Star(bundle(spark, base_dir), DEFAULT_POLICY)


# ------------------------------------------------------------------ conforming

def grade_scale(spark, base_dir) -> DataFrame:
    return conform.grade_scale(bundle(spark, base_dir)["grade"])


def conform_grades(spark, base_dir) -> DataFrame:
    b = bundle(spark, base_dir)
    return conform.conform_grades(b["grade"], b["enrollment"])


def conform_term(spark, base_dir) -> DataFrame:
    return conform.conform_term(bundle(spark, base_dir)["term"])


def conform_instructor(spark, base_dir) -> DataFrame:
    return conform.conform_instructor(bundle(spark, base_dir))


def conform_course(spark, base_dir) -> DataFrame:
    return conform.conform_course(bundle(spark, base_dir))


def conform_student(spark, base_dir) -> DataFrame:
    return conform.conform_student(bundle(spark, base_dir))


def conform_enrollments(spark, base_dir) -> DataFrame:
    return conform.conform_enrollments(bundle(spark, base_dir)["enrollment"])


def conform_conduct(spark, base_dir) -> DataFrame:
    return conform.conform_conduct(bundle(spark, base_dir)["conduct"])


def conform_finance(spark, base_dir) -> DataFrame:
    return conform.conform_finance(bundle(spark, base_dir)["finance"])


def dedup_by_order(spark, base_dir) -> DataFrame:
    return dedup.dedup_by_order(bundle(spark, base_dir)["conduct"])


def resolve_surrogate_keys(spark, base_dir) -> DataFrame:
    b = bundle(spark, base_dir)
    return facts.resolve_surrogate_keys(conform.conform_conduct(b["conduct"]), b).select(
        "student_id", "term_id", "reason")


# ------------------------------------------------------------------ summary

def best_attempt(spark, base_dir) -> DataFrame:
    return summary.best_attempt(star(spark, base_dir).grade_facts)


def cumulative_gpa(spark, base_dir) -> DataFrame:
    s = star(spark, base_dir)
    return summary.cumulative_gpa(s.grade_facts, s.terms)


def attempt_history(spark, base_dir) -> DataFrame:
    s = star(spark, base_dir)
    return summary.attempt_history(s.grade_facts, s.terms)


def conduct_rollup(spark, base_dir) -> DataFrame:
    s = star(spark, base_dir)
    return summary.conduct_rollup(s.conduct_facts, s.terms)


def debt_rollup(spark, base_dir) -> DataFrame:
    return summary.debt_rollup(star(spark, base_dir).finance_facts)


def program_credits(spark, base_dir) -> DataFrame:
    return star(spark, base_dir).stages.program


def degree_class(spark, base_dir) -> DataFrame:
    return star(spark, base_dir).stages.degree


def student_summary(spark, base_dir) -> DataFrame:
    return star(spark, base_dir).summary


# ------------------------------------------------------------------ reports

def student_performance(spark, base_dir) -> DataFrame:
    return reports.student_performance(star(spark, base_dir))


def student_transcript(spark, base_dir) -> DataFrame:
    return transcript.student_transcript(star(spark, base_dir))


def at_risk_students(spark, base_dir) -> DataFrame:
    return reports.at_risk_students(star(spark, base_dir))


def course_statistics(spark, base_dir) -> DataFrame:
    return reports.course_statistics(star(spark, base_dir))


def cohort_summary(spark, base_dir) -> DataFrame:
    return reports.cohort_summary(star(spark, base_dir))


def cohort_retention(spark, base_dir) -> DataFrame:
    return retention.cohort_retention(star(spark, base_dir))


def grading_severity(spark, base_dir) -> DataFrame:
    return severity.grading_severity(star(spark, base_dir))


def term_performance(spark, base_dir) -> DataFrame:
    return reports.term_performance(star(spark, base_dir))


def combined_risk(spark, base_dir) -> DataFrame:
    return reports.combined_risk(star(spark, base_dir))


def scholarship_eligibility(spark, base_dir) -> DataFrame:
    return reports.scholarship_eligibility(star(spark, base_dir))


def finance_vs_academics(spark, base_dir) -> DataFrame:
    return reports.finance_vs_academics(star(spark, base_dir))


def term_gpa(spark, base_dir) -> DataFrame:
    return reports.term_gpa(star(spark, base_dir))


def warning_trend(spark, base_dir) -> DataFrame:
    return reports.warning_trend(star(spark, base_dir))


def degree_downgrades(spark, base_dir) -> DataFrame:
    return reports.degree_downgrades(star(spark, base_dir))


def warning_followup(spark, base_dir) -> DataFrame:
    return reports.warning_followup(star(spark, base_dir))


def weekly_kpis(spark, base_dir) -> DataFrame:
    return reports.weekly_kpis(star(spark, base_dir))


def hardest_courses(spark, base_dir) -> DataFrame:
    return reports.hardest_courses(star(spark, base_dir))


# ------------------------------------------------------------------ quality

def _raw_tables(spark, base_dir) -> dict:
    b = bundle(spark, base_dir)
    return {n: b[n] for n in ("student", "grade", "conduct", "finance", "registrar_summary")}


def _rule_results(spark, base_dir) -> DataFrame:
    return quality.run_rules(_raw_tables(spark, base_dir), quality.default_suites())


def expect_row_count(spark, base_dir) -> DataFrame:
    return quality.expect_row_count(_rule_results(spark, base_dir))


def expect_not_null(spark, base_dir) -> DataFrame:
    return quality.expect_not_null(_rule_results(spark, base_dir))


def expect_between(spark, base_dir) -> DataFrame:
    return quality.expect_between(_rule_results(spark, base_dir))


def expect_in_set(spark, base_dir) -> DataFrame:
    return quality.expect_in_set(_rule_results(spark, base_dir))


def expect_regex(spark, base_dir) -> DataFrame:
    return quality.expect_regex(_rule_results(spark, base_dir))


def expect_unique(spark, base_dir) -> DataFrame:
    return quality.expect_unique(_rule_results(spark, base_dir))


def expect_columns(spark, base_dir) -> DataFrame:
    return quality.expect_columns(_raw_tables(spark, base_dir), quality.default_suites())


def run_suite(spark, base_dir) -> DataFrame:
    return quality.suite_summary(_rule_results(spark, base_dir))


def validate_registrar_summary(spark, base_dir) -> DataFrame:
    return quality.registrar_summary_checks(bundle(spark, base_dir)["registrar_summary"])


def quality_gate(spark, base_dir) -> DataFrame:
    return quality.quality_gate(_raw_tables(spark, base_dir))


def validate_warehouse(spark, base_dir) -> DataFrame:
    return quality.validate_warehouse(star(spark, base_dir).summary)


def inject_faults(spark, base_dir) -> DataFrame:
    """The log of faults planted in copies of the student, grade, conduct and finance tables."""
    return faults.inject_faults(bundle(spark, base_dir))[1]


def detection_scorecard(spark, base_dir) -> DataFrame:
    """How many planted faults of each kind the rules caught, conforming undid, or nothing noticed."""
    clean = bundle(spark, base_dir)
    return faults.detection_scorecard(faults.follow_faults(clean, *faults.inject_faults(clean)))


# ------------------------------------------------------------------ audits

def audit_orphan_students(spark, base_dir) -> DataFrame:
    return audit.audit_orphan_students(bundle(spark, base_dir))


def audit_unenrolled_terms(spark, base_dir) -> DataFrame:
    return audit.audit_unenrolled_terms(bundle(spark, base_dir))


def audit_post_dropout(spark, base_dir) -> DataFrame:
    return audit.audit_post_dropout(bundle(spark, base_dir))


def audit_finance(spark, base_dir) -> DataFrame:
    return audit.audit_finance(bundle(spark, base_dir))


def audit_conduct(spark, base_dir) -> DataFrame:
    return audit.audit_conduct(bundle(spark, base_dir))


def audit_feed_counts(spark, base_dir) -> DataFrame:
    return audit.audit_feed_counts(bundle(spark, base_dir))


def audit_id_format(spark, base_dir) -> DataFrame:
    return audit.audit_id_format(bundle(spark, base_dir))


def audit_gpa_by_status(spark, base_dir) -> DataFrame:
    return audit.audit_gpa_by_status(bundle(spark, base_dir))


def audit_duplicates(spark, base_dir) -> DataFrame:
    return audit.audit_duplicates(bundle(spark, base_dir))


def audit_grade_values(spark, base_dir) -> DataFrame:
    return audit.audit_grade_values(bundle(spark, base_dir))


def audit_report(spark, base_dir) -> DataFrame:
    return audit.audit_report(bundle(spark, base_dir))


def audit_constraints(spark, base_dir) -> DataFrame:
    return audit.audit_constraints(bundle(spark, base_dir))


# ------------------------------------------------------------------ academic and billing rules

def scholarship_allocation(spark, base_dir) -> DataFrame:
    return rules.scholarship_allocation(star(spark, base_dir))


def running_standing(spark, base_dir) -> DataFrame:
    return rules.running_standing(star(spark, base_dir))


def retake_backlog(spark, base_dir) -> DataFrame:
    return rules.retake_backlog(star(spark, base_dir))


def tuition_billing(spark, base_dir) -> DataFrame:
    return rules.tuition_billing(star(spark, base_dir))


def rebuild_registrar_summary(spark, base_dir) -> DataFrame:
    return rules.rebuild_registrar_summary(star(spark, base_dir))


def registrar_reconcile(spark, base_dir) -> DataFrame:
    return rules.registrar_reconcile(star(spark, base_dir))


# ------------------------------------------------------------------ warehouse jobs

SNAPSHOT_RUN_ID = "2025-06-01_02-00"


def _fresh_warehouse(spark, purpose: str):
    from acadstar.plans.warehouse import Warehouse
    from acadstar.session import run_dir
    root = run_dir(spark, purpose)
    return Warehouse(spark, f"{root}/warehouse"), f"{root}/zones"


def full_load(spark, base_dir) -> DataFrame:
    """Daily full run into an empty warehouse, gate recorded but not enforced; per-table row counts."""
    from acadstar.plans import jobs
    wh, zones = _fresh_warehouse(spark, "full-load")
    jobs.full_load(spark, bundle(spark, base_dir), wh, zones, enforce_gate=False)
    return wh.counts()


def resume_from_snapshot(spark, base_dir) -> DataFrame:
    """A full run stopped after its raw snapshot, resumed from the latest snapshot; per-table row counts."""
    from acadstar.plans import jobs
    wh, zones = _fresh_warehouse(spark, "resume")
    jobs.full_load(spark, bundle(spark, base_dir), wh, zones, run_id=SNAPSHOT_RUN_ID, stop_after_snapshot=True)
    jobs.resume_from_snapshot(spark, wh, zones, enforce_gate=False)
    return wh.counts()


def snapshot_roundtrip(spark, base_dir) -> DataFrame:
    """Write the raw bundle under a run id and read every table back; per-table equality report."""
    from acadstar.session import run_dir
    from acadstar.sources import snapshots
    from acadstar.sources.tables import ALL_TABLES
    zone = f"{run_dir(spark, 'snapshot')}/raw"
    b = bundle(spark, base_dir)
    frames = {n: b[n] for n in ALL_TABLES}
    snapshots.write_snapshot(frames, zone, SNAPSHOT_RUN_ID)
    _, back = snapshots.read_snapshot(spark, zone, ALL_TABLES, SNAPSHOT_RUN_ID)
    return snapshots.roundtrip_report(frames, back)


def _loaded(spark, base_dir, names: tuple[str, ...], loads: int = 1):
    """A fresh warehouse after loading the named fact tables, as often as `loads` says."""
    from acadstar.plans import jobs
    wh, _ = _fresh_warehouse(spark, "facts")
    s = star(spark, base_dir)
    log = jobs.RunLog("facts")
    jobs.load_dimensions(wh, jobs.dimension_batches(s), date(2025, 6, 1), log)
    for _ in range(loads):
        batches = jobs.fact_batches(s)
        jobs.load_facts(wh, {name: batches[name] for name in names}, log)
    return wh


def load_rejects(spark, base_dir) -> DataFrame:
    """Load the four fact tables into an empty warehouse; the rows refused, as its reject table keeps them."""
    from acadstar.plans import jobs
    wh, _ = _fresh_warehouse(spark, "load-rejects")
    s = star(spark, base_dir)
    log = jobs.RunLog("load-rejects")
    jobs.load_dimensions(wh, jobs.dimension_batches(s), date(2025, 6, 1), log)
    jobs.load_facts(wh, jobs.fact_batches(s), log)
    return jobs.store_rejects(wh, s.b, log)


def recover_rejects(spark, base_dir) -> DataFrame:
    """Load the feeds as given, then with mended term codes; the conduct and finance facts won back."""
    from acadstar.plans import jobs, recovery
    wh = _loaded(spark, base_dir, ("fact_conduct", "fact_finance"))
    return recovery.recover_rejects(wh, bundle(spark, base_dir), jobs.RunLog("recovery"))


def upsert_fact_conduct(spark, base_dir) -> DataFrame:
    """The conduct fact table after loading the same feed twice (the second load changes nothing)."""
    return _loaded(spark, base_dir, ("fact_conduct",), loads=2).read("fact_conduct").select(
        "student_id", "term_id", "conduct_score", "conduct_label", "scholarship_type", "scholarship_amount",
        "discipline_type", "discipline_reason", "has_scholarship", "disciplined")


def upsert_fact_finance(spark, base_dir) -> DataFrame:
    """The finance fact table after loading the same records twice."""
    return _loaded(spark, base_dir, ("fact_finance",), loads=2).read("fact_finance").select(
        "student_id", "term_id", "amount_due", "amount_paid", "balance", "has_waiver", "waiver_reason",
        "waiver_amount", "last_payment_date", "has_balance")


def export_term_files(spark, base_dir) -> DataFrame:
    """Write the loaded conduct and finance facts as per-term files, and files of all terms; one row per file."""
    from acadstar.session import run_dir
    from acadstar.sources import term_files
    wh = _loaded(spark, base_dir, ("fact_conduct", "fact_finance"))
    return term_files.export_term_files(wh.read("fact_conduct"), wh.read("fact_finance"), run_dir(spark, "term-files")).drop("file_name")


# ------------------------------------------------------------------ extraction

SLICE_TERM = "HK2-2024-25"


def extract_term_slice(spark, base_dir) -> DataFrame:
    """Row counts of one term's slice: reference tables, that term's enrollments and grades, its feed files."""
    from acadstar.sources import registrar
    return registrar.slice_counts(registrar.extract_term_slice(bundle(spark, base_dir), SLICE_TERM))


def read_registrar_tables(spark, base_dir) -> DataFrame:
    """Full scan of the ten registrar tables from their exports; row count per table."""
    from acadstar.sources import registrar
    return registrar.slice_counts(registrar.read_registrar_tables(spark, base_dir))


def read_finance_api(spark, base_dir) -> DataFrame:
    """Finance records per term from the portal's recorded answers, or from the term's file."""
    from acadstar.sources import feeds
    from acadstar.sources.tables import table_path
    answers = spark.read.parquet(table_path(base_dir, "finance_response"))
    return feeds.finance_answers(answers, bundle(spark, base_dir)["finance"])


# ------------------------------------------------------------------ monitoring

def metric_alerts(spark, base_dir) -> DataFrame:
    """Runs of 'error' samples above 100 held for at least 60 seconds, per label, over the events table."""
    from acadstar.operators.monitoring import AlertRule, events_as_samples
    from acadstar.operators.monitoring import metric_alerts as alerts
    from acadstar.sources.tables import table_path
    events = spark.read.parquet(table_path(base_dir, "events"))
    return alerts(events_as_samples(events), AlertRule("error", ">", 100.0, 60))


def run_metrics(spark, base_dir) -> DataFrame:
    """Metrics of one extraction and gate run: rows extracted per table, rules per suite, status."""
    import datetime as _dt
    b = bundle(spark, base_dir)
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    run_id = now.strftime("%Y-%m-%d_%H-%M")
    counts = None
    for t in ("student", "enrollment", "grade", "conduct", "finance"):
        c = b[t].agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit("rows_extracted").alias("metric"), F.lit(t).alias("label"), "value")
        counts = c if counts is None else counts.unionByName(c)
    gate = quality.quality_gate(_raw_tables(spark, base_dir))
    rules_rows = gate.select(F.inline(F.array(
        F.struct(F.lit("rules_evaluated").alias("metric"), F.col("suite").alias("label"),
                 F.col("evaluated").cast("double").alias("value")),
        F.struct(F.lit("rules_passed").alias("metric"), F.col("suite").alias("label"),
                 F.col("passed").cast("double").alias("value")),
        F.struct(F.lit("rules_failed").alias("metric"), F.col("suite").alias("label"),
                 F.col("failed").cast("double").alias("value")))))
    status = gate.filter(F.col("suite") == "all").select(
        F.lit("run_status").alias("metric"), F.col("status").alias("label"), F.lit(1.0).alias("value"))
    return counts.unionByName(rules_rows).unionByName(status).select(
        F.lit(run_id).alias("run_id"), F.lit(now).cast("timestamp_ntz").alias("ts"), "metric", "label", "value")
