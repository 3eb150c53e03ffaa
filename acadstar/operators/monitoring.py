"""Run metrics and metric alerts.

Metric samples are rows (metric, label, ts, value). An alert rule holds when
its condition is true on consecutive samples of one (metric, label) for at
least the hold time, the way a monitoring system's `for:` clause works.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AlertRule:
    metric: str
    op: str            # '>', '>=', '<', '<=', '=='
    threshold: float
    hold_seconds: int


def _cond(value, rule: AlertRule):
    return {">": value > rule.threshold, ">=": value >= rule.threshold, "<": value < rule.threshold,
            "<=": value <= rule.threshold, "==": value == rule.threshold}[rule.op]


def events_as_samples(events: DataFrame) -> DataFrame:
    """The events table read as metric samples: event_type is the metric, user_id the label."""
    return events.select(F.col("event_type").alias("metric"), F.col("user_id").alias("label"), "ts", "value",
                         F.col("event_id").alias("seq"))


def metric_alerts(samples: DataFrame, rule: AlertRule) -> DataFrame:
    """Firing runs of a rule: maximal stretches of consecutive samples meeting its condition
    whose last sample is at least the hold time after the first.

    Runs are found with the gaps-and-islands method: within each (metric,
    label), in (ts, seq) order, a run's rows share row_number() minus the
    running count of breaking samples. Windows are per series, not global."""
    s = samples.filter(F.col("metric") == F.lit(rule.metric)).withColumn(
        "_ok", F.coalesce(_cond(F.col("value"), rule), F.lit(False)))
    w = Window.partitionBy("metric", "label").orderBy("ts", "seq")
    s = s.withColumn("_breaks", F.sum(F.when(~F.col("_ok"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    hold = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(rule.hold_seconds))
    run = ["metric", "label", "_breaks"]
    held = s.filter("_ok").withColumn("run_start", F.min("ts").over(Window.partitionBy(*run)))
    return held.groupBy(*run, "run_start").agg(
        F.min(F.when(F.col("ts") >= F.col("run_start") + hold, F.col("ts"))).alias("fires_at"),
        F.max("ts").alias("run_end"), F.count(F.lit(1)).alias("samples")).filter("fires_at IS NOT NULL").select(
        "metric", "label", "run_start", "fires_at", "run_end", "samples")


def run_metrics_frame(spark, rows) -> DataFrame:
    """Run metrics as a long table (run_id, ts, metric, label, value)."""
    return spark.createDataFrame(rows, "run_id string, ts timestamp_ntz, metric string, label string, value double")
