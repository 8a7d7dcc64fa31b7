"""Jobs over the raw sample table: cleaning, entity resolution, phase tagging,
the ingest job, counter ranges, dashboard panels and alert evaluation.

Every job takes a session and the folder holding the tables and returns a
DataFrame; the ingest job also writes its outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corelens.functions.values import (
    AMF_SESSIONS, CPU_SECONDS, HPA_CURRENT, REG_FAILURES, REG_REQUESTS, is_finite, parse_value)
from corelens.operators import alerts, audit, catalogue, cleaning, counters, selection
from corelens.operators.phases import clean_phase_log as phase_intervals_of, first_breach as first_breach_of, tag_phase
from corelens.session import ensure_utc, scratch_path
from corelens.sources.tables import read_table


def raw_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, "metric_samples")


def finite_samples(spark: SparkSession, base_dir: str,
                   metrics: list[str] | None = None) -> DataFrame:
    return cleaning.finite_series_samples(raw_samples(spark, base_dir), metrics)


def with_bounds(spark: SparkSession, base_dir: str, metrics: list[str] | None,
                step_s: int = 15) -> tuple[DataFrame, DataFrame]:
    """Finite samples of ``metrics`` and the site tick range over all finite samples.

    The range is a min/max per site, which repeats cannot change, so it is a
    partial aggregate straight off the scan; only the chosen metrics pay for
    deduplication.
    """
    return finite_samples(spark, base_dir, metrics), site_bounds(spark, base_dir, step_s)


def site_bounds(spark: SparkSession, base_dir: str, step_s: int = 15) -> DataFrame:
    raw = raw_samples(spark, base_dir).select("site", "ts", parse_value("value").alias("value"))
    return counters.site_tick_bounds(raw.filter(is_finite("value")), step_s)


def select_series(spark: SparkSession, base_dir: str, metric_name: str = CPU_SECONDS,
                  matchers: list[tuple[str, str, str]] = (("namespace", "=", "core"), ("pod", "=~", "upf-.*")),
                  start: str | None = None, end: str | None = None) -> DataFrame:
    """Raw samples of one metric by label matchers and time range; by default CPU of the data plane."""
    return selection.select_series(raw_samples(spark, base_dir), metric_name, matchers, start, end).select(
        "ts", "site", "metric_name", "namespace", "pod", "exported_pod", "instance", "value")


def clean_samples(spark: SparkSession, base_dir: str, drop_inf: bool = False) -> DataFrame:
    return cleaning.clean_samples(raw_samples(spark, base_dir), drop_inf)


def resolve_entity(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.resolve_entity(raw_samples(spark, base_dir))


def clean_phase_log(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return phase_intervals_of(read_table(spark, base_dir, "phase_log"))


def tag_load_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw sample row with the load phase in force at its time."""
    rows = raw_samples(spark, base_dir).select("ts", "site", "metric_name", "pod", "value")
    return tag_phase(rows, clean_phase_log(spark, base_dir)).select(
        "ts", "site", "metric_name", "pod", "value", "load_phase")


def find_gaps(spark: SparkSession, base_dir: str, max_gap_s: float = 30.0) -> DataFrame:
    return audit.find_gaps(finite_samples(spark, base_dir), max_gap_s)


def ingest_metric_samples(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          dates: tuple[str, str] | None = None) -> DataFrame:
    """Parse, resolve, tag, deduplicate and write the clean sample table.

    Writes ``clean`` partitioned by metric_name and date, ``quarantine`` with
    the reason of each unusable row and ``gaps`` (the scrape-gap audit, by the
    date of each gap's end) under ``out_dir``.  ``dates`` (inclusive ISO bounds) limits a rerun to those
    days; with dynamic partition overwrite only their partitions are replaced.  The gap audit is taken
    anew from the whole clean table, as gaps and their ranks reach across days.
    Returns the clean table as read back from storage.
    """
    out_dir = out_dir or scratch_path(spark, "metric_ingest")
    raw = raw_samples(spark, base_dir)
    if dates:
        raw = raw.filter(F.to_date("ts").between(F.lit(dates[0]).cast("date"),
                                                 F.lit(dates[1]).cast("date")))
    good, bad = cleaning.split_quarantine(raw)
    tagged = tag_phase(good, clean_phase_log(spark, base_dir)).withColumn("date", F.to_date("ts"))
    clean = tagged.select("ts", "site", "metric_name", "entity", "namespace", "value",
                          "load_phase", "date")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    cleaning.by_output_file(clean, raw).drop("_part", "_file").write.mode("overwrite").partitionBy("metric_name", "date").parquet(f"{out_dir}/clean")
    (bad.withColumn("date", F.to_date("ts"))
     .write.mode("overwrite").partitionBy("date").parquet(f"{out_dir}/quarantine"))
    table = spark.read.parquet(f"{out_dir}/clean")
    (audit.find_gaps(table).withColumn("date", F.to_date("gap_end"))
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date").parquet(f"{out_dir}/gaps"))
    return table.select("ts", "site", "metric_name", "entity", "namespace", "value",
                        "load_phase", "date")


def export_metric_catalogue(spark: SparkSession, base_dir: str, out_dir: str | None = None, step_s: int = 15,
                            start: str | None = None, end: str | None = None) -> DataFrame:
    """Evaluate the metric catalogue on a regular grid, tag load phases and write one output per metric.

    Writes ``metrics`` with a folder per metric that has rows, sorted by time and pod inside
    each file, and ``gaps``, where exported series pause for over 30 s.  ``start`` and
    ``end`` (both included) bound the grid.  Returns the exported rows as read back.
    """
    out_dir = out_dir or scratch_path(spark, "metric_catalogue")
    samples, bounds = with_bounds(spark, base_dir, catalogue.SOURCES, step_s)
    values = catalogue.evaluate(samples, counters.clip_ticks(bounds, step_s, start, end), step_s)
    rows = tag_phase(values, clean_phase_log(spark, base_dir), ts_col="timestamp").select(*catalogue.COLUMNS)
    catalogue.write_by_metric(rows, f"{out_dir}/metrics")
    table = spark.read.schema(rows.schema).parquet(f"{out_dir}/metrics")
    series = table.select("site", "metric_name", F.col("pod_name").alias("entity"), F.col("timestamp").alias("ts"))
    audit.find_gaps(series).write.mode("overwrite").parquet(f"{out_dir}/gaps")
    return table.select(*catalogue.COLUMNS)


def counter_increase(spark: SparkSession, base_dir: str, metric_name: str = CPU_SECONDS,
                     range_s: float = 300, step_s: int = 15) -> DataFrame:
    samples, bounds = with_bounds(spark, base_dir, [metric_name], step_s)
    return counters.counter_increase(samples, bounds, range_s, step_s)


def counter_rate(spark: SparkSession, base_dir: str, metric_name: str = CPU_SECONDS,
                 range_s: float = 60, step_s: int = 15) -> DataFrame:
    samples, bounds = with_bounds(spark, base_dir, [metric_name], step_s)
    return counters.counter_rate(samples, bounds, range_s, step_s)


def site_cpu_cores(spark: SparkSession, base_dir: str) -> DataFrame:
    samples, bounds = with_bounds(spark, base_dir, [CPU_SECONDS], 15)
    return alerts.site_cpu_cores(samples, bounds)


def count_changes(spark: SparkSession, base_dir: str, metric_name: str = HPA_CURRENT,
                  range_s: float = 60, step_s: int = 15) -> DataFrame:
    samples, bounds = with_bounds(spark, base_dir, [metric_name], step_s)
    return counters.count_changes(samples, bounds, range_s, step_s).select(
        "site", "entity", "tick", "changes", "changed")


def sample_on_grid(spark: SparkSession, base_dir: str, lookback_s: float = 300,
                   step_s: int = 15) -> DataFrame:
    samples, bounds = with_bounds(spark, base_dir, None, step_s)
    return counters.sample_on_grid(samples, bounds, lookback_s, step_s)


def registration_success_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    samples, bounds = with_bounds(spark, base_dir, [REG_REQUESTS, REG_FAILURES], 15)
    return alerts.registration_success_rate(samples, bounds)


def replicas_at_max(spark: SparkSession, base_dir: str) -> DataFrame:
    samples, bounds = with_bounds(spark, base_dir, None, 15)
    return alerts.replicas_at_max(samples, bounds)


def latest_and_peak(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Dashboard panel values; ``as_of`` defaults to the latest sample time of the table."""
    if as_of is None:
        # One scalar from a partial aggregate of the scan.
        as_of = raw_samples(spark, base_dir).agg(F.max("ts")).first()[0]
    return alerts.latest_and_peak(finite_samples(spark, base_dir),
                                  F.lit(as_of).cast("timestamp"))


def alert_bounds(spark: SparkSession, base_dir: str) -> tuple[DataFrame, dict[int, DataFrame]]:
    """Finite samples and the tick ranges of both evaluation steps, from one
    first/last-time aggregate per site."""
    raw = raw_samples(spark, base_dir).select("site", "ts", parse_value("value").alias("value"))
    time_range = counters.site_time_range(raw.filter(is_finite("value")))
    return finite_samples(spark, base_dir), {15: counters.ticks_of_range(time_range, 15),
                                             30: counters.ticks_of_range(time_range, 30)}


def held_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert episodes of all rules over the whole history."""
    samples, bounds = alert_bounds(spark, base_dir)
    return alerts.alert_episodes(alerts.alert_conditions(samples, bounds), bounds)


def fault_alert_coverage(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                         grace_s: int = 300) -> DataFrame:
    """Per injected fault, the fired alerts that answered it and how soon.

    Writes the fired alerts that answer no fault to ``unanswered`` under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "fault_alert_coverage")
    faults = read_table(spark, base_dir, "fault_intervals")
    alerts.answering_alerts(held_alerts(spark, base_dir), faults, grace_s).write.mode("overwrite").parquet(f"{out_dir}/answers")
    answers = spark.read.parquet(f"{out_dir}/answers")
    answers.filter("fault_id is null").drop("fault_id").write.mode("overwrite").parquet(f"{out_dir}/unanswered")
    return alerts.fault_coverage(answers, faults)


def group_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.group_notifications(held_alerts(spark, base_dir))


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit.dataset_profile(finite_samples(spark, base_dir),
                                 read_table(spark, base_dir, "fault_intervals"))


def ue_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Device-count samples (amf sessions) of every site."""
    return finite_samples(spark, base_dir, [AMF_SESSIONS])


def first_breach(spark: SparkSession, base_dir: str, phase: str = "C_high") -> DataFrame:
    """Per site, when the replica count first left 1 during the high-load phase."""
    return first_breach_of(clean_phase_log(spark, base_dir), phase)
