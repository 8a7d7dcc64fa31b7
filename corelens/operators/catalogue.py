"""The catalogue of exported metrics: named expressions over raw series, on a regular grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corelens.functions.values import AMF_SESSIONS, CPU_SECONDS, GTP_IN, GTP_OUT, HPA_CURRENT, MEMORY_BYTES, RESTARTS
from corelens.operators.counters import counter_rate, sample_on_grid

# Exported name by source metric: grid values, and one-minute rates with their factor.
VALUES = {MEMORY_BYTES: "memory_working_set_bytes", RESTARTS: "container_restarts_total", HPA_CURRENT: "upf_hpa_current_replicas",
          GTP_IN: "upf_gtp_in_packets", GTP_OUT: "upf_gtp_out_packets", AMF_SESSIONS: "amf_ran_ue_count"}
RATES = {CPU_SECONDS: ("cpu_usage_percent", 100.0), GTP_IN: ("upf_gtp_in_pps", 1.0), GTP_OUT: ("upf_gtp_out_pps", 1.0)}
# Sources of which only samples of the core's own namespace count.
CORE_ONLY = [CPU_SECONDS, MEMORY_BYTES, RESTARTS]
SOURCES = sorted({*VALUES, *RATES})
COLUMNS = ["site", "timestamp", "metric_name", "pod_name", "value", "load_phase"]


def _named(names: dict[str, str]) -> F.Column:
    return F.coalesce(*(F.when(F.col("metric_name") == source, F.lit(name)) for source, name in names.items()))


def evaluate(samples: DataFrame, bounds: DataFrame, step_s: int) -> DataFrame:
    """``site, timestamp, metric_name, pod_name, value`` of every catalogue entry at each tick with a value."""
    samples = samples.filter(~F.col("metric_name").isin(CORE_ONLY) | (F.col("namespace") == "core"))
    grid = sample_on_grid(samples.filter(F.col("metric_name").isin(*VALUES)), bounds, 300, step_s)
    rates = counter_rate(samples.filter(F.col("metric_name").isin(*RATES)), bounds, 60, step_s)
    factor = F.when(F.col("metric_name") == CPU_SECONDS, RATES[CPU_SECONDS][1]).otherwise(1.0)
    named = lambda df, names, value: df.select(
        "site", F.col("tick").alias("timestamp"), _named(names).alias("metric_name"), F.col("entity").alias("pod_name"), value.alias("value"))
    return named(grid, VALUES, F.col("value")).unionByName(
        named(rates, {source: name for source, (name, _) in RATES.items()}, F.col("rate") * factor))


def write_by_metric(rows: DataFrame, path: str) -> None:
    """One folder per metric with rows; each file is sorted by time and pod.

    A metric is dealt out by site and day, so a large one becomes several files written by
    several tasks.
    """
    (rows.repartition("metric_name", "site", F.to_date("timestamp"))
     .sortWithinPartitions("metric_name", "timestamp", "pod_name")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("metric_name").parquet(path))
