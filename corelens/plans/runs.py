"""Jobs over scenario runs and saved payloads: snapshot ingest, run summaries,
autoscaler reactions, probe latency and throughput reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corelens.functions.values import HPA_CURRENT, is_finite, parse_value
from corelens.operators import counters, live, parsing, runs
from corelens.operators.cleaning import finite_series_samples
from corelens.operators.phases import clean_phase_log, latest_within, tag_phase
from corelens.session import ensure_utc, scratch_path
from corelens.sources.tables import SCHEMAS, read_table


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, name)


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "snapshots")


def ingest_scenario_runs(spark: SparkSession, base_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Validate snapshots; write rejects with their violated fields and the
    clean run table partitioned by scenario; return the clean table."""
    out_dir = out_dir or scratch_path(spark, "scenario_runs")
    good, bad = runs.validate_snapshots(snapshots(spark, base_dir))
    bad.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    good.write.mode("overwrite").partitionBy("scenario").parquet(f"{out_dir}/clean")
    cols = [f.name for f in SCHEMAS["snapshots"].fields]
    return spark.read.parquet(f"{out_dir}/clean").select(*cols)


def describe_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.describe_metrics(snapshots(spark, base_dir))


def scenario_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.scenario_scorecard(snapshots(spark, base_dir),
                                   table(spark, base_dir, "scale_events"))


def stability_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.stability_summary(snapshots(spark, base_dir))


def replica_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.replica_shares(snapshots(spark, base_dir))


def change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.change_events(snapshots(spark, base_dir))


def reaction_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.reaction_time(table(spark, base_dir, "spike_schedule"),
                              snapshots(spark, base_dir))


def reaction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.reaction_summary(reaction_time(spark, base_dir))


def phase_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.phase_spans(snapshots(spark, base_dir))


def classify_by_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.classify_by_rule(snapshots(spark, base_dir)).select(
        "snapshot_id", "site", "scenario", "state", "imputed")


def state_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.state_runs(runs.classify_by_rule(snapshots(spark, base_dir)))


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.box_summary(snapshots(spark, base_dir))


def histogram(spark: SparkSession, base_dir: str, bins: int = 30) -> DataFrame:
    return runs.histogram(snapshots(spark, base_dir), bins=bins)


def flatten_range_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.flatten_range_results(table(spark, base_dir, "range_responses"))


def flatten_instant_results(spark: SparkSession, base_dir: str,
                            default: float = 0.0) -> DataFrame:
    return parsing.flatten_instant_results(table(spark, base_dir, "range_responses"), default)


def extract_probe_rtts(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.extract_probe_rtts(table(spark, base_dir, "probe_logs"))


def latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.latency_percentiles(extract_probe_rtts(spark, base_dir))


def extract_throughput(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsing.extract_throughput(table(spark, base_dir, "iperf_reports"))


def throughput_by_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load tests per site and load phase: throughput, failures, streams and data-plane replicas at the time."""
    replicas = (table(spark, base_dir, "metric_samples").filter(F.col("metric_name") == HPA_CURRENT)
                .select("site", "ts", parse_value("value").alias("value")).filter(is_finite("value")))
    tests = latest_within(extract_throughput(spark, base_dir), replicas, 300, "replicas")
    return parsing.throughput_by_phase(tag_phase(tests, clean_phase_log(table(spark, base_dir, "phase_log"))))


def run_event_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshots, autoscaler changes and planned spikes of every run in one order of time."""
    log = runs.run_event_log({
        "snapshot": (snapshots(spark, base_dir), "snapshot_id", "ts"),
        "scale_event": (table(spark, base_dir, "scale_events"), "event_id", "ts"),
        "spike": (table(spark, base_dir, "spike_schedule"), "spike_id", "spike_start_ts")})
    return log.select("run_id", "seq", "source", "source_id", "site", "ts", "elapsed_min", "scenario", "phase", "ue_count",
                      *runs.MEASURES, "from_replicas", "to_replicas", "event", "rep", "duration_s", "peak_ue")


def p99_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-null p99 latency of every snapshot, with scenario and replicas."""
    return (snapshots(spark, base_dir)
            .select("snapshot_id", "scenario", "upf_replicas", F.col("lat_p99_ms").alias("v"))
            .filter(F.col("v").isNotNull()))


def assemble_snapshots(spark: SparkSession, base_dir: str, digits: int = 3) -> DataFrame:
    """Run snapshots rebuilt from raw telemetry every 30 s per site.

    Phase from the phase log, devices from the amf sessions, data-plane CPU
    (percent of a core), replicas and restarts as in the live snapshot view,
    and probe latency percentiles of the last probe of the site in the window.
    Measures are rounded to ``digits``; a measure with no reading stays NULL.
    """
    raw = table(spark, base_dir, "metric_samples")
    samples = finite_series_samples(raw)
    parsed = raw.select("site", "ts", parse_value("value").alias("value"))
    bounds = counters.site_tick_bounds(parsed.filter(is_finite("value")), 15)
    snaps = live.snapshots(samples, bounds, defaults=False)
    devices = live.device_counts(samples).withColumnRenamed("value", "ue_count")
    probes = parsing.latency_percentiles(extract_probe_rtts(spark, base_dir))
    probe_site = table(spark, base_dir, "probe_logs").select("probe_id", "site")
    lat = (probes.join(probe_site, "probe_id")
           .withColumn("window_start", F.timestamp_micros(
               F.floor(F.unix_micros("ts") / 30_000_000).cast("long") * 30_000_000))
           .groupBy("site", "window_start")
           .agg(F.max_by(F.struct("p50", "p95", "p99"), F.struct("ts", "probe_id")).alias("_l")))
    phases = clean_phase_log(table(spark, base_dir, "phase_log"))
    j = (snaps.join(devices, ["site", "window_start"], "left")
         .join(lat, ["site", "window_start"], "left"))
    tagged = tag_phase(j, phases, ts_col="window_start")
    measures = [(F.col("cpu_cores") * 100.0, "cpu_upf_pct"), (F.col("replicas"), "upf_replicas"),
                (F.col("restarts"), "pod_restarts"), (F.col("_l.p50"), "lat_p50_ms"),
                (F.col("_l.p95"), "lat_p95_ms"), (F.col("_l.p99"), "lat_p99_ms")]
    return tagged.select(
        "site", F.col("window_start").alias("ts"), "load_phase", "ue_count",
        *[F.round(c, digits).alias(name) for c, name in measures], "imputed")


def severity_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.severity_bands(snapshots(spark, base_dir))


def scenario_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs.scenario_timeline(snapshots(spark, base_dir))
