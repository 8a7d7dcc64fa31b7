"""Declared schemas and readers for the telemetry tables.

Every read declares its schema, so a malformed or drifting file fails at the
scan instead of producing inferred types further down a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from corelens.session import spread_shuffles

S, TS, L, I, D = T.StringType(), T.TimestampType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "metric_samples": _schema(
        ("ts", TS), ("site", S), ("metric_name", S), ("pod", S), ("exported_pod", S),
        ("instance", S), ("namespace", S), ("value", S), ("scraped_at", TS)),
    "phase_log": _schema(
        ("entry_id", L), ("site", S), ("ts", TS), ("load_phase", S), ("parallel_streams", I),
        ("bandwidth_mbps", S), ("upf_replicas", S), ("note", S)),
    "snapshots": _schema(
        ("snapshot_id", L), ("run_id", L), ("site", S), ("scenario", S), ("ts", TS),
        ("phase", S), ("ue_count", I), ("cpu_upf_pct", D), ("upf_replicas", D),
        ("pod_restarts", D), ("lat_p50_ms", D), ("lat_p95_ms", D), ("lat_p99_ms", D)),
    "scale_events": _schema(
        ("event_id", L), ("run_id", L), ("site", S), ("ts", TS), ("phase", S),
        ("from_replicas", I), ("to_replicas", I), ("event", S)),
    "spike_schedule": _schema(
        ("spike_id", L), ("run_id", L), ("site", S), ("rep", I), ("spike_start_ts", TS),
        ("duration_s", I), ("peak_ue", I)),
    "probe_logs": _schema(
        ("probe_id", L), ("run_id", L), ("site", S), ("ts", TS), ("target", S), ("output", S)),
    "range_responses": _schema(
        ("response_id", L), ("site", S), ("query", S), ("query_kind", S),
        ("fetched_at", TS), ("body", S)),
    "iperf_reports": _schema(
        ("report_id", L), ("site", S), ("ts", TS), ("parallel_streams", I), ("body", S)),
    "fault_intervals": _schema(
        ("fault_id", L), ("site", S), ("target_pod", S), ("kind", S),
        ("start_ts", TS), ("end_ts", TS)),
    "site_plans": _schema(
        ("site", S), ("region", S), ("base_nodes", I), ("fixed_replicas", I),
        ("capex_usd", D), ("maintenance_rate", D), ("refresh_year", I), ("migration_usd", D)),
    "price_list": _schema(
        ("region", S), ("component", S), ("unit_price_usd", D), ("monthly_quantity", D),
        ("unit", S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    spread_shuffles(spark, table_path(base_dir, name))
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
