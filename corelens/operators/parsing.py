"""Parsers for saved text payloads: metric-query JSON bodies, ping output and
throughput-test reports.  All parsing is JVM-side (``from_json``, regular
expressions), so malformed payloads become NULLs instead of task failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corelens.functions.values import parse_value

_SERIES = T.StructType([
    T.StructField("metric", T.MapType(T.StringType(), T.StringType())),
    T.StructField("values", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("value", T.ArrayType(T.StringType())),
])
QUERY_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("data", T.StructType([
        T.StructField("resultType", T.StringType()),
        T.StructField("result", T.ArrayType(_SERIES)),
    ])),
])

# Identity labels of a series, in order of preference.
IDENTITY_LABELS = ["pod", "exported_pod", "instance"]

# Matches the number after each "time=" of a ping reply line.
RTT_PATTERN = r"time=([0-9]+(?:\.[0-9]+)?)"


def parse_query_body(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_body", F.from_json("body", QUERY_BODY, {"mode": "PERMISSIVE"}))


def _series_entity(metric: F.Column) -> F.Column:
    return F.coalesce(*[metric.getItem(k) for k in IDENTITY_LABELS], F.lit("unknown"))


def flatten_range_results(responses: DataFrame) -> DataFrame:
    """One row per sample pair of every series of successful range bodies."""
    ok = (parse_query_body(responses.filter(F.col("query_kind") == "range"))
          .filter(F.col("_body.status") == "success"))
    series = ok.select("response_id", "site",
                       F.posexplode("_body.data.result").alias("series_index", "_s"))
    pairs = series.select("response_id", "site", F.col("series_index").cast("int"),
                          _series_entity(F.col("_s.metric")).alias("entity"),
                          F.explode("_s.values").alias("_p"))
    return pairs.select(
        "response_id", "site", "series_index", "entity",
        F.timestamp_micros((F.get("_p", F.lit(0)).try_cast("double") * 1e6).cast("long")).alias("ts"),
        parse_value(F.get("_p", F.lit(1))).alias("value"))


def flatten_instant_results(responses: DataFrame, default: float = 0.0) -> DataFrame:
    """The scalar of each instant body, or ``default`` with ``ok`` false."""
    body = parse_query_body(responses.filter(F.col("query_kind") == "instant"))
    first = F.get("_body.data.result", F.lit(0))
    parsed = parse_value(F.get(first["value"], F.lit(1)))
    usable = ((F.col("_body.status") == "success") & parsed.isNotNull()
              & (F.abs(parsed) < F.lit(float("inf"))))
    return body.select(
        "response_id", "site", "fetched_at",
        F.when(usable, parsed).otherwise(F.lit(float(default))).alias("value"),
        F.coalesce(usable, F.lit(False)).alias("ok"))


def extract_probe_rtts(probes: DataFrame) -> DataFrame:
    """Every reply time of each probe in text order; a silent probe keeps one NULL row."""
    found = probes.select("probe_id", "run_id", "site", "ts",
                          F.regexp_extract_all("output", F.lit(RTT_PATTERN), 1).alias("_r"))
    return found.select("probe_id", "run_id", "site", "ts",
                        F.posexplode_outer("_r").alias("_i", "_v")).select(
        "probe_id", "run_id", "site", "ts",
        (F.col("_i") + 1).cast("int").alias("reply_index"),
        F.col("_v").try_cast("double").alias("rtt_ms"))


def latency_percentiles(rtts: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile (linear) of each probe's replies."""
    return rtts.groupBy("probe_id", "run_id", "ts").agg(
        F.count("rtt_ms").alias("n_replies"),
        F.percentile("rtt_ms", 0.5).alias("p50"),
        F.percentile("rtt_ms", 0.95).alias("p95"),
        F.percentile("rtt_ms", 0.99).alias("p99"))


def extract_throughput(reports: DataFrame) -> DataFrame:
    """Received throughput in Mbps, 0.0 with ``failed`` when it cannot be read."""
    bps = F.get_json_object("body", "$.end.sum_received.bits_per_second").try_cast("double")
    usable = bps.isNotNull() & ~F.isnan(bps)
    return reports.select(
        "report_id", "site", "ts", "parallel_streams",
        F.when(usable, F.round(bps / 1e6, 2)).otherwise(F.lit(0.0)).alias("mbps"),
        (~F.coalesce(usable, F.lit(False))).alias("failed"))


def throughput_by_phase(tests: DataFrame) -> DataFrame:
    """Tests, failures, throughput, streams and replicas per site and load phase.

    ``tests`` are rows of ``extract_throughput`` with ``load_phase`` and ``replicas``.
    """
    passed = F.when(~F.col("failed"), F.col("mbps"))
    return tests.groupBy("site", "load_phase").agg(
        F.count("*").alias("n_tests"), F.count_if("failed").alias("n_failed"), F.avg(passed).alias("mean_mbps"),
        F.max(passed).alias("max_mbps"), F.avg("parallel_streams").alias("mean_streams"), F.avg("replicas").alias("mean_replicas"))
