"""Feature tables: resampling, bounded fills, component pivots and the
aligned per-site feature matrix, plus the row features derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corelens.functions.values import (
    AMF_SESSIONS, COMPONENTS, CPU_SECONDS, GTP_IN, GTP_OUT, HPA_CURRENT, MEMORY_BYTES,
    MICROS, bucket_of, component_of, floor_to, from_micros, micros)
from corelens.operators.counters import counter_rate, site_tick_bounds

CPU_COLUMNS = [f"cpu_{c}" for c in COMPONENTS]
MEM_COLUMNS = [f"mem_{c}" for c in COMPONENTS]
SCALAR_COLUMNS = ["upf_replicas", "gtp_in_pps", "gtp_out_pps", "ran_ue_count"]
FEATURE_COLUMNS = CPU_COLUMNS + MEM_COLUMNS + SCALAR_COLUMNS
CLUSTER_COLUMNS = CPU_COLUMNS + SCALAR_COLUMNS


def resample_series(samples: DataFrame, metric_name: str = AMF_SESSIONS,
                    step_s: int = 60) -> DataFrame:
    """Bucket means per (site, entity), every bucket from first to last present.

    Columns: site, entity, bucket, value (NULL when empty), n.
    """
    step_us = step_s * MICROS
    sel = samples.filter(F.col("metric_name") == metric_name)
    means = (sel.withColumn("_b", floor_to(micros("ts"), step_us))
             .groupBy("site", "entity", "_b")
             .agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")))
    spine = (means.groupBy("site", "entity").agg(F.min("_b").alias("lo"), F.max("_b").alias("hi"))
             .select("site", "entity",
                     F.explode(F.sequence("lo", "hi", F.lit(step_us))).alias("_b")))
    return (spine.join(means, ["site", "entity", "_b"], "left")
            .select("site", "entity", from_micros("_b").alias("bucket"), "value",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def fill_forward_column(col: str, keys: list[str], order: str, limit: int) -> F.Column:
    """Last non-null value among the current and ``limit`` previous rows."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(-limit, 0)
    return F.last(col, ignorenulls=True).over(w)


def fill_forward(resampled: DataFrame, limit: int = 5, keys: list[str] | None = None,
                 order: str = "bucket", value: str = "value") -> DataFrame:
    keys = keys or ["site", "entity"]
    filled = fill_forward_column(value, keys, order, limit)
    return resampled.select(*keys, order, F.coalesce(F.col(value), filled).alias(value),
                            (F.col(value).isNull() & filled.isNotNull()).alias("filled"))


def nested_bucket_means(df: DataFrame, feature: F.Column, value: F.Column,
                        time_us: str, step_us: int) -> DataFrame:
    """Mean per (site, time, entity), then per (site, time, feature), then per bucket."""
    per_entity = (df.groupBy("site", time_us, "entity").agg(F.avg(value).alias("_v")))
    per_feature = (per_entity.withColumn("feature", feature)
                   .groupBy("site", time_us, "feature").agg(F.avg("_v").alias("_v")))
    return (per_feature.withColumn("_b", floor_to(F.col(time_us), step_us))
            .groupBy("site", "feature", "_b").agg(F.avg("_v").alias("value")))


def pivot_components(samples: DataFrame, step_s: int = 60,
                     metric_name: str = MEMORY_BYTES, scale: float = 1e-6) -> DataFrame:
    """Component means of a gauge per bucket, pods averaged within a time first."""
    sel = (samples.filter(F.col("metric_name") == metric_name)
           .withColumn("_t", micros("ts")))
    out = nested_bucket_means(sel, component_of("entity"), F.col("value") * F.lit(scale),
                              "_t", step_s * MICROS)
    return out.select("site", F.col("feature").alias("component"),
                      from_micros("_b").alias("bucket"), F.col("value").alias("value_mb"))


def feature_long(samples: DataFrame, step_s: int = 60, tick_s: int = 15,
                 bounds: DataFrame | None = None) -> DataFrame:
    """All feature values in long form: (site, feature, _b, value).

    ``bounds`` gives the tick range of each site where ``samples`` holds only some metrics.
    """
    step_us = step_s * MICROS
    bounds = bounds if bounds is not None else site_tick_bounds(samples, tick_s)
    counters = samples.filter(F.col("metric_name").isin(CPU_SECONDS, GTP_IN, GTP_OUT))
    rates = counter_rate(counters, bounds, 60, tick_s).withColumn("_t", micros("tick"))
    cpu = nested_bucket_means(rates.filter(F.col("metric_name") == CPU_SECONDS),
                              F.concat(F.lit("cpu_"), component_of("entity")),
                              F.col("rate") * 100.0, "_t", step_us)
    mem = nested_bucket_means(samples.filter(F.col("metric_name") == MEMORY_BYTES)
                              .withColumn("_t", micros("ts")),
                              F.concat(F.lit("mem_"), component_of("entity")),
                              F.col("value") / 1e6, "_t", step_us)
    gauge_name = (F.when(F.col("metric_name") == HPA_CURRENT, "upf_replicas")
                  .otherwise("ran_ue_count"))
    gauges = (samples.filter(F.col("metric_name").isin(HPA_CURRENT, AMF_SESSIONS))
              .withColumn("_t", micros("ts"))
              .groupBy("site", gauge_name.alias("feature"), "_t").agg(F.avg("value").alias("_v"))
              .withColumn("_b", floor_to(F.col("_t"), step_us))
              .groupBy("site", "feature", "_b").agg(F.avg("_v").alias("value")))
    gtp_name = F.when(F.col("metric_name") == GTP_IN, "gtp_in_pps").otherwise("gtp_out_pps")
    gtp = (rates.filter(F.col("metric_name").isin(GTP_IN, GTP_OUT))
           .groupBy("site", gtp_name.alias("feature"), "_t").agg(F.sum("rate").alias("_v"))
           .withColumn("_b", floor_to(F.col("_t"), step_us))
           .groupBy("site", "feature", "_b").agg(F.avg("_v").alias("value")))
    return (cpu.unionByName(mem).unionByName(gauges).unionByName(gtp)
            .filter(F.col("feature").isin(FEATURE_COLUMNS)))


def feature_matrix(samples: DataFrame, step_s: int = 60, fill_limit: int = 5,
                   tick_s: int = 15) -> DataFrame:
    """Per site, one complete aligned row per bucket of all feature columns.

    Buckets run from the site's first to last feature bucket; each column is
    forward-filled over at most ``fill_limit`` buckets and rows that still
    hold a NULL are dropped.  The per-site window covers one row per bucket,
    so its size is bounded by the time span, not by the raw sample volume.
    """
    return fill_buckets(feature_long(samples, step_s, tick_s), FEATURE_COLUMNS, step_s, fill_limit).dropna(
        subset=FEATURE_COLUMNS)


def packet_rates(samples: DataFrame, step_s: int = 60, fill_limit: int = 5, tick_s: int = 15) -> DataFrame:
    """Packet rates of every bucket between a site's first and last; NULL after ``fill_limit`` silent buckets."""
    packets = samples.filter(F.col("metric_name").isin(GTP_IN, GTP_OUT))
    long = feature_long(packets, step_s, tick_s, site_tick_bounds(samples, tick_s))
    return fill_buckets(long, ["gtp_in_pps", "gtp_out_pps"], step_s, fill_limit)


def fill_buckets(long: DataFrame, columns: list[str], step_s: int, fill_limit: int) -> DataFrame:
    """One row per site and bucket, each column filled forward over at most ``fill_limit`` buckets."""
    step_us = step_s * MICROS
    wide = long.groupBy("site", "_b").pivot("feature", columns).agg(F.first("value"))
    spine = (long.groupBy("site").agg(F.min("_b").alias("lo"), F.max("_b").alias("hi"))
             .select("site", F.explode(F.sequence("lo", "hi", F.lit(step_us))).alias("_b")))
    aligned = spine.join(wide, ["site", "_b"], "left")
    w = Window.partitionBy("site").orderBy("_b").rowsBetween(-fill_limit, 0)
    return aligned.select(
        "site", from_micros("_b").alias("bucket"),
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns])


def rolling_stats(features: DataFrame, columns: list[str] | None = None,
                  window_rows: int = 5) -> DataFrame:
    """Trailing-row mean and sample std per column, and the replica change."""
    columns = columns or sorted(CPU_COLUMNS)[:3]
    w = Window.partitionBy("site").orderBy("bucket")
    frame = w.rowsBetween(-(window_rows - 1), 0)
    out = [F.col("site"), F.col("bucket")]
    for c in columns:
        out.append(F.avg(c).over(frame).alias(f"{c}_roll_mean"))
        out.append(F.coalesce(F.stddev_samp(c).over(frame), F.lit(0.0)).alias(f"{c}_roll_std"))
    out.append(F.coalesce(F.col("upf_replicas") - F.lag("upf_replicas").over(w),
                          F.lit(0.0)).alias("hpa_delta"))
    return features.select(*out)


def calendar_phase(features: DataFrame) -> DataFrame:
    """Time-of-day phase, weekend flag and decimal hour of each bucket (UTC)."""
    h = F.hour("bucket")
    phase = (F.when(h < 7, "night").when(h < 9, "morning_ramp").when(h < 17, "daytime")
             .when(h < 21, "evening_peak").otherwise("night_dropoff"))
    return features.select(
        "site", "bucket", phase.alias("day_phase"),
        (F.dayofweek("bucket").isin(1, 7)).alias("is_weekend"),
        (h + F.minute("bucket") / 60.0 + F.second("bucket") / 3600.0).alias("hour_decimal"))


def label_intervals(rows: DataFrame, faults: DataFrame, ts_col: str = "bucket",
                    keys: list[str] | None = None) -> DataFrame:
    """Anomaly label and sorted fault kinds of each row from half-open intervals.

    Fault intervals are exploded to hour bins for an equi-join on
    (site, bin), so overlapping or long faults never force a range scan.
    """
    keys = keys or ["site", "bucket"]
    bin_us = 3600 * MICROS
    fb = (faults.select("site", "kind", micros("start_ts").alias("_s"), micros("end_ts").alias("_e"))
          .filter(F.col("_e") > F.col("_s"))
          .withColumn("_bin", F.explode(F.sequence(F.floor(F.col("_s") / bin_us).cast("long"),
                                                   F.floor((F.col("_e") - 1) / bin_us).cast("long")))))
    r = rows.select(*keys).withColumn("_us", micros(ts_col)).withColumn(
        "_bin", F.floor(F.col("_us") / bin_us).cast("long"))
    cond = ((r["site"] == fb["site"]) & (r["_bin"] == fb["_bin"])
            & (r["_us"] >= fb["_s"]) & (r["_us"] < fb["_e"]))
    hits = (r.join(fb, cond, "inner").select(*[r[k] for k in keys], fb["kind"])
            .groupBy(*keys).agg(F.array_sort(F.collect_set("kind")).alias("kinds")))
    return (rows.join(hits, keys, "left")
            .withColumn("kinds", F.coalesce("kinds", F.array().cast("array<string>")))
            .withColumn("anomaly_label", (F.size("kinds") > 0).cast("int")))


def min_max_norm(col: str, keys: list[str], eps: float = 1e-9) -> F.Column:
    w = Window.partitionBy(*keys)
    return (F.col(col) - F.min(col).over(w)) / (F.max(col).over(w) - F.min(col).over(w) + eps)


def load_index(features: DataFrame, q: float = 0.92, cpu_columns: list[str] | None = None,
               keys: list[str] | None = None) -> DataFrame:
    """Load index per feature row and the label of the top ``1 - q`` share.

    load_index = 0.6 x norm(max CPU column) + 0.4 x norm(upf_replicas), norms
    per site; a row is labelled when its index reaches the site's linear
    ``q`` quantile (ties included).
    """
    keys = keys or ["site"]
    cpu_columns = cpu_columns or [c for c in features.columns if c.startswith("cpu_")]
    with_max = features.withColumn("cpu_max", F.greatest(*[F.col(c) for c in cpu_columns]))
    idx = with_max.withColumn(
        "load_index", 0.6 * min_max_norm("cpu_max", keys) + 0.4 * min_max_norm("upf_replicas", keys))
    thr = idx.groupBy(*keys).agg(F.percentile("load_index", q).alias("_q"))
    return (idx.join(thr, keys)
            .withColumn("label", (F.col("load_index") >= F.col("_q")).cast("int"))
            .drop("_q"))
