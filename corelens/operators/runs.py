"""Scenario-run analytics over snapshots, scale events and spike schedules.

Runs are the natural unit: every window here is partitioned by ``run_id``,
whose size is bounded by a run's duration, never by the fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corelens.functions.values import MICROS, micros

MEASURES = ["cpu_upf_pct", "upf_replicas", "pod_restarts", "lat_p50_ms", "lat_p95_ms",
            "lat_p99_ms"]
DESCRIBED = MEASURES + ["ue_count"]

# Validity ranges of snapshot measures: field, lowest and highest allowed value.
VALID_RANGES = [("cpu_upf_pct", 0.0, 200.0), ("upf_replicas", 0.0, 10.0),
                ("ue_count", 0.0, None)]

HIGH_LOAD, IDLE = "HIGH-LOAD", "IDLE"


def any_measure(df: DataFrame) -> DataFrame:
    """Snapshots with at least one of the six measures present."""
    return df.filter(F.coalesce(*[F.col(m) for m in MEASURES]).isNotNull())


def validate_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and rejected rows with the list of violated fields."""
    checks = []
    for field, lo, hi in VALID_RANGES:
        bad = F.col(field) < F.lit(lo)
        if hi is not None:
            bad = bad | (F.col(field) > F.lit(hi))
        checks.append(F.when(bad, F.lit(field)))
    tagged = any_measure(snapshots).withColumn(
        "violations", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    good = tagged.filter(F.size("violations") == 0).drop("violations")
    bad = tagged.filter(F.size("violations") > 0)
    return good, bad


def describe_metrics(snapshots: DataFrame) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                         F.col(m).cast("double").alias("v"))
                                for m in DESCRIBED])).alias("_m")
    long = any_measure(snapshots).select("scenario", stack).select(
        "scenario", "_m.measure", "_m.v").filter(F.col("v").isNotNull())
    return long.groupBy("scenario", "measure").agg(
        F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
        F.percentile("v", 0.5).alias("median"), F.percentile("v", 0.95).alias("p95"),
        F.percentile("v", 0.99).alias("p99"), F.max("v").alias("max"))


def scenario_scorecard(snapshots: DataFrame, scale_events: DataFrame) -> DataFrame:
    per_run = any_measure(snapshots).groupBy("run_id").agg(
        F.first("site").alias("site"), F.first("scenario").alias("scenario"),
        F.avg("cpu_upf_pct").alias("cpu_mean"), F.max("cpu_upf_pct").alias("cpu_max"),
        F.avg("lat_p50_ms").alias("lat_p50_mean"), F.avg("lat_p95_ms").alias("lat_p95_mean"),
        F.max("lat_p99_ms").alias("lat_p99_max"),
        F.coalesce(F.max("pod_restarts"), F.lit(0.0)).alias("pod_restarts"),
        F.avg("upf_replicas").alias("rep_mean"))
    events = scale_events.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_run.join(events, "run_id", "left").select(
        "run_id", "site", "scenario", "cpu_mean", "cpu_max", "lat_p50_mean", "lat_p95_mean",
        "lat_p99_max", "pod_restarts",
        F.coalesce("_n", F.lit(0)).cast("long").alias("hpa_scale_events"), "rep_mean")


def stability_summary(snapshots: DataFrame) -> DataFrame:
    keys = ["run_id", "phase"]
    stats = snapshots.groupBy(*keys).agg(
        F.avg("cpu_upf_pct").alias("cpu_mean"), F.stddev_samp("cpu_upf_pct").alias("cpu_std"),
        F.max("cpu_upf_pct").alias("cpu_max"),
        (F.max("pod_restarts") - F.min("pod_restarts")).alias("restarts_delta"))
    # Mode: the most frequent value, ties to the smallest.
    counts = (snapshots.filter(F.col("upf_replicas").isNotNull())
              .groupBy(*keys, "upf_replicas").agg(F.count(F.lit(1)).alias("_c")))
    modal = counts.groupBy(*keys).agg(
        F.max_by("upf_replicas", F.struct("_c", -F.col("upf_replicas"))).alias("modal_replicas"))
    cv = F.when(F.col("cpu_mean") != 0, F.try_divide(F.col("cpu_std"), F.col("cpu_mean")))
    return stats.join(modal, keys, "left").select(
        *keys, "cpu_mean", "cpu_std", "cpu_max", cv.alias("cpu_cv"), "modal_replicas",
        "restarts_delta")


def replica_shares(snapshots: DataFrame) -> DataFrame:
    counts = (snapshots.filter(F.col("upf_replicas").isNotNull())
              .groupBy("scenario", F.col("upf_replicas").alias("replicas"))
              .agg(F.count(F.lit(1)).alias("count")))
    total = F.sum("count").over(Window.partitionBy("scenario"))
    return counts.select("scenario", "replicas", "count", (100.0 * F.col("count") / total)
                         .alias("pct"))


def run_order(run_key: str = "run_id") -> Window:
    return Window.partitionBy(run_key).orderBy("ts", "snapshot_id")


def change_events(snapshots: DataFrame, initial_replicas: float = 1.0) -> DataFrame:
    known = snapshots.filter(F.col("upf_replicas").isNotNull())
    prev = F.lag("upf_replicas", 1, initial_replicas).over(run_order())
    changed = known.withColumn("from_replicas", prev.cast("double")).filter(
        F.col("upf_replicas") != F.col("from_replicas"))
    return changed.select(
        "run_id", "ts", "phase", "from_replicas", F.col("upf_replicas").alias("to_replicas"),
        F.when(F.col("upf_replicas") > F.col("from_replicas"), "scale-up")
        .otherwise("scale-down").alias("event"))


def reaction_time(spikes: DataFrame, snapshots: DataFrame, window_s: int = 60) -> DataFrame:
    """Delay from each planned spike to the first added replica.

    Spikes are equi-joined with their run's snapshots only, so the join is
    bounded by spikes x run length.
    """
    snaps = snapshots.select("run_id", "snapshot_id", F.col("ts").alias("_ts"),
                             F.col("upf_replicas").alias("_rep"),
                             F.col("pod_restarts").alias("_rst"))
    pairs = spikes.join(snaps, "run_id")
    start = F.col("spike_start_ts")
    horizon = start + F.make_dt_interval(secs=F.lit(window_s))
    order = F.struct("_ts", "snapshot_id")
    base = pairs.groupBy("spike_id").agg(
        F.max_by(F.when((F.col("_ts") <= start) & F.col("_rep").isNotNull(), F.col("_rep")),
                 F.when((F.col("_ts") <= start) & F.col("_rep").isNotNull(), order))
        .alias("baseline"),
        F.max_by(F.when((F.col("_ts") <= horizon) & F.col("_rst").isNotNull(), F.col("_rst")),
                 F.when((F.col("_ts") <= horizon) & F.col("_rst").isNotNull(), order))
        .alias("restarts"),
        F.max_by(F.when((F.col("_ts") <= start) & F.col("_rst").isNotNull(), F.col("_rst")),
                 F.when((F.col("_ts") <= start) & F.col("_rst").isNotNull(), order))
        .alias("_rst0"))
    with_base = pairs.join(base, "spike_id")
    hit = ((F.col("_ts") >= start) & (F.col("_ts") <= horizon)
           & (F.col("_rep") > F.col("baseline")))
    trig = with_base.groupBy("spike_id").agg(F.min(F.when(hit, F.col("_ts"))).alias("trigger_ts"))
    out = spikes.join(base, "spike_id", "left").join(trig, "spike_id", "left")
    secs = F.floor((F.unix_micros("trigger_ts") - F.unix_micros("spike_start_ts")) / 1e6)
    return out.select(
        "spike_id", "run_id", "rep", "baseline", "trigger_ts",
        secs.cast("long").alias("reaction_s"), F.col("trigger_ts").isNotNull().alias("triggered"),
        "restarts", (F.col("restarts") - F.col("_rst0")).alias("restarts_delta"))


def reaction_summary(reactions: DataFrame) -> DataFrame:
    return reactions.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_spikes"),
        F.count(F.when(F.col("triggered"), 1)).alias("n_triggered"),
        F.avg("reaction_s").alias("mean_reaction_s"))


def phase_spans(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("run_id", "phase").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_snapshots"))


def classify_by_rule(snapshots: DataFrame, cpu_high: float = 70.0, replicas_high: float = 4.0,
                     ue_high: int = 100) -> DataFrame:
    """Fallback state rule: high CPU, or many replicas serving many devices."""
    cpu = F.coalesce(F.col("cpu_upf_pct"), F.lit(0.0))
    reps = F.coalesce(F.col("upf_replicas"), F.lit(1.0))
    high = (cpu >= cpu_high) | ((reps >= replicas_high) & (F.col("ue_count") >= ue_high))
    return snapshots.withColumn("state", F.when(high, HIGH_LOAD).otherwise(IDLE)).withColumn(
        "imputed", F.col("cpu_upf_pct").isNull() | F.col("upf_replicas").isNull())


def state_runs(classified: DataFrame) -> DataFrame:
    """Maximal segments of equal state per run, in snapshot order."""
    w = run_order()
    seg = (classified
           .withColumn("_new", F.when(F.lag("state").over(w) == F.col("state"), 0).otherwise(1))
           .withColumn("_seg", F.sum("_new").over(w)))
    segs = seg.groupBy("run_id", "_seg").agg(
        F.min("ts").alias("start_ts"), F.first("state").alias("state"),
        F.count(F.lit(1)).alias("n_snapshots"), F.max("ts").alias("_last"))
    run_last = F.max("_last").over(Window.partitionBy("run_id"))
    nxt = F.lead("start_ts").over(Window.partitionBy("run_id").orderBy("_seg"))
    return segs.select("run_id", "start_ts", F.coalesce(nxt, run_last).alias("end_ts"),
                       "state", "n_snapshots")


def box_summary(snapshots: DataFrame, value: str = "lat_p99_ms") -> DataFrame:
    vals = snapshots.select("scenario", F.col(value).alias("v")).filter(F.col("v").isNotNull())
    q = vals.groupBy("scenario").agg(F.percentile("v", 0.25).alias("q1"),
                                      F.percentile("v", 0.5).alias("median"),
                                      F.percentile("v", 0.75).alias("q3"))
    fence_lo = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    fence_hi = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    inside = (F.col("v") >= fence_lo) & (F.col("v") <= fence_hi)
    return vals.join(F.broadcast(q), "scenario").groupBy("scenario", "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
        F.count(F.when(~inside, 1)).alias("n_outliers"))


def histogram(snapshots: DataFrame, value: str = "cpu_upf_pct", bins: int = 30) -> DataFrame:
    vals = snapshots.select("scenario", F.col(value).alias("v")).filter(F.col("v").isNotNull())
    rng = vals.groupBy("scenario").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"),
                                       F.count(F.lit(1)).alias("_n"))
    const = F.col("_lo") == F.col("_hi")
    rng = rng.select("scenario", "_n",
                     F.when(const, F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
                     F.when(const, F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    idx = F.least(F.floor((F.col("v") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins))
    counts = (vals.join(F.broadcast(rng), "scenario").groupBy("scenario", idx.alias("bin"))
              .agg(F.count(F.lit(1)).alias("count")))
    spine = rng.select("scenario", "_n", "_lo", "_hi",
                       F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return spine.join(counts, ["scenario", "bin"], "left").select(
        "scenario", F.col("bin").cast("int"),
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
        (F.col("_lo") + F.col("bin") * width).alias("hi"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        (F.coalesce("count", F.lit(0)) / (F.col("_n") * width)).alias("density"))


# Dashboard colour steps: measure, thresholds in increasing order, band names.
SEVERITY_STEPS = [("cpu_upf_pct", [50.0, 80.0]), ("ue_count", [5.0, 20.0]),
                  ("upf_replicas", [2.0, 4.0])]
SEVERITY_NAMES = ["green", "yellow", "red"]


def severity_band(value: F.Column, steps: list[float], names: list[str] = SEVERITY_NAMES) -> F.Column:
    """Name of the highest step reached by ``value``; NULL stays NULL."""
    out = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, name in reversed(list(zip(steps, names[1:]))):
        out = out.when(value >= bound, name)
    return out.otherwise(names[0])


def severity_bands(snapshots: DataFrame, steps=SEVERITY_STEPS) -> DataFrame:
    """Per snapshot, the dashboard band of CPU, attached devices and replicas."""
    return snapshots.select("snapshot_id", "run_id", "site", "scenario", "ts",
                            *[severity_band(F.col(c), s).alias(f"{c}_band") for c, s in steps])


def scenario_timeline(snapshots: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Snapshots on a per-run clock: minutes since the run's first snapshot and
    every measure filled forward, then backward for a leading gap."""
    measures = measures or MEASURES
    w = run_order()
    back = w.rowsBetween(Window.unboundedPreceding, 0)
    ahead = w.rowsBetween(0, Window.unboundedFollowing)
    start = F.min(F.unix_micros("ts")).over(Window.partitionBy("run_id"))
    filled = [F.coalesce(F.col(m), F.last(m, True).over(back), F.first(m, True).over(ahead)).alias(m)
              for m in measures]
    gaps = F.size(F.array_compact(F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in measures])))
    return snapshots.select(
        "snapshot_id", "run_id", "site", "scenario", "ts", "phase",
        ((F.unix_micros("ts") - start) / 60e6).alias("elapsed_min"), *filled,
        gaps.alias("n_filled"))


def run_event_log(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """One log per run from tables with differing columns, in order of time.

    ``tables`` has under each source name a table, its id column and its time column.
    Other columns keep their names and are NULL for sources without them.
    """
    log = None
    for source, (rows, key, time) in tables.items():
        rows = rows.withColumnsRenamed({key: "source_id", time: "ts"}).withColumn("source", F.lit(source))
        log = rows if log is None else log.unionByName(rows, allowMissingColumns=True)
    run = Window.partitionBy("run_id")
    started = F.min(micros("ts")).over(run)
    return log.withColumns({
        "seq": F.row_number().over(run.orderBy("ts", "source", "source_id")).cast("long"),
        "elapsed_min": (micros("ts") - started) / F.lit(60.0 * MICROS)})
