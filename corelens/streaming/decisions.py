"""The closed scaling loop evaluated every 30 s per site.

Each window is scored, reacted to and logged, whatever the outcome:

* anomaly: the window's data-plane CPU is a z-score outlier against the
  site's previous windows;
* reaction: on an anomaly the target is one replica more than observed, or
  the maximum when the observed count is unknown or not positive, clamped to
  [1, maximum]; the loop never scales down;
* pre-scaling: with at least six device counts in the history, the trend of
  the history is projected six windows ahead; a peak above the device limit
  while the replicas after the reaction are below the pre-scale level raises
  the target to that level;
* state: HIGH-LOAD when CPU reaches 70% or many replicas serve many devices,
  else IDLE.

Everything is window arithmetic over the snapshot and history tables,
partitioned by site.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Loop parameters: trailing windows for the CPU baseline, z-score that counts
# as an anomaly, forecast horizon in windows, replica bounds, the device peak
# that triggers pre-scaling and the replica level it scales to.
BASELINE_WINDOWS = 20
ANOMALY_Z = 3.0
HORIZON = 6
MIN_REPLICAS, MAX_REPLICAS = 1.0, 5.0
PRESCALE_DEVICES, PRESCALE_REPLICAS = 150.0, 3.0
HIGH_CPU_PCT, HIGH_REPLICAS, HIGH_DEVICES = 70.0, 4.0, 100.0

DECISION_COLUMNS = ["site", "window_start", "cpu_cores", "replicas", "anomaly_z", "anomaly",
                    "forecast_peak", "state", "action", "target_replicas", "reason"]


def trend_peak(history: F.Column, horizon: int = HORIZON) -> F.Column:
    """Least-squares line through the history, evaluated ``horizon`` steps ahead."""
    n = F.size(history).cast("double")
    idx = F.sequence(F.lit(0), F.size(history) - 1)
    pairs = F.arrays_zip(idx.alias("i"), history.alias("y"))
    s_i = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["i"])
    s_y = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["y"])
    s_ii = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["i"] * p["i"])
    s_iy = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + p["i"] * p["y"])
    slope = F.coalesce(F.try_divide(n * s_iy - s_i * s_y, n * s_ii - s_i * s_i), F.lit(0.0))
    last = F.element_at(history, -1)
    return last + slope * F.lit(float(horizon))


def scaling_decisions(snapshots: DataFrame, history: DataFrame) -> DataFrame:
    w = (Window.partitionBy("site").orderBy("window_start")
         .rowsBetween(-BASELINE_WINDOWS, -1))
    base = snapshots.withColumn("_m", F.avg("cpu_cores").over(w)).withColumn(
        "_s", F.stddev_samp("cpu_cores").over(w))
    z = F.try_divide(F.col("cpu_cores") - F.col("_m"), F.col("_s"))
    j = base.withColumn("anomaly_z", z).join(history, ["site", "window_start"], "left")
    devices = F.element_at(F.col("history"), -1)
    peak = F.when(F.col("ready"), trend_peak(F.col("history")))
    j = j.withColumn("forecast_peak", peak).withColumn(
        "anomaly", F.coalesce(F.col("anomaly_z") >= ANOMALY_Z, F.lit(False)))
    high = ((F.col("cpu_cores") * 100.0 >= HIGH_CPU_PCT)
            | ((F.col("replicas") >= HIGH_REPLICAS) & (F.coalesce(devices, F.lit(0.0)) >= HIGH_DEVICES)))
    observed = F.col("replicas")
    reacted = F.when(observed.isNull() | (observed <= 0), F.lit(MAX_REPLICAS)).otherwise(
        F.least(observed + 1.0, F.lit(MAX_REPLICAS)))
    reacted = F.least(F.greatest(reacted, F.lit(MIN_REPLICAS)), F.lit(MAX_REPLICAS))
    after = F.when(F.col("anomaly"), reacted).otherwise(observed)
    prescale = F.coalesce((F.col("forecast_peak") > PRESCALE_DEVICES)
                          & (after < PRESCALE_REPLICAS), F.lit(False))
    action = (F.when(F.col("anomaly") & prescale, "scale-up, pre-scale")
              .when(F.col("anomaly"), "scale-up").when(prescale, "pre-scale")
              .otherwise("no action"))
    target = F.when(prescale, F.lit(PRESCALE_REPLICAS)).otherwise(after)
    reason = (F.when(F.col("anomaly") & prescale,
                     F.format_string("cpu z=%.2f; device peak %.1f", F.col("anomaly_z"),
                                     F.col("forecast_peak")))
              .when(F.col("anomaly"), F.format_string("cpu z=%.2f", F.col("anomaly_z")))
              .when(prescale, F.format_string("device peak %.1f", F.col("forecast_peak")))
              .otherwise(F.lit("within limits")))
    return j.select("site", "window_start", "cpu_cores", "replicas", "anomaly_z", "anomaly",
                    "forecast_peak", F.when(high, "HIGH-LOAD").otherwise("IDLE").alias("state"),
                    action.alias("action"), target.alias("target_replicas"),
                    reason.alias("reason"))
