"""Training-set augmentation: injected faults overlaid on feature rows.

The fault table says when and where a fault was injected; ``overlay_faults``
rewrites the affected feature values the way each kind of fault shows in
telemetry, so that detectors can be trained and evaluated on labelled data
built from a fleet's own rows.  Everything is a join of the feature rows (in
long form) with the minute buckets each fault covers, keyed by site, bucket
and feature, so the work grows with the rows and the faults, never with
their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corelens.functions.values import MICROS, ceil_to, component_of, floor_to, from_micros, micros

# How each fault kind shows: CPU spike range (percent), leak growth, level after
# the leak's restart, crash recovery minutes, surge multipliers, additions and caps.
SPIKE_LOW, SPIKE_HIGH = 85.0, 98.0
LEAK_GROWTH, LEAK_RESET = 3.0, 0.95
CRASH_RECOVERY_MIN = 3
SURGE = [("ran_ue_count", 5.0, 0.0, 200.0), ("gtp_in_pps", 5.0, 0.0, None), ("gtp_out_pps", 5.0, 0.0, None),
         ("cpu_upf", 4.5, 0.0, 99.0), ("upf_replicas", 1.0, 2.0, 5.0)]


def to_long(features: DataFrame, columns: list[str]) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                for c in columns])).alias("_f")
    return features.select("site", "bucket", stack).select("site", "bucket", "_f.feature", "_f.value")


def _unit(*parts: F.Column) -> F.Column:
    """A uniform draw in [0, 1) derived from a hash of the parts."""
    return F.pmod(F.xxhash64(*parts), F.lit(2 ** 40)) / float(2 ** 40)


def fault_buckets(faults: DataFrame, step_s: int = 60) -> DataFrame:
    """Each fault with the buckets it covers (``phase`` 'during'), the bucket right
    after it ('after') and the recovery buckets of a crash ('recovery')."""
    step_us = step_s * MICROS
    first = ceil_to(micros("start_ts"), step_us)
    last = floor_to(micros("end_ts") - 1, step_us)
    comp = F.coalesce(component_of("target_pod"), F.lit("upf"))
    base = faults.select("fault_id", "site", "kind", comp.alias("component"),
                         first.alias("_first"), last.alias("_last")).filter(
        F.col("_first") <= F.col("_last"))
    during = base.select("*", F.posexplode(F.sequence("_first", "_last", F.lit(step_us)))
                         .alias("pos", "_b")).withColumn("phase", F.lit("during"))
    n = ((F.col("_last") - F.col("_first")) / step_us + 1).cast("int")
    after = base.select("*", F.lit(0).alias("pos"), (F.col("_last") + step_us).alias("_b"),
                        F.lit("after").alias("phase")).filter(F.col("kind") == "memory_leak")
    recovery = (base.filter(F.col("kind") == "pod_crash")
                .select("*", F.posexplode(F.sequence(
                    F.col("_last") + step_us,
                    F.col("_last") + step_us * CRASH_RECOVERY_MIN, F.lit(step_us)))
                    .alias("pos", "_b"))
                .withColumn("phase", F.lit("recovery")))
    return (during.unionByName(after).unionByName(recovery)
            .withColumn("n", n)
            .select("fault_id", "site", "kind", "component", "phase", "pos", "n",
                    from_micros("_b").alias("bucket"), from_micros("_first").alias("fault_start")))


def overlay_faults(features: DataFrame, faults: DataFrame, columns: list[str],
                   seed: int = 42, step_s: int = 60) -> DataFrame:
    """Feature rows in long form with the faults applied.

    Columns: site, bucket, feature, value (after the overlay), original,
    injected (a fault changed it) and anomaly_label (a fault covers the
    bucket).  Where several faults of one kind hit a value, the one with the
    lowest id applies; kinds apply in the order spike, leak, crash, surge.
    """
    long = to_long(features, columns)
    fb = fault_buckets(faults, step_s)
    cpu = F.concat(F.lit("cpu_"), F.col("component"))
    mem = F.concat(F.lit("mem_"), F.col("component"))
    spikes = fb.filter((F.col("kind") == "cpu_spike") & (F.col("phase") == "during")).select(
        "site", "bucket", cpu.alias("feature"), "fault_id",
        (F.lit(SPIKE_LOW) + F.lit(SPIKE_HIGH - SPIKE_LOW)
         * _unit(F.lit(seed), F.col("fault_id"), F.unix_micros("bucket"))).alias("spike"))
    leak_rows = fb.filter(F.col("kind") == "memory_leak").select(
        "site", "bucket", mem.alias("feature"), "fault_id", "fault_start",
        F.when(F.col("phase") == "after", F.lit(LEAK_RESET)).otherwise(
            F.lit(1.0) + F.lit(LEAK_GROWTH - 1.0)
            * F.coalesce(F.try_divide(F.col("pos"), F.col("n") - 1), F.lit(0.0))).alias("factor"))
    starts = long.select("site", F.col("bucket").alias("fault_start"), "feature",
                         F.col("value").alias("leak_base"))
    leaks = leak_rows.join(starts, ["site", "fault_start", "feature"], "left").select(
        "site", "bucket", "feature", "fault_id", (F.col("leak_base") * F.col("factor")).alias("leak"))
    idle = (long.filter(F.col("feature").startswith("cpu_"))
            .groupBy("site", "feature").agg(F.avg("value").alias("idle")))
    crash_cpu = fb.filter(F.col("kind") == "pod_crash").select(
        "site", "bucket", cpu.alias("feature"), "fault_id", "phase", "pos")
    crash_mem = fb.filter((F.col("kind") == "pod_crash") & (F.col("phase") == "during")).select(
        "site", "bucket", mem.alias("feature"), "fault_id", "phase", "pos")
    crashes = (crash_cpu.unionByName(crash_mem).join(idle, ["site", "feature"], "left")
               .select("site", "bucket", "feature", "fault_id",
                       F.when(F.col("phase") == "during", F.lit(0.0)).otherwise(
                           F.col("idle") * F.col("pos") / F.lit(float(CRASH_RECOVERY_MIN - 1)))
                       .alias("crash")))
    effects = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(m).alias("factor"), F.lit(p).alias("plus"),
                                 F.lit(c).cast("double").alias("cap")) for f, m, p, c in SURGE])
    surges = (fb.filter((F.col("kind") == "traffic_surge") & (F.col("phase") == "during"))
              .select("site", "bucket", "fault_id", F.inline(effects)))

    def first_of(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.groupBy("site", "bucket", "feature").agg(
            *[F.min_by(c, "fault_id").alias(c) for c in cols])

    covered = fb.filter(F.col("phase") == "during").select("site", "bucket").distinct().withColumn(
        "anomaly_label", F.lit(1))
    j = (long.join(first_of(spikes, ["spike"]), ["site", "bucket", "feature"], "left")
         .join(first_of(leaks, ["leak"]), ["site", "bucket", "feature"], "left")
         .join(first_of(crashes, ["crash"]), ["site", "bucket", "feature"], "left")
         .join(first_of(surges, ["factor", "plus", "cap"]), ["site", "bucket", "feature"], "left")
         .join(covered, ["site", "bucket"], "left"))
    v = F.coalesce(F.col("spike"), F.col("value"))
    v = F.coalesce(F.col("leak"), v)
    v = F.coalesce(F.col("crash"), v)
    scaled = v * F.col("factor") + F.col("plus")
    v = F.when(F.col("factor").isNull(), v).when(
        F.col("cap").isNull(), scaled).otherwise(F.least(scaled, F.col("cap")))
    return j.select("site", "bucket", "feature", v.alias("value"), F.col("value").alias("original"),
                    (F.coalesce(F.col("spike"), F.col("leak"), F.col("crash"), F.col("factor"))
                     .isNotNull()).alias("injected"),
                    F.coalesce(F.col("anomaly_label"), F.lit(0)).alias("anomaly_label"))


def integrate_rate(rates: DataFrame, keys: list[str], ts: str, rate: str, step_s: float) -> DataFrame:
    """Counter rebuilt from a rate series: running sum of rate x step per key; a NULL rate adds nothing."""
    w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(Window.unboundedPreceding, 0)
    return rates.withColumn("counter", F.sum(F.coalesce(F.col(rate), F.lit(0.0)) * F.lit(float(step_s))).over(w))


def augment(real: DataFrame, extra: DataFrame) -> DataFrame:
    """The real rows followed by the extra rows cut to the real columns, with an
    ``origin`` column and no deduplication."""
    cols = real.columns
    return (real.withColumn("origin", F.lit("real"))
            .unionByName(extra.select(*cols).withColumn("origin", F.lit("augmented"))))
