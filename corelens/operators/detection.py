"""Evaluation of the load flag against injected faults: training split,
standardisation, ROC curve, tiered threshold choice, confusion metrics,
bootstrap intervals of the rates and the quality-target check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corelens.operators.stats import bootstrap_sums, running_sums

# Quality targets of the detector: metric, comparison and bound.
TARGETS = [("recall", ">=", 0.90), ("fpr", "<=", 0.15)]


def chronological_split(features: DataFrame, fraction: float = 0.8) -> DataFrame:
    """First floor(fraction x n) rows of each site by time are 'train', the rest 'test'."""
    w = Window.partitionBy("site").orderBy("bucket")
    n = F.count(F.lit(1)).over(Window.partitionBy("site"))
    pos = F.row_number().over(w)
    out = features.withColumn("position", pos.cast("long")).withColumn("_n", n)
    cut = F.floor(F.lit(fraction) * F.col("_n"))
    return out.withColumn("split", F.when(F.col("position") <= cut, "train").otherwise("test")) \
        .drop("_n")


def fit_scaler(rows: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Per key and feature: mean and population std (scale 1 when the std is 0)."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x"))
                                for c in columns])).alias("_f")
    long = rows.select(*keys, stack).select(*keys, "_f.feature", "_f.x")
    return long.groupBy(*keys, "feature").agg(
        F.avg("x").alias("mean"),
        F.when(F.stddev_pop("x") == 0, F.lit(1.0)).otherwise(F.stddev_pop("x")).alias("scale"))


def standardise_long(rows: DataFrame, scaler: DataFrame, columns: list[str],
                     keys: list[str], ids: list[str]) -> DataFrame:
    """Long-form z-scores: one row per input row and feature."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x"))
                                for c in columns])).alias("_f")
    long = rows.select(*ids, stack).select(*ids, "_f.feature", "_f.x")
    return long.join(scaler, keys + ["feature"]).select(
        *ids, "feature", ((F.col("x") - F.col("mean")) / F.col("scale")).alias("z"))


def standardise_wide(rows: DataFrame, columns: list[str], keys: list[str],
                     fit_rows: DataFrame | None = None) -> DataFrame:
    """Replace each column by its z-score with statistics per key."""
    fit = rows if fit_rows is None else fit_rows
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    stats = fit.groupBy(*keys).agg(*aggs)
    out = rows.join(stats, keys)
    for c in columns:
        scale = F.when(F.col(f"_s_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{c}"))
        out = out.withColumn(c, (F.col(c) - F.col(f"_m_{c}")) / scale)
    return out.drop(*[f"_m_{c}" for c in columns], *[f"_s_{c}" for c in columns])


def roc_curve(scored: DataFrame, score: str = "load_index", label: str = "anomaly_label",
              keys: list[str] | None = None) -> DataFrame:
    """TPR and FPR at every distinct score (descending) after a (+inf, 0, 0) start."""
    keys = keys or ["site"]
    per = scored.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.sum(F.col(label)).alias("_p"), F.sum(1 - F.col(label)).alias("_n"))
    totals = per.groupBy(*keys).agg(F.sum("_p").alias("_positives"), F.sum("_n").alias("_negatives"))
    pts = running_sums(per, keys, "threshold", ["_p", "_n"], descending=True).join(totals, keys).select(
        *keys, "threshold", _ratio(F.col("run__p"), F.col("_positives")).alias("tpr"),
        _ratio(F.col("run__n"), F.col("_negatives")).alias("fpr"))
    start = scored.select(*keys).distinct().select(
        *keys, F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("tpr"),
        F.lit(0.0).alias("fpr"))
    return start.unionByName(pts)


def choose_threshold(roc: DataFrame, min_tpr: float = 0.90, max_fpr: float = 0.15,
                     keys: list[str] | None = None) -> DataFrame:
    """Tier 1: tpr >= min_tpr and fpr <= max_fpr, lowest fpr; tier 2: tpr >= min_tpr,
    lowest fpr; tier 3: largest tpr - fpr.  Ties take the highest threshold."""
    keys = keys or ["site"]
    tier = (F.when((F.col("tpr") >= min_tpr) & (F.col("fpr") <= max_fpr), 1)
            .when(F.col("tpr") >= min_tpr, 2).otherwise(3))
    objective = F.when(tier < 3, F.col("fpr")).otherwise(-(F.col("tpr") - F.col("fpr")))
    ranked = roc.withColumn("tier", tier).withColumn("_obj", objective)
    best = ranked.groupBy(*keys).agg(F.min_by(
        F.struct("threshold", "tpr", "fpr", "tier"),
        F.struct("tier", "_obj", -F.col("threshold"))).alias("_b"))
    return best.select(*keys, "_b.threshold", "_b.tpr", "_b.fpr",
                       F.col("_b.tier").cast("int").alias("tier"))


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(pairs: DataFrame, label: str = "anomaly_label", flag: str = "label",
                           keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["site"]
    y, p = F.col(label) == 1, F.col(flag) == 1
    c = pairs.groupBy(*keys).agg(
        F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"), F.count_if(~y & ~p).alias("tn"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    out = c.select(*keys, "tp", "fp", "fn", "tn", recall.alias("recall"),
                   precision.alias("precision"),
                   _ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
                   _ratio(F.col("tp") + F.col("fp"),
                          F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn"))
                   .alias("flagged_share"))
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(*keys, "tp", "fp", "fn", "tn", "recall", "precision",
                                           "fpr", "f1", "flagged_share")


def bootstrap_rates(pairs: DataFrame, replicates: int = 1000, seed: int = 42,
                    label: str = "anomaly_label", flag: str = "label",
                    keys: list[str] | None = None, level: float = 0.95) -> DataFrame:
    """Percentile intervals of recall and fpr over resampled (label, flag) rows."""
    keys = keys or ["site"]
    y, p = F.col(label).cast("double"), F.col(flag).cast("double")
    sums = {"_tp": y * p, "_pos": y, "_fp": (1 - y) * p, "_neg": 1 - y}
    reps = bootstrap_sums(pairs, keys, sums, replicates, seed)
    rates = reps.select(*keys, "replicate", _ratio(F.col("_tp"), F.col("_pos")).alias("recall"),
                        _ratio(F.col("_fp"), F.col("_neg")).alias("fpr"))
    tail = (1.0 - level) / 2.0
    ci = rates.groupBy(*keys).agg(
        F.percentile("recall", tail).alias("recall_lo"),
        F.percentile("recall", 1 - tail).alias("recall_hi"),
        F.percentile("fpr", tail).alias("fpr_lo"), F.percentile("fpr", 1 - tail).alias("fpr_hi"))
    est = classification_metrics(pairs, label, flag, keys).select(*keys, "recall", "fpr")
    j = est.join(ci, keys)
    stack = F.explode(F.array(
        F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("estimate"),
                 F.col("recall_lo").alias("lo"), F.col("recall_hi").alias("hi")),
        F.struct(F.lit("fpr").alias("metric"), F.col("fpr").alias("estimate"),
                 F.col("fpr_lo").alias("lo"), F.col("fpr_hi").alias("hi")))).alias("_m")
    return j.select(*keys, stack).select(*keys, "_m.metric", "_m.estimate", "_m.lo", "_m.hi")


def check_targets(metrics: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["site"]
    parts = []
    for metric, op, bound in TARGETS:
        ok = F.col(metric) >= bound if op == ">=" else F.col(metric) <= bound
        parts.append(F.struct(F.lit(metric).alias("target"), F.col(metric).alias("value"),
                              F.lit(bound).alias("bound"), ok.alias("passed")))
    return metrics.select(*keys, F.explode(F.array(*parts)).alias("_t")).select(
        *keys, "_t.target", "_t.value", "_t.bound", "_t.passed")


def select_variable_features(features: DataFrame, candidates: list[str]) -> DataFrame:
    """Extra CPU feature per site by 'highest_std' and by 'above_median' of the stds."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("x"))
                                for c in candidates])).alias("_f")
    stds = (features.select("site", stack).select("site", "_f.feature", "_f.x")
            .groupBy("site", "feature").agg(F.stddev_samp("x").alias("std")))
    med = stds.groupBy("site").agg(F.percentile("std", 0.5).alias("_med"))
    # Ties on std go to the first name: order by (std, reversed name rank).
    name_rank = F.dense_rank().over(Window.partitionBy("site").orderBy(F.col("feature").desc()))
    ranked = stds.withColumn("_nr", name_rank)
    highest = ranked.groupBy("site").agg(
        F.max_by(F.struct("feature", "std"), F.struct("std", "_nr")).alias("_b"))
    above = (stds.join(med, "site").filter(F.col("std") > F.col("_med"))
             .groupBy("site").agg(F.min_by(F.struct("feature", "std"), F.col("feature"))
                                  .alias("_b")))
    return (highest.select("site", F.lit("highest_std").alias("rule"), "_b.feature", "_b.std")
            .unionByName(above.select("site", F.lit("above_median").alias("rule"),
                                      "_b.feature", "_b.std")))
