"""Training-set augmentation jobs over the per-site feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corelens.operators import augment as aug
from corelens.operators import features as feat
from corelens.plans.features import faults, feature_rows, samples


def overlay_faults(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Every feature value with the injected faults of its site applied, in long form."""
    return aug.overlay_faults(feature_rows(spark, base_dir), faults(spark, base_dir),
                              feat.FEATURE_COLUMNS, seed)


def augmented_features(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Real feature values followed by their fault-overlaid copies (``origin``), the
    training table of a detector that should see every fault kind.  Real rows under an
    injected fault carry label 1 too."""
    rows = feature_rows(spark, base_dir)
    overlaid = aug.overlay_faults(rows, faults(spark, base_dir), feat.FEATURE_COLUMNS, seed)
    real = overlaid.select("site", "bucket", "feature", F.col("original").alias("value"), "anomaly_label")
    return aug.augment(real, overlaid.filter(F.col("anomaly_label") == 1))


def cumulative_packets(spark: SparkSession, base_dir: str, step_s: int = 60) -> DataFrame:
    """Per site and bucket, user-plane packets in and out accumulated from the
    per-bucket packet rates, whatever other features the bucket has."""
    rows = feat.packet_rates(samples(spark, base_dir), step_s)
    inn = aug.integrate_rate(rows, ["site"], "bucket", "gtp_in_pps", step_s).withColumnRenamed(
        "counter", "packets_in")
    both = aug.integrate_rate(inn, ["site"], "bucket", "gtp_out_pps", step_s).withColumnRenamed(
        "counter", "packets_out")
    return both.select("site", "bucket", "packets_in", "packets_out")
