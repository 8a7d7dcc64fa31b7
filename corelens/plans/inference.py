"""Statistical comparisons of p99 probe latency across scenarios and replica
counts, computed from the snapshot table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corelens.operators import stats
from corelens.plans.runs import p99_values


def one_sample_t(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.one_sample_t(p99_values(spark, base_dir))


def welch_t(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.welch_t(p99_values(spark, base_dir))


def mean_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.mean_interval(p99_values(spark, base_dir))


def anova(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.anova(p99_values(spark, base_dir))


def tukey_hsd(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.tukey_hsd(p99_values(spark, base_dir))


def kruskal_wallis(spark: SparkSession, base_dir: str) -> DataFrame:
    return stats.kruskal_wallis(p99_values(spark, base_dir))


def bootstrap_mean(spark: SparkSession, base_dir: str, replicates: int = 1000,
                   seed: int = 42) -> DataFrame:
    return stats.bootstrap_mean(p99_values(spark, base_dir), replicates=replicates, seed=seed)


def bootstrap_difference(spark: SparkSession, base_dir: str, replicates: int = 5000,
                         seed: int = 42) -> DataFrame:
    return stats.bootstrap_difference(p99_values(spark, base_dir), replicates=replicates,
                                      seed=seed)
