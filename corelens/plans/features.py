"""Jobs that build and use the per-site feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corelens.operators import features as feat
from corelens.operators.cleaning import finite_series_samples
from corelens.operators.phases import clean_phase_log, tag_phase
from corelens.plans.features_sql import BUILD_FEATURE_MATRIX_SQL, LOAD_INDEX_LABELS_SQL
from corelens.session import ensure_utc, scratch_path, shared_root
from corelens.sources.tables import read_table


def samples(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return finite_series_samples(read_table(spark, base_dir, "metric_samples"))


def feature_rows(spark: SparkSession, base_dir: str, step_s: int = 60,
                 fill_limit: int = 5) -> DataFrame:
    """The aligned feature rows, checkpointed to the shared checkpoint folder.

    Feature rows are one per site and bucket, far fewer than the samples
    behind them; jobs that read them several times (labels, scores, splits)
    reuse the checkpoint instead of re-running the range evaluation, and a
    lost executor recomputes from the checkpoint, not from the raw scan.
    """
    shared_root(spark)
    return feat.feature_matrix(samples(spark, base_dir), step_s, fill_limit).checkpoint()


def build_feature_matrix(spark: SparkSession, base_dir: str, step_s: int = 60,
                         fill_limit: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write the aligned feature table partitioned by site and return it."""
    out_dir = out_dir or scratch_path(spark, "feature_matrix")
    (feature_rows(spark, base_dir, step_s, fill_limit)
     .write.mode("overwrite").partitionBy("site").parquet(out_dir))
    table = spark.read.parquet(out_dir)
    return table.select("site", "bucket", *feat.FEATURE_COLUMNS)


def pivot_components(spark: SparkSession, base_dir: str, step_s: int = 60) -> DataFrame:
    return feat.pivot_components(samples(spark, base_dir), step_s)


def resample_series(spark: SparkSession, base_dir: str, metric_name: str = "amf_session",
                    step_s: int = 60) -> DataFrame:
    return feat.resample_series(samples(spark, base_dir), metric_name, step_s)


def fill_forward(spark: SparkSession, base_dir: str, limit: int = 5,
                 metric_name: str = "amf_session", step_s: int = 60) -> DataFrame:
    return feat.fill_forward(resample_series(spark, base_dir, metric_name, step_s), limit)


def rolling_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.rolling_stats(feature_rows(spark, base_dir))


def calendar_phase(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.calendar_phase(feature_rows(spark, base_dir))


def faults(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fault_intervals")


def label_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = feature_rows(spark, base_dir).select("site", "bucket")
    out = feat.label_intervals(rows, faults(spark, base_dir))
    return out.select("site", "bucket", "anomaly_label", "kinds")


def phase_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_phase_log(read_table(spark, base_dir, "phase_log"))


def load_index_labels(spark: SparkSession, base_dir: str, q: float = 0.92,
                      step_s: int = 60) -> DataFrame:
    """For each site, the buckets in the top (1 - q) share of load, with phase."""
    idx = feat.load_index(feature_rows(spark, base_dir, step_s), q)
    top = idx.filter(F.col("label") == 1).select("site", "bucket", "cpu_max", "upf_replicas",
                                                 "load_index")
    tagged = tag_phase(top, phase_intervals(spark, base_dir), ts_col="bucket")
    return tagged.select("site", "bucket", "load_phase", "cpu_max", "upf_replicas", "load_index")
