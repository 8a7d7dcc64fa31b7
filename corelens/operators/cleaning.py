"""Sample cleaning: value parsing, entity resolution and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corelens.functions.values import component_of, entity_of, is_finite, parse_value

SERIES = ["site", "metric_name", "entity"]

#: About so many samples go to one file of the clean table; a task holds a kilobyte for each while it drops repeats.
FILE_ROWS = 250_000


def clean_samples(raw: DataFrame, drop_inf: bool = False) -> DataFrame:
    """Parse the value text and drop rows whose value is missing.

    Infinities are kept unless ``drop_inf``; repeated rows stay repeated.
    """
    out = raw.select("ts", "site", "metric_name", "pod", "exported_pod", "instance",
                     parse_value("value").alias("value"))
    keep = F.col("value").isNotNull()
    if drop_inf:
        keep = keep & is_finite("value")
    return out.filter(keep)


def with_entity(raw: DataFrame) -> DataFrame:
    return raw.withColumn("entity", entity_of())


def resolve_entity(raw: DataFrame) -> DataFrame:
    """One row per (site, metric, entity) with its component and row count."""
    return (with_entity(raw)
            .groupBy("site", "metric_name", "entity")
            .agg(F.count(F.lit(1)).alias("n_samples"))
            .select("site", "metric_name", "entity",
                    component_of("entity").alias("component"), "n_samples"))


def _distinct_rows(rows: DataFrame) -> DataFrame:
    """Exact repeats once; equal rows meet by series and hour, so that no task gets a whole long series."""
    return (rows.withColumn("_hour", F.date_trunc("hour", "ts"))
            .repartition(*SERIES, "_hour").dropDuplicates().drop("_hour"))


def finite_series_samples(raw: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Finite samples, exact repeats once.

    Columns: ts, site, metric_name, entity, namespace, value.
    """
    src = raw if metrics is None else raw.filter(F.col("metric_name").isin(metrics))
    return (_distinct_rows(with_entity(src))
            .select("ts", "site", "metric_name", "entity", "namespace",
                    parse_value("value").alias("value"))
            .filter(is_finite("value")))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows split into parsed finite samples and quarantined rows.

    The quarantine keeps the raw row with ``reason`` of ``missing`` or
    ``infinite``.
    """
    parsed = _distinct_rows(with_entity(raw)).withColumn("parsed", parse_value("value"))
    reason = (F.when(F.col("parsed").isNull(), F.lit("missing"))
              .when(~is_finite("parsed"), F.lit("infinite")))
    tagged = parsed.withColumn("reason", reason)
    good = (tagged.filter(F.col("reason").isNull())
            .select("ts", "site", "metric_name", "entity", "namespace",
                    F.col("parsed").alias("value")))
    bad = (tagged.filter(F.col("reason").isNotNull())
           .select("ts", "site", "metric_name", "pod", "exported_pod", "instance",
                   "namespace", "value", "scraped_at", "reason"))
    return good, bad


def by_output_file(rows: DataFrame, source: DataFrame) -> DataFrame:
    """Rows dealt to tasks by metric, date and two hours of the day, before a write by metric and date.

    Without it every task writes a small file to every folder.  Equal rows meet in one
    task, and no busy site or metric fills a task alone: two hours of which ``source``, the
    samples behind ``rows``, has more than ``FILE_ROWS`` are split over several files.
    """
    part, keys = F.floor(F.hour("ts") / 2), ["metric_name", "date", "_part"]
    files = (source.groupBy("metric_name", F.to_date("ts").alias("date"), part.alias("_part"))
             .agg(F.ceil(F.count(F.lit(1)) / FILE_ROWS).alias("_files")))
    return (rows.withColumn("_part", part).join(F.broadcast(files), keys, "left")
            .withColumn("_file", F.pmod(F.xxhash64("site", "ts"), F.coalesce("_files", F.lit(1)))).drop("_files")
            .repartition(*keys, "_file"))
