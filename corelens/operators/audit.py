"""Scrape-gap audit and the daily telemetry profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corelens.functions.values import MICROS, micros

BIN_US = 3600 * MICROS


def find_gaps(samples: DataFrame, max_gap_s: float = 30.0) -> DataFrame:
    """Consecutive distinct sample times of a series more than ``max_gap_s`` apart.

    Times are gathered by series and hour, and each hour looks back to the last time of the
    hour before it, so no task sorts the whole history of a series.  The rank then runs
    over the gap rows of each (site, metric_name).
    """
    series = ["site", "metric_name", "entity"]
    hours = (samples.groupBy(*series, F.date_trunc("hour", "ts").alias("_hour"))
             .agg(F.array_sort(F.collect_set("ts")).alias("_times")))
    before = F.lag(F.element_at("_times", -1)).over(Window.partitionBy(*series).orderBy("_hour"))
    pairs = F.arrays_zip(F.concat(F.array("_before"), F.col("_times")).alias("a"), F.col("_times").alias("b"))
    gap_s = (micros("_pair.b") - micros("_pair.a")) / F.lit(float(MICROS))
    gaps = (hours.withColumn("_before", before).select(*series, F.explode(pairs).alias("_pair"))
            .select(*series, F.col("_pair.b").alias("ts"), gap_s.alias("gap_s"))
            .filter(F.col("gap_s") > F.lit(float(max_gap_s))))
    rank = F.row_number().over(Window.partitionBy("site", "metric_name").orderBy("ts", "entity"))
    return gaps.select("site", "metric_name", "entity", F.col("ts").alias("gap_end"), "gap_s",
                       rank.cast("int").alias("rank"))


def covered_by_fault(samples: DataFrame, faults: DataFrame) -> DataFrame:
    """Samples covered by a fault of their site on their entity or site-wide.

    Half-open fault intervals are cut into hour bins for an equi-join on
    (site, bin); the semi join keeps each sample once however many faults
    overlap it.
    """
    fb = (faults.select("site", "target_pod", micros("start_ts").alias("_s"),
                        micros("end_ts").alias("_e"))
          .filter(F.col("_e") > F.col("_s"))
          .withColumn("_bin", F.explode(F.sequence(F.floor(F.col("_s") / BIN_US).cast("long"),
                                                   F.floor((F.col("_e") - 1) / BIN_US).cast("long")))))
    s = samples.withColumn("_us", micros("ts")).withColumn(
        "_bin", F.floor(F.col("_us") / BIN_US).cast("long"))
    cond = ((s["site"] == fb["site"]) & (s["_bin"] == fb["_bin"]) & (s["_us"] >= fb["_s"])
            & (s["_us"] < fb["_e"])
            & (fb["target_pod"].isNull() | (fb["target_pod"] == s["entity"])))
    return s.join(fb, cond, "left_semi").drop("_us", "_bin")


def dataset_profile(samples: DataFrame, faults: DataFrame) -> DataFrame:
    """Rows, labelled share and value statistics per site, metric and UTC day."""
    keys = ["site", "metric_name", "date"]
    dated = samples.withColumn("date", F.to_date("ts"))
    stats = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("std_pop"), F.min("value").alias("min"),
        F.max("value").alias("max"))
    labelled = covered_by_fault(dated, faults).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_lab"))
    return (stats.join(labelled, keys, "left")
            .select(*keys, F.date_format("date", "EEEE").alias("day_name"), "n_rows",
                    (F.coalesce("_lab", F.lit(0)) / F.col("n_rows")).alias("labelled_share"),
                    "mean", "std_pop", "min", "max"))
