"""Range-vector evaluation over scraped series at regular ticks.

Ticks are epoch-aligned multiples of ``step_s`` spanning each site's first to
last finite sample.  A sample at ``ts`` belongs to the trailing ranges
``(t - range, t]`` of the ticks ``ts <= t < ts + range``; each sample is
exploded to those ticks.  Series are evaluated hour by hour, so the memory of
a task does not grow with the length of the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corelens.functions.values import MICROS, ceil_to, floor_to, from_micros, micros

SERIES = ["site", "metric_name", "entity"]
HOUR_US = 3600 * MICROS


def site_time_range(samples: DataFrame) -> DataFrame:
    """One row per site: first and last sample time (``_lo``, ``_hi``)."""
    return samples.groupBy("site").agg(F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))


def ticks_of_range(time_range: DataFrame, step_s: int) -> DataFrame:
    """One row per site: first and last tick (epoch micros) of a ``site_time_range``."""
    step_us = step_s * MICROS
    return time_range.select("site",
                             ceil_to(micros("_lo"), step_us).alias("_first_tick"),
                             floor_to(micros("_hi"), step_us).alias("_last_tick"))


def clip_ticks(bounds: DataFrame, step_s: int, start: str | None = None, end: str | None = None) -> DataFrame:
    """Tick ranges cut to those from ``start`` to ``end``, both included."""
    step_us = step_s * MICROS
    if start is not None:
        first = ceil_to(micros(F.lit(start).cast("timestamp")), step_us)
        bounds = bounds.withColumn("_first_tick", F.greatest("_first_tick", first))
    if end is not None:
        last = floor_to(micros(F.lit(end).cast("timestamp")), step_us)
        bounds = bounds.withColumn("_last_tick", F.least("_last_tick", last))
    return bounds


def site_tick_bounds(samples: DataFrame, step_s: int = 15) -> DataFrame:
    """One row per site: first and last tick (epoch micros)."""
    return ticks_of_range(site_time_range(samples), step_s)


def _by_hour(samples: DataFrame, bounds: DataFrame, range_s: float, step_s: int, keys: list[str]) -> DataFrame:
    """Each sample to the hours that hold ticks whose trailing range contains it.

    ``_lo`` and ``_hi`` are the first and last such tick of the hour ``_part``.  A tick's
    range lies whole in the tick's hour, so hours of a series are evaluated apart and
    no task holds a series from its first to its last day.
    """
    step_us = step_s * MICROS
    range_us = int(round(range_s * MICROS))
    width = -(-max(HOUR_US, range_us) // step_us) * step_us
    first, last = (F.floor(F.col(c) / F.lit(width)).cast("long") for c in ("_lo", "_hi"))
    start = F.col("_part") * F.lit(width)
    return (samples.select(*keys, micros("ts").alias("_us"), "value")
            .join(F.broadcast(bounds), "site")
            .select(*keys, "_us", "value",
                    F.greatest(ceil_to(F.col("_us"), step_us), F.col("_first_tick")).alias("_lo"),
                    F.least(floor_to(F.col("_us") + F.lit(range_us - 1), step_us), F.col("_last_tick")).alias("_hi"))
            .filter(F.col("_lo") <= F.col("_hi"))
            .withColumn("_part", F.explode(F.sequence(first, last, F.lit(1).cast("long"))))
            .withColumns({"_lo": F.greatest("_lo", start), "_hi": F.least(F.col("_hi"), start + F.lit(width - step_us))}))


def range_stats(samples: DataFrame, bounds: DataFrame, range_s: float, step_s: int = 15,
                keys: list[str] = SERIES) -> DataFrame:
    """Per (keys, tick): count, first/last sample, resets and value changes."""
    w = Window.partitionBy(*keys, "_part").orderBy("_us", "value")
    placed = (_by_hour(samples, bounds, range_s, step_s, keys)
              .withColumns({"_place": F.row_number().over(w), "_prev_v": F.lag("value").over(w),
                            "_prev_us": F.lag("_us").over(w)}))
    ex = (placed.withColumn("_tick", F.explode(F.sequence("_lo", "_hi", F.lit(step_s * MICROS))))
          .withColumn("_pair_in", F.col("_prev_us").isNotNull()
                      & (F.col("_prev_us") > F.col("_tick") - F.lit(int(round(range_s * MICROS))))))
    return (ex.groupBy(*keys, "_part", "_tick")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("_us").alias("first_us"), F.max("_us").alias("last_us"),
                 F.min_by("value", "_place").alias("first_v"),
                 F.max_by("value", "_place").alias("last_v"),
                 F.sum(F.when(F.col("_pair_in") & (F.col("value") < F.col("_prev_v")),
                              F.col("_prev_v")).otherwise(F.lit(0.0))).alias("resets"),
                 F.sum(F.when(F.col("_pair_in") & (F.col("value") != F.col("_prev_v")), 1)
                       .otherwise(0)).cast("long").alias("changes"))
            .drop("_part"))


def increase_expr(range_s: float) -> F.Column:
    """Reset-corrected, extrapolated growth from ``range_stats`` columns."""
    span = (F.col("last_us") - F.col("first_us")) / F.lit(float(MICROS))
    gap = F.try_divide(span, F.col("n") - 1)
    delta = F.col("last_v") - F.col("first_v") + F.col("resets")
    tick_s = F.col("_tick") / F.lit(float(MICROS))
    to_start = F.col("first_us") / F.lit(float(MICROS)) - (tick_s - F.lit(float(range_s)))
    to_end = tick_s - F.col("last_us") / F.lit(float(MICROS))
    to_zero = F.try_divide(span * F.col("first_v"), delta)
    to_start = F.when((delta > 0) & (to_zero < to_start), to_zero).otherwise(to_start)
    threshold = gap * 1.1
    start_add = F.when(to_start < threshold, to_start).otherwise(gap / 2)
    end_add = F.when(to_end < threshold, to_end).otherwise(gap / 2)
    return F.try_divide(delta * (span + start_add + end_add), span)


def counter_increase(samples: DataFrame, bounds: DataFrame, range_s: float = 300,
                     step_s: int = 15) -> DataFrame:
    """``increase(m[range])`` per series and tick; needs two samples."""
    stats = range_stats(samples, bounds, range_s, step_s).filter(F.col("n") >= 2)
    return stats.select(*SERIES, from_micros("_tick").alias("tick"),
                        increase_expr(range_s).alias("increase")).filter(
        F.col("increase").isNotNull())


def counter_rate(samples: DataFrame, bounds: DataFrame, range_s: float = 60,
                 step_s: int = 15) -> DataFrame:
    """``rate(m[range])`` per series and tick: increase over the range seconds."""
    inc = counter_increase(samples, bounds, range_s, step_s)
    return inc.select(*SERIES, "tick", (F.col("increase") / F.lit(float(range_s))).alias("rate"))


def count_changes(samples: DataFrame, bounds: DataFrame, range_s: float = 60,
                  step_s: int = 15) -> DataFrame:
    """``changes(m[range])`` per series and tick, with a changed flag."""
    stats = range_stats(samples, bounds, range_s, step_s)
    return stats.select("site", "metric_name", "entity", from_micros("_tick").alias("tick"),
                        "changes", (F.col("changes") > 0).alias("changed"))


def sample_on_grid(samples: DataFrame, bounds: DataFrame, lookback_s: float = 300,
                   step_s: int = 15) -> DataFrame:
    """Latest sample within the lookback at every tick (instant-vector lookup).

    Each sample covers the ticks from its own time until the next sample or the
    end of the lookback, so every tick is served by exactly one sample and no
    per-tick aggregation is needed.  Of samples sharing a timestamp the largest counts.
    """
    w = Window.partitionBy(*SERIES, "_part").orderBy("_us", "value")
    until = F.coalesce(F.least(F.col("_hi"), floor_to(F.lead("_us").over(w) - 1, step_s * MICROS)), F.col("_hi"))
    return (_by_hour(samples, bounds, lookback_s, step_s, SERIES)
            .withColumn("_hi", until)
            .filter(F.col("_lo") <= F.col("_hi"))
            .select(*SERIES, F.explode(F.sequence("_lo", "_hi", F.lit(step_s * MICROS))).alias("_tick"), "value")
            .select(*SERIES, from_micros("_tick").alias("tick"), "value"))
