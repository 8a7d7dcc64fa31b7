"""Statistical inference on grouped values: t tests, intervals, ANOVA, Tukey,
Kruskal-Wallis and bootstrap intervals.

Sufficient statistics (count, mean, variance, rank sums) are Spark
aggregates; only the final tail probabilities go through the Arrow-batched
helpers of ``corelens.functions.distributions``, one row per group.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corelens.functions import distributions as D

# Significance bands of a p-value: upper bound and label, in increasing order.
P_BANDS = [(0.001, "***"), (0.01, "**"), (0.05, "*")]
# Effect-size bands of eta squared: upper bound and label.
ETA_BANDS = [(0.06, "small"), (0.14, "medium")]

# Replicates that one bootstrap task draws at a time.
REPLICATE_BATCH = 100


def p_band(p: Column) -> Column:
    out = F.when(p.isNull(), F.lit(None).cast("string"))
    for bound, label in P_BANDS:
        out = out.when(p < bound, label)
    return out.otherwise("ns")


def group_moments(values: DataFrame, keys: list[str], v: str = "v") -> DataFrame:
    return values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"),
                                     F.stddev_samp(v).alias("s"))


def one_sample_t(values: DataFrame, group: str = "scenario") -> DataFrame:
    """Multi-replica values against the single-replica mean, per group."""
    base = values.filter(F.col("upf_replicas") == 1).groupBy(group).agg(F.avg("v").alias("mu"))
    sample = group_moments(values.filter(F.col("upf_replicas") > 1), [group])
    groups = values.select(group).distinct()
    j = groups.join(sample, group, "left").join(base, group, "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    valid = (n >= 2) & (F.col("s") > 0) & F.col("mu").isNotNull()
    t = F.when(valid, (F.col("mean") - F.col("mu")) / (F.col("s") / F.sqrt(n)))
    return j.select(group, n.cast("long").alias("n"), "mu", t.alias("t"),
                    (n - 1).cast("long").alias("df"),
                    F.when(valid, (F.col("mean") - F.col("mu")) / F.col("s")).alias("cohens_d")
                    ).withColumn("p_value", D.t_two_sided_p(F.col("t"), F.col("df").cast("double"))
                                 ).select(group, "n", "mu", "t", "df", "p_value", "cohens_d")


def welch_t(values: DataFrame, group: str = "scenario", low_max: float = 2.0,
            full: float = 5.0) -> DataFrame:
    """Welch test between low-replica (<= low_max) and full-replica (= full) values."""
    tagged = values.withColumn("_g", F.when(F.col("upf_replicas") <= low_max, "a")
                               .when(F.col("upf_replicas") == full, "b"))
    m = group_moments(tagged.filter(F.col("_g").isNotNull()), [group, "_g"])
    wide = m.groupBy(group).pivot("_g", ["a", "b"]).agg(
        F.first("n").alias("n"), F.first("mean").alias("mean"), F.first("s").alias("s"))
    groups = values.select(group).distinct()
    w = groups.join(wide, group, "left")
    na, nb = F.coalesce(F.col("a_n"), F.lit(0)), F.coalesce(F.col("b_n"), F.lit(0))
    va, vb = F.col("a_s") ** 2 / na, F.col("b_s") ** 2 / nb
    valid = (na >= 2) & (nb >= 2)
    se = F.sqrt(va + vb)
    t = F.when(valid, F.try_divide(F.col("a_mean") - F.col("b_mean"), se))
    dfw = F.when(valid, F.try_divide((va + vb) ** 2, va ** 2 / (na - 1) + vb ** 2 / (nb - 1)))
    pooled = F.sqrt(((na - 1) * F.col("a_s") ** 2 + (nb - 1) * F.col("b_s") ** 2) / (na + nb - 2))
    d = F.when(valid, F.try_divide(F.col("a_mean") - F.col("b_mean"), pooled))
    out = w.select(group, na.cast("long").alias("n_a"), nb.cast("long").alias("n_b"),
                   t.alias("t"), dfw.alias("df_welch"),
                   F.when(valid, na + nb - 2).cast("long").alias("df_pooled"),
                   d.alias("cohens_d"))
    out = out.withColumn("p_value", D.t_two_sided_p(F.col("t"), F.col("df_welch")))
    return out.select(group, "n_a", "n_b", "t", "df_welch", "df_pooled", "p_value", "cohens_d",
                      p_band(F.col("p_value")).alias("band"))


def mean_interval(values: DataFrame, group: str = "scenario", level: float = 0.95) -> DataFrame:
    m = group_moments(values, [group])
    se = F.col("s") / F.sqrt(F.col("n"))
    out = m.select(group, "n", "mean", F.when(F.col("n") >= 2, se).alias("se"))
    tq = D.t_quantile_col(F.lit(0.5 + level / 2.0), (F.col("n") - 1).cast("double"))
    out = out.withColumn("_tq", F.when(F.col("n") >= 2, tq))
    return out.select(group, "n", "mean", "se", (F.col("mean") - F.col("_tq") * F.col("se"))
                      .alias("lo"), (F.col("mean") + F.col("_tq") * F.col("se")).alias("hi"))


def anova_parts(values: DataFrame, group: str = "scenario") -> DataFrame:
    """One row: between and within sums of squares, k and N.

    Within-group squares come from Spark's streaming variance (no
    ``sum(v^2) - n mean^2`` cancellation); between-group squares are taken
    around the grand mean of the small per-group table.
    """
    g = values.groupBy(group).agg(F.count(F.lit(1)).alias("_gn"), F.avg("v").alias("_gmean"),
                                  F.coalesce(F.var_samp("v"), F.lit(0.0)).alias("_gvar"))
    totals = g.agg(F.count(F.lit(1)).alias("k"), F.sum("_gn").alias("N"),
                   (F.sum(F.col("_gn") * F.col("_gmean")) / F.sum("_gn")).alias("_grand"))
    return g.crossJoin(totals).groupBy("k", "N").agg(
        F.sum(F.col("_gn") * (F.col("_gmean") - F.col("_grand")) ** 2).alias("ssb"),
        F.sum((F.col("_gn") - 1) * F.col("_gvar")).alias("ssw"))


def anova(values: DataFrame, group: str = "scenario") -> DataFrame:
    p = anova_parts(values, group)
    dfb, dfw = F.col("k") - 1, F.col("N") - F.col("k")
    f = F.try_divide(F.col("ssb") / dfb, F.col("ssw") / dfw)
    out = p.select(f.alias("f"), dfb.cast("long").alias("df_between"),
                   dfw.cast("long").alias("df_within"))
    out = out.withColumn("p_value", D.f_sf_col(F.col("f"), F.col("df_between").cast("double"),
                                               F.col("df_within").cast("double")))
    eta = F.try_divide(F.col("f") * F.col("df_between"),
                       F.col("f") * F.col("df_between") + F.col("df_within"))
    band = F.when(eta.isNull(), None)
    for bound, label in ETA_BANDS:
        band = band.when(eta < bound, label)
    return out.select("f", "df_between", "df_within", "p_value", eta.alias("eta_sq"),
                      band.otherwise("large").alias("band"))


def tukey_hsd(values: DataFrame, group: str = "scenario", alpha: float = 0.05) -> DataFrame:
    """All pairs g1 < g2 of groups with Tukey-adjusted p-values and intervals.

    The pair table is built from the per-group summary (one row per group),
    so its size is the square of the number of groups, not of the values.
    """
    g = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.avg("v").alias("mean"))
    parts = anova_parts(values, group).select(
        "k", (F.col("N") - F.col("k")).alias("dfw"),
        (F.col("ssw") / (F.col("N") - F.col("k"))).alias("mse"))
    a = g.select(F.col(group).alias("g1"), F.col("n").alias("n1"), F.col("mean").alias("m1"))
    b = g.select(F.col(group).alias("g2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    pairs = a.join(b, F.col("g1") < F.col("g2")).join(F.broadcast(parts), how="inner")
    se = F.sqrt(F.col("mse") / 2.0 * (1.0 / F.col("n1") + 1.0 / F.col("n2")))
    out = pairs.select("g1", "g2", (F.col("m2") - F.col("m1")).alias("diff"), se.alias("se"),
                       F.col("k").cast("double").alias("k"), F.col("dfw").cast("double").alias("dfw"))
    q = F.try_divide(F.abs(F.col("diff")), F.col("se"))
    out = (out.withColumn("p_adj", D.tukey_sf_col(q, F.col("k"), F.col("dfw")))
           .withColumn("_qc", D.tukey_quantile_col(F.lit(1.0 - alpha), F.col("k"), F.col("dfw"))))
    return out.select("g1", "g2", "diff", "p_adj",
                      (F.col("diff") - F.col("_qc") * F.col("se")).alias("lo"),
                      (F.col("diff") + F.col("_qc") * F.col("se")).alias("hi"),
                      (F.col("p_adj") < alpha).alias("reject"))


def running_sums(rows: DataFrame, keys: list[str], order: str, columns: list[str],
                 descending: bool = False, parts: int = 200) -> DataFrame:
    """Sums of ``columns`` over a row and all rows before it by ``order``, per key, as ``run_<column>``.

    ``order`` must be distinct within a key.  Approximate quantiles cut every key into ranges;
    sums run inside each range and start from the totals of the ranges before it, so the rows
    of one key spread over many tasks.  The sums are exact wherever the cuts fall.
    """
    probe = [i / parts for i in range(1, parts)]
    cuts = rows.groupBy(*keys).agg(F.percentile_approx(order, probe, 10 * parts).alias("_cuts"))
    placed = rows.join(cuts, keys) if keys else rows.join(F.broadcast(cuts))
    before = F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col(order))), F.lit(0))
    placed = placed.withColumn("_range", -before if descending else before).drop("_cuts")
    totals = placed.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_sum_{c}") for c in columns])
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "_range", *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_sum_{c}")
                                              for c in columns])
    inside = Window.partitionBy(*keys, "_range").orderBy(F.desc(order) if descending else F.asc(order))
    return placed.join(starts, [*keys, "_range"]).select(
        *rows.columns, *[(F.col(f"_sum_{c}") + F.sum(c).over(inside)).alias(f"run_{c}") for c in columns])


def average_ranks(counts: DataFrame, v: str = "v", n: str = "n") -> DataFrame:
    """``rank`` of every distinct value that occurs ``n`` times, ties averaged."""
    return running_sums(counts, [], v, [n]).select(v, n, (F.col(f"run_{n}") - (F.col(n) - 1) / 2.0).alias("rank"))


def kruskal_wallis(values: DataFrame, group: str = "scenario") -> DataFrame:
    """H test of equal distributions.  Values are counted per group first; only counts are ranked and joined."""
    counts = values.groupBy(group, "v").agg(F.count(F.lit(1)).alias("c"))
    ranks = average_ranks(counts.groupBy("v").agg(F.sum("c").alias("n")))
    per_group = counts.join(ranks, "v").groupBy(group).agg(F.sum("c").alias("n"), F.sum(F.col("rank") * F.col("c")).alias("r"))
    size = F.col("n").cast("double")
    ties = ranks.agg(F.sum(size ** 3 - size).alias("tie"))
    agg = per_group.agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
                        F.sum(F.col("r") ** 2 / F.col("n")).alias("rsq"))
    both = agg.join(ties, how="inner")
    n = F.col("N").cast("double")
    h0 = 12.0 / (n * (n + 1)) * F.col("rsq") - 3.0 * (n + 1)
    h = F.try_divide(h0, 1.0 - F.col("tie") / (n ** 3 - n))
    out = both.select(h.alias("h"), (F.col("k") - 1).cast("long").alias("df"))
    return out.withColumn("p_value", D.chi2_sf_col(F.col("h"), F.col("df").cast("double")))


def _generator(seed: int, *parts: object) -> np.random.Generator:
    """Random numbers that depend on the seed and the parts alone, not on partitions or retries."""
    return np.random.default_rng([seed, zlib.crc32(repr([str(p) for p in parts]).encode())])


def bootstrap_sums(rows: DataFrame, keys: list[str], sums: dict[str, Column], replicates: int, seed: int) -> DataFrame:
    """Per (keys, replicate): the sums of the given columns over as many rows as the key has,
    drawn with replacement, and that number as ``draws``.  Null adds nothing to a sum.

    Equal rows are counted first.  Each replicate then splits its draws over blocks of a key's
    distinct rows and, within each block, over the rows: together one multinomial draw.  A key
    of m distinct rows has about sqrt(m) blocks of sqrt(m) rows, so neither step holds a whole key.
    """
    clash = {"_n", "_parts", "_block", "_batch", "_draws", "replicate", "draws"}.intersection(sums)
    if clash:
        raise ValueError(f"sum names collide with working columns: {sorted(clash)}")
    names = list(sums)
    distinct = (rows.select(*keys, *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(k) for k, c in sums.items()])
                .groupBy(*keys, *names).agg(F.count(F.lit(1)).alias("_n")))
    parts = distinct.groupBy(*keys).agg(F.ceil(F.sqrt(F.count(F.lit(1)))).alias("_parts"))
    blocks = distinct.join(parts, keys).withColumn("_block", F.pmod(F.xxhash64(*names), "_parts")).drop("_parts")
    batches = F.explode(F.sequence(F.lit(0), F.lit((replicates - 1) // REPLICATE_BATCH))).alias("_batch")
    sizes = blocks.groupBy(*keys, "_block").agg(F.sum("_n").alias("_n")).select("*", batches)

    def split(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_block")
        n = pdf["_n"].to_numpy()
        size = min(REPLICATE_BATCH, replicates - int(key[-1]) * REPLICATE_BATCH)
        drawn = _generator(seed, *key).multinomial(n.sum(), n / n.sum(), size=size)
        return pdf[[*keys, "_block", "_batch"]].assign(_draws=list(drawn.T))

    def resample(key: tuple, pdf: pd.DataFrame, shares: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(names)
        n, x = pdf["_n"].to_numpy(), pdf[names].to_numpy()
        rng, out = _generator(seed, "rows", *key), []
        for batch, draws in shares.sort_values("_batch")[["_batch", "_draws"]].itertuples(index=False):
            part = pd.DataFrame(rng.multinomial(draws, n / n.sum()) @ x, columns=names)
            part["replicate"] = np.arange(len(draws)) + batch * REPLICATE_BATCH + 1
            part["draws"] = np.asarray(draws, dtype=float)
            out.append(part)
        found = pd.concat(out)
        for i, k in enumerate(keys):
            found[k] = key[i]
        return found

    key_types = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in distinct.select(*keys).schema)
    shares = sizes.groupBy(*keys, "_batch").applyInPandas(
        split, f"{key_types}_block long, _batch int, _draws array<long>")
    drawn = blocks.groupBy(*keys, "_block").cogroup(shares.groupBy(*keys, "_block")).applyInPandas(
        resample, key_types + "replicate int, draws double, " + ", ".join(f"`{k}` double" for k in names))
    return drawn.groupBy(*keys, "replicate").agg(*[F.sum(c).alias(c) for c in ["draws", *names]])


def bootstrap_interval(values: DataFrame, keys: list[str], v: str, replicates: int = 1000, seed: int = 42, level: float = 0.95) -> DataFrame:
    """Percentile bootstrap interval of the mean of ``v`` per key.

    Columns: keys, mean (exact, full data), lo, hi, half_width.
    """
    reps = bootstrap_sums(values, keys, {"_s": F.col(v)}, replicates, seed)
    tail = (1.0 - level) / 2.0
    ci = (reps.withColumn("_m", F.try_divide(F.col("_s"), F.col("draws")))
          .groupBy(*keys).agg(F.percentile("_m", tail).alias("lo"),
                              F.percentile("_m", 1.0 - tail).alias("hi")))
    exact = values.groupBy(*keys).agg(F.avg(v).alias("mean"))
    return exact.join(ci, keys).select(*keys, "mean", "lo", "hi",
                                       ((F.col("hi") - F.col("lo")) / 2.0).alias("half_width"))


def bootstrap_mean(values: DataFrame, group: str = "scenario", replicates: int = 1000,
                   seed: int = 42, level: float = 0.95) -> DataFrame:
    return bootstrap_interval(values, [group], "v", replicates, seed, level)


def bootstrap_difference(values: DataFrame, group: str = "scenario", low_max: float = 2.0,
                         full: float = 5.0, replicates: int = 5000, seed: int = 42,
                         level: float = 0.95) -> DataFrame:
    tagged = (values.withColumn("_g", F.when(F.col("upf_replicas") <= low_max, "a")
                                .when(F.col("upf_replicas") == full, "b"))
              .filter(F.col("_g").isNotNull()))
    reps = bootstrap_sums(tagged, [group, "_g"], {"_s": F.col("v")}, replicates, seed)
    means = reps.withColumn("_m", F.try_divide(F.col("_s"), F.col("draws")))
    diff = (means.groupBy(group, "replicate")
            .agg(F.sum(F.when(F.col("_g") == "a", F.col("_m"))).alias("_a"),
                 F.sum(F.when(F.col("_g") == "b", F.col("_m"))).alias("_b"),
                 F.count(F.lit(1)).alias("_k"))
            .filter(F.col("_k") == 2)
            .withColumn("_d", F.col("_a") - F.col("_b")))
    tail = (1.0 - level) / 2.0
    ci = diff.groupBy(group).agg(F.percentile("_d", tail).alias("lo"),
                                 F.percentile("_d", 1.0 - tail).alias("hi"))
    exact = (tagged.groupBy(group).agg(
        F.avg(F.when(F.col("_g") == "a", F.col("v"))).alias("_ma"),
        F.avg(F.when(F.col("_g") == "b", F.col("v"))).alias("_mb"))
        .filter(F.col("_ma").isNotNull() & F.col("_mb").isNotNull()))
    return exact.join(ci, group).select(group, (F.col("_ma") - F.col("_mb")).alias("diff"),
                                        "lo", "hi")
