"""Usage and cost roll-ups: capacity saved by autoscaling, itemised cloud
cost, savings, multi-year total cost of ownership and migration break-even.

Replica usage is aggregated per site from the snapshots first; everything
after that is one row per site (times option, component or year), joined
with the fixed-size price list by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS_PER_MONTH = 730.0

# Maintenance rates swept by the break-even analysis (yearly share of capex).
MAINTENANCE_RATES = [0.08, 0.10, 0.12, 0.15, 0.18, 0.20]

COMPONENTS = ["control_plane", "base_nodes", "upf_nodes", "storage", "transfer", "monitoring"]


def replica_usage(snapshots: DataFrame) -> DataFrame:
    """Per site: number of non-null replica samples and their plain mean."""
    return (snapshots.filter(F.col("upf_replicas").isNotNull())
            .groupBy("site").agg(F.count(F.lit(1)).alias("n_samples"),
                                 F.avg("upf_replicas").alias("mean_replicas")))


def capacity_saving(snapshots: DataFrame, plans: DataFrame) -> DataFrame:
    return replica_usage(snapshots).join(plans, "site").select(
        "site", "n_samples", "mean_replicas", "fixed_replicas",
        (1.0 - F.col("mean_replicas") / F.col("fixed_replicas")).alias("saving"))


def region_prices(prices: DataFrame) -> DataFrame:
    """One row per region: node-hour price and the monthly cost of each other item."""
    monthly = F.col("unit_price_usd") * F.col("monthly_quantity")
    per = prices.groupBy("region", "component").agg(
        F.first("unit_price_usd").alias("price"), F.first(monthly).alias("monthly"))
    return per.groupBy("region").agg(
        F.max(F.when(F.col("component") == "node_hour", F.col("price"))).alias("node_hour"),
        F.max(F.when(F.col("component") == "control_plane_hour", F.col("monthly")))
        .alias("control_plane"),
        F.max(F.when(F.col("component") == "storage_gb_month", F.col("monthly"))).alias("storage"),
        F.max(F.when(F.col("component") == "transfer_gb", F.col("monthly"))).alias("transfer"),
        F.max(F.when(F.col("component") == "monitoring_month", F.col("monthly")))
        .alias("monitoring"))


def option_costs(snapshots: DataFrame, plans: DataFrame, prices: DataFrame) -> DataFrame:
    """Per site and option ('fixed', 'autoscaled'): monthly cost of each component."""
    sites = (replica_usage(snapshots).join(plans, "site")
             .join(F.broadcast(region_prices(prices)), "region"))
    opts = F.explode(F.array(
        F.struct(F.lit("fixed").alias("option"),
                 F.col("fixed_replicas").cast("double").alias("r")),
        F.struct(F.lit("autoscaled").alias("option"), F.col("mean_replicas").alias("r"))))
    per = sites.select("site", "base_nodes", "node_hour", "control_plane", "storage", "transfer",
                       "monitoring", "capex_usd", "maintenance_rate", "refresh_year",
                       "migration_usd", opts.alias("_o"))
    node = F.col("node_hour") * HOURS_PER_MONTH
    out = per.select(
        "site", F.col("_o.option").alias("option"), "capex_usd", "maintenance_rate",
        "refresh_year", "migration_usd", "control_plane",
        (F.col("base_nodes") * node).alias("base_nodes"),
        (F.col("_o.r") * node).alias("upf_nodes"), "storage", "transfer", "monitoring")
    return out.withColumn("total", sum(F.col(c) for c in COMPONENTS))


def itemised_cost(costs: DataFrame) -> DataFrame:
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).alias("m"))
                                for c in COMPONENTS + ["total"]])).alias("_c")
    return costs.select("site", "option", stack).select(
        "site", "option", "_c.component", F.col("_c.m").alias("monthly_usd"),
        (12.0 * F.col("_c.m")).alias("yearly_usd"))


def site_totals(costs: DataFrame) -> DataFrame:
    """One row per site with both options' monthly totals and the plan figures."""
    return costs.groupBy("site").agg(
        F.max(F.when(F.col("option") == "fixed", F.col("total"))).alias("fixed_monthly"),
        F.max(F.when(F.col("option") == "autoscaled", F.col("total"))).alias("autoscaled_monthly"),
        F.first("capex_usd").alias("capex_usd"), F.first("maintenance_rate").alias("maintenance_rate"),
        F.first("refresh_year").alias("refresh_year"), F.first("migration_usd").alias("migration_usd"))


def autoscaling_saving(costs: DataFrame) -> DataFrame:
    t = site_totals(costs)
    saving = F.col("fixed_monthly") - F.col("autoscaled_monthly")
    five = 60.0 * saving
    return t.select(
        "site", "fixed_monthly", "autoscaled_monthly", saving.alias("monthly_saving"),
        F.try_divide(100.0 * saving, F.col("fixed_monthly")).alias("monthly_pct"),
        (12.0 * saving).alias("yearly_saving"), five.alias("five_year_saving"),
        F.try_divide(100.0 * five, 60.0 * F.col("fixed_monthly") + F.col("migration_usd"))
        .alias("five_year_pct"))


def cumulative_tco(costs: DataFrame, years: int = 5) -> DataFrame:
    """Undiscounted annual and cumulative cost of hardware and both cloud options."""
    t = site_totals(costs)
    yrs = t.select("*", F.explode(F.sequence(F.lit(0), F.lit(years))).alias("year"))
    hw = F.when(F.col("year") == 0, F.col("capex_usd")).otherwise(
        F.col("maintenance_rate") * F.col("capex_usd")
        + F.when(F.col("year") == F.col("refresh_year"), F.col("capex_usd")).otherwise(0.0))

    def cloud(monthly: str) -> F.Column:
        return F.when(F.col("year") == 0, F.col("migration_usd")).otherwise(12.0 * F.col(monthly))

    opts = F.explode(F.array(
        F.struct(F.lit("hardware").alias("option"), hw.alias("annual_usd")),
        F.struct(F.lit("fixed").alias("option"), cloud("fixed_monthly").alias("annual_usd")),
        F.struct(F.lit("autoscaled").alias("option"),
                 cloud("autoscaled_monthly").alias("annual_usd")))).alias("_o")
    long = yrs.select("site", F.col("year").cast("int"), opts).select(
        "site", "_o.option", "year", "_o.annual_usd")
    w = Window.partitionBy("site", "option").orderBy("year")
    return long.withColumn("cumulative_usd", F.sum("annual_usd").over(w))


def break_even(costs: DataFrame, rates: list[float] = MAINTENANCE_RATES,
               horizon_months: int = 36) -> DataFrame:
    """Payback of moving from owned hardware to the autoscaled cloud, per rate."""
    t = site_totals(costs)
    swept = F.array_distinct(F.concat(F.array(*[F.lit(r) for r in rates]),
                                      F.array(F.col("maintenance_rate"))))
    per = t.select("site", "capex_usd", "migration_usd", "autoscaled_monthly",
                   F.explode(swept).alias("rate"))
    saving = F.col("rate") * F.col("capex_usd") / 12.0 - F.col("autoscaled_monthly")
    per = per.withColumn("monthly_saving", saving)
    months = F.when(F.col("monthly_saving") > 0, F.col("migration_usd") / F.col("monthly_saving"))
    first = F.filter(F.sequence(F.lit(0), F.lit(horizon_months)),
                     lambda m: m * F.col("monthly_saving") - F.col("migration_usd") >= 0)
    return per.select("site", "rate", "monthly_saving", months.alias("months"),
                      F.get(first, 0).cast("int").alias("first_month"))


def tco_breakdown(costs: DataFrame, years: int = 5) -> DataFrame:
    """Totals over ``years`` per site, option and category, with each category's share.

    Hardware splits into purchase (year 0 plus the refresh, when it falls inside
    the horizon) and maintenance; cloud options into migration and each monthly
    component over 12 x ``years`` months.
    """
    t = site_totals(costs)
    refresh = F.when((F.col("refresh_year") >= 1) & (F.col("refresh_year") <= years), 1.0).otherwise(0.0)
    hw = t.select("site", F.lit("hardware").alias("option"), F.explode(F.array(
        F.struct(F.lit("purchase").alias("category"),
                 (F.col("capex_usd") * (1.0 + refresh)).alias("usd")),
        F.struct(F.lit("maintenance").alias("category"),
                 (F.col("maintenance_rate") * F.col("capex_usd") * years).alias("usd")))).alias("_c"))
    months = 12.0 * years
    cloud = costs.select("site", "option", F.explode(F.array(
        F.struct(F.lit("migration").alias("category"), F.col("migration_usd").alias("usd")),
        *[F.struct(F.lit(c).alias("category"), (F.col(c) * months).alias("usd"))
          for c in COMPONENTS])).alias("_c"))
    long = hw.unionByName(cloud).select("site", "option", "_c.category", F.col("_c.usd").alias("usd"))
    total = F.sum("usd").over(Window.partitionBy("site", "option"))
    return long.select("site", "option", "category", F.col("usd").alias("total_usd"),
                       F.try_divide(F.col("usd"), total).alias("share"))
