"""Cost jobs: replica capacity saved, itemised cloud cost, savings, total
cost of ownership and migration break-even per site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corelens.operators import cost
from corelens.plans.runs import snapshots, table


def option_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost.option_costs(snapshots(spark, base_dir), table(spark, base_dir, "site_plans"),
                             table(spark, base_dir, "price_list"))


def capacity_saving(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost.capacity_saving(snapshots(spark, base_dir), table(spark, base_dir, "site_plans"))


def itemised_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost.itemised_cost(option_costs(spark, base_dir))


def autoscaling_saving(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost.autoscaling_saving(option_costs(spark, base_dir))


def cumulative_tco(spark: SparkSession, base_dir: str, years: int = 5) -> DataFrame:
    return cost.cumulative_tco(option_costs(spark, base_dir), years)


def break_even(spark: SparkSession, base_dir: str) -> DataFrame:
    return cost.break_even(option_costs(spark, base_dir))


def tco_breakdown(spark: SparkSession, base_dir: str, years: int = 5) -> DataFrame:
    return cost.tco_breakdown(option_costs(spark, base_dir), years)
