"""Budgets aggregated by each project's matched location rather than its reported region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import codes
from worksledger.functions.numbers import money_sum, coalesce_zero, ratio
from worksledger.functions.text import contains_any
from worksledger.plans.silver.places import MATCHED, read_places
from worksledger.plans.silver.projects import read_projects
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.sources.tables import read_table


def spending_by_town(
    projects: DataFrame,
    places: DataFrame,
    population_counts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute contract totals and per-capita budget for every city and municipality, even those with no contracts."""
    amount_cols = ["reported_budget", "flood_contract_cost"]
    totals = projects.groupBy("psgc_code").agg(
        F.count("*").alias("contracts"),
        F.count_if("in_flood_source").alias("flood_contracts"),
        *[money_sum(name).alias(name) for name in amount_cols],
    )
    budget_per_capita = F.when(
        F.col("population") > 0, ratio(coalesce_zero("reported_budget"), "population")
    )
    return (
        places.filter(contains_any("geographic_level", rules.town_levels))
        .join(totals, "psgc_code", "left")
        .join(population_counts.select("psgc_code", "population"), "psgc_code", "left")
        .select(
            "psgc_code",
            F.col("name").alias("place_name"),
            *[
                coalesce_zero(name).alias(name)
                for name in ("contracts", "flood_contracts", *amount_cols)
            ],
            "population",
            budget_per_capita.alias("budget_per_person"),
        )
    )


def spending_by_area(projects: DataFrame, places: DataFrame) -> DataFrame:
    """Roll up yearly contract totals by province, region and nation, with a bucket for unmatched projects."""
    amount_cols = ["reported_budget", "amount_paid"]
    sum_exprs = [coalesce_zero(money_sum(name)).alias(name) for name in amount_cols]
    town = F.when(F.col("psgc_match_status") == MATCHED, F.col("psgc_code")).alias(
        "town"
    )
    town_totals = projects.groupBy(town, "infra_year").agg(
        F.count("*").alias("contracts"), *sum_exprs
    )

    def build_area_struct(level: str, code: Column) -> Column:
        return F.struct(F.lit(level).alias("area_level"), code.alias("psgc_code"))

    null_code = F.lit(None).cast("string")
    matched_areas = F.array(
        build_area_struct("REGION", codes.ancestor_code("town", codes.REGION)),
        build_area_struct("PROVINCE", codes.ancestor_code("town", codes.PROVINCE)),
    )
    subnational = F.when(F.isnotnull("town"), matched_areas).otherwise(
        F.array(build_area_struct("UNPLACED", null_code))
    )
    area_totals = (
        town_totals.select(
            "*",
            F.inline(
                F.array_append(subnational, build_area_struct("NATION", null_code))
            ),
        )
        .groupBy("area_level", "psgc_code", "infra_year")
        .agg(F.sum("contracts").alias("contracts"), *sum_exprs)
    )
    national_budget = F.max(
        F.when(F.col("area_level") == "NATION", F.col("reported_budget"))
    )
    return area_totals.join(places, "psgc_code", "left").select(
        "area_level",
        F.coalesce("psgc_code", F.lit("0" * codes.CODE_WIDTH)).alias("area_code"),
        "infra_year",
        F.col("name").alias("area_name"),
        "contracts",
        *amount_cols,
        ratio(
            "reported_budget", national_budget.over(Window.partitionBy("infra_year"))
        ).alias("budget_share"),
    )


@job
def spending_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each town's contracts and budget relative to its population, including unfunded towns."""
    population_counts = read_table(spark, data_dir, "population_counts")
    return spending_by_town(
        read_projects(spark, data_dir), read_places(spark, data_dir), population_counts
    )


@job
def region_province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each year's budget is distributed across regions and provinces."""
    return spending_by_area(
        read_projects(spark, data_dir), read_places(spark, data_dir)
    )
