"""Contract awards and pricing by contractor. A joint venture counts as one contractor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import money_sum, ratio
from worksledger.functions.text import comparable_text
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.keys import drop_blank_keys, first_per_key, top_per_key
from worksledger.operators.ordered import (
    is_median_row,
    with_group_position,
    running_total,
)
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.scratch import materialize
from worksledger.sources.tables import read_table


def with_named_contractor(contracts: DataFrame) -> DataFrame:
    """Normalize case and whitespace in contractor names and drop rows without one."""
    return contracts.withColumn("contractor", comparable_text("contractor")).filter(
        "contractor != ''"
    )


def aggregate_awards(
    contracts: DataFrame, market_keys: list[str], with_totals: bool = False
) -> DataFrame:
    """Count and sum positive contract budgets per market and contractor, skipping rows with null ``market_keys``.

    ``with_totals`` adds a subtotal row for each market, with a null contractor.
    """
    funded = (
        with_named_contractor(contracts)
        .filter("reported_budget > 0")
        .dropna(subset=market_keys)
    )
    group_keys = [*market_keys, "contractor"]
    grouped = (
        funded.groupingSets([group_keys, market_keys], *group_keys)
        if with_totals
        else funded.groupBy(*group_keys)
    )
    return grouped.agg(
        F.count("*").alias("contracts"),
        money_sum("reported_budget").alias("reported_budget"),
    )


def rank_contractors(contracts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` contractors by budget per region and funding year, with their budget share.

    Rankings and totals are computed in one scan of the contracts; only that small result is read twice.
    """
    market_keys = ["reported_region", "infra_year"]
    order_by = [F.desc("reported_budget"), "contractor"]
    awards = aggregate_awards(contracts, market_keys, with_totals=True).withColumn(
        "is_total", F.isnull("contractor")
    )
    ranked = materialize(
        top_per_key(awards, [*market_keys, "is_total"], order_by, top_n, "position")
    )
    top_awards = ranked.filter("not is_total")
    totals = ranked.filter("is_total").select(
        *market_keys, F.col("reported_budget").alias("market_budget")
    )
    share = ratio("reported_budget", "market_budget").alias("budget_share")
    return join_group_aggregates(top_awards, totals, market_keys).select(
        *market_keys, "position", "contractor", "contracts", "reported_budget", share
    )


def measure_concentration(contracts: DataFrame) -> DataFrame:
    """Compute each office's Herfindahl index, top budget share, and fewest contractors holding half its budget."""
    order_by = [F.desc("reported_budget"), "contractor"]
    awards = running_total(
        aggregate_awards(contracts, ["deo"]), ["deo"], order_by, "reported_budget"
    )
    share = ratio("reported_budget", "group_total")
    preceding_total = F.col("running_total") - F.col("reported_budget")
    return awards.groupBy("deo").agg(
        F.sum("contracts").alias("contracts"),
        F.count("*").alias("contractors"),
        F.sum(share * share).alias("concentration_index"),
        F.max(share).alias("top_share"),
        F.count_if(preceding_total * 2 < F.col("group_total")).alias(
            "contractors_for_half"
        ),
    )


def compare_cost_to_ceiling(components: DataFrame) -> DataFrame:
    """Compare awarded costs with the approved budget (the maximum allowed bid) for each office."""
    deduplicated = first_per_key(
        drop_blank_keys(components, "contract_id"), ["contract_id"], ["object_id"]
    )
    ceiling = F.col("abc")
    cost = F.col("contract_cost")
    priced = deduplicated.filter((ceiling > 0) & cost.isNotNull()).select(
        "object_id", "deo", ceiling, cost
    )
    return (
        with_group_position(
            priced.withColumn("ratio", ratio(cost, ceiling)), ["deo"], ["ratio"]
        )
        .groupBy("deo")
        .agg(
            F.count("*").alias("contracts"),
            F.count_if((cost * 100 >= ceiling * 99) & (cost <= ceiling)).alias(
                "near_ceiling"
            ),
            F.count_if(cost > ceiling).alias("over_ceiling"),
            F.avg(F.when(is_median_row(), F.col("ratio"))).alias("median_ratio"),
            money_sum(ceiling - cost).alias("savings"),
        )
    )


@job
def top_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten largest contractors in each region and funding year."""
    return rank_contractors(read_current_contracts(spark, data_dir))


@job
def office_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each district office's budget is among its contractors."""
    return measure_concentration(read_current_contracts(spark, data_dir))


@job
def cost_to_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per office how close flood-control awards are to the bid ceiling, a sign of weak competition."""
    return compare_cost_to_ceiling(read_table(spark, data_dir, "flood_components"))
