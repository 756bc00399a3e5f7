"""Connected components and PageRank on the joint venture graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import coalesce_zero
from worksledger.functions.text import comparable_text
from worksledger.operators.graph import connected_components, weighted_pagerank
from worksledger.operators.joins import join_group_aggregates
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.scratch import materialize


def count_contracts_by_firm_set(contracts: DataFrame) -> DataFrame:
    """Count contracts per distinct set of ``firms``, whether a single firm or a joint venture."""
    firm_names = F.transform(
        F.split(comparable_text("contractor"), "/"), lambda name: F.trim(name)
    )
    firms = F.sort_array(F.array_remove(F.array_distinct(firm_names), "")).alias(
        "firms"
    )
    counts = (
        contracts.groupBy("contractor")
        .count()
        .groupBy(firms)
        .agg(F.sum("count").alias("contracts"))
    )
    return materialize(counts).filter(F.size("firms") > 0)


def build_partnership_edges(firm_sets: DataFrame) -> DataFrame:
    """Build ``firm`` to ``partner`` edges in both directions, weighted by shared contract count.

    Pairs are exploded from a single contractor name, so a high-degree firm adds only its own edges.
    """
    return (
        firm_sets.withColumn("firm", F.explode("firms"))
        .withColumn("partner", F.explode(F.array_remove("firms", F.col("firm"))))
        .groupBy("firm", "partner")
        .agg(F.sum("contracts").alias("contracts"))
    )


def group_firms(contracts: DataFrame) -> DataFrame:
    """Assign each firm to its connected component in the joint venture graph."""
    firm_sets = count_contracts_by_firm_set(contracts)
    members = firm_sets.select(
        F.col("firms")[0].alias("lead"), F.explode("firms").alias("firm"), "contracts"
    )
    components = connected_components(
        members.filter("lead != firm").select("lead", "firm")
    ).toDF("firm", "component")
    partner_counts = (
        build_partnership_edges(firm_sets)
        .groupBy("firm")
        .agg(F.count("*").alias("partners"))
    )
    # Attribute each contract to its first firm only, to avoid double counting in group totals.
    lead_contract_count = coalesce_zero(
        F.sum(F.when(F.col("lead") == F.col("firm"), F.col("contracts")))
    )
    firms = materialize(
        members.groupBy("firm")
        .agg(F.sum("contracts").alias("contracts"), lead_contract_count.alias("led"))
        .join(partner_counts, "firm", "left")
        .join(components, "firm", "left")
        .withColumns(
            {
                "component": F.coalesce("component", "firm"),
                "partners": coalesce_zero("partners"),
            }
        )
    )
    group_totals = firms.groupBy("component").agg(
        F.min("firm").alias("group_id"),
        F.count("*").alias("group_firms"),
        F.sum("led").alias("group_contracts"),
    )
    joined = join_group_aggregates(firms, group_totals, ["component"])
    return joined.select(
        "firm", "group_id", "group_firms", "partners", "contracts", "group_contracts"
    )


def score_influence(contracts: DataFrame) -> DataFrame:
    """Compute PageRank for each firm that has partners, weighted by shared contract count."""
    edges = build_partnership_edges(count_contracts_by_firm_set(contracts)).toDF(
        "node", "neighbour", "weight"
    )
    return weighted_pagerank(edges).toDF("firm", "partner_weight", "influence")


@job
def joint_venture_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group firms linked directly or transitively by joint ventures, as they might not be competing."""
    return group_firms(read_current_contracts(spark, data_dir))


@job
def partner_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score firms by their centrality in the joint venture graph."""
    return score_influence(read_current_contracts(spark, data_dir))
