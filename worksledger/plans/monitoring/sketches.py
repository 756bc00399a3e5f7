"""Approximate aggregates over the contract feed, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.text import comparable_text
from worksledger.functions.times import utc_month
from worksledger.operators.keys import drop_blank_keys
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.sources.tables import read_table

# These sketch sizes give about 0.8% distinct count error, 0.1% rank error, and a frequency error of
# at most 0.03% of the total row count.
HLL_LOG_REGISTERS = 14
QUANTILE_SKETCH_SIZE = 4096
TRACKED_CONTRACTORS = 10_000

# Pre-aggregate the top-k sketches into this many groups so that no single task receives all of them.
MERGE_GROUPS = 256

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_contracts(records: DataFrame) -> DataFrame:
    """Count rows and estimate distinct contracts by region and month, with subtotals and a grand total."""
    group_cols = ["reported_region", "load_month"]
    base_sketches = (
        drop_blank_keys(records, "contract_id")
        .withColumn("load_month", utc_month("load_ts"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("contract_id", HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    grain = F.lit(["REGION_MONTH", "REGION", "MONTH", "ALL"])[F.grouping_id()]
    cubed = base_sketches.cube(*group_cols).agg(
        grain.alias("grain"),
        F.sum("records").alias("records"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # An unmerged sketch's estimate depends on row order. Union it with itself to make it deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return cubed.select(
        "grain", *group_cols, "records", estimate.alias("contracts_estimate")
    )


def estimate_budget_quantiles(contracts: DataFrame) -> DataFrame:
    """Estimate budget quantiles per category and year.

    The sketch stores integer cents, so each quantile is a budget value present in the input.
    """
    cents = (F.col("reported_budget") * 100).cast("bigint")
    sketches = (
        contracts.filter(F.isnotnull("reported_budget"))
        .groupBy("category", "infra_year")
        .agg(
            F.count("*").alias("contracts"),
            F.kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumn(
            "cents",
            F.kll_sketch_get_quantile_bigint("sketch", F.lit(list(QUANTILES.values()))),
        )
    )
    quantile_cols = [
        (F.col("cents")[index].cast("decimal(20,0)") / 100)
        .cast("decimal(18,2)")
        .alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return sketches.select("category", "infra_year", "contracts", *quantile_cols)


def estimate_frequent_contractors(
    records: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return contractors whose estimated share of non-blank contractor rows is at least ``min_share``."""
    contractors = records.select(
        comparable_text("contractor").alias("contractor")
    ).filter("contractor != ''")
    grouped = contractors.withColumn(
        "merge_group", F.spark_partition_id() % MERGE_GROUPS
    ).groupBy("merge_group")
    sketches = grouped.agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(contractor, {TRACKED_CONTRACTORS})").alias(
            "sketch"
        ),
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input produces no groups.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_CONTRACTORS})").alias("sketch"),
    )
    top_k = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {TRACKED_CONTRACTORS})")),
        "total_rows",
    )
    frequent = top_k.filter(F.col("count") >= min_share * F.col("total_rows"))
    return frequent.toDF("contractor", "rows_estimate", "total_rows")


@job
def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct contract count per region and month, with totals."""
    return estimate_distinct_contracts(read_table(spark, data_dir, "contract_records"))


@job
def approx_budget_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate budget quantiles of current contracts per category and funding year."""
    return estimate_budget_quantiles(read_current_contracts(spark, data_dir))


@job
def frequent_contractors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every contractor that appears in at least 0.5% of the feed's rows."""
    return estimate_frequent_contractors(
        read_table(spark, data_dir, "contract_records")
    )
