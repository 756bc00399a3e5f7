"""Detection of contracts that need manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.flags import is_inside_country
from worksledger.functions.numbers import money_sum, coalesce_zero
from worksledger.functions.text import comparable_text, content_hash
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.ordered import exact_median, with_group_position
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.plans.silver.places import MATCHED
from worksledger.plans.silver.projects import read_projects
from worksledger.scratch import materialize

REVIEW_REASONS = {
    "PAID_ZERO": "amount_paid_zero_flag",
    "PAID_OVER_BUDGET": "amount_paid_over_budget_flag",
    "PROGRESS_RANGE": "progress_out_of_range_flag",
    "OUTSIDE_BOUNDS": "coordinate_outside_philippines_flag",
    "VALUE_CONFLICT": "flood_value_conflict_flag",
}

# The median absolute deviation (MAD) of a standard normal variable, which scales the modified z-score.
MODIFIED_Z_SCORE_FACTOR = 0.6745


def build_review_queue(projects: DataFrame) -> DataFrame:
    """Return one row per project and review reason, ranked by descending budget within each office and reason."""
    flag_reasons = [
        F.when(F.col(flag), reason) for reason, flag in REVIEW_REASONS.items()
    ]
    reasons = F.array_compact(
        F.array(*flag_reasons, F.nullif("psgc_match_status", F.lit(MATCHED)))
    )
    entries = projects.withColumn("reasons", reasons).select(
        "contract_id",
        F.explode("reasons").alias("reason"),
        "deo",
        "reported_budget",
        F.size("reasons").alias("reason_count"),
    )
    ranked = with_group_position(
        entries,
        ["deo", "reason"],
        [F.desc_nulls_last("reported_budget"), "contract_id"],
    )
    return ranked.select(*entries.columns, F.col("position").alias("queue_position"))


def find_duplicate_works(contracts: DataFrame) -> DataFrame:
    """Return contracts with the same coordinates and full description, ignoring case and spacing differences."""
    work_keys = ["text_hash", "latitude", "longitude"]
    candidates = contracts.filter(
        is_inside_country() & F.col("description").rlike(r"\S")
    )
    # Descriptions can be many pages long, so shuffle only their SHA-256 hash.
    works = materialize(
        candidates.withColumn(
            "text_hash", F.unhex(content_hash(comparable_text("description")))
        ).select(*work_keys, "contract_id", "infra_year", "reported_budget")
    )
    earliest_first = F.struct(F.isnull("infra_year"), "infra_year", "contract_id")
    groups = works.groupBy(*work_keys).agg(
        F.min_by("contract_id", earliest_first).alias("first_contract_id"),
        F.count("*").alias("group_contracts"),
        F.count_distinct("infra_year").alias("group_years"),
        coalesce_zero(money_sum("reported_budget")).alias("group_budget"),
    )
    return join_group_aggregates(
        works.select(*work_keys, "contract_id"),
        groups.filter("group_contracts > 1"),
        work_keys,
    ).drop(*work_keys)


def find_budget_outliers(
    contracts: DataFrame, min_peers: int = 10, min_score: float = 3.5
) -> DataFrame:
    """Return budget outliers within each category and year, using the modified z-score of the log budget.

    The score is based on medians, so it is robust to the outliers it detects.
    """
    group_keys = ["category", "infra_year"]
    funded = materialize(
        contracts.filter("reported_budget > 0").select(
            "contract_id", *group_keys, "reported_budget"
        )
    )
    log_budgets = funded.withColumn("size", F.ln("reported_budget"))
    medians = materialize(
        exact_median(log_budgets, group_keys, "size").filter(
            F.col("group_size") >= min_peers
        )
    )

    deviation = F.col("size") - F.col("centre")
    centred = join_group_aggregates(
        log_budgets, medians.toDF(*group_keys, "centre", "peers"), group_keys
    ).withColumn("distance", F.abs(deviation))
    group_mads = exact_median(centred, group_keys, "distance").select(
        *group_keys, F.col("median").alias("spread")
    )

    z_score = F.try_divide(MODIFIED_Z_SCORE_FACTOR * deviation, "spread")
    outliers = join_group_aggregates(centred, group_mads, group_keys).filter(
        F.abs(z_score) > min_score
    )
    return outliers.select(
        *funded.columns,
        "peers",
        F.exp("centre").alias("typical_budget"),
        z_score.alias("score"),
    )


@job
def contract_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a review queue per district office from the project table's flags, largest budgets first."""
    return build_review_queue(read_projects(spark, data_dir))


@job
def twice_funded_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """List distinct contracts for the same work at the same location."""
    return find_duplicate_works(read_current_contracts(spark, data_dir))


@job
def budget_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List budget outliers among comparable contracts, such as amounts in the wrong unit."""
    return find_budget_outliers(read_current_contracts(spark, data_dir))
