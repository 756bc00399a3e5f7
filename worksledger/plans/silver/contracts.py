"""Deduplicate and merge the two feeds into one row per contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import coalesce_zero
from worksledger.operators import keys
from worksledger.operators.conform import merge_sources, provenance
from worksledger.operators.quality import QualityGate
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.scratch import materialize
from worksledger.sources.tables import read_table

# Grouping and join keys for the output of ``with_contract_key``.
CONTRACT_KEYS = [keys.KEY_HASH, "contract_id"]

# A row's position in the landing zone. Used as the tiebreaker for rows with no arrival sequence number.
LANDING_ORDER = ["run_id", "page_number", "position"]

# Contract-level fields taken from the first component.
COMPONENT_FIELDS = """
    description infra_type type_of_work reported_region reported_province reported_municipality deo
    abc contract_cost infra_year start_date completion_date contractor latitude longitude
""".split()

# Fields present in both feeds.
SHARED_FIELDS = """
    description infra_year contractor start_date completion_date reported_region deo latitude longitude
""".split()

MERGED_COLUMNS = """
    contract_id description category status reported_budget flood_abc flood_contract_cost amount_paid
    progress infra_year program_name source_of_funds contractor start_date completion_date
    reported_region reported_province reported_municipality deo latitude longitude flood_infra_type
    flood_type_of_work flood_record_count flood_value_conflict_flag in_dpwh_source in_flood_source
    project_source dpwh_source_run_id flood_source_run_id
""".split()


def with_contract_key(df: DataFrame) -> DataFrame:
    """Drop rows with a blank contract id and add the key hash used in ``CONTRACT_KEYS``."""
    return keys.with_key_hash(keys.drop_blank_keys(df, "contract_id"), "contract_id")


def current_contracts(records: DataFrame, keep_hash: bool = False) -> DataFrame:
    """Return the latest record per contract, by load time and then arrival order. Blank ids are dropped.

    With ``keep_hash``, the result can be joined on ``CONTRACT_KEYS`` without another shuffle.
    """
    latest = _get_latest_records(records)
    return latest if keep_hash else latest.drop(keys.KEY_HASH)


def flood_contracts(components: DataFrame) -> DataFrame:
    """Return one row per contract, with the ``flood_`` fields of its first component.

    Each component repeats the contract-level amounts, so they are checked for conflicts, never summed.
    """
    return _aggregate_components(components).drop(keys.KEY_HASH)


def merge_feeds(
    records: DataFrame,
    components: DataFrame,
    rules: Rules = DEFAULT_RULES,
    verify_ids: bool = False,
) -> DataFrame:
    """Merge current contracts with flood contracts; the flood feed only fills nulls in the primary feed.

    Budget, approved budget and contract cost are different measures and stay in separate columns. Each
    feed is shuffled once, because the join reuses the partitioning from deduplication. With
    ``verify_ids``, current contract ids are checked for uniqueness before the join.
    """
    current = (
        keys.require_unique(
            _get_latest_records(records), CONTRACT_KEYS, "current contracts"
        )
        if verify_ids
        else _get_latest_records(records)
    )
    merged = merge_sources(
        current,
        _aggregate_components(components),
        CONTRACT_KEYS,
        SHARED_FIELDS,
        prefix="flood_",
    )
    return merged.withColumns(
        {
            "category": F.coalesce(
                "category", F.when(F.col("in_secondary"), rules.flood_category)
            ),
            "reported_province": F.col("flood_reported_province"),
            "reported_municipality": F.col("flood_reported_municipality"),
            "flood_record_count": coalesce_zero("flood_record_count"),
            "flood_value_conflict_flag": F.coalesce(
                "flood_value_conflict_flag", F.lit(False)
            ),
            "in_dpwh_source": F.col("in_primary"),
            "in_flood_source": F.col("in_secondary"),
            "project_source": provenance(primary="DPWH", secondary="FLOOD"),
            "dpwh_source_run_id": F.col("run_id"),
        }
    ).select(*MERGED_COLUMNS)


def count_expected_contracts(records: DataFrame, components: DataFrame) -> int:
    """Return the expected row count after merging: the primary feed's contracts plus flood-only ones."""
    ids = records.select("contract_id").union(components.select("contract_id"))
    return keys.distinct_keys(ids, "contract_id").count()


def read_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "contract_records"), read_table(
        spark, data_dir, "flood_components"
    )


def read_current_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_contracts(read_table(spark, data_dir, "contract_records"))


def read_merged_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_feeds(*read_feeds(spark, data_dir))


def _get_latest_records(records: DataFrame) -> DataFrame:
    tiebreakers = ["record_id"] if "record_id" in records.columns else LANDING_ORDER
    return keys.latest_per_key(
        with_contract_key(records), CONTRACT_KEYS, ["load_ts", *tiebreakers]
    )


def _aggregate_components(components: DataFrame) -> DataFrame:
    aggregated = keys.collapse_to_first(
        with_contract_key(components),
        CONTRACT_KEYS,
        order=[
            "object_id",
            *(LANDING_ORDER if "position" in components.columns else []),
        ],
        columns=["object_id", *COMPONENT_FIELDS],
        flood_record_count=F.count("*"),
        flood_value_conflict_flag=keys.has_conflicting_values("abc", "contract_cost"),
        flood_source_run_id=F.max("run_id"),
    )
    rename_map = {name: f"flood_{name}" for name in COMPONENT_FIELDS}
    return aggregated.withColumnsRenamed(rename_map | {"object_id": "first_object_id"})


@job
def collapse_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flood feed to one row per contract, flagging conflicting component amounts."""
    return flood_contracts(read_table(spark, data_dir, "flood_components"))


@job
def merge_contract_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into one row per contract, and check the row count for lost or duplicate rows."""
    merged = materialize(read_merged_contracts(spark, data_dir))
    QualityGate(
        expected_rows=count_expected_contracts(*read_feeds(spark, data_dir))
    ).enforce(merged, "merged contracts")
    return merged
