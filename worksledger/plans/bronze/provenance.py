"""Trace contract lineage back to the landed source pages."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.errors import MissingInputError
from worksledger.functions import first_matching_label
from worksledger.operators.frames import labelled_union
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.keys import drop_blank_keys
from worksledger.plans import layers
from worksledger.plans.audits.manifests import read_batch_manifests
from worksledger.plans.bronze.all_sources import preparing
from worksledger.plans.silver.contracts import LANDING_ORDER
from worksledger.run import Run
from worksledger.sources.landing import open_landing
from worksledger.sources.warehouse import Warehouse

FEED_TABLES = {"contracts": layers.CONTRACT_RECORDS, "flood": layers.FLOOD_COMPONENTS}
PAGE = ["source_kind", "run_id", "page_number"]


def trace_contract_lineage(warehouse: Warehouse) -> DataFrame:
    """Return each published feed row with its page's file name and hash, and its ``role`` in the merge.

    One row per contract and feed is ``USED``. Other contract records are ``SUPERSEDED``, other
    components are ``COLLAPSED``, and rows with a blank id are ``NO_KEY``. Reads only the tables and
    their snapshot manifests. Raises ``MissingInputError`` if a row's page is not in any manifest.
    """
    priorities = {"contracts": F.unix_micros("load_ts"), "flood": F.col("object_id")}
    feeds, manifests = {}, {}
    for kind, table in FEED_TABLES.items():
        sort_key = F.struct(priorities[kind].alias("priority"), *LANDING_ORDER).alias(
            "standing"
        )
        feeds[kind] = warehouse.read(table).select(
            *LANDING_ORDER, "contract_id", sort_key
        )
        _, manifests[kind] = read_batch_manifests(
            warehouse, kind, posixpath.basename(warehouse.folders(table)[0])
        )
    rows = labelled_union("source_kind", feeds)
    manifest_entries = labelled_union("source_kind", manifests)
    if (
        unmatched_page := rows.select(*PAGE)
        .distinct()
        .join(manifest_entries, PAGE, "left_anti")
        .first()
    ):
        raise MissingInputError(
            "no {} manifest of {} lists its page {}".format(*unmatched_page)
        )

    is_record = F.col("source_kind") == "contracts"
    sort_key = F.col("standing")
    selected_sort_keys = (
        drop_blank_keys(rows, "contract_id")
        .groupBy("contract_id")
        .agg(
            F.max(F.when(is_record, sort_key)).alias("record"),
            F.min(F.when(~is_record, sort_key)).alias("component"),
        )
    )
    has_record = F.isnotnull("record")
    has_component = F.isnotnull("component")
    role_conditions = {
        "NO_KEY": ~(has_record | has_component),
        "USED": sort_key
        == F.when(is_record, F.col("record")).otherwise(F.col("component")),
        "SUPERSEDED": is_record,
    }
    source_conditions = {
        "BOTH": has_record & has_component,
        "DPWH": has_record,
        "FLOOD": has_component,
    }
    return join_group_aggregates(
        rows.join(manifest_entries, PAGE), selected_sort_keys, ["contract_id"], "left"
    ).select(
        *PAGE,
        "position",
        "contract_id",
        first_matching_label(role_conditions, "COLLAPSED").alias("role"),
        first_matching_label(source_conditions).alias("project_source"),
        "source_file",
        "sha256",
    )


@job
def contract_provenance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish both feeds, and trace every row through the stored manifests to its landed page."""
    warehouse = Warehouse(spark, warehouse_dir)
    run = Run()
    with preparing(
        ["bronze_contracts_load", "bronze_components_load"],
        open_landing(spark, data_dir),
        run,
    ) as futures:
        for future in futures.values():
            future.result().publish(warehouse, run)
    return trace_contract_lineage(warehouse)
