"""Profiling of the Silver tables as external readers see them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from worksledger.catalog import job
from worksledger.errors import TableValidationError, MissingInputError
from worksledger.operators.frames import labelled_union
from worksledger.operators.profile import profile_columns
from worksledger.plans import layers
from worksledger.plans.runs.stages import STAGES, StageRunner
from worksledger.sources.fixed_paths import read_fixed_path
from worksledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CATALOG_SCHEMA = """
    table_name string, column_name string, column_position int,
    row_count bigint, null_count bigint, distinct_count bigint"""


def profile_silver_tables(warehouse: Warehouse) -> DataFrame:
    """Profile the columns of each published Silver table, reading from the table's fixed path."""
    profiles = {
        table.name: profile_columns(
            read_fixed_path(warehouse.spark, warehouse.root, str(table)).drop(
                "silver_load_ts", "silver_run_id"
            )
        )
        for table in STAGES.values()
        if table.layer == layers.SILVER and warehouse.exists(table)
    }
    return (
        labelled_union("table_name", profiles)
        if profiles
        else warehouse.spark.createDataFrame([], CATALOG_SCHEMA)
    )


@job
def silver_catalog(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the Silver tables until a quality gate fails, and profile them as external readers see them."""
    warehouse = Warehouse(spark, warehouse_dir)
    try:
        StageRunner.from_loaded_tables(warehouse, data_dir).execute(
            "silver_places", "silver_projects"
        )
    except (TableValidationError, MissingInputError) as error:
        logger.warning("not all Silver tables were published: %s", error)
    return profile_silver_tables(warehouse)
