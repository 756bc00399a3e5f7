"""Source tables in a data directory, each stored as ``<name>.parquet`` and read with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINEAGE_SCHEMA = "load_ts timestamp, run_id string"
_PAGES_SCHEMA = (
    "file_path string, run_id string, page_number int, landed_at timestamp, body string"
)
_FILES_SCHEMA = "file_path string, source_kind string, folder string, modified_at timestamp, file_bytes binary"

SCHEMAS = {
    "contract_records": f"""
        record_id bigint, contract_id string, description string, category string, status string,
        reported_budget decimal(18,2), amount_paid decimal(18,2), progress decimal(7,3),
        infra_year int, program_name string, source_of_funds string, contractor string,
        start_date date, completion_date date, reported_region string, deo string,
        latitude double, longitude double, {_LINEAGE_SCHEMA}""",
    "flood_components": f"""
        object_id bigint, contract_id string, project_id string, project_component_id string,
        description string, infra_type string, type_of_work string, reported_region string,
        reported_province string, reported_municipality string, deo string, abc decimal(18,2),
        contract_cost decimal(18,2), infra_year int, start_date date, completion_date date,
        contractor string, latitude double, longitude double, {_LINEAGE_SCHEMA}""",
    "place_master": f"""
        psgc_code string, name string, geographic_level string, correspondence_code string,
        old_name string, city_classification string, income_classification string,
        urban_rural string, population_2024 bigint, {_LINEAGE_SCHEMA}""",
    "population_counts": f"""
        psgc_code string, parameter_code string, population bigint, population_year int, {_LINEAGE_SCHEMA}""",
    "boundary_shapes": f"""
        source_feature_id string, psgc_code string, administrative_level string,
        properties_json string, geometry_json string, source_psgc_version string,
        source_boundary_version string, {_LINEAGE_SCHEMA}""",
    "code_overrides": "old_psgc_code string, current_psgc_code string, reason string, source_reference string",
    "check_history": """
        run_id string, run_mode string, table_schema string, table_name string, column_name string,
        check_name string, failed_rows bigint, total_rows bigint, percentage double,
        severity string, status string, checked_at timestamp""",
    "landing_batches": """
        run_id string, source_kind string, run_mode string, page_size int, source_total bigint,
        layer_metadata string, started_at timestamp""",
    "contract_pages": _PAGES_SCHEMA,
    "flood_pages": _PAGES_SCHEMA,
    "extract_files": _FILES_SCHEMA,
    "release_files": _FILES_SCHEMA,
    "stored_manifests": """
        manifest_id bigint, source_kind string, folder string, run_id string, completed_at timestamp,
        files array<struct<file_path: string, size_bytes: bigint, sha256: string>>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the table as a file stream, including files that are added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
