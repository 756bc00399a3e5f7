"""Select the place register workbook in each delivery and detect its header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.text import contains_any, ends_with_any, file_basename
from worksledger.operators.headers import HeaderAliases, detect_header_row
from worksledger.plans.audits.refusals import report_rejections
from worksledger.rules import DEFAULT_RULES
from worksledger.run import Run
from worksledger.scratch import materialize
from worksledger.sources.files import SUFFIXES, is_hidden_or_lock_file
from worksledger.sources.landing import open_landing
from worksledger.sources.warehouse import Warehouse
from worksledger.sources.workbooks import (
    read_sheet_rows,
    explode_sheet_cells,
    get_unreadable_workbooks,
)

# The register's nine fields and the header aliases used across its releases.
REGISTER_HEADERS = HeaderAliases(
    required={
        "psgc_code": ("10 digit psgc", "psgc code", "code"),
        "name": ("name", "name of lgu", "geographic name"),
        "geographic_level": ("geographic level", "geo level", "level"),
    },
    optional={
        "correspondence_code": ("correspondence code",),
        "old_name": ("old name", "previous name"),
        "city_classification": ("city class", "city classification"),
        "income_classification": ("income classification",),
        "urban_rural": ("urban rural", "urban or rural"),
        "population_2024": ("2024 population", "population 2024"),
    },
)


def is_workbook() -> Column:
    return ends_with_any("file_path", SUFFIXES["places"]) & ~is_hidden_or_lock_file()


def is_publication(file_name: str | None = None) -> Column:
    """Match workbooks named ``file_name`` or, by default, with "publication" but not "summary" in the name."""
    name = file_basename("file_path")
    matches_default = contains_any(name, ["publication"]) & ~contains_any(
        name, ["summary"]
    )
    return is_workbook() & (name == file_name if file_name else matches_default)


def choose_workbook(files: DataFrame, file_name: str | None = None) -> DataFrame:
    """Select each folder's publication workbook if there is exactly one candidate."""
    candidate_path = F.when(is_publication(file_name), F.col("file_path"))
    candidate_count = F.count(candidate_path)
    return files.groupBy("folder").agg(
        F.count_if(is_workbook()).alias("workbook_count"),
        candidate_count.alias("candidate_count"),
        first_matching_label(
            {"SELECTED": candidate_count == 1, "NONE": candidate_count == 0}, "SEVERAL"
        ).alias("verdict"),
        F.when(candidate_count == 1, F.min(candidate_path)).alias("file_path"),
    )


@job
def publication_workbook_choice(
    spark: SparkSession, data_dir: str, file_name: str | None = None
) -> DataFrame:
    """Select the official workbook in each register delivery, by naming convention or by ``file_name``."""
    return choose_workbook(
        open_landing(spark, data_dir).files("places", content=False), file_name
    )


@job
def workbook_cell_scan(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read all landed workbooks into one table of text cells, and log those that are unreadable."""
    rows = materialize(read_sheet_rows(open_landing(spark, data_dir).files("places")))
    unreadable = get_unreadable_workbooks(rows).toDF("delivery", "reason")
    report_rejections(Warehouse(spark, warehouse_dir), Run(), "places", unreadable)
    return explode_sheet_cells(rows)


@job
def workbook_header_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workbook's header row and field-to-column mapping."""
    rows = read_sheet_rows(open_landing(spark, data_dir).files("places"))
    layouts = detect_header_row(
        rows, REGISTER_HEADERS, DEFAULT_RULES.header_search_rows
    )
    pairs = [
        F.concat(F.lit(f"{name}="), F.col("columns")[name].cast("string"))
        for name in REGISTER_HEADERS.fields
    ]
    column_map = F.when(F.col("verdict") == "OK", F.concat_ws(",", *pairs))
    return layouts.select(
        "file_path",
        "verdict",
        "sheet_name",
        "header_row",
        column_map.alias("column_map"),
    )
