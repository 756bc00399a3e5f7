"""Audits of manually landed boundary, census and override files, each validated in the task that reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import documents, first_matching_label, let
from worksledger.functions.casts import parse_grouped_int
from worksledger.functions.codes import is_valid_code, pad_code
from worksledger.functions.documents import member
from worksledger.functions.numbers import coalesce_zero
from worksledger.functions.text import decode_utf8, empty_to_null
from worksledger.operators.frames import with_computed
from worksledger.plans.audits import PASS
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.settings import reads_json
from worksledger.sources.files import discover_files, fingerprint
from worksledger.sources.json_lists import split_json_list
from worksledger.sources.landing import RELEASE, open_landing
from worksledger.sources.overrides import read_override_files

# A census response declares its place, measure and count columns.
MIN_CENSUS_COLUMNS = 3

# Metadata keys for a boundary file's administrative level, code version and geometry version.
BOUNDARY_LABELS = ("psgc_type", "psgc_version", "namria_version")


def audit_feature_collections(files: DataFrame) -> DataFrame:
    """Return each boundary file's ``fingerprint``, metadata, declared and parsed feature counts, and ``verdict``.

    ``elements`` holds each feature's properties and geometry as text.
    """
    parsed_count = F.array_size("elements").cast("bigint")

    def audit_document(document: Column) -> Column:
        level, psgc_version, boundary_version = (
            member(document, f"$.metadata.{key}", "string") for key in BOUNDARY_LABELS
        )
        declared_count = documents.integer_member(document, "$.metadata.feature_count")
        verdict_conditions = {
            "UNREADABLE": ~documents.is_object(document),
            "WRONG_TYPE": ~documents.text_member(document, "$.type").eqNullSafe(
                "FeatureCollection"
            ),
            "NO_METADATA": empty_to_null(level).isNull()
            | empty_to_null(psgc_version).isNull(),
            PASS: declared_count == parsed_count,
        }
        return F.struct(
            level.alias("file_level"),
            psgc_version.alias("source_psgc_version"),
            boundary_version.alias("source_boundary_version"),
            declared_count.alias("declared_features"),
            parsed_count.alias("parsed_features"),
            first_matching_label(verdict_conditions, "COUNT_MISMATCH").alias("verdict"),
        )

    split_files = _split_json_files(
        discover_files(files), "$.features", "properties", "geometry"
    )
    audited = split_files.withColumn(
        "findings", let(F.try_parse_json("envelope"), audit_document)
    )
    return audited.select("fingerprint", "findings.*", "elements")


def audit_census_responses(files: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each census response's ``fingerprint``, typed ``entries``, ``row_count`` and ``verdict``."""

    def parse_entry(element: Column) -> Column:
        quoted_json = documents.quote_fractions(
            element, F.lit(r'"(?:key|values)"\s*:\s*\[')
        )
        return let(
            member(
                F.try_parse_json(quoted_json),
                "$",
                "struct<key:array<string>,values:array<string>>",
            ),
            lambda row: F.struct(
                (
                    (F.array_size(row["key"]) == 2) & (F.array_size(row["values"]) == 1)
                ).alias("well_formed"),
                pad_code(F.get(row["key"], 0)).alias("psgc_code"),
                F.get(row["key"], 1).alias("parameter_code"),
                parse_grouped_int(F.get(row["values"], 0)).alias("population"),
                element.alias("element"),
            ),
        )

    row_count = F.array_size("entries").cast("bigint")
    min_rows = F.when(
        F.col("area") == RELEASE, rules.min_national_census_rows
    ).otherwise(1)
    verdict = first_matching_label(
        {
            "UNREADABLE": row_count.isNull(),
            "FEW_COLUMNS": coalesce_zero(documents.list_length("document", "$.columns"))
            < MIN_CENSUS_COLUMNS,
            "FEW_ROWS": row_count < min_rows,
            "BAD_ROW": F.exists(
                "entries.well_formed",
                lambda is_well_formed: ~is_well_formed.eqNullSafe(True),
            ),
            "BAD_CODE": F.exists(
                "entries.psgc_code", lambda code: ~is_valid_code(code)
            ),
            "DUPLICATE_CODE": F.size(F.array_distinct("entries.psgc_code")) < row_count,
            "BAD_VALUE": F.exists(
                "entries.population", lambda population: population.isNull()
            ),
            "NEGATIVE_VALUE": F.array_min("entries.population") < 0,
        },
        PASS,
    )
    parsed = with_computed(
        _split_json_files(files, "$.data"),
        "entries",
        F.transform(F.flatten("elements"), parse_entry),
    )
    audited = with_computed(
        parsed.withColumn("document", F.try_parse_json("envelope")), "verdict", verdict
    )
    return audited.select(
        "fingerprint", "entries", row_count.alias("row_count"), "verdict"
    )


def _split_json_files(files: DataFrame, json_path: str, *member_keys: str) -> DataFrame:
    """Split each file, regardless of size, into its JSON array's ``elements`` and the surrounding ``envelope``."""
    split_json = split_json_list(
        decode_utf8("file_bytes"), json_path, member_keys
    ).alias("cut")
    return (
        files.select(F.struct(*fingerprint()).alias("fingerprint"), "area", split_json)
        .select("*", "cut.*")
        .drop("cut")
    )


@job
@reads_json
def boundary_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each boundary file is a FeatureCollection with metadata and the declared feature count."""
    audited = audit_feature_collections(
        open_landing(spark, data_dir).files("boundaries")
    )
    return audited.select(
        "fingerprint.file_path",
        "fingerprint.folder",
        "declared_features",
        "parsed_features",
        "verdict",
    )


@job
@reads_json
def population_response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each census response's structure, row count, codes and population values before loading."""
    audited = audit_census_responses(open_landing(spark, data_dir).files("population"))
    return audited.select("fingerprint.file_path", "row_count", "verdict")


@job
def override_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed code overrides, flagging files with conflicting replacements for the same code."""
    return read_override_files(open_landing(spark, data_dir).files("overrides"))
