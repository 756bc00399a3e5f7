"""Bronze loads for the manually delivered sources: the place register, census and boundary maps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.casts import to_long, strip_thousands_separators
from worksledger.functions.codes import is_valid_code, normalize_code, pad_code
from worksledger.functions.documents import member, quote_fractions
from worksledger.functions.text import empty_to_null, file_basename
from worksledger.operators.frames import with_computed
from worksledger.operators.headers import (
    apply_header_mapping,
    detect_header_row,
    number_source_rows,
)
from worksledger.operators.joins import join_deliveries
from worksledger.plans import layers
from worksledger.plans.audits import PASS
from worksledger.plans.audits.files import (
    audit_census_responses,
    audit_feature_collections,
)
from worksledger.plans.audits.manifests import build_folder_manifests
from worksledger.plans.audits.workbooks import (
    REGISTER_HEADERS,
    choose_workbook,
    is_publication,
)
from worksledger.plans.bronze.load import (
    LINEAGE,
    AuditedLoad,
    is_passed,
    stage_files,
    with_lineage,
)
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.run import Run
from worksledger.scratch import materialize
from worksledger.settings import json_parsing_conf
from worksledger.sources.landing import Landing, open_landing
from worksledger.sources.warehouse import Warehouse
from worksledger.sources.workbooks import read_sheet_rows

# The register's legacy codes have nine digits.
CORRESPONDENCE_CODE_WIDTH = 9


def prepare_places(
    landing: Landing, run: Run, rules: Rules = DEFAULT_RULES
) -> AuditedLoad:
    """Select the register workbook in each delivery and prepare typed rows from the valid ones."""
    # Decode and hash every candidate in the task that reads it; workbook selection is applied afterwards.
    sheet_rows = materialize(
        read_sheet_rows(
            landing.files("places").filter(is_publication(rules.workbook_name))
        )
    )
    layouts = materialize(
        detect_header_row(sheet_rows, REGISTER_HEADERS, rules.header_search_rows)
    )
    places = materialize(
        parse_places(
            apply_header_mapping(sheet_rows, layouts, REGISTER_HEADERS, "psgc_code")
        )
    )

    invalid_conditions = {
        "bad_codes": ~is_valid_code("psgc_code"),
        "empty_names": F.col("name") == "",
    }
    file_stats = places.groupBy("file_path").agg(
        F.count("*").alias("records"),
        *[
            F.bool_or(condition).alias(name)
            for name, condition in invalid_conditions.items()
        ],
    )
    workbooks = (
        sheet_rows.filter(F.isnotnull("sha256"))
        .select(
            "file_path",
            file_basename("file_path").alias("file_name"),
            "size_bytes",
            "sha256",
        )
        .join(
            layouts.select("file_path", F.col("verdict").alias("layout")),
            "file_path",
            "left",
        )
        .join(file_stats, "file_path", "left")
    )
    selected = choose_workbook(
        landing.files("places", content=False), rules.workbook_name
    )
    verdict_columns = {
        "source_kind": F.lit("places"),
        "delivery": F.col("folder"),
        "verdict": _register_verdict(),
    }
    verdicts = materialize(
        selected.join(workbooks, "file_path", "left").withColumns(verdict_columns)
    )

    accepted = verdicts.filter(is_passed())
    rows = places.join(
        accepted.select("file_path", F.col("sha256").alias("source_sha256")),
        "file_path",
    )
    rows = with_lineage(
        rows.withColumn("source_release", F.lit(rules.register_release)),
        "places",
        landing,
        run,
        rules,
    )
    return AuditedLoad(
        "places",
        layers.PLACE_MASTER,
        verdicts,
        rows,
        build_folder_manifests(accepted, run),
        invalid_conditions,
    )


def prepare_population(
    landing: Landing, run: Run, rules: Rules = DEFAULT_RULES
) -> AuditedLoad:
    """Audit the census responses and prepare typed population counts from those that pass."""
    delivery = F.col("fingerprint.file_path").alias("delivery")
    record_count = F.col("row_count").alias("records")
    file_metadata = F.struct("fingerprint.*", delivery, "verdict", record_count).alias(
        "facts"
    )
    entries = F.posexplode_outer(F.when(is_passed(), F.col("entries"))).alias(
        "position", "entry"
    )
    with json_parsing_conf(landing.spark):
        audited = audit_census_responses(landing.files("population"), rules)
        verdicts, counts = stage_files(audited.select(file_metadata, entries))
    return AuditedLoad(
        kind="population",
        table=layers.POPULATION_COUNTS,
        verdicts=verdicts,
        rows=with_lineage(
            parse_population_counts(counts, rules), "population", landing, run, rules
        ),
        manifests=build_folder_manifests(verdicts.filter(is_passed()), run),
        invalid={"negative_counts": F.col("population") < 0},
    )


def prepare_boundaries(
    landing: Landing, run: Run, rules: Rules = DEFAULT_RULES
) -> AuditedLoad:
    """Audit the boundary folders and prepare typed rows from those whose files and features all pass."""
    with json_parsing_conf(landing.spark):
        file_metadata, shapes = stage_files(
            parse_shapes(audit_feature_collections(landing.files("boundaries")))
        )
    invalid_shapes = shapes.filter(F.isnotnull("fault")).select(
        "facts.folder", "facts.file_path", "fault"
    )
    first_error = F.min(F.concat("fault", F.lit(" in "), "file_path"))
    verdicts = materialize(
        file_metadata.unionByName(invalid_shapes, allowMissingColumns=True)
        .groupBy(F.col("folder").alias("delivery"))
        .agg(
            F.coalesce(
                first_error,
                first_matching_label({"NO_FEATURES": F.sum("records") == 0}, PASS),
            ).alias("verdict"),
            F.sum("records").alias("records"),
        )
    )
    accepted = verdicts.filter(is_passed()).select(F.col("delivery").alias("folder"))
    shapes = shapes.select("facts.file_path", "position", "facts.folder", "shape.*")
    rows = join_deliveries(shapes, accepted, "folder", verdicts.count()).select(
        *shapes.columns
    )
    return AuditedLoad(
        kind="boundaries",
        table=layers.BOUNDARY_SHAPES,
        verdicts=verdicts,
        rows=with_lineage(rows, "boundaries", landing, run, rules),
        manifests=build_folder_manifests(file_metadata.join(accepted, "folder"), run),
        invalid={
            "bad_codes": ~is_valid_code("psgc_code"),
            "null_levels": F.isnull("administrative_level"),
            "null_geometry": F.isnull("geometry_json"),
        },
    )


def parse_places(rows: DataFrame) -> DataFrame:
    """Convert mapped workbook rows to numbered Bronze rows, normalizing codes and parsing counts."""
    parsed = number_source_rows(rows).withColumns(
        {
            "psgc_code": normalize_code("psgc_code"),
            "correspondence_code": normalize_code(
                empty_to_null("correspondence_code"), CORRESPONDENCE_CODE_WIDTH
            ),
            "population_2024": to_long(strip_thousands_separators("population_2024")),
        }
    )
    return parsed.select(
        "file_path",
        "source_row_number",
        *REGISTER_HEADERS.fields,
        "source_record_json",
        F.col("sheet_name").alias("source_sheet"),
        F.col("header_row").alias("source_header_row"),
    )


def parse_population_counts(
    entries: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flatten each census ``entry`` and its file metadata (``facts``) into a Bronze row."""
    return entries.select(
        "facts.file_path",
        "entry.psgc_code",
        "entry.parameter_code",
        "entry.population",
        F.lit(rules.census_year).alias("population_year"),
        F.col("entry.element").alias("source_record_json"),
        F.col("facts.sha256").alias("source_sha256"),
    )


def parse_shapes(audited: DataFrame) -> DataFrame:
    """Explode audited boundary files into one ``shape`` per feature, with any error in ``fault``.

    A feature without an administrative level inherits its file's. The ``facts`` struct holds the file's
    fingerprint, feature count (``records``) and file-level error (``fault``).
    """

    def get_property(key: str) -> Column:
        return member("properties", f"$.{key}", "string")

    properties = F.get("texts", 0)
    geometry = F.nullif(F.get("texts", 1), F.lit("null"))
    code = pad_code(empty_to_null(get_property("psgc_code")))
    shape = F.struct(
        get_property("psgc_id").alias("source_feature_id"),
        code.alias("psgc_code"),
        F.coalesce(get_property("psgc_type"), "file_level").alias(
            "administrative_level"
        ),
        properties.alias("properties_json"),
        geometry.alias("geometry_json"),
        "source_psgc_version",
        "source_boundary_version",
    )
    record_count = F.col("parsed_features").alias("records")
    file_error = F.nullif("verdict", F.lit(PASS)).alias("fault")
    features = audited.select(
        "*", F.posexplode_outer("elements").alias("position", "texts")
    ).drop("elements")
    quoted_properties = quote_fractions(properties, F.lit(r'"psgc_(?:code|id)"\s*:'))
    return with_computed(
        features, "properties", F.try_parse_json(quoted_properties)
    ).select(
        F.struct("fingerprint.*", record_count, file_error).alias("facts"),
        "position",
        shape.alias("shape"),
        first_matching_label(
            {"BAD_CODE": ~is_valid_code(code), "NULL_GEOMETRY": geometry.isNull()}
        ).alias("fault"),
    )


def _register_verdict() -> Column:
    """Return a delivery's first failed check (workbook selection, layout, then rows), or ``PASS``."""
    selection_checks = {
        "NO_PUBLICATION": F.col("candidate_count") == 0,
        "SEVERAL_PUBLICATIONS": F.col("candidate_count") > 1,
        "NOT_XLSX": F.isnull("layout"),
    }
    row_checks = {
        "NO_DATA_ROWS": F.isnull("records"),
        "BAD_CODE": F.col("bad_codes"),
        "EMPTY_NAME": F.col("empty_names"),
    }
    return F.coalesce(
        first_matching_label(selection_checks),
        F.nullif("layout", F.lit("OK")),
        first_matching_label(row_checks, PASS),
    )


@job
def bronze_places_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the rows from all valid register workbooks to a Bronze table, regardless of layout."""
    run = Run()
    load = prepare_places(open_landing(spark, data_dir), run)
    return load.publish(Warehouse(spark, warehouse_dir), run).drop(
        *LINEAGE, "source_release"
    )


@job
def bronze_population_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the population counts from all valid census responses to a Bronze table."""
    run = Run()
    load = prepare_population(open_landing(spark, data_dir), run)
    return load.publish(Warehouse(spark, warehouse_dir), run).drop(*LINEAGE)


@job
def bronze_boundaries_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the features from all valid boundary folders to a Bronze table, preserving geometry."""
    run = Run()
    load = prepare_boundaries(open_landing(spark, data_dir), run)
    return load.publish(Warehouse(spark, warehouse_dir), run).drop(*LINEAGE)
