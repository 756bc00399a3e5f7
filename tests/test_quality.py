import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from worksledger.errors import QualityCheckError
from worksledger.operators import quality
from worksledger.operators.keys import require_unique
from worksledger.operators.profile import profile_columns
from worksledger.plans import layers
from worksledger.plans.silver.contracts import (
    count_expected_contracts,
    read_feeds,
    read_merged_contracts,
)
from worksledger.plans.silver.places import read_boundaries, read_places
from worksledger.plans.silver.projects import match_projects_to_towns
from worksledger.plans.silver.validation import check_history_append, validate_projects
from worksledger.run import Run


def checks():
    return [
        quality.row_check("positive", "amount", "amount <= 0", quality.STOP),
        quality.row_check("small", "amount", F.col("amount") > 1, "anything else"),
        quality.unique_check("key"),
    ]


def results(report):
    return {
        row.check_name: (row.failed_rows, row.total_rows, row.percentage, row.status)
        for row in report.collect()
    }


def test_null_conditions_pass_and_null_keys_form_one_group(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", 1), (None, 2), (None, 3)], "key string, amount int"
    )
    assert results(
        quality.evaluate_checks(df, [*checks(), quality.row_count_check("count", 5)])
    ) == {
        "positive": (0, 4, 0.0, "PASS"),
        "small": (2, 4, 50.0, "WARN"),
        "unique": (2, 4, 50.0, "FAIL"),
        "count": (1, 5, 20.0, "FAIL"),
    }


def test_empty_table_passes_checks(spark):
    report = quality.evaluate_checks(
        spark.createDataFrame([], "key string, amount int"), checks()
    )
    assert set(results(report).values()) == {(0, 0, 0.0, "PASS")}


def test_raise_on_failure_ignores_warnings_and_lists_all_failed_checks(spark):
    report = spark.createDataFrame(
        [("b", "FAIL"), ("w", "WARN"), ("a", "FAIL")],
        "check_name string, status string",
    )
    quality.raise_on_failure(report.filter("status != 'FAIL'"))
    with pytest.raises(QualityCheckError, match="failed checks: a, b$"):
        quality.raise_on_failure(report)


def test_validate_projects_logs_failures_before_raising(spark, tables, warehouse):
    stale_places = read_places(spark, tables).filter("psgc_code < '09'")
    projects = match_projects_to_towns(
        read_merged_contracts(spark, tables),
        read_boundaries(spark, tables),
        stale_places,
    )
    warehouse.publish(layers.PROJECTS, projects)
    unmatched_df = warehouse.read(layers.PROJECTS).filter("psgc_code >= '09'")
    statuses_df = unmatched_df.select("psgc_match_status", "place_name").distinct()
    assert statuses_df.collect() == [("NOT_IN_CURRENT_PSGC", None)]

    warehouse.append(layers.PROJECTS, unmatched_df.limit(3))
    with pytest.raises(
        QualityCheckError, match="bronze_to_silver_reconciliation, unique"
    ):
        validate_projects(
            warehouse, Run(), count_expected_contracts(*read_feeds(spark, tables))
        )
    logged = results(warehouse.read(layers.QUALITY_LOG))
    assert (
        len(logged) == 8
        and logged["unique"][0] == logged["bronze_to_silver_reconciliation"][0] == 3
    )


def test_backfill_is_idempotent(spark, tables, warehouse):
    first_count, second_count = (
        check_history_append(spark, tables, warehouse.root).count() for _ in range(2)
    )
    assert first_count == second_count


@pytest.mark.parametrize("keys", [["a", "b", "a"], ["a", " "], [None]])
def test_require_unique_rejects_duplicate_and_blank_keys(spark, keys):
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    with pytest.raises(SparkRuntimeException, match="things: blank or repeated key"):
        require_unique(df, ["key"], "things").count()


def test_profile_distinct_counts_use_sql_equality(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    # The two timestamps are an hour apart but have the same local time because DST ends between them.
    rows = [
        (0.0, "", 1761438600),
        (-0.0, None, 1761442200),
        (float("nan"), " ", None),
        (float("nan"), "", None),
    ]
    df = spark.createDataFrame(rows, "x double, text string, at long").withColumn(
        "at", F.timestamp_seconds("at")
    )
    assert sorted(profile_columns(df).collect()) == [
        ("at", 3, 4, 2, 2),
        ("text", 2, 4, 1, 2),
        ("x", 1, 4, 0, 2),
    ]
    assert profile_columns(df.select("x").limit(0)).collect() == [("x", 1, 0, 0, 0)]
