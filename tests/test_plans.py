"""Check the query plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from worksledger.operators.joins import join_deliveries, join_group_aggregates
from worksledger.plans.audits.batches import numbered_pages_audit
from worksledger.plans.audits.pages import page_overlaps, required_fields_audit
from worksledger.plans.audits.workbooks import publication_workbook_choice
from worksledger.plans.bronze.all_sources import LOADS
from worksledger.plans.changes.contracts import contract_change_history
from worksledger.plans.silver.contracts import (
    read_current_contracts,
    read_merged_contracts,
)
from worksledger.plans.silver.places import read_boundaries, town_grid
from worksledger.plans.silver.projects import read_projects, read_projects_candidate
from worksledger.run import Run
from worksledger.sources.landing import open_landing
from worksledger.sources.tables import read_table


def get_executed_plan(df, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_contracts_are_reduced_and_pruned_before_shuffle(
    spark, tables, configure
):
    plan = get_executed_plan(
        read_current_contracts(spark, tables).select("status"), configure
    )
    assert re.search(
        r"Exchange hashpartitioning.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL
    )
    assert "description" not in plan


def test_merge_shuffles_each_feed_once(spark, tables, configure):
    assert (
        get_executed_plan(read_merged_contracts(spark, tables), configure).count(
            "Exchange"
        )
        == 2
    )


def test_project_id_validation_adds_no_extra_pass(spark, tables, configure):
    candidate = read_projects_candidate(spark, tables, Run())
    assert (
        not candidate.inputs
        and get_executed_plan(candidate.rows, configure).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


@pytest.mark.parametrize(
    "name",
    ["bronze_contracts_load", "bronze_components_load", "bronze_boundaries_load"],
)
def test_load_scans_file_content_once_without_hash_partitioning(
    spark, tables, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    written, parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written.append(self._df) or parquet(self, path),
    )
    rows = LOADS[name](open_landing(spark, tables, ["extract_files"]), Run()).rows
    plans = [
        spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
        for df in (*written, rows)
    ]
    content_nodes = [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if re.search(r"\b(body|file_bytes)#", node)
    ]
    assert sum("Scan parquet" in node for node in content_nodes) == 1
    assert not any("hashpartitioning" in node for node in content_nodes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_deliveries_shuffles_by_file_above_broadcast_limit(spark, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(60).selectExpr("id", "string(id % 12) file_path", "id % 3 batch")
    deliveries = spark.range(2).selectExpr("id batch", "-id fact")
    broadcast, shuffled = (
        join_deliveries(df, deliveries, "batch", n, how).select("id", "fact")
        for n in (2, 10**9)
    )
    plan = get_executed_plan(shuffled, configure)
    assert "Broadcast" not in plan and "hashpartitioning(coalesce(file_path" in plan
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())


def test_change_history_shuffles_once_without_skewed_contracts(
    spark, tables, configure
):
    assert (
        get_executed_plan(contract_change_history(spark, tables), configure).count(
            "Exchange"
        )
        == 1
    )


def test_projects_plan_avoids_python_execution_and_cartesian_joins(
    spark, tables, configure
):
    plan = get_executed_plan(read_projects(spark, tables), configure)
    assert not re.search("Python|Arrow|ExistingRDD|Cartesian|NestedLoop", plan)


def test_points_are_shuffled_only_if_grid_is_too_large_to_broadcast(
    spark, tables, configure
):
    grid = town_grid(read_boundaries(spark, tables))
    points_df = read_table(spark, tables, "contract_records")
    assert "hashpartitioning" not in get_executed_plan(
        grid.locate(points_df, "code", "count"), configure
    )
    assert "Broadcast" not in get_executed_plan(
        grid.locate(points_df, "code", "count", grid.size_bytes - 1), configure
    )


def test_audits_parse_each_document_once(spark, tables, configure):
    # The flood feed has two document types: pages and layer metadata.
    for audit, expected_parses in (
        (numbered_pages_audit, 1),
        (required_fields_audit, 3),
        (page_overlaps, 3),
    ):
        assert (
            get_executed_plan(audit.__wrapped__(spark, tables), configure).count(
                "parseJson"
            )
            == expected_parses
        )


def test_workbook_selection_does_not_read_file_content(spark, tables, configure):
    assert "file_bytes" not in get_executed_plan(
        publication_workbook_choice(spark, tables), configure
    )


def test_join_group_aggregates_splits_skewed_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 9 == 0, F.col("id"))
    )
    joined_df = join_group_aggregates(
        skewed_df, skewed_df.groupBy("key").count(), ["key"]
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_executed_plan(joined_df, configure)
