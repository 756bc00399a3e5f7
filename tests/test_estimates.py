"""Tests for sketch error bounds and model accuracy on holdout contracts."""

import hashlib
import math
from collections import Counter, defaultdict
from datetime import UTC
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_named_query,
    read_table_rows,
)
from worksledger.errors import MissingInputError
from worksledger.plans.inspection.visits import cluster_into_zones, inspection_zones
from worksledger.plans.models import predictions
from worksledger.plans.models.features import is_holdout
from worksledger.plans.monitoring import sketches
from worksledger.plans.silver.contracts import read_current_contracts
from worksledger.sources.tables import read_table


@pytest.fixture(scope="module")
def large(test_data):
    return str(test_data / "sf0.1")


def test_distinct_contract_estimates_are_within_five_percent(spark, large):
    ids_by_group = defaultdict(list)
    for record in read_table_rows(large, "contract_records"):
        if (record["contract_id"] or "").strip(" "):
            region = record["reported_region"]
            month = record["load_ts"].astimezone(UTC).date().replace(day=1)
            groups = product([region, None], [month, None])
            for grain, group in zip(["REGION_MONTH", "REGION", "MONTH", "ALL"], groups):
                ids_by_group[grain, *group].append(record["contract_id"])
    actual = {
        row[:3]: row
        for row in sketches.approx_distinct_contracts(spark, large).collect()
    }
    assert {group: row.records for group, row in actual.items()} == {
        group: len(ids) for group, ids in ids_by_group.items()
    }
    for group, ids in ids_by_group.items():
        assert actual[group].contracts_estimate == pytest.approx(
            len(set(ids)), rel=0.05, abs=2
        )


def test_duplicates_and_row_order_do_not_affect_distinct_estimates(spark, large):
    records_df = read_table(spark, large, "contract_records").withColumn(
        "reported_region", F.lit("One")
    )
    expected = collect_rows(
        sketches.estimate_distinct_contracts(records_df.coalesce(1))
    )
    assert_same_rows(
        sketches.estimate_distinct_contracts(
            records_df.union(records_df).repartition(7)
        ).drop("records"),
        expected,
    )


def test_quantiles_are_observed_budgets_within_rank_error(spark, tables):
    budgets = defaultdict(list)
    for contract in run_named_query(tables, "current_contracts"):
        if contract["reported_budget"] is not None:
            budgets[contract["category"], contract["infra_year"]].append(
                contract["reported_budget"]
            )
    actual = sketches.approx_budget_quantiles(spark, tables).collect()
    assert {row[:2]: row.contracts for row in actual} == {
        group: len(values) for group, values in budgets.items()
    }
    for row in actual:
        for name, quantile in sketches.QUANTILES.items():
            min_rank = math.floor((quantile - 0.01) * row.contracts)
            max_rank = math.ceil((quantile + 0.01) * row.contracts)
            assert (
                row[name] in sorted(budgets[row[:2]])[max(min_rank - 1, 0) : max_rank]
            )


def test_quantiles_stay_accurate_when_group_exceeds_sketch_size(spark):
    columns = (
        "'A' category",
        "2020 infra_year",
        "cast(id as decimal(18,2)) reported_budget",
    )
    row = sketches.estimate_budget_quantiles(
        spark.range(500_000).selectExpr(*columns)
    ).first()
    ranks = {name: float(row[name]) / 500_000 for name in sketches.QUANTILES}
    assert ranks == pytest.approx(sketches.QUANTILES, abs=0.01)


def test_frequent_contractor_estimates_are_within_error_bounds(spark, tables):
    names = (
        " ".join((row["contractor"] or "").split()).upper()
        for row in read_table_rows(tables, "contract_records")
    )
    counts = Counter(filter(None, names))
    actual = sketches.frequent_contractors(spark, tables).collect()
    assert {name for name in counts if counts[name] >= 0.005 * counts.total()} <= {
        row.contractor for row in actual
    }
    for name, estimate, total in actual:
        assert total == counts.total() and counts[name] >= 0.004 * total
        assert abs(estimate - counts[name]) <= 0.001 * total


def test_frequent_contractors_when_cardinality_exceeds_sketch_capacity(spark):
    contractor_expr = "case when id % 1000 < 5 then 'just in' when id % 1001 < 4 then 'just out' else string(id) end contractor"
    [row] = sketches.estimate_frequent_contractors(
        spark.range(600_000).selectExpr(contractor_expr)
    ).collect()
    assert tuple(row) == ("JUST IN", pytest.approx(3000, abs=600), 600_000)


@pytest.mark.parametrize("rows", [0, 1])
def test_frequent_contractors_with_empty_partitions(spark, many_partitions, rows):
    result_df = sketches.estimate_frequent_contractors(
        spark.range(rows).selectExpr("'only' contractor")
    )
    assert result_df.collect() == [("ONLY", 1, 1)] * rows


def held_out(result_df, label_col):
    pdf = pd.DataFrame(collect_rows(result_df))
    assert pdf["contract_id"].is_unique
    hashes = [
        hashlib.sha256(contract_id.encode()).hexdigest()
        for contract_id in pdf["contract_id"]
    ]
    assert pdf["held_out"].tolist() == [digest[0] in "0123" for digest in hashes]
    labelled = pdf[pdf[label_col].notna()]
    return pdf, labelled[labelled["held_out"]], labelled[~labelled["held_out"]]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_category_holdout_accuracy_meets_target(spark, test_data, scale):
    all_rows, holdout, training = held_out(
        predictions.category_prediction(spark, str(test_data / scale)), "category"
    )
    assert all_rows["predicted_category"].isin(training["category"]).all()
    assert all_rows["confidence"].between(0, 1).all()
    assert (holdout["category"] == holdout["predicted_category"]).mean() >= 0.75


def test_holdout_labels_and_letter_case_do_not_affect_predictions(spark, tables):
    contracts_df = read_current_contracts(spark, tables)
    masked_category = F.when(is_holdout(), "Decoy").otherwise(F.col("category"))
    overrides = {"category": masked_category, "description": F.lower("description")}
    expected = collect_rows(predictions.predict_categories(contracts_df))
    assert_same_rows(
        predictions.predict_categories(contracts_df.withColumns(overrides)).drop(
            "category"
        ),
        expected,
    )


def test_rare_word_predicts_category_in_large_vocabulary(spark):
    common_words = " ".join(map("".join, product("abcdefghijklm", repeat=3)))
    rows = [(f"common {n}", common_words, ["Road", "Dike"][n % 2]) for n in range(60)]
    rows += [
        (f"{word} {n}", word, category)
        for word, category in (("asphalt", "Road"), ("riprap", "Dike"))
        for n in range(6)
    ]
    contracts_df = spark.createDataFrame(
        rows, "contract_id string, description string, category string"
    )
    rare_rows = (
        predictions.predict_categories(contracts_df)
        .where("contract_id not like 'common%'")
        .collect()
    )
    assert any(row.held_out for row in rare_rows) and all(
        row.predicted_category == row.category for row in rare_rows
    )


def test_predicts_majority_category_when_descriptions_are_null(spark):
    columns = (
        "string(id) contract_id",
        "string(null) description",
        "if(id % 9 = 0, 'Dike', 'Road') category",
    )
    actual = predictions.predict_categories(
        spark.range(50).selectExpr(*columns)
    ).collect()
    assert [row.predicted_category for row in actual] == ["Road"] * 50


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_model_beats_median_baseline(spark, test_data, scale):
    result_df = predictions.duration_prediction(spark, str(test_data / scale))
    all_rows, holdout, training = held_out(result_df, "actual_days")
    assert all_rows["predicted_days"].between(1, 3650).all()
    mae = (holdout["actual_days"] - holdout["predicted_days"]).abs().mean()
    assert (
        mae
        <= 0.8
        * (holdout["actual_days"] - training["actual_days"].median()).abs().mean()
    )


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.58), ("sf0.1", 0.68)])
def test_termination_risk_meets_auc_target_and_is_calibrated(
    spark, test_data, scale, least_area
):
    all_rows, holdout, _ = held_out(
        predictions.termination_risk(spark, str(test_data / scale)), "was_terminated"
    )
    terminated = holdout["was_terminated"].astype(bool)
    roc_auc = (
        holdout["risk"].rank()[terminated].mean() - (terminated.sum() + 1) / 2
    ) / (~terminated).sum()
    assert all_rows["risk"].between(0, 1).all()
    assert roc_auc >= least_area
    assert holdout["risk"].mean() == pytest.approx(terminated.mean(), abs=0.05)


def test_model_raises_without_training_data(spark, tables):
    with pytest.raises(MissingInputError):
        predictions.predict_terminations(
            read_current_contracts(spark, tables).where("status = 'On-Going'")
        )


def test_zones_are_compact_and_contracts_are_assigned_to_nearest_centroid(
    spark, tables
):
    pdf = pd.DataFrame(collect_rows(inspection_zones(spark, tables)))
    points = pdf[["latitude", "longitude"]]
    assigned_centroids = pdf[["centre_latitude", "centre_longitude"]]
    centroids = assigned_centroids.groupby(pdf["zone"]).first()
    distances = np.linalg.norm(
        points.to_numpy() - assigned_centroids.to_numpy(), axis=1
    )
    assert centroids.index.tolist() == list(range(20))
    assert (
        np.linalg.norm(
            points.groupby(pdf["zone"]).mean().to_numpy() - centroids.to_numpy(), axis=1
        ).max()
        <= 0.2
    )
    assert distances == pytest.approx(
        np.linalg.norm(points.to_numpy()[:, None] - centroids.to_numpy(), axis=2).min(
            axis=1
        )
    )
    assert (distances**2).sum() <= 0.05 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize(("spots", "zones"), [(0, 0), (1, 1), (3, 3), (25, 20)])
def test_zone_count_for_few_nearby_points(spark, spots, zones):
    rows = [
        (f"{index}{suffix}", "On-Going", 10 + index * 1e-5, 120.0)
        for index in range(spots)
        for suffix in "ab"
    ]
    contracts_df = spark.createDataFrame(
        rows, "contract_id string, status string, latitude double, longitude double"
    )
    assert {row.zone for row in cluster_into_zones(contracts_df).collect()} == set(
        range(zones)
    )
