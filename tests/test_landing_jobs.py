"""Check audit and load jobs against a pure-Python reference on valid and invalid deliveries."""

from collections import Counter

import pytest

from tests.brute_force import Deliveries, Downloads
from tests.compare import assert_same_rows
from worksledger.catalog import all_jobs
from worksledger.plans.bronze.all_sources import delivery_verdicts

JSON_COLUMNS = ["source_record_json", "geometry_json", "properties_json"]


@pytest.fixture(scope="module")
def downloads(tables):
    return Downloads(tables)


@pytest.fixture(scope="module")
def deliveries(tables):
    return Deliveries(tables)


@pytest.mark.parametrize("name", sorted(all_jobs().keys() & dir(Downloads)))
def test_download_job_matches_reference(spark, tables, downloads, name):
    assert_same_rows(
        all_jobs()[name](spark, tables), getattr(downloads, name)(), JSON_COLUMNS
    )


@pytest.mark.parametrize("name", sorted(all_jobs().keys() & dir(Deliveries)))
def test_manual_delivery_job_matches_reference(spark, tables, deliveries, name):
    assert_same_rows(
        all_jobs()[name](spark, tables), getattr(deliveries, name)(), JSON_COLUMNS
    )


def test_dry_run_predicts_load_counts_and_reports_rejection_reasons(
    spark, tables, downloads, deliveries
):
    folder_by_path = {file["file_path"]: file["folder"] for file in deliveries.files}
    loaded_counts = Counter(
        row["file_path"] for row in deliveries.bronze_population_load()
    )
    for rows in (downloads.bronze_contracts_load(), downloads.bronze_components_load()):
        loaded_counts.update(row["run_id"] for row in rows)
    for rows in (deliveries.bronze_places_load(), deliveries.bronze_boundaries_load()):
        loaded_counts.update(folder_by_path[row["file_path"]] for row in rows)
    verdicts = delivery_verdicts(spark, tables).collect()
    assert {
        row.delivery: row.rows_to_load for row in verdicts if row.verdict == "PASS"
    } == loaded_counts
    assert all(
        row.verdict and not row.rows_to_load
        for row in verdicts
        if row.delivery not in loaded_counts
    )
