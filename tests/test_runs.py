"""End-to-end pipeline tests. Expected results come from pure-Python loads followed by the reference SQL queries."""

import json
import re
import shutil
from datetime import UTC, datetime
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.brute_force import Deliveries, Downloads, first_failure_label
from tests.compare import (
    assert_same_rows,
    manifests,
    collect_rows,
    run_named_query,
    read_table_rows,
)
from tests.samples import NOON, make_census
from worksledger.cli import main
from worksledger.errors import MissingInputError, DeliveryAuditError, TableWriteError
from worksledger.plans import layers
from worksledger.plans.bronze.load import LINEAGE
from worksledger.plans.bronze.provenance import trace_contract_lineage
from worksledger.plans.changes.contracts import contract_upsert
from worksledger.plans.changes.releases import (
    boundary_release_impact,
    place_release_changes,
)
from worksledger.plans.runs.outside_readers import silver_catalog
from worksledger.plans.runs.stages import (
    STAGES,
    StageRunner,
    full_run,
    resume_from_stage,
    sample_run,
    stages_between,
)
from worksledger.run import Run
from worksledger.sources.landing import RELEASE, open_landing, restore_files
from worksledger.sources.tables import SCHEMAS
from worksledger.sources.warehouse import Warehouse


def write_expected_tables(source, target, sample=False):
    """Write the tables that a run over ``source`` should load, assigning row IDs in precedence order."""
    downloads = Downloads(source, sample)
    release = Deliveries(source, ("release_files",))
    landing_order = "run_id", "page_number", "position"
    records = sorted(
        downloads.bronze_contracts_load(), key=itemgetter("load_ts", *landing_order)
    )
    components = sorted(
        downloads.bronze_components_load(), key=itemgetter("object_id", *landing_order)
    )
    rows_by_table = {
        "contract_records": [row | {"record_id": i} for i, row in enumerate(records)],
        "flood_components": [
            row | {"object_id": i} for i, row in enumerate(components)
        ],
        "place_master": list(release.bronze_places_load()),
        "population_counts": list(release.bronze_population_load()),
        "boundary_shapes": list(release.bronze_boundaries_load()),
        "code_overrides": list(release.override_csv_load()),
    }
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{source}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), target / f"{name}.parquet")
    return target


@pytest.fixture(scope="module")
def by_hand(tables, tmp_path_factory):
    return write_expected_tables(tables, tmp_path_factory.mktemp("by_hand"))


@pytest.fixture(scope="module")
def loose_files(spark, tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing") / "loose files"
    restore_files(open_landing(spark, tables, [RELEASE]), root)
    return root


@pytest.fixture(scope="module")
def finished(spark, loose_files, tmp_path_factory):
    """Run the full pipeline on raw landing files and return the warehouse root and the result."""
    root = tmp_path_factory.mktemp("finished")
    return root, full_run(spark, str(loose_files), str(root))


@pytest.fixture
def stocked(spark, finished, tmp_path):
    return Warehouse(
        spark, shutil.copytree(finished[0], tmp_path / "stocked", symlinks=True)
    )


def get_table_versions(warehouse):
    return {table.name: warehouse.version(table) for table in STAGES.values()}


def test_full_run_publishes_projects(finished, by_hand):
    assert_same_rows(finished[1], run_named_query(by_hand, "silver_projects"))


def test_tables_and_quality_log_share_run_id(stocked):
    [run_id] = {row.run_id for row in stocked.read(layers.QUALITY_LOG).collect()}
    assert stocked.read(layers.PROJECTS).first().silver_run_id == run_id
    assert stocked.read(layers.PLACES).first().source_run_id == run_id
    for table in (table for table in STAGES.values() if table.layer == layers.BRONZE):
        assert all(stocked.read(table).select(*LINEAGE).first())


def test_each_download_has_manifest_or_logged_rejection(finished, stocked, tables):
    downloads = Downloads(tables)
    loaded = {row["run_id"] for row in downloads.bronze_components_load()}
    attempted = {
        row["run_id"]
        for row in downloads.batches
        if (row["source_kind"], row["run_mode"]) == ("flood", "full")
    }
    rejections_df = stocked.read(layers.REJECTIONS).filter("source_kind = 'flood'")
    assert {row.delivery for row in rejections_df.collect()} == attempted - loaded
    assert sorted(
        manifest["run_id"] for manifest in manifests(finished[0], "flood")
    ) == sorted(loaded)
    for manifest in manifests(finished[0], "flood"):
        assert [page["page_number"] for page in manifest["entries"]] == list(
            range(1, manifest["page_count"] + 1)
        )
        assert (
            manifest["field_hash"]
            and manifest["records_received"] == manifest["source_total"]
        )


def test_boundary_folder_has_one_manifest(finished, stocked):
    [manifest] = manifests(finished[0], "boundaries")
    assert len(manifest["entries"]) == manifest["file_count"]
    assert manifest["records_received"] == stocked.read(layers.BOUNDARY_SHAPES).count()


def test_sample_run_does_not_modify_full_tables(spark, tables, stocked, tmp_path):
    summary = sample_run(spark, tables, stocked.root).collect()
    sample = write_expected_tables(tables, tmp_path, sample=True)
    for (stage, table), row in zip(STAGES.items(), summary, strict=True):
        rows = (
            read_table_rows(sample, table.name)
            if table.layer == layers.BRONZE
            else run_named_query(sample, stage)
        )
        assert tuple(row) == (
            stage,
            table.name + "_sample" * (table != layers.QUALITY_LOG),
            len(rows),
        )
    assert {
        name for name, version in get_table_versions(stocked).items() if version > 1
    } == {"dq_results"}
    log_counts_df = (
        stocked.read(layers.QUALITY_LOG).groupBy("run_mode", "table_name").count()
    )
    assert sorted(log_counts_df.collect()) == [
        ("full", "projects", 8),
        ("sample", "projects_sample", 8),
    ]
    for kind in ("contracts", "flood", "places", "population", "boundaries"):
        assert {
            manifest["run_mode"] for manifest in manifests(tmp_path / "stocked", kind)
        } == {"full", "sample"}


def test_cli_resumes_from_stage(stocked, loose_files, finished, capsys):
    assert (
        main(
            [
                "run",
                "--landing",
                str(loose_files),
                "--warehouse",
                stocked.root,
                "--first",
                "silver_projects",
            ]
        )
        == 0
    )
    assert "validate_silver" in capsys.readouterr().out
    assert {
        name for name, version in get_table_versions(stocked).items() if version > 1
    } == {"projects", "dq_results"}
    assert stocked.read(layers.QUALITY_LOG).count() == 16
    assert_same_rows(finished[1], collect_rows(stocked.read(layers.PROJECTS)))


@pytest.mark.parametrize(
    ("stage", "path", "content", "error"),
    [
        (
            "bronze_population_load",
            "population/national/response.json",
            make_census(("1", 1)),
            DeliveryAuditError,
        ),
        (
            "silver_boundaries",
            "overrides/national/overrides.csv",
            b"old,new\n1,2\n1,3\n",
            DeliveryAuditError,
        ),
        (
            "bronze_boundaries_load",
            "boundaries/national/notes.txt",
            b"",
            MissingInputError,
        ),
        ("bronze_contracts_load", "notes.txt", b"", MissingInputError),
    ],
)
def test_failed_stage_does_not_modify_tables(
    spark, stocked, tmp_path, stage, path, content, error
):
    file = Path(tmp_path, "landing", RELEASE, path)
    file.parent.mkdir(parents=True)
    file.write_bytes(content)
    with pytest.raises(error):
        StageRunner(
            stocked, open_landing(spark, tmp_path / "landing", [RELEASE])
        ).execute(stage)
    assert set(get_table_versions(stocked).values()) == {1}


def test_table_is_not_published_if_manifest_write_fails(
    spark, stocked, loose_files, tmp_path
):
    manifest_dir = tmp_path / "stocked/manifests/contracts"
    manifest_dir.rename(manifest_dir.with_name("elsewhere"))
    manifest_dir.touch()
    with pytest.raises(TableWriteError, match="manifests"):
        StageRunner(stocked, open_landing(spark, loose_files, [RELEASE])).execute(
            last="bronze_components_load"
        )
    assert set(get_table_versions(stocked).values()) == {1}
    assert list(stocked.inventory(layers.CONTRACT_RECORDS).values()) == ["LIVE"]


def test_lineage_trace_fails_for_page_missing_from_manifests(stocked):
    stocked.append(
        layers.FLOOD_COMPONENTS,
        stocked.read(layers.FLOOD_COMPONENTS).replace(1, 99_999, "page_number"),
    )
    with pytest.raises(MissingInputError, match="lists its page 99999"):
        trace_contract_lineage(stocked)


def test_run_keeps_existing_table_and_continues_when_all_downloads_are_rejected(
    spark, stocked, tmp_path
):
    batch_dir = tmp_path / "landing/contracts/cut off"
    batch_dir.mkdir(parents=True)
    (batch_dir / "batch.json").write_text(
        json.dumps({"run_mode": "full", "page_size": 2, "started_at": str(NOON)})
    )
    (batch_dir / "page_1.json").write_text("{")
    outputs = StageRunner(stocked, open_landing(spark, tmp_path / "landing")).execute(
        last="bronze_components_load"
    )
    assert len(outputs) == 2 and not any(df.isEmpty() for df in outputs.values())
    assert set(get_table_versions(stocked).values()) == {1}
    assert stocked.read(layers.REJECTIONS).filter("delivery = 'cut off'").count() == 1


def copy_with_added_codes(source, target, codes_by_table):
    """Copy a data directory, appending a row for each PSGC code in ``codes_by_table`` to its table."""
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        rows = [
            table.slice(0, 1).to_pylist()[0] | {"psgc_code": code}
            for code in codes_by_table.get(name, ())
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target / f"{name}.parquet",
        )
    return target


@pytest.mark.parametrize(
    ("added", "published"), [({}, 4), ({"population_counts": ["", ""]}, 1)]
)
def test_catalog_profiles_only_tables_that_pass_validation(
    spark, test_data, tmp_path, added, published
):
    data_dir = copy_with_added_codes(test_data / "sf0.001", tmp_path, added)
    expected = []
    for name in ["places", "population", "boundaries", "projects"][:published]:
        rows = run_named_query(data_dir, f"silver_{name}")
        for position, column in enumerate(rows[0], start=1):
            values = [row[column] for row in rows if row[column] is not None]
            distinct_count = len(
                {value if value == value else "NaN" for value in values}
            )
            expected.append(
                (
                    name,
                    column,
                    position,
                    len(rows),
                    len(rows) - len(values),
                    distinct_count,
                )
            )
    assert sorted(silver_catalog(spark, str(data_dir)).collect()) == sorted(expected)


def test_resume_and_rerun_preserve_row_counts_with_blank_codes(
    spark, test_data, tmp_path
):
    data_dir = copy_with_added_codes(
        test_data / "sf0.001",
        tmp_path,
        {"population_counts": [""], "boundary_shapes": [" "]},
    )
    silver_tables = "places", "population", "boundaries", "projects"
    counts = {
        name: len(run_named_query(data_dir, f"silver_{name}")) for name in silver_tables
    }
    expected = {
        (1, name, count, True) for name, count in counts.items() if name != "projects"
    }
    expected |= {
        (2, name, count, name == "projects") for name, count in counts.items()
    } | {(2, "dq_results", 8, True)}
    expected |= {(3, name, count, True) for name, count in counts.items()} | {
        (3, "dq_results", 16, True)
    }
    assert sorted(resume_from_stage(spark, str(data_dir)).collect()) == sorted(expected)


def test_stages_between_validates_bounds():
    assert stages_between("silver_projects") == ["silver_projects", "validate_silver"]
    with pytest.raises(ValueError, match="unknown stage"):
        stages_between(last="gold")
    with pytest.raises(ValueError, match="comes after"):
        stages_between("silver_projects", "silver_places")


def test_run_id_contains_utc_timestamp_and_options_are_validated():
    assert re.fullmatch("20260801T120000Z_[0-9a-f]{8}", Run(started_at=NOON).run_id)
    for invalid_kwargs in ({"mode": "quick"}, {"sample_pages": 0}):
        with pytest.raises(ValueError):
            Run(**invalid_kwargs)


def test_upsert_applies_newer_records_and_is_idempotent(
    spark, tables, by_hand, warehouse
):
    expected = {
        row["contract_id"]: row | {"action": "KEPT"}
        for row in run_named_query(tables, "current_contracts")
    }
    for row in run_named_query(by_hand, "current_contracts"):
        existing = expected.get(row["contract_id"], {})
        if row["load_ts"] > existing.get("load_ts", datetime.min.replace(tzinfo=UTC)):
            expected[row["contract_id"]] = row | {
                "action": "UPDATED" if existing else "INSERTED"
            }
    assert_same_rows(contract_upsert(spark, tables, warehouse.root), expected.values())
    unchanged = [row | {"action": "KEPT"} for row in expected.values()]
    assert_same_rows(contract_upsert(spark, tables, warehouse.root), unchanged)


def test_place_release_changes_match_reference(spark, tables, by_hand):
    def read_normalized_places(data_dir):
        fields = ("name", "geographic_level")
        rows = reversed(read_table_rows(data_dir, "place_master"))
        return {
            row["psgc_code"]: [" ".join(row[field].split()).upper() for field in fields]
            for row in rows
        }

    old = read_normalized_places(tables)
    new = read_normalized_places(by_hand)
    result = place_release_changes(spark, tables)
    expected = []
    for code in (code for code in old | new if old.get(code) != new.get(code)):
        names, levels = zip(old.get(code, [None, None]), new.get(code, [None, None]))
        changes = {
            "ADDED": code not in old,
            "REMOVED": code not in new,
            "LEVEL_CHANGED": levels[0] != levels[1],
        }
        expected.append(
            dict(
                zip(
                    result.columns,
                    (
                        code,
                        first_failure_label(changes | {"RENAMED": True}),
                        *names,
                        *levels,
                    ),
                )
            )
        )
    assert_same_rows(result, expected)


def test_boundary_release_impact_matches_reference(spark, tables, by_hand, tmp_path):
    def get_place_matches(data_dir):
        rows = run_named_query(data_dir, "point_to_place_match")
        return {
            row["record_id"]: (row["psgc_code"], row["place_match_count"])
            for row in rows
        }

    for name in (
        "contract_records",
        "flood_components",
        "code_overrides",
        "place_master",
    ):
        shutil.copyfile(f"{tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    shutil.copyfile(
        by_hand / "boundary_shapes.parquet", tmp_path / "boundary_shapes.parquet"
    )
    old = get_place_matches(tables)
    new = get_place_matches(tmp_path)
    result = boundary_release_impact(spark, tables)
    expected = []
    for contract in run_named_query(tables, "current_contracts"):
        codes, counts = zip(old[contract["record_id"]], new[contract["record_id"]])
        if codes[0] != codes[1]:
            change_type = first_failure_label(
                {"MOVED": all(codes), "LOST": codes[0], "GAINED": codes[1]}
            )
            expected.append(
                dict(
                    zip(
                        result.columns,
                        (contract["contract_id"], *codes, *counts, change_type),
                    )
                )
            )
    assert_same_rows(result, expected)
