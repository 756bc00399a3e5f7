import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from worksledger.cli import main
from worksledger.errors import TableValidationError, MissingInputError, TableWriteError
from worksledger.operators.quality import QualityGate
from worksledger.plans.runs.attempts import attempt_publications
from worksledger.plans.runs.retention import vacuum_snapshots
from worksledger.scratch import materialize
from worksledger.sources.fixed_paths import read_fixed_path
from worksledger.sources.warehouse import Table, Warehouse

TEST_TABLE = Table("layer", "things")


def ids(warehouse):
    return sorted(row.id for row in warehouse.read(TEST_TABLE).collect())


def folders_on_disk(warehouse):
    return sorted(
        f"file:{folder}"
        for folder in Path(
            warehouse.root.removeprefix("file:"), str(TEST_TABLE)
        ).iterdir()
    )


def test_publish_replaces_and_deletes_previous_snapshot(spark, warehouse):
    warehouse.publish(TEST_TABLE, spark.range(2))
    assert (
        warehouse.publish(
            TEST_TABLE, spark.range(5, 8).withColumn("new", F.lit("column"))
        )
        == 3
    )
    assert ids(warehouse) == [5, 6, 7]
    assert folders_on_disk(warehouse) == warehouse.folders(TEST_TABLE)


def test_failed_write_keeps_previous_snapshot(spark, warehouse):
    warehouse.publish(TEST_TABLE, spark.range(2))
    with pytest.raises(TableWriteError):
        warehouse.publish(
            TEST_TABLE,
            spark.range(0, 900, 1, 8).selectExpr(
                "if(id = 899, raise_error('full'), id) id"
            ),
        )
    assert ids(warehouse) == [0, 1]
    assert folders_on_disk(warehouse) == warehouse.folders(TEST_TABLE)


@pytest.mark.parametrize(
    ("keys", "gate", "fault"),
    [
        (["a", "a"], QualityGate("id"), "surplus_rows = 1"),
        (["a", " ", None], QualityGate("id"), "blank_keys = 2"),
        (["", None], QualityGate("id", may_be_blank=True), "null_keys = 1$"),
        (
            ["", "", " "],
            QualityGate("id", may_be_blank=True),
            "things: surplus_rows = 1$",
        ),
        (["a"], QualityGate(expected_rows=2), "1 rows where 2 are expected"),
        (
            ["a", "long"],
            QualityGate(invalid={"too_long": "length(id) > 1"}),
            "too_long = 1",
        ),
    ],
)
def test_failed_quality_gate_keeps_previous_snapshot(
    spark, warehouse, keys, gate, fault
):
    warehouse.publish(TEST_TABLE, spark.range(2))
    with pytest.raises(TableValidationError, match=fault):
        warehouse.publish(
            TEST_TABLE, spark.range(1).select(F.explode(F.lit(keys)).alias("id")), gate
        )
    assert ids(warehouse) == [0, 1]
    assert folders_on_disk(warehouse) == warehouse.folders(TEST_TABLE)


def test_snapshot_from_previous_run_is_superseded_but_not_deleted(spark, warehouse):
    warehouse.publish(TEST_TABLE, spark.range(2))
    previous_folders = warehouse.folders(TEST_TABLE)
    next_run_warehouse = Warehouse(spark, warehouse.root)
    next_run_warehouse.publish(TEST_TABLE, spark.range(1))
    assert ids(Warehouse(spark, warehouse.root)) == [0]
    assert list(next_run_warehouse.inventory(TEST_TABLE).values()) == [
        "SUPERSEDED",
        "LIVE",
    ]
    assert next_run_warehouse.reclaim(TEST_TABLE) == []
    assert folders_on_disk(warehouse) == previous_folders + next_run_warehouse.folders(
        TEST_TABLE
    )


def test_uncommitted_snapshot_is_not_visible_to_readers(spark, warehouse):
    spark.range(9).write.parquet(
        f"{warehouse.root}/{TEST_TABLE}/00000001-snapshot-dead"
    )
    assert not warehouse.exists(TEST_TABLE)
    with pytest.raises(MissingInputError):
        warehouse.read(TEST_TABLE)
    warehouse.publish(TEST_TABLE, spark.range(1))
    assert ids(warehouse) == [0]


def test_fixed_paths_expose_live_snapshot_to_external_readers(
    spark, warehouse, tmp_path
):
    def read_ids_with_pyarrow():
        manifest_entries = (
            (tmp_path / "warehouse/catalog/layer/things/manifest")
            .read_text()
            .splitlines()
        )
        arrow_table = pq.read_table(
            [file.removeprefix("file:") for file in manifest_entries]
        )
        assert arrow_table.sort_by("id") == pq.read_table(
            tmp_path / "warehouse/current/layer/things"
        ).sort_by("id")
        return sorted(arrow_table["id"].to_pylist())

    warehouse.publish(TEST_TABLE, spark.range(2))
    warehouse.stage(TEST_TABLE, spark.range(9))
    with pytest.raises(TableValidationError):
        warehouse.publish(TEST_TABLE, spark.range(5), QualityGate(expected_rows=1))
    assert read_ids_with_pyarrow() == [0, 1]
    Warehouse(spark, warehouse.root).publish(TEST_TABLE, spark.range(7, 8))
    assert read_ids_with_pyarrow() == [7]


def test_failed_fixed_path_update_keeps_previous_snapshot(spark, warehouse, tmp_path):
    warehouse.publish(TEST_TABLE, spark.range(2))
    # copytree follows the symlink, so the copy has a real directory in its place.
    copied_warehouse = Warehouse(
        spark, shutil.copytree(tmp_path / "warehouse", tmp_path / "copy")
    )
    with pytest.raises(TableWriteError, match="fixed paths"):
        copied_warehouse.publish(TEST_TABLE, spark.range(5))
    manifest_entries = (
        (tmp_path / "copy/catalog/layer/things/manifest").read_text().splitlines()
    )
    assert (
        ids(copied_warehouse) == [0, 1]
        and spark.read.parquet(*manifest_entries).count() == 2
    )


def test_fixed_path_uses_manifest_on_filesystem_without_symlinks(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tables.link./data", tmp_path.as_uri()
    )
    warehouse = Warehouse(spark, "viewfs://tables/data/warehouse")
    for row_count in (3, 1):
        warehouse.publish(TEST_TABLE, spark.range(row_count))
        assert (
            read_fixed_path(spark, warehouse.root, str(TEST_TABLE)).count() == row_count
        )
    assert not (tmp_path / "warehouse/current").exists()


def test_lists_all_stored_snapshots_and_vacuums_only_those_from_current_run(
    spark, tmp_path, capsys
):
    def make_contracts(count):
        return spark.range(count).selectExpr(
            "id", "cast(id as decimal(18,2)) reported_budget"
        )

    Warehouse(spark, str(tmp_path)).publish(TEST_TABLE, make_contracts(5))
    (tmp_path / "layer/things/00000002-snapshot-dead/_temporary").mkdir(parents=True)
    warehouse = Warehouse(spark, str(tmp_path), keep_replaced=True)
    warehouse.publish(TEST_TABLE, make_contracts(4))
    warehouse.publish(TEST_TABLE, make_contracts(3))
    warehouse.stage(TEST_TABLE, make_contracts(2))
    states = ["SUPERSEDED", "ABANDONED", "SUPERSEDED", "LIVE", "ABANDONED"]
    assert main(["snapshots", "layer/things", "--warehouse", str(tmp_path)]) == 0
    assert capsys.readouterr().out.splitlines() == list(
        map("\t".join, zip(states, folders_on_disk(warehouse)))
    )

    expected = zip(
        range(1, 6), states, [5, 0, 4, 3, 2], [10, 0, 6, 3, 1], [5, 0, 0, 3, 0]
    )
    assert vacuum_snapshots(warehouse, TEST_TABLE).collect() == list(expected)
    assert (
        ids(warehouse) == [0, 1, 2]
        and warehouse.reclaim(TEST_TABLE) == []
        and len(folders_on_disk(warehouse)) == 3
    )


def test_appends_accumulate_and_named_append_is_idempotent(spark, warehouse):
    df = spark.range(2).withColumn("note", F.lit("x"))
    warehouse.append(TEST_TABLE, df)
    for _ in range(2):
        assert (
            warehouse.append(TEST_TABLE, df.select("note", "id"), once="again").count()
            == 2
        )
    assert ids(warehouse) == [0, 0, 1, 1]


@pytest.mark.parametrize(
    "columns", [["id", "1 extra"], ["id other"], ["string(id) id"]]
)
def test_append_rejects_schema_mismatch(spark, warehouse, columns):
    warehouse.append(TEST_TABLE, spark.range(1))
    with pytest.raises(TableValidationError, match="columns differ"):
        warehouse.append(TEST_TABLE, spark.range(1).selectExpr(*columns))
    assert ids(warehouse) == [0]


@pytest.mark.parametrize("name", ["", "..", "a/b", "a b", "a*", "a\n", "é"])
def test_unsafe_table_names_are_rejected(name):
    with pytest.raises(ValueError):
        Table("layer", name)


def test_publish_attempts_report_resulting_table_state(spark, warehouse):
    valid_df = spark.range(3).selectExpr(
        "string(id) contract_id", "cast(id as decimal(18,2)) reported_budget"
    )
    candidates = [
        valid_df.union(valid_df),
        valid_df,
        valid_df.limit(1).withColumn("note", F.raise_error("full").cast("string")),
    ]
    assert [
        tuple(row)
        for row in attempt_publications(warehouse, TEST_TABLE, candidates).collect()
    ] == [
        (1, 6, 0, 3, "REJECTED", 0, 0),
        (2, 3, 0, 0, "PUBLISHED", 3, 3),
        (3, 1, 0, 0, "WRITE_FAILED", 3, 3),
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    [scratch_file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in scratch_file


def test_materialize_deletes_replaced_scratch_tables_but_not_source_tables(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    scratch_df = materialize(source_df)
    assert (
        materialize(
            scratch_df.union(source_df), replacing=[scratch_df, source_df]
        ).count()
        == 6
    )
    assert source_df.count() == 3 and not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_df.inputFiles()
    )
