"""Streaming results must be unaffected by row order, micro-batch boundaries and crash recovery."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import Downloads
from tests.compare import assert_same_rows, run_named_query, read_table_rows
from tests.samples import NOON
from worksledger.catalog import all_jobs
from worksledger.sources.warehouse import Table, Warehouse
from worksledger.streaming import components, contracts, pages, pairing
from worksledger.streaming.sinks import KeyedTable

# Job name -> (streaming source tables, last table written in each micro-batch).
STREAMS = {
    "stream_page_ingest": (["contract_pages"], pages.QUARANTINED_PAGES),
    "stream_batch_completion": (["flood_pages"], pages.BATCH_STATES),
    "stream_current_contracts": (["contract_records"], contracts.QUARANTINED_RECORDS),
    "stream_daily_checks": (["contract_records"], contracts.DAILY_CHECKS),
    "stream_component_conflicts": (
        ["flood_components"],
        components.COMPONENT_CONFLICTS,
    ),
    "stream_place_counts": (["flood_components"], components.PLACE_COUNTS),
    "stream_source_pairing": (
        ["contract_records", "flood_components"],
        pairing.SOURCE_PAIRS,
    ),
}


def write_stream_input(source_dir, target_dir, table_names, half):
    for name in table_names:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        shuffled_indices = random.Random(name).sample(range(len(table)), len(table))
        Path(target_dir, f"{name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[half::2]),
            Path(target_dir, f"{name}.parquet", f"half_{half}.parquet"),
        )


def crash_after_writing(monkeypatch, last_table):
    original_append = Warehouse.append

    def append_then_crash(warehouse, table, *args, **kwargs):
        appended_df = original_append(warehouse, table, *args, **kwargs)
        if table == last_table:
            raise OSError("lost before the portion was committed")
        return appended_df

    monkeypatch.setattr(Warehouse, "append", append_then_crash)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_recovers_without_data_loss_or_duplicates(
    spark, tables, tmp_path, warehouse, name
):
    source_tables, last_table = STREAMS[name]
    for static_table in (
        "landing_batches",
        "boundary_shapes",
        "code_overrides",
        "place_master",
    ):
        shutil.copyfile(
            f"{tables}/{static_table}.parquet", tmp_path / f"{static_table}.parquet"
        )

    def run_stream():
        return all_jobs()[name](spark, str(tmp_path), warehouse.root)

    assert run_stream().isEmpty()
    write_stream_input(tables, tmp_path, source_tables, half=0)
    run_stream()
    write_stream_input(tables, tmp_path, source_tables, half=1)
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        crash_after_writing(monkeypatch, last_table)
        run_stream()
    result_df = run_stream()

    if name == "stream_page_ingest":
        downloads = Downloads(tables)
        assert_same_rows(result_df, downloads.stream_page_ingest())
        invalid_pages = [
            *downloads.required_fields_audit(),
            *(page for page in downloads.pages if page["verdict"] != "OK"),
        ]
        expected_quarantined = {
            page["file_path"]: page
            for page in invalid_pages
            if page["source_kind"] == "contracts"
        }
        assert_same_rows(
            warehouse.read(last_table).dropna().drop("reason"),
            expected_quarantined.values(),
        )
    else:
        assert_same_rows(result_df, run_named_query(tables, name))
    if name == "stream_current_contracts":
        records = read_table_rows(tables, "contract_records")
        records_without_id = [
            row for row in records if not (row["contract_id"] or "").strip(" ")
        ]
        assert_same_rows(warehouse.read(last_table), records_without_id)
    if name == "stream_daily_checks":
        assert any(tmp_path.rglob("*.changelog")), "the state should be in RocksDB"


def test_pairing_reads_only_relevant_week_partitions_for_late_rows(
    spark, tmp_path, warehouse, monkeypatch
):
    def append_and_run_pairing(table_name, id_column, weeks):
        rows = [("A", NOON + timedelta(weeks=week), week) for week in weeks]
        df = spark.createDataFrame(
            rows, f"contract_id string, load_ts timestamp, {id_column} long"
        )
        df.coalesce(1).write.parquet(
            str(tmp_path / f"{table_name}.parquet"), mode="append"
        )
        return pairing.stream_source_pairing(spark, str(tmp_path), warehouse.root)

    append_and_run_pairing("contract_records", "record_id", range(20))
    captured_reads = []
    original_read_parts = Warehouse.read_parts
    monkeypatch.setattr(
        Warehouse,
        "read_parts",
        lambda *args: captured_reads.append(original_read_parts(*args))
        or captured_reads[-1],
    )
    pairs_df = append_and_run_pairing("flood_components", "object_id", [2, 20]).select(
        "object_id", "record_id"
    )
    assert sorted(pairs_df.collect()) == [(2, 1), (2, 2), (2, 3), (20, 19)]
    assert [len(df.inputFiles()) for df in captured_reads] == [4]


def test_compaction_keeps_latest_row_per_key(spark, warehouse):
    table = KeyedTable(warehouse, Table("live", "counts"), ["id"], compact_after=2)
    for batch_id in range(4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr("id", f"{batch_id} portion"),
            batch_id,
        )
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert len(warehouse.folders(table.table)) == 2
