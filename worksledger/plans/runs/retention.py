"""Snapshot retention: vacuum snapshots that are no longer visible to readers."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.errors import TableWriteError
from worksledger.functions.numbers import money_sum, coalesce_zero
from worksledger.sources.warehouse import LIVE, Table, Warehouse

SNAPSHOTS_SCHEMA = "run_number int, state string, stored_rows bigint, stored_budget decimal(28,2), rows_left bigint"
EMPTY_TOTALS = 0, Decimal(0)


def vacuum_snapshots(warehouse: Warehouse, table: Table) -> DataFrame:
    """Vacuum a contract table's eligible snapshots, and return one row per snapshot stored beforehand.

    Each row has the snapshot's number and state, its row count and total budget before the vacuum,
    and the ``rows_left`` afterwards. Raises ``TableWriteError`` if the live row count changed.
    """
    states = warehouse.inventory(table)
    totals_before = _get_snapshot_totals(warehouse, table)
    warehouse.reclaim(table)
    totals_after = _get_snapshot_totals(warehouse, table)
    report = [
        (
            write.number,
            state,
            *totals_before.get(write.number, EMPTY_TOTALS),
            totals_after.get(write.number, EMPTY_TOTALS)[0],
        )
        for write, state in states.items()
    ]
    expected_rows = sum(
        row_count for _, state, row_count, *_ in report if state == LIVE
    )
    if (
        warehouse.exists(table)
        and (actual_rows := warehouse.read(table).count()) != expected_rows
    ):
        raise TableWriteError(
            f"{table}: had {expected_rows} rows before reclaiming, and has {actual_rows} now"
        )
    return warehouse.spark.createDataFrame(report, SNAPSHOTS_SCHEMA)


def _get_snapshot_totals(
    warehouse: Warehouse, table: Table
) -> dict[int, tuple[int, Decimal]]:
    """Return row count and total budget by snapshot number, in one scan. Aborted writes may have no entry."""
    paths = [write.folder for write in warehouse.inventory(table)]
    snapshots = warehouse.spark.read.schema("reported_budget decimal(18,2)").parquet(
        *paths
    )
    snapshot_number = F.regexp_extract(
        F.col("_metadata.file_path"), r"/([0-9]+)-[^/]+/[^/]+\z", 1
    ).cast("int")
    totals = snapshots.groupBy(snapshot_number).agg(
        F.count("*"), coalesce_zero(money_sum("reported_budget"))
    )
    return {
        snapshot_number: (row_count, budget)
        for snapshot_number, row_count, budget in totals.collect()
    }
