"""Idempotent streaming sinks for the warehouse, so micro-batches can be replayed safely."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.operators.keys import KEY_HASH, latest_per_key, with_key_hash
from worksledger.settings import default_settings
from worksledger.sources.warehouse import Table, Warehouse

LIVE = "live"
MICRO_BATCH_ID_COLUMN = "_portion"
NO_MICRO_BATCH_ID = -1

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_micro_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` with each pending micro-batch and its ID, resuming from ``table``'s checkpoint.

    After a failure, the last micro-batch is replayed with the same rows and ID. If no data has ever
    arrived, ``process_batch`` is called with an empty batch so that its output tables are created.
    """
    spark = stream.sparkSession
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    with default_settings(spark, STATE_STORE_CONFIG):
        query = writer.start(checkpointLocation=f"{warehouse.root}/checkpoints/{table}")
    query.awaitTermination()
    if not warehouse.exists(table):
        process_batch(spark.read.schema(stream.schema).parquet(), NO_MICRO_BATCH_ID)


def get_source_log_dir(warehouse: Warehouse, table: Table) -> str:
    """Return the directory where the streaming source for ``table`` can log the input it has seen."""
    return f"{warehouse.root}/journals/{table}"


def append_micro_batch(
    warehouse: Warehouse,
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    partition_expr: Column | None = None,
) -> DataFrame:
    """Append a micro-batch unless a previous attempt already wrote it, and return the stored rows."""
    return warehouse.append(
        table, batch_df, once=f"portion_{batch_id}", part=partition_expr
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the number of changes.

    Changes are appended, and reads deduplicate by key, keeping the row with the highest
    ``precedence`` values (by default, the one from the latest micro-batch). Every ``compact_after``
    upserts, the table is compacted into a new deduplicated snapshot.
    """

    warehouse: Warehouse
    table: Table
    keys: Sequence[str]
    precedence: Sequence[str] = (MICRO_BATCH_ID_COLUMN,)
    compact_after: int = 32

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a micro-batch. ``changes`` must contain at most one row per key."""
        self.warehouse.append(
            self.table,
            changes.withColumn(MICRO_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")),
        )
        if len(self.warehouse.folders(self.table)) > self.compact_after:
            self.warehouse.publish(self.table, self._winners(), fixed_paths=False)

    def read(self) -> DataFrame:
        return self._winners().drop(MICRO_BATCH_ID_COLUMN)

    def follow(self, updates: DataFrame) -> DataFrame:
        """Upsert all available micro-batches from a streaming aggregation and return the table."""
        process_available_micro_batches(
            updates, self.warehouse, self.table, self.upsert
        )
        return self.read()

    def _winners(self) -> DataFrame:
        stored = self.warehouse.read(self.table)
        if len(self.warehouse.folders(self.table)) == 1:
            return stored
        return latest_per_key(
            with_key_hash(stored, *self.keys), [KEY_HASH, *self.keys], self.precedence
        ).drop(KEY_HASH)
