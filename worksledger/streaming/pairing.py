"""Incremental join of the contract record and flood component streams.

Without a watermark, Spark's stream-stream join would keep both streams in state indefinitely, with
each contract in a single partition. Instead, previously seen rows are stored in a Parquet table
partitioned by week. Each micro-batch reads only the weeks and contracts it needs, and uses both as
join keys. Adaptive query execution splits any week that is still skewed by a single contract.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions.numbers import integer_divide
from worksledger.operators.joins import join_group_aggregates
from worksledger.operators.keys import drop_blank_keys
from worksledger.scratch import cached
from worksledger.sources.tables import stream_table
from worksledger.sources.warehouse import Table, Warehouse
from worksledger.streaming.sinks import (
    LIVE,
    MICRO_BATCH_ID_COLUMN,
    append_micro_batch,
    process_available_micro_batches,
)

PAIRING_INPUTS = Table(LIVE, "pairing_inputs")
SOURCE_PAIRS = Table(LIVE, "source_pairs")

MAX_LAG = timedelta(hours=168)

RECORD_FIELDS = ["record_id", "status", "reported_budget"]
COMPONENT_FIELDS = ["object_id", "abc", "contract_cost"]


def join_within_lag(
    components: DataFrame, records: DataFrame, max_lag: timedelta = MAX_LAG
) -> DataFrame:
    """Join components to records on ``contract_id`` where ``load_micros`` differs by at most ``max_lag``."""
    max_lag_micros = _to_micros(max_lag)
    load_micros = F.col("load_micros")
    candidate_period = F.explode(_time_buckets_within_lag(max_lag)).alias("period")
    left = components.select(
        "contract_id",
        candidate_period,
        *COMPONENT_FIELDS,
        load_micros.alias("component_micros"),
    )
    right = records.select(
        "contract_id",
        _time_bucket(load_micros, max_lag).alias("period"),
        *RECORD_FIELDS,
        load_micros,
    )
    lag_micros = F.col("component_micros") - load_micros
    joined = left.join(right, ["contract_id", "period"]).filter(
        F.abs(lag_micros) <= max_lag_micros
    )
    return joined.withColumn(
        "lag_seconds", integer_divide(lag_micros, 1_000_000)
    ).select(
        "object_id",
        "record_id",
        "contract_id",
        "lag_seconds",
        "status",
        "reported_budget",
        "abc",
        "contract_cost",
    )


def track_pairs(
    records: DataFrame,
    components: DataFrame,
    warehouse: Warehouse,
    max_lag: timedelta = MAX_LAG,
) -> DataFrame:
    """Join the streams, appending each pair exactly once, in the micro-batch where its second row arrives."""
    load_micros = F.unix_micros("load_ts").alias("load_micros")
    combined_stream = records.select(
        "contract_id", load_micros, *RECORD_FIELDS
    ).unionByName(
        components.select("contract_id", load_micros, *COMPONENT_FIELDS),
        allowMissingColumns=True,
    )
    is_record = F.isnotnull("record_id")

    def find_pairs(component_source: DataFrame, record_source: DataFrame) -> DataFrame:
        return join_within_lag(
            component_source.filter(~is_record),
            record_source.filter(is_record),
            max_lag,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_rows = batch_df.distinct().withColumn(
            MICRO_BATCH_ID_COLUMN, F.lit(batch_id).cast("bigint")
        )
        with cached(
            _read_prior_rows(warehouse, batch_rows, batch_id, max_lag)
        ) as prior_rows:
            unseen_rows = join_group_aggregates(
                batch_rows, prior_rows, ["record_id", "object_id"], "left_anti"
            )
            new_rows = append_micro_batch(
                warehouse,
                PAIRING_INPUTS,
                unseen_rows,
                batch_id,
                _time_bucket(F.col("load_micros"), max_lag),
            )
            new_pairs = find_pairs(
                new_rows, new_rows.unionByName(prior_rows)
            ).unionByName(find_pairs(prior_rows, new_rows))
            append_micro_batch(warehouse, SOURCE_PAIRS, new_pairs, batch_id)

    process_available_micro_batches(
        drop_blank_keys(combined_stream, "contract_id"),
        warehouse,
        SOURCE_PAIRS,
        process_batch,
    )
    return warehouse.read(SOURCE_PAIRS)


def _read_prior_rows(
    warehouse: Warehouse, batch_rows: DataFrame, batch_id: int, max_lag: timedelta
) -> DataFrame:
    """Read rows from earlier micro-batches that could duplicate or join with ``batch_rows``."""
    if not warehouse.exists(PAIRING_INPUTS):
        return batch_rows.limit(0)
    join_keys = batch_rows.select(
        "contract_id", F.explode(_time_buckets_within_lag(max_lag)).alias("period")
    )
    periods = join_keys.agg(F.collect_set("period")).first()[0]
    stored = warehouse.read_parts(PAIRING_INPUTS, periods, batch_rows.schema).filter(
        F.col(MICRO_BATCH_ID_COLUMN) < batch_id
    )
    with_period = stored.withColumn(
        "period", _time_bucket(F.col("load_micros"), max_lag)
    )
    return with_period.join(
        join_keys.distinct(), ["contract_id", "period"], "left_semi"
    ).drop("period")


def _time_bucket(micros: Column, max_lag: timedelta) -> Column:
    return integer_divide(micros, max(_to_micros(max_lag), 1))


def _time_buckets_within_lag(max_lag: timedelta) -> Column:
    load_micros = F.col("load_micros")
    max_lag_micros = _to_micros(max_lag)
    return F.sequence(
        _time_bucket(load_micros - max_lag_micros, max_lag),
        _time_bucket(load_micros + max_lag_micros, max_lag),
    )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


@job
def stream_source_pairing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each incoming flood component to its contract's records loaded within a week of it."""
    records, components = (
        stream_table(spark, data_dir, name)
        for name in ("contract_records", "flood_components")
    )
    return track_pairs(records, components, Warehouse(spark, warehouse_dir))
