"""Prepare all five Bronze loads concurrently."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.operators.frames import labelled_union
from worksledger.plans.bronze.feeds import prepare_components, prepare_contracts
from worksledger.plans.bronze.files import (
    prepare_boundaries,
    prepare_places,
    prepare_population,
)
from worksledger.plans.bronze.load import AuditedLoad, is_passed
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.run import Run
from worksledger.sources.landing import Landing, open_landing

LOADS = {
    "bronze_contracts_load": prepare_contracts,
    "bronze_components_load": prepare_components,
    "bronze_places_load": prepare_places,
    "bronze_population_load": prepare_population,
    "bronze_boundaries_load": prepare_boundaries,
}


@contextmanager
def preparing(
    names: Iterable[str], landing: Landing, run: Run, rules: Rules = DEFAULT_RULES
) -> Iterator[dict[str, Future[AuditedLoad]]]:
    """Prepare the named loads concurrently, so small sources use capacity that large ones leave idle.

    Preparing a load does not modify any table, so completion order doesn't matter.
    """
    with ThreadPoolExecutor(len(LOADS)) as pool:
        yield {
            name: pool.submit(
                inheritable_thread_target(landing.spark)(LOADS[name]),
                landing,
                run,
                rules,
            )
            for name in names
        }


@job
def delivery_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed delivery's loadable row count or rejection reason, without publishing."""
    with preparing(LOADS, open_landing(spark, data_dir), Run()) as futures:
        loads = [future.result() for future in futures.values()]
    columns = (
        "delivery",
        "verdict",
        F.when(is_passed(), F.col("records")).otherwise(0).alias("rows_to_load"),
    )
    return labelled_union(
        "source_kind", {load.kind: load.verdicts.select(*columns) for load in loads}
    )
