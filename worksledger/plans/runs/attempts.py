"""Publishing for scheduled refreshes that records each attempt's outcome instead of raising."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.errors import TableValidationError, TableWriteError
from worksledger.functions.numbers import money_sum, coalesce_zero
from worksledger.operators.quality import QualityGate
from worksledger.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

ATTEMPTS_SCHEMA = """
    attempt int, candidate_rows bigint, blank_keys bigint, surplus_rows bigint, outcome string,
    live_rows bigint, live_budget decimal(28,2)"""


def attempt_publications(
    warehouse: Warehouse, table: Table, candidates: Iterable[DataFrame]
) -> DataFrame:
    """Publish, in order, each contract table that passes key validation, and return one row per attempt.

    The outcome is ``PUBLISHED``, ``REJECTED`` or ``WRITE_FAILED``. The live totals are read back
    after each attempt, so they reflect what readers see at that point.
    """
    attempts = []
    for attempt, candidate in enumerate(candidates, start=1):
        counts = QualityGate("contract_id").measure(candidate)
        violations = counts["blank_keys"], counts["surplus_rows"]
        outcome = (
            "REJECTED"
            if any(violations)
            else _try_to_publish(warehouse, table, candidate, counts["rows"])
        )
        attempts.append(
            (
                attempt,
                counts["rows"],
                *violations,
                outcome,
                *_get_published_totals(warehouse, table),
            )
        )
    return warehouse.spark.createDataFrame(attempts, ATTEMPTS_SCHEMA)


def _try_to_publish(
    warehouse: Warehouse, table: Table, candidate: DataFrame, expected_rows: int
) -> str:
    try:
        warehouse.publish(table, candidate, QualityGate(expected_rows=expected_rows))
    except (TableValidationError, TableWriteError) as error:
        logger.warning("%s keeps its previous snapshot: %s", table, error)
        return "WRITE_FAILED"
    return "PUBLISHED"


def _get_published_totals(warehouse: Warehouse, table: Table) -> tuple[int, Decimal]:
    if not warehouse.exists(table):
        return 0, Decimal(0)
    return tuple(
        warehouse.read(table)
        .agg(F.count("*"), coalesce_zero(money_sum("reported_budget")))
        .first()
    )
