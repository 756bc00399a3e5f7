"""Audit log of rejected deliveries and their rejection reasons."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worksledger.errors import DeliveryAuditError
from worksledger.plans.layers import REJECTIONS
from worksledger.run import Run
from worksledger.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def report_rejections(
    warehouse: Warehouse, run: Run, kind: str, rejected: DataFrame, fatal: bool = False
) -> None:
    """Record each rejected ``delivery`` and its ``reason``; if there are any, warn, or raise when ``fatal``."""
    count, example = rejected.agg(
        F.count("*"), F.min(F.concat_ws(": ", "delivery", "reason"))
    ).first()
    if not count:
        return
    entries = rejected.select(
        F.lit(run.run_id).alias("run_id"),
        F.lit(run.mode).alias("run_mode"),
        F.lit(kind).alias("source_kind"),
        "delivery",
        "reason",
        F.lit(run.started_at).alias("refused_at"),
    )
    warehouse.append(REJECTIONS, entries)
    message = f"refused {count} of the {kind} deliveries, such as {example}; {REJECTIONS} lists them all"
    if fatal:
        raise DeliveryAuditError(message)
    logger.warning(message)
