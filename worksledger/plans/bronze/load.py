"""Staging, lineage and publishing logic shared by the five Bronze loads."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worksledger.errors import MissingInputError
from worksledger.functions.text import file_basename
from worksledger.operators.quality import QualityGate
from worksledger.plans.audits import PASS
from worksledger.plans.audits.refusals import report_rejections
from worksledger.rules import Rules
from worksledger.run import Run
from worksledger.scratch import materialize
from worksledger.sources.landing import Landing
from worksledger.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

LINEAGE = ("load_ts", "run_id", "source_file", "source_system", "source_url")

SOURCE_SYSTEMS = {
    "contracts": "Public works contract feed",
    "flood": "Flood-control map layer",
    "places": "National place register",
    "population": "National census",
    "boundaries": "Administrative boundary maps",
}


@dataclass(frozen=True)
class AuditedLoad:
    """An audited load that is ready to be published.

    ``verdicts`` has one row per ``delivery`` with its ``verdict`` and audited row count (``records``).
    ``rows`` and ``manifests`` cover the deliveries that passed, and ``invalid`` maps check names to
    conditions that no published row may match.
    """

    kind: str
    table: Table
    verdicts: DataFrame
    rows: DataFrame
    manifests: DataFrame
    invalid: dict[str, Column]

    def publish(
        self, warehouse: Warehouse, run: Run, required: bool = False
    ) -> DataFrame:
        """Log rejected deliveries, write the manifests, replace the Bronze table and return it.

        The manifests are stored under the snapshot's name before it goes live. A ``required`` source
        fails the run if it has no deliveries or any are rejected. An optional source with no valid
        deliveries keeps its existing table.
        """
        table = self.table.of(run)
        rejected = self.verdicts.filter(~is_passed()).select(
            "delivery", F.col("verdict").alias("reason")
        )
        rejection_count, accepted_row_count = self.verdicts.agg(
            F.count_if(~is_passed()), F.sum(F.when(is_passed(), F.col("records")))
        ).first()
        if rejection_count:
            report_rejections(warehouse, run, self.kind, rejected, fatal=required)
        if required and not accepted_row_count:
            raise MissingInputError(f"no sound {self.kind} delivery has landed")
        if accepted_row_count or not warehouse.exists(table):
            quality_gate = QualityGate(
                invalid=self.invalid, expected_rows=accepted_row_count or 0
            )
            write_manifests = partial(
                warehouse.write_manifests, self.kind, lines=self.manifests
            )
            warehouse.publish(
                table, self.rows, quality_gate, before_live=write_manifests
            )
        else:
            logger.warning(
                "no sound %s delivery has landed, so %s stays as it was",
                self.kind,
                table,
            )
        return warehouse.read(table)


def stage_files(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize parsed files and return the per-file metadata and the typed rows.

    Each row of ``parsed`` has its file's metadata in ``facts`` and a zero-based ``position``, which is
    null if the file produced no rows. Each file is read and parsed once, in place, so the audits
    check the same data that is loaded.
    """
    staged = materialize(parsed)
    return staged.filter("position IS NULL OR position = 0").select(
        "facts.*"
    ), staged.filter(F.isnotnull("position"))


def is_passed() -> Column:
    return F.col("verdict") == PASS


def source_labels(kind: str, landing: Landing, rules: Rules) -> dict[str, Column]:
    """Return the ``source_system`` and ``source_url`` lineage columns for a source."""
    source_url = rules.source_urls.get(kind, landing.root)
    return {
        "source_system": F.lit(SOURCE_SYSTEMS[kind]),
        "source_url": F.lit(source_url),
    }


def with_lineage(
    rows: DataFrame, kind: str, landing: Landing, run: Run, rules: Rules
) -> DataFrame:
    """Add lineage columns: load timestamp, run id, and source file, system and URL."""
    lineage_columns = {
        "load_ts": F.lit(run.started_at),
        "run_id": F.lit(run.run_id),
        "source_file": file_basename("file_path"),
    }
    return rows.withColumns(lineage_columns | source_labels(kind, landing, rules))
