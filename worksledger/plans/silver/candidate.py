"""A Silver table that is built but not yet published."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from worksledger.errors import TableValidationError
from worksledger.operators.quality import QualityGate
from worksledger.run import Run
from worksledger.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Candidate:
    """A table's unpublished ``rows`` and quality ``gate``, plus named ``inputs`` with their own gates."""

    table: Table
    rows: DataFrame
    gate: QualityGate
    inputs: dict[str, tuple[DataFrame, QualityGate]] = field(default_factory=dict)

    def publish(self, warehouse: Warehouse, run: Run) -> DataFrame:
        """Overwrite the table and return it. A failed quality gate or write raises and leaves it unchanged."""
        for name, (df, gate) in self.inputs.items():
            gate.enforce(df, name)
        warehouse.publish(self.table.of(run), self.rows, self.gate)
        return warehouse.read(self.table.of(run))

    def offer(self, warehouse: Warehouse, run: Run) -> DataFrame:
        """Publish if the quality gates pass, and return the rows for inspection either way."""
        try:
            return self.publish(warehouse, run)
        except TableValidationError as error:
            logger.warning("%s was not published: %s", self.table, error)
            return self.rows
