"""The ten pipeline stages in execution order.

Stages exchange data only through published tables, so a run can start from any stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.errors import DataError
from worksledger.operators.frames import union_all
from worksledger.plans import layers
from worksledger.plans.audits.refusals import report_rejections
from worksledger.plans.bronze.all_sources import LOADS, preparing
from worksledger.plans.bronze.load import AuditedLoad
from worksledger.plans.silver.contracts import count_expected_contracts
from worksledger.plans.silver.places import (
    build_boundaries_candidate,
    build_places_candidate,
    build_population_candidate,
)
from worksledger.plans.silver.projects import build_projects_candidate
from worksledger.plans.silver.validation import validate_projects
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.run import Run
from worksledger.scratch import materialize
from worksledger.sources.landing import PAGE_TABLES, RELEASE, Landing, open_landing
from worksledger.sources.overrides import read_override_files
from worksledger.sources.tables import read_table
from worksledger.sources.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# Maps each stage (a Bronze load or a StageRunner method) to its target table.
STAGES = {
    "bronze_contracts_load": layers.CONTRACT_RECORDS,
    "bronze_components_load": layers.FLOOD_COMPONENTS,
    "bronze_places_load": layers.PLACE_MASTER,
    "bronze_population_load": layers.POPULATION_COUNTS,
    "bronze_boundaries_load": layers.BOUNDARY_SHAPES,
    "silver_places": layers.PLACES,
    "silver_population": layers.POPULATION,
    "silver_boundaries": layers.BOUNDARIES,
    "silver_projects": layers.PROJECTS,
    "validate_silver": layers.QUALITY_LOG,
}

# Project columns returned by a full run: lineage, amounts and location.
PROJECT_OVERVIEW_COLUMNS = """
    contract_id project_source category reported_budget flood_abc flood_contract_cost amount_paid
    flood_record_count flood_value_conflict_flag psgc_code place_name place_level psgc_match_status
    dpwh_source_run_id flood_source_run_id
""".split()


def stages_between(first: str | None = None, last: str | None = None) -> list[str]:
    """Return the stage names from ``first`` to ``last`` inclusive. Defaults to all stages."""
    names = list(STAGES)
    if unknown := {first, last} - {None, *names}:
        raise ValueError(
            f"unknown stage {sorted(unknown)}; the stages are {', '.join(names)}"
        )
    start = names.index(first or names[0])
    stop = names.index(last or names[-1])
    if start > stop:
        raise ValueError(f"{first} comes after {last}")
    return names[start : stop + 1]


@dataclass
class StageRunner:
    """Executes the stages of one pipeline run against a warehouse.

    A rejected download is logged and skipped, but every file in the release is required.
    Code overrides are read from the landing zone unless ``overrides`` is provided.
    """

    warehouse: Warehouse
    landing: Landing
    run: Run = field(default_factory=Run)
    rules: Rules = DEFAULT_RULES
    overrides: DataFrame | None = None
    _contracts_in_feeds: int | None = field(default=None, init=False)

    @classmethod
    def from_loaded_tables(cls, warehouse: Warehouse, data_dir: str) -> StageRunner:
        """Create a runner that uses the tables in ``data_dir`` as the Bronze layer."""
        spark = warehouse.spark
        for table in STAGES.values():
            if table.layer == layers.BRONZE:
                warehouse.attach(table, read_table(spark, data_dir, table.name))
        overrides = read_table(spark, data_dir, "code_overrides")
        return cls(
            warehouse, open_landing(spark, data_dir, [RELEASE]), overrides=overrides
        )

    def execute(
        self, first: str | None = None, last: str | None = None
    ) -> dict[str, DataFrame]:
        """Run the stages from ``first`` to ``last`` inclusive, and return the rows written by each.

        A failed stage raises, leaving its target table and those of later stages unchanged.
        """
        stages, outputs = stages_between(first, last), {}
        self._contracts_in_feeds = None
        with preparing(
            [stage for stage in stages if stage in LOADS],
            self.landing,
            self.run,
            self.rules,
        ) as loads:
            for stage in stages:
                logger.info("run %s: %s", self.run.run_id, stage)
                outputs[stage] = (
                    self._publish(loads[stage].result())
                    if stage in loads
                    else getattr(self, stage)()
                )
        return outputs

    def summary(self, outputs: dict[str, DataFrame]) -> DataFrame:
        """Return the target table and written row count for each executed stage."""
        return union_all(
            df.select(
                F.lit(stage).alias("stage"),
                F.lit(self._target(stage).name).alias("table_name"),
                F.count("*").alias("row_count"),
            )
            for stage, df in outputs.items()
        )

    def silver_places(self) -> DataFrame:
        return build_places_candidate(*self._read(layers.PLACE_MASTER)).publish(
            self.warehouse, self.run
        )

    def silver_population(self) -> DataFrame:
        candidate = build_population_candidate(
            *self._read(layers.POPULATION_COUNTS, layers.PLACES)
        )
        return candidate.publish(self.warehouse, self.run)

    def silver_boundaries(self) -> DataFrame:
        shapes, places = self._read(layers.BOUNDARY_SHAPES, layers.PLACES)
        return build_boundaries_candidate(shapes, self._overrides(), places).publish(
            self.warehouse, self.run
        )

    def silver_projects(self) -> DataFrame:
        inputs = self._read(
            layers.CONTRACT_RECORDS,
            layers.FLOOD_COMPONENTS,
            layers.BOUNDARIES,
            layers.PLACES,
        )
        candidate = build_projects_candidate(*inputs, self.run, self.rules)
        self._contracts_in_feeds = candidate.gate.expected_rows
        return candidate.publish(self.warehouse, self.run)

    def validate_silver(self) -> DataFrame:
        if self._contracts_in_feeds is None:
            self._contracts_in_feeds = count_expected_contracts(
                *self._read(layers.CONTRACT_RECORDS, layers.FLOOD_COMPONENTS)
            )
        return validate_projects(self.warehouse, self.run, self._contracts_in_feeds)

    def _publish(self, load: AuditedLoad) -> DataFrame:
        return load.publish(
            self.warehouse, self.run, required=load.kind not in PAGE_TABLES
        )

    def _target(self, stage: str) -> Table:
        table = STAGES[stage]
        return table if table == layers.QUALITY_LOG else table.of(self.run)

    def _read(self, *tables: Table) -> list[DataFrame]:
        return [self.warehouse.read(table.of(self.run)) for table in tables]

    def _overrides(self) -> DataFrame:
        if self.overrides is not None:
            return self.overrides
        overrides = materialize(read_override_files(self.landing.files("overrides")))
        rejected = (
            overrides.filter(~F.col("file_accepted"))
            .select(F.col("file_path").alias("delivery"))
            .distinct()
        )
        rejected = rejected.withColumn("reason", F.lit("CODE_OVERRIDDEN_TWICE"))
        report_rejections(self.warehouse, self.run, "overrides", rejected, fatal=True)
        return overrides


@job
def full_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run all ten stages on both feeds and the national release, and return the projects."""
    outputs = StageRunner(
        Warehouse(spark, warehouse_dir), open_landing(spark, data_dir, [RELEASE])
    ).execute()
    return outputs["silver_projects"].select(*PROJECT_OVERVIEW_COLUMNS)


@job
def sample_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, pages: int = 1
) -> DataFrame:
    """Smoke test all ten stages on the first ``pages`` of each download, writing to separate tables."""
    runner = StageRunner(
        Warehouse(spark, warehouse_dir),
        open_landing(spark, data_dir, [RELEASE]),
        Run("sample", pages),
    )
    return runner.summary(runner.execute())


@job
def resume_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart in a temporary warehouse: stop halfway, resume, rerun, and report row counts.

    The tables in ``data_dir`` serve as the Bronze layer. A failed call does not block the next one.
    """
    warehouse = Warehouse(spark)
    tables = [STAGES[stage] for stage in stages_between("silver_places")]
    stage_ranges = [
        ("silver_places", "silver_boundaries"),
        ("silver_projects", None),
        ("silver_places", None),
    ]

    results = []
    for call_number, (first, last) in enumerate(stage_ranges, start=1):
        versions_before = {table: warehouse.version(table) for table in tables}
        try:
            StageRunner.from_loaded_tables(warehouse, data_dir).execute(first, last)
        except DataError as error:
            logger.warning("call %d ended early: %s", call_number, error)
        results += [
            (
                call_number,
                table.name,
                warehouse.read(table).count(),
                warehouse.version(table) > versions_before[table],
            )
            for table in tables
            if warehouse.exists(table)
        ]
    return spark.createDataFrame(
        results, "call_number int, table_name string, row_count bigint, written boolean"
    )
