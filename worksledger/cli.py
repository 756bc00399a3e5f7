"""Command-line interface. Run ``python -m worksledger`` or pass this file to ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from worksledger.catalog import all_jobs
from worksledger.errors import DataError
from worksledger.plans.runs.stages import STAGES, StageRunner, stages_between
from worksledger.rules import DEFAULT_RULES, Rules
from worksledger.run import MODES, Run
from worksledger.sources.landing import RELEASE, open_landing, restore_files
from worksledger.sources.warehouse import Table, Warehouse


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 for data errors and 2 for invalid arguments."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("worksledger").setLevel(logging.INFO)
    try:
        options.command(options)
    except DataError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    except ValueError as error:
        parser.error(str(error))
    return 0


def session() -> SparkSession:
    """Return the active SparkSession, or create one with the ``spark-submit`` configuration."""
    # Disable DataFrame debugging: capturing each column's Python call site costs more than query planning.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    return (
        SparkSession.getActiveSession() or builder.appName("worksledger").getOrCreate()
    )


def write_or_show(df: DataFrame, output_dir: str | None) -> None:
    """Write a job's result to a new Parquet directory, or show its first rows if no directory is given."""
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="worksledger",
        description="Load, check and analyse public-works contracts.",
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="take landed files through the stages into a warehouse"
    )
    run_parser.add_argument(
        "--landing", required=True, help="folder of landed files, loose or packed"
    )
    run_parser.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    run_parser.add_argument("--mode", choices=MODES, default="full")
    run_parser.add_argument(
        "--pages", type=int, default=1, help="pages per download in sample mode"
    )
    run_parser.add_argument(
        "--first",
        choices=STAGES,
        metavar="STAGE",
        help=f"where to start: {', '.join(STAGES)}",
    )
    run_parser.add_argument(
        "--last", choices=STAGES, metavar="STAGE", help="the stage to stop after"
    )
    run_parser.add_argument(
        "--rules",
        type=Rules.from_file,
        default=DEFAULT_RULES,
        help="JSON file of changed rules",
    )
    run_parser.set_defaults(command=_run_stages)

    job_parser = subparsers.add_parser("job", help="run one job on a data folder")
    job_parser.add_argument(
        "name", choices=all_jobs(), metavar="NAME", help="see the command 'jobs'"
    )
    job_parser.add_argument(
        "--data", required=True, help="folder of the input tables or landed files"
    )
    job_parser.add_argument(
        "--warehouse",
        help="where a job that stores tables keeps them; by default they are temporary",
    )
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )
    job_parser.set_defaults(command=_run_job)

    restore_parser = subparsers.add_parser(
        "restore", help="lay a packed landing zone out as its original files"
    )
    restore_parser.add_argument(
        "--landing", required=True, help="folder of the packed tables"
    )
    restore_parser.add_argument(
        "--output", required=True, help="new folder for the files"
    )
    restore_parser.set_defaults(command=_restore)

    snapshots_parser = subparsers.add_parser(
        "snapshots", help="list a table's live, superseded and abandoned folders"
    )
    snapshots_parser.add_argument(
        "table", metavar="LAYER/TABLE", help="such as 02-silver/projects"
    )
    snapshots_parser.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    snapshots_parser.set_defaults(command=_list_snapshots)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _run_stages(options: argparse.Namespace) -> None:
    run = Run(options.mode, options.pages)
    stages_between(options.first, options.last)
    spark = session()
    landing = open_landing(spark, options.landing, [RELEASE])
    runner = StageRunner(
        Warehouse(spark, options.warehouse), landing, run, options.rules
    )
    runner.summary(runner.execute(options.first, options.last)).show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.name]
    job_kwargs = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    if job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(f"{options.name} stores no tables, so it takes no --warehouse")
    write_or_show(job(session(), options.data, **job_kwargs), options.output)


def _restore(options: argparse.Namespace) -> None:
    restore_files(open_landing(session(), options.landing), options.output)


def _list_snapshots(options: argparse.Namespace) -> None:
    layer, _, name = options.table.partition("/")
    for write, state in (
        Warehouse(session(), options.warehouse).inventory(Table(layer, name)).items()
    ):
        print(state, write.folder, sep="\t")


def _list_jobs(_: argparse.Namespace) -> None:
    sys.stdout.write(
        "".join(
            f"{name:28}{inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in all_jobs().items()
        )
    )


if __name__ == "__main__":
    sys.exit(main())
