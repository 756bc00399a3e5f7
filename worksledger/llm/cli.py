"""Command-line interface for text corpus jobs: ``python -m worksledger.llm``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from worksledger.cli import write_or_show, session
from worksledger.llm import queries

JOBS = (
    queries.url_verdicts,
    queries.license_labels,
    queries.secret_spans,
    queries.toxicity_scores,
    queries.deduplicated_lines,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.nearest_vectors,
    queries.document_tokens,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job on its full input table in the data directory."""
    parser = argparse.ArgumentParser(
        prog="python -m worksledger.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; by default a few rows are shown",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_or_show(args.job(session(), args.data), args.output)
