"""Registry of jobs that can be run by name against a data directory."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a ``(spark, data_dir)`` function as a CLI job under its function name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    for package_name in ("worksledger.plans", "worksledger.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package_name).__path__, f"{package_name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
