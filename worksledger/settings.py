"""Temporary Spark session settings for a step. The caller's configuration is restored afterwards."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from worksledger.scratch import materialize

JSON_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
}

_lock = threading.Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` to unset config keys, and unset them when the last thread using them exits the block."""
    with _lock:
        managed_keys = [
            key
            for key in defaults
            if (spark, key) in _ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _ref_counts[spark, key] += 1
            spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def json_parsing_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which to build and execute plans that parse landed JSON.

    JSON allows duplicate object keys, with the last taking precedence, but Spark rejects them by default.
    Each row holds a whole file, so Arrow batches are capped at a few megabytes rather than thousands of rows.
    """
    return default_settings(spark, JSON_SETTINGS)


def reads_json(report: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a ``(spark, ...)`` function to eagerly materialize its result under ``json_parsing_conf``."""

    @wraps(report)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        with json_parsing_conf(spark):
            return materialize(report(spark, *args, **kwargs))

    return wrapper
