"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, if it exists. All names are fetched from the JVM in one call."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(jvm_path)
    )
    joined_paths = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return (
        f"{_application_folder(spark, _shared_root(spark))}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, replacing: Iterable[DataFrame] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, unless it is already materialized.

    This truncates the lineage, freezes nondeterministic values across retries, and gives the planner
    accurate size statistics for join selection. Any scratch tables backing the DataFrames in
    ``replacing`` are then deleted, so a loop retains only one iteration's data.
    """
    if df not in _scratch_tables:
        path = scratch_path(df.sparkSession, "table")
        df.write.parquet(path)
        df = df.sparkSession.read.schema(df.schema).parquet(path)
        _scratch_tables[df] = path
    for stale_path in filter(
        None,
        (_scratch_tables.pop(old_df, None) for old_df in replacing if old_df is not df),
    ):
        file_system, jvm_path = hadoop_path(df.sparkSession, stale_path)
        file_system.delete(jvm_path, True)
    return df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Leaves no files, so it suits streaming micro-batches."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="worksledger-"))
    return sc.getCheckpointDir()


@cache
def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)


@cache
def _application_folder(spark: SparkSession, root: str) -> str:
    app_dir = f"{root}/worksledger-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(spark, app_dir)
    file_system.mkdirs(jvm_path)
    file_system.deleteOnExit(jvm_path)
    return app_dir
