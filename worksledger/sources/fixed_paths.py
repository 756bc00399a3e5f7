"""Fixed paths to each table's live snapshot, for external tools unaware of the warehouse layout.

``catalog/<layer>/<table>/manifest`` lists the snapshot's files, one per line, in the symlink manifest
format that Hive, Trino and similar engines use for external tables. On a local or mounted file system,
``current/<layer>/<table>`` is also a symlink to the snapshot directory, usable by any Parquet reader.
Each is swapped atomically, and only after the snapshot is live.
"""

from __future__ import annotations

import os
import uuid
from contextlib import suppress
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from worksledger.errors import TableWriteError
from worksledger.scratch import hadoop_path, list_names

_LOCAL_SCHEME = "file:"


def update_fixed_paths(
    spark: SparkSession,
    root: str,
    table: str,
    snapshot_dir: str,
    previous_dir: str | None,
) -> None:
    """Point both fixed paths at a new snapshot, attempting a rollback to ``previous_dir`` on failure."""
    try:
        _swap_pointers(spark, root, table, snapshot_dir)
    except (OSError, Py4JJavaError) as error:
        if previous_dir:
            with suppress(OSError, Py4JJavaError):
                _swap_pointers(spark, root, table, previous_dir)
        raise TableWriteError(f"could not move the fixed paths of {table}") from error


def read_fixed_path(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read a table through its symlink or manifest, as an external reader would."""
    if list_names(spark, f"{root}/current/{table}"):
        return spark.read.parquet(f"{root}/current/{table}")
    return spark.read.parquet(
        *[
            line.value
            for line in spark.read.text(f"{root}/catalog/{table}/manifest").collect()
        ]
    )


def _swap_pointers(
    spark: SparkSession, root: str, table: str, snapshot_dir: str
) -> None:
    manifest_lines = [
        f"{snapshot_dir}/{name}\n"
        for name in list_names(spark, snapshot_dir)
        if name.endswith(".parquet")
    ]
    _write_text_atomically(
        spark, f"{root}/catalog/{table}", "manifest", "".join(manifest_lines)
    )
    if root.startswith(_LOCAL_SCHEME):
        _replace_symlink(
            Path(root.removeprefix(_LOCAL_SCHEME), "current", table),
            snapshot_dir.removeprefix(_LOCAL_SCHEME),
        )


def _replace_symlink(link: Path, target_dir: str) -> None:
    link.parent.mkdir(parents=True, exist_ok=True)
    temp_link = link.with_name(f".{uuid.uuid4().hex}")
    try:
        temp_link.symlink_to(os.path.relpath(target_dir, link.parent))
        temp_link.replace(link)
    except OSError:
        temp_link.unlink(missing_ok=True)
        # Some mounts don't support symlinks, so the manifest alone is enough. Fail only if a stale path remains.
        if os.path.lexists(link):
            raise


def _write_text_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Write a file atomically on any file system using Structured Streaming's ``CheckpointFileManager``."""
    _, jvm_path = hadoop_path(spark, f"{directory}/{name}")
    manager_class = (
        spark._jvm.org.apache.spark.sql.execution.streaming.checkpointing.CheckpointFileManager
    )
    manager = manager_class.create(
        jvm_path.getParent(), spark._jsc.hadoopConfiguration()
    )
    manager.mkdirs(jvm_path.getParent())
    stream = manager.createAtomic(jvm_path, True)
    stream.write(text.encode())
    stream.close()
