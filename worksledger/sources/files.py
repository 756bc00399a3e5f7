"""List, read and write raw files on the executors.

Spark's ``binaryFile`` source silently skips empty files and names that start with ``_``. Audits
need both, so directories are traversed with Arrow's file systems (local, HDFS, S3, GCS, Azure).
"""

from __future__ import annotations

import math
import posixpath
from collections.abc import Callable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.functions import ColumnOrName
from worksledger.functions.text import content_hash, ends_with_any, file_basename
from worksledger.operators.frames import repartition_across_cores
from worksledger.scratch import materialize

# Allowed file extensions for each kind of manually uploaded source.
SUFFIXES = {
    "places": (".xlsx", ".xls"),
    "population": (".json",),
    "boundaries": (".geojson", ".json"),
    "overrides": (".csv",),
}

PATHS_PER_BATCH = 10_000
BYTES_PER_TASK = 128 * 1024 * 1024
BYTES_PER_BATCH = 16 * 1024 * 1024
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
OPENING_BYTES = 64 * 1024


def is_hidden_or_lock_file() -> Column:
    """Return true for lock files and hidden files left behind by desktop tools."""
    name = file_basename("file_path")
    return name.startswith("~$") | name.startswith(".")


def discover_files(files: DataFrame) -> DataFrame:
    """Return landed files with a valid extension for their source kind, excluding hidden and lock files."""
    suffix_checks = [
        F.when(F.col("source_kind") == kind, ends_with_any("file_path", exts))
        for kind, exts in SUFFIXES.items()
    ]
    return files.filter(~is_hidden_or_lock_file() & F.coalesce(*suffix_checks))


def fingerprint() -> list[ColumnOrName]:
    """Return columns for a file's path, source kind, folder, name, size and SHA-256 hash."""
    return [
        "file_path",
        "source_kind",
        "folder",
        file_basename("file_path").alias("file_name"),
        F.length("file_bytes").cast("bigint").alias("size_bytes"),
        content_hash("file_bytes").alias("sha256"),
    ]


def fingerprint_files(files: DataFrame) -> DataFrame:
    return files.select(*fingerprint())


def open_filesystem(root: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a local path or storage URI."""
    if "://" in root:
        file_system, base_path = fs.FileSystem.from_uri(
            root.replace("s3a://", "s3://", 1)
        )
    else:
        file_system = fs.LocalFileSystem()
        base_path = root.removeprefix("file:")
    return fs.SubTreeFileSystem(base_path, file_system)


def list_files(spark: SparkSession, root: str, top: str) -> DataFrame:
    """Materialize the root-relative ``file_path``, ``modified_at`` and ``size`` of every file under ``root/top``.

    Listing a single directory is sequential, so one task lists the direct children of ``top``.
    Subdirectories are then traversed in parallel.
    """
    schema = "file_path string, is_file boolean, modified_at timestamp, size bigint"

    def make_lister(
        recursive: bool,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        selector_options = {"recursive": recursive, "allow_not_found": True}

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system = open_filesystem(root)
            for batch in batches:
                yield batch.filter(batch["is_file"])
                entries = (
                    {
                        "file_path": info.path,
                        "is_file": info.is_file,
                        "modified_at": info.mtime,
                        "size": info.size,
                    }
                    for row in batch.to_pylist()
                    if not row["is_file"]
                    for info in file_system.get_file_info(
                        fs.FileSelector(row["file_path"], **selector_options)
                    )
                )
                for rows in batched(entries, PATHS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(rows), batch.schema)

        return list_entries

    null_cols = F.lit(None).cast("timestamp").alias("modified_at"), F.lit(None).cast(
        "bigint"
    ).alias("size")
    seed = spark.range(0, 1, 1, 1).select(
        F.lit(top).alias("file_path"), F.lit(False).alias("is_file"), *null_cols
    )
    children = repartition_across_cores(
        seed.mapInArrow(make_lister(recursive=False), schema)
    )
    return materialize(
        children.mapInArrow(make_lister(recursive=True), schema)
        .filter("is_file")
        .drop("is_file")
    )


def read_files(listing: DataFrame, root: str) -> DataFrame:
    """Read the listed files, replacing ``size`` with ``file_bytes``. The task count scales with total size."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_filesystem(root)

        def read_file(path: str) -> bytes:
            with file_system.open_input_file(path) as stream:
                return stream.read()

        for batch in batches:
            chunk_ids = (
                np.cumsum(batch["size"].to_numpy() + OPENING_BYTES) // BYTES_PER_BATCH
            )
            for start, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)[1:]
            ):
                files = batch.slice(start, count).drop_columns("size")
                content = pa.array(
                    map(read_file, files["file_path"].to_pylist()), pa.binary()
                )
                yield files.append_column("file_bytes", content)

    read_cost_bytes = listing.agg(F.sum(F.col("size") + OPENING_BYTES)).first()[0] or 0
    num_tasks = max(
        listing.sparkSession.sparkContext.defaultParallelism,
        math.ceil(read_cost_bytes / BYTES_PER_TASK),
    )
    schema = f"{listing.drop('size').schema.toDDL()}, file_bytes binary"
    return listing.repartition(num_tasks, "file_path").mapInArrow(
        read_partition, schema
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``root``, from the executors."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system = open_filesystem(root)
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                if {"", ".."} & set(path.split("/")):
                    raise ValueError(f"{path!r} is not a path inside the folder")
                file_system.create_dir(posixpath.dirname(path))
                with file_system.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
        yield from ()

    write_plan = files.select("file_path", "file_bytes").mapInArrow(
        write_partition, "file_path string"
    )
    write_plan.write.format("noop").save(mode="append")
