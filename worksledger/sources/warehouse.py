"""Versioned Parquet tables, updated with the write-audit-publish pattern.

Every write goes to a new versioned folder, ``<root>/<layer>/<table>/<number>-<label>``, and becomes
visible only when an empty commit marker is created in it. No data is renamed or overwritten, so a
failure at any point leaves readers on the previous version, even on object stores. A table consists
of its latest snapshot and any later appends. Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from worksledger.errors import TableValidationError, MissingInputError, TableWriteError
from worksledger.functions.documents import JSON_TIMESTAMP_FORMAT
from worksledger.operators.quality import QualityGate
from worksledger.run import Run
from worksledger.scratch import hadoop_path, list_names, scratch_path
from worksledger.sources.fixed_paths import update_fixed_paths

logger = logging.getLogger(__name__)

SNAPSHOT = "_PUBLISHED_SNAPSHOT"
APPEND = "_PUBLISHED_APPEND"
LIVE = "LIVE"
SUPERSEDED = "SUPERSEDED"
ABANDONED = "ABANDONED"
PART = "part"


def _require_safe_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_-]+", name):
        raise ValueError(f"a name may hold only letters, digits, _ and -: {name!r}")
    return name


@dataclass(frozen=True)
class Table:
    layer: str
    name: str

    def __post_init__(self) -> None:
        _require_safe_name(self.layer)
        _require_safe_name(self.name)

    def __str__(self) -> str:
        return f"{self.layer}/{self.name}"

    def of(self, run: Run) -> Table:
        """Resolve the table for ``run``. Sample runs use a ``_sample`` table so they never touch the full one."""
        return Table(self.layer, f"{self.name}_sample") if run.is_sample else self


class TableWrite(NamedTuple):
    """One versioned folder of a table, whether committed or not."""

    number: int
    label: str
    folder: str

    @property
    def marker(self) -> str:
        return SNAPSHOT if self.label == "snapshot" else APPEND


class Warehouse:
    """Manages the tables under one root folder, which defaults to a temporary location on scratch storage.

    An instance deletes only folders that it wrote itself: failed writes and, unless ``keep_replaced``
    is set, superseded ones. Folders left by earlier runs are only reported by ``inventory``, for a
    retention job to clean up.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, keep_replaced: bool = False
    ) -> None:
        file_system, root_path = hadoop_path(
            spark, str(root or scratch_path(spark, "warehouse"))
        )
        self.spark = spark
        self.root = file_system.makeQualified(root_path).toString()
        self._keep_replaced = keep_replaced
        self._written: dict[str, StructType] = {}
        self._marked: set[TableWrite] = set()
        self._attached: dict[Table, DataFrame] = {}

    def attach(self, table: Table, rows: DataFrame) -> None:
        """Register external data as the fallback for ``table`` until it is published in this warehouse."""
        self._attached[table] = rows

    def version(self, table: Table) -> int:
        """Return the table's latest committed version, or 0 if there is none."""
        return next((write.number for write in self._live(self._writes(table))), 0)

    def exists(self, table: Table) -> bool:
        return table in self._attached or self.version(table) > 0

    def folders(self, table: Table) -> list[str]:
        """Return the Parquet folders that make up the current version of the table."""
        return [write.folder for write in sorted(self._live(self._writes(table)))]

    def inventory(self, table: Table) -> dict[TableWrite, str]:
        """Map each stored write of the table to its state: live, superseded or abandoned (never committed).

        An in-progress write is indistinguishable from an abandoned one.
        """
        writes = self._writes(table)
        states = {
            write: SUPERSEDED if self._is_marked(write) else ABANDONED
            for write in writes
        }
        return states | dict.fromkeys(self._live(writes), LIVE)

    def read(self, table: Table) -> DataFrame:
        if folders := self.folders(table):
            return self.scan(*folders)
        if table in self._attached:
            return self._attached[table]
        raise MissingInputError(f"{table} has not been published")

    def read_parts(
        self, table: Table, partition_ids: Iterable[int], schema: StructType
    ) -> DataFrame:
        """Read the rows appended to the given ``part`` partitions, without opening any other files."""
        partition_dirs = {f"{PART}={part}" for part in partition_ids}
        entries = (
            (folder, name)
            for folder in self.folders(table)
            for name in list_names(self.spark, folder)
        )
        paths = [
            f"{folder}/{name}" for folder, name in entries if name in partition_dirs
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def scan(self, *folders: str) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", True)
        cached_schema = self._written.get(folders[-1])
        return (reader.schema(cached_schema) if cached_schema else reader).parquet(
            *folders
        )

    def stage(self, table: Table, df: DataFrame) -> TableWrite:
        """Write an uncommitted snapshot that is not yet visible to readers."""
        return self._write(table, self._writes(table), "snapshot", df)

    def publish(
        self,
        table: Table,
        df: DataFrame,
        quality_gate: QualityGate = QualityGate(),
        before_live: Callable[[str], object] | None = None,
        fixed_paths: bool = True,
    ) -> int:
        """Stage ``df``, replace the table with it if it passes the quality gate, and return the row count.

        ``before_live`` is called with the snapshot name just before the commit; if it raises, the table
        is unchanged. Use ``fixed_paths`` only for tables that are always replaced and never appended to.
        """
        previous_folder = min(self.folders(table), default=None)
        write = self.stage(table, df)
        with self._or_discard(write):
            row_count = quality_gate.enforce(self.scan(write.folder), str(table))
            if before_live:
                before_live(posixpath.basename(write.folder))
            self._mark(write)
            if (read_count := self.read(table).count()) != row_count:
                raise TableWriteError(
                    f"{table}: wrote {row_count} rows but read {read_count} back"
                )
            if fixed_paths:
                update_fixed_paths(
                    self.spark, self.root, str(table), write.folder, previous_folder
                )
        if previous_folder and not self._keep_replaced:
            self.reclaim(table)
        logger.info("published %s with %d rows", table, row_count)
        return row_count

    def append(
        self,
        table: Table,
        rows: DataFrame,
        once: str | None = None,
        part: Column | None = None,
    ) -> DataFrame:
        """Append rows to a log table, creating it on first use, and return them as stored.

        Column names and types must match the table's. ``once`` is an idempotency key: the write is
        skipped if that key was already committed. If given, the integer expression ``part`` partitions the output.
        """
        writes = self._writes(table)
        if committed_folders := [
            write.folder
            for write in writes
            if write.label == once and self._is_marked(write)
        ]:
            return self.scan(*committed_folders)
        if latest_write := next(self._live(writes), None):
            expected_dtypes = self.scan(latest_write.folder).dtypes
            if schema_diff := set(expected_dtypes) ^ set(rows.dtypes):
                raise TableValidationError(
                    f"{table}: the columns differ from the log's in {sorted(schema_diff)}"
                )
            rows = rows.select(*[name for name, _ in expected_dtypes])
        write = self._write(table, writes, once or "append", rows, part)
        with self._or_discard(write):
            self._mark(write)
        return self.scan(write.folder)

    def reclaim(self, table: Table) -> list[str]:
        """Delete the table's non-live folders written by this instance and return their paths."""
        stale_writes = [
            write for write, state in self.inventory(table).items() if state != LIVE
        ]
        return [write.folder for write in stale_writes if self._discard(write)]

    def write_manifests(self, kind: str, name: str, lines: DataFrame) -> None:
        """Write manifests as JSON Lines under the name of their run or snapshot."""
        folder = self._manifest_folder(kind, name)
        with _wrap_write_errors(folder):
            lines.write.json(folder, timestampFormat=JSON_TIMESTAMP_FORMAT)

    def read_manifests(self, kind: str, name: str, schema: str) -> DataFrame:
        folder = self._manifest_folder(kind, name)
        if not list_names(self.spark, folder):
            raise MissingInputError(f"there are no manifests in {folder}")
        return self.spark.read.json(
            folder, schema, timestampFormat=JSON_TIMESTAMP_FORMAT
        )

    def _manifest_folder(self, kind: str, name: str) -> str:
        return f"{self.root}/manifests/{_require_safe_name(kind)}/{_require_safe_name(name)}"

    def _writes(self, table: Table) -> list[TableWrite]:
        """Return all writes, oldest first, from a single directory listing. Commit markers are checked lazily."""
        table_dir = f"{self.root}/{table}"
        matches = (
            re.fullmatch(r"([0-9]+)-(.+)-[0-9a-f]+", name)
            for name in list_names(self.spark, table_dir)
        )
        return sorted(
            TableWrite(int(match[1]), match[2], f"{table_dir}/{match[0]}")
            for match in matches
            if match
        )

    def _live(self, writes: list[TableWrite]) -> Iterator[TableWrite]:
        """Yield committed writes, newest first, back to and including the latest snapshot."""
        for write in filter(self._is_marked, reversed(writes)):
            yield write
            if write.marker == SNAPSHOT:
                return

    def _write(
        self,
        table: Table,
        existing_writes: list[TableWrite],
        label: str,
        rows: DataFrame,
        part: Column | None = None,
    ) -> TableWrite:
        version = existing_writes[-1].number + 1 if existing_writes else 1
        write = TableWrite(
            version,
            label,
            f"{self.root}/{table}/{version:08d}-{_require_safe_name(label)}-{uuid.uuid4().hex}",
        )
        self._written[write.folder] = rows.schema
        with self._or_discard(write), _wrap_write_errors(write.folder):
            if part is None:
                rows.write.parquet(write.folder)
            else:
                # Write a zero-row file to preserve the schema even if no partitions are created.
                rows.limit(0).write.parquet(write.folder)
                rows.withColumn(PART, part).hint("rebalance", PART).write.parquet(
                    write.folder, "append", PART
                )
        return write

    def _mark(self, write: TableWrite) -> None:
        file_system, marker_path = hadoop_path(
            self.spark, f"{write.folder}/{write.marker}"
        )
        file_system.create(marker_path, False).close()
        self._marked.add(write)

    def _is_marked(self, write: TableWrite) -> bool:
        if write not in self._marked:
            file_system, marker_path = hadoop_path(
                self.spark, f"{write.folder}/{write.marker}"
            )
            if file_system.exists(marker_path):
                self._marked.add(write)
        return write in self._marked

    @contextmanager
    def _or_discard(self, write: TableWrite) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self._discard(write)
            raise

    def _discard(self, write: TableWrite) -> bool:
        if is_owned := self._written.pop(write.folder, None) is not None:
            file_system, write_path = hadoop_path(self.spark, write.folder)
            file_system.delete(write_path, True)
        return is_owned


@contextmanager
def _wrap_write_errors(folder: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise TableWriteError(f"could not write {folder}") from error
