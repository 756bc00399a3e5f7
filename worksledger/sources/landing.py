"""The landing zone: raw, unmodified source files, one row per file.

The two feeds land as *batches*, where each batch is one paginated download. The other sources are
uploaded manually, one folder per delivery, either as a town extract or as part of the national release.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worksledger.errors import MissingInputError
from worksledger.functions.documents import JSON_TIMESTAMP_FORMAT
from worksledger.functions.text import file_basename
from worksledger.operators.frames import spread, union_all
from worksledger.scratch import hadoop_path, materialize
from worksledger.sources.files import SUFFIXES, list_files, read_files, write_files
from worksledger.sources.tables import read_table, stream_table

EXTRACTS = "extract_files"
RELEASE = "release_files"
PAGE_TABLES = {"contracts": "contract_pages", "flood": "flood_pages"}
REQUEST_FILE = "batch.json"
METADATA_FILE = "layer_metadata.json"


class Landing(ABC):
    """A landing zone under ``root``. Manually uploaded files are read only from the given ``areas``."""

    def __init__(self, spark: SparkSession, root: str, areas: Sequence[str]) -> None:
        self.spark = spark
        self.root = root
        self.areas = areas

    @abstractmethod
    def batches(self, kind: str) -> DataFrame:
        """Return a feed's download batches, with the ``landing_batches`` columns."""

    @abstractmethod
    def pages(self, kind: str) -> DataFrame:
        """Return a feed's pages: ``file_path``, ``run_id``, ``page_number``, ``landed_at``, ``body``."""

    @abstractmethod
    def page_stream(self, kind: str, source_log_dir: str) -> DataFrame:
        """Stream a feed's pages, possibly without ``body``. Discovered files may be tracked in ``source_log_dir``."""

    @abstractmethod
    def with_bodies(self, pages: DataFrame) -> DataFrame:
        """Return a ``page_stream`` micro-batch with all the columns of ``pages()``, including ``body``."""

    @abstractmethod
    def _area_files(self, area: str, kinds: Sequence[str], content: bool) -> DataFrame:
        """Return the files of the given source kinds in one area, with the ``release_files`` columns."""

    def files(self, *kinds: str, content: bool = True) -> DataFrame:
        """Return manual uploads of ``kinds`` (default: all) with their ``area``, ``folder`` and optional content."""
        files_by_area = {
            area: self._area_files(area, kinds or tuple(SUFFIXES), content)
            for area in self.areas
        }
        return union_all(
            files.withColumn("area", F.lit(area))
            for area, files in files_by_area.items()
        )


class PackedLanding(Landing):
    """A landing zone packed into Parquet tables to avoid the overhead of millions of small files."""

    def batches(self, kind: str) -> DataFrame:
        return read_table(self.spark, self.root, "landing_batches").filter(
            F.col("source_kind") == kind
        )

    def pages(self, kind: str) -> DataFrame:
        return spread(read_table(self.spark, self.root, PAGE_TABLES[kind]))

    def page_stream(self, kind: str, source_log_dir: str) -> DataFrame:
        return stream_table(self.spark, self.root, PAGE_TABLES[kind])

    def with_bodies(self, pages: DataFrame) -> DataFrame:
        return spread(pages)

    def _area_files(self, area: str, kinds: Sequence[str], content: bool) -> DataFrame:
        files = read_table(self.spark, self.root, area).filter(
            F.col("source_kind").isin(*kinds)
        )
        return spread(files) if content else files.drop("file_bytes")


class FolderLanding(Landing):
    """A landing zone stored as individual files in a directory tree::

        contracts/<run id>/batch.json, page_00001.json, ...
        flood/<run id>/batch.json, layer_metadata.json, page_00001.geojson, ...
        extract_files/<kind>/<delivery>/...
        release_files/<kind>/<delivery>/...

    ``batch.json`` describes the request; see ``REQUEST`` for its schema. Each directory listing is
    cached on first use, so all steps of a run see the same files.
    """

    REQUEST = (
        "run_mode string, page_size int, source_total bigint, started_at timestamp"
    )
    PAGE = r"/([^/]+)/page_([0-9]+)\.(?:geo)?json\z"

    def __init__(self, spark: SparkSession, root: str, areas: Sequence[str]) -> None:
        super().__init__(spark, root, areas)
        self._listing = cache(partial(list_files, spark))

    def batches(self, kind: str) -> DataFrame:
        basename = file_basename("file_path")
        listing = self._listing(self.root, kind).filter(
            basename.isin(REQUEST_FILE, METADATA_FILE)
        )

        def get_file_text(file_name: str) -> Column:
            return F.max(
                F.when(basename == file_name, F.col("file_bytes").cast("string"))
            )

        request = F.from_json(get_file_text(REQUEST_FILE), self.REQUEST)
        return materialize(
            read_files(listing, self.root)
            .groupBy(F.split("file_path", "/")[1].alias("run_id"))
            .agg(
                request.alias("request"),
                get_file_text(METADATA_FILE).alias("layer_metadata"),
            )
            .select(
                "run_id",
                F.lit(kind).alias("source_kind"),
                "request.*",
                "layer_metadata",
            )
        )

    def pages(self, kind: str) -> DataFrame:
        return self.with_bodies(self._page_listing(kind))

    def page_stream(self, kind: str, source_log_dir: str) -> DataFrame:
        """Record new pages in a source log and stream that log, because Spark's file source skips empty files."""
        listing = self._page_listing(kind)
        file_system, log_path = hadoop_path(self.spark, source_log_dir)
        file_system.mkdirs(log_path)
        logged_pages = self.spark.read.schema(listing.schema).parquet(source_log_dir)
        listing.join(logged_pages, "file_path", "left_anti").hint(
            "rebalance"
        ).write.parquet(source_log_dir, mode="append")
        return self.spark.readStream.schema(listing.schema).parquet(source_log_dir)

    def with_bodies(self, pages: DataFrame) -> DataFrame:
        return (
            read_files(pages, self.root)
            .withColumn("body", F.col("file_bytes").cast("string"))
            .drop("file_bytes")
        )

    def _page_listing(self, kind: str) -> DataFrame:
        return (
            self._listing(self.root, kind)
            .filter(F.col("file_path").rlike(self.PAGE))
            .select(
                "file_path",
                F.regexp_extract("file_path", self.PAGE, 1).alias("run_id"),
                F.regexp_extract("file_path", self.PAGE, 2)
                .try_cast("int")
                .alias("page_number"),
                F.col("modified_at").alias("landed_at"),
                "size",
            )
        )

    def _area_files(self, area: str, kinds: Sequence[str], content: bool) -> DataFrame:
        root = f"{self.root}/{area}"
        listing = union_all(self._listing(root, kind) for kind in kinds).select(
            "file_path",
            F.substring_index("file_path", "/", 1).alias("source_kind"),
            # Files directly under a source kind's folder are treated as one delivery.
            F.regexp_extract("file_path", r"\A([^/]+/[^/]+(?=/)|[^/]+)", 1).alias(
                "folder"
            ),
            "modified_at",
            "size",
        )
        return read_files(listing, root) if content else listing.drop("size")


def open_landing(
    spark: SparkSession, root: str, areas: Sequence[str] = (EXTRACTS, RELEASE)
) -> Landing:
    """Open ``root`` as a ``PackedLanding`` if it contains Parquet tables, otherwise as a ``FolderLanding``."""
    file_system, root_path = hadoop_path(spark, str(root))
    if not file_system.exists(root_path):
        raise MissingInputError(f"the landing root {root} doesn't exist")
    parquet_tables = file_system.globStatus(root_path.suffix("/*.parquet"))
    landing_cls = PackedLanding if len(parquet_tables) else FolderLanding
    return landing_cls(spark, file_system.makeQualified(root_path).toString(), areas)


def restore_files(landing: Landing, root: str) -> None:
    """Export a landing zone as individual files in a new folder, e.g. to inspect or share the originals."""
    file_system, root_path = hadoop_path(landing.spark, str(root))
    if file_system.exists(root_path):
        raise ValueError(f"{root} exists already")
    file_system.mkdirs(root_path)
    request = F.to_json(
        F.struct(*StructType.fromDDL(FolderLanding.REQUEST).names),
        {"timestampFormat": JSON_TIMESTAMP_FORMAT},
    )
    file_dfs = [
        landing.files().select(
            F.concat_ws("/", "area", "file_path").alias("file_path"), "file_bytes"
        )
    ]
    for kind in PAGE_TABLES:
        file_dfs += [
            _batch_files(
                landing.pages(kind), kind, file_basename("file_path"), F.col("body")
            ),
            _batch_files(landing.batches(kind), kind, F.lit(REQUEST_FILE), request),
            _batch_files(
                landing.batches(kind),
                kind,
                F.lit(METADATA_FILE),
                F.col("layer_metadata"),
            ),
        ]
    write_files(union_all(file_dfs), file_system.makeQualified(root_path).toString())


def _batch_files(
    df: DataFrame, kind: str, file_name: Column, text: Column
) -> DataFrame:
    path = F.concat_ws("/", F.lit(kind), "run_id", file_name)
    return df.filter(text.isNotNull()).select(
        path.alias("file_path"), text.cast("binary").alias("file_bytes")
    )
