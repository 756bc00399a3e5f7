"""Integrity checks of the landing zone against manifests written by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worksledger.catalog import job
from worksledger.functions import first_matching_label
from worksledger.functions.text import content_hash
from worksledger.operators.frames import union_all
from worksledger.operators.keys import latest_per_key
from worksledger.sources.files import discover_files
from worksledger.sources.landing import PAGE_TABLES, Landing, open_landing
from worksledger.sources.tables import read_table


def verify_landed_files(landing: Landing, manifests: DataFrame) -> DataFrame:
    """Return one row per ``MISSING``, ``NEW`` or ``CHANGED`` path, relative to each folder's latest manifest.

    An entry without a hash cannot be verified, so its file counts as changed; one without a size is
    compared by hash only. Files are hashed in the task that reads them, so their contents are not shuffled.
    """
    content_dfs = [
        landing.pages(kind).select("file_path", F.col("body").cast("binary"))
        for kind in PAGE_TABLES
    ]
    content_dfs.append(
        discover_files(landing.files()).select(
            "file_path", F.col("file_bytes").alias("body")
        )
    )
    actual_metadata = F.struct(
        content_hash("body").alias("sha256"),
        F.length("body").cast("bigint").alias("size_bytes"),
    )
    actual_files = union_all(content_dfs).select(
        "file_path", actual_metadata.alias("actual")
    )

    recency_cols = ["completed_at", "manifest_id"]
    latest_manifests = latest_per_key(manifests, ["folder"], recency_cols)
    entries = latest_manifests.select(
        *recency_cols, F.posexplode("files").alias("at", "entry")
    )
    expected_metadata = F.struct(
        *recency_cols, "at", "entry.size_bytes", F.lower("entry.sha256").alias("sha256")
    )
    expected_files = entries.select(
        "entry.file_path", expected_metadata.alias("expected")
    ).filter(F.isnotnull("file_path"))

    grouped_by_path = actual_files.unionByName(
        expected_files, allowMissingColumns=True
    ).groupBy("file_path")
    expected = F.col("expected")
    actual = F.col("actual")
    has_changed = ~expected["sha256"].eqNullSafe(actual["sha256"]) | (
        expected["size_bytes"] != actual["size_bytes"]
    )
    status = first_matching_label(
        {"MISSING": actual.isNull(), "NEW": expected.isNull(), "CHANGED": has_changed}
    )
    return (
        grouped_by_path.agg(
            F.max(expected).alias("expected"), F.min(actual).alias("actual")
        )
        .filter(status.isNotNull())
        .select(
            "file_path",
            status.alias("status"),
            expected["size_bytes"].alias("expected_bytes"),
            actual["size_bytes"].alias("actual_bytes"),
            expected["sha256"].alias("expected_sha256"),
            actual["sha256"].alias("actual_sha256"),
        )
    )


@job
def landed_file_verification(
    spark: SparkSession, data_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """List the landed files that were changed, removed or added since their manifests were written."""
    manifests = read_table(spark, data_dir, "stored_manifests")
    return verify_landed_files(open_landing(spark, landing_dir or data_dir), manifests)
