"""Save and load fitted model arrays on any Spark-accessible storage. Array sizes don't grow with the data."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession


def write_arrays(spark: SparkSession, path: str, **arrays: ArrayLike) -> None:
    """Write named arrays and scalars as a NumPy archive, stored as a single value in a new Parquet directory."""
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    spark.createDataFrame(pa.table({"archive": [archive.getvalue()]})).write.parquet(
        path
    )


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray | int | float]:
    """Read the values saved by ``write_arrays``. Pickle is disabled, so loading a model never executes code."""
    with np.load(
        io.BytesIO(spark.read.parquet(path).first()["archive"]), allow_pickle=False
    ) as archive:
        return {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }
