"""Helpers for comparing results from Spark, DuckDB and plain Python, ignoring row order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from worksledger.sources.tables import SCHEMAS
from worksledger.statements import statements


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str | Path, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def manifests(warehouse_root: Path, kind: str) -> list[dict]:
    """Return the header of each stored manifest, with its entry lines under ``entries``."""
    headers = []
    for file in sorted((warehouse_root / "manifests" / kind).glob("*/*.json")):
        for line in map(json.loads, file.read_text().splitlines()):
            if line["line"] == "header":
                headers.append(line | {"entries": []})
            else:
                headers[-1]["entries"].append(line)
    return headers


def run_named_query(data_dir: str | Path, name: str) -> list[dict]:
    return run_duckdb_query(data_dir, statements()[name])


def run_duckdb_query(data_dir: str | Path, sql: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(
    actual: DataFrame, expected: Iterable[dict], json_columns: Sequence[str] = ()
) -> None:
    """Assert that rows match on ``actual``'s columns, ignoring order, float rounding and JSON formatting."""

    def normalize_rows(rows: Iterable[dict]) -> list[list]:
        normalized = [
            [
                _normalize_value(row[name], name in json_columns)
                for name in actual.columns
            ]
            for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: sorted(map(_sort_key, row), key=lambda key: key[0]),
        )

    actual_rows = normalize_rows(collect_rows(actual))
    expected_rows = normalize_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatched = [
            name
            for name, a, b in zip(actual.columns, actual_row, expected_row)
            if not _values_equal(a, b)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ ({len(actual_rows)} rows, {len(expected_rows)} expected):\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows), (
        actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :]
    )[0]


def _normalize_value(value: object, is_json: bool) -> object:
    if is_json and isinstance(value, str):
        return json.loads(value)
    if isinstance(value, datetime):
        return round(value.timestamp() * 1e6)
    return value.normalize() + 0 if isinstance(value, Decimal) else value


def _sort_key(value: object) -> tuple[bool, str]:
    if isinstance(value, dict | list):
        return True, ""
    return (True, f"{value:.6g}") if isinstance(value, float) else (False, str(value))


def _values_equal(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
