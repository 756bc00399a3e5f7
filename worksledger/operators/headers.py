"""Header detection and column mapping for spreadsheets of unknown layout."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worksledger.functions import first_matching_label
from worksledger.functions.text import normalize_header, strip_whitespace
from worksledger.operators.frames import with_computed
from worksledger.operators.joins import join_group_aggregates


@dataclass(frozen=True)
class HeaderAliases:
    """Accepted header names for each field, matched ignoring case and punctuation."""

    required: Mapping[str, Sequence[str]]
    optional: Mapping[str, Sequence[str]]

    @property
    def fields(self) -> dict[str, Sequence[str]]:
        return {**self.required, **self.optional}


def match_header_aliases(df: DataFrame, aliases: HeaderAliases) -> DataFrame:
    """Add ``matches`` (the matching columns for each field) and a ``qualifies`` flag to each sheet row.

    A row qualifies as a header if it matches every required field and has no duplicate header names.
    """
    labels = F.map_filter(
        F.transform_values("cells", lambda _, text: normalize_header(text)),
        lambda _, x: x != "",
    )

    def find_matching_columns(headers: Sequence[str]) -> Column:
        normalized_headers = [normalize_header(F.lit(header)) for header in headers]
        return F.map_keys(
            F.map_filter("labels", lambda _, label: label.isin(normalized_headers))
        )

    matches = F.struct(
        *[
            find_matching_columns(headers).alias(name)
            for name, headers in aliases.fields.items()
        ]
    )
    is_header = F.size(F.array_distinct(F.map_values("labels"))) == F.size("labels")
    for name in aliases.required:
        is_header &= F.size(F.col("matches")[name]) > 0
    return with_computed(
        with_computed(df, "labels", labels), "matches", matches
    ).withColumn("qualifies", is_header)


def detect_header_row(
    df: DataFrame, aliases: HeaderAliases, search_rows: int
) -> DataFrame:
    """Search the first ``search_rows`` rows of every sheet for a header and return one ``verdict`` per workbook.

    The verdict is ``OK`` if exactly one row qualifies and it maps no field to multiple columns. Only then
    are ``sheet_name``, ``header_row``, ``headings`` (by column) and ``columns`` (by field) populated.
    """
    candidate_rows = df.filter(
        F.isnull("row_index") | (F.col("row_index") < search_rows)
    )
    field_matches = [F.col("matches")[name] for name in aliases.fields]
    layout = F.struct(
        "sheet_name",
        F.col("row_index").alias("header_row"),
        F.col("cells").alias("headings"),
        F.struct(
            *[
                F.get(columns, 0).alias(name)
                for name, columns in zip(aliases.fields, field_matches)
            ]
        ).alias("columns"),
    )
    is_ambiguous = F.col("qualifies") & F.exists(
        F.array(*field_matches), lambda columns: F.size(columns) > 1
    )
    verdict = first_matching_label(
        {
            "UNREADABLE": F.count("error") > 0,
            "AMBIGUOUS_COLUMN": F.bool_or(is_ambiguous),
            "NO_HEADER": F.count_if("qualifies") == 0,
            "SEVERAL_HEADERS": F.count_if("qualifies") > 1,
        },
        "OK",
    )
    detected_layout = F.when(
        verdict == "OK", F.first(F.when(F.col("qualifies"), layout), ignorenulls=True)
    )
    return (
        match_header_aliases(candidate_rows, aliases)
        .groupBy("file_path")
        .agg(verdict.alias("verdict"), detected_layout.alias("layout"))
        .select("file_path", "verdict", "layout.*")
    )


def apply_header_mapping(
    df: DataFrame, layouts: DataFrame, aliases: HeaderAliases, key: str
) -> DataFrame:
    """Extract the rows below each header that have a non-blank ``key``, with one string column per field.

    Values are trimmed, and missing cells or columns become empty strings.
    ``source_record_json`` preserves the raw value of every cell under a header, including unmapped columns.
    """

    def get_cell(column: Column) -> Column:
        return F.coalesce(F.col("cells")[column], F.lit(""))

    valid_layouts = layouts.filter(F.col("verdict") == "OK").withColumn(
        "headings", _distinct_headings()
    )
    data_rows = join_group_aggregates(
        df, valid_layouts, ["file_path", "sheet_name"]
    ).filter(F.col("row_index") > F.col("header_row"))
    return data_rows.select(
        "file_path",
        "sheet_name",
        "header_row",
        "row_index",
        *[
            strip_whitespace(get_cell(F.col("columns")[name])).alias(name)
            for name in aliases.fields
        ],
        F.to_json(
            F.transform_values("headings", lambda _, column: get_cell(column))
        ).alias("source_record_json"),
    ).filter(F.col(key) != "")


def number_source_rows(df: DataFrame) -> DataFrame:
    """Number each workbook's retained rows consecutively, starting at the sheet row below the header.

    Each window partition covers one sheet, which the file format limits to about a million rows.
    """
    row_number = F.row_number().over(
        Window.partitionBy("file_path").orderBy("row_index")
    )
    return df.withColumn(
        "source_row_number", row_number.cast("bigint") + F.col("header_row") + 1
    )


def _distinct_headings() -> Column:
    """Map each distinct non-empty header name to the first column in which it appears."""
    headers = F.transform(F.map_values("headings"), lambda text: strip_whitespace(text))
    names = F.array_remove(F.array_distinct(headers), "")
    columns = F.transform(
        names, lambda name: F.map_keys("headings")[F.array_position(headers, name) - 1]
    )
    return F.map_from_arrays(names, columns)
