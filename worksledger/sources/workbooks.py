"""Parse XLSX workbooks into rows of text cells.

Spark has no built-in XLSX reader, so each workbook is unzipped inside a task. Workbooks are not
splittable, but the format limits each sheet to about a million rows, and files are read in parallel.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterator
from itertools import batched
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, XMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from worksledger.functions.text import ends_with_any
from worksledger.sources.files import is_hidden_or_lock_file

SHEET_ROWS = pa.schema(
    {
        "file_path": pa.string(),
        "error": pa.string(),
        "sheet_name": pa.string(),
        "row_index": pa.int32(),
        "cells": pa.map_(pa.int32(), pa.string()),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
ROWS_PER_BATCH = 10_000

# Maximum sheet dimensions in the XLSX format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384

# Exceptions raised when reading a corrupt, encrypted or non-XLSX file.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def read_sheet_rows(files: DataFrame) -> DataFrame:
    """Return the non-empty sheet rows of every ``.xlsx`` file, skipping hidden and lock files.

    ``cells`` maps the 0-based column index to the cell text. Each file also produces one metadata row
    with a null ``sheet_name``, its ``size_bytes`` and its ``sha256``. An unreadable file produces only
    that row, with ``error`` set.
    """
    workbooks = files.where(
        ends_with_any("file_path", [".xlsx"]) & ~is_hidden_or_lock_file()
    )
    return workbooks.select("file_path", "file_bytes").mapInArrow(
        _decode, from_arrow_schema(SHEET_ROWS)
    )


def explode_sheet_cells(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.select(
        "file_path",
        "sheet_name",
        "row_index",
        F.explode("cells").alias("column_index", "cell_text"),
    )


def get_unreadable_workbooks(sheet_rows: DataFrame) -> DataFrame:
    return sheet_rows.where(F.isnotnull("error")).select("file_path", "error")


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                file_bytes, error_message = content.as_py(), None
                try:
                    yield from [
                        (path, None, *row, None, None)
                        for row in _iter_workbook_rows(file_bytes)
                    ]
                except _CORRUPT_FILE_ERRORS as error:
                    error_message = f"{type(error).__name__}: {error}"
                yield path, error_message, None, None, None, len(
                    file_bytes
                ), hashlib.sha256(file_bytes).hexdigest()

    for chunk in batched(iter_rows(), ROWS_PER_BATCH):
        yield pa.record_batch(
            [list(column) for column in zip(*chunk)], schema=SHEET_ROWS
        )


def _iter_workbook_rows(
    content: bytes,
) -> Iterator[tuple[str, int, list[tuple[int, str]]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        part_paths, strings_path = {}, "xl/sharedStrings.xml"
        for rel in _iter_children(archive, "xl/_rels/workbook.xml.rels"):
            part_paths[rel.get("Id")] = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            )[1:]
            if rel.get("Type", "").endswith("/sharedStrings"):
                strings_path = part_paths[rel.get("Id")]
        has_strings = strings_path in archive.namelist()
        shared_strings = (
            [_extract_rich_text(item) for item in _iter_children(archive, strings_path)]
            if has_strings
            else []
        )
        for sheet in _iter_children(archive, "xl/workbook.xml", "{*}sheets"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            row_number = 0
            for row in _iter_children(
                archive, part_paths[attributes["id"]], "{*}sheetData"
            ):
                row_number, cells = _parse_row(row, row_number + 1, shared_strings)
                if cells:
                    yield attributes["name"], row_number - 1, list(cells.items())


def _parse_row(
    row: Element, row_number: int, shared_strings: list[str]
) -> tuple[int, dict[int, str]]:
    """Return the row number and cell text by column. A row or cell without an address takes the next position."""
    namespace = _get_namespace(row)
    cells, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column += 1
        if address := cell.get("r"):
            row_number, column = _parse_cell_address(address)
        if (inline_string := cell.find(f"{namespace}is")) is not None:
            text = _extract_rich_text(inline_string)
        elif (text := cell.findtext(f"{namespace}v")) and cell.get("t") == "s":
            text = shared_strings[int(text)]
        if text:
            cells[column - 1] = text
    row_number = int(row.get("r", row_number))
    if not 0 < row_number <= MAX_ROWS or max(cells, default=0) >= MAX_COLUMNS:
        raise ValueError("a cell lies outside the sheet")
    return row_number, cells


def _parse_cell_address(address: str) -> tuple[int, int]:
    """Parse a cell address such as ``AB9`` into its 1-based row and column numbers."""
    letters, column = address.rstrip(string.digits), 0
    for letter in letters:
        column = column * 26 + string.ascii_uppercase.index(letter) + 1
    return int(address.removeprefix(letters)), column


def _extract_rich_text(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic guides."""
    namespace = _get_namespace(item)
    runs = [item, *item.findall(f"{namespace}r")]
    return "".join([run.findtext(f"{namespace}t", "") for run in runs])


def _get_namespace(element: Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _iter_children(
    archive: zipfile.ZipFile, part_path: str, parent_xpath: str = "."
) -> Iterator[Element]:
    """Parse an XML part incrementally and yield the children of the element at ``parent_xpath``.

    After each chunk, only the last child can be incomplete, so the others are yielded and freed.
    """
    builder = TreeBuilder()
    document = builder.start("document", {})
    parser = XMLParser(target=builder)
    with archive.open(part_path) as stream:
        while chunk := stream.read(1 << 14):
            parser.feed(chunk)
            if (parent_element := document.find(f"*/{parent_xpath}")) is not None:
                yield from parent_element[:-1]
                del parent_element[:-1]
    parser.close()
    yield from document.iterfind(f"*/{parent_xpath}/*")
