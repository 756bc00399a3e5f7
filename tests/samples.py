"""Builders for sample source files. All content is synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Sequence
from datetime import UTC, datetime
from xml.sax.saxutils import escape

from worksledger.sources.feeds import CONTRACTS, FLOOD

NOON = datetime(2026, 8, 1, 12, tzinfo=UTC)
ABSENT = object()

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def with_overrides(defaults: dict, **overrides: object) -> dict:
    """Return a copy of ``defaults`` with the overrides applied, omitting keys set to ``ABSENT``."""
    return {
        key: value
        for key, value in (defaults | overrides).items()
        if value is not ABSENT
    }


def make_contract(contract_id: object, **overrides: object) -> dict:
    defaults = {
        "contractId": contract_id,
        "location": {"region": "North", "province": "North 1st DEO"},
    }
    return with_overrides(
        dict.fromkeys(CONTRACTS.required_keys()) | defaults, **overrides
    )


def make_contract_page(
    records: object, page: object = 1, total: object = 2, **overrides: object
) -> str:
    total_pages = -(-total // 2) if isinstance(total, int) else 1
    pagination = with_overrides(
        {"page": page, "limit": 2, "totalCount": total, "totalPages": total_pages},
        **overrides,
    )
    return json.dumps({"data": {"pagination": pagination, "data": records}})


def component(
    object_id: object, geometry: object = ABSENT, **overrides: object
) -> dict:
    point = (
        {"type": "Point", "coordinates": [121.5, 14.25]}
        if geometry is ABSENT
        else geometry
    )
    properties = with_overrides(
        dict.fromkeys(FLOOD.required_keys("properties")) | {"FID": object_id},
        **overrides,
    )
    return {"type": "Feature", "geometry": point, "properties": properties}


def make_flood_page(features: object, **overrides: object) -> str:
    return json.dumps(
        with_overrides({"type": "FeatureCollection", "features": features}, **overrides)
    )


def layer_metadata(**overrides: object) -> str:
    defaults = {
        "objectIdField": "FID",
        "maxRecordCount": 1000,
        "advancedQueryCapabilities": {"supportsPagination": True},
        "fields": [
            {"name": name} for name in ["FID", *FLOOD.required_keys("properties")]
        ],
    }
    return json.dumps(with_overrides(defaults, **overrides))


def make_census(*rows: object, columns: int = 3) -> bytes:
    data = [
        {"key": [row[0], "0"], "values": [row[1]]} if isinstance(row, tuple) else row
        for row in rows
    ]
    return json.dumps({"columns": [{}] * columns, "data": data}).encode()


def make_box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def polygon(*rings: list) -> str:
    return json.dumps({"type": "Polygon", "coordinates": rings})


def make_multi_polygon(*polygons: list) -> str:
    return json.dumps({"type": "MultiPolygon", "coordinates": polygons})


def make_map_feature(
    code: object,
    geometry: str = polygon(make_box(120, 10, 121, 11)),
    **overrides: object,
) -> dict:
    properties = with_overrides(
        {"psgc_id": 7, "psgc_code": code, "psgc_type": None, "name": "Somewhere"},
        **overrides,
    )
    return {
        "type": "Feature",
        "properties": properties,
        "geometry": json.loads(geometry),
    }


def make_map_file(
    *features: object, kind: str = "FeatureCollection", **overrides: object
) -> bytes:
    metadata = {
        "psgc_type": "Town",
        "psgc_version": "v1",
        "namria_version": 6,
        "feature_count": len(features),
    }
    return json.dumps(
        {
            "type": kind,
            "metadata": with_overrides(metadata, **overrides),
            "features": features,
        }
    ).encode()


def make_workbook(sheets: dict[str, Sequence | str], shared_strings: str = "") -> bytes:
    """Build an XLSX file. Each sheet is either a list of rows (``None`` skips a cell) or raw XML."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + index)}{number}", value)
            for index, value in enumerate(values)
        )
        return f'<row r="{number}">{cells}</row>'

    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="tab{index}"/>' for index, name in enumerate(sheets)
    )
    rels_xml = "".join(
        f'<Relationship Id="tab{index}" Target="/xl/tabs/{index}.xml"/>'
        for index in range(len(sheets))
    )
    workbook_xml = f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{SHEET_NAMESPACE}">{shared_strings}</sst>',
        )
        for index, rows in enumerate(sheets.values()):
            rows_xml = (
                rows
                if isinstance(rows, str)
                else "".join(render_row(n, values) for n, values in enumerate(rows, 1))
            )
            worksheet_xml = f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{rows_xml}</sheetData></worksheet>'
            archive.writestr(f"xl/tabs/{index}.xml", worksheet_xml)
    return buffer.getvalue()
