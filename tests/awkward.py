"""Build an edge-case dataset by extending the source tables with nulls, duplicates, hot keys and malformed files.

All added data is synthetic, and much of it is intentionally corrupt.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterator
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import read_workbook
from tests.samples import (
    ABSENT,
    NOON,
    make_box,
    make_census,
    component,
    make_contract,
    make_contract_page,
    make_flood_page,
    layer_metadata,
    make_map_feature,
    make_map_file,
    make_multi_polygon,
    polygon,
    make_workbook,
)
from worksledger.functions.text import BYTE_ORDER_MARK
from worksledger.sources.tables import SCHEMAS

HEADER = ["Code", "Name", "Level"]


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    rng = random.Random(7)
    rows["contract_records"] += _edge_case_feed_rows(
        rows["contract_records"], "record_id", rng
    )
    rows["contract_records"] += _extreme_records(rows["contract_records"][0])
    rows["flood_components"] += _edge_case_feed_rows(
        rows["flood_components"], "object_id", rng
    )
    rows["check_history"] += rng.sample(rows["check_history"], 50)
    _downsample_villages(rows)
    _add_places(rows)
    _add_downloads(rows, "contracts", "contract_pages", _contract_downloads())
    _add_downloads(rows, "flood", "flood_pages", _flood_downloads())
    for kind, deliveries in _deliveries().items():
        for index, files in enumerate(deliveries):
            folder = f"{kind}/made_up_{index}"
            metadata = {"source_kind": kind, "folder": folder, "modified_at": NOON}
            rows["extract_files"] += [
                metadata | {"file_path": f"{folder}/{name}", "file_bytes": content}
                for name, content in files.items()
            ]
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            target_dir / f"{name}.parquet",
        )


def _edge_case_feed_rows(
    rows: list[dict], id_column: str, rng: random.Random
) -> list[dict]:
    """Generate rows with nulls, a hot contract id, a hot location, unnormalized ids and exact duplicates."""
    hot_id = next(row["contract_id"] for row in rows if row["contract_id"])
    hot_coords = next(
        {"latitude": row["latitude"], "longitude": row["longitude"]}
        for row in rows
        if row["latitude"]
    )
    new_rows = []
    for row_id, row in enumerate(rng.choices(rows, k=len(rows) // 2), start=10**10):
        nullable_columns = [
            name for name in row if name not in (id_column, "load_ts", "run_id")
        ]
        overrides = [
            dict.fromkeys(rng.sample(nullable_columns, 5)),
            {
                "contract_id": hot_id,
                "progress": Decimal(10),
                "amount_paid": None,
                "reported_budget": None,
            },
            {
                "contract_id": f"HOT-{row_id}",
                "description": rng.choice(["Dike", " dike\n", "Road"]),
                **hot_coords,
            },
            {"contract_id": f" {row['contract_id']}".lower()},
        ]
        new_rows.append(
            row | {id_column: row_id} | rng.choices(overrides, weights=[6, 10, 3, 1])[0]
        )
    return new_rows + rng.choices(rows, k=200)


def _extreme_records(template: dict) -> list[dict]:
    cases = [
        {"latitude": float("nan"), "longitude": 121.0},
        {"latitude": 10.0, "longitude": float("inf")},
        {"latitude": -1e300, "longitude": 1e300},
        {"latitude": 4.0, "longitude": 127.0, "status": "On-Going"},
        {"latitude": 2.5, "longitude": 2.5},
        {"latitude": -1.0, "longitude": -0.0},
        {
            "reported_budget": Decimal("9999999999999999.99"),
            "amount_paid": Decimal("-9999999999999999.99"),
        },
        {
            "start_date": date(1900, 1, 31),
            "completion_date": date(2200, 2, 1),
            "reported_budget": Decimal("0.01"),
        },
        {
            "start_date": date(2024, 2, 29),
            "completion_date": date(2024, 2, 29),
            "contractor": "\tone  day ",
        },
        {"contractor": " a / b//A /\n"},
        {"contractor": "/"},
        {"description": "\t \n"},
        {"contract_id": "\t"},
        {"load_ts": datetime(2025, 12, 31, 23, 59, 59, 999999, UTC)},
        {"load_ts": datetime(2026, 1, 1, tzinfo=UTC)},
    ]
    return [
        template | {"record_id": -n, "contract_id": f"EDGE-{n}"} | case
        for n, case in enumerate(cases, 1)
    ]


def _downsample_villages(rows: dict[str, list[dict]]) -> None:
    """Keep all towns but only one region's villages. The rest would add runtime without adding coverage."""

    def should_keep(code: str) -> bool:
        return code.endswith("000") or code.startswith("01")

    for name in ("place_master", "population_counts", "boundary_shapes"):
        rows[name] = [row for row in rows[name] if should_keep(row["psgc_code"])]
    workbooks = [
        file for file in rows["release_files"] if file["source_kind"] == "places"
    ]
    register_file = max(workbooks, key=lambda file: len(file["file_bytes"]))
    sheets = defaultdict(list)
    for (sheet, _), cells in read_workbook(register_file["file_bytes"]).items():
        code = cells.get(0, "").strip().removesuffix(".0")
        if not code.isdigit() or should_keep(code.zfill(10)):
            sheets[sheet].append(
                [cells.get(column) for column in range(max(cells) + 1)]
            )
    register_file["file_bytes"] = make_workbook(sheets)


def _add_places(rows: dict[str, list[dict]]) -> None:
    geometries = [
        polygon(make_box(-1, -1, 3, 3), make_box(2, 2, 2.5, 2.75)),
        make_multi_polygon([], [[], make_box(2.5, 2.5, 4, 4)[:-1]]),
        polygon([[5, 5]]),
        polygon([[5, 5], [6], [6, 6]]),
        '{"type":"Point","coordinates":[1,1]}',
        '{"type":"Polygon","coordinates":[[[0,0],[1,',
        polygon(make_box(0, 0, 1, 1)) + " and more",
        "",
    ]
    place = rows["place_master"][0]
    shape = rows["boundary_shapes"][0]
    for index, geometry in enumerate(geometries):
        code = f"99999{index:02d}000"
        rows["place_master"].append(
            place
            | {"psgc_code": code, "name": "\tFar  Off ", "geographic_level": " TOWN"}
        )
        shape_overrides = {
            "source_feature_id": code,
            "psgc_code": code,
            "geometry_json": geometry,
        }
        rows["boundary_shapes"].append(shape | shape_overrides)
    rows["boundary_shapes"] += [
        rows["boundary_shapes"][2],
        shape | {"source_feature_id": "uncoded", "psgc_code": None},
    ]
    rows["population_counts"].append(
        rows["population_counts"][0] | {"psgc_code": "not a code"}
    )
    code_mappings = [
        ("A", "A"),
        ("B", None),
        ("C", "B"),
        ("C", "D"),
        ("C", None),
        (None, "A"),
        ("E", "A"),
    ]
    rows["code_overrides"] += [
        {"old_psgc_code": old, "current_psgc_code": new} for old, new in code_mappings
    ]


def _add_downloads(
    rows: dict[str, list[dict]],
    kind: str,
    table: str,
    downloads: Iterator[tuple[list, dict]],
) -> None:
    for index, (bodies, overrides) in enumerate(downloads):
        run_id = f"20260801T120000Z_{kind[0] * 4}{index:04d}"
        batch = {
            "run_id": run_id,
            "source_kind": kind,
            "run_mode": "full",
            "page_size": 2,
            "started_at": NOON,
        }
        if kind == "flood":
            batch |= {"source_total": 2, "layer_metadata": layer_metadata()}
        rows["landing_batches"].append(batch | overrides)
        for page, body in enumerate(bodies, start=1):
            if body is not None:
                metadata = {
                    "run_id": run_id,
                    "page_number": page,
                    "landed_at": NOON + timedelta(minutes=30 * page),
                }
                rows[table].append(
                    metadata
                    | {
                        "file_path": f"{kind}/{run_id}/page_{page:05d}.json",
                        "body": body,
                    }
                )


def _contract_downloads() -> Iterator[tuple[list, dict]]:
    records = [make_contract("A"), make_contract("B")]
    overlapping = [make_contract(" B "), make_contract("C")]
    valid = make_contract_page(records)
    single_pages = [
        *[
            "",
            " ",
            BYTE_ORDER_MARK,
            BYTE_ORDER_MARK * 2 + valid,
            BYTE_ORDER_MARK + valid + "\n",
        ],
        *[
            valid + valid,
            valid + ",0]",
            valid + "]",
            valid[:-1],
            valid.replace('"', "'"),
            valid.replace("null", "NaN"),
        ],
        *["null", "[]", "1,2"],
        *[
            '{"data":null}',
            '{"data":[{"data":[]}]}',
            '{"Data":{"data":[]}}',
            '{"data":{"data":[]}}',
        ],
        *[
            make_contract_page(data)
            for data in (
                None,
                "[]",
                {},
                [records[0], None],
                ["{}"],
                [[]],
                [],
                [{}],
                records[:1],
            )
        ],
        *[
            make_contract_page(records, total=total)
            for total in (0, "2", 2.0, None, 10**9)
        ],
        *[make_contract_page(records, page=page) for page in (2, "1", 1.0, None)],
        make_contract_page(records, limit=ABSENT),
        make_contract_page(records, totalPages=3),
        make_contract_page([make_contract(None), make_contract("")]),
        make_contract_page([make_contract(" "), make_contract(12)]),
        make_contract_page(
            [
                make_contract("A", location=None),
                make_contract("B", location={"Region": 1}, status=ABSENT),
            ]
        ),
        valid.replace('"status": null', '"status": "old", "status": "new"'),
    ]
    numbers = [
        " 1.005 ",
        -2.675,
        "1e3",
        "1,200.00",
        "",
        "NaN",
        "1d",
        "\t1",
        "+.5",
        "1e999",
        "2020.9",
    ]
    numbers += [10**16, True, [1]]
    single_pages += [
        make_contract_page(
            [
                make_contract("N", budget=n, progress=n, infraYear=n, latitude=n),
                records[1],
            ]
        )
        for n in numbers
    ]
    single_pages.append(
        valid.replace('"budget": null', '"budget": 1234567890123456.785')
    )
    dates = [
        " 2020-02-29 ",
        "2021-02-29",
        "2020-01-02T23:30:00-08:00",
        "2020-1-2",
        "2020-01-023",
    ]
    dates += ["0000-01-01", "1582-10-10", 20200102]
    single_pages += [
        make_contract_page([make_contract("D", startDate=value), records[1]])
        for value in dates
    ]
    yield from (([body], {}) for body in single_pages)

    first_page = make_contract_page(records, total=4)
    for next_records in (records, records[::-1], overlapping, []):
        yield [first_page, make_contract_page(next_records, page=2, total=4)], {}
    yield [
        make_contract_page(
            [make_contract(7.0), make_contract(None)], page=page, total=6
        )
        for page in (1, 2, 3)
    ], {}
    yield [first_page, make_contract_page(overlapping, page=2, total=3)], {}
    yield [first_page, None, make_contract_page(overlapping, page=3, total=4)], {}
    yield [None, make_contract_page(overlapping, page=2, total=4)], {}
    yield [first_page], {"run_mode": "sample"}
    yield [valid], {"page_size": 0}
    yield [valid], {"run_id": "20260801T120000Z_no_pages"}


def _flood_downloads() -> Iterator[tuple[list, dict]]:
    features = [component(1), component(2)]
    feature_pages = [
        features,
        [],
        [*features, component(3)],
        [component(" 3.9 "), component(2**63 - 1, Latitude="x", Longitude=" 120.5")],
        [component("x"), features[1]],
        [component(2**63), features[1]],
        [component(ABSENT), component(2, geometry=None, ABC=ABSENT)],
        [{"geometry": {}, "properties": []}, {}],
        [component(1, geometry={}), component(2, geometry={"coordinates": [120]})],
        [
            component(1, StartDate=" 02/29/2020 "),
            component(2, StartDate="02/30/2020", CompletionDateActual="3/4/2020"),
        ],
    ]
    yield from (([make_flood_page(page)], {}) for page in feature_pages)
    yield [make_flood_page(features, type="featurecollection")], {}
    yield [
        make_flood_page(features),
        make_flood_page([component("1"), component("2")]),
    ], {"source_total": 4}
    yield [make_flood_page(features), None, make_flood_page([component(2)])], {
        "source_total": 5
    }
    yield [None, make_flood_page(features)], {}
    yield [make_flood_page([component(n)]) for n in (1, 2, 3)], {
        "source_total": 3,
        "page_size": 1,
    }
    batch_cases = [{"source_total": total} for total in (None, 0, 1, 20_002)] + [
        {"run_mode": "sample", "source_total": 9}
    ]
    layer_cases = [
        *[
            None,
            "[]",
            layer_metadata()[:-1],
            BYTE_ORDER_MARK + layer_metadata(error=None),
            layer_metadata(error={}),
        ],
        layer_metadata(advancedQueryCapabilities={"supportsPagination": "true"}),
        *[layer_metadata(maxRecordCount=count) for count in (1, ABSENT)],
        *[layer_metadata(objectIdField=name) for name in (5, "", "ABC", "o.b'j\\E")],
        *[
            layer_metadata(fields=fields)
            for fields in ({}, [], [1, {"name": 2}, {"name": "é"}, {"name": "é"}, {}])
        ],
    ]
    yield from (
        ([make_flood_page(features)], case)
        for case in batch_cases + [{"layer_metadata": text} for text in layer_cases]
    )


def _deliveries() -> dict[str, list[dict[str, bytes]]]:
    town = ["130000000.0", " NA\t", "Town"]
    wide_header = [*HEADER, "Population 2024", "Correspondence\nCode", "?", "?"]
    workbook_cases = [
        {
            "Notes": [["See next tab"]],
            "Data": [["Title"], [], [None, *HEADER], [None, *town], [], [None, 5, "x"]],
        },
        {"Data": [wide_header, [*town, "1,234.9", "12.0", "a", "b"]]},
        {"Data": [HEADER]},
        {"Data": [HEADER, town], "Copy": [HEADER, town]},
        {"Data": [[*HEADER, "PSGC Code"], town]},
        {"Data": [[*HEADER, "NAME"], town]},
        {"Data": [*[[]] * 24, HEADER, town]},
        {"Data": [*[[]] * 25, HEADER, town]},
        {"Data": [HEADER, town, ["12345678901", "Long", "Town"]]},
        {"Data": [HEADER, town, ["1", " ", "Town"]]},
        {"Data": "<row><c><v>1</v>"},
        {},
    ]
    valid_workbook = make_workbook(workbook_cases[0])
    valid_map = make_map_file(make_map_feature(130000000))
    responses = [
        BYTE_ORDER_MARK.encode() + make_census(("1", " 1,234 "), (2, 5), ("", "+0")),
        *[
            b"",
            b"\xff" + make_census(("1", 1)),
            b"[]",
            b'{"data":{}}',
            make_census(),
            make_census(("1", 1), columns=2),
        ],
        *[
            make_census(row)
            for row in (
                None,
                {"key": ["1"], "values": [1]},
                {"key": ["1", "0"], "values": 1},
            )
        ],
        *[make_census((code, 1)) for code in (None, " 1", "12345678901", 1.0, "1\n")],
        make_census(("1", 1), ("01", 2)),
        *[make_census(("1", count)) for count in (None, "..", 5.0, "5.0", 2**63, "-1")],
    ]
    map_files = [
        make_map_file(
            make_map_feature(
                "1", make_multi_polygon([make_box(0, 0, 1, 1)]), psgc_type="City"
            ),
            make_map_feature("1", psgc_id=None),
        ),
        *[
            b"",
            b"[]",
            valid_map + b"{}",
            make_map_file(),
            make_map_file(kind="Feature"),
            make_map_file(None),
        ],
        *[make_map_file(psgc_type=""), make_map_file(psgc_version=ABSENT)],
        *[make_map_file(feature_count=count) for count in (1, "0", 0.0)],
        *[
            make_map_file(make_map_feature(code))
            for code in ("", None, "12345678901", 1.0)
        ],
        make_map_file(make_map_feature("1", "null")),
    ]
    csv_files = [
        b"",
        b"old,new,reason,source",
        b'\r\nold,new\r\n\r\n01, 02 ,"a, ""b""\nc",d,extra\r\n03\r\n  ,04\r\n05,"",5" pipe,\r\n06,7" pipe',
        b"old,new\n01,02\n01,02\n",
    ]
    return {
        "places": [
            *[{"Publication.xlsx": make_workbook(sheets)} for sheets in workbook_cases],
            {
                "a publication.xlsx": valid_workbook,
                "sub folder/_PUBLICATION 100%.XLSX": valid_workbook,
            },
            {"Publication.xls": valid_workbook, ".publication.xlsx": valid_workbook},
            {"Publication Summary.xlsx": b"", "notes.txt": b""},
        ],
        "population": [{"response.json": response} for response in responses],
        "boundaries": [
            {"_first.GeoJSON": content, "deep/er/second.json": valid_map}
            for content in map_files
        ]
        + [{"empty.geojson": make_map_file()}],
        "overrides": [{"overrides.csv": content} for content in csv_files],
    }
