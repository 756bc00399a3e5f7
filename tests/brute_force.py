"""Pure-Python reference implementations of the audits and Bronze loads, processing one file at a time."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re
import zipfile
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property
from operator import itemgetter
from xml.etree import ElementTree

from tests.compare import read_table_rows
from worksledger.functions.text import BYTE_ORDER_MARK, WHITESPACE
from worksledger.plans.audits.workbooks import REGISTER_HEADERS
from worksledger.sources.feeds import CONTRACTS, FLOOD
from worksledger.sources.files import SUFFIXES

MISSING = object()
FEEDS = {"contracts": CONTRACTS, "flood": FLOOD}


def parse_json(content: str | bytes | None) -> object:
    try:
        text = content.decode() if isinstance(content, bytes) else content or ""
        return json.loads(
            text.removeprefix(BYTE_ORDER_MARK), parse_float=Decimal, parse_constant=int
        )
    except ValueError:
        return MISSING


def get_nested(value: object, *keys: object, default: object = None) -> object:
    for key in keys:
        if not isinstance(value, dict) or key not in value:
            return default
        value = value[key]
    return value


def as_json(value: object) -> str:
    return json.dumps(value, default=float)


def as_text(value: object) -> str | None:
    return (
        None
        if value is None
        else str(value) if isinstance(value, str | Decimal) else as_json(value)
    )


@cache
def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def number(value: object) -> Decimal | None:
    text = (as_text(value) or "").strip(" ")
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def cast_value(column: str, value: object, kind: str) -> object:
    text, amount = as_text(value), number(value)
    if column in ("reported_budget", "amount_paid", "abc", "contract_cost", "progress"):
        step, limit = (
            (Decimal("0.001"), 10**4)
            if column == "progress"
            else (Decimal("0.01"), 10**16)
        )
        return (
            amount.quantize(step, ROUND_HALF_UP)
            if amount is not None and abs(amount) + step / 2 < limit
            else None
        )
    if column in ("infra_year", "object_id", "population_2024"):
        return (
            int(amount)
            if amount is not None
            and abs(amount) < 2 ** (31 if column == "infra_year" else 63)
            else None
        )
    if column in ("latitude", "longitude"):
        return float(amount) if amount is not None and math.isfinite(amount) else None
    if column.endswith("_date"):
        iso_regex = r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)([T ].*)?"
        us_regex = r"(?P<m>\d\d)/(?P<d>\d\d)/(?P<y>\d{4})"
        match = re.fullmatch(
            iso_regex if kind == "contracts" else us_regex, (text or "").strip(" ")
        )
        try:
            return match and date(*map(int, match.group(*"ymd")))
        except ValueError:
            return None
    return text.strip(" ") if column == "contract_id" and text else text


def get_file_name(file: dict) -> str:
    return file["file_path"].rpartition("/")[2]


def is_source(file: dict, suffixes: tuple[str, ...] | None = None) -> bool:
    name = get_file_name(file).lower()
    return name.endswith(
        suffixes or SUFFIXES[file["source_kind"]]
    ) and not name.startswith(("~$", "."))


class Downloads:
    """Reference audits and loads for a data directory's pages and batches. Set ``sample`` to simulate a sample run."""

    def __init__(self, data_dir: str, sample: bool = False) -> None:
        self.mode = "sample" if sample else "full"
        self.batches = read_table_rows(data_dir, "landing_batches")
        self.pages, self.pages_of = [], defaultdict(list)
        id_keys = {
            batch["run_id"]: get_nested(
                parse_json(batch["layer_metadata"]), "objectIdField"
            )
            for batch in self.batches
        }
        for kind, table in (("contracts", "contract_pages"), ("flood", "flood_pages")):
            for page in read_table_rows(data_dir, table):
                id_key = (
                    "contractId" if kind == "contracts" else id_keys.get(page["run_id"])
                )
                page |= {
                    "source_kind": kind,
                    "id_key": id_key if isinstance(id_key, str) else None,
                }
                if not sample or page["page_number"] == 1:
                    self.pages.append(page | self._open(page))
                    self.pages_of[kind, page["run_id"]].append(self.pages[-1])
        if sample:
            self.batches = [batch | {"run_mode": "sample"} for batch in self.batches]

    @staticmethod
    def _open(page: dict) -> dict:
        document = parse_json(page["body"])
        path = ("data", "data") if page["source_kind"] == "contracts" else ("features",)
        records = get_nested(document, *path, default=MISSING)
        if isinstance(records, list) and all(
            isinstance(record, dict) for record in records
        ):
            payloads = (
                records
                if page["source_kind"] == "contracts"
                else [get_nested(row, "properties") for row in records]
            )
            parsed = {
                "records": records,
                "holders": payloads,
                "record_count": len(records),
            }
            return parsed | {"verdict": "OK", "document": document}
        failures = {
            "EMPTY_BODY": not page["body"],
            "INVALID_JSON": document is MISSING,
            "MISSING_PATH": records is MISSING,
            "NOT_A_LIST": not isinstance(records, list),
            "NON_OBJECT_ITEM": True,
        }
        return {
            "verdict": first_failure_label(failures),
            "document": document,
            "records": [],
            "holders": [],
            "record_count": None,
        }

    def _of_kind(self, kind: str) -> Iterator[tuple[dict, list[dict]]]:
        return (
            (batch, self.pages_of[kind, batch["run_id"]])
            for batch in self.batches
            if batch["source_kind"] == kind
        )

    def _with_ids(self) -> Iterator[tuple[dict, list[str | None]]]:
        for page in sorted(self.pages, key=lambda page: page["page_number"]):
            if page["verdict"] == "OK" and page["id_key"]:
                yield page, [
                    as_text(get_nested(payload, page["id_key"]))
                    for payload in page["holders"]
                ]

    def page_envelope_audit(self) -> list[dict]:
        return self.pages

    def required_fields_audit(self) -> Iterator[dict]:
        for page in self.pages:
            feed = FEEDS[page["source_kind"]]
            for position, record in enumerate(page["records"]):
                problems = {
                    key: "MISSING" for key in feed.required_keys() if key not in record
                }
                for parent in set(feed.objects) & set(record):
                    keys = feed.required_keys(parent) + [page["id_key"]] * (
                        parent == "properties"
                    )
                    if isinstance(record[parent], dict):
                        problems |= {
                            f"{parent}.{key}": "MISSING"
                            for key in keys
                            if key and key not in record[parent]
                        }
                    else:
                        problems[parent] = "NOT_OBJECT"
                yield from (
                    page | {"position": position, "field": f, "problem": p}
                    for f, p in problems.items()
                )

    def repeated_pages(self) -> Iterator[dict]:
        first_pages = {}
        for page, ids in self._with_ids():
            fingerprint = sha256("\0".join(map(str, ids)))
            first_page = first_pages.setdefault(
                (page["source_kind"], page["run_id"], fingerprint), page["page_number"]
            )
            if first_page < page["page_number"]:
                yield page | {"first_page": first_page, "fingerprint": fingerprint}

    def page_overlaps(self) -> Iterator[dict]:
        pages_by_key = defaultdict(list)
        for page, ids in self._with_ids():
            for key in filter(
                None, ((record_id or "").strip(" ") for record_id in ids)
            ):
                pages_by_key[page["source_kind"], page["run_id"], key].append(
                    page["page_number"]
                )
        columns = "source_kind run_id record_key occurrences page_count first_page last_page".split()
        for key, pages in pages_by_key.items():
            if len(set(pages)) > 1:
                yield dict(
                    zip(
                        columns,
                        (*key, len(pages), len(set(pages)), min(pages), max(pages)),
                    )
                )

    def numbered_pages_audit(self) -> Iterator[dict]:
        for batch, pages in self._of_kind("contracts"):
            readable_pages = [
                page
                for page in pages
                if page["verdict"] == "OK" and isinstance(pagination(page), dict)
            ]
            page_meta = {
                page["page_number"]: pagination(page) for page in readable_pages
            }
            totals = [
                (meta.get("totalCount"), meta.get("totalPages"))
                for meta in page_meta.values()
            ]
            total, size = get_nested(page_meta, 1, "totalCount"), batch["page_size"]
            total = total if type(total) is int else None
            total_pages = -(-total // size) if total and total > 0 and size > 0 else 0
            expected_pages = 1 if batch["run_mode"] == "sample" else total_pages
            records_received = sum(page["record_count"] for page in readable_pages)
            failures = {
                "UNREADABLE_PAGE": len(readable_pages) < len(pages),
                "BAD_TOTAL": not total_pages,
                "WRONG_ECHO": any(
                    (meta.get("page"), meta.get("limit")) != (n, size)
                    for n, meta in page_meta.items()
                ),
                "BAD_PAGE_COUNT": get_nested(page_meta, 1, "totalPages") != total_pages
                or expected_pages > 10_000,
                "TOTAL_CHANGED": any(
                    declared != (total, total_pages) for declared in totals
                ),
                "WRONG_PAGES": not has_consecutive_pages(expected_pages, pages),
                "EMPTY_PAGE": any(not page["records"] for page in pages),
                "COUNT_MISMATCH": batch["run_mode"] == "full"
                and records_received != total,
            }
            counts = {
                "pages_landed": len(pages),
                "records_received": records_received,
                "source_total": total,
            }
            yield batch | counts | {"verdict": first_failure_label(failures)}

    def offset_pages_audit(self) -> Iterator[dict]:
        for batch, pages in self._of_kind("flood"):
            total = batch["source_total"] or 0
            size = batch["page_size"]
            expected_pages = (
                None
                if min(total, size) < 1
                else 1 if batch["run_mode"] == "sample" else -(-total // size)
            )
            collections = [
                page
                for page in pages
                if get_nested(page["document"], "type") == "FeatureCollection"
            ]
            page_sizes = [
                page["record_count"] for page in collections if page["verdict"] == "OK"
            ]
            failures = {
                "BAD_TOTAL": expected_pages is None or expected_pages > 10_000,
                "UNREADABLE_PAGE": len(page_sizes) < len(pages),
                "WRONG_PAGES": not has_consecutive_pages(expected_pages, pages),
                "EMPTY_PAGE": 0 in page_sizes,
                "OVERSIZED_PAGE": max(page_sizes, default=0) > size,
                "COUNT_MISMATCH": batch["run_mode"] == "full"
                and sum(page_sizes) != total,
            }
            counts = {
                "pages_expected": expected_pages,
                "pages_landed": len(pages),
                "records_received": sum(page_sizes),
            }
            yield batch | counts | {"verdict": first_failure_label(failures)}

    def layer_schema_audit(self) -> Iterator[dict]:
        for batch, _ in self._of_kind("flood"):
            layer = parse_json(batch["layer_metadata"])
            fields, id_key = get_nested(layer, "fields"), get_nested(
                layer, "objectIdField"
            )
            has_field_list = isinstance(fields, list)
            names = {
                field["name"]
                for field in (fields if has_field_list else [])
                if isinstance(get_nested(field, "name"), str)
            }
            missing_fields = sorted(
                {str(id_key), *FLOOD.required_keys("properties")} - names
            )
            failures = {
                "INVALID": not isinstance(layer, dict)
                or layer.get("error") is not None,
                "NO_PAGING": get_nested(
                    layer, "advancedQueryCapabilities", "supportsPagination"
                )
                is not True,
                "PAGE_TOO_LARGE": get_nested(layer, "maxRecordCount", default=0)
                < batch["page_size"],
                "NO_FIELD_LIST": not isinstance(id_key, str) or not has_field_list,
                "MISSING_FIELDS": missing_fields,
            }
            verdict = first_failure_label(failures)
            yield batch | {
                "verdict": verdict,
                "missing_fields": (
                    ",".join(missing_fields) if verdict == "MISSING_FIELDS" else None
                ),
                "field_hash": (
                    sha256("|".join(sorted(names)))
                    if has_field_list and verdict != "INVALID"
                    else None
                ),
            }

    def batch_manifests(self) -> Iterator[dict]:
        for kind in FEEDS:
            for batch, pages in self._of_kind(kind):
                for page in pages:
                    yield batch | page | {
                        "source_file": get_file_name(page),
                        "sha256": sha256(page["body"]),
                        "records": page["record_count"],
                        "records_received": sum(
                            len(batch_page["records"]) for batch_page in pages
                        ),
                        "completed_at": max(
                            batch_page["landed_at"] for batch_page in pages
                        ),
                    }

    def cast_loss_report(self) -> Iterator[dict]:
        for kind, feed in FEEDS.items():
            payloads = [
                payload
                for page in self.pages
                if page["source_kind"] == kind
                for payload in page["holders"]
            ]
            for field in (field for field in feed.fields if not field.is_text):
                values = [get_nested(payload, field.key) for payload in payloads]
                n_empty = sum(not (as_text(value) or "").strip(" ") for value in values)
                n_typed = sum(
                    cast_value(field.column, value, kind) is not None
                    for value in values
                )
                counts = {
                    "empty_values": n_empty,
                    "typed_values": n_typed,
                    "lost_values": len(values) - n_empty - n_typed,
                }
                yield counts | {"source_kind": kind, "field": field.key}

    def record_field_drift(self) -> Iterator[dict]:
        json_types = {
            type(None): "null",
            bool: "boolean",
            str: "string",
            list: "array",
            dict: "object",
        }
        seen_at = defaultdict(list)
        for page in self.pages:
            for payload in page["holders"]:
                for key, value in payload.items() if isinstance(payload, dict) else ():
                    seen_at[
                        page["source_kind"], key, json_types.get(type(value), "number")
                    ].append(page["landed_at"])
        columns = (
            "source_kind field json_type record_count first_seen last_seen".split()
        )
        return (
            dict(zip(columns, (*key, len(times), min(times), max(times))))
            for key, times in seen_at.items()
        )

    def _typed_rows(self, page: dict) -> Iterator[dict]:
        kind = page["source_kind"]
        for position, (record, payload) in enumerate(
            zip(page["records"], page["holders"])
        ):
            row = {
                f.column: cast_value(
                    f.column, get_nested(record, *f.path.split(".")), kind
                )
                for f in FEEDS[kind].fields
            }
            for axis, value in zip(
                ("longitude", "latitude"),
                get_nested(record, "geometry", "coordinates") or (),
            ):
                row[axis] = (
                    cast_value(axis, value, kind) if row[axis] is None else row[axis]
                )
            yield page | row | {
                "position": position,
                "object_id": cast_value("object_id", payload.get(page["id_key"]), kind),
                "source_record_json": as_json(payload),
                "geometry_json": as_json(record.get("geometry")),
                "source_file": get_file_name(page),
            }

    def _load(
        self, kind: str, key_column: str, audit_results: list[dict]
    ) -> Iterator[dict]:
        rejected_runs = {
            row["run_id"] for row in audit_results if row["verdict"] != "PASS"
        }
        rejected_runs |= {
            page["run_id"]
            for page in [*self.required_fields_audit(), *self.repeated_pages()]
        }
        for batch, pages in self._of_kind(kind):
            if batch["run_mode"] == self.mode and batch["run_id"] not in rejected_runs:
                rows = [
                    row | {"load_ts": batch["started_at"]}
                    for page in pages
                    for row in self._typed_rows(page)
                ]
                yield from (
                    rows if all(row[key_column] is not None for row in rows) else ()
                )

    def bronze_contracts_load(self) -> Iterator[dict]:
        return self._load("contracts", "contract_id", [*self.numbered_pages_audit()])

    def bronze_components_load(self) -> Iterator[dict]:
        return self._load(
            "flood",
            "object_id",
            [*self.offset_pages_audit(), *self.layer_schema_audit()],
        )

    def contract_provenance(self) -> Iterator[dict]:
        tiebreakers = "run_id", "page_number", "position"
        feeds = {
            "DPWH": sorted(
                self.bronze_contracts_load(), key=itemgetter("load_ts", *tiebreakers)
            ),
            "FLOOD": sorted(
                self.bronze_components_load(),
                key=itemgetter("object_id", *tiebreakers),
                reverse=True,
            ),
        }
        deduped = {
            name: {row["contract_id"]: row for row in rows}
            for name, rows in feeds.items()
        }
        for (name, rows), duplicate_role in zip(
            feeds.items(), ("SUPERSEDED", "COLLAPSED")
        ):
            for row in rows:
                key = row["contract_id"] or ""
                role = first_failure_label(
                    {
                        "NO_KEY": not key.strip(" "),
                        "USED": deduped[name].get(key) is row,
                        duplicate_role: True,
                    }
                )
                source = (
                    None
                    if role == "NO_KEY"
                    else "BOTH" if all(key in ids for ids in deduped.values()) else name
                )
                yield row | {
                    "role": role,
                    "project_source": source,
                    "sha256": sha256(row["body"]),
                }

    def stream_page_ingest(self) -> Iterator[dict]:
        rejected_paths = {page["file_path"] for page in self.required_fields_audit()}
        for page in self.pages:
            if (
                page["source_kind"] == "contracts"
                and page["file_path"] not in rejected_paths
            ):
                yield from self._typed_rows(page)


class Deliveries:
    """Reference audits and loads for the manually delivered files in the given tables of a data directory."""

    def __init__(
        self,
        data_dir: str,
        tables: tuple[str, ...] = ("extract_files", "release_files"),
    ) -> None:
        self.files = [
            file | {"table": table}
            for table in tables
            for file in read_table_rows(data_dir, table)
        ]

    def _of_kind(self, kind: str) -> list[dict]:
        return [file for file in self.files if file["source_kind"] == kind]

    def file_manifest(self) -> Iterator[dict]:
        files = list(filter(is_source, self.files))
        content_counts = Counter(file["file_bytes"] for file in files)
        for file in files:
            content = file["file_bytes"]
            file_stats = {
                "size_bytes": len(content),
                "sha256": sha256(content),
                "copies": content_counts[content],
            }
            yield file | file_stats | {"file_name": get_file_name(file)}

    def publication_workbook_choice(self) -> Iterator[dict]:
        workbooks_by_folder = defaultdict(list)
        for file in self._of_kind("places"):
            workbooks_by_folder[file["folder"]] += [file] * is_source(file)
        for folder, workbooks in workbooks_by_folder.items():
            candidates = [
                wb
                for wb in workbooks
                if re.fullmatch(r"(?i)(?!.*summary).*publication.*", get_file_name(wb))
            ]
            yield {
                "folder": folder,
                "workbook_count": len(workbooks),
                "candidate_count": len(candidates),
                "verdict": {0: "NONE", 1: "SELECTED"}.get(len(candidates), "SEVERAL"),
                "file_path": (
                    candidates[0]["file_path"] if len(candidates) == 1 else None
                ),
            }

    @cached_property
    def workbooks(self) -> dict[str, dict | None]:
        """Map each workbook path to its rows as ``{(sheet, row): {column: text}}``, or to None if unreadable."""
        files = [
            file for file in self._of_kind("places") if is_source(file, (".xlsx",))
        ]
        return {file["file_path"]: read_workbook(file["file_bytes"]) for file in files}

    def workbook_cell_scan(self) -> Iterator[dict]:
        columns = "file_path sheet_name row_index column_index cell_text".split()
        for path, rows in self.workbooks.items():
            for row_key, cells in (rows or {}).items():
                yield from (
                    dict(zip(columns, (path, *row_key, *cell)))
                    for cell in cells.items()
                )

    def workbook_header_detection(self) -> Iterator[dict]:
        for path, rows in self.workbooks.items():
            headers = []
            for (sheet, row), cells in (
                item for item in (rows or {}).items() if item[0][1] < 25
            ):
                labels = {
                    column: re.sub("[^a-z0-9]+", " ", text.casefold()).strip()
                    for column, text in cells.items()
                }
                fields = REGISTER_HEADERS.fields
                matches = [
                    (field, column)
                    for field in fields
                    for column in labels
                    if labels[column] in fields[field]
                ]
                has_duplicates = any(
                    label and count > 1
                    for label, count in Counter(labels.values()).items()
                )
                if not has_duplicates and set(REGISTER_HEADERS.required) <= set(
                    dict(matches)
                ):
                    column_map = ",".join(
                        f"{field}={column}" for field, column in matches
                    )
                    headers.append(
                        {
                            "sheet_name": sheet,
                            "header_row": row,
                            "column_map": column_map,
                            "found": matches,
                        }
                    )
            failures = {
                "UNREADABLE": rows is None,
                "AMBIGUOUS_COLUMN": any(
                    len(dict(header["found"])) < len(header["found"])
                    for header in headers
                ),
                "NO_HEADER": not headers,
                "SEVERAL_HEADERS": len(headers) > 1,
                "OK": True,
            }
            null_layout = dict.fromkeys(["sheet_name", "header_row", "column_map"])
            layout = (
                headers[0] if first_failure_label(failures) == "OK" else null_layout
            )
            yield layout | {"file_path": path, "verdict": first_failure_label(failures)}

    def bronze_places_load(self) -> Iterator[dict]:
        selected_paths = {
            selection["file_path"] for selection in self.publication_workbook_choice()
        }
        layouts = {
            wb["file_path"]: wb
            for wb in self.workbook_header_detection()
            if wb["verdict"] == "OK"
        }
        for file in self.files:
            if file["file_path"] in selected_paths and file["file_path"] in layouts:
                rows = list(self._register_rows(file, layouts[file["file_path"]]))
                yield from (
                    rows
                    if all(row["name"] and is_code(row["psgc_code"]) for row in rows)
                    else ()
                )

    def _register_rows(self, file: dict, layout: dict) -> Iterator[dict]:
        sheet = layout["sheet_name"]
        header_row = layout["header_row"]
        rows = {
            row: cells
            for (name, row), cells in self.workbooks[file["file_path"]].items()
            if name == sheet
        }
        columns = dict(layout["found"])
        headers = {
            name: col
            for col, text in reversed(rows[header_row].items())
            if (name := text.strip(WHITESPACE))
        }
        source = file | {
            "source_sheet": sheet,
            "source_header_row": header_row,
            "source_sha256": sha256(file["file_bytes"]),
        }
        data_rows = [cells for row, cells in sorted(rows.items()) if row > header_row]
        rows_with_code = [
            cells
            for cells in data_rows
            if cells.get(columns["psgc_code"], "").strip(WHITESPACE)
        ]
        for row_number, cells in enumerate(rows_with_code, start=header_row + 2):
            row = {
                field: cells.get(columns.get(field), "").strip(WHITESPACE)
                for field in REGISTER_HEADERS.fields
            }
            legacy_code = row["correspondence_code"]
            yield source | row | {
                "source_row_number": row_number,
                "psgc_code": row["psgc_code"].removesuffix(".0").rjust(10, "0"),
                "correspondence_code": (
                    legacy_code.removesuffix(".0").rjust(9, "0")
                    if legacy_code
                    else None
                ),
                "population_2024": cast_value(
                    "population_2024", row["population_2024"].replace(",", ""), "places"
                ),
                "source_record_json": {
                    text: cells.get(col, "") for text, col in headers.items()
                },
            }

    def population_response_audit(self) -> Iterator[dict]:
        for file in self._of_kind("population"):
            response = parse_json(file["file_bytes"])
            data = get_nested(response, "data")
            columns = get_nested(response, "columns")
            rows = data if length(data) else []
            rows = [
                row
                for row in rows
                if (length(get_nested(row, "key")), length(get_nested(row, "values")))
                == (2, 1)
            ]
            codes = [
                None if row["key"][0] is None else as_text(row["key"][0]).rjust(10, "0")
                for row in rows
            ]
            count_strings = [
                (as_text(row["values"][0]) or "").replace(",", "").strip(" ")
                for row in rows
            ]
            counts = [
                int(text) for text in count_strings if re.fullmatch("[+-]?[0-9]+", text)
            ]
            counts = [count for count in counts if -(2**63) <= count < 2**63]
            failures = {
                "UNREADABLE": length(data) is None,
                "FEW_COLUMNS": (length(columns) or 0) < 3,
                "FEW_ROWS": (length(data) or 0)
                < (40_000 if file["table"] == "release_files" else 1),
                "BAD_ROW": len(rows) != length(data),
                "BAD_CODE": not all(map(is_code, codes)),
                "DUPLICATE_CODE": len(set(codes)) < len(codes),
                "BAD_VALUE": len(counts) < len(rows),
                "NEGATIVE_VALUE": min(counts, default=0) < 0,
            }
            parsed_rows = list(zip(rows, codes, counts))
            yield file | {
                "row_count": length(data),
                "verdict": first_failure_label(failures),
                "rows": parsed_rows,
            }

    def bronze_population_load(self) -> Iterator[dict]:
        for file in self.population_response_audit():
            source = file | {
                "population_year": 2024,
                "source_sha256": sha256(file["file_bytes"]),
            }
            for row, code, count in file["rows"] if file["verdict"] == "PASS" else ():
                values = {
                    "psgc_code": code,
                    "parameter_code": as_text(row["key"][1]),
                    "population": count,
                }
                yield source | values | {"source_record_json": as_json(row)}

    def boundary_files_audit(self) -> Iterator[dict]:
        for file in filter(is_source, self._of_kind("boundaries")):
            document = parse_json(file["file_bytes"])
            n_declared = get_nested(document, "metadata", "feature_count")
            n_parsed = length(get_nested(document, "features"))
            required_metadata = [
                get_nested(document, "metadata", key)
                for key in ("psgc_type", "psgc_version")
            ]
            n_declared = n_declared if type(n_declared) is int else None
            failures = {
                "UNREADABLE": not isinstance(document, dict),
                "WRONG_TYPE": get_nested(document, "type") != "FeatureCollection",
                "NO_METADATA": None in required_metadata or "" in required_metadata,
                "COUNT_MISMATCH": n_declared is None or n_declared != n_parsed,
            }
            counts = {"declared_features": n_declared, "parsed_features": n_parsed}
            yield file | counts | {
                "verdict": first_failure_label(failures),
                "document": document,
            }

    def bronze_boundaries_load(self) -> Iterator[dict]:
        rows, rejected_folders = [], set()
        for file in self.boundary_files_audit():
            if file["verdict"] != "PASS":
                rejected_folders.add(file["folder"])
                continue
            metadata = file["document"]["metadata"]
            for position, feature in enumerate(file["document"]["features"]):
                code = as_text(get_nested(feature, "properties", "psgc_code"))
                level = get_nested(feature, "properties", "psgc_type")
                row = {
                    "position": position,
                    "source_feature_id": as_text(
                        get_nested(feature, "properties", "psgc_id")
                    ),
                    "psgc_code": code and code.rjust(10, "0"),
                    "administrative_level": as_text(
                        metadata["psgc_type"] if level is None else level
                    ),
                    "properties_json": as_json(get_nested(feature, "properties")),
                    "geometry_json": as_json(get_nested(feature, "geometry")),
                    "source_psgc_version": as_text(metadata["psgc_version"]),
                    "source_boundary_version": as_text(metadata.get("namria_version")),
                }
                rows.append(file | row)
                if not is_code(row["psgc_code"]) or row["geometry_json"] == "null":
                    rejected_folders.add(file["folder"])
        return (row for row in rows if row["folder"] not in rejected_folders)

    def override_csv_load(self) -> Iterator[dict]:
        columns = ["old_psgc_code", "current_psgc_code", "reason", "source_reference"]
        for file in self._of_kind("overrides"):
            records = list(
                filter(
                    None,
                    csv.reader(
                        io.StringIO(file["file_bytes"].decode("utf-8-sig"), newline="")
                    ),
                )
            )
            records_with_code = [
                record for record in records[1:] if record[0].strip(" ")
            ]
            file_status = {
                "file_accepted": len({record[0] for record in records_with_code})
                == len(records_with_code)
            }
            for record in records_with_code:
                yield file | file_status | {
                    name: text or None for name, text in zip(columns, record + [""] * 3)
                }


def first_failure_label(failures: dict[str, object]) -> str:
    return next((label for label, failed in failures.items() if failed), "PASS")


def pagination(page: dict) -> object:
    return get_nested(page["document"], "data", "pagination")


def has_consecutive_pages(last_page: int | None, pages: list[dict]) -> bool:
    return len(pages) == last_page and sorted(
        page["page_number"] for page in pages
    ) == list(range(1, last_page + 1))


def length(value: object) -> int | None:
    return len(value) if isinstance(value, list) else None


def is_code(text: str | None) -> bool:
    return bool(re.fullmatch("[0-9]{10}", text or ""))


def read_workbook(content: bytes) -> dict | None:
    def extract_text(element: ElementTree.Element) -> str:
        return "".join(run.text or "" for run in element.iterfind(".//{*}t"))

    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
        shared_strings = [
            extract_text(element) for element in parts.get("xl/sharedStrings.xml", ())
        ]
        rel_targets = {
            rel.get("Id"): rel.get("Target")
            for rel in parts["xl/_rels/workbook.xml.rels"]
        }
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
        return None
    rows = defaultdict(dict)
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        rel_id = next(value for key, value in sheet.items() if key.endswith("}id"))
        for row in parts["xl/" + rel_targets[rel_id].removeprefix("/xl/")].iterfind(
            ".//{*}row"
        ):
            column = -1
            for cell in row:
                column = (
                    ord(cell.get("r")[0]) - ord("A") if cell.get("r") else column + 1
                )
                raw_value = cell.findtext("{*}v")
                if text := (
                    shared_strings[int(raw_value)]
                    if cell.get("t") == "s"
                    else raw_value or extract_text(cell)
                ):
                    rows[sheet.get("name"), int(row.get("r")) - 1][column] = text
    return rows
