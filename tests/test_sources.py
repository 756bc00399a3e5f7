"""Tests for raw file sources and their formats. All input files are synthetic."""

import json
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, manifests, collect_rows
from tests.samples import (
    NOON,
    component,
    make_contract,
    make_contract_page,
    make_flood_page,
    layer_metadata,
    make_map_file,
    make_workbook,
)
from worksledger.errors import MissingInputError
from worksledger.plans import layers
from worksledger.plans.audits.manifests import build_batch_manifests, file_manifest
from worksledger.plans.audits.pages import page_envelope_audit
from worksledger.plans.audits.workbooks import (
    publication_workbook_choice,
    workbook_cell_scan,
)
from worksledger.plans.bronze.feeds import prepare_components, prepare_contracts
from worksledger.plans.bronze.files import prepare_boundaries, prepare_places
from worksledger.rules import Rules
from worksledger.run import Run
from worksledger.settings import json_parsing_conf
from worksledger.sources import files as file_source
from worksledger.sources.files import write_files
from worksledger.sources.json_lists import split_json_list
from worksledger.sources.landing import FolderLanding, open_landing, restore_files
from worksledger.streaming.pages import QUARANTINED_PAGES, stream_page_ingest


def write_landing_files(root, files):
    for path, content in files.items():
        Path(root, path).parent.mkdir(parents=True, exist_ok=True)
        Path(root, path).write_bytes(content)
    return str(root)


def test_packed_landing_round_trips_through_restored_files(spark, tables, tmp_path):
    packed = open_landing(spark, tables)
    restore_files(packed, tmp_path / "loose")
    restored = open_landing(spark, tmp_path / "loose")
    assert isinstance(restored, FolderLanding)
    assert_same_rows(restored.files().drop("modified_at"), collect_rows(packed.files()))
    assert_same_rows(
        restored.pages("contracts").drop("landed_at"),
        collect_rows(packed.pages("contracts")),
    )
    assert_same_rows(restored.batches("flood"), collect_rows(packed.batches("flood")))
    with pytest.raises(ValueError, match="exists already"):
        restore_files(packed, tmp_path / "loose")


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="not a path inside"):
        write_files(
            spark.sql("select 'a/../../b' file_path, binary('') file_bytes"),
            str(tmp_path),
        )


def test_file_manifest_raises_on_missing_root_or_no_source_files(spark, tmp_path):
    with pytest.raises(MissingInputError, match="doesn't exist"):
        file_manifest(spark, str(tmp_path / "nowhere"))
    ignored_files = {
        "release_files/places/q2/~$lock.xlsx": b"",
        "release_files/places/a.txt": b"",
    }
    with pytest.raises(MissingInputError, match="no source file"):
        file_manifest(spark, write_landing_files(tmp_path, ignored_files))


def test_workbook_scan_parses_cell_types_and_rejects_truncated_file(
    spark, tmp_path, warehouse
):
    shared_strings = "<si><t>007</t></si><si><r><t>R&amp;</t></r><r><t xml:space='preserve'>D </t></r><rPh><t>x</t></rPh></si>"
    rows_xml = """
        <row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c/><c><v>1.50</v></c></row>
        <row><c t="inlineStr"><is><t>NA</t></is></c><c t="inlineStr"><is><t/></is></c></row>
        <row><c r="AB9" t="str"><f>A1</f><v>computed</v></c></row>"""
    files = {
        "good.xlsx": make_workbook({"Tab": rows_xml}, shared_strings),
        "cut.xlsx": make_workbook({"Tab": rows_xml}, shared_strings)[:300],
    }
    root = write_landing_files(
        tmp_path / "landing",
        {
            f"extract_files/places/town/{name}": content
            for name, content in files.items()
        },
    )
    cells_df = workbook_cell_scan(spark, root, warehouse.root).select(
        "row_index", "column_index", "cell_text"
    )
    assert sorted(cells_df.collect()) == [
        (2, 1, "007"),
        (2, 2, "R&D "),
        (2, 4, "1.50"),
        (3, 0, "NA"),
        (8, 27, "computed"),
    ]
    assert [row.delivery for row in warehouse.read(layers.REJECTIONS).collect()] == [
        "places/town/cut.xlsx"
    ]


def test_selects_workbook_by_exact_name(spark, tmp_path):
    header = ["10-digit PSGC", "Name", "Geographic Level"]
    workbook = make_workbook(
        {"Register": [["A note"], header, ["0900000000", "South", "Reg"]]}
    )
    root = write_landing_files(
        tmp_path,
        {
            "release_files/places/Publication.xlsx": b"",
            "release_files/places/corrected.xlsx": workbook,
        },
    )
    assert (
        publication_workbook_choice(spark, root, "corrected.xlsx").first().file_path
        == "places/corrected.xlsx"
    )
    [row] = prepare_places(
        open_landing(spark, root), Run(), Rules(workbook_name="corrected.xlsx")
    ).rows.collect()
    assert (
        row.psgc_code,
        row.old_name,
        row.source_header_row,
        row.source_row_number,
    ) == ("0900000000", "", 1, 3)


def test_sample_mode_ignores_invalid_pages_beyond_page_limit(spark, tmp_path):
    batch_json = json.dumps(
        {"run_mode": "full", "page_size": 2, "started_at": NOON.isoformat()}
    )
    files = {
        "long/batch.json": batch_json,
        **{
            f"long/page_{n}.json": make_contract_page(
                [make_contract(f"{n}a"), make_contract(f"{n}b")], n, total=6
            )
            for n in (1, 2)
        },
        "long/page_3.json": "<html>",
        "short/batch.json": batch_json,
        "short/page_1.json": make_contract_page([make_contract("only")], total=1),
    }
    landing = open_landing(
        spark,
        write_landing_files(
            tmp_path,
            {f"contracts/{path}": text.encode() for path, text in files.items()},
        ),
    )
    contracts_df = prepare_contracts(landing, Run("sample", sample_pages=2)).rows
    assert sorted(row.contract_id for row in contracts_df.collect()) == [
        "1a",
        "1b",
        "2a",
        "2b",
        "only",
    ]


def test_raw_page_files_are_ingested_incrementally(spark, tmp_path, warehouse):
    for page in (1, 2):
        body = make_contract_page([make_contract(f"C{page}")], page).encode()
        files = {
            f"contracts/run 1/page_0000{page}.json": body,
            "contracts/run 1/page_00009.json": b"",
        }
        root = write_landing_files(tmp_path / "landing", files)
        ingested_df = stream_page_ingest(spark, root, warehouse.root).select(
            "run_id", "page_number", "contract_id"
        )
        assert (
            sorted(ingested_df.collect())
            == [("run 1", 1, "C1"), ("run 1", 2, "C2")][:page]
        )
        assert warehouse.read(QUARANTINED_PAGES).select(
            "page_number", "reason"
        ).collect() == [(9, "EMPTY_BODY")]


def test_file_listing_is_cached_and_partitioned_by_size(spark, tmp_path, monkeypatch):
    landing = open_landing(
        spark,
        write_landing_files(
            tmp_path, {f"contracts/a/page_{n}.json": b" " * 1000 for n in range(20)}
        ),
    )
    monkeypatch.setattr(
        file_source, "BYTES_PER_TASK", (1000 + file_source.OPENING_BYTES) // 8
    )
    assert landing.pages("contracts").rdd.getNumPartitions() == max(
        160, spark.sparkContext.defaultParallelism
    )
    monkeypatch.undo()
    write_landing_files(tmp_path, {"contracts/a/page_20.json": b""})
    assert landing.pages("contracts").count() == 20


def test_writes_one_page_ordered_manifest_per_batch_of_any_size(
    spark, warehouse, tmp_path, many_partitions
):
    runs_df = spark.sql(
        "select * from values ('long', 12000), ('short', 2) as runs(run_id, last)"
    )
    batches_df = runs_df.selectExpr(
        "*",
        "'flood' source_kind",
        "'full' run_mode",
        "90 source_total",
        "'' field_hash",
    )
    page_metadata_df = runs_df.selectExpr(
        "*", "explode(sequence(last, 0)) page_number"
    ).selectExpr(
        "*",
        "string(page_number) source_file",
        "'' sha256",
        "1 record_count",
        "now() landed_at",
    )
    warehouse.write_manifests(
        "flood", "all", build_batch_manifests(batches_df, page_metadata_df)
    )
    long_manifest, short_manifest = manifests(tmp_path / "warehouse", "flood")
    for manifest, page_count in ((long_manifest, 12_001), (short_manifest, 3)):
        assert manifest["records_received"] == manifest["page_count"] == page_count
        assert [entry["page_number"] for entry in manifest["entries"]] == list(
            range(page_count)
        )


def test_preserves_raw_record_json_and_numeric_id_formatting(spark, tmp_path):
    def dump_with_raw_numbers(value):
        return json.dumps(value).replace('"<', "").replace('>"', "")

    records = [
        make_contract("<24.10>", budget="<1e999>"),
        make_contract("<24.1>", description="<7.0>"),
    ]
    features = [
        component(1, ContractID="<24.10>", ABC="<1e999>"),
        component(2, {"coordinates": ["<1.50>", 2]}),
    ]
    batch_json = json.dumps(
        {
            "run_mode": "full",
            "page_size": 2,
            "source_total": 2,
            "started_at": NOON.isoformat(),
        }
    )
    files = {
        "contracts/a/batch.json": batch_json,
        "contracts/a/page_1.json": dump_with_raw_numbers(
            json.loads(make_contract_page(records))
        ),
        "flood/b/batch.json": batch_json,
        "flood/b/layer_metadata.json": layer_metadata(),
        "flood/b/page_1.geojson": dump_with_raw_numbers(
            json.loads(make_flood_page(features))
        ),
    }
    landing = open_landing(
        spark,
        write_landing_files(
            tmp_path, {path: text.encode() for path, text in files.items()}
        ),
    )
    first, second = sorted(prepare_contracts(landing, Run()).rows.collect())
    assert (first.contract_id, second.contract_id, second.description) == (
        "24.10",
        "24.1",
        "7.0",
    )
    assert [first.source_record_json, second.source_record_json] == list(
        map(dump_with_raw_numbers, records)
    )
    first, second = sorted(prepare_components(landing, Run()).rows.collect())
    assert (first.contract_id, first.source_record_json) == (
        "24.10",
        dump_with_raw_numbers(features[0]["properties"]),
    )
    assert second.geometry_json == '{"coordinates": [1.50, 2]}'


def test_split_json_list_requires_strict_json(spark):
    expected = {
        '{"a":{"b":[ 1.0 ,{"]":"\\""} ]},"c":[2]}': (
            '{"a":{"b":[ ]},"c":[2]}',
            [["1.0"], ['{"]":"\\""}']],
        ),
        ' {"a":{"b":[1],"b":[]}}\n': (' {"a":{"b":[1],"b":[]}}\n', []),
        '{"a":{"b":[1]},"a":[2]}': ('{"a":{"b":[1]},"a":[2]}', None),
    }
    invalid_inputs = [None, "", "{} {}", "{1:2}", '{"a" 1}', '{"a":{}']
    invalid_inputs += [
        '{"a":{"b":[%s]}}' % elements for elements in ("1,", "NaN", "01", "1 2")
    ]
    expected |= dict.fromkeys([*invalid_inputs, "[" * 100_000], (None, None))
    input_df = spark.createDataFrame(
        [(text,) for text in expected], "text string"
    ).coalesce(1)
    assert (
        dict(input_df.select("text", split_json_list("text", "$.a.b")).collect())
        == expected
    )


def test_json_parsing_conf_temporarily_limits_arrow_batch_size(spark):
    @F.arrow_udf("long")
    def batch_bytes(bodies: pa.Array) -> pa.Array:
        return pa.repeat(bodies.nbytes, len(bodies))

    pages_df = spark.range(0, 300, 1, 1).select(
        F.rpad(F.col("id").cast("string"), 100_000, " ").alias("body")
    )
    with json_parsing_conf(spark):
        sizes = [size for (size,) in pages_df.select(batch_bytes("body")).collect()]
    assert len(sizes) == 300 and max(sizes) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_split_json_list_bounds_arrow_memory_usage(spark, monkeypatch):
    captured_udfs = []
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda schema: lambda func: captured_udfs.append(func) or F.isnull,
    )
    split_json_list("body", "$.features", ["properties"])
    payloads = [f"{page:04} {'x' * 5_000}" for page in range(4_001)]
    bodies = pa.array(
        [
            json.dumps({"features": [{"properties": payload}]}).encode()
            for payload in payloads
        ]
    )
    baseline_bytes = pa.total_allocated_bytes()
    actual = []
    for batch in captured_udfs[0](iter([bodies])):
        assert pa.total_allocated_bytes() - baseline_bytes < bodies.nbytes / 4
        actual += batch.field("elements").to_pylist()
    assert actual == [[[json.dumps(payload)]] for payload in payloads]


def test_split_json_list_keeps_rows_aligned_across_page_sizes(spark):
    payloads = [
        json.dumps(f"{page} {'x' * size}")
        for page, size in enumerate([0, 600_000, 9, 5_000_000, 300_000] * 3)
    ]
    pages_df = spark.createDataFrame(
        [(payload, '{"a":[%s]}' % payload) for payload in payloads],
        "note string, body string",
    )
    with json_parsing_conf(spark):
        actual = (
            pages_df.coalesce(1)
            .select("note", split_json_list("body", "$.a")["elements"])
            .collect()
        )
    assert actual == [(payload, [[payload]]) for payload in payloads]


def test_loads_geojson_file_exceeding_variant_size_limit(spark, tmp_path):
    feature = {
        "properties": {"psgc_code": "1", "note": "x" * 1_000_000},
        "geometry": {"type": "Polygon"},
    }
    root = write_landing_files(
        tmp_path,
        {
            "release_files/boundaries/national/villages.json": make_map_file(
                *[feature] * 136
            )
        },
    )
    load = prepare_boundaries(open_landing(spark, root), Run())
    assert load.verdicts.select("verdict", "records").collect() == [("PASS", 136)]
    assert load.rows.count() == 136


def test_parsing_keeps_last_duplicate_key_and_restores_session_conf(spark, tmp_path):
    root = write_landing_files(
        tmp_path, {"contracts/a/page_1.json": b'{"data": 1, "data": {"data": []}}'}
    )
    assert page_envelope_audit(spark, root).first().verdict == "OK"
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys", None) is None
