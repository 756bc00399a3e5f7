from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from worksledger.functions import casts, codes, documents, flags, numbers, text, times

NAN = float("nan")

TEXT_CASES = [
    (text.has_text, {None: False, "": False, "  ": False, "\t": True, " a": True}),
    (text.clean_text, {None: None, " ": None, " a b ": "a b"}),
    (
        text.normalize_name,
        {
            " las  piñas\tcity ": "LAS PIÑAS CITY",
            "\tspace": " SPACE",
            "straße": "STRASSE",
        },
    ),
    (text.comparable_text, {"\ta \r\n b\f": "A B", "\v": "", None: None}),
    (
        text.normalize_header,
        {
            " 10-digit\nPSGC ": "10 digit psgc",
            "Urban / Rural": "urban rural",
            "Claß?": "class",
        },
    ),
    (text.file_basename, {"a/b c/d%20.json": "d%20.json", "plain": "plain"}),
    (codes.pad_code, {"1": "0000000001", "12345678901": "12345678901", None: None}),
    (codes.normalize_code, {"130000000.0": "0130000000", "1.05": "0000001.05"}),
    (
        codes.is_valid_code,
        {"0130000000": True, "0130000000\n": False, "013000000x": False, None: False},
    ),
    (
        codes.parent_code,
        {
            "0102803001": "0102803000",
            "0102803000": "0102800000",
            "0102800000": "0100000000",
            "0100000005": "0100000000",
            "0100000000": "0000000000",
            "0000000000": None,
            "0102803": None,
        },
    ),
    (
        casts.to_money,
        {
            " 1.005 ": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1,200": None,
            "1e16": None,
            "": None,
        },
    ),
    (casts.to_int, {"7.0": 7, "-7.9": -7, "2147483648": None, "FY 2024": None}),
    (
        casts.to_double,
        {
            " 1e2": 100.0,
            "NaN": None,
            "Infinity": None,
            "1d": None,
            "1e999": None,
            "10.4°": None,
        },
    ),
    (
        casts.parse_grouped_int,
        {" 1,234 ": 1234, "1.0": None, "": None, str(2**63): None},
    ),
    (
        casts.parse_iso_date,
        {
            "2020-01-02T23:30:00-08:00": date(2020, 1, 2),
            "2021-02-29": None,
            "2020": None,
        },
    ),
    (
        casts.parse_us_date,
        {
            "02/29/2020 ": date(2020, 2, 29),
            "02/30/2020": None,
            "3/4/2020": None,
            "2020-03-04": None,
        },
    ),
    (
        lambda value: F.to_json(documents.parse_document(value)),
        {
            ' {"a": 1.50}\n': '{"a":1.5}',
            "null": "null",
            "{} {}": None,
            "1,2": None,
            "[1]]": None,
            "": None,
        },
    ),
    (
        lambda value: documents.json_type(documents.parse_document(value)),
        {
            '"1"': "string",
            "1": "number",
            "1e3": "number",
            "null": "null",
            "true": "boolean",
            "[]": "array",
            "x": None,
        },
    ),
]


def evaluate(spark, expression, rows, schema):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema)
        .coalesce(1)
        .select(expression)
        .collect()
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("function", "cases"), TEXT_CASES)
def test_string_function_returns_expected_values(
    spark, configure, ansi, function, cases
):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(cases))).alias("value")
    )
    assert dict(input_df.select("value", function("value")).collect()) == cases


def test_amount_flags_differ_in_null_handling(spark):
    rows = [(0, 5), (5, 5), (6, 5), (None, 5), (1, None)]
    amount_flags = F.array(
        flags.flag_zero("paid"), flags.flag_exceeds("paid", "budget")
    )
    expected = [
        [True, False],
        [False, False],
        [False, True],
        [None, False],
        [False, False],
    ]
    assert evaluate(spark, amount_flags, rows, "paid int, budget int") == expected


def test_range_bounds_are_inclusive(spark):
    rows = [(0.0,), (100.0,), (-0.001,), (None,)]
    assert evaluate(
        spark, flags.flag_out_of_range("x", (0, 100)), rows, "x double"
    ) == [False, False, True, False]


def test_outside_country_flags_nan_but_not_null_coordinates(spark):
    rows = [(4.0, 127.0), (3.9, 120.0), (0.0, None), (NAN, 120.0)]
    actual = evaluate(
        spark, flags.flag_outside_country(), rows, "latitude double, longitude double"
    )
    assert actual == [False, True, False, True]


def test_division_helpers_are_exact_and_handle_zero(spark):
    rows = [(2**63 - 1, 2), (4, 2), (0, 2), (3, 0)]
    assert evaluate(
        spark, numbers.ceil_divide("a", F.col("b")), rows, "a long, b long"
    ) == [2**62, 2, None, None]
    assert evaluate(
        spark, numbers.failure_percentage("a", "b"), [(1, 8), (0, 0)], "a long, b long"
    ) == [12.5, 0.0]


def test_date_boundary_is_utc_midnight(spark):
    rows = [
        (datetime(2025, 12, 31, 23, 59, 59, 999999, UTC),),
        (datetime(1969, 12, 31, 23, 59, 59, 500000, UTC),),
    ]
    assert evaluate(spark, times.utc_date("at"), rows, "at timestamp") == [
        date(2025, 12, 31),
        date(1969, 12, 31),
    ]
