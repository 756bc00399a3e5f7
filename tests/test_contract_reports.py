"""Tests for shuffle behaviour and edge-case handling in the reports on current contracts.

All contracts and contractors here are synthetic.
"""

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import NOON
from tests.test_plans import get_executed_plan
from worksledger.plans.monitoring.feeds import cross_source_disagreements
from worksledger.plans.spending.by_contractor import top_contractors
from worksledger.plans.spending.over_time import AS_OF, contractor_peak_load, peak_loads
from worksledger.sources.tables import SCHEMAS, table_path

EARLIER = NOON - timedelta(days=1)


@pytest.fixture
def store(spark, tmp_path):
    """Provide a function that writes both feeds and returns the data directory. Omitted fields are null."""

    def write_feeds(records=(), components=()):
        for name, rows in (
            ("contract_records", records),
            ("flood_components", components),
        ):
            rows_with_metadata = [
                {"load_ts": NOON, "run_id": "run"} | row for row in rows
            ]
            spark.createDataFrame(rows_with_metadata, SCHEMAS[name]).write.parquet(
                table_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_feeds


def record(record_id, contract_id, contractor, **fields):
    return {
        "record_id": record_id,
        "contract_id": contract_id,
        "contractor": contractor,
        **fields,
    }


def component(object_id, contract_id, contractor, **fields):
    return {
        "object_id": object_id,
        "contract_id": contract_id,
        "contractor": contractor,
        **fields,
    }


def count_shuffled_rows(node):
    """Return the total shuffle records written by a completed, non-adaptive plan."""
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    records_written = metric.get().value() if metric.isDefined() else 0
    return records_written + sum(
        count_shuffled_rows(children.apply(index)) for index in range(children.size())
    )


def test_disagreements_reduce_each_feed_map_side_and_shuffle_it_once(
    spark, store, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data_dir = store([record(1, "A", "Ash")], [component(1, "A", "Elm")])
    plan = get_executed_plan(cross_source_disagreements(spark, data_dir), configure)
    assert re.findall("Exchange|Partial", plan) == ["Exchange", "Partial"] * 2


def test_disagreements_with_nulls_duplicates_and_blank_ids(spark, store):
    records = [
        record(1, "late", "Ash", infra_year=2024),
        record(2, "late", "Elm", load_ts=EARLIER),
        record(3, "tied", "Elm"),
        record(4, "tied", " ash\t co ", deo=" ", start_date=date(2024, 1, 2)),
        record(5, "emptied", "Ash"),
        record(6, "emptied", None),
        record(7, "CASE", "Ash"),
        record(8, None, "Ash"),
        record(9, " ", "Ash"),
    ]
    components = [
        component(2, "late", "Ash", infra_year=2024),
        component(1, "late", "elm", infra_year=2023),
        component(3, "tied", "ASH CO", deo="North", start_date=date(2024, 2, 1)),
        component(4, "emptied", "Elm"),
        component(5, "case", "Elm"),
        component(6, None, "Elm"),
        component(7, " ", "Elm"),
    ]
    assert sorted(
        cross_source_disagreements(spark, store(records * 2, components * 2)).collect()
    ) == [
        ("late", "contractor", 1, "ASH", "ELM"),
        ("late", "infra_year", 1, "2024", "2023"),
        ("tied", "start_date", 3, "2024-01-02", "2024-02-01"),
    ]


def test_peak_loads_shuffle_small_contractors_once_and_preaggregate_hot_key_by_day(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    contracts_df = spark.range(0, 3000, 1, 4).selectExpr(
        "if(id % 3 = 0, 'LARGE', string(id % 1000)) contractor",
        "date_add(date '2024-01-01', int(id % 7)) start_date",
        "date_add(date '2024-03-01', int(id % 7)) completion_date",
        "'Completed' status",
        "cast(1 as decimal(18,2)) reported_budget",
    )
    loads_df = peak_loads(contracts_df)
    assert ("LARGE", 1000, 1000, date(2024, 1, 7), 1000) in loads_df.collect()
    assert (
        2000
        <= count_shuffled_rows(loads_df._jdf.queryExecution().executedPlan())
        < 2200
    )


# With one partition only the largest contractor counts as a hot key; with many, every contractor does.
@pytest.mark.parametrize("partitions", [1, 16])
def test_peak_loads_with_nulls_duplicates_and_edge_case_date_ranges(
    spark, store, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    jan_1, jan_2, jan_3, jan_4 = (date(2024, 1, day) for day in range(1, 5))
    periods = [
        ("Ash", jan_1, jan_2, "1.25", None),
        (" ash\t", jan_2, jan_2, None, None),
        ("ASH", jan_3, jan_4, "10", None),
        ("ASH", jan_3, jan_3, "20", None),
        ("Elm", jan_1, None, "5", "On-Going"),
        ("Elm", AS_OF, date.max, "-7", None),
        ("Elm", jan_1, None, "100", "Completed"),
        ("Elm", jan_2, jan_1, "100", None),
        ("Elm", None, jan_1, "100", None),
        ("Yew", date(1500, 1, 1), jan_1, "3", None),
        (" ", jan_1, jan_2, "1", None),
        (None, jan_1, jan_2, "1", None),
        *[("Oak", jan_1, jan_1, None, None)] * 20,
    ]
    fields = ("start_date", "completion_date", "reported_budget", "status")
    records = [
        record(
            index,
            f"C{index}",
            contractor,
            **dict(zip(fields, (start, end, budget and Decimal(budget), status))),
        )
        for index, (contractor, start, end, budget, status) in enumerate(periods)
    ]
    active_period = {"start_date": jan_1, "completion_date": jan_4}
    records += [
        record(100, "C0", "Fir", load_ts=EARLIER, **active_period),
        record(101, None, "Fir", **active_period),
    ]
    assert sorted(contractor_peak_load(spark, store(records * 2)).collect()) == [
        ("ASH", 4, 2, jan_2, Decimal("1.25")),
        ("ELM", 2, 2, AS_OF, -2),
        ("OAK", 20, 20, jan_1, 0),
        ("YEW", 1, 1, date(1500, 1, 1), 3),
    ]


def test_top_contractors_scans_contracts_once(spark, store, configure, monkeypatch):
    data_dir = store(
        [
            record(
                1,
                "A",
                "Ash",
                reported_budget=Decimal(1),
                reported_region="North",
                infra_year=2024,
            )
        ]
    )
    written_dfs = []
    write_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or write_parquet(self, path),
    )
    top_contractors_df = top_contractors(spark, data_dir)
    plans = "".join(
        get_executed_plan(df, configure) for df in (*written_dfs, top_contractors_df)
    )
    assert plans.count("contract_records.parquet") == 1
    assert re.search(r"WindowGroupLimit \[reported_region.*, 10, Partial", plans)


def test_top_contractors_with_nulls_duplicates_and_ties(spark, store):
    awards = [
        *[(f"Firm {letter}", "10", "North", 2024) for letter in "KJIHGFEDCBA"],
        ("Yew", "40", "North", 2024),
        (" yew\t", "50", "North", 2024),
        ("Elm", "0.01", "north", 2024),
        ("Elm", "7", "", 2024),
        *[("Yew", budget, "North", 2024) for budget in (None, "0", "-5")],
        *[(contractor, "1000", "North", 2024) for contractor in (None, " ")],
        ("Yew", "1000", None, 2024),
        ("Yew", "1000", "North", None),
    ]
    fields = ("reported_budget", "reported_region", "infra_year")
    records = [
        record(
            index,
            f"C{index}",
            contractor,
            **dict(zip(fields, (budget and Decimal(budget), region, year))),
        )
        for index, (contractor, budget, region, year) in enumerate(awards)
    ]
    records += [
        records[0] | {"record_id": 100, "contractor": "Fir", "load_ts": EARLIER},
        records[0] | {"record_id": 101, "contract_id": None},
    ]
    assert sorted(top_contractors(spark, store(records * 2)).collect()) == [
        ("", 2024, 1, "ELM", 1, 7, 1.0),
        ("North", 2024, 1, "YEW", 2, 90, 0.45),
        *[
            ("North", 2024, rank, f"FIRM {letter}", 1, 10, 0.05)
            for rank, letter in enumerate("ABCDEFGHI", 2)
        ],
        ("north", 2024, 1, "ELM", 1, Decimal("0.01"), 1.0),
    ]


@pytest.mark.parametrize(
    "report", [cross_source_disagreements, contractor_peak_load, top_contractors]
)
def test_empty_feeds_produce_empty_report(spark, store, report):
    assert report(spark, store()).collect() == []
