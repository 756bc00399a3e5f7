"""Check that ordered operators match an in-memory sort of each group, regardless of partition boundaries."""

import random
import statistics
from itertools import accumulate, groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from worksledger.operators.ordered import (
    consecutive_runs,
    exact_median,
    first_of_run,
    last_of_run,
    with_group_position,
    running_total,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, step int, value int"


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    values = {
        "hot": rng.choices([1, 2, None], weights=[20, 1, 1], k=900),
        "constant": [7] * 500,
        None: rng.choices(range(50), k=300),
        "lonely": [None],
        "pair": [1, 4],
    }
    return {key: list(enumerate(series)) for key, series in values.items()}


@pytest.fixture(scope="module")
def frame(spark, groups):
    rows = [(key, *row) for key, series in groups.items() for row in series]
    return spark.createDataFrame(random.Random(2).sample(rows, len(rows)), SCHEMA)


def test_group_positions_continue_across_partitions(frame, groups):
    expected = [
        {
            "key": key,
            "step": step,
            "value": value,
            "position": len(series) - step,
            "group_size": len(series),
        }
        for key, series in groups.items()
        for step, value in series
    ]
    assert_same_rows(with_group_position(frame, ["key"], [F.desc("step")]), expected)


def test_running_totals_continue_across_partitions(frame, groups):
    expected = []
    for key, series in groups.items():
        totals = list(accumulate(value or 0 for _, value in series))
        expected += [
            {
                "key": key,
                "step": step,
                "value": value,
                "running_total": totals[step],
                "group_total": totals[-1],
            }
            for step, value in series
        ]
    assert_same_rows(running_total(frame, ["key"], ["step"], "value"), expected)


def test_median_is_exact_and_skips_nulls(frame, groups):
    non_null_values = {
        key: [value for _, value in series if value is not None]
        for key, series in groups.items()
    }
    expected = [
        {
            "key": key,
            "median": float(statistics.median(values)),
            "group_size": len(values),
        }
        for key, values in non_null_values.items()
        if values
    ]
    assert_same_rows(exact_median(frame, ["key"], "value"), expected)


@pytest.mark.parametrize("max_window_rows", [1, 700, 10_000])
def test_consecutive_runs_are_independent_of_partitioning(
    frame, groups, max_window_rows
):
    expected = []
    for key, series in groups.items():
        for run_number, (value, rows) in enumerate(
            groupby(series, itemgetter(1)), start=1
        ):
            steps = [step for step, _ in rows]
            next_start = steps[-1] + 1 if steps[-1] + 1 < len(series) else None
            bounds = {"first": steps[0], "last": steps[-1], "next_start": next_start}
            expected.append(
                {
                    "key": key,
                    "run_number": run_number,
                    "value": value,
                    "run_rows": len(steps),
                }
                | bounds
            )
    bounds = [first_of_run("step").alias("first"), last_of_run("step").alias("last")]
    runs_df = consecutive_runs(
        frame.union(frame), ["key"], ["step"], ["value"], bounds, max_window_rows
    )
    assert_same_rows(runs_df, expected)


def test_empty_input_returns_empty_output(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert with_group_position(empty_df, ["key"], ["step"]).isEmpty()
    assert consecutive_runs(empty_df, ["key"], ["step"], ["value"]).isEmpty()
