"""Tests for the query plan properties that the operators rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import row_multiset
from worksledger.llm import corpus as lookups
from worksledger.llm import queries


@pytest.fixture
def steps_of(spark, corpus, configure, monkeypatch):
    """Return a function that runs a query and lists the plan nodes of its result and materialized intermediates."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dfs, write_parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: dfs.append(self._df) or write_parquet(self, path),
    )

    def get_plan_nodes(query):
        dfs.append(query(spark, corpus))
        plans = [
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
            for df in dfs
        ]
        return [node for plan in plans for node in plan.split("\n\n")]

    return get_plan_nodes


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.document_shards,
        queries.license_labels,
        queries.deduplicated_lines,
    ],
)
def test_query_uses_only_builtin_functions_and_does_not_shuffle_text(steps_of, query):
    for node in steps_of(query):
        assert not re.search(
            "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop|html#", node
        )
        assert not (
            re.search("(hash|range)partitioning", node)
            and "doc_id#" in node
            and re.search(r"\btext#", node)
        )


def test_shuffle_join_fallback_matches_broadcast_join(spark, corpus, steps_of):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(lookups, "LOOKUP_LIMIT_BYTES", -1)
        assert not any(
            "Broadcast" in node for node in steps_of(queries.deduplicated_lines)
        )
        shuffle_join_rows = row_multiset(queries.deduplicated_lines(spark, corpus))
    assert row_multiset(queries.deduplicated_lines(spark, corpus)) == shuffle_join_rows
