import pytest

from tests.llm.corpora import row_multiset
from worksledger.llm.cli import JOBS, main
from worksledger.llm.queries import document_shards


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_job_writes_result_to_parquet(spark, corpus, tmp_path):
    main(["document_shards", "--data", corpus, "--output", str(tmp_path / "out")])
    assert row_multiset(spark.read.parquet(str(tmp_path / "out"))) == row_multiset(
        document_shards(spark, corpus)
    )
