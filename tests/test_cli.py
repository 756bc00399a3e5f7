import json

import pytest

from worksledger.catalog import all_jobs
from worksledger.cli import main
from worksledger.rules import Rules


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_jobs())
    assert all(description.endswith(".") for _, description in lines)


def test_job_writes_parquet_output(spark, tables, tmp_path):
    assert (
        main(
            [
                "job",
                "contract_key_profile",
                "--data",
                tables,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_data_and_usage_errors_have_distinct_exit_codes(
    spark, tables, tmp_path, capsys
):
    assert main(["job", "file_manifest", "--data", str(tmp_path / "nowhere")]) == 1
    assert "stopped: the landing root" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="2"):
        main(["job", "top_contractors", "--data", tables, "--warehouse", str(tmp_path)])


def test_rules_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "rules.json").write_text(json.dumps({"town_levels": ["mun"]}))
    assert Rules.from_file(tmp_path / "rules.json") == Rules(town_levels=["mun"])
