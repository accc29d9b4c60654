"""Tests for the command-line interface."""

import pytest

from tests.helpers import read_output_table, read_table_rows
from topicloom import cli


def test_runs_job_with_settings_and_saves_result(spark, odd_dir, tmp_path):
    cli.main(
        [
            "bool_filter",
            odd_dir,
            "--set",
            'query={"term": {"lang": "EN"}}',
            "--save",
            str(tmp_path / "result"),
        ]
    )
    n_matches = sum(
        row["lang"] == "EN" for row in read_table_rows(odd_dir, "store_docs")
    )
    assert read_output_table(spark, tmp_path, "result").count() == n_matches


@pytest.mark.parametrize(
    ("argv", "message"),
    [
        (["typed_fields", "data"], "invalid choice"),
        (["rank_terms", "data", "--set", "size=3"], "no setting 'size'"),
        (["stream_infer_topics", "inbox"], "model_dir"),
    ],
)
def test_reports_invalid_arguments_before_spark_starts(capsys, argv, message):
    with pytest.raises(SystemExit):
        cli.main(argv)
    assert message in capsys.readouterr().err
