"""Tests for the CLI and job output locations."""

import os
import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest

from newstone import cli, session
from tests.support import article, at, rows


def test_job_accepts_options_and_dictionary_file(spark, inputs, tmp_path, output_dir):
    terms_path = tmp_path / "terms.jsonl"
    save_path = str(tmp_path / "saved")
    terms_path.write_text('{"label": "lira", "pattern": "lira"}\n')
    cli.main(
        [
            "gauge_backfill",
            "--data",
            inputs(news=[article("Lira", 2)] * 3),
            "--table",
            f"market_terms={terms_path}",
            "--days",
            "2024-01-03..2024-01-04",
            "--output-dir",
            output_dir,
            "--save",
            save_path,
        ]
    )
    history_df = spark.read.parquet(save_path)
    assert history_df.count() == 8
    assert rows(history_df.dropna(), "as_of", "gauge") == [(at("2024-01-03 07:00"), 2)]


def test_news_days_option_filters_input_by_date_range(spark, inputs, output_dir):
    input_dir = inputs(
        news=[article(tone=day, time=f"2024-01-0{day} 09:00") for day in (1, 2, 3, 4)]
    )
    date_range = "2024-01-02..2024-01-03"
    cli.main(
        [
            "company_hits",
            "--data",
            input_dir,
            "--news-days",
            date_range,
            "--save",
            output_dir,
        ]
    )
    assert rows(spark.read.parquet(output_dir), "tone") == [(2,), (3,)]


def test_help_lists_batch_and_streaming_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert len(cli.streaming_jobs()) == 8
    assert all(name in help_text for name in [*cli.batch_jobs(), *cli.streaming_jobs()])


@pytest.mark.parametrize(
    ("job", "option"),
    [("gauge_run", "--as-of"), ("financial_relevance_model", "--training-end")],
)
def test_date_options_are_required(capsys, job, option):
    with pytest.raises(SystemExit):
        cli.main([job, "--data", "in"])
    assert f"required: {option}" in capsys.readouterr().err


def test_streaming_gauge_requires_days_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["start_gauges", "--data", "in", "--inbox", "inbox", "--output-dir", "out"]
        )
    assert "required: --days" in capsys.readouterr().err


def test_output_defaults_to_configured_shared_directory():
    mock_spark = mock.Mock(**{"conf.get.return_value": "hdfs:///shared/"})
    assert session.resolve_output_folder(mock_spark, None).startswith(
        "hdfs:///shared/newstone-"
    )


def test_cluster_without_shared_directory_raises():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
            "sparkContext.master": "yarn",
        }
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)


def test_package_is_shipped_to_executors_when_not_installed(inputs, tmp_path):
    args = ["gauge_confidence_interval", "--data", inputs(news=[article(tone=2)] * 3)]
    root = str(Path(cli.__file__).parents[1])
    script = (
        f"import sys; sys.path.append({root!r}); from newstone import cli; cli.main()"
    )
    result = subprocess.run(
        [sys.executable, "-c", script, *args, "--master", "local[2]"],
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert "|2.0 " in result.stdout, result.stderr
