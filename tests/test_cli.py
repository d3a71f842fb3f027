"""Test the command-line interface."""

import pytest

from riskloom import cli
from riskloom.catalogue import discover_jobs
from riskloom.sources.outputs import OutputFolder


@pytest.fixture(autouse=True)
def running_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_job_accepts_options_and_writes_result(spark, small, tmp_path, capsys):
    cli.main(
        [
            "sample_n",
            "--data",
            small,
            "--output",
            str(tmp_path),
            "--count",
            "3",
            "--quiet",
        ]
    )
    assert OutputFolder(spark, tmp_path).read("results/sample_n").count() == 6
    assert "draw_no" in capsys.readouterr().out


def test_accepts_individual_input_paths(small, tmp_path):
    inputs = [
        f"--input={name}={small}/{name}.parquet"
        for name in ("card_payments", "saved_trees")
    ]
    options = [f"--output={tmp_path}", "--files-per-batch=1", "--quiet"]
    cli.main(["stream_score_cards", *inputs, *options])
    assert (tmp_path / "streams" / "card_scores" / "checkpoint").exists()


def test_missing_input_exits_with_clear_message(tmp_path):
    with pytest.raises(SystemExit, match="Input 'purchases' is absent"):
        cli.main(["duplicate_rows", "--data", str(tmp_path), "--quiet"])
