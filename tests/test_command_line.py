"""Tests for running jobs from the command line."""

import pytest
from pyspark.errors import AnalysisException

from tallyweir import __main__ as command_line
from tallyweir.jobs import JOBS
from tests.support import assert_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    return lambda *args: command_line.main([str(arg) for arg in args])


def test_help_lists_every_job(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_options_are_passed_to_job(run, awkward_dir, capsys):
    run("lateness_profile", awkward_dir, "--limits", 12345, 67890)
    stdout = capsys.readouterr().out
    assert "12345|" in stdout and "67890|" in stdout and "86400|" not in stdout


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_output_round_trips(spark, run, given_dir, tmp_path, file_format):
    run(
        "user_sessions",
        given_dir,
        "--output",
        tmp_path / "out",
        "--format",
        file_format,
    )
    expected = JOBS["user_sessions"](spark, given_dir)
    actual = spark.read.load(
        str(tmp_path / "out"), file_format, expected.schema, header=True
    )
    # CSV readers do not distinguish empty strings from nulls.
    assert_rows(actual.fillna(""), expected.fillna("").collect())


def test_existing_output_directory_is_not_overwritten(run, given_dir, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("pricing_summary", given_dir, "--output", tmp_path)
    assert (tmp_path / "keep.txt").read_text() == "mine"
