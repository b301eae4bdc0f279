"""Tests for running the corpus jobs from the command line."""

import pytest

from tallyweir.__main__ import main
from tallyweir.llm.__main__ import JOBS


@pytest.mark.parametrize(
    ("arguments", "promise"),
    [
        (["chat_windows", "--budget", "900", "--history", "0"], "n_tokens <= 900"),
        (["packed_sequences", "--capacity", "512"], "length(ids) <= 4 * 512"),
        (["document_fingerprints"], "length(fingerprint) = 512"),
    ],
)
def test_job_applies_cli_options_and_writes_output(
    spark, given_dir, tmp_path, monkeypatch, arguments, promise
):
    monkeypatch.setattr("tallyweir.__main__.build_session", lambda: spark)
    main([*arguments, given_dir, "--output", str(tmp_path / "result")], JOBS)
    assert (
        spark.read.parquet(str(tmp_path / "result"))
        .selectExpr(f"every({promise})")
        .first()[0]
    )
