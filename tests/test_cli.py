"""Tests for the command-line interface."""

import pytest

from settlekit import cli
from tests.builders import make_change, make_line, write_sources
from tests.oracle import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_options_to_job(spark, tmp_path, out):
    lines = [make_line(1, "10.40"), make_line(2, day="2025-03-16")]
    source_dir = write_sources(
        tmp_path, transactions_batch_1=[make_change(1)], settlement_rows=lines
    )
    options = ["--reference-date", "2025-03-15", "--tolerance", "0.50", "--save", out]
    assert (
        cli.main(["reconcile_day_open_items", "--source-dir", source_dir, *options])
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(out), "category") == [("MATCHED",)]


def test_failed_job_prints_error_and_exits_nonzero(tmp_path, capsys):
    assert cli.main(["load_runs", "--source-dir", str(tmp_path)]) == 1
    assert "missing source" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.discover_jobs())
