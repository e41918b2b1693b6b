"""Tests for the command-line interface."""

import pytest

from inkmill import cli
from inkmill.catalog import discover_jobs


def test_runs_job_with_options(spark, built, out, capsys):
    cli.main(
        [
            "fixed_size_batches",
            "--data-dir",
            built.path,
            "--batch-size",
            "5",
            "--result-dir",
            out.path("result"),
        ]
    )

    assert "batch_no" in capsys.readouterr().out
    assert out.read("result").selectExpr("max(slot)").first()[0] == 4


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--data-dir" in capsys.readouterr().out
