"""Tests for the command-line interface."""

from datetime import timedelta

import pytest

from dataproof import cli
from dataproof.plans.registry import all_jobs
from tests.support import at


def test_options_map_to_job_parameters():
    arguments = (
        "freshness_deadline data --window 2h --as-of 2024-01-02T03:04 --asset-keys a b"
    )
    assert vars(cli.build_parser().parse_args(arguments.split())) == {
        "job": "freshness_deadline",
        "data_dir": "data",
        "window": timedelta(hours=2),
        "as_of": at("2024-01-02 03:04"),
        "asset_keys": ["a", "b"],
    }


def test_help_shows_docstring_for_every_job(capsys):
    parser = cli.build_parser()
    for name, job in all_jobs().items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_save_as_writes_result_to_parquet(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "check_not_null",
            awkward_dir,
            "--table",
            "courses",
            "--save-as",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 5
