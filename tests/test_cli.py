"""Tests for the command-line interface."""

from datetime import date

import pytest

from shelfcast import cli
from shelfcast.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert JOBS.keys() <= set(capsys.readouterr().out.split())


def test_cli_options_set_schedule_fields(spark, tiny_shop, tmp_path):
    options = ["--train-from", "2017-12-11", "--horizons", "1", "--window-weeks", "1,2"]
    cli.main(
        ["schedule_coverage", tiny_shop, *options, "--save", str(tmp_path / "coverage")]
    )
    (train_row,) = (
        spark.read.parquet(str(tmp_path / "coverage"))
        .filter("phase = 'train'")
        .collect()
    )
    assert (train_row.anchor, train_row.sales_days) == (date(2017, 12, 11), 2)


def test_error_message_names_malformed_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["weekly_labels", "anywhere", "--weeks", "55"])
    assert "argument --weeks" in capsys.readouterr().err
