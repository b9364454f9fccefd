"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path
from unittest.mock import create_autospec

import pandas as pd
import pytest

import driftline
from driftline import cli
from driftline.catalog import JOBS
from driftline.streaming.arrivals import TriggerConfig


@pytest.mark.parametrize(
    "command", [[], ["baseline_report"], ["stream_forecast_errors"]]
)
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([*command, "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in command or JOBS)


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "baseline_report --rows 3 --no-include-current",
            {"rows": 3, "include_current": False},
        ),
        ("load_daily_closes --tickers A B", {"tickers": ["A", "B"], "end": None}),
        ("sentiment_backtest --cutoffs first last", {"cutoffs": ["first", "last"]}),
        (
            "stream_daily_closes --files-per-batch 5",
            {"pace": TriggerConfig(files_per_batch=5)},
        ),
    ],
)
def test_options_are_passed_to_job(monkeypatch, command, expected):
    job_name, *options = command.split()
    mock_job = create_autospec(JOBS[job_name])
    args = cli.build_parser().parse_args([job_name, "in", "out", *options])
    monkeypatch.setitem(JOBS, job_name, mock_job)
    cli.run("session", args)
    assert mock_job.call_args.args == ("session", "in", "out")
    assert {key: mock_job.call_args.kwargs[key] for key in expected} == expected
