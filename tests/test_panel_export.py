"""Tests for row numbering in the exported panel."""

from unittest.mock import Mock

from driftline.plans import regressors
from driftline.runtime import create_local_df
from driftline.sources.delimited import read_csv
from driftline.sources.output import Output
from tests.support import collect_sorted_rows, weekdays


def test_regressors_are_joined_after_row_numbering(spark, tmp_path, monkeypatch):
    days = weekdays("2024-01-01", 3)
    store = Output(spark, tmp_path)
    closes = [(ticker, day, 1.5) for ticker in "ab" for day in days]
    # The second day has no regressor row, and the third has a duplicate.
    regressor_rows = [(days[0], 7.0), (days[2], 9.0), (days[2], 9.0)]
    monkeypatch.setattr(
        regressors, "with_position", spy := Mock(wraps=regressors.with_position)
    )
    panel_df = regressors.export_panel(
        store,
        create_local_df(spark, closes, "ticker string, ds date, y double"),
        create_local_df(spark, regressor_rows, "ds date, x double"),
    )
    expected = [
        (*close, x) for close in closes for day, x in regressor_rows if day == close[1]
    ]
    assert (
        collect_sorted_rows(panel_df) == expected
        and "x" not in spy.call_args.args[0].columns
    )
    schema = "row_no bigint, ticker string, ds date, y double, x double"
    exported_df = read_csv(spark, store.path(regressors.PANEL_FILE), schema)
    assert collect_sorted_rows(exported_df) == [
        (i, *row) for i, row in enumerate(expected)
    ]
