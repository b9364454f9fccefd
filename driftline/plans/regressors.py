"""Jobs that prepare exogenous regressors, and join and correlate them with the closes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, date_add, row_number

from driftline.operators.joins import clip_to_date_range, join_daily
from driftline.operators.quotes import TICKER_KEY
from driftline.operators.ranking import with_position
from driftline.operators.regressors import (
    ECONOMIC_REGRESSORS,
    LAG_DAYS,
    PANEL_REGRESSORS,
    REPORT_KEY,
    join_lagged_regressors,
    aggregate_cases_by_continent,
    select_economic_regressors,
    aggregate_epidemic_regressors,
)
from driftline.operators.statistics import (
    compute_correlation_matrix,
    profile_columns,
    find_rows_with_missing,
)
from driftline.plans.inputs import (
    read_closes,
    read_vaccination_rate,
    with_lagged_regressors,
)
from driftline.runtime import run_concurrently, repartition_small_scan
from driftline.scratch import materialize
from driftline.sources.delimited import read_splittable_csv
from driftline.sources.output import Output
from driftline.sources.tables import read_table

PANEL_FILE = "regressor_panel.csv"

_PANEL_FILE_SCHEMA = "row_no bigint, ticker string, ds date, y double, " + ", ".join(
    f"{name} double" for name in PANEL_REGRESSORS
)


def export_panel(
    out: Output, panel: DataFrame, daily: DataFrame | None = None
) -> DataFrame:
    """Write the panel to CSV with a leading sequential row number, and return it without that.

    If ``daily``, a materialized table of regressors by ``ds``, is given, it is joined to the panel.
    Its columns are added after row numbering, to avoid sorting and storing them with every close.
    """
    if daily is None:
        numbered = with_position(panel, ["ticker", "ds"], "row_no")
    else:
        day_window = Window.partitionBy("ds").orderBy(daily.columns)
        daily = daily.withColumn("_copy", row_number().over(day_window))
        matched = join_daily(panel, daily.select("ds", "_copy"))
        numbered = with_position(matched, ["ticker", "ds"], "row_no")
        regressor_columns = daily.drop("ds", "_copy").columns
        numbered = numbered.join(broadcast(daily), ["ds", "_copy"])
        numbered = numbered.select("row_no", *panel.columns, *regressor_columns)
    out.csv(PANEL_FILE, numbered)
    return numbered.drop("row_no")


def read_exported_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel written by :func:`export_panel` and drop its row number."""
    return read_splittable_csv(spark, path, _PANEL_FILE_SCHEMA).drop("row_no")


def regressor_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    lag_days: int = LAG_DAYS,
) -> DataFrame:
    """Join each close to the economic indicators and case counts, lagged two weeks by default.

    Drops closes that lack any of the three economic indicators on the exact lagged date. Both
    regressor tables are exported to CSV, and the panel is built from those files. Also writes
    ``economic_missing_shares`` and ``regressor_panel.csv``.
    """
    out = Output(spark, output_dir)
    case_reports = repartition_small_scan(
        read_table(spark, input_dir, "case_counts"), *REPORT_KEY
    )
    macro, cases = run_concurrently(
        spark,
        partial(
            out.csv, "macro_series.csv", read_table(spark, input_dir, "macro_series")
        ),
        partial(out.figures_csv, "case_counts.csv", case_reports),
    )
    dates = macro.select(date_add("obs_date", lag_days).alias("ds")).distinct()
    lagged = materialize(
        join_lagged_regressors(dates, macro, cases, lag_days).dropna(
            subset=list(ECONOMIC_REGRESSORS)
        )
    )
    macro_profile = profile_columns(select_economic_regressors(macro).drop("ds"))
    panel, _ = run_concurrently(
        spark,
        partial(export_panel, out, read_closes(spark, input_dir), lagged),
        partial(out.json, "economic_missing_shares", macro_profile),
    )
    return panel


def incomplete_panel_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the closes dropped from the regressor panel, with the regressors each is missing."""
    macro, cases = (
        read_table(spark, input_dir, name) for name in ("macro_series", "case_counts")
    )
    incomplete_df = find_rows_with_missing(
        join_lagged_regressors(read_closes(spark, input_dir), macro, cases)
    )
    return incomplete_df.select("ticker", "ds", "y", "missing_columns")


def regressor_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute pairwise correlations of the close and the five lagged regressors per ticker."""
    lagged = with_lagged_regressors(spark, input_dir, read_closes(spark, input_dir))
    return compute_correlation_matrix(lagged, TICKER_KEY, ["y", *PANEL_REGRESSORS])


def shifted_macro_correlations(
    spark: SparkSession, input_dir: str, *, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Correlate closes with the lagged economic indicators, over days with case reports.

    The lag defaults to two weeks. Each distinct combination of values counts once. ``n_matches`` is
    the number of (close, case report) pairs. It is summed from daily counts, so the pairs are never
    materialized.
    """
    daily_cases = aggregate_epidemic_regressors(
        read_table(spark, input_dir, "case_counts")
    )
    daily = join_daily(
        daily_cases,
        select_economic_regressors(read_table(spark, input_dir, "macro_series")),
    )
    columns = ["y", *ECONOMIC_REGRESSORS]
    combinations = (
        join_daily(read_closes(spark, input_dir), daily, lag_days=lag_days)
        .repartition("ticker")
        .groupBy("ticker", *columns)
        .agg(F.sum("n_reports").alias("n_reports"))
    )
    return compute_correlation_matrix(
        combinations, TICKER_KEY, columns, F.sum("n_reports").alias("n_matches")
    )


def macro_within_span(spark: SparkSession, input_dir: str) -> DataFrame:
    """Filter the economic indicators to the overall date range of the closes."""
    indicators = select_economic_regressors(
        read_table(spark, input_dir, "macro_series")
    )
    return clip_to_date_range(
        indicators, read_closes(spark, input_dir)
    ).withColumnRenamed("ds", "obs_date")


def continent_case_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate case counts by day and continent, to compare epidemic trends."""
    return aggregate_cases_by_continent(read_table(spark, input_dir, "case_counts"))


def vaccination_rate_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the average daily vaccination rate across the countries in ``watch_countries``."""
    return read_vaccination_rate(spark, input_dir).withColumnRenamed(
        "ds", "report_date"
    )
