"""Exogenous regressors, each aggregated to one row per day before being joined to a series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, when, zeroifnull

from driftline.functions.numeric import finite_or_null
from driftline.operators.joins import join_daily

# Map each regressor name to its source: a published series code or a continent.
ECONOMIC_REGRESSORS = {
    "consumer_price_index": "cpiaucsl",
    "gdp_us": "gdp",
    "inflation": "t10yie",
}
EPIDEMIC_REGRESSORS = {"covid_us": "North America", "covid_eu": "Europe"}
PANEL_REGRESSORS = (*ECONOMIC_REGRESSORS, *EPIDEMIC_REGRESSORS)

# Series key for regressors in long format.
REGRESSOR_KEY = ("regressor",)

# Key columns of case and vaccination reports.
REPORT_KEY = ("area_id", "report_date")

# Avoid look-ahead bias: a two-week forecast can only use data from two weeks before its target date.
LAG_DAYS = 14


def select_economic_regressors(macro: DataFrame) -> DataFrame:
    """Select the economic regressors per ``ds`` with readable names, nulling non-finite values."""
    columns = [
        finite_or_null(code).alias(name) for name, code in ECONOMIC_REGRESSORS.items()
    ]
    return macro.select(col("obs_date").alias("ds"), *columns)


def aggregate_cases_by_continent(cases: DataFrame) -> DataFrame:
    """Total reports and new cases per continent and day, excluding rollup rows (null continent)."""
    return (
        cases.filter(col("continent").isNotNull())
        .groupBy("continent", "report_date")
        .agg(
            count("*").alias("n_reports"),
            zeroifnull(F.sum(finite_or_null("new_cases"))).alias("new_cases"),
        )
    )


def aggregate_epidemic_regressors(cases: DataFrame) -> DataFrame:
    """Return each tracked continent's new cases and the combined ``n_reports`` per ``ds``."""
    case_sums = [
        F.sum(when(col("continent") == continent, finite_or_null("new_cases"))).alias(
            name
        )
        for name, continent in EPIDEMIC_REGRESSORS.items()
    ]
    tracked_cases = cases.filter(col("continent").isin(*EPIDEMIC_REGRESSORS.values()))
    grouped = tracked_cases.groupBy(col("report_date").alias("ds"))
    return grouped.agg(*case_sums, count("*").alias("n_reports"))


def build_economic_series(macro: DataFrame) -> DataFrame:
    """Unpivot the economic regressors to ``regressor, ds, y``, keeping only finite values."""
    return (
        select_economic_regressors(macro).unpivot("ds", None, "regressor", "y").dropna()
    )


def build_epidemic_series(cases: DataFrame) -> DataFrame:
    """Return each tracked continent's new cases as ``regressor, ds, y``, for days with reports."""
    regressor = coalesce(
        *[
            when(col("continent") == continent, name)
            for name, continent in EPIDEMIC_REGRESSORS.items()
        ]
    )
    totals = aggregate_cases_by_continent(cases).select(
        regressor, "report_date", "new_cases"
    )
    return totals.toDF("regressor", "ds", "y").dropna()


def join_lagged_regressors(
    series: DataFrame, macro: DataFrame, cases: DataFrame, lag_days: int = LAG_DAYS
) -> DataFrame:
    """Join the five regressors lagged by ``lag_days``, filling missing case counts with 0."""
    for daily in (
        select_economic_regressors(macro),
        aggregate_epidemic_regressors(cases).drop("n_reports"),
    ):
        series = join_daily(series, daily, "left", lag_days=lag_days)
    return series.fillna(0.0, list(EPIDEMIC_REGRESSORS))


def compute_vaccination_rate(
    vaccinations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the unweighted mean vaccination rate per ``ds`` over reports from ``countries``."""
    rate = finite_or_null("total_vaccinations_per_hundred")
    return (
        vaccinations.join(countries, "iso_code", "left_semi")
        .groupBy(col("report_date").alias("ds"))
        .agg(count(rate).alias("n_values"), avg(rate).alias("vaccination_rate"))
    )
