"""Jobs that forecast future dates and supply the five exogenous regressors for those dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, explode, lit, sequence

from driftline.forecast.metrics import forecast_metrics
from driftline.forecast.models import fit_models
from driftline.forecast.predict import (
    explode_future_weekdays,
    load_models,
    predict,
    filter_usable_models,
)
from driftline.forecast.spec import FORECAST_COLUMNS
from driftline.functions.dates import is_weekday
from driftline.operators.gaps import align_to_calendar, forward_fill, pivot_to_wide
from driftline.operators.joins import join_daily
from driftline.operators.quotes import TICKER_KEY
from driftline.operators.regressors import (
    ECONOMIC_REGRESSORS,
    EPIDEMIC_REGRESSORS,
    LAG_DAYS,
    PANEL_REGRESSORS,
    REGRESSOR_KEY,
    build_economic_series,
    aggregate_epidemic_regressors,
    build_epidemic_series,
)
from driftline.plans.forecasts import MODELS_TABLE, regressor_weights
from driftline.plans.inputs import read_closes, build_panel
from driftline.plans.parameters import LAST_KNOWN_DAY, LONG_RANGE_END, PANEL_SPEC
from driftline.runtime import create_local_df
from driftline.scratch import materialize
from driftline.sources.output import Output
from driftline.sources.tables import read_table

_WEEKDAYS_WITHIN_LAG = LAG_DAYS * 5 // 7


def macro_forecast_two_weeks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast two weeks past each ticker's last close using its saved five-regressor model.

    The regressors are lagged by two weeks, so their values are already known: economic indicators
    are forward-filled and case counts are joined on the exact lagged date. ``model_dir`` contains
    the models saved by :func:`regressor_weights`; if it is unset, they are fitted first. Writes
    ``forecasts``.
    """
    out = Output(spark, output_dir)
    if model_dir is None:
        regressor_weights(spark, input_dir, out.folder)
    models = load_models(spark, model_dir or out.path(MODELS_TABLE))
    origins = (
        read_closes(spark, input_dir)
        .groupBy("ticker")
        .agg(F.max("ds").alias("last_ds"))
    )
    future_df = explode_future_weekdays(materialize(origins), _WEEKDAYS_WITHIN_LAG)

    macro = build_economic_series(read_table(spark, input_dir, "macro_series"))
    calendar = macro.select("ds").union(future_df.select(date_sub("ds", LAG_DAYS)))
    filled_macro = forward_fill(
        align_to_calendar(macro, REGRESSOR_KEY, calendar=calendar), REGRESSOR_KEY
    )
    cases = aggregate_epidemic_regressors(read_table(spark, input_dir, "case_counts"))
    for daily_df in (_pivot_regressors(filled_macro, *ECONOMIC_REGRESSORS), cases):
        future_df = join_daily(future_df, daily_df, "left", lag_days=LAG_DAYS)
    forecasts = _with_forecasts(
        models, future_df.fillna(0.0, list(EPIDEMIC_REGRESSORS))
    ).select(
        "ticker",
        col("last_ds").alias("origin"),
        "ds",
        "n_train",
        *PANEL_REGRESSORS,
        *FORECAST_COLUMNS,
    )
    return out.table("forecasts", forecasts)


def long_range_macro_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    last_known: str = LAST_KNOWN_DAY,
    end: str = LONG_RANGE_END,
) -> DataFrame:
    """Forecast each regressor months ahead, then forecast every ticker from those values.

    Trains only on data through ``last_known`` and forecasts weekdays through ``end``, both
    inclusive. Writes ``regressor_forecasts``, ``forecasts``, and ``metrics`` for the forecast days
    that have an actual close.
    """
    out = Output(spark, output_dir)
    start_date = date.fromisoformat(last_known) + timedelta(1)
    end_date = date.fromisoformat(end)
    if end_date < start_date:
        raise ValueError("the horizon must end after the last known day")
    weekdays = explode(
        F.filter(sequence(lit(start_date), lit(end_date)), lambda day: is_weekday(day))
    )

    macro = build_economic_series(read_table(spark, input_dir, "macro_series"))
    series = macro.unionByName(
        build_epidemic_series(read_table(spark, input_dir, "case_counts"))
    )
    regressor_names = create_local_df(
        spark, [(name,) for name in PANEL_REGRESSORS], "regressor string"
    )
    required_dates = regressor_names.withColumn("ds", weekdays).withColumn(
        "ds", date_sub("ds", LAG_DAYS)
    )
    history = build_panel(
        spark, input_dir, read_closes(spark, input_dir, end=start_date.isoformat())
    )
    regressor_forecasts, models = out.tables(
        regressor_forecasts=_extend_with_forecasts(
            series.filter(col("ds") < start_date), required_dates
        ),
        **{MODELS_TABLE: fit_models(history, TICKER_KEY, PANEL_SPEC)},
    )

    future_df = filter_usable_models(models).select("ticker", weekdays.alias("ds"))
    future_df = join_daily(
        future_df,
        _pivot_regressors(regressor_forecasts, *PANEL_REGRESSORS),
        lag_days=LAG_DAYS,
    )
    closes = read_closes(spark, input_dir).filter(
        col("ds").between(start_date, end_date)
    )
    forecasts = _with_forecasts(models, future_df).join(
        closes, ["ticker", "ds"], "left"
    )
    saved_forecasts = out.table(
        "forecasts",
        forecasts.select("ticker", "ds", "n_train", *PANEL_REGRESSORS, "y", "yhat"),
    )
    out.table("metrics", forecast_metrics(saved_forecasts, TICKER_KEY))
    return saved_forecasts


def _extend_with_forecasts(history: DataFrame, required_dates: DataFrame) -> DataFrame:
    """Return the observed ``y`` for each required date, falling back to its forecast, then to 0."""
    join_keys = [*REGRESSOR_KEY, "ds"]
    forecasts = predict(
        fit_models(history, REGRESSOR_KEY), required_dates, REGRESSOR_KEY
    ).select(*join_keys, "yhat")
    joined = required_dates.join(history, join_keys, "left").join(
        forecasts, join_keys, "left"
    )
    value = coalesce("y", "yhat", lit(0.0))
    return joined.select(
        *join_keys, value.alias("y"), col("y").isNull().alias("is_forecast")
    )


def _pivot_regressors(series: DataFrame, *names: str) -> DataFrame:
    return pivot_to_wide(series, "regressor", {name: name for name in names})


def _with_forecasts(models: DataFrame, future_df: DataFrame) -> DataFrame:
    models_with_n_train = models.withColumn("n_train", col("n"))
    return predict(
        models_with_n_train, future_df, TICKER_KEY, PANEL_REGRESSORS, carry=["n_train"]
    )
