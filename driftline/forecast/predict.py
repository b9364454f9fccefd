"""Generate forecasts from a stored model table using a key join and Spark SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from driftline.forecast.intervals import interval_half_width
from driftline.forecast.models import MODEL_SCHEMA
from driftline.forecast.spec import COMPONENT_COLUMNS, INTERVAL_WIDTH, YEARLY
from driftline.functions.dates import add_weekdays
from driftline.operators.windows import date_ordered_window

FORECAST_WEEKDAYS = 20

_TREND_SQL = """
    model.level + model.slope * datediff(ds, model.last_ds) + if(ds >= model.last_ds, 0, aggregate(
        model.changepoints, 0d, (total, c) -> total + c.change * greatest(datediff(c.ds, ds), 0)))
"""

_YEAR_ANGLE_SQL = (
    f"(2 * pi() / {YEARLY.period}d * pmod(unix_date(ds), {YEARLY.period}d))"
)

_YEARLY_SQL = f"""
    aggregate(
        transform(model.yearly_waves, (wave, i) ->
            wave.sine * sin((i + 1) * {_YEAR_ANGLE_SQL}) + wave.cosine * cos((i + 1) * {_YEAR_ANGLE_SQL})),
        0d, (total, term) -> total + term)
"""

_WEEKLY_SQL = "coalesce(get(model.weekday_effects, pmod(unix_date(ds), 7)), 0d)"


def load_models(
    spark: SparkSession, path: str, key_schema: str = "ticker string"
) -> DataFrame:
    """Read a model table from Parquet."""
    return spark.read.schema(f"{key_schema}, {MODEL_SCHEMA}").parquet(path)


def filter_usable_models(models_df: DataFrame) -> DataFrame:
    """Return the models that can be used for forecasting."""
    return models_df.filter(col("status") == "ok")


def regressor_effects(models_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mean, standard deviation and coefficient of each regressor in each model.

    ``weight`` is the change in ``y`` per unit of the regressor, or null if it is constant.
    """
    return (
        filter_usable_models(models_df)
        .select(*keys, "n", inline("regressors"))
        .select(
            *keys,
            col("name").alias("regressor"),
            "n",
            col("mean").alias("mean_value"),
            col("std").alias("std_value"),
            when(col("std") > 0, col("weight")).alias("weight"),
        )
    )


def predict(
    models_df: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    regressors: Sequence[str] = (),
    width: float = INTERVAL_WIDTH,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the forecast, prediction interval and components to the rows of ``df`` with a model.

    ``df`` must contain the keys, ``ds`` and the ``regressors`` that the models were fitted with.
    ``carry`` lists additional model columns to include in the output.
    """
    model_structs_df = filter_usable_models(models_df).select(
        *keys, *carry, struct("*").alias("model")
    )
    return _apply_model(df.join(model_structs_df, list(keys)), regressors, width)


def forecast_weekdays(
    models_df: DataFrame,
    keys: Sequence[str],
    periods: int = FORECAST_WEEKDAYS,
    width: float = INTERVAL_WIDTH,
) -> DataFrame:
    """Forecast the weekdays after each model's ``last_ds``. Needs no history and no shuffle."""
    model_structs_df = filter_usable_models(models_df).select(
        *keys, "last_ds", struct("*").alias("model")
    )
    return _apply_model(
        explode_future_weekdays(model_structs_df, periods).drop("last_ds"), (), width
    )


def explode_future_weekdays(
    df: DataFrame, periods: int = FORECAST_WEEKDAYS
) -> DataFrame:
    """Explode each row into the ``periods`` weekdays after its ``last_ds``, adding ``step, ds``."""
    if periods < 1:
        raise ValueError("there must be at least one period")
    exploded_df = df.withColumn("step", explode(sequence(lit(1), lit(periods))))
    return exploded_df.withColumn("ds", add_weekdays(col("last_ds"), col("step")))


def extend_by_weekdays(
    series_df: DataFrame, keys: Sequence[str], periods: int = FORECAST_WEEKDAYS
) -> DataFrame:
    """Append the next ``periods`` weekdays to each series, with a null ``y``."""
    is_last = lead("ds").over(date_ordered_window(keys)).isNull()
    step_counts_df = series_df.withColumn(
        "n_steps", when(is_last, periods).otherwise(0)
    )
    exploded_df = step_counts_df.withColumn(
        "step", explode(sequence(lit(0), "n_steps"))
    )
    step, day = col("step"), col("ds")
    return exploded_df.select(
        *keys,
        when(step == 0, day).otherwise(add_weekdays(day, step)).alias("ds"),
        when(step == 0, col("y")).alias("y"),
    )


def _apply_model(df: DataFrame, regressors: Sequence[str], width: float) -> DataFrame:
    """Replace each row's ``model`` struct with its components and forecast for ``ds``.

    ``width`` is the interval's nominal coverage. No sampling is used, so results are deterministic.
    """
    entries_sql = ", ".join(f"'{name}', double(`{name}`)" for name in regressors)
    map_sql = f"cast(map({entries_sql}) as map<string, double>)"
    lookup_sql = f"""if(map_contains_key({map_sql}, r.name), {map_sql}[r.name],
        raise_error(concat('the model needs the regressor ', r.name)))"""
    effect_sql = f"aggregate(model.regressors, 0d, (total, r) -> total + r.weight * ({lookup_sql} - r.mean))"
    components = dict(
        zip(
            COMPONENT_COLUMNS,
            map(expr, (_TREND_SQL, _YEARLY_SQL, _WEEKLY_SQL, effect_sql)),
            strict=True,
        )
    )
    yhat = col("yhat")
    half_width = interval_half_width(col("model"), col("ds"), width)
    return (
        df.withColumns(components)
        .withColumn("yhat", expr(" + ".join(COMPONENT_COLUMNS)))
        .withColumns({"yhat_lower": yhat - half_width, "yhat_upper": yhat + half_width})
        .drop("model")
    )
