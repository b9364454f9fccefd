"""Study parameters: model specifications and training and evaluation periods."""

from driftline.forecast.spec import ForecastSpec
from driftline.operators.regressors import PANEL_REGRESSORS

# The ticker whose price direction is used to label headlines.
TARGET_TICKER = "EURUSD=X"

# Model specifications with exogenous regressors.
PANEL_SPEC = ForecastSpec(regressors=PANEL_REGRESSORS)
PANEL_SENTIMENT_SPEC = ForecastSpec(regressors=(*PANEL_REGRESSORS, "sentiment"))
SENTIMENT_SPEC = ForecastSpec(regressors=("sentiment",))
VACCINATION_SPEC = ForecastSpec(regressors=("vaccination_rate", "sentiment"))

# Fixed train/test periods for models without (DATED) and with (MACRO) exogenous regressors.
DATED_TRAIN = ("2010-01-03", "2020-10-31")
DATED_TEST = ("2020-11-01", "2021-06-10")
MACRO_TRAIN = ("2020-02-10", "2021-02-04")
MACRO_TEST = ("2021-02-05", "2021-05-06")

# Training cutoff and horizon end of the long-range forecast, both inclusive.
LAST_KNOWN_DAY = "2021-04-30"
LONG_RANGE_END = "2022-01-31"

# Direction backtest cutoffs: a date range, or 100 rows near the end of a series.
STUDY_CUTOFFS = ("2024-01-01", "2024-05-20")
PANEL_CUTOFF_ROWS = (-114, -14)

# Rolling-origin backtest: initial training window, forecast horizon and number of cutoffs.
INITIAL_DAYS = 1119
SHORT_HORIZON_DAYS = 5
LATEST_CUTOFFS = 30

# A series with more cutoffs than this is split across multiple tasks.
CUTOFFS_PER_TASK = 128

# Rolling-origin folds qualify by days of history, not row count, so one row is enough to forecast.
ROLLING_SPEC = ForecastSpec(min_rows=1)

# Candidate changepoint prior scales for hyperparameter tuning, in ascending order.
CHANGEPOINT_PRIOR_SCALES = {"stiff": 0.005, "default": 0.05, "flexible": 0.5}
