"""DuckDB SQL reference queries for :mod:`driftline.plans.baselines`."""

from driftline.plans.inputs_sql import (
    ERROR_METRIC_EXPRS,
    FILLED_SERIES_CTE,
    PANEL_CTE,
    SERIES_CTE,
)


def _naive_forecasts_sql(series_table: str) -> str:
    return f"""
    SELECT s.ticker, s.ds, s.y,
        CASE WHEN row_number() OVER w >= 7 THEN avg(s.y) OVER (w ROWS 6 PRECEDING) END
            AS rolling_mean,
        CASE WHEN row_number() OVER w >= 8
            THEN avg(s.y) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS prior_mean,
        earlier.y AS week_ago,
        row_number() OVER w > floor(count(*) OVER (PARTITION BY s.ticker) * 0.7::DOUBLE) AS tests
    FROM {series_table} s
    LEFT JOIN {series_table} earlier ON earlier.ticker = s.ticker AND earlier.ds = s.ds - 7
    WINDOW w AS (PARTITION BY s.ticker ORDER BY s.ds)
    """


ROLLING_MEAN_ERRORS = f"""WITH {FILLED_SERIES_CTE},
recent AS (FROM filled WHERE ds >= DATE '2020-01-01'),
scored AS (SELECT *, rolling_mean AS yhat FROM ({_naive_forecasts_sql("recent")}))
SELECT ticker, {ERROR_METRIC_EXPRS} FROM scored WHERE tests AND yhat IS NOT NULL GROUP BY ticker
"""

NAIVE_FORECASTS = f"WITH {SERIES_CTE} SELECT * EXCLUDE (tests) FROM ({_naive_forecasts_sql('closes')})"

NAIVE_ERRORS = f"""WITH {SERIES_CTE},
scored AS (
    FROM ({_naive_forecasts_sql("study_closes")})
    UNPIVOT (yhat FOR model IN (rolling_mean, prior_mean, week_ago)))
SELECT ticker, model, {ERROR_METRIC_EXPRS},
    quantile_cont(abs(yhat - y), 0.05) AS p05, quantile_cont(abs(yhat - y), 0.25) AS p25,
    quantile_cont(abs(yhat - y), 0.5) AS p50, quantile_cont(abs(yhat - y), 0.75) AS p75,
    quantile_cont(abs(yhat - y), 0.95) AS p95
FROM scored WHERE tests GROUP BY ticker, model
"""

LINE_FORECASTS = f"""WITH {SERIES_CTE},
timed AS (SELECT *, ds - max(ds) OVER (PARTITION BY ticker) AS t FROM closes),
lines AS (
    SELECT ticker, max(ds) AS last_ds, avg(y) AS mean_y, avg(t) AS mean_t,
        CASE WHEN min(y) < max(y) THEN regr_slope(y, t) ELSE 0 END AS slope
    FROM timed GROUP BY ticker HAVING count(*) > 1),
days AS (SELECT *, unnest(range(1, 29))::INT AS t FROM lines)
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY t))::INT AS step,
    last_ds + t AS ds, slope, mean_y + slope * (t - mean_t) AS yhat
FROM days WHERE isodow(last_ds + t) <= 5
"""

INFLATION_SENSITIVITIES = f"""WITH {PANEL_CTE},
timed AS (
    SELECT ticker, y, inflation AS x, ds - min(ds) OVER (PARTITION BY ticker) AS t
    FROM lagged WHERE inflation IS NOT NULL),
detrended AS (
    SELECT *, x - regr_slope(x, t) OVER w * t AS x_rest, y - regr_slope(y, t) OVER w * t AS y_rest
    FROM timed WINDOW w AS (PARTITION BY ticker)
    QUALIFY count(*) OVER w >= 4 AND min(x) OVER w < max(x) OVER w
        AND regr_r2(x, t) OVER w <= 0.999999),
weights AS (
    SELECT ticker, min(y) < max(y) AS varies,
        CASE WHEN varies THEN regr_slope(y_rest, x_rest) ELSE 0 END AS weight
    FROM detrended GROUP BY ticker)
SELECT ticker, count(*) AS n, regr_intercept(y - weight * x, t) AS intercept,
    CASE WHEN varies THEN regr_slope(y - weight * x, t) ELSE weight END AS slope, weight
FROM timed LEFT JOIN weights USING (ticker) GROUP BY ticker, varies, weight
"""

LINE_DIRECTION_CONFUSION = f"""WITH {SERIES_CTE},
calls AS (
    SELECT c.ticker, (later.y > c.y)::INT AS actual,
        (regr_intercept(past.y, past.ds - later.ds) - c.y > 1e-9 * abs(c.y))::INT AS predicted
    FROM study_closes c
    JOIN study_closes later ON later.ticker = c.ticker AND later.ds = c.ds + 14
    JOIN study_closes past ON past.ticker = c.ticker AND past.ds <= c.ds
    WHERE c.ds BETWEEN DATE '2024-01-01' AND DATE '2024-05-20'
    GROUP BY c.ticker, c.ds, c.y, later.y HAVING count(*) > 1)
SELECT ticker, actual_rise, predicted_rise,
    count(*) FILTER (actual = actual_rise AND predicted = predicted_rise) AS n,
    avg((actual = predicted)::INT) AS accuracy
FROM calls, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells (actual_rise, predicted_rise)
GROUP BY ticker, actual_rise, predicted_rise
"""
