"""DuckDB SQL equivalents of the jobs in :mod:`driftline.plans.returns`."""

from driftline.plans.inputs_sql import (
    FILLED_SERIES_CTE,
    GAP_FILL_CTE,
    PEARSON_EXPR,
    SERIES_CTE,
)

_MAJOR_PAIRS_SQL = "('EURUSD=X', 'GBPUSD=X', 'USDCHF=X', 'USDJPY=X', 'EURJPY=X', 'USDCAD=X', 'AUDUSD=X')"

DAILY_RETURNS = f"WITH {FILLED_SERIES_CTE} SELECT * FROM returns"

RETURNS_REPORT = f"""WITH {FILLED_SERIES_CTE},
volatilities AS (
    SELECT ticker, count(*) AS n_returns, stddev_samp(daily_return) AS volatility
    FROM returns GROUP BY ticker),
paired AS (
    SELECT r.ticker, m.ticker AS major, r.daily_return AS a, m.daily_return AS b
    FROM returns r JOIN returns m USING (ds) WHERE m.ticker IN {_MAJOR_PAIRS_SQL})
SELECT ticker, major, n_returns, volatility, count(*) AS n_common, {PEARSON_EXPR} AS correlation
FROM paired JOIN volatilities USING (ticker) GROUP BY ticker, major, n_returns, volatility
"""

MAJOR_RETURN_MATRIX = f"""
WITH closes AS (WITH {SERIES_CTE} FROM closes WHERE ticker IN {_MAJOR_PAIRS_SQL}), {GAP_FILL_CTE},
complete AS (
    SELECT ticker, ds, daily_return AS r FROM returns
    QUALIFY count(*) OVER (PARTITION BY ds) = (SELECT count(DISTINCT ticker) FROM closes)),
paired AS (
    SELECT x.ticker, z.ticker AS other, x.r AS a, z.r AS b
    FROM complete x JOIN complete z USING (ds))
SELECT ticker, other, count(*) AS n_returns, stddev_samp(a) AS volatility, {PEARSON_EXPR} AS correlation
FROM paired GROUP BY ticker, other
"""

VALUE_AT_RISK = f"""WITH {FILLED_SERIES_CTE},
quantiles AS (SELECT ticker, quantile_cont(daily_return, 0.05) AS q FROM returns GROUP BY ticker)
SELECT ticker, count(*) AS n_returns, -q AS value_at_risk,
    avg(-daily_return) FILTER (daily_return <= q) AS expected_shortfall
FROM returns JOIN quantiles USING (ticker) GROUP BY ticker, q
"""

RETURN_HISTOGRAM = f"""WITH {FILLED_SERIES_CTE},
extremes AS (
    SELECT ticker, min(daily_return) AS low, max(daily_return) AS high
    FROM returns GROUP BY ticker),
bins AS (
    SELECT ticker, unnest(range(30))::INT AS bin,
        CASE WHEN low = high THEN low - 0.5 ELSE low END AS range_low,
        CASE WHEN low = high THEN high + 0.5 ELSE high END AS range_high
    FROM extremes)
SELECT ticker, bin, range_low, range_high, count(*) FILTER (
    least(floor((daily_return - range_low) / (range_high - range_low) * 30), 29) = bin) AS n
FROM bins JOIN returns USING (ticker) GROUP BY ticker, bin, range_low, range_high
"""

ALL_CORRELATED_PAIRS = f"""WITH {FILLED_SERIES_CTE},
paired AS (
    SELECT x.ticker AS ticker_a, z.ticker AS ticker_b, x.daily_return AS a, z.daily_return AS b
    FROM returns x JOIN returns z ON x.ds = z.ds AND x.ticker < z.ticker)
SELECT ticker_a, ticker_b, count(*) AS n_common, {PEARSON_EXPR} AS correlation
FROM paired GROUP BY ticker_a, ticker_b HAVING n_common >= 100 AND abs(correlation) >= 0.9
"""

# Requires a preceding CTE ``pool(part, daily_return)``. Yields one row per ``(part, percent)``.
_EXACT_PERCENTILES_CTE = """
ranked AS (
    SELECT part, daily_return AS low, coalesce(lead(daily_return) OVER w, daily_return) AS high,
        row_number() OVER w - 1 AS place, count(*) OVER (PARTITION BY part) AS n
    FROM pool WINDOW w AS (PARTITION BY part ORDER BY daily_return)),
percentiles AS (
    SELECT part, n, percent, low + (high - low) * (percent * (n - 1) % 100 / 100) AS p
    FROM ranked, (SELECT unnest([1, 5, 25, 50, 75, 95, 99]) AS percent)
    WHERE place = percent * (n - 1) // 100)
"""


def _percentile_columns_sql(*percents: int) -> str:
    return ", ".join(
        f"max(p) FILTER (percent = {pct}) AS p{pct:02d}" for pct in percents
    )


YEARLY_PERCENTILES = f"""WITH {FILLED_SERIES_CTE},
pool AS (SELECT year(ds)::INT AS part, daily_return FROM returns), {_EXACT_PERCENTILES_CTE}
SELECT part AS quote_year, n, {_percentile_columns_sql(1, 5, 25, 50, 75, 95, 99)}
FROM percentiles GROUP BY ALL
"""

TAIL_COUNTS = f"""WITH {FILLED_SERIES_CTE},
pool AS (SELECT 0 AS part, daily_return FROM returns), {_EXACT_PERCENTILES_CTE},
pooled AS (SELECT max(n) AS n_pooled, {_percentile_columns_sql(5, 25, 50, 75, 95)} FROM percentiles)
SELECT ds, count(*) AS n_returns,
    count(*) FILTER (daily_return < p05) AS n_below,
    count(*) FILTER (daily_return > p95) AS n_above,
    (n_below + n_above) / n_returns AS tail_share, n_pooled, p05, p25, p50, p75, p95
FROM returns, pooled GROUP BY ds, n_pooled, p05, p25, p50, p75, p95
"""

ALL_PEER_IMPUTATIONS = f"""WITH {FILLED_SERIES_CTE},
paired AS (
    SELECT x.ticker, z.ticker AS peer, x.daily_return AS a, z.daily_return AS b
    FROM returns x JOIN returns z ON x.ds = z.ds AND x.ticker <> z.ticker),
qualified AS (
    SELECT ticker, peer, abs({PEARSON_EXPR}) AS strength, regr_slope(a, b) AS slope
    FROM paired GROUP BY ticker, peer HAVING count(*) >= 100 AND strength >= 0.7),
gaps AS (
    SELECT ticker, ds, prev_ds AS source_ds, prev_y AS source_y FROM aligned
    WHERE NOT observed AND prev_ds IS NOT NULL AND next_ds IS NOT NULL),
estimates AS (
    SELECT g.ticker, g.ds, peer, source_y * (1 + slope * (later.y / earlier.y - 1)) AS estimate,
        row_number() OVER (
            PARTITION BY g.ticker, g.ds ORDER BY round(strength, 12) DESC, peer) AS place
    FROM gaps g JOIN qualified USING (ticker)
    JOIN closes earlier ON earlier.ticker = peer AND earlier.ds = source_ds AND earlier.y <> 0
    JOIN closes later ON later.ticker = peer AND later.ds = g.ds
    QUALIFY place <= 5)
SELECT ticker, ds, source_ds, source_y,
    coalesce(list(peer ORDER BY place) FILTER (peer IS NOT NULL), []) AS peers,
    avg(estimate) AS by_peers
FROM gaps LEFT JOIN estimates USING (ticker, ds) GROUP BY ALL
"""
