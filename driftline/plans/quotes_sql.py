"""DuckDB reference queries for :mod:`driftline.plans.quotes`."""

from driftline.plans.inputs_sql import (
    FILLED_SERIES_CTE,
    SERIES_CTE,
    direction_labels_sql,
)

DAILY_CLOSES = f"""WITH {SERIES_CTE}
SELECT ticker, ds, lower(split_part(ticker, '=', 1)) || '_close' AS series_name, y FROM closes
"""

WIDE_PANEL = f"""WITH {SERIES_CTE}
SELECT ds,
    max(y) FILTER (ticker = 'EURUSD=X') AS eurusd_close,
    max(y) FILTER (ticker = 'GBPUSD=X') AS gbpusd_close,
    max(y) FILTER (ticker = 'USDCHF=X') AS usdchf_close,
    max(y) FILTER (ticker = 'USDJPY=X') AS usdjpy_close,
    max(y) FILTER (ticker = 'EURJPY=X') AS eurjpy_close,
    max(y) FILTER (ticker = 'USDCAD=X') AS usdcad_close,
    max(y) FILTER (ticker = 'AUDUSD=X') AS audusd_close,
    count(*) < 7 AS has_missing
FROM closes
WHERE ticker IN ('EURUSD=X', 'GBPUSD=X', 'USDCHF=X', 'USDJPY=X', 'EURJPY=X', 'USDCAD=X', 'AUDUSD=X')
GROUP BY ds
"""

CLOSES_ON_DATES = f"""WITH {SERIES_CTE}
SELECT c.ticker, ds, y, count(*) AS n_downloads
FROM closes c JOIN fx_quotes q ON q.ticker = c.ticker AND quote_date = ds
WHERE ds IN (DATE '2011-04-14', DATE '2011-04-15', DATE '2011-04-18') GROUP BY ALL
"""

HEADS_AND_TAILS = f"""WITH {SERIES_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ds) - 1 AS row_no,
        count(*) OVER (PARTITION BY ticker) AS n_rows
    FROM closes)
SELECT ticker, 'head' AS side, ds, y, row_no, n_rows FROM numbered WHERE row_no < 5
UNION ALL
SELECT ticker, 'tail', ds, y, row_no, n_rows FROM numbered WHERE row_no >= n_rows - 5
"""

SERIES_SUMMARIES = f"""WITH {FILLED_SERIES_CTE}
SELECT ticker, count(*) AS n, avg(y) AS mean_y,
    CASE WHEN min(y) < max(y) THEN stddev_samp(y) WHEN count(*) > 1 THEN 0 END AS std_y,
    min(y) AS min_y, quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS p50,
    quantile_cont(y, 0.75) AS p75, max(y) AS max_y
FROM filled GROUP BY ticker
"""

FORWARD_FILLED = f"""WITH {FILLED_SERIES_CTE}
SELECT ticker, ds, observed, prev_y AS y, prev_ds AS source_ds FROM aligned
"""

INTERPOLATED = f"""WITH {FILLED_SERIES_CTE}
SELECT ticker, ds, observed, interpolated AS y FROM aligned
"""

STATISTICAL_IMPUTATIONS = f"""WITH {FILLED_SERIES_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY ticker, y + 0) AS frequency FROM closes),
fillers AS (
    SELECT ticker, avg(y) AS by_mean, median(y) AS by_median,
        first(y ORDER BY frequency DESC, y) AS by_mode
    FROM counted GROUP BY ticker)
SELECT ticker, ds, by_mean, by_median, by_mode
FROM aligned JOIN fillers USING (ticker) WHERE NOT observed
"""

TEMPORAL_IMPUTATIONS = f"""WITH {FILLED_SERIES_CTE},
lines AS (
    SELECT ticker, avg(y) AS mean_y, avg(ds - DATE '1970-01-01') AS mean_day,
        regr_slope(y, ds - DATE '1970-01-01') AS slope
    FROM closes GROUP BY ticker HAVING count(*) > 1)
SELECT ticker, ds, next_y AS by_next,
    CASE WHEN prev_ds IS NULL OR next_ds - ds < ds - prev_ds THEN next_y ELSE prev_y END
        AS by_nearest,
    mean_y + slope * (ds - DATE '1970-01-01' - mean_day) AS by_line
FROM aligned LEFT JOIN lines USING (ticker) WHERE NOT observed
"""

DIRECTION_LABELS = f"WITH {SERIES_CTE} {direction_labels_sql('closes')}"
