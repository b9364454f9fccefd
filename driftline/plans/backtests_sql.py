"""DuckDB SQL reference query for the folds in :mod:`driftline.plans.backtests`."""

from driftline.plans.inputs_sql import SERIES_CTE

DAILY_FOLDS = f"""WITH {SERIES_CTE},
spans AS (SELECT ticker, min(ds) AS first_ds, max(ds) AS last_ds FROM closes GROUP BY ticker),
days AS (
    SELECT ticker, first_ds + unnest(range(1119, last_ds - first_ds - 4))::INT AS cutoff
    FROM spans),
tested AS (
    SELECT ticker, cutoff, count(*) AS n_test, avg(y) AS test_mean
    FROM (SELECT *, cutoff + unnest([1, 2, 3, 4, 5]) AS ds FROM days) JOIN closes USING (ticker, ds)
    GROUP BY ticker, cutoff),
numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY ds) AS n_train FROM closes)
SELECT t.ticker, cutoff, n_train, ds AS train_end, n_test, test_mean,
    CASE WHEN ds = cutoff THEN y END AS y_cutoff
FROM tested t ASOF JOIN numbered n ON t.ticker = n.ticker AND t.cutoff >= n.ds
"""
