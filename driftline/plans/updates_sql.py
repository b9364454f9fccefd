"""DuckDB SQL equivalents of the jobs in :mod:`driftline.plans.updates`, excluding forecasts."""

from driftline.plans.inputs_sql import SERIES_CTE


def _before_and_after_cte(new_from: str) -> str:
    return f"""{SERIES_CTE},
    earlier AS (
        SELECT ticker, quote_date AS ds,
            first(close_rate ORDER BY fetched_at DESC, close_rate DESC) AS old_y
        FROM fx_quotes WHERE isfinite(close_rate) AND fetched_at < TIMESTAMP '{new_from}'
        GROUP BY ticker, quote_date),
    compared AS (FROM closes LEFT JOIN earlier USING (ticker, ds))
    """


MERGED_CLOSES = f"""WITH {_before_and_after_cte("2024-01-01")}
SELECT *, CASE WHEN old_y IS NULL THEN 'inserted' WHEN y <> old_y THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM compared
"""

FILE_CONTRIBUTIONS = """
WITH marked AS (
    SELECT *, news_id = min(news_id) OVER (PARTITION BY txt, date_text) AS archived,
        news_id = min(news_id) OVER (PARTITION BY txt, date_text, scrape_file) AS first_in_file
    FROM news_raw)
SELECT scrape_file, count(*) AS n_rows, count(*) FILTER (first_in_file) AS n_stories,
    count(*) FILTER (archived) AS n_archived, count(*) FILTER (NOT archived) AS n_repeats
FROM marked GROUP BY scrape_file
"""

MODEL_OUTCOMES = f"""WITH {_before_and_after_cte("2024-06-01")}
SELECT ticker, count(old_y) AS n_old, count(*) AS n_new,
    CASE WHEN n_old < 2 THEN 'created' WHEN bool_and(y IS NOT DISTINCT FROM old_y) THEN 'kept'
        ELSE 'refitted' END AS outcome,
    max(ds) + CASE isodow(max(ds)) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS next_ds
FROM compared GROUP BY ticker HAVING n_new >= 2
"""
