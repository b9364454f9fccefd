"""DuckDB reference queries for :mod:`driftline.plans.news`."""

from driftline.plans.inputs_sql import HEADLINES_CTE, SERIES_CTE

LISTING_COVERAGE = r"""
WITH archives AS (
    SELECT DISTINCT regexp_replace(url, 'newsarchive\.php\?start=[0-9]+$', '') AS base
    FROM crawl_pages WHERE regexp_matches(url, 'newsarchive\.php\?start=[0-9]+$')),
offsets AS (SELECT base, unnest(range(2100, 3000, 12))::INT AS start_offset FROM archives),
wanted AS (SELECT *, base || 'newsarchive.php?start=' || start_offset AS url FROM offsets)
SELECT base, start_offset, url, count(fetch_id) AS n_fetches, count(html) > 0 AS has_html
FROM wanted LEFT JOIN crawl_pages USING (url) GROUP BY base, start_offset, url
"""

PREPARED_HEADLINES = f"WITH {HEADLINES_CTE} SELECT * FROM headlines"

TICKER_MENTIONS = f"WITH {HEADLINES_CTE} SELECT news_id, ticker, news_date FROM named"

CLOSES_WITH_HEADLINES = f"""WITH {SERIES_CTE}, {HEADLINES_CTE}
SELECT c.ticker, ds, y, news_id, txt
FROM closes c LEFT JOIN named n ON n.ticker = c.ticker AND news_date = ds
"""
