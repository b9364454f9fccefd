"""DuckDB CTEs for the preprocessed inputs, shared by the other SQL modules.

The SQL favours simplicity over scalability, so that it serves as an independent reference
implementation for validating the Spark jobs.
"""

SERIES_CTE = """
closes AS (
    SELECT ticker, quote_date AS ds, close_rate AS y FROM fx_quotes
    WHERE quote_date >= DATE '2010-01-01' AND isfinite(close_rate)
    QUALIFY row_number() OVER (
        PARTITION BY ticker, quote_date ORDER BY fetched_at DESC, close_rate DESC) = 1),
study_closes AS (SELECT * FROM closes WHERE ds >= DATE '2020-01-01')
"""

# Requires a preceding CTE or table named ``closes``.
GAP_FILL_CTE = """
calendar AS (SELECT ds, row_number() OVER (ORDER BY ds) AS day_no FROM closes GROUP BY ds),
grid AS (
    SELECT ticker, ds, day_no, y
    FROM (SELECT DISTINCT ticker FROM closes) CROSS JOIN calendar
    LEFT JOIN closes USING (ticker, ds)),
aligned AS (
    SELECT g.*, g.y IS NOT NULL AS observed,
        p.ds AS prev_ds, p.y AS prev_y, n.ds AS next_ds, n.y AS next_y,
        coalesce(g.y, p.y + (n.y - p.y) * ((g.day_no - p.day_no) / (n.day_no - p.day_no)), p.y)
            AS interpolated
    FROM grid g
    ASOF LEFT JOIN (FROM grid WHERE y IS NOT NULL) p ON g.ticker = p.ticker AND g.ds >= p.ds
    ASOF LEFT JOIN (FROM grid WHERE y IS NOT NULL) n ON g.ticker = n.ticker AND g.ds <= n.ds),
filled AS (
    SELECT ticker, ds, interpolated AS y, observed FROM aligned
    WHERE prev_ds IS NOT NULL AND next_ds IS NOT NULL),
returns AS (
    SELECT *, y / nullif(lag(y) OVER (PARTITION BY ticker ORDER BY ds), 0) - 1 AS daily_return
    FROM filled QUALIFY daily_return IS NOT NULL)
"""

FILLED_SERIES_CTE = f"{SERIES_CTE}, {GAP_FILL_CTE}"

PANEL_CTE = f"""{SERIES_CTE},
economy AS (
    SELECT obs_date,
        CASE WHEN isfinite(cpiaucsl) THEN cpiaucsl END AS consumer_price_index,
        CASE WHEN isfinite(gdp) THEN gdp END AS gdp_us,
        CASE WHEN isfinite(t10yie) THEN t10yie END AS inflation
    FROM macro_series),
epidemic AS (
    SELECT report_date,
        sum(new_cases) FILTER (continent = 'North America') AS us,
        sum(new_cases) FILTER (continent = 'Europe') AS eu
    FROM case_counts WHERE isfinite(new_cases) GROUP BY report_date),
lagged AS (
    SELECT ticker, ds, y, consumer_price_index, gdp_us, inflation,
        coalesce(us, 0) AS covid_us, coalesce(eu, 0) AS covid_eu
    FROM closes
    LEFT JOIN economy ON obs_date = ds - 14
    LEFT JOIN epidemic ON report_date = ds - 14),
panel AS (FROM lagged WHERE COLUMNS(*) IS NOT NULL)
"""

HEADLINES_CTE = r"""
date_tokens AS (
    SELECT *, regexp_extract(date_text, '[^\p{Z}\t-\r\x{85}]+') AS date_token FROM news_raw),
dated_news AS (
    SELECT news_id, txt AS raw_txt, date_text,
        replace(replace(txt, chr(10), ''), chr(9), '') AS txt,
        CASE WHEN regexp_full_match(date_token, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
            THEN try_strptime(date_token, '%d-%m-%Y')::DATE END AS news_date
    FROM date_tokens WHERE date_tokens.txt <> ''),
headlines AS (
    SELECT min(news_id) AS news_id, txt, news_date FROM dated_news
    WHERE news_date >= DATE '2020-01-01' GROUP BY raw_txt, date_text, txt, news_date),
named AS (
    SELECT news_id, ticker, txt, news_date
    FROM headlines
    JOIN (SELECT DISTINCT ticker, split_part(ticker, '=', 1) AS keyword FROM fx_quotes)
        ON keyword <> '' AND contains(txt, keyword))
"""

PHRASES_CTE = """
phrase_parts AS (
    SELECT line_id, unnest(regexp_extract(line_text, '(?s)^(.*)@([^@]*)$', ['txt', 'raw_label']))
    FROM phrase_lines),
phrases AS (
    SELECT *, CASE raw_label WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 ELSE 2 END AS sentiment_id
    FROM phrase_parts WHERE txt <> '')
"""

MOOD_DOCUMENTS_CTE = r"""
mood_fields AS (
    SELECT line_id, left(file_name, -4) AS split_name, string_split(line_text, chr(9)) AS fields,
        [CASE WHEN regexp_full_match(item, '[0-9]+') THEN try_cast(item AS BIGINT) END
            FOR item IN string_split(fields[2], ',') IF item <> ''] AS label_ids
    FROM mood_lines WHERE ends_with(file_name, '.tsv')),
unknown_labels AS (
    FROM (SELECT line_id, unnest(label_ids) AS line_no FROM mood_fields)
    ANTI JOIN mood_categories USING (line_no)),
moods AS (
    SELECT line_id, split_name, fields[3] AS text_id, label_ids,
        regexp_extract_all(fields[1], '[\p{L}\p{M}\p{N}]+|[^\p{Z}\t-\r\x{85}]') AS tokens
    FROM mood_fields ANTI JOIN unknown_labels USING (line_id) WHERE len(fields) = 3)
"""

WORD_VECTORS_CTE = r"""
vector_items AS (
    SELECT line_no, [item FOR item IN string_split(line_text, ' ') IF item <> ''] AS items,
        [try_cast(item AS DOUBLE) FOR item IN items[2:]
            IF regexp_full_match(item, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(item AS DOUBLE))] AS numbers
    FROM vector_lines),
vectors AS (
    SELECT token, unnest(range(16))::INT AS dim, unnest(numbers) AS component
    FROM (
        SELECT items[1] AS token, arg_min(numbers, line_no) AS numbers FROM vector_items
        WHERE len(items) = 17 AND len(numbers) = 16 GROUP BY token))
"""

# Aggregate expression. In each row, ``a`` and ``b`` must be both non-null or both null.
PEARSON_EXPR = "CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END"

# Aggregate expressions over the ``y`` and ``yhat`` columns.
ERROR_METRIC_EXPRS = """
count(*) AS n_scored, avg(abs(yhat - y)) AS mae,
100 * avg(abs(yhat - y)) / nullif(avg(y), 0) AS pct_mae,
sqrt(avg((yhat - y) * (yhat - y))) AS rmse, avg(yhat - y) AS bias
"""


def direction_labels_sql(series_table: str) -> str:
    """Build a query that labels each row of ``series_table`` with the direction five rows ahead."""
    return f"""
    SELECT ticker, ds, y, lead(ds, 5) OVER w AS future_ds, lead(y, 5) OVER w AS future_y,
        future_y - y AS difference, (future_y > y)::INT AS rise
    FROM {series_table} WINDOW w AS (PARTITION BY ticker ORDER BY ds) QUALIFY future_y IS NOT NULL
    """
