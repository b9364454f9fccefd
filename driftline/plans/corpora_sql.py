"""DuckDB SQL reference queries for :mod:`driftline.plans.corpora`, excluding the random splits."""

from driftline.plans.inputs_sql import (
    HEADLINES_CTE,
    MOOD_DOCUMENTS_CTE,
    PANEL_CTE,
    PHRASES_CTE,
    SERIES_CTE,
    direction_labels_sql,
)


def _direction_corpus_sql(news_table: str, series_table: str) -> str:
    return f"""WITH {PANEL_CTE}, {HEADLINES_CTE}
    SELECT news_id, 'T' || (row_number() OVER (ORDER BY news_id) - 1) AS text_id,
        txt, news_date, rise
    FROM {news_table} JOIN ({direction_labels_sql(series_table)}) ON ds = news_date WHERE ticker = 'EURUSD=X'
    """


LABEL_COUNTS = f"""WITH {PHRASES_CTE}
SELECT raw_label, sentiment_id, count(*) AS n_lines, count(DISTINCT txt) AS n_texts
FROM phrases GROUP BY raw_label, sentiment_id
"""

NUMBERED_PHRASES = f"""WITH {PHRASES_CTE}
SELECT line_id, 'T' || (row_number() OVER (ORDER BY line_id) - 1) AS text_id, txt, sentiment_id
FROM phrases
"""

MOOD_CORPUS = f"""WITH {MOOD_DOCUMENTS_CTE}
SELECT line_id, split_name, text_id, coalesce(array_to_string(tokens, ' '), '') AS tokens,
    len(moods.tokens)::INT AS n_tokens,
    coalesce(array_to_string([list_contains(label_ids, id)::INT FOR id IN ids], ''), '') AS cats
FROM moods, (SELECT list(line_no ORDER BY line_no) AS ids FROM mood_categories)
"""

HEADLINE_DIRECTIONS = _direction_corpus_sql("headlines", "study_closes")

SCRAPED_ROW_DIRECTIONS = _direction_corpus_sql("dated_news", "panel")

TICKER_DIRECTION_CORPUS = f"""WITH {SERIES_CTE}, {HEADLINES_CTE},
labelled AS (
    SELECT n.*, rise, dense_rank() OVER (ORDER BY news_date) AS day_no
    FROM named n JOIN ({direction_labels_sql("closes")}) d ON d.ticker = n.ticker AND ds = news_date),
sizes AS (
    SELECT max(day_no) AS n_days, floor(n_days * 0.7::DOUBLE) AS n_train,
        floor((n_days - n_train) * (2 / 3)) AS n_test
    FROM labelled)
SELECT news_id, ticker, 'T' || (row_number() OVER (ORDER BY news_id, ticker) - 1) AS text_id,
    txt, news_date, rise,
    CASE WHEN day_no <= n_train THEN 'train' WHEN day_no <= n_train + n_test THEN 'test'
        ELSE 'dev' END AS split_name
FROM labelled, sizes
"""
