"""DuckDB SQL equivalent of the closes table written by :mod:`driftline.plans.stored`."""

FULL_HISTORY_CLOSES = """
SELECT ticker, quote_date AS ds, close_rate AS y FROM fx_quotes WHERE isfinite(close_rate)
QUALIFY row_number() OVER (
    PARTITION BY ticker, quote_date ORDER BY fetched_at DESC, close_rate DESC) = 1
"""
