"""DuckDB reference query for :mod:`driftline.plans.profiling`."""

_COLUMNS_BY_TABLE = {
    "fx_quotes": ("ticker", "quote_date", "close_rate", "fetched_at"),
    "news_raw": ("news_id", "scrape_file", "txt", "url", "date_text"),
    "case_counts": ("area_id", "iso_code", "continent", "report_date", "new_cases"),
    "vaccinations": (
        "area_id",
        "iso_code",
        "report_date",
        "total_vaccinations_per_hundred",
    ),
    "macro_series": ("obs_date", "cpiaucsl", "gdp", "t10yie"),
}

COLUMN_PROFILES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        replace(lower(typeof(min({column}))), 'varchar', 'string') AS data_type, count(*) AS n_rows,
        count({column}) FILTER (typeof({column}) <> 'DOUBLE' OR {column}::TEXT NOT LIKE '%nan')
            AS n_present,
        (n_rows - n_present) / nullif(n_rows, 0) AS missing_share, n_present < n_rows AS any_missing
    FROM {table}
    """ for table, columns in _COLUMNS_BY_TABLE.items() for column in columns)
