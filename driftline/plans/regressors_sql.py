"""DuckDB SQL equivalents of the jobs in :mod:`driftline.plans.regressors`."""

from itertools import combinations

from driftline.plans.inputs_sql import PANEL_CTE, PEARSON_EXPR

_ECONOMIC_COLUMNS = ("consumer_price_index", "gdp_us", "inflation")


def _correlations_sql(table: str, *columns: str) -> str:
    pairs_sql = " UNION ALL ".join(
        f"""SELECT ticker, '{a}' AS col_a, '{b}' AS col_b,
            CASE WHEN {b} IS NOT NULL THEN {a} END AS a,
            CASE WHEN {a} IS NOT NULL THEN {b} END AS b FROM {table}"""
        for a, b in combinations(columns, 2)
    )
    return f"""
    SELECT ticker, col_a, col_b, count(a) AS n, {PEARSON_EXPR} AS correlation
    FROM ({pairs_sql}) GROUP BY ticker, col_a, col_b
    """


LAGGED_PANEL = f"WITH {PANEL_CTE} SELECT * FROM panel"

INCOMPLETE_ROWS = f"""WITH {PANEL_CTE}
SELECT ticker, ds, y, concat_ws(',',
    CASE WHEN consumer_price_index IS NULL THEN 'consumer_price_index' END,
    CASE WHEN gdp_us IS NULL THEN 'gdp_us' END,
    CASE WHEN inflation IS NULL THEN 'inflation' END) AS missing_columns
FROM lagged ANTI JOIN panel USING (ticker, ds)
"""

LAGGED_CORRELATIONS = f"""WITH {PANEL_CTE}
{_correlations_sql("lagged", "y", *_ECONOMIC_COLUMNS, "covid_us", "covid_eu")}
"""

SHIFTED_CORRELATIONS = f"""WITH {PANEL_CTE},
pairings AS (
    SELECT ticker, y, consumer_price_index, gdp_us, inflation
    FROM closes JOIN economy ON obs_date = ds - 14 JOIN case_counts ON report_date = obs_date
    WHERE continent IN ('Europe', 'North America')),
matches AS (SELECT ticker, count(*) AS n_matches FROM pairings GROUP BY ticker),
combinations AS (SELECT DISTINCT * FROM pairings)
SELECT ticker, col_a, col_b, n_matches, n, correlation
FROM ({_correlations_sql("combinations", "y", *_ECONOMIC_COLUMNS)}) JOIN matches USING (ticker)
"""

ECONOMIC_DATA_IN_DATE_RANGE = f"""WITH {PANEL_CTE}
SELECT * FROM economy
WHERE obs_date BETWEEN (SELECT min(ds) FROM closes) AND (SELECT max(ds) FROM closes)
"""

CONTINENT_CASES = """
SELECT continent, report_date, count(*) AS n_reports,
    coalesce(sum(new_cases) FILTER (isfinite(new_cases)), 0) AS new_cases
FROM case_counts WHERE continent IS NOT NULL GROUP BY continent, report_date
"""

VACCINATION_RATES = """
SELECT report_date, count(rate) AS n_values, avg(rate) AS vaccination_rate
FROM (
    SELECT *, CASE WHEN isfinite(total_vaccinations_per_hundred)
        THEN total_vaccinations_per_hundred END AS rate
    FROM vaccinations)
WHERE iso_code IN (SELECT iso_code FROM watch_countries) GROUP BY report_date
"""
