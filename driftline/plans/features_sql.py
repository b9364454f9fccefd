"""DuckDB SQL reference queries for :mod:`driftline.plans.features`."""

from driftline.plans.inputs_sql import MOOD_DOCUMENTS_CTE, WORD_VECTORS_CTE

_SPANS_CTE = f"""{MOOD_DOCUMENTS_CTE},
starts AS (
    SELECT *, unnest(range(0, len(tokens), 96))::INT AS first_token FROM moods
    WHERE split_name NOT IN ('train', 'dev') OR len(tokens) < 500),
spans AS (
    SELECT line_id, first_token // 96 AS span_no, split_name, first_token,
        tokens[first_token + 1 : first_token + 128] AS tokens
    FROM starts WHERE first_token = 0 OR first_token - 96 + 128 < len(starts.tokens))
"""

# DuckDB lowercases one code point at a time, so the dotted I and final sigma are special-cased.
TOKEN_ATTRIBUTES = rf"""WITH {MOOD_DOCUMENTS_CTE},
vocabulary AS (
    SELECT token, count(*) AS n_occurrences
    FROM (SELECT unnest(tokens) AS token FROM moods) GROUP BY token),
classified AS (
    SELECT *, [
        CASE WHEN regexp_matches(c, '\p{{Lu}}') THEN 'X' WHEN regexp_matches(c, '\pL') THEN 'x'
            WHEN regexp_matches(c, '\p{{Nd}}') THEN 'd' ELSE c END
        FOR c IN regexp_extract_all(token, '(?s).')] AS kinds
    FROM vocabulary)
SELECT token, n_occurrences,
    lower(regexp_replace(replace(token, 'İ', 'i' || chr(775)), '(\pL)Σ$', '\1ς')) AS norm,
    left(token, 1) AS prefix, right(token, 3) AS suffix,
    array_to_string([k FOR k, i IN kinds IF i <= 4 OR kinds[i - 4 : i - 1] <> [k, k, k, k]], '')
        AS shape
FROM classified
"""

COUNTED_NGRAMS = f"""WITH {MOOD_DOCUMENTS_CTE},
starts AS (
    SELECT line_id, tokens, gram_size, unnest(range(1, len(tokens) - gram_size + 2)) AS i
    FROM moods, (VALUES (2), (3)) sizes (gram_size))
SELECT line_id, array_to_string(tokens[i : i + gram_size - 1], ' ') AS gram, gram_size,
    count(*)::INT AS n_occurrences
FROM starts GROUP BY line_id, gram, gram_size
"""

VECTOR_COMPONENTS = f"WITH {WORD_VECTORS_CTE} SELECT * FROM vectors"

POOLED_VECTORS = f"""WITH {MOOD_DOCUMENTS_CTE}, {WORD_VECTORS_CTE},
means AS (
    SELECT line_id, dim, count(*)::INT AS n_known, avg(component) AS mean
    FROM (SELECT line_id, unnest(tokens) AS token FROM moods) JOIN vectors USING (token)
    GROUP BY line_id, dim)
SELECT line_id, dim, coalesce(n_known, 0) AS n_known,
    CASE WHEN abs(mean) >= 1e-12 THEN mean ELSE 0 END AS component
FROM (SELECT line_id, unnest(range(16))::INT AS dim FROM moods) LEFT JOIN means USING (line_id, dim)
"""

SPAN_TEXTS = f"""WITH {_SPANS_CTE}
SELECT line_id, span_no, split_name, first_token, len(tokens)::INT AS n_tokens,
    array_to_string(tokens, ' ') AS span_text
FROM spans
"""

POOLED_SPANS = f"""WITH {_SPANS_CTE}, {WORD_VECTORS_CTE},
sums AS (
    SELECT line_id, dim, sum(component / n_tokens) AS total
    FROM (SELECT line_id, len(tokens) AS n_tokens, unnest(tokens) AS token FROM spans)
    JOIN vectors USING (token) GROUP BY line_id, dim),
counted AS (SELECT line_id, count(*)::INT AS n_spans FROM spans GROUP BY line_id)
SELECT line_id, dim, n_spans,
    CASE WHEN abs(total / n_spans) >= 1e-12 THEN total / n_spans ELSE 0 END AS component
FROM (SELECT *, unnest(range(16))::INT AS dim FROM counted) LEFT JOIN sums USING (line_id, dim)
"""
