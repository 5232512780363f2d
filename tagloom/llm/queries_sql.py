"""DuckDB equivalents of the queries in :mod:`tagloom.llm.queries` that can be expressed in SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(13, len(words)) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size, array_to_string(words[first:first + size - 1], ' ') AS run
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first FROM items WHERE size > 0)
), texts AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first, unnest(list_transform(
        range(1, len(words) - size + 2), lambda n: array_to_string(words[n:n + size - 1], ' ')
    )) AS run
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(first, first + size)) AS place
        FROM runs JOIN windows USING (run)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWERCASE_TEXT}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS is_dropped
    FROM keyed
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (is_dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT is_dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

# Match both cases explicitly, because DuckDB's case folding is not limited to ASCII.
_SECRET_NAMES = "".join(
    f"[{letter}{letter.upper()}]" if letter.isalpha() else letter
    for letter in "password|passwd|secret|token|api_?key"
)
_ASSIGNMENT = f"""({_SECRET_NAMES})["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)"""


def _build_matches_sql(
    sort_order: int, kind: str, pattern: str, group: int, min_chars: int
) -> str:
    return f"""
    SELECT doc_id, {sort_order} AS place, '{kind}' AS kind, stop - length(whole) AS start, stop
    FROM (
        SELECT *, sum(length(gap || whole)) OVER (PARTITION BY doc_id ORDER BY match_no) AS stop
        FROM (
            SELECT
                doc_id,
                unnest(gaps) AS gap,
                generate_subscripts(gaps, 1) AS match_no,
                unnest(regexp_extract_all(text, '{pattern}')) AS whole,
                unnest(regexp_extract_all(text, '{pattern}', {group})) AS secret
            FROM (SELECT *, regexp_split_to_array(text, '{pattern}') AS gaps FROM documents)
        )
    )
    WHERE length(secret) >= {min_chars}"""


BASE_SECRETS = f"""
WITH secrets AS (
    {_build_matches_sql(1, "assign", _ASSIGNMENT, 2, 6)}
    UNION ALL {_build_matches_sql(2, "access", "AKIA[A-Z0-9]+", 0, 20)}
    UNION ALL {_build_matches_sql(3, "hex", "[0-9a-f]+", 0, 24)}
)
SELECT
    doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, place), ''))
        AS base_sha256
FROM documents LEFT JOIN secrets USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_SEARCH_RESULTS = f"""
WITH frequencies AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_WORDS}) AS term FROM documents)
    GROUP BY ALL
), lengths AS (
    SELECT doc_id, sum(tf)::BIGINT AS n FROM frequencies GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS n_documents, sum(n)::BIGINT AS n_terms FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT AS w
    FROM (SELECT term, count(*) AS df FROM frequencies GROUP BY term), corpus
), dampings AS (
    SELECT doc_id, 100 - 75 + (75 * n * n_documents) // n_terms AS m FROM lengths, corpus
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, unnest({_WORDS}) AS term FROM benchmark)
    JOIN weights USING (term)
    JOIN frequencies USING (term)
    JOIN dampings USING (doc_id)
    GROUP BY ALL
)
SELECT
    item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id,
    score
FROM scores
WHERE score > 0
QUALIFY rank <= 10
"""
