"""What the queries of :mod:`tagloom.plans.corpus` return, in DuckDB SQL."""

from tagloom.plans.inputs_sql import (
    CLEAN_ROWS,
    COLLAPSED_TAG,
    REQUESTS,
    SPLIT_SENTENCES,
    STREAM,
    TAG_ID,
    TAG_VOCAB,
    WORD_VOCAB,
    WORDS,
)

FORWARD_FILL = f"WITH {CLEAN_ROWS} FROM filled"

COLLAPSE_TAGS = f"SELECT * REPLACE ({COLLAPSED_TAG} AS pos_tag) FROM token_rows"

ASSEMBLE_SENTENCES = f"""
WITH {CLEAN_ROWS}
SELECT sentence_key, min(row_id) AS first_row_id, count(*)::INT AS n_tokens,
    list(word ORDER BY row_id) AS words, list(tag ORDER BY row_id) AS tags
FROM clean GROUP BY sentence_key"""

DISTINCT_TAGS = f"""
WITH {CLEAN_ROWS}
SELECT tag, {TAG_ID} AS tag_id, count(*) AS n_tokens, count(DISTINCT sentence_key) AS n_sentences
FROM clean GROUP BY tag"""

ORDERED_SPLIT = f"WITH {SPLIT_SENTENCES} FROM split"

TAKE_FRACTION = """
SELECT * EXCLUDE split_name, row_number() OVER (ORDER BY sentence_id) - 1 AS sentence_no
FROM tagged_sentences WHERE split_name = 'train'
QUALIFY sentence_no < floor(count(*) OVER () * 0.2::DOUBLE)"""

TAKE_SENTENCES = """
SELECT split_name,
    row_number() OVER (PARTITION BY split_name ORDER BY sentence_id) - 1 AS sentence_no,
    sentence_id, tokens, ptb_tags
FROM tagged_sentences QUALIFY sentence_no < 10"""

TOKENIZE_LINES = (
    f"WITH {STREAM} SELECT line_id, tokens, len(tokens)::INT AS n_tokens FROM lines"
)

TOKENIZE_TEXT = f"""
WITH {REQUESTS}
SELECT request_id, tokens, [lower(token) FOR token IN tokens] AS lower_tokens FROM requests"""

LOWERCASE_TOKENS = """
SELECT * REPLACE ([lower(token) FOR token IN tokens] AS tokens) FROM tagged_sentences"""

TAG_DISTRIBUTION = f"""
WITH {TAG_VOCAB}
SELECT split_name, tagset, tag, count(*) AS n_tokens,
    count(*) / sum(count(*)) OVER (PARTITION BY split_name, tagset) AS tag_share
FROM tags GROUP BY split_name, tagset, tag"""

CORPUS_STATS = f"""
WITH {WORD_VOCAB}, {TAG_VOCAB}
SELECT split_name, count(*) AS n_sentences,
    coalesce(sum(len(tokens)), 0)::BIGINT AS n_tokens,
    coalesce(max(len(tokens)), 0)::INT AS max_length,
    (SELECT count(DISTINCT word) FROM lowered WHERE split_name = s.split_name) AS n_words,
    ceil(count(*) / 128)::BIGINT AS n_batches,
    (SELECT count(*) FROM vocab) AS vocab_size,
    (SELECT count(*) FROM tag_vocab WHERE tagset = 'ud')::INT AS n_ud_tags,
    (SELECT count(*) FROM tag_vocab WHERE tagset = 'ptb')::INT AS n_ptb_tags
FROM tagged_sentences s GROUP BY split_name"""

LANGUAGE_CORPUS_STATS = f"""
WITH {STREAM}
SELECT split_name, count(DISTINCT line_id) AS n_lines, count(*) AS n_tokens,
    count(DISTINCT word) AS n_words,
    count(*) FILTER (word NOT IN (SELECT word FROM stream WHERE split_name = 'train')) AS n_unseen,
    n_tokens // 20 AS lane_length, (n_tokens % 20)::INT AS n_dropped,
    IF(lane_length = 0, 0, (lane_length - 1) // 30) AS n_windows
FROM stream GROUP BY split_name"""


def _rule_pattern_sql(rule_kind: str) -> str:
    return f"""coalesce(string_agg(regexp_escape(rule_text), '|' ORDER BY length(rule_text) DESC)
        FILTER (rule_kind = '{rule_kind}'), '[^\\s\\S]')"""


TOKENIZE_PROSE = rf"""
WITH RECURSIVE rules AS (
    SELECT '^(?:' || {_rule_pattern_sql("prefix")} || ')' AS opening,
        '(?:' || {_rule_pattern_sql("suffix")} || ')$' AS ending,
        '\p{{Nd}}(' || {_rule_pattern_sql("unit")} || ')$' AS unit,
        {_rule_pattern_sql("address")} AS address,
        '^(.*?[\pL\pM])(' || {_rule_pattern_sql("infix")} || ')(\pL.*)$' AS compound,
        map_from_entries(
            list((rule_text, IF(len(pieces) > 0, pieces, [rule_text])))
            FILTER (rule_kind = 'special')) AS special
    FROM token_rules WHERE rule_text != ''),
requests AS (
    SELECT DISTINCT request_id, regexp_extract_all(raw_text, {WORDS}) AS chunks
    FROM prose_requests),
peeling(chunk, before, rest, after, is_done) AS (
    SELECT DISTINCT chunk, []::VARCHAR[], chunk, []::VARCHAR[], false
    FROM (SELECT unnest(chunks) AS chunk FROM requests)
    UNION ALL
    SELECT chunk,
        IF(step = 'prefix', before || [prefix], before),
        CASE step WHEN 'prefix' THEN rest[length(prefix) + 1:]
            WHEN 'suffix' THEN rest[:length(rest) - length(suffix)] ELSE rest END,
        IF(step = 'suffix', [suffix] || after, after),
        step = 'stop'
    FROM (
        SELECT peeling.*, regexp_extract(rest, opening) AS prefix,
            right(rest, greatest(
                length(regexp_extract(rest, ending)), length(regexp_extract(rest, unit, 1))
            )) AS suffix,
            CASE WHEN map_contains(special, rest) OR rest IN (prefix, suffix)
                    OR prefix || suffix = '' THEN 'stop'
                WHEN prefix = '' OR map_contains(special, rest[:length(rest) - length(suffix)])
                    THEN 'suffix'
                ELSE 'prefix' END AS step
        FROM peeling, rules WHERE NOT is_done)),
parting(chunk, before, rest, after) AS (
    SELECT chunk,
        before || coalesce(special[rest], IF(regexp_matches(rest, address), [rest], [])),
        IF(map_contains(special, rest) OR regexp_matches(rest, address), '', rest),
        after
    FROM peeling, rules WHERE is_done
    UNION ALL
    SELECT chunk,
        before || IF(regexp_matches(rest, compound),
            [regexp_extract(rest, compound, 1), regexp_extract(rest, compound, 2)], [rest]),
        regexp_extract(rest, compound, 3),
        after
    FROM parting, rules WHERE rest != ''),
cut AS (
    SELECT request_id, flatten(list(before || after ORDER BY place)) AS tokens
    FROM (SELECT *, unnest(chunks) AS chunk, generate_subscripts(chunks, 1) AS place FROM requests)
    JOIN parting USING (chunk)
    WHERE rest = '' GROUP BY request_id)
SELECT request_id, coalesce(tokens, []) AS tokens FROM requests LEFT JOIN cut USING (request_id)"""
