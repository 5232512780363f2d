"""What the queries of :mod:`tagloom.plans.vocabularies` return, in DuckDB SQL."""

from tagloom.plans import inputs_sql
from tagloom.plans.inputs_sql import (
    CLEAN_ROWS,
    REQUESTS,
    STREAM,
    TAG_ID,
    VECTORS,
    WORD_VOCAB,
    WORDS,
)

FIRST_SEEN_VOCAB = f"""
WITH {STREAM}
SELECT word, row_number() OVER (ORDER BY min(token_no)) - 1 AS word_id, count(*) AS n_seen,
    min(line_id) AS first_line_id
FROM stream WHERE split_name = 'train' GROUP BY word"""

FREQUENCY_VOCAB = f"WITH {WORD_VOCAB} FROM vocab"

TAG_VOCAB = f"WITH {inputs_sql.TAG_VOCAB} FROM tag_vocab"

EXTEND_VOCABULARY = f"""
WITH {STREAM},
stored AS (
    SELECT entry_text AS word, entry_no FROM checkpoint_vocab
    WHERE model_name = 'word_lm' AND list_name = 'word'),
seen AS (
    SELECT word, count(*) AS n, min(token_no) AS first_no
    FROM stream WHERE split_name = 'train' GROUP BY word)
SELECT word, row_number() OVER (ORDER BY entry_no NULLS LAST, first_no) - 1 AS word_id,
    entry_no IS NULL AS is_new, coalesce(n, 0) AS n_seen
FROM stored FULL JOIN seen USING (word)"""

ENCODE_STRICT = """
WITH words AS (
    SELECT sentence_id, split_name, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS word
    FROM tagged_sentences),
vocab AS (
    SELECT word, row_number() OVER (ORDER BY min([sentence_id, pos])) - 1 AS word_id
    FROM words WHERE split_name = 'train' GROUP BY word),
encoded AS (
    SELECT sentence_id, list(word_id ORDER BY pos) AS ids, count(*) - count(word_id) AS n,
        arg_min(word, pos) FILTER (word_id IS NULL) AS first_unseen
    FROM words LEFT JOIN vocab USING (word) GROUP BY sentence_id)
SELECT sentence_id, IF(n > 0, NULL, coalesce(ids, [])) AS word_ids,
    coalesce(n, 0)::INT AS n_unseen, first_unseen
FROM tagged_sentences LEFT JOIN encoded USING (sentence_id)"""

ENCODE_WITH_UNKNOWN = f"""
WITH {WORD_VOCAB},
encoded AS (
    SELECT sentence_id, list(coalesce(word_id, 0) ORDER BY pos) AS ids,
        list(word ORDER BY pos) FILTER (coalesce(word_id, 0) = 0) AS words
    FROM lowered LEFT JOIN vocab USING (word) GROUP BY sentence_id)
SELECT sentence_id, coalesce(ids, []) AS word_ids, coalesce(words, []) AS unknowns
FROM tagged_sentences LEFT JOIN encoded USING (sentence_id)"""

ENCODE_TAGS = f"""
WITH {CLEAN_ROWS}
SELECT sentence_key,
    (row_number() OVER (PARTITION BY sentence_key ORDER BY row_id) - 1)::INT AS pos,
    tag, {TAG_ID} AS tag_id
FROM clean QUALIFY bool_and(tag_id IS NOT NULL) OVER (PARTITION BY sentence_key)"""

UNKNOWN_TOKENS = f"""
WITH {REQUESTS}, {WORD_VOCAB},
words AS (
    SELECT request_id, generate_subscripts(tokens, 1) AS pos, lower(unnest(tokens)) AS word
    FROM requests),
missed AS (
    SELECT request_id, list(word ORDER BY pos) AS found
    FROM words LEFT JOIN vocab USING (word) WHERE coalesce(word_id, 0) = 0 GROUP BY request_id)
SELECT request_id, coalesce(found, []) AS unknowns
FROM requests LEFT JOIN missed USING (request_id)"""

DECODE_IDS = """
WITH logged AS (SELECT DISTINCT score_id, word_nos, gold_nos FROM scored_sentences),
numbers AS (
    SELECT score_id, 'word' AS list_name, generate_subscripts(word_nos, 1) AS pos,
        unnest(word_nos) AS entry_no
    FROM logged
    UNION ALL
    SELECT score_id, 'ud_tag', generate_subscripts(gold_nos, 1), unnest(gold_nos) FROM logged),
entries AS (FROM checkpoint_vocab WHERE model_name = 'bi_tagger'),
decoded AS (
    SELECT score_id, count(*) - count(entry_text) AS n,
        list(coalesce(entry_text, '<bad>') ORDER BY pos) FILTER (list_name = 'word') AS w,
        list(coalesce(entry_text, '<bad>') ORDER BY pos) FILTER (list_name = 'ud_tag') AS t
    FROM numbers LEFT JOIN entries USING (list_name, entry_no) GROUP BY score_id)
SELECT score_id, IF(word_nos IS NULL, NULL, coalesce(w, [])) AS words,
    IF(gold_nos IS NULL, NULL, coalesce(t, [])) AS tags, coalesce(n, 0)::INT AS n_bad
FROM logged LEFT JOIN decoded USING (score_id)"""

UNKNOWN_RATE_BY_SPLIT = f"""
WITH split AS (
    SELECT text, CASE (doc_id % 10 + 10) % 10
        WHEN 8 THEN 'valid' WHEN 9 THEN 'test' ELSE 'train' END AS split_name
    FROM documents),
words AS (SELECT split_name, lower(unnest(regexp_extract_all(text, {WORDS}))) AS word FROM split),
vocab AS (
    SELECT word FROM words WHERE split_name = 'train' GROUP BY word HAVING count(*) >= 2
    UNION SELECT '<unk>' UNION SELECT '<pad>'),
counts AS (
    SELECT split_name, count(*) AS n,
        count(*) FILTER (word = '<unk>' OR word NOT IN (FROM vocab)) AS unknowns
    FROM words GROUP BY split_name)
SELECT split_name, count(*) AS n_documents, coalesce(n, 0) AS n_tokens,
    coalesce(unknowns, 0) AS n_unknown, unknowns / n AS unknown_rate,
    (SELECT count(*) FROM vocab) AS vocab_size
FROM split LEFT JOIN counts USING (split_name) GROUP BY split_name, n, unknowns"""

VOCABULARY_CUTOFF_SWEEP = f"""
WITH {WORD_VOCAB},
cells AS (SELECT DISTINCT unnest([1, 2, 3, 5, 10]) AS min_freq, split_name FROM tagged_sentences)
SELECT min_freq, split_name,
    (SELECT 2 + count(*) FROM train_counts t
        WHERE t.n_seen >= min_freq AND t.word NOT IN ('<unk>', '<pad>')) AS vocab_size,
    count(word) AS n_tokens,
    count(word) FILTER (word = '<unk>' OR word != '<pad>' AND coalesce(n_seen, 0) < min_freq)
        AS n_unknown,
    n_unknown / nullif(n_tokens, 0) AS unknown_rate
FROM cells LEFT JOIN lowered USING (split_name) LEFT JOIN train_counts USING (word)
GROUP BY min_freq, split_name"""

VECTOR_COVERAGE = f"""
WITH {WORD_VOCAB}, {VECTORS},
marked AS (
    SELECT *, word IN (SELECT word FROM vocab) AS in_vocab,
        word IN (SELECT word FROM vectors) AS has_vector,
        count(*) OVER (PARTITION BY split_name) AS n_split
    FROM lowered)
SELECT split_name, in_vocab, has_vector, count(DISTINCT word) AS n_words, count(*) AS n_tokens,
    count(*) / max(n_split) AS token_share
FROM marked GROUP BY ALL"""
