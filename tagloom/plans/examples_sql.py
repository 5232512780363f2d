"""What the queries of :mod:`tagloom.plans.examples` return, in DuckDB SQL."""

from tagloom.plans.inputs_sql import (
    SPLIT_SENTENCES,
    STREAM,
    TAG_ID,
    TAG_VOCAB,
    TREEBANK,
    WORD_VOCAB,
    WORDS,
)

PREPARE_CSV_CORPUS = f"""
WITH {SPLIT_SENTENCES},
kept AS (SELECT *, {TAG_ID} AS tag_id FROM clean JOIN split USING (sentence_key) WHERE is_kept),
vocab AS (
    SELECT word, row_number() OVER (ORDER BY min([sentence_no, row_id])) - 1 AS word_id
    FROM kept GROUP BY word)
SELECT sentence_key, sentence_no, list(word_id ORDER BY row_id) AS word_ids,
    list(tag_id ORDER BY row_id) AS tag_ids
FROM kept JOIN vocab USING (word) GROUP BY ALL HAVING count(tag_id) = count(*)"""

PREPARE_TREEBANK_CORPUS = f"""
WITH {TREEBANK},
positions AS (
    SELECT first_line_id, split_name, generate_subscripts(tokens, 1) AS pos,
        lower(unnest(tokens)) AS word, unnest(ud_tags) AS ud, unnest(ptb_tags) AS ptb
    FROM treebank WHERE is_valid),
entries AS (UNPIVOT positions ON word, ud, ptb INTO NAME kind VALUE entry),
ids AS (
    SELECT kind, entry, (kind = 'word')::INT
        + row_number() OVER (PARTITION BY kind ORDER BY count(*) DESC, entry) AS id
    FROM entries
    WHERE split_name = 'train' AND entry != '<pad>' AND NOT (kind = 'word' AND entry = '<unk>')
    GROUP BY kind, entry HAVING kind != 'word' OR count(*) >= 2
    UNION ALL VALUES ('word', '<pad>', 1), ('ud', '<pad>', 0), ('ptb', '<pad>', 0))
SELECT first_line_id, split_name,
    list(coalesce(id, 0) ORDER BY pos) FILTER (kind = 'word') AS word_ids,
    list(coalesce(id, -1) ORDER BY pos) FILTER (kind = 'ud') AS ud_ids,
    list(coalesce(id, -1) ORDER BY pos) FILTER (kind = 'ptb') AS ptb_ids
FROM entries LEFT JOIN ids USING (kind, entry) GROUP BY ALL"""

PREPARE_LANGUAGE_CORPUS = f"""
WITH {STREAM},
vocab AS (
    SELECT word, row_number() OVER (ORDER BY min(token_no)) - 1 AS word_id
    FROM stream WHERE split_name = 'train' GROUP BY word),
encoded AS (
    SELECT split_name, token_no, count(*) OVER (PARTITION BY split_name) // 20 AS lane_length,
        coalesce(word_id, (SELECT word_id FROM vocab WHERE word = '<unk>'),
            (SELECT count(*) FROM vocab)) AS id
    FROM stream LEFT JOIN vocab USING (word)),
paired AS (
    SELECT *, (token_no // lane_length)::INT AS lane, token_no % lane_length // 30 AS window_no,
        lead(id) OVER (PARTITION BY split_name ORDER BY token_no) AS next_id
    FROM encoded WHERE lane_length > 0)
SELECT split_name, lane, window_no, list(id ORDER BY token_no) AS input_ids,
    list(next_id ORDER BY token_no) AS target_ids
FROM paired WHERE lane < 20 AND window_no < (lane_length - 1) // 30 GROUP BY ALL"""

TOKEN_STREAM = f"WITH {STREAM} FROM stream"

ASSIGN_LANES = f"""
WITH cut AS (
    SELECT doc_id, flatten([
        regexp_extract_all(line, {WORDS}) || ['<eos>'] FOR line IN string_split(text, chr(10))
    ]) AS tokens
    FROM documents),
words AS (SELECT doc_id, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS word FROM cut),
stream AS (
    SELECT word, row_number() OVER (ORDER BY doc_id, pos) - 1 AS token_no,
        count(*) OVER () // 20 AS lane_length
    FROM words),
vocab AS (
    SELECT word, row_number() OVER (ORDER BY min(token_no)) - 1 AS word_id
    FROM stream GROUP BY word)
SELECT (token_no // lane_length)::INT AS lane, token_no % lane_length AS step_no, word_id
FROM stream JOIN vocab USING (word) WHERE token_no < lane_length * 20"""

NEXT_TOKEN_WINDOWS = f"""
WITH paired AS (
    SELECT *, lead(word_id) OVER (PARTITION BY lane ORDER BY step_no) AS next_id
    FROM ({ASSIGN_LANES}))
SELECT lane, step_no // 30 AS window_no, list(word_id ORDER BY step_no) AS input_ids,
    list(next_id ORDER BY step_no) AS target_ids
FROM paired GROUP BY ALL HAVING count(next_id) = 30"""

PAD_EVALUATION_BATCHES = f"""
WITH {WORD_VOCAB}, {TAG_VOCAB},
batched AS (
    SELECT *, len(tokens)::INT AS n_tokens,
        (row_number() OVER (PARTITION BY split_name ORDER BY len(tokens), sentence_id) - 1) // 128
            AS batch_no
    FROM tagged_sentences
    WHERE split_name != 'train' AND len(tokens) > 0 AND len(tokens) = len(ptb_tags)),
widened AS (SELECT *, max(n_tokens) OVER (PARTITION BY split_name, batch_no) AS width FROM batched),
cells AS (SELECT *, unnest(generate_series(1, width)) AS pos FROM widened)
SELECT sentence_id, split_name, batch_no, n_tokens,
    list(IF(pos > n_tokens, 1, coalesce(word_id, 0)) ORDER BY pos) AS word_ids,
    list(IF(pos > n_tokens, 0, coalesce(tag_id, -1)) ORDER BY pos) AS tag_ids
FROM cells
LEFT JOIN vocab ON word = lower(tokens[pos])
LEFT JOIN tag_vocab ON tagset = 'ptb' AND tag = ptb_tags[pos]
GROUP BY ALL"""

PADDING_OVERHEAD = """
WITH placed AS (
    SELECT split_name, len(tokens) AS n,
        row_number() OVER (PARTITION BY split_name ORDER BY sentence_id) AS corpus,
        row_number() OVER (PARTITION BY split_name ORDER BY len(tokens), sentence_id) AS length
    FROM tagged_sentences WHERE len(tokens) > 0),
padded AS (
    SELECT *, (place - 1) // 128 AS batch_no,
        max(n) OVER (PARTITION BY split_name, order_name, batch_no) - n AS padding
    FROM (UNPIVOT placed ON corpus, length INTO NAME order_name VALUE place))
SELECT split_name, order_name, count(DISTINCT batch_no) AS n_batches, sum(n)::BIGINT AS n_tokens,
    sum(padding)::BIGINT AS n_padding, n_padding / (n_padding + n_tokens) AS padding_share
FROM padded GROUP BY split_name, order_name"""
