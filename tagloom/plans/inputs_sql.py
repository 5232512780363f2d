"""Regex patterns and common table expressions shared by the SQL queries."""

from tagloom.functions.tags import PUNCTUATION_TAGS, TAGSET


def _sql_list_literal(values: tuple[str, ...]) -> str:
    return (
        "[" + ", ".join("'" + value.replace("'", "''") + "'" for value in values) + "]"
    )


# Unicode's White_Space characters and the separators U+001C to U+001F.
SPACE = (
    r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
WORDS = f"'[^{SPACE}]+'"
WORDS_AND_SYMBOLS = rf"'''?[\pL\pM\pN]+|[^{SPACE}]'"

TAG_ID = f"list_position({_sql_list_literal(TAGSET)}, tag)::BIGINT - 1"
COLLAPSED_TAG = (
    f"IF(pos_tag IN {_sql_list_literal(PUNCTUATION_TAGS)}, '<UNK>', pos_tag)"
)
IS_COMPLETE = "sentence_key IS NOT NULL AND word IS NOT NULL AND pos_tag IS NOT NULL"

CLEAN_ROWS = f"""
filled AS (
    SELECT row_id, last_value(COLUMNS(* EXCLUDE row_id) IGNORE NULLS) OVER (ORDER BY row_id)
    FROM token_rows),
clean AS (
    SELECT row_id, sentence_key, word, {COLLAPSED_TAG} AS tag FROM filled WHERE {IS_COMPLETE})"""

SPLIT_SENTENCES = f"""{CLEAN_ROWS},
numbered AS (
    SELECT sentence_key, row_number() OVER (ORDER BY sentence_key) - 1 AS sentence_no,
        floor(count(*) OVER () * 0.81::DOUBLE) AS n_train, count(*)::INT AS n_tokens
    FROM clean GROUP BY sentence_key),
split AS (
    SELECT sentence_key, sentence_no, IF(sentence_no < n_train, 'train', 'test') AS split_name,
        sentence_no < floor(n_train * 0.2::DOUBLE) AS is_kept, n_tokens
    FROM numbered)"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'

CSV_RECORDS = rf"""
csv_texts AS (
    SELECT delivery_id, string_split_regex(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')], ''),
        '\r?\n') AS lines
    FROM csv_files),
csv_lines AS (
    SELECT delivery_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line,
        '^{_FIELD},{_FIELD},{_FIELD},{_FIELD}$' AS grammar
    FROM csv_texts),
csv_fields AS (
    SELECT delivery_id, line_no, regexp_matches(line, grammar) AS is_valid,
        [nullif(IF(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') FOR field IN [
            regexp_extract(line, grammar, 1),
            regexp_extract(line, grammar, 2),
            regexp_extract(line, grammar, 3)]] AS fields
    FROM csv_lines WHERE line_no > 1 AND line != ''),
csv_records AS (
    SELECT delivery_id,
        row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) - 1 AS record_no,
        is_valid, fields[1] AS sentence_key, fields[2] AS word, fields[3] AS pos_tag
    FROM csv_fields)"""

TREEBANK = f"""
stripped AS (
    SELECT * REPLACE (regexp_replace(line_text, '^[{SPACE}]+|[{SPACE}]+$', '', 'g') AS line_text)
    FROM treebank_lines),
fielded AS (
    SELECT *, string_split(line_text, chr(9)) AS fields,
        max(IF(line_text = '', line_id, NULL))
            OVER (PARTITION BY file_name ORDER BY line_id) AS last_blank
    FROM stripped),
treebank AS (
    SELECT file_name, split_name, min(line_id) AS first_line_id, count(*)::INT AS n_lines,
        bool_and(len(fields) = 3 AND NOT list_contains(fields, '')) AS is_valid,
        list(fields[1] ORDER BY line_id) AS tokens,
        list(fields[2] ORDER BY line_id) AS ud_tags,
        list(fields[3] ORDER BY line_id) AS ptb_tags
    FROM fielded WHERE line_text != '' GROUP BY file_name, split_name, last_blank)"""

STREAM = f"""
lines AS (
    SELECT *, regexp_extract_all(line_text, {WORDS}) || ['<eos>'] AS tokens FROM corpus_lines),
line_words AS (
    SELECT split_name, line_id, (generate_subscripts(tokens, 1) - 1)::INT AS pos,
        unnest(tokens) AS word
    FROM lines),
stream AS (
    SELECT split_name,
        row_number() OVER (PARTITION BY split_name ORDER BY line_id, pos) - 1 AS token_no,
        line_id, pos, word
    FROM line_words)"""

WORD_VOCAB = """
lowered AS (
    SELECT sentence_id, split_name, generate_subscripts(tokens, 1) AS pos,
        lower(unnest(tokens)) AS word
    FROM tagged_sentences),
train_counts AS (
    SELECT word, count(*) AS n_seen FROM lowered WHERE split_name = 'train' GROUP BY word),
vocab AS (
    SELECT word, word_id, coalesce(n_seen, 0) AS n_seen
    FROM (VALUES ('<unk>', 0), ('<pad>', 1)) reserved(word, word_id)
    LEFT JOIN train_counts USING (word)
    UNION ALL
    SELECT word, row_number() OVER (ORDER BY n_seen DESC, word) + 1, n_seen
    FROM train_counts WHERE n_seen >= 2 AND word NOT IN ('<unk>', '<pad>'))"""

TAG_VOCAB = """
tags AS (
    SELECT split_name, 'ud' AS tagset, unnest(ud_tags) AS tag FROM tagged_sentences
    UNION ALL
    SELECT split_name, 'ptb', unnest(ptb_tags) FROM tagged_sentences),
tag_counts AS (
    SELECT tagset, tag, count(*) AS n_seen FROM tags WHERE split_name = 'train' GROUP BY ALL),
tag_vocab AS (
    SELECT tagset, tag, 0 AS tag_id, coalesce(n_seen, 0) AS n_seen
    FROM (VALUES ('ud', '<pad>'), ('ptb', '<pad>')) reserved(tagset, tag)
    LEFT JOIN tag_counts USING (tagset, tag)
    UNION ALL
    SELECT tagset, tag, row_number() OVER (PARTITION BY tagset ORDER BY n_seen DESC, tag), n_seen
    FROM tag_counts WHERE tag != '<pad>')"""

VECTORS = r"""
vector_fields AS (
    SELECT line_id, string_split(rtrim(line_text, ' '), ' ') AS fields FROM vector_lines),
vectors AS (
    SELECT fields[1] AS word, line_id, try_cast(fields[2:] AS FLOAT[]) AS vector
    FROM vector_fields
    WHERE fields[1] != '' AND len(fields) = 101 AND list_bool_and([
        regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND coalesce(isfinite(try_cast(x AS FLOAT)), false)
        FOR x IN fields[2:]])
    QUALIFY line_id = max(line_id) OVER (PARTITION BY word))"""

REQUESTS = f"""
requests AS (
    SELECT DISTINCT request_id, sent_at, source_name,
        coalesce(tokens, regexp_extract_all(raw_text, {WORDS_AND_SYMBOLS}), []) AS tokens
    FROM tag_requests)"""

BEST_EPOCHS = """
batches AS (SELECT DISTINCT *, n_tokens > 0 AND loss IS NOT NULL AS is_measured FROM batch_log),
validated AS (
    SELECT run_id, epoch_no, avg(loss) AS valid_loss
    FROM batches WHERE split_name = 'valid' AND is_measured
    GROUP BY ALL HAVING bool_and(isfinite(loss))),
lowest AS (
    SELECT run_id, min(valid_loss) AS lowest_loss, count(*)::INT AS n_epochs
    FROM validated GROUP BY run_id),
best AS (
    SELECT run_id, epoch_no, valid_loss, n_epochs
    FROM validated JOIN lowest USING (run_id) WHERE valid_loss - lowest_loss <= 1e-9
    QUALIFY epoch_no = min(epoch_no) OVER (PARTITION BY run_id))"""
