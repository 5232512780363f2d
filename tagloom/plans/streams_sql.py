"""What the tables of :mod:`tagloom.plans.streams` hold in the end, in DuckDB SQL."""

from tagloom.plans.inputs_sql import (
    BEST_EPOCHS,
    CLEAN_ROWS,
    COLLAPSED_TAG,
    CSV_RECORDS,
    IS_COMPLETE,
    REQUESTS,
    STREAM,
)

STREAM_CSV_INGEST = f"""
WITH {CSV_RECORDS},
winners AS (
    SELECT file_name, delivery_id FROM csv_files
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY exported_at DESC, delivery_id DESC) = 1),
filled AS (
    SELECT file_name, delivery_id,
        last_value(COLUMNS(['sentence_key', 'word', 'pos_tag']) IGNORE NULLS)
            OVER (PARTITION BY delivery_id ORDER BY record_no),
        record_no
    FROM csv_records JOIN winners USING (delivery_id) WHERE is_valid)
SELECT file_name, sentence_key, delivery_id, list(word ORDER BY record_no) AS words,
    list({COLLAPSED_TAG} ORDER BY record_no) AS tags
FROM filled WHERE {IS_COMPLETE} GROUP BY ALL"""

STREAM_ASSEMBLE_SENTENCES = f"""
WITH {CLEAN_ROWS}
SELECT sentence_key, max(row_id) AS last_row_id, list(word ORDER BY row_id) AS words,
    list(tag ORDER BY row_id) AS tags
FROM clean GROUP BY sentence_key"""

STREAM_WORD_COUNTS = f"""
WITH {STREAM}
SELECT split_name, word, count(*) AS n_seen, min(line_id) AS first_line_id,
    arg_min(pos, token_no) AS first_pos
FROM stream GROUP BY ALL"""

STREAM_UNKNOWN_RATE = f"""
WITH {REQUESTS},
known AS (
    SELECT entry_text FROM checkpoint_vocab WHERE model_name = 'bi_tagger' AND list_name = 'word'),
unknowns AS (
    SELECT request_id, count(*) AS n
    FROM (SELECT request_id, lower(unnest(tokens)) AS word FROM requests)
    WHERE word = '<unk>' OR word NOT IN (FROM known) GROUP BY request_id)
SELECT make_timestamp(epoch_us(sent_at))::DATE AS sent_on,
    coalesce(source_name, '') AS source_name, count(*) AS n_requests,
    sum(len(tokens))::BIGINT AS n_tokens, coalesce(sum(n), 0)::BIGINT AS n_unknown,
    n_unknown / nullif(n_tokens, 0) AS unknown_rate
FROM requests LEFT JOIN unknowns USING (request_id) WHERE sent_at IS NOT NULL GROUP BY 1, 2"""

STREAM_RUN_PROGRESS = f"""
WITH {BEST_EPOCHS}
SELECT run_id, max(batches.epoch_no) AS last_epoch, count(*) AS n_batches,
    sum(n_tokens)::BIGINT AS n_tokens, best.epoch_no AS best_epoch, valid_loss AS best_loss
FROM batches LEFT JOIN best USING (run_id) GROUP BY ALL"""
