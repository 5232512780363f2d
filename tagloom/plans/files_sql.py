"""What the queries of :mod:`tagloom.plans.files` return, in DuckDB SQL."""

from tagloom.plans.inputs_sql import CSV_RECORDS, TREEBANK, VECTORS

READ_TOKEN_CSV = f"WITH {CSV_RECORDS} FROM csv_records"

READ_TEXT_CORPUS = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS line_no,
    line_text
FROM corpus_lines"""

READ_TAGGED_CORPUS = f"""
WITH {TREEBANK}
SELECT file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY first_line_id) - 1 AS sentence_no,
    split_name, n_lines, is_valid,
    IF(is_valid, tokens, NULL) AS tokens,
    IF(is_valid, ud_tags, NULL) AS ud_tags,
    IF(is_valid, ptb_tags, NULL) AS ptb_tags
FROM treebank"""

READ_WORD_VECTORS = f"WITH {VECTORS} FROM vectors"
