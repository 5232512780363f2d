"""What the queries of :mod:`tagloom.plans.checkpoints` return, in DuckDB SQL."""

SAVE_AND_LOAD_MODEL = """
SELECT r.*, entry_text
FROM checkpoint_rows r LEFT JOIN checkpoint_vocab v
    ON v.model_name = r.model_name AND entry_no = row_no AND list_name = CASE tensor_name
        WHEN 'embedding' THEN 'word'
        WHEN 'out.weight' THEN IF(r.model_name = 'word_lm', 'word', 'tag') END
WHERE r.model_name IN ('csv_tagger', 'bi_tagger', 'word_lm')"""

VALIDATE_CHECKPOINTS = r"""
WITH weights AS (FROM checkpoint_rows WHERE slot_name = 'weight'),
lists AS (
    SELECT model_name, count(*) FILTER (list_name = 'word') AS n_words,
        count(*) FILTER (list_name = 'tag') AS n_tags
    FROM checkpoint_vocab GROUP BY model_name),
sizes AS (
    SELECT model_name, coalesce(max(n_words), 0) AS v, IF(max(n_tags) > 0, max(n_tags), v) AS c,
        coalesce(max(len(vals)) FILTER (tensor_name = 'embedding'), 0) AS e,
        coalesce(max(len(vals)) FILTER (tensor_name = 'l0.fwd.w_hh'), 0) AS h,
        IF(bool_or(tensor_name LIKE '%.bwd.%'), 2, 1) AS d
    FROM weights LEFT JOIN lists USING (model_name) GROUP BY model_name),
names AS (
    SELECT model_name, unnest(['embedding', 'out.weight', 'out.bias']) AS tensor_name FROM sizes
    UNION
    SELECT model_name,
        regexp_extract(tensor_name, '^l\d+\.[fb]wd\.') || unnest(['w_ih', 'w_hh', 'b_ih', 'b_hh'])
    FROM weights WHERE regexp_matches(tensor_name, '^l\d+\.[fb]wd\.')),
expected AS (
    SELECT model_name, tensor_name, CASE
        WHEN tensor_name = 'embedding' THEN [v, e]
        WHEN tensor_name = 'out.weight' THEN [c, d * h]
        WHEN tensor_name = 'out.bias' THEN [1, c]
        WHEN tensor_name LIKE 'l0.%.w_ih' THEN [4 * h, e]
        WHEN tensor_name LIKE '%.w_ih' THEN [4 * h, d * h]
        WHEN tensor_name LIKE '%.w_hh' THEN [4 * h, h]
        ELSE [1, 4 * h] END AS shape
    FROM names JOIN sizes USING (model_name))
SELECT model_name, tensor_name, count(row_no) AS n_rows, shape[1] AS expected_rows,
    shape[2]::INT AS expected_width, CASE
        WHEN count(row_no) = 0 THEN 'missing'
        WHEN list(row_no ORDER BY row_no) != range(shape[1]) THEN 'wrong_rows'
        WHEN bool_or(len(vals) != shape[2]) THEN 'wrong_width'
        WHEN bool_or(list_bool_or([NOT isfinite(x) FOR x IN vals])) THEN 'not_finite'
        ELSE 'ok' END AS verdict
FROM expected LEFT JOIN weights USING (model_name, tensor_name)
GROUP BY model_name, tensor_name, shape"""

PARAMETER_COUNT = """
SELECT model_name, count(DISTINCT tensor_name)::INT AS n_tensors,
    sum(len(vals))::BIGINT AS n_parameters,
    coalesce(sum(len(vals)) FILTER (tensor_name = 'embedding'), 0)::BIGINT AS n_embedding
FROM checkpoint_rows WHERE slot_name = 'weight' GROUP BY model_name"""
