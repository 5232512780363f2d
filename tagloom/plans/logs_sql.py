"""What the queries of :mod:`tagloom.plans.logs` return, in DuckDB SQL."""

from tagloom.plans.inputs_sql import BEST_EPOCHS

_POSITIONS = """
logged AS (SELECT DISTINCT ON (score_id) * FROM scored_sentences),
positions AS (
    SELECT *, (generate_subscripts(logits, 1) - 1)::INT AS pos, unnest(logits) AS raw FROM logged),
usable AS (
    SELECT *, raw::DOUBLE[] AS scores, list_max(raw)::DOUBLE AS top,
        list_position(raw, list_max(raw)) - 1 AS predicted, gold_nos[pos + 1] AS gold
    FROM positions WHERE len(raw) = 18 AND list_bool_and([isfinite(x) FOR x IN raw])),
normalised AS (SELECT *, ln(list_sum([exp(x - top) FOR x IN scores])) AS log_total FROM usable),
graded AS (
    SELECT eval_id, batch_no, gold, predicted, top - scores[gold + 1] + log_total AS token_loss
    FROM normalised WHERE len(gold_nos) = len(logits) AND gold BETWEEN 1 AND 17),
classes AS (
    SELECT entry_no::INT AS class_no, entry_text AS tag FROM checkpoint_vocab
    WHERE model_name = 'bi_tagger' AND list_name = 'ud_tag')"""

FLATTEN_UNPADDED = f"""
WITH {_POSITIONS}
SELECT score_id, pos, eval_id, batch_no, word_nos[pos + 1] AS word_no,
    gold_nos[pos + 1] AS gold_no, raw AS logits
FROM positions
WHERE len(word_nos) = len(gold_nos) AND len(gold_nos) = len(positions.logits) AND gold_no != 0"""

LOG_SOFTMAX = f"""
WITH {_POSITIONS}
SELECT score_id, pos, (generate_subscripts(scores, 1) - 1)::INT AS class_no,
    unnest(scores) - top - log_total AS log_prob
FROM normalised"""

TOP_CLASS = f"""
WITH {_POSITIONS}
SELECT score_id, pos, class_no, tag, top - list_sort(scores)[17] AS margin
FROM usable JOIN classes ON class_no = predicted"""

TOKEN_LOSSES = f"WITH {_POSITIONS} SELECT eval_id, token_loss FROM graded"

TOKEN_ACCURACY = f"""
WITH {_POSITIONS},
batches AS (
    SELECT eval_id, batch_no, avg((gold = predicted)::INT) AS share FROM graded GROUP BY ALL)
SELECT eval_id, count(*) AS n_tokens, count(*) FILTER (gold = predicted) AS n_correct,
    n_correct / n_tokens AS accuracy, count(DISTINCT batch_no) AS n_batches,
    (SELECT avg(share) FROM batches WHERE eval_id = graded.eval_id) AS batch_accuracy
FROM graded GROUP BY eval_id"""

CROSS_ENTROPY = f"""
WITH {_POSITIONS}
SELECT eval_id, batch_no, count(*) AS n_tokens, avg(token_loss) AS loss,
    (SELECT avg(token_loss) FROM graded WHERE eval_id = g.eval_id) AS eval_loss,
    avg(avg(token_loss)) OVER (PARTITION BY eval_id) AS eval_batch_loss
FROM graded g GROUP BY eval_id, batch_no"""

TAG_PRECISION_RECALL = f"""
WITH {_POSITIONS},
involved AS (SELECT *, unnest(list_distinct([gold, predicted])) AS class_no FROM graded)
SELECT eval_id, tag, count(*) FILTER (gold = class_no) AS n_gold,
    count(*) FILTER (predicted = class_no) AS n_predicted,
    count(*) FILTER (gold = predicted) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS tag_precision,
    n_correct / nullif(n_gold, 0) AS tag_recall,
    2 * n_correct / (n_gold + n_predicted) AS f1
FROM involved JOIN classes USING (class_no) GROUP BY eval_id, tag"""

PERPLEXITY = f"""
WITH {BEST_EPOCHS},
epochs AS (
    SELECT run_id, epoch_no, split_name, sum(n_tokens)::BIGINT AS n,
        IF(bool_and(isfinite(loss)), weighted_avg(loss, n_tokens), NULL) AS mean,
        IF(bool_and(isfinite(loss)), arg_max(loss, batch_no), NULL) AS latest
    FROM batches WHERE model_kind = 'language' AND is_measured GROUP BY ALL)
SELECT run_id, epoch_no, split_name, n AS n_tokens, mean AS loss, exp(mean) AS perplexity,
    exp(latest) AS last_step_perplexity
FROM epochs"""

EPOCH_METRICS = f"""
WITH {BEST_EPOCHS},
means AS (
    SELECT run_id, epoch_no, split_name, count(*) AS n,
        IF(bool_and(isfinite(loss)), avg(loss), NULL) AS batch_mean,
        IF(bool_and(isfinite(loss)), weighted_avg(loss, n_tokens), NULL) AS token_loss,
        avg(accuracy) FILTER (isfinite(accuracy)) AS accuracy
    FROM batches WHERE is_measured GROUP BY ALL),
clocks AS (
    SELECT run_id, epoch_no,
        greatest(max(epoch_us(ended_at)) - min(epoch_us(started_at)), 0) // 1000000 AS elapsed
    FROM batches WHERE split_name IN ('train', 'valid') GROUP BY ALL HAVING count(ended_at) > 0)
SELECT run_id, epoch_no, split_name, coalesce(n, 0) AS n_batches, batch_mean AS loss, token_loss,
    accuracy, elapsed // 60 AS elapsed_minutes, (elapsed % 60)::INT AS elapsed_seconds
FROM (SELECT DISTINCT run_id, epoch_no, split_name FROM batches)
LEFT JOIN means USING (run_id, epoch_no, split_name)
LEFT JOIN clocks USING (run_id, epoch_no)"""

BEST_EPOCH = f"WITH {BEST_EPOCHS} FROM best"
