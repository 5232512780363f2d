"""What the model-free query of :mod:`tagloom.plans.evaluation` returns, in DuckDB SQL."""

COMMONEST_TAG_BASELINE = """
WITH counted AS (
    SELECT split_name, lower(unnest(tokens)) AS word, unnest(ptb_tags) AS tag
    FROM tagged_sentences WHERE len(tokens) = len(ptb_tags)),
train AS (FROM counted WHERE split_name = 'train'),
overall AS (SELECT tag FROM train GROUP BY tag ORDER BY count(*) DESC, tag LIMIT 1),
by_word AS (
    SELECT word, tag AS word_tag FROM train GROUP BY word, tag
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, tag) = 1),
guessed AS (SELECT *, (FROM overall) AS commonest_tag FROM counted LEFT JOIN by_word USING (word))
SELECT split_name, count(*) AS n_tokens, commonest_tag,
    avg((tag = commonest_tag)::INT) AS majority_accuracy,
    avg((tag = coalesce(word_tag, commonest_tag))::INT) AS word_accuracy
FROM guessed WHERE commonest_tag IS NOT NULL GROUP BY ALL"""
