"""Batch inference with a saved tagger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tagloom.functions.language_rules import linguistic_tokens
from tagloom.functions.text import words_and_symbols
from tagloom.functions.token_rules import TokenRules
from tagloom.models import scoring
from tagloom.models.model import ModelError
from tagloom.models.store import StoredModel
from tagloom.operators.sentences import (
    filter_labelled_sentences,
    find_misaligned_sentences,
)
from tagloom.operators.tokens import document_sentences, explode_tokens, tokenize_text
from tagloom.runtime.parallel import spread, run_concurrently
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import read_parquet
from tagloom.sources.text_files import read_lines

TOKENIZERS = {"plain": words_and_symbols, "english": linguistic_tokens}


def tag_requests(
    spark: SparkSession,
    source: str,
    model: StoredModel,
    output_dir: str,
    tokenizer: str = "plain",
) -> DataFrame:
    """Deduplicate and tag requests (raw or pre-tokenized), listing the unknown words in each.

    Writes and returns the ``tagged_requests`` table.
    """
    requests = read_parquet(spark, source, "tag_requests").dropDuplicates(
        ["request_id"]
    )
    sentences = tokenize_text(spread(requests), TOKENIZERS[tokenizer])
    tagged = scoring.tag_sentences(sentences, model.load(spark), ["request_id"])
    return OutputFolder(output_dir).table("tagged_requests", tagged)


def tag_documents(
    spark: SparkSession,
    source: str,
    model: StoredModel,
    output_dir: str,
    tokenizer: str = "plain",
) -> DataFrame:
    """Tag every line of every document and return token counts by document and tag.

    Writes each line's tokens and tags to the ``tagged_lines`` table.
    """
    lines = document_sentences(
        spread(read_parquet(spark, source, "documents")), TOKENIZERS[tokenizer]
    )
    tagged = scoring.score(
        lines, model.load(spark), lines.columns, ["tags", "is_unknown"]
    )
    tagged_lines = OutputFolder(output_dir).table("tagged_lines", tagged)
    tokens = explode_tokens(
        tagged_lines, ["doc_id"], tag="tags", is_unknown="is_unknown"
    )
    return tokens.groupBy("doc_id", "tag").agg(
        expr("count(*) AS n_tokens"), expr("count_if(is_unknown) AS n_unknown")
    )


def tag_text_files(
    spark: SparkSession,
    source: str,
    model: StoredModel,
    output_dir: str,
    rules: str | None = None,
) -> DataFrame:
    """Tag plain text files, treating each line as a sentence, and return one row per token.

    ``rules`` is the path to a table of language-specific tokenization rules. If omitted, text is
    split into words and symbols. Writes and returns the ``tagged_tokens`` table.
    """
    if not (tagger := model.load(spark)).is_tagger:
        raise ModelError("tagging text needs a tagger, not a next-word model")
    tokenize = (
        TokenRules.of(read_parquet(spark, rules, "token_rules"))
        if rules
        else words_and_symbols
    )
    keys = ["file_name", "line_no"]
    lines = spread(read_lines(spark, source)).select(
        *keys, tokenize("line_text").alias("tokens")
    )
    tagged = scoring.score(lines, tagger, lines.columns, ["tags", "is_unknown"])
    tokens = explode_tokens(
        tagged, keys, word="tokens", tag="tags", is_unknown="is_unknown"
    )
    return OutputFolder(output_dir).table("tagged_tokens", tokens)


def compare_tags(
    spark: SparkSession,
    source: str,
    model: StoredModel,
    output_dir: str,
    tag_column: str = "ptb_tags",
) -> DataFrame:
    """Compare the predicted and gold tags for every token.

    Sentences that do not have exactly one tag per token are quarantined, never truncated.
    """
    sentences = read_parquet(spark, source, "tagged_sentences")
    rejected = find_misaligned_sentences(sentences, tag_column)
    tagger, _ = run_concurrently(
        spark,
        partial(model.load, spark),
        partial(OutputFolder(output_dir).quarantine, "rejected_sentences", rejected),
    )
    tokens = scoring.compare_tags(
        spread(filter_labelled_sentences(sentences, tag_column)),
        tagger,
        ["sentence_id"],
    )
    return tokens.selectExpr(
        "sentence_id",
        "pos",
        "word",
        "predicted AS predicted_tag",
        "gold AS gold_tag",
        "predicted = gold AS is_correct",
    )
