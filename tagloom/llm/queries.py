"""Queries that run the operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    transform,
)

from tagloom.llm import lexical_search, line_dedup, packing
from tagloom.llm.columns import to_utf8
from tagloom.llm.decontamination import find_contamination
from tagloom.llm.lm_scoring import score_documents
from tagloom.llm.quality import QualityModel, fit_quality_model, score_quality
from tagloom.llm.secret_scans import scan_history
from tagloom.llm.simhash import group_near_duplicates
from tagloom.llm.suffix_tree import fit_suffix_tree
from tagloom.llm.token_counts import SENTENCES, count_section_tokens
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources.tables import table_path

MIN_QUALITY = 0.7
END_OF_DOCUMENT_ID = 2

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table using its schema from ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def _is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier for ``docs`` on the labels in ``data_dir``, holding out one fold in four."""
    return fit_quality_model(
        docs, read(docs.sparkSession, data_dir, "labels").filter(~_is_held_out(4))
    )


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for packing and add a CRC-32 of each piece's token ids."""
    pieces = packing.split_documents(docs, END_OF_DOCUMENT_ID)
    return pieces.withColumn("ids_crc32", crc32("token_ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark and a digest of matched item ids."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens by sentence, assigning boundary tokens by majority overlap."""
    counts = count_section_tokens(
        read(spark, data_dir, "documents"), SENTENCES, rule="majority"
    )
    return counts.select("doc_id", "n_tokens", "n_crossing", "n_unassigned", "sections")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position."""
    pieces = build_checksummed_pieces(read(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("token_ids"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a digest of the remaining text."""
    docs = read(spark, data_dir, "documents")
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs), with_counts=True
    )
    digest = sha2(to_utf8("text"), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on six of seven folds."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _is_held_out(7))
    model = fit_suffix_tree(docs.filter("NOT held_out"))
    return score_documents(docs, model, keep=["doc_id", "held_out"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its connected component.

    Two documents are linked if their fingerprints are within Hamming distance 2.
    """
    groups = group_near_duplicates(read(spark, data_dir, "documents"))
    fingerprint = lower(lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def _listed(secrets: Column) -> Column:
    parts = transform(
        secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["stop"])
    )
    return array_join(parts, ",")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    docs = read(spark, data_dir, "documents")
    items = read(spark, data_dir, "benchmark")
    return lexical_search.search(docs, items)
