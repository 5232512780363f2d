"""Jobs that run the operators on Parquet inputs and write Parquet outputs.

Unless documented otherwise, ``source`` has the columns ``doc_id`` and ``text``. Results are written
to subfolders of ``output_dir`` and overwritten on a rerun. Corpus cleaning jobs write a
``documents`` table with all source columns, so they can be chained. Only ``text`` is modified;
columns derived from it, such as a length, are not recomputed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from tagloom.llm import (
    decontamination,
    html_extraction,
    lexical_search,
    licenses,
    line_dedup,
    model_tables,
    packing,
    quality,
    simhash,
    token_counts,
)
from tagloom.llm.columns import ensure_parallelism, unique_column_name
from tagloom.llm.fingerprints import OrderMinHash, with_fingerprint
from tagloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tagloom.llm.lm_scoring import score_documents
from tagloom.llm.queries import MIN_QUALITY
from tagloom.llm.secret_scans import scan_history
from tagloom.llm.suffix_tree import fit_suffix_tree
from tagloom.runtime import files
from tagloom.runtime.scratch import drop_materialized, materialize
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import create_small_df

DOCUMENTS_TABLE = "documents"
MODEL_TABLE = "model"


def _open_corpus(
    spark: SparkSession, source: str, output_dir: str
) -> tuple[DataFrame, OutputFolder]:
    """Return the source table and output folder. Raise if the source would be overwritten."""
    output = OutputFolder(output_dir)
    source_path, target_path = (
        f"{files.qualify_path(spark, p)}/"
        for p in (source, output.path(DOCUMENTS_TABLE))
    )
    if source_path.startswith(target_path):
        raise ValueError(f"the result would replace its own source, {source}")
    return spark.read.parquet(source), output


def _save_model(model: DataFrame, output_dir: str) -> DataFrame:
    return OutputFolder(output_dir).table(MODEL_TABLE, model).drop("content")


def train_extractor(
    spark: SparkSession,
    source: str,
    output_dir: str,
    max_pages: int = html_extraction.MAX_TRAINING_PAGES,
) -> DataFrame:
    """Train a content extraction ``model`` on pages with ``html`` and ``main_text`` columns."""
    model = html_extraction.fit_content_model(
        spark.read.parquet(source), max_pages=max_pages
    )
    return _save_model(model_tables.serialize_content_model(spark, model), output_dir)


def extract_text(
    spark: SparkSession,
    source: str,
    model_path: str,
    output_dir: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Extract the main text of pages (``page_id``, ``html``) and write it to ``documents``."""
    model = model_tables.deserialize_content_model(spark.read.parquet(model_path))
    pages, output = _open_corpus(spark, source, output_dir)
    docs = html_extraction.extract_main_text(pages, model, threshold=threshold)
    docs = docs.withColumn("doc_id", col("page_id"))
    return output.table(DOCUMENTS_TABLE, docs.drop("page_id", "html"))


def train_quality(
    spark: SparkSession,
    source: str,
    labels: str,
    output_dir: str,
    max_examples: int = quality.MAX_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Train a quality ``model`` on documents and a label table (``doc_id``, ``quality``)."""
    docs = spark.read.parquet(source)
    labels_df = spark.read.parquet(labels)
    model = quality.fit_quality_model(
        docs, labels_df, max_examples=max_examples, seed=seed
    )
    return _save_model(model_tables.serialize_quality_model(spark, model), output_dir)


def filter_quality(
    spark: SparkSession,
    source: str,
    model_path: str,
    output_dir: str,
    min_score: float = MIN_QUALITY,
) -> DataFrame:
    """Filter ``documents`` with a saved quality model, quarantining those below ``min_score``."""
    model = model_tables.deserialize_quality_model(spark.read.parquet(model_path))
    docs, output = _open_corpus(spark, source, output_dir)
    score_col = unique_column_name(docs, "score")
    scored = materialize(quality.score_quality(docs, model, name=score_col), "scored")
    output.quarantine("low_quality", scored.filter(col(score_col) < min_score))
    accepted = output.table(
        DOCUMENTS_TABLE, scored.filter(col(score_col) >= min_score).drop(score_col)
    )
    drop_materialized(scored)
    return accepted


def dedup_lines(
    spark: SparkSession,
    source: str,
    output_dir: str,
    min_chars: int = line_dedup.MIN_CHARS,
) -> DataFrame:
    """Remove lines seen in earlier documents, and write the keep ``bitmaps`` and ``documents``."""
    docs, output = _open_corpus(spark, source, output_dir)
    bitmaps = output.table(
        "bitmaps", line_dedup.build_keep_bitmaps(docs, min_chars=min_chars)
    )
    return output.table(DOCUMENTS_TABLE, line_dedup.apply_bitmaps(docs, bitmaps))


def drop_near_duplicates(
    spark: SparkSession,
    source: str,
    output_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Write the first document of each SimHash near-duplicate cluster to ``documents``."""
    docs, output = _open_corpus(spark, source, output_dir)
    deduplicated = simhash.drop_near_duplicates(
        docs, "doc_id", "text", shingle_words, max_distance
    )
    return output.table(DOCUMENTS_TABLE, deduplicated)


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output_dir: str,
    window: int = decontamination.WINDOW_SIZE,
    max_coverage: float = decontamination.MAX_COVERAGE,
) -> DataFrame:
    """Remove passages matching benchmark items (``item_id``, ``text``) and write ``documents``."""
    docs, output = _open_corpus(spark, source, output_dir)
    items = spark.read.parquet(benchmark)
    cleaned = decontamination.decontaminate(
        docs, items, window=window, max_coverage=max_coverage
    )
    return output.table(DOCUMENTS_TABLE, cleaned)


def pack(
    spark: SparkSession,
    source: str,
    output_dir: str,
    end_id: int,
    capacity: int = packing.MAX_SEQUENCE_LENGTH,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each and pack them into training ``sequences``."""
    docs = spark.read.parquet(source)
    chunks = packing.split_documents(
        docs, end_id, capacity, tokenizer_path=tokenizer_path
    )
    sequences = packing.assemble_sequences(packing.pack_pieces(chunks, capacity))
    return OutputFolder(output_dir).table("sequences", sequences)


def count_tokens(
    spark: SparkSession,
    source: str,
    output_dir: str,
    sections: str | None = None,
    rule: str = "majority",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write ``token_counts`` per sentence, or per match of the ``sections`` regex if given."""
    pattern = token_counts.SENTENCES if sections is None else re.compile(sections)
    docs = spark.read.parquet(source).select("doc_id", "text")
    counts = token_counts.count_section_tokens(
        docs, pattern, "text", rule, tokenizer_path
    )
    return OutputFolder(output_dir).table("token_counts", counts.drop("text"))


def score_language(
    spark: SparkSession, source: str, training: str, output_dir: str
) -> DataFrame:
    """Write document ``scores`` from a suffix tree language model fitted on ``training``."""
    model = fit_suffix_tree(spark.read.parquet(training))
    scores = score_documents(spark.read.parquet(source), model)
    return OutputFolder(output_dir).table("scores", scores)


def fingerprint(
    spark: SparkSession, source: str, output_dir: str, k: int = OrderMinHash.k
) -> DataFrame:
    """Write the documents' Order MinHash ``fingerprints`` over character ``k``-grams."""
    docs = ensure_parallelism(spark.read.parquet(source).select("doc_id", "text"))
    fingerprinted = with_fingerprint(docs, sketch=OrderMinHash(k))
    return OutputFolder(output_dir).table("fingerprints", fingerprinted.drop("text"))


def scan_licenses(
    spark: SparkSession,
    source: str,
    output_dir: str,
    min_similarity: float = licenses.MIN_SIMILARITY,
) -> DataFrame:
    """Write the declared or inherited ``licenses`` of files (``path``, ``text``)."""
    detected = licenses.scan_licenses(
        spark.read.parquet(source), min_similarity=min_similarity
    )
    return OutputFolder(output_dir).table("licenses", detected)


def scan_secrets(
    spark: SparkSession, source: str, ledger: str, output_dir: str
) -> DataFrame:
    """Write the ``secrets`` detected across all file versions and return scan metrics.

    ``source`` has one row per version, with ``text`` and identifying columns such as path and
    revision. Reuse the ``ledger`` folder across runs to scan only new content.
    """
    scan = scan_history(spark.read.parquet(source), ledger)
    secrets = scan.versions.withColumn("secret", explode("secrets")).drop("secrets")
    OutputFolder(output_dir).table("secrets", secrets)
    metrics_schema = "n_blobs long, n_scanned_blobs long, n_scanned_pairs long"
    return create_small_df(spark, [scan._asdict()], metrics_schema)


def mine_negatives(
    spark: SparkSession,
    source: str,
    anchors: str,
    output_dir: str,
    n_positives: int = MiningConfig.n_positives,
    n_negatives: int = MiningConfig.n_negatives,
    min_percent: int = MiningConfig.min_percent,
    max_percent: int = MiningConfig.max_percent,
) -> DataFrame:
    """Write training ``triplets`` from rows with ``vec_id``, ``embedding`` and ``label``.

    ``anchors`` is a SQL predicate that selects the anchor rows.
    """
    config = MiningConfig(n_positives, n_negatives, min_percent, max_percent)
    triplets = mine_hard_negatives(spark.read.parquet(source), expr(anchors), config)
    return OutputFolder(output_dir).table("triplets", triplets)


def search(
    spark: SparkSession,
    source: str,
    items: str,
    output_dir: str,
    count: int = lexical_search.N_RESULTS,
) -> DataFrame:
    """Write the top-ranked documents for each query (``item_id``, ``text``) to ``results``."""
    results = lexical_search.search(
        spark.read.parquet(source), spark.read.parquet(items), count
    )
    return OutputFolder(output_dir).table("results", results)
