"""Streaming jobs run as backfills over a data directory. Each returns its final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import inputs
from tagloom.runtime.scratch import scratch_dir
from tagloom.sources.tables import table_path
from tagloom.streaming.backfill import backfill
from tagloom.streaming.counts import CountWords, TrackRuns
from tagloom.streaming.file_loss import ScoreGrowingFiles
from tagloom.streaming.job import StreamJob
from tagloom.streaming.requests import TagRequests, WatchUnknownWords
from tagloom.streaming.sentences import AssembleSentences, IngestCsvFiles


def _run_backfill(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job, table_path(data_dir, job.input_layout), job.output.path("inbox")
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sentences from the latest version of each delivered CSV file."""
    return _run_backfill(
        IngestCsvFiles(spark, scratch_dir(spark, "csv-ingest")), data_dir
    )


def stream_assemble_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill token rows and group them into sentences across micro-batches."""
    return _run_backfill(
        AssembleSentences(spark, scratch_dir(spark, "sentence-assembly")), data_dir
    )


def stream_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and first occurrence per split of the text corpus."""
    return _run_backfill(CountWords(spark, scratch_dir(spark, "word-counts")), data_dir)


def stream_tag_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the tokens of each request, emitting each request exactly once."""
    job = TagRequests(
        spark, scratch_dir(spark, "request-tagging"), inputs.bi_tagger(data_dir)
    )
    return _run_backfill(job, data_dir)


def stream_unknown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tagger's out-of-vocabulary (OOV) rate on request tokens per source and day."""
    job = WatchUnknownWords(
        spark, scratch_dir(spark, "unknown-words"), inputs.bi_tagger(data_dir)
    )
    return _run_backfill(job, data_dir)


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the totals and best epoch of each training run."""
    return _run_backfill(TrackRuns(spark, scratch_dir(spark, "run-progress")), data_dir)


def stream_language_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute language model loss and perplexity per text file, scoring each as one sequence."""
    job = ScoreGrowingFiles(
        spark, scratch_dir(spark, "file-losses"), inputs.word_lm(data_dir)
    )
    return _run_backfill(job, data_dir)
