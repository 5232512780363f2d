"""Streaming aggregations over text and training logs, backed by Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import run_logs
from tagloom.operators.tokens import explode_tokens, tokenize_lines
from tagloom.operators.vocabulary import first_occurrences
from tagloom.streaming.job import StreamJob
from tagloom.streaming.repeats import deduplicate_stream


class CountWords(StreamJob):
    """Maintain word counts and first occurrences per split, for building a vocabulary."""

    input_layout = "corpus_lines"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = self.keyed_table(
            "word_counts",
            "split_name string, word string, n_seen long, first_line_id long, first_pos int",
            ["split_name", "word"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        tokens = explode_tokens(
            tokenize_lines(stream), ["split_name", "line_id"], word="tokens"
        )
        return first_occurrences(tokens, ["line_id", "pos"], by=["split_name"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, batch)


class TrackRuns(StreamJob):
    """Track each training run's progress and best epoch. Late data may change the best epoch."""

    input_layout = "batch_log"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        totals_schema = "n_batches long, n_tokens long"
        self.table = self.keyed_table(
            "runs",
            f"run_id long, last_epoch int, {totals_schema}, best_epoch int, best_loss double",
            ["run_id"],
        )
        self._epochs = self.keyed_table(
            "epochs",
            f"run_id long, epoch_no int, {totals_schema}, valid_loss double",
            run_logs.EPOCH_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return run_logs.epoch_totals(deduplicate_stream(stream, run_logs.BATCH_KEY))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        updated_epochs = self._epochs.merge(batch_id, batch)
        epochs = self._epochs.read(among=updated_epochs.select("run_id"))
        self.table.merge(batch_id, run_logs.run_progress(epochs).drop("n_validated"))
