"""Incrementally build sentence tables from incoming token rows or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tagloom.operators import sentences
from tagloom.operators.ordering import forward_fill
from tagloom.operators.sentences import FIELDS
from tagloom.runtime.parallel import spread, run_concurrently
from tagloom.runtime.scratch import materialize
from tagloom.sources.token_csv import delivery_lines, parse_records
from tagloom.streaming.job import StreamJob, max_with_order_check

_WORDS_AND_TAGS_SCHEMA = "words array<string>, tags array<string>"


class AssembleSentences(StreamJob):
    """Forward-fill token rows and group them into sentences, appending when a key already exists.

    Each field's last non-null value is persisted, so micro-batch boundaries may fall anywhere.
    """

    input_layout = "token_rows"
    arrival_order = "row_id"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = self.keyed_table(
            "sentences",
            f"sentence_key string, last_row_id long, {_WORDS_AND_TAGS_SCHEMA}",
            ["sentence_key"],
        )
        self._last_values = self.keyed_table(
            "last_values",
            "is_carried boolean, row_id long, sentence_key string, word string, pos_tag string",
            ["is_carried"],
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select(lit(False).alias("is_carried"), "row_id", *FIELDS)
        token_rows = self._last_values.read(before=batch_id).unionByName(incoming)
        last_values = token_rows.agg(
            expr("true AS is_carried"),
            max_with_order_check("row_id", "is_carried"),
            *(
                expr(f"max_by({c}, row_id) FILTER (WHERE {c} IS NOT NULL) AS {c}")
                for c in FIELDS
            ),
        )
        self._last_values.merge(batch_id, last_values.filter("row_id IS NOT NULL"))
        self.table.merge(batch_id, self._extended(token_rows, batch_id))

    def _extended(self, token_rows: DataFrame, batch_id: int) -> DataFrame:
        filled = forward_fill(token_rows, FIELDS, "row_id").filter("NOT is_carried")
        incoming = sentences.assemble_sentences(
            sentences.collapse_tags(sentences.filter_complete_rows(filled))
        )
        incoming = materialize(incoming, "added-sentences")
        existing = self.table.read(
            before=batch_id, among=incoming.select("sentence_key")
        )
        existing = existing.selectExpr(
            "sentence_key", "words AS old_words", "tags AS old_tags"
        )
        return incoming.join(existing, "sentence_key", "left").selectExpr(
            "sentence_key",
            "last_row_id",
            "nvl(old_words || words, words) AS words",
            "nvl(old_tags || tags, tags) AS tags",
        )


class IngestCsvFiles(StreamJob):
    """Maintain the sentences of each file's latest version, even if versions arrive out of order.

    The latest version has the greatest ``exported_at``, with ties broken by the greatest
    ``delivery_id``. Invalid lines from all deliveries are quarantined.
    """

    input_layout = "csv_files"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.table = self.keyed_table(
            "sentences",
            f"file_name string, sentence_key string, delivery_id long, {_WORDS_AND_TAGS_SCHEMA}",
            ["file_name", "sentence_key"],
        )
        self._versions = self.keyed_table(
            "versions",
            "file_name string, version struct<exported_at: timestamp, delivery_id: long>",
            ["file_name"],
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        lines = delivery_lines(spread(batch.drop("exported_at")))
        records, new_versions = run_concurrently(
            self.spark,
            lambda: materialize(parse_records(lines), "records"),
            lambda: self._versions.merge(
                batch_id, self._newer_versions(batch, batch_id)
            ),
        )
        invalid_lines = records.filter("NOT is_valid").select(lines.columns)
        run_concurrently(
            self.spark,
            lambda: self.output.quarantine(
                f"invalid_lines/batch_id={batch_id}", invalid_lines
            ),
            lambda: self._replace_files(records, new_versions, batch_id),
        )

    def _newer_versions(self, batch: DataFrame, batch_id: int) -> DataFrame:
        incoming = batch.groupBy("file_name").agg(
            expr("max((exported_at, delivery_id)) AS version")
        )
        existing = self._versions.read(before=batch_id, among=batch.select("file_name"))
        joined = incoming.join(
            existing.withColumnRenamed("version", "held"), "file_name", "left"
        )
        return joined.filter("held IS NULL OR version > held").drop("held")

    def _replace_files(
        self, records: DataFrame, new_versions: DataFrame, batch_id: int
    ) -> None:
        file_key = ["file_name", "delivery_id"]
        valid_rows = records.filter("is_valid").withColumnRenamed("line_no", "row_id")
        cleaned = sentences.clean_token_rows(valid_rows, file_key)
        latest_rows = cleaned.join(
            new_versions.select("version.delivery_id"), "delivery_id", "left_semi"
        )
        upserts = sentences.assemble_sentences(latest_rows, file_key)
        superseded = self.table.read(
            before=batch_id, among=new_versions.select("file_name")
        )
        self.table.merge(
            batch_id, upserts.select(superseded.columns), deletes=superseded
        )
