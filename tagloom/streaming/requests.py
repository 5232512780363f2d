"""Serve and monitor a stream of tagging requests, deduplicated by ``request_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from tagloom.functions.text import UNK
from tagloom.models import scoring
from tagloom.models.store import StoredModel
from tagloom.operators.lookup import lookup
from tagloom.operators.tokens import lowercase_tokens, explode_tokens, tokenize_text
from tagloom.runtime.scratch import materialize
from tagloom.streaming.job import StreamJob
from tagloom.streaming.repeats import deduplicate_stream

_DAILY_KEY = ["sent_on", "source_name"]
_COUNT_COLUMNS = ["n_requests", "n_tokens", "n_unknown"]
_UTC_DATE = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"


class TagRequests(StreamJob):
    """Tag each request when it first arrives."""

    input_layout = "tag_requests"

    def __init__(self, spark: SparkSession, output_dir: str, model: StoredModel):
        super().__init__(spark, output_dir)
        self._tagger = model.load(spark)
        self.table = self.keyed_table(
            "tagged_tokens", "request_id long, pos int, word string, tag string", key=()
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select("request_id", "raw_text", "tokens"), ["request_id"]
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        tagged = scoring.score(
            tokenize_text(batch), self._tagger, ["request_id", "tokens"], ["tags"]
        )
        self.table.merge(
            batch_id, explode_tokens(tagged, ["request_id"], word="tokens", tag="tags")
        )


class WatchUnknownWords(StreamJob):
    """Track a model's out-of-vocabulary (OOV) token rate per source and UTC day."""

    input_layout = "tag_requests"

    def __init__(self, spark: SparkSession, output_dir: str, model: StoredModel):
        super().__init__(spark, output_dir)
        self._lowercase = model.tables(spark).manifest.get("lowercase", False)
        vocab = model.entries(spark, "word").filter(col("entry_text") != UNK)
        self._known = vocab.selectExpr("entry_text AS word", "true AS is_known")
        counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
        self.table = self.keyed_table(
            "daily_unknowns",
            f"sent_on date, source_name string, {counts_schema}, unknown_rate double",
            _DAILY_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter("sent_at IS NOT NULL"), ["request_id"])

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(self._counted(batch), "daily-counts")
        existing = self.table.read(
            before=batch_id, among=batch_counts.select(_DAILY_KEY)
        ).drop("unknown_rate")
        totals = (
            existing.unionByName(batch_counts)
            .groupBy(_DAILY_KEY)
            .agg(*(F.sum(c).alias(c) for c in _COUNT_COLUMNS))
        )
        self.table.merge(
            batch_id,
            totals.withColumn("unknown_rate", try_divide("n_unknown", "n_tokens")),
        )

    def _counted(self, requests: DataFrame) -> DataFrame:
        sentences = tokenize_text(requests).selectExpr(
            f"{_UTC_DATE} AS sent_on", "nvl(source_name, '') AS source_name", "tokens"
        )
        normalized = lowercase_tokens(sentences) if self._lowercase else sentences
        tokens = lookup(
            explode_tokens(normalized, _DAILY_KEY, keep_empty=True, word="tokens"),
            self._known,
            "word",
        )
        return tokens.groupBy(_DAILY_KEY).agg(
            expr("count_if(nvl(pos, 0) = 0) AS n_requests"),
            expr("count(pos) AS n_tokens"),
            expr("count(pos) - count(is_known) AS n_unknown"),
        )
