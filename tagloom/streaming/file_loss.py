"""Incremental scoring of growing text files with a next-word language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp, expr, lit

from tagloom.models import scoring
from tagloom.models.carry import with_entry_states
from tagloom.models.store import StoredModel
from tagloom.operators import lanes
from tagloom.operators.sentences import PIECE_TOKENS
from tagloom.operators.tokens import tokenize_lines
from tagloom.runtime.parallel import spread
from tagloom.runtime.scratch import materialize
from tagloom.streaming.job import StreamJob, max_with_order_check


class ScoreGrowingFiles(StreamJob):
    """Maintain each file's loss and perplexity, as if it were scored in a single pass.

    Each file's row stores the model's hidden state just before the latest end-of-line token. The
    state is stored in the table rather than in a per-key state function, so that the new lines of
    one very large file can be distributed across many tasks.
    """

    input_layout = "corpus_lines"
    arrival_order = "line_id"

    def __init__(self, spark: SparkSession, output_dir: str, model: StoredModel):
        super().__init__(spark, output_dir)
        self._model = model.load(spark)
        self.table = self.keyed_table(
            "file_losses",
            "file_name string, last_line_id long, n_lines long, n_targets long, loss_sum double,"
            " state array<double>",
            ["file_name"],
        )

    def result(self) -> DataFrame:
        losses = self.table.read().selectExpr(
            "file_name",
            "n_lines",
            "n_targets",
            "try_divide(loss_sum, n_targets) AS loss",
        )
        return losses.withColumn("perplexity", exp("loss"))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        existing = self.table.read(
            before=batch_id, among=batch.select("file_name").distinct()
        )
        existing = materialize(existing, "open-files")
        incoming = batch.selectExpr(
            "file_name", "line_id AS last_line_id", "1L AS n_lines"
        )
        # Treat each file's existing row as piece -1, so it precedes the pieces in this batch.
        combined = existing.withColumn("piece_no", lit(-1))
        for df in (incoming, self._scored_pieces(batch, existing)):
            combined = combined.unionByName(df, allowMissingColumns=True)
        totals = combined.groupBy("file_name").agg(
            max_with_order_check("last_line_id", "piece_no <=> -1"),
            *(
                expr(f"nvl(sum({c}), 0) AS {c}")
                for c in ("n_lines", "n_targets", "loss_sum")
            ),
            expr("max_by(state, piece_no) AS state"),
        )
        self.table.merge(batch_id, totals)

    def _scored_pieces(self, batch: DataFrame, existing: DataFrame) -> DataFrame:
        # A blank line yields only the end-of-line token, which the saved state has not consumed.
        eos_lines = existing.selectExpr(
            "file_name", "last_line_id AS line_id", "'' AS line_text"
        )
        lines = tokenize_lines(eos_lines.unionByName(batch.select(eos_lines.columns)))
        tokens = lanes.token_stream(lanes.place_lines(lines, by="file_name"))
        steps = tokens.withColumnRenamed("token_no", "step_no")
        pieces = lanes.shifted_pieces(steps, ["file_name"], "word", PIECE_TOKENS)
        join_keys = ["file_name", "piece_no"]
        resumed = pieces.join(
            existing.selectExpr("file_name", "0L AS piece_no", "state"),
            join_keys,
            "left",
        )
        model_inputs = with_entry_states(
            materialize(resumed, "file-pieces"), self._model, ["file_name"]
        )
        scored = scoring.score(
            spread(model_inputs),
            self._model,
            join_keys,
            ["n_tokens", "loss_sum", "exit_state"],
        )
        return scored.withColumnsRenamed(
            {"n_tokens": "n_targets", "exit_state": "state"}
        )
