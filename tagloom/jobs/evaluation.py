"""Evaluate saved models of any kind on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from tagloom.jobs.csv_corpus import split_corpus
from tagloom.jobs.language_corpus import placed_corpus
from tagloom.jobs.language_model import measure_lanes
from tagloom.models import scoring, store
from tagloom.models.carry import with_entry_states
from tagloom.models.model import WEIGHT, Model, ModelError
from tagloom.operators import lanes
from tagloom.operators.sentences import TRAIN_FRACTION
from tagloom.runtime import files
from tagloom.runtime.broadcasts import short_lived_broadcasts
from tagloom.runtime.parallel import spread
from tagloom.sources import treebank
from tagloom.sources.outputs import OutputFolder
from tagloom.sources.tables import create_small_df
from tagloom.sources.text_files import load_lines

_IS_TEST = "split_name = 'test'"
_RESULTS_SCHEMA = (
    "model_name string, model_kind string, is_valid boolean, n_tokens long, n_unknown long,"
    " loss double, accuracy double, perplexity double"
)

_log = logging.getLogger(__name__)


def _load_test_lanes(spark: SparkSession, source: str | Mapping[str, str]) -> DataFrame:
    return lanes.assign_lanes(placed_corpus(load_lines(spark, source).filter(_IS_TEST)))


def _load_test_sentences(
    spark: SparkSession, source: str | Mapping[str, str]
) -> DataFrame:
    accepted = treebank.parse_sentences(
        load_lines(spark, source).filter(_IS_TEST)
    ).accepted
    return accepted.selectExpr("tokens", "ptb_tags AS labels")


def _load_test_chunks(
    output: OutputFolder, spark: SparkSession, source: str
) -> DataFrame:
    return split_corpus(spark, source, output, TRAIN_FRACTION, 1.0).filter(_IS_TEST)


def _infer_model_kind(tables: store.ModelTables) -> str:
    if tables.lists.filter("list_name = 'tag'").isEmpty():
        return "language"
    bwd_weights = tables.tensors.filter(
        f"slot_name = '{WEIGHT}' AND tensor_name LIKE '%.bwd.%'"
    )
    return "one_way" if bwd_weights.isEmpty() else "bidirectional"


@short_lived_broadcasts()
def _compute_metrics(model: Model, held_out: DataFrame) -> dict:
    if not model.is_tagger:
        metrics = measure_lanes(held_out, model).withColumn("perplexity", exp("loss"))
        row = metrics.withColumnRenamed("n_targets", "n_tokens").first()
        return row.asDict() if row else {"n_tokens": 0, "n_unknown": 0}
    if not model.shape.bidirectional:
        held_out = with_entry_states(held_out, model, ["sentence_key"])
    scored = scoring.score(
        spread(held_out), model, [], [*scoring.SUM_METRICS, "n_unknown"]
    )
    totals = scored.selectExpr(
        "nvl(sum(n_tokens), 0) AS n_tokens",
        "nvl(sum(n_unknown), 0) AS n_unknown",
        "try_divide(sum(loss_sum), sum(n_labelled)) AS loss",
        "try_divide(sum(n_correct), sum(n_tokens)) AS accuracy",
    )
    return totals.first().asDict()


def _evaluate_model(
    spark: SparkSession, path: str, held_out: Callable[[str], DataFrame]
) -> dict:
    result = {"model_name": path.rpartition("/")[2], "is_valid": False}
    tables = None
    try:
        tables = store.read_tables(spark, path)
        model = store.restore_model(tables)
    except ModelError as error:
        _log.warning("%s is refused: %s", path, error)
        return result | {"model_kind": tables and _infer_model_kind(tables)}
    result |= {"model_kind": model.kind, "is_valid": True}
    return result | _compute_metrics(model, held_out(model.kind))


def evaluate_models(
    spark: SparkSession,
    models: str,
    output_dir: str,
    tagged_files: str | Mapping[str, str] | None = None,
    token_rows: str | None = None,
    text: str | Mapping[str, str] | None = None,
) -> DataFrame:
    """Evaluate each model directory matching the ``models`` glob on its corpus's test split.

    Bidirectional taggers use ``tagged_files``, unidirectional taggers use ``token_rows`` and
    language models use ``text``. Each source can be a table or raw files. A corrupt model is
    reported with ``is_valid`` set to false and does not fail the job. Writes and returns the
    ``evaluation`` table.
    """
    output = OutputFolder(output_dir)
    corpora = {
        "bidirectional": (tagged_files, _load_test_sentences),
        "one_way": (token_rows, partial(_load_test_chunks, output)),
        "language": (text, _load_test_lanes),
    }

    @cache
    def load_held_out(kind: str) -> DataFrame:
        source, loader = corpora[kind]
        if source is None:
            raise ValueError(f"no corpus was given for {kind} models")
        return loader(spark, source)

    rows = [
        _evaluate_model(spark, path, load_held_out)
        for path in files.glob_paths(spark, models)
    ]
    return output.table("evaluation", create_small_df(spark, rows, _RESULTS_SCHEMA))
