"""Command-line interface: one subcommand per job, with options derived from its signature."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom import plans
from tagloom.jobs import (
    csv_corpus,
    csv_tagger,
    evaluation,
    language_corpus,
    language_model,
    sentence_taggers,
    tagging,
    treebank_corpus,
    treebank_tagger,
)
from tagloom.models.settings import Settings
from tagloom.models.store import StoredModel
from tagloom.runtime.scratch import short_lived_tables
from tagloom.runtime.session import build_session
from tagloom.sources.word_vectors import import_word_vectors
from tagloom.streaming import counts, file_loss, requests, sentences

JOBS = {
    "prepare-csv-corpus": csv_corpus.prepare_csv_corpus,
    "import-treebank": treebank_corpus.import_treebank,
    "prepare-treebank-corpus": treebank_corpus.prepare_treebank_corpus,
    "prepare-language-corpus": language_corpus.prepare_language_corpus,
    "import-word-vectors": import_word_vectors,
    "extend-vocabulary": language_corpus.extend_vocabulary,
    "train-csv-tagger": csv_tagger.train_csv_tagger,
    "tag-held-out": csv_tagger.tag_held_out,
    "descend-csv-tagger": csv_tagger.descend_csv_tagger,
    "train-bidirectional-tagger": treebank_tagger.train_bidirectional_tagger,
    "train-sentence-tagger": sentence_taggers.train_sentence_tagger,
    "fine-tune-tagger": sentence_taggers.fine_tune_tagger,
    "compare-tagger-variants": sentence_taggers.compare_tagger_variants,
    "train-language-model": language_model.train_language_model,
    "resume-language-model": language_model.resume_language_model,
    "grow-language-model": language_model.grow_language_model,
    "score-csv-corpus": csv_tagger.score_csv_corpus,
    "tag-requests": tagging.tag_requests,
    "tag-documents": tagging.tag_documents,
    "tag-text-files": tagging.tag_text_files,
    "evaluate-models": evaluation.evaluate_models,
    "compare-tags": tagging.compare_tags,
    "rank-next-words": language_model.rank_next_words,
    "sample-text": language_model.sample_text,
}

STREAMS = {
    "stream-csv-files": sentences.IngestCsvFiles,
    "stream-sentences": sentences.AssembleSentences,
    "stream-word-counts": counts.CountWords,
    "stream-run-progress": counts.TrackRuns,
    "stream-tag-requests": requests.TagRequests,
    "stream-unknown-words": requests.WatchUnknownWords,
    "stream-file-losses": file_loss.ScoreGrowingFiles,
}


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in :mod:`tagloom.plans`, keyed by name."""
    names = (
        info.name
        for info in pkgutil.iter_modules(plans.__path__)
        if info.name != "inputs"
    )
    modules = (importlib.import_module(f"{plans.__name__}.{name}") for name in names)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _get_cli_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.annotation is not SparkSession
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, hint: type, default: object
) -> None:
    arg_type = (typing.get_args(hint) or [hint])[0]
    type_kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    is_required = default is inspect.Parameter.empty
    default_kwargs = (
        {"required": True}
        if is_required
        else {
            "default": default,
            "help": "default: %(default)s",
        }
    )
    parser.add_argument(f"--{name.replace('_', '-')}", **type_kwargs, **default_kwargs)


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_cli_parameters(target):
        if parameter.annotation is Settings:
            for field in _get_cli_parameters(Settings):
                _add_option(
                    parser,
                    field.name,
                    field.annotation,
                    getattr(parameter.default, field.name),
                )
        elif parameter.annotation is StoredModel:
            for field in _get_cli_parameters(StoredModel):
                _add_option(
                    parser, f"model_{field.name}", field.annotation, field.default
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _build_argument(parameter: inspect.Parameter, options: dict) -> object:
    if not dataclasses.is_dataclass(cls := parameter.annotation):
        return options[parameter.name]
    prefix = "model_" if cls is StoredModel else ""
    return cls(
        **{
            field.name: options[prefix + field.name]
            for field in _get_cli_parameters(cls)
        }
    )


def add_job(
    subparsers: argparse.Action, name: str, target: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand whose options are the parameters of ``target``."""
    doc = inspect.getdoc(target).replace("``", "")
    subparser = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
    _add_options(subparser, target)
    return subparser


def call_job(target: Callable, spark: SparkSession, options: argparse.Namespace):
    """Call ``target`` with the parsed values of the options registered by :func:`add_job`."""
    return target(
        spark, *(_build_argument(p, vars(options)) for p in _get_cli_parameters(target))
    )


def show_result(compute: Callable[[SparkSession], DataFrame]) -> None:
    """Start a session, show the first rows of the result and clean up intermediate tables."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    spark = build_session()
    with short_lived_tables(spark):
        compute(spark).show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tagloom", description="Tagging and language modelling on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, target in (JOBS | STREAMS).items():
        subparser = add_job(subparsers, name, target)
        if name in STREAMS:
            subparser.add_argument(
                "--inbox", required=True, help="the folder that files arrive in"
            )
            subparser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="NAME",
        help="%(choices)s",
    )
    query_parser.add_argument("--data-dir", required=True)
    query_parser.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Execute a parsed command and return its result."""
    if options.command == "query":
        result = get_builtin_queries()[options.name](spark, options.data_dir)
        if options.output is None:
            return result
        result.write.parquet(options.output)
        return spark.read.schema(result.schema).parquet(options.output)
    result_or_stream = call_job((JOBS | STREAMS)[options.command], spark, options)
    if options.command in JOBS:
        return result_or_stream
    result_or_stream.start(options.inbox, options.every).awaitTermination()
    return result_or_stream.result()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    show_result(lambda spark: run(spark, options))
