"""Command-line interface for the training-data jobs: ``python -m tagloom.llm``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.cli import add_job, call_job, show_result
from tagloom.llm import jobs

JOBS = {
    "train-extractor": jobs.train_extractor,
    "extract-text": jobs.extract_text,
    "train-quality": jobs.train_quality,
    "filter-quality": jobs.filter_quality,
    "dedup-lines": jobs.dedup_lines,
    "drop-near-duplicates": jobs.drop_near_duplicates,
    "decontaminate": jobs.decontaminate,
    "pack": jobs.pack,
    "count-tokens": jobs.count_tokens,
    "score-language": jobs.score_language,
    "fingerprint": jobs.fingerprint,
    "scan-licenses": jobs.scan_licenses,
    "scan-secrets": jobs.scan_secrets,
    "mine-negatives": jobs.mine_negatives,
    "search": jobs.search,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tagloom.llm",
        description="Preparing text for training language models on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        add_job(subparsers, name, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments and return its result."""
    return call_job(JOBS[args.command], spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the command and show its result."""
    args = build_parser().parse_args(argv)
    show_result(lambda spark: run(spark, args))
