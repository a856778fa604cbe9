"""Command-line interface to run one operator on a folder of corpus tables and write the result."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import queries
from ledgerloom.session import build_session
from ledgerloom.storage.scratch import temporary_copies

Query = Callable[[SparkSession, str], DataFrame]

COMMANDS: dict[str, Query] = {
    "quality": queries.quality_verdicts,
    "line-dedup": queries.deduplicated_lines,
    "near-dedup": queries.simhash_components,
    "contamination": queries.benchmark_overlaps,
    "toxicity": queries.toxicity_scores,
    "personal-data": queries.personal_data_spans,
    "language-model": queries.language_model_scores,
    "chat": queries.chat_examples,
    "packing": queries.packed_pieces,
    "sharding": queries.shard_assignments,
}


def add_query_arguments(parser: argparse.ArgumentParser, query: Query) -> None:
    """Add the arguments that ``write_result`` needs to run ``query``."""
    parser.set_defaults(query=query)
    parser.add_argument(
        "--source-dir", required=True, help="the folder of corpus tables"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the Parquet result"
    )
    parser.add_argument(
        "--master", help="a Spark master, if spark-submit doesn't give one"
    )


def write_result(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    with temporary_copies(spark):
        arguments.query(spark, arguments.source_dir).write.parquet(arguments.output)


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="python -m ledgerloom.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for name, query in COMMANDS.items():
        add_query_arguments(
            subparsers.add_parser(name, help=inspect.getdoc(query).splitlines()[0]),
            query,
        )
    write_result(parser.parse_args(argv))
    return 0
