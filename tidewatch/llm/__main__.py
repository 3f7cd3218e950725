"""Run a predefined corpus query on a folder of tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tidewatch.llm import queries
from tidewatch.session import build_session

QUERIES = (
    queries.quality_verdicts,
    queries.deduplicated_lines,
    queries.jaccard_components,
    queries.source_mix,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.embedding_neighbours,
    queries.bpe_round_trip,
    queries.token_file_round_trip,
)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tidewatch.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = build_session(f"tidewatch {options.query.__name__}", options.master)
    options.query(spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
