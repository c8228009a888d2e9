"""Run one of the corpus queries: ``python -m tickloom.llm token_counts --data corpus``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import get_or_create_session
from tickloom.sinks.console import print_table

QUERIES = (
    queries.toxicity_scores,
    queries.benchmark_leaks,
    queries.token_counts,
    queries.document_fingerprints,
    queries.secret_scan,
    queries.repeat_removal,
    queries.bpe_round_trip,
    queries.near_duplicate_components,
    queries.personal_data,
    queries.token_file_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tickloom.llm", description="Examine a training corpus on Spark."
    )
    subparsers = parser.add_subparsers(dest="name", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="the folder of the corpus's tables"
        )
        subparser.add_argument(
            "--output", help="a new Parquet folder; without it rows are printed"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result = args.query(get_or_create_session(f"tickloom {args.name}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        print_table(result)


if __name__ == "__main__":
    main()
