"""Run one corpus operator on a data folder and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from linernotes.llm import queries
from linernotes.session import get_cli_session
from linernotes.sources.filesystem import publish_atomically, require_absent

_QUERIES = (
    queries.license_labels,
    queries.piece_round_trip,
    queries.near_copies,
    queries.url_verdicts,
    queries.nearest_embeddings,
    queries.repeated_passages,
    queries.packed_sequences,
    queries.secret_findings,
    queries.language_predictions,
    queries.exact_copies,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="linernotes.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "data_dir", help="folder with <table>.parquet for the table it reads"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = get_cli_session(f"linernotes {args.query.__name__}")
    require_absent(spark, args.output)
    publish_atomically(
        spark, args.output, args.query(spark, args.data_dir).write.parquet
    )


if __name__ == "__main__":
    main()
