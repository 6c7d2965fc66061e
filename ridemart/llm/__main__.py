"""Run a text query on a dataset folder and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from ridemart.llm import queries
from ridemart.session import get_or_create_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.exact_dedup,
        queries.minhash_near_dedup,
        queries.suffix_array_dedup,
        queries.chunk_dedup,
        queries.line_dedup,
        queries.source_mix,
        queries.length_bucket_packing,
        queries.chat_formatting,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser("python -m ridemart.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds NAME.parquet tables"
    )
    parser.add_argument("--to", required=True, metavar="FOLDER", help="where to write")
    args = parser.parse_args(argv)
    QUERIES[args.name](get_or_create_session(), args.data).write.parquet(args.to)


if __name__ == "__main__":
    main()
