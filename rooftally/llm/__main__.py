"""CLI to run a corpus query and save its result: ``python -m rooftally.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rooftally.llm import queries
from rooftally.session import build_session
from rooftally.sources.scratch import short_lived_scratch

QUERIES = (
    queries.byte_bpe,
    queries.exact_dedup,
    queries.simhash_dedup,
    queries.line_dedup,
    queries.substring_dedup,
    queries.language_id,
    queries.secret_scan,
    queries.license_scan,
    queries.source_mix,
    queries.top_k_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments, run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m rooftally.llm", description=queries.__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("``", "")
        )
        subparser.add_argument(
            "data_dir",
            help="the folder that holds documents.parquet or embeddings.parquet",
        )
        subparser.add_argument("out_dir", help="a new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with short_lived_scratch(spark):
        args.query(spark, args.data_dir).write.parquet(args.out_dir)


if __name__ == "__main__":
    main()
