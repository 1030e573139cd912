"""Run one of the corpus queries on a folder of tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from oddwood.llm import queries
from oddwood.session import build_session

_QUERIES = (
    queries.document_languages,
    queries.near_duplicates,
    queries.personal_data,
    queries.url_verdicts,
    queries.highest_inner_products,
    queries.nearest_embeddings,
    queries.source_mixture,
    queries.packed_documents,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query, then preview the result or write it to Parquet."""
    parser = argparse.ArgumentParser(prog="oddwood.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("tables")
        subparser.add_argument("--output", help="write the result here as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(
        SparkSession.getActiveSession() or build_session(), args.tables
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=100)


if __name__ == "__main__":
    main()
