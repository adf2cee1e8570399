"""Run a corpus operator over a folder of input tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.llm import cleaning, queries
from skyledger.session import build_session

RUNNABLE_QUERIES = (
    queries.personal_data,
    queries.document_languages,
    queries.quality_scores,
    queries.line_dedup,
    queries.substring_dedup,
    queries.near_dedup,
    queries.benchmark_contamination,
    queries.source_mix,
    queries.web_archive,
    cleaning.without_personal_data,
    cleaning.without_repeated_substrings,
    cleaning.without_near_duplicates,
    cleaning.without_benchmark_passages,
    cleaning.without_poor_texts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the operator named in `argv`, which defaults to the command-line arguments."""
    parser = argparse.ArgumentParser(prog="skyledger.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="operator")
    for query in RUNNABLE_QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).splitlines()[0]
        )
        command.add_argument("data_dir")
        command.add_argument("output", help="new folder for the result, as Parquet")
        command.set_defaults(run=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
