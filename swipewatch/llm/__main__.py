"""``python -m swipewatch.llm``: run a corpus job on a data directory and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from swipewatch.llm import queries
from swipewatch.session import build_session
from swipewatch.sinks.results import write_result

JOBS = (
    queries.archive_round_trip,
    queries.page_main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.document_token_counts,
    queries.token_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job, creating a Spark session if none is given."""
    parser = argparse.ArgumentParser(
        prog="python -m swipewatch.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    write_result(
        args.job(spark or build_session(f"swipewatch {args.job.__name__}"), args.data),
        args.output,
    )


if __name__ == "__main__":
    main()
