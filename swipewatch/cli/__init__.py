"""The ``swipewatch`` command-line interface."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from swipewatch.cli.arguments import build_parser
from swipewatch.model.saved import ModelError
from swipewatch.schemas import SchemaError
from swipewatch.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command, creating a Spark session if none is given. Exit with an error message on invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("swipewatch").setLevel(
        logging.DEBUG if args.verbose else logging.INFO
    )
    try:
        args.command(
            spark or build_session(f"swipewatch {args.command_name}", dict(args.conf)),
            args,
        )
    except (ModelError, SchemaError) as error:
        raise SystemExit(f"swipewatch: {error}") from error
    except FileExistsError as error:
        raise SystemExit(
            f"swipewatch: {error} exists already and is never overwritten."
        ) from error
