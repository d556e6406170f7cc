"""The commands and their options. A command's help is the docstring of its function."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime, timedelta

from swipewatch.catalog import data_folder_jobs
from swipewatch.cli import commands
from swipewatch.functions.scores import ALERT_THRESHOLD
from swipewatch.model.saved import LIVE_MODEL
from swipewatch.operators.panels import RANGE_LENGTH, REFRESH_SECONDS
from swipewatch.sources.topic import INTAKE_LIMIT, PARTITIONS, FolderTopic
from swipewatch.streaming.runner import TRIGGER_SECONDS
from swipewatch.training.settings import BoostingSettings

_LOCATIONS = {
    "--exports": "a CSV export, or a folder of them",
    "--input": "the transactions to score",
    "--train": "the labelled transactions to learn from",
    "--test": "the labelled transactions to evaluate on",
    "--topic": "kafka://host:port/name, or a folder that stands in for a topic",
    "--table": "the folder of the scored table",
    "--store": "the scored payments: a table's folder, or a jdbc: address",
    "--quarantine": "the folder for messages that cannot be used",
    "--checkpoint": "the stream's own folder; starting with it again resumes",
    "--data-dir": "a folder of Parquet tables",
    "--output": "the folder to write to",
}
_DEFAULT = " (default: %(default)s)"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="swipewatch", description="Card-fraud scoring on Spark."
    )
    parser.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as name=value",
    )
    parser.add_argument(
        "--verbose", action="store_true", help="also log each tree of a training run"
    )
    subparsers = parser.add_subparsers(
        dest="command_name", required=True, metavar="COMMAND"
    )

    def add(command: Callable, *locations: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        for option in locations:
            sub.add_argument(option, required=True, help=_LOCATIONS[option])
        return sub

    _add_output_args(add(commands.publish, "--exports", "--topic"))
    add(commands.load, "--exports", "--output")
    _add_training_args(
        _add_format_args(add(commands.train, "--train", "--test", "--output"))
    )
    _add_model_args(_add_format_args(add(commands.score_table, "--input", "--output")))
    _add_history_args(
        _add_trigger_args(
            _add_model_args(
                add(commands.score_stream, "--topic", "--store", "--checkpoint")
            )
        )
    )
    _add_monitoring_args(_add_trigger_args(add(commands.watch, "--checkpoint")))
    _add_time_range_args(add(commands.dashboard, "--store", "--output"))
    add(commands.monitor, "--topic", "--store", "--output")
    _add_model_args(add(commands.catch_up, "--topic", "--table", "--quarantine"))
    add(commands.clean, "--store", "--output")
    add(commands.compact, "--table").add_argument(
        "--today", type=date.fromisoformat, help="the open day, in UTC"
    )
    _add_grid_args(add(commands.retrain, "--data-dir", "--output"))
    _add_job_args(add(commands.run, "--data-dir"))
    return parser


def _add_output_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--publication",
        help="a name under which a folder topic takes these messages only once",
    )
    parser.add_argument(
        "--partitions", type=int, default=PARTITIONS, help="of the topic" + _DEFAULT
    )
    parser.add_argument(
        "--messages-per-file",
        type=int,
        default=FolderTopic.messages_per_file,
        help="for a new folder topic, whose streams take whole files" + _DEFAULT,
    )
    return parser


def _add_format_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="of the transactions" + _DEFAULT,
    )
    return parser


def _add_threshold_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--threshold",
        type=float,
        default=ALERT_THRESHOLD,
        help="flag from this score" + _DEFAULT,
    )
    return parser


def _add_training_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--model",
        default=LIVE_MODEL,
        help="the name to save the model under" + _DEFAULT,
    )
    return _add_threshold_args(_add_grid_args(parser))


def _add_grid_args(parser: ArgumentParser) -> ArgumentParser:
    group = parser.add_argument_group(
        "boosting", "Several values form a grid, compared by cross-validated recall."
    )
    for name, kind in commands.GRID_SETTINGS.items():
        default = [getattr(BoostingSettings, name)]
        group.add_argument(
            f"--{name.replace('_', '-')}",
            type=kind,
            nargs="+",
            default=default,
            help=_DEFAULT,
        )
    return parser


def _add_model_args(parser: ArgumentParser) -> ArgumentParser:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--models", help="a folder of saved models")
    source.add_argument(
        "--model-file", help="an ONNX file or a trusted pickle from another toolkit"
    )
    parser.add_argument(
        "--model", default=LIVE_MODEL, help="which of the saved models" + _DEFAULT
    )
    return _add_threshold_args(parser)


def _add_trigger_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--trigger-seconds",
        type=float,
        default=TRIGGER_SECONDS,
        help="the trigger period" + _DEFAULT,
    )
    parser.add_argument(
        "--intake-limit",
        type=int,
        default=INTAKE_LIMIT,
        help="messages per trigger, 0 for all" + _DEFAULT,
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is there now, then stop"
    )
    return parser


def _add_history_args(parser: ArgumentParser) -> ArgumentParser:
    scopes = [*commands.BATCHING_STRATEGIES, commands.CARRIED]
    described = (
        "the reach of card history (default: file for a folder topic, else interval)"
    )
    parser.add_argument("--history", choices=scopes, help=described)
    return parser


def _add_monitoring_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "job", choices=commands.TOPIC_MONITORS | commands.TABLE_MONITORS
    )
    for option, jobs in ("--topic", commands.TOPIC_MONITORS), (
        "--table",
        commands.TABLE_MONITORS,
    ):
        parser.add_argument(
            option, help=f"{_LOCATIONS[option]}; needed by {', '.join(jobs)}"
        )
    return parser


def _add_time_range_args(parser: ArgumentParser) -> ArgumentParser:
    hours = RANGE_LENGTH / timedelta(hours=1)
    parser.add_argument(
        "--hours", type=float, default=hours, help="the length of the range" + _DEFAULT
    )
    end = parser.add_mutually_exclusive_group()
    end.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the end of the range, in UTC unless it has a zone",
    )
    end.add_argument(
        "--every",
        type=float,
        nargs="?",
        const=REFRESH_SECONDS,
        metavar="SECONDS",
        help="keep refreshing by the clock (default period: %(const)s)",
    )
    return parser


def _add_job_args(parser: ArgumentParser) -> ArgumentParser:
    jobs = data_folder_jobs()
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--output",
        help="for the job's tables and models (default: under spark.checkpoint.dir)",
    )
    parser.add_argument(
        "--result",
        help="a new folder for the rows that the job returns (default: show the first)",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}\n      {_get_doc_summary(job)}" for name, job in jobs.items()
    )
    return parser


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form name=value")
    return name, value
