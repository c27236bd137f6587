"""Command-line interface. Each command runs as one Spark application, so any scheduler can chain them by exit code."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from serieslake import commands
from serieslake.catalog import QUERIES
from serieslake.period import LOAD_PERIOD
from serieslake.plans.gates import GateClosed
from serieslake.session import build_session

log = logging.getLogger(__name__)

EXIT_BLOCKED = 3

ARGUMENTS = {
    "--lake": {"required": True, "help": "root folder of all stores and reports"},
    "--bronze": {"help": "folder of the yearly JSON files, if not the lake's own"},
    "--archive": {"help": "Parquet table of older bronze files"},
    "--registry": {"required": True, "help": "the series, as JSON, CSV or Parquet"},
    "--first-year": {
        "type": int,
        "default": LOAD_PERIOD.first_year,
        "help": "by default %(default)s",
    },
    "--last-year": {
        "type": int,
        "default": date.today().year,
        "help": "by default the current year",
    },
    "--responses": {
        "help": "Parquet log of calls; a load then replays it instead of calling the service"
    },
    "--reopen-from": {
        "type": int,
        "metavar": "YEAR",
        "help": "fetch these years even if they are landed",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail a series on any malformed input",
    },
    "--gate": {
        "choices": commands.GATES,
        "default": "group",
        "help": "what is served in full or not at all",
    },
    "--no-views": {
        "dest": "views",
        "action": "store_false",
        "help": "fill only the shared table",
    },
    "--every": {
        "help": "keep running, with a batch every '1 minute', say; else catch up and stop"
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "key": {"help": "the series' chave"},
    "group": {
        "help": "the grupo; with --responses, failed fetches count against it too"
    },
    "deliveries": {"help": "Parquet table of the new deliveries"},
    "destination": {"help": "the new folder, to be given as --archive from then on"},
    "table": {"help": "the table's folder, such as <lake>/silver"},
    "job": {"choices": commands.STREAM_JOBS},
    "inbox": {"help": "the folder to watch"},
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "data_dir": {"help": "the folder of the input tables"},
}

LAKE_OPTIONS = ("--lake", "--bronze", "--archive")
SERIES_OPTIONS = (*LAKE_OPTIONS, "--registry", "--first-year", "--last-year")
COMMANDS: dict[Callable[[commands.Run], None], Sequence[str]] = {
    commands.load: (
        *SERIES_OPTIONS,
        "--responses",
        "--reopen-from",
        "--strict",
        "--gate",
        "--no-views",
    ),
    commands.update: (
        *SERIES_OPTIONS,
        "--responses",
        "--reopen-from",
        "--gate",
        "--no-views",
    ),
    commands.bronze: (*SERIES_OPTIONS, "--responses", "--reopen-from"),
    commands.silver: (*SERIES_OPTIONS, "--strict"),
    commands.serve: (*SERIES_OPTIONS, "--gate", "--no-views"),
    commands.export: LAKE_OPTIONS,
    commands.check: (*SERIES_OPTIONS, "--responses", "group"),
    commands.show: (*SERIES_OPTIONS, "--output", "key"),
    commands.reload: (*SERIES_OPTIONS, "--no-views", "key"),
    commands.merge: (*SERIES_OPTIONS, "deliveries"),
    commands.replay: SERIES_OPTIONS,
    commands.refresh: (*SERIES_OPTIONS, "--responses"),
    commands.repair: (*SERIES_OPTIONS, "--responses"),
    commands.compact: LAKE_OPTIONS,
    commands.archive: (*LAKE_OPTIONS, "destination"),
    commands.superseded: ("table",),
    commands.stream: (*SERIES_OPTIONS, "--every", "job", "inbox"),
    commands.watch: (*SERIES_OPTIONS, "--every"),
    commands.query: ("--output", "name", "data_dir"),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="serieslake", description="Load, check and analyse economic time series."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return 0 on success, or `EXIT_BLOCKED` if a quality gate fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    session = spark or build_session()
    try:
        args.command(commands.Run(session, args))
    except GateClosed as exc:
        log.error("%s", exc)
        return EXIT_BLOCKED
    finally:
        if spark is None:
            session.stop()
    return 0
