"""The command line. A command exits with 1 if a stage or a data test failed, so a scheduler can act on it."""

import logging
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from quotemill import commands
from quotemill.functions.times import TICKS_PER_MILLISECOND
from quotemill.operators.extraction import LOOK_BACK_DAYS
from quotemill.plans.load import OnError
from quotemill.plans.runs import RunPolicy
from quotemill.queries.catalog import QUERIES, default_parameters
from quotemill.schemas import INPUT_TABLES
from quotemill.session import build_session
from quotemill.streaming.catalog import Stream


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    parser.add_argument(
        "--shared", help="where runs are published, if not inside the warehouse"
    )


def _run(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data",
        help="where universe_symbols and vendor_quotes lie; default: in the warehouse",
    )
    parser.add_argument(
        "--member-pages", help="saved HTML pages to take the universe from instead"
    )
    parser.add_argument(
        "--tickers",
        nargs="+",
        metavar="TICKER",
        help="take just these instead of the universe",
    )
    parser.add_argument(
        "--downloads",
        nargs="+",
        help="wide Parquet or CSV files to take the quotes from instead",
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="default: today",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help=f"default: {commands.SCHEDULED_TIME} UTC",
    )
    parser.add_argument(
        "--look-back-days",
        type=int,
        default=LOOK_BACK_DAYS,
        help="default: %(default)s",
    )


def _file_format(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--epoch-unit",
        choices=TICKS_PER_MILLISECOND,
        default="ms",
        help="of landing files' dates",
    )
    parser.add_argument(
        "--integer-volumes",
        action="store_true",
        help="landing files hold volumes as integers",
    )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--landing", help="the root of a landing area to take files from"
    )
    parser.add_argument(
        "--landing-runs",
        default="*",
        metavar="GLOB",
        help="take only these of its runs",
    )
    _file_format(parser)


def _suite(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--suite",
        choices=commands.SUITES,
        default="declared",
        help="the data tests to run",
    )


def _fact(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--extend-first-version",
        action="store_true",
        help="give older prices a company too",
    )
    parser.add_argument(
        "--drop-blank-tickers",
        action="store_true",
        help="reject tickers of spaces only",
    )


def _marts(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sector-map",
        help="a table of sector rules; default: adopted ones, else the built-in ones",
    )
    parser.add_argument(
        "--snapshot-at",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    _fact(parser)
    parser.add_argument(
        "--incremental", action="store_true", help="redo only what the new loads affect"
    )
    _suite(parser)


def _stages(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retries",
        type=int,
        default=RunPolicy.retries,
        help="per stage; default: %(default)s",
    )
    parser.add_argument(
        "--retry-delay",
        type=float,
        default=RunPolicy.retry_delay.total_seconds(),
        metavar="SECONDS",
    )
    parser.add_argument("--stop-after", metavar="STAGE")
    parser.add_argument(
        "--take-over",
        action="store_true",
        help="ignore the lease of a run that was killed",
    )


def _output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _describe_query(name: str) -> str:
    defaults = [
        f"[{parameter}={','.join(map(str, value)) if isinstance(value, tuple) else value}]"
        for parameter, value in default_parameters(name).items()
    ]
    return f"  {' '.join([name, *defaults])}\n      {QUERIES[name].__doc__}"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="quotemill", description="A daily stock price warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for add_options in option_groups:
            add_options(command)
        return command

    add(commands.bootstrap, _warehouse, _landing)
    adopt = add(commands.adopt, _warehouse)
    adopt.add_argument(
        "table", choices=INPUT_TABLES, metavar="TABLE", help="one of: %(choices)s"
    )
    adopt.add_argument("location", help="its Parquet file or folder")

    extract = add(commands.extract, _warehouse, _run)
    extract.add_argument(
        "--test-run", action="store_true", help="a smoke test, never published unasked"
    )
    publish = add(commands.publish, _warehouse, _landing)
    publish.add_argument("--run", help="default: the latest run that is not a test")
    add(commands.sync, _warehouse, _file_format).add_argument(
        "landing", help="the root of a landing area"
    )
    load = add(commands.load, _warehouse, _landing, _output)
    load.add_argument(
        "--force", action="store_true", help="also load files that were loaded before"
    )
    load.add_argument(
        "--on-error", type=OnError, choices=list(OnError), default=OnError.ABORT
    )
    add(commands.withdraw, _warehouse, _fact).add_argument(
        "source_files", nargs="+", metavar="SOURCE_FILE"
    )

    ingest = add(commands.ingest, _warehouse, _run, _stages)
    ingest.add_argument(
        "--top-up",
        action="store_true",
        help="fetch only missing, doubtful and re-adjusted prices",
    )
    add(commands.build, _warehouse, _marts, _stages)
    add(commands.refresh, _warehouse, _run, _landing, _marts, _stages)
    add(commands.test, _warehouse, _suite)

    add(commands.merge, _warehouse)
    add(commands.validate, _warehouse)
    archive = add(commands.archive, _warehouse)
    archive.add_argument(
        "--loaded-before", type=date.fromisoformat, required=True, metavar="DATE"
    )
    add(commands.compact, _warehouse)
    unused = add(commands.unused, _warehouse)
    unused.add_argument(
        "--keep-commits",
        type=int,
        default=2,
        help="commits that stay readable; default: %(default)s",
    )

    follow = add(commands.follow, _warehouse, _file_format)
    follow.add_argument("stream", type=Stream, choices=list(Stream))
    follow.add_argument(
        "folder",
        help="a landing area for the stream 'load'; otherwise a folder of Parquet files",
    )
    follow.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; default: stop when up to date",
    )

    add(commands.sql, _warehouse, _output).add_argument("statement")
    query = add(commands.query, _output)
    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "queries:\n" + "\n".join(map(_describe_query, QUERIES))
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "parameters",
        nargs="*",
        metavar="PARAMETER=VALUE",
        help="values instead of its defaults",
    )
    query.add_argument(
        "--data",
        required=True,
        help="a folder of input tables, or a warehouse's root folder",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    outcome = args.action(SparkSession.getActiveSession() or build_session(), args)
    return 1 if outcome is False else 0
