"""Argument parsing for the CLI's subcommands and options."""

from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable
from dataclasses import fields
from datetime import date

from ridemart.cli import commands
from ridemart.plans import discover_queries
from ridemart.rules import CleaningRules
from ridemart.warehouse.catalog import DATABASE_NAME_PATTERN
from ridemart.warehouse.tables import CORE_TABLES

OptionGroupBuilder = Callable[[ArgumentParser], None]


def build_parser() -> ArgumentParser:
    """Build the argument parser. The selected command's handler is stored as ``run``."""
    parser = ArgumentParser("ridemart", description="A taxi trip warehouse on PySpark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Namespace], None],
        *option_groups: OptionGroupBuilder,
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in (*option_groups, _add_session_options):
            add_options(command)
        return command

    setup = add_command("setup", commands.set_up, _add_warehouse_options)
    setup.add_argument(
        "--by-month",
        action="store_true",
        help="partition the trips, for merges and backfills",
    )

    refresh = add_command(
        "refresh",
        commands.full_refresh,
        _add_input_options,
        _add_warehouse_options,
        _add_cleaning_options,
    )
    table_names = [table.name for table in CORE_TABLES]
    refresh.add_argument(
        "--stop-after",
        choices=table_names,
        default=table_names[-1],
        help="the last table to stage",
    )
    refresh.add_argument(
        "--by-month",
        action=BooleanOptionalAction,
        help="partition the trips; default: as before",
    )
    refresh.add_argument(
        "--zone", default="UTC", help="the time zone to report in; default: UTC"
    )
    add_command("rollback", commands.rollback, _add_warehouse_options)

    add_command(
        "merge",
        commands.merge,
        _add_input_options,
        _add_warehouse_options,
        _add_cleaning_options,
    )

    backfill = add_command(
        "backfill",
        commands.backfill,
        _add_input_options,
        _add_warehouse_options,
        _add_cleaning_options,
    )
    backfill.add_argument(
        "--reissued", required=True, metavar="PATTERN", help="corrected files"
    )
    backfill.add_argument(
        "--merged", metavar="PATTERN", help="more files whose trips must stay"
    )

    add_command(
        "quarantine",
        commands.quarantine,
        _add_input_options,
        _add_warehouse_options,
        _add_cleaning_options,
    )
    add_command(
        "readmit", commands.readmit, _add_warehouse_options, _add_cleaning_options
    )
    add_command("compact", commands.compact, _add_warehouse_options)
    archive = add_command("archive", commands.archive, _add_warehouse_options)
    archive.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        metavar="DATE",
        help="like 2025-01-01",
    )
    add_command("unused", commands.list_unused, _add_warehouse_options)
    add_command("tables", commands.list_tables, _add_warehouse_options)
    add_command("dashboard", commands.dashboard, _add_warehouse_options)
    add_command("export", commands.export, _add_warehouse_options, _add_output_options)

    sql = add_command("sql", commands.sql, _add_warehouse_options, _add_result_options)
    sql.add_argument("text", help="a statement; table names need no database")

    analyse = add_command(
        "analyse", commands.analyse, _add_warehouse_options, _add_result_options
    )
    analyse.add_argument(
        "name", choices=commands.ANALYSES, metavar="NAME", help="%(choices)s"
    )

    add_command("queries", commands.list_queries)
    query = add_command("query", commands.query, _add_result_options)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see 'queries'"
    )
    query.add_argument(
        "--data", required=True, metavar="FOLDER", help="holds NAME.parquet tables"
    )

    ingest = add_command(
        "stream-trips",
        commands.stream_trips,
        _add_stream_options,
        _add_warehouse_options,
        _add_cleaning_options,
    )
    ingest.add_argument(
        "--add",
        nargs="+",
        choices=commands.STREAMING_TABLES,
        default=[],
        help="more tables to keep",
    )
    add_command(
        "stream-quality",
        commands.stream_quality,
        _add_stream_options,
        _add_warehouse_options,
        _add_cleaning_options,
    )
    add_command(
        "stream-lanes", commands.stream_lanes, _add_stream_options, _add_output_options
    )
    add_command(
        "stream-reversals",
        commands.stream_reversals,
        _add_stream_options,
        _add_warehouse_options,
        _add_cleaning_options,
    )
    return parser


def _add_session_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_spark_conf,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def _add_warehouse_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--database", type=_validate_database_name, default="taxi", help="default: taxi"
    )
    command.add_argument(
        "--location", metavar="FOLDER", help="where the database is stored"
    )


def _add_input_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--input",
        required=True,
        metavar="PATTERN",
        help="a Parquet file, folder or glob pattern",
    )


def _add_cleaning_options(command: ArgumentParser) -> None:
    group = command.add_argument_group(
        "cleaning limits (inclusive; 'nan' lifts a limit)"
    )
    for field in fields(CleaningRules):
        flag = "--" + field.name.replace("_", "-")
        group.add_argument(
            flag,
            type=float,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )


def _add_output_options(command: ArgumentParser) -> None:
    command.add_argument("--to", required=True, metavar="FOLDER", help="where to write")


def _add_result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--to", metavar="FOLDER", help="write the whole result here as Parquet"
    )
    command.add_argument(
        "--rows", type=int, default=20, help="otherwise, rows to print"
    )


def _add_stream_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--inbox", required=True, metavar="FOLDER", help="where files arrive"
    )
    command.add_argument(
        "--checkpoint", required=True, metavar="FOLDER", help="saved progress"
    )
    command.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep polling, like '1 minute'; default: catch up once",
    )
    command.add_argument(
        "--files-per-batch", type=int, metavar="N", help="default: all new files"
    )


def _parse_spark_conf(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _validate_database_name(name: str) -> str:
    if not DATABASE_NAME_PATTERN.fullmatch(name):
        raise ArgumentTypeError("use only letters, digits and underscores")
    return name
