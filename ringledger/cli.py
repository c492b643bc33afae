"""The command line: ``python -m ringledger --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from ringledger import catalog, schemas
from ringledger.legacy.report import ReportScope
from ringledger.mart.edits import EditedInputs
from ringledger.plans.archive import CallStore
from ringledger.plans.backfill import backfill_edits, backfill_mart
from ringledger.plans.corrections import open_current_calls_table, merge_delivery
from ringledger.plans.database_mart import DatabaseStore
from ringledger.plans.named_tables import NamedTables
from ringledger.plans.refresh import clear_window, refresh_mart
from ringledger.session import build_session
from ringledger.sources.csv_files import write_csv
from ringledger.sources.inputs import Inputs
from ringledger.sources.jdbc import Database
from ringledger.sources.warehouse import MART_NAME, Warehouse
from ringledger.streaming import aggregates, callbacks, first_contact, ingest, sessions
from ringledger.streaming.runtime import ForeignTableError, read_landing_stream
from ringledger.users.extract import extract_users

Arguments = argparse.Namespace

# Each streaming job: the schema of its landing files, and how to set it up on them.
_STREAMS = {
    "ingest": (
        schemas.CALLS,
        lambda rows, warehouse, _: ingest.call_ingest(rows, warehouse),
    ),
    "mart": (
        schemas.CALLS,
        lambda rows, warehouse, inputs: aggregates.build_live_mart_job(
            rows, inputs.dictionary, inputs.targets, warehouse
        ),
    ),
    "alerts": (
        schemas.CALLS,
        lambda rows, warehouse, _: aggregates.queue_alerts(rows, warehouse),
    ),
    "sessions": (
        schemas.CALLS,
        lambda rows, warehouse, _: sessions.operator_sessions(rows, warehouse),
    ),
    "callbacks": (
        schemas.CALLS,
        lambda rows, warehouse, _: callbacks.build_callback_match_job(
            rows, rows, warehouse
        ),
    ),
    "first-contact": (
        schemas.LEGACY_CALLS,
        lambda rows, warehouse, _: first_contact.first_contact_verdicts(
            rows, warehouse
        ),
    ),
    "runs": (
        schemas.RUN_EVENTS,
        lambda rows, warehouse, _: aggregates.run_watch(rows, warehouse),
    ),
}


class UsageError(ValueError):
    """The arguments are well-formed but do not fit the chosen job."""


def utc_time(text: str) -> datetime:
    """An ISO time as naive UTC; one without an offset is taken to be UTC already."""
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise ValueError(error) from error


def _report_scope(path: str) -> ReportScope:
    scope = json_file(path)
    days = (
        date.fromisoformat(scope["first_day"]),
        date.fromisoformat(scope["last_day"]),
    )
    return ReportScope(
        *days, tuple(scope["allowed_clients"]), tuple(scope.get("denied_clients", ()))
    )


# How the text after ``--set name=`` becomes a parameter of each type.
_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    datetime: utc_time,
    ReportScope: _report_scope,
}


def _get_query_parameters(query: catalog.Query) -> list[str]:
    return list(inspect.signature(query).parameters)[2:]


def _parse_query_settings(
    query: catalog.Query, assignments: Sequence[str]
) -> dict[str, object]:
    hints, settings = typing.get_type_hints(query), {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in _get_query_parameters(query):
            raise UsageError(
                f"{query.__name__} has no parameter {name}; see the command 'list'"
            )
        kind = next(iter(typing.get_args(hints[name])), hints[name])
        try:
            settings[name] = _PARSERS.get(kind, json_file)(text)
        except (KeyError, ValueError) as error:
            raise UsageError(f"cannot use {text!r} for {name}: {error}") from error
    return settings


def _create_session(arguments: Arguments) -> SparkSession:
    return build_session(arguments.master)


def _warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse.at(_create_session(arguments), arguments.warehouse)


def _create_inputs(arguments: Arguments) -> Inputs:
    kind = EditedInputs if arguments.apply_edits else Inputs
    return kind(
        _create_session(arguments), arguments.data, day_column=arguments.day_column
    )


def _list(_: Arguments) -> None:
    """Show the queries and their parameters."""
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(
                f"  {name}({', '.join(_get_query_parameters(query))}): {inspect.getdoc(query).splitlines()[0]}"
            )


def _run(arguments: Arguments) -> None:
    """Run a query, and write its result or show the first rows."""
    query = catalog.get_all_queries().get(arguments.query)
    if query is None:
        raise UsageError(f"there is no query {arguments.query}; see the command 'list'")
    settings = _parse_query_settings(query, arguments.set)
    result = query(_create_session(arguments), arguments.data, **settings)
    if arguments.parquet:
        result.write.parquet(arguments.parquet)
    elif arguments.csv:
        write_csv(result, arguments.csv)
    else:
        result.show()


def _refresh(arguments: Arguments) -> None:
    """Recompute the mart's trailing days if the source has a new delivery."""
    names = {
        "script": arguments.script,
        "table": arguments.table,
        "mart": arguments.mart,
        "owner": arguments.owner,
    }
    as_of = arguments.as_of or datetime.now(UTC).replace(tzinfo=None)
    store = arguments.jdbc and DatabaseStore(
        Database(_create_session(arguments), arguments.jdbc)
    )
    done = refresh_mart(
        _create_inputs(arguments),
        _warehouse(arguments),
        as_of=as_of,
        store=store,
        **names,
    )
    print(
        f"run {done.process_key} replaced the days from {done.cutoff}"
        if done
        else "nothing new; skipped"
    )


def _backfill(arguments: Arguments) -> None:
    """Rebuild the mart days that recently loaded records, or recent edits to the dimensions, touch."""
    backfill = backfill_mart if arguments.loaded_since else backfill_edits
    mart = _warehouse(arguments).mart(arguments.mart).open()
    days = backfill(
        _create_inputs(arguments),
        mart,
        arguments.loaded_since or arguments.edited_since,
    )
    print(f"rebuilt {len(days)} days")


def _archive(arguments: Arguments) -> None:
    """Move the records of closed months from a live table to its monthly archive."""
    CallStore(_warehouse(arguments), arguments.table).archive_before(
        arguments.first_live_month
    )


def _register(arguments: Arguments) -> None:
    """Make the mart, users and products known to Spark SQL by name, and show what they hold."""
    NamedTables(_warehouse(arguments), arguments.namespace).describe().show(n=100)


def _clear(arguments: Arguments) -> None:
    """Remove the mart's rows from a day on."""
    clear_window(_warehouse(arguments).mart(arguments.mart).open(), arguments.cutoff)


def _merge(arguments: Arguments) -> None:
    """Merge a delivery of records into the table of current calls."""
    delivery = (
        _create_session(arguments)
        .read.schema(schemas.CALLS)
        .parquet(arguments.delivery)
    )
    merge_delivery(open_current_calls_table(_warehouse(arguments)), delivery)


def _extract(arguments: Arguments) -> None:
    """Land the users of a relational database as files."""
    extract_users(
        Database(_create_session(arguments), arguments.jdbc), _warehouse(arguments)
    )


def _stream(arguments: Arguments) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    if arguments.job == "mart" and not arguments.data:
        raise UsageError("the mart needs --data for its dictionary and targets")
    schema, define = _STREAMS[arguments.job]
    rows = read_landing_stream(
        _create_session(arguments), arguments.landing, schema, arguments.files_per_batch
    )
    define(rows, _warehouse(arguments), _create_inputs(arguments)).start(
        arguments.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ringledger", description="Contact-centre analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.set_defaults(day_column=None, apply_edits=False)
    commands = parser.add_subparsers(dest="command", required=True)
    shared = {
        "--data": {"required": True, "help": "folder of input tables"},
        "--warehouse": {"required": True, "help": "folder of stored tables"},
        "--mart": {"default": MART_NAME},
        "--day-column": {
            "help": "the records' partition column, if they are partitioned by their raw start day"
        },
        "--apply-edits": {
            "action": "store_true",
            "help": "use the dictionary and targets as their edits leave them",
        },
    }

    def command(
        handler: Callable[[Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.set_defaults(handler=handler)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    command(_list)

    run = command(_run, "--data")
    run.add_argument("query")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the query",
    )
    output = run.add_mutually_exclusive_group()
    output.add_argument("--parquet", metavar="NEW_FOLDER")
    output.add_argument("--csv", metavar="NEW_FOLDER")

    refresh = command(
        _refresh, "--data", "--warehouse", "--mart", "--day-column", "--apply-edits"
    )
    refresh.add_argument(
        "--as-of", type=utc_time, help="the time to count back from; now by default"
    )
    refresh.add_argument("--script", default="job_call_detail")
    refresh.add_argument("--table", default="call_detail")
    refresh.add_argument("--owner", help="recorded if the script has to be registered")
    refresh.add_argument(
        "--jdbc",
        type=json_file,
        help="JSON file of options, if records and mart are in a database",
    )

    backfill = command(
        _backfill, "--data", "--warehouse", "--mart", "--day-column", "--apply-edits"
    )
    cause = backfill.add_mutually_exclusive_group(required=True)
    cause.add_argument("--loaded-since", type=utc_time)
    cause.add_argument("--edited-since", type=utc_time)

    archive = command(_archive, "--warehouse")
    archive.add_argument(
        "--first-live-month",
        type=lambda text: date.fromisoformat(f"{text}-01"),
        required=True,
    )
    archive.add_argument("--table", default="live_calls")

    command(_register, "--warehouse").add_argument("--namespace", required=True)
    command(_clear, "--warehouse", "--mart").add_argument(
        "--cutoff", type=date.fromisoformat, required=True
    )
    command(_merge, "--warehouse").add_argument(
        "delivery", help="Parquet file or folder"
    )
    command(_extract, "--warehouse").add_argument(
        "--jdbc", type=json_file, required=True, help="JSON file of options"
    )

    stream = command(_stream, "--warehouse")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--landing", required=True, help="folder in which files arrive")
    stream.add_argument("--data", help="folder of input tables")
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else stop when caught up",
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ringledger").setLevel(logging.INFO)
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.handler(arguments)
    except UsageError as error:
        parser.error(str(error))
    except (AnalysisException, ForeignTableError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
