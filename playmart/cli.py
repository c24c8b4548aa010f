"""Build, maintain and query a star-schema warehouse of music listening data."""

from __future__ import annotations

import inspect
import logging
import textwrap
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import erasure, etl, incremental, maintenance, replay, restatement
from playmart.plans.runs import UnfinishedRunError
from playmart.plans.steps import LoadAbortedError
from playmart.quality.keys import constraint_report
from playmart.registry import QUERIES
from playmart.schema import ARTISTS, SONGPLAYS, SONGS, USERS
from playmart.scratch import scratch_scope
from playmart.session import build_session
from playmart.sources.formats import LOG_FORMAT, RecordFormat
from playmart.sources.raw import JsonFolder
from playmart.star.flat import flat_songplays
from playmart.streaming import behaviour, counters, inputs, loading
from playmart.warehouse import Warehouse

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAM_JOBS = {
    job.name: job
    for job in (
        loading.LOG_INGEST_JOB,
        loading.DEDUP_EVENTS_JOB,
        loading.USERS_CURRENT_JOB,
        loading.SONGPLAYS_JOB,
        counters.HOURLY_PLAYS_JOB,
        counters.TRENDING_SONGS_JOB,
        behaviour.LISTENING_SPELLS_JOB,
        behaviour.ADVERT_CONVERSIONS_JOB,
    )
}

# Options shared by multiple commands.
_OPTIONS = {
    "--warehouse": {"required": True, "help": "location of the warehouse"},
    "--logs": {"required": True, "help": "folder tree of JSON-lines log files"},
    "--songs": {"required": True, "help": "folder tree of one-record JSON song files"},
    "--log-paths": {
        "help": 'file of the form {"jsonpaths": [...]} that names the field for each log column'
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at the first bad record instead of setting it aside",
    },
    "--output": {
        "help": "new folder to write the whole result to as Parquet, instead of showing its first rows"
    },
}
_LOAD_OPTIONS = ("--warehouse", "--logs", "--songs", "--log-paths", "--strict")
_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            description = " ".join(inspect.getdoc(query).split())
            print(
                textwrap.fill(
                    description,
                    120,
                    initial_indent=f"{name:30}",
                    subsequent_indent=" " * 30,
                )
            )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            _write_or_show(args.run(spark, args), args.output)
    except (
        LoadAbortedError,
        UnfinishedRunError,
        erasure.IncompleteErasureError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _write_or_show(result: DataFrame | None, output_path: str | None) -> None:
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate all seven tables, then print the retired directories."""
    etl.reset(Warehouse(spark, args.warehouse))
    _retired(spark, args)


def _build(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reset the warehouse, load the log and song data, then print the retired directories."""
    warehouse = etl.build(
        Warehouse(spark, args.warehouse), _build_delivery(spark, args), args.strict
    )
    _retired(spark, args)
    return etl.step_log(warehouse)


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the log and song data, appending to all seven tables."""
    warehouse = Warehouse(spark, args.warehouse)
    etl.load(warehouse, _build_delivery(spark, args), args.strict)
    return etl.step_log(warehouse)


def _resume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Resume an interrupted load, skipping completed steps."""
    warehouse = Warehouse(spark, args.warehouse)
    etl.resume(warehouse, _build_delivery(spark, args), args.strict)
    return etl.step_log(warehouse)


def _load_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally update all tables from log and song files that have not been loaded yet."""
    warehouse = Warehouse(spark, args.warehouse)
    log.info(
        "loaded %d new files",
        incremental.refresh(warehouse, _build_delivery(spark, args)),
    )
    return etl.step_log(warehouse)


def _reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reload one log directory, replacing its previously loaded rows in staging and the star schema."""
    logs = JsonFolder(spark, args.logs)
    return restatement.restate(
        Warehouse(spark, args.warehouse),
        logs,
        logs.uri(),
        _resolve_log_format(spark, args),
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Replay log records quarantined only for overlong text, truncating it to fit."""
    recovered = replay.replay_overlong(
        Warehouse(spark, args.warehouse), _resolve_log_format(spark, args)
    )
    log.info("recovered %d records", recovered.count())


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    job = STREAM_JOBS[args.job]
    read_stream = (
        inputs.arriving_log_lines
        if job is loading.LOG_INGEST_JOB
        else inputs.arriving_events
    )
    stream = read_stream(spark, args.input, args.files_per_batch)
    job.start(stream, Warehouse(spark, args.warehouse), args.every).awaitTermination()


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the rows that violate each declared constraint."""
    return constraint_report(Warehouse(spark, args.warehouse))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table into a few files in its sort order, then print the retired directories."""
    tables = Warehouse(spark, args.warehouse).tables()
    if args.table not in tables:
        raise SystemExit(f"no table {args.table} among {', '.join(tables) or 'none'}")
    maintenance.compact(tables[args.table])
    print(*tables[args.table].purge(), sep="\n")


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users with closed accounts. Fails if retired directories may still contain their rows."""
    result = erasure.erase_closed_accounts(Warehouse(spark, args.warehouse))
    result.report.show(_MAX_DISPLAY_ROWS, truncate=False)
    result.require_complete()


def _retired(spark: SparkSession, args: Namespace) -> None:
    """Print directories that no table references. They are safe to delete when no job is running or unfinished."""
    print(*Warehouse(spark, args.warehouse).purge(), sep="\n")


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export one denormalized row per play, with its user, song, artist and time attributes."""
    warehouse = Warehouse(spark, args.warehouse)
    return flat_songplays(
        *(warehouse[spec].read() for spec in (SONGPLAYS, USERS, SONGS, ARTISTS))
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL query against the warehouse tables."""
    return Warehouse(spark, args.warehouse).sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a directory of Parquet tables."""
    return QUERIES[args.name](spark, args.data)


def _build_delivery(spark: SparkSession, args: Namespace) -> etl.RawInputs:
    return etl.RawInputs.from_folders(
        spark, args.logs, args.songs, _resolve_log_format(spark, args)
    )


def _resolve_log_format(spark: SparkSession, args: Namespace) -> RecordFormat:
    if not args.log_paths:
        return LOG_FORMAT
    return LOG_FORMAT.with_paths_document(
        spark.read.text(args.log_paths, wholetext=True).first().value
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="playmart", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not that of spark-submit")
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, handler: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("build", _build, *_LOAD_OPTIONS)
    add_command("reset", _reset, "--warehouse")
    add_command("load", _load, *_LOAD_OPTIONS)
    add_command("resume", _resume, *_LOAD_OPTIONS)
    add_command(
        "load-new", _load_new, "--warehouse", "--logs", "--songs", "--log-paths"
    )
    add_command("reload", _reload, "--warehouse", "--logs", "--log-paths")
    add_command("replay", _replay, "--warehouse", "--log-paths")
    add_command("check", _check, "--warehouse", "--output")
    add_command("compact", _compact, "--warehouse").add_argument("table")
    add_command("erase", _erase, "--warehouse")
    add_command("retired", _retired, "--warehouse")
    add_command("export", _export, "--warehouse", "--output")
    add_command("sql", _sql, "--warehouse", "--output").add_argument("statement")

    stream_parser = add_command("stream", _stream, "--warehouse")
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--input",
        required=True,
        help="folder of JSON logs for log_ingest, else of staged events",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else stop when caught up",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="take at most this many files into one micro-batch",
    )

    query_parser = add_command("query", _query, "--output")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command list"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
