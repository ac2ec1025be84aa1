"""The command line: `python -m stridelake <job> ...`."""

from __future__ import annotations

import inspect
import logging
import signal
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from stridelake.errors import StrideLakeError
from stridelake.functions.scores import STEP_GOAL
from stridelake.operators.audits import detect_schema_drift
from stridelake.operators.keys import check_star_keys
from stridelake.plans import exploration, extract, maintenance, publish, warehouse
from stridelake.queries import inputs, get_named_queries, get_query_options
from stridelake.session import build_session
from stridelake.sources import files
from stridelake.sources.csv_archive import CSV_NAMES, read_folder_lines
from stridelake.sources.csv_export import read_sleep_csv
from stridelake.sources.scratch import materialize
from stridelake.sources.topic import open_topic
from stridelake.streaming.followers import (
    CONSUMERS,
    Feeds,
    run_consumers,
    read_lake_tables,
)
from stridelake.streaming.lake import Lake, backfill, run_lake
from stridelake.streaming.runtime import AVAILABLE_NOW
from stridelake.streaming.sessions import SESSION_GAP
from stridelake.streaming.silver import Cutoff
from stridelake.streaming.star_feed import run_star

log = logging.getLogger("stridelake")

_TOPIC = {
    "type": open_topic,
    "help": "kafka://host:port/name, or a folder that stands in for a topic",
}
_DEFAULT = "(default: %(default)s)"
_SHOWN_ROWS = 120


def _show_or_write(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(_SHOWN_ROWS, truncate=60)


def _get_streaming_lake(args: Namespace) -> Lake:
    trigger = AVAILABLE_NOW if args.until_done else {"processingTime": args.every}
    return Lake(args.lake, trigger)


def _get_populated_lake(spark: SparkSession, args: Namespace) -> Lake:
    files.require_path(spark, args.lake, "lake")
    return Lake(args.lake)


def _validate_star(
    spark: SparkSession, star: warehouse.Warehouse, database: str
) -> None:
    """Print the control totals of a loaded star, and fail the job if its keys do not hold."""
    totals = materialize(warehouse.publish_star(spark, star, database))
    _show_or_write(totals)
    if not totals.filter("key_violations > 0").isEmpty():
        _show_or_write(check_star_keys(star.read(spark)).filter("violations > 0"))
        raise StrideLakeError(f"the star at {star.root} breaks its keys")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish every row of an activity CSV export as a JSON message."""
    publish.publish_export(
        spark, args.activity_csv, args.topic, args.clock, multiline=args.multiline
    )


def _lake(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic through Bronze, Silver and Gold."""
    run_lake(spark, args.topic, _get_streaming_lake(args))


def _feed(spark: SparkSession, args: Namespace) -> None:
    """Stream a topic and arriving sleep CSV files into all five tables of the lake's star."""
    messages = args.topic.subscribe(spark)
    run_star(
        messages,
        args.sleep_csv,
        _get_streaming_lake(args),
        args.database,
        multiline=args.multiline,
    )


def _follow(spark: SparkSession, args: Namespace) -> None:
    """Run further streaming jobs on a lake."""
    feeds = Feeds(
        spark,
        _get_streaming_lake(args),
        topic=args.topic,
        sleep_csv=args.sleep_csv,
        sleep_dir=args.sleep_dir,
        alert_topic=args.alert_topic,
        goal=args.goal,
        cutoff=Cutoff(days_late=args.days_late),
        session_gap=args.session_gap,
    )
    run_consumers(feeds, *args.followers)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of archived CSV files through Bronze, Silver and Gold."""
    manifest = spark.read.parquet(args.manifest) if args.manifest else None
    backfill(spark, args.archive, Lake(args.lake), args.pattern, manifest)


def _drift(spark: SparkSession, args: Namespace) -> None:
    """Show how the files of an archive depart from the expected layout."""
    _show_or_write(
        detect_schema_drift(read_folder_lines(spark, args.archive, args.pattern)),
        args.output,
    )


def _accounts(spark: SparkSession, args: Namespace) -> None:
    """Account for every Bronze row of a lake by arrival date."""
    _show_or_write(
        _get_populated_lake(spark, args).accounts(spark).orderBy("arrival_date"),
        args.output,
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write a lake's rejected reports and, if a topic is given, its malformed messages."""
    maintenance.quarantine_reports(
        _get_populated_lake(spark, args).read_bronze(spark), args.output_dir
    )
    if args.topic:
        maintenance.quarantine_messages(args.topic.read(spark), args.output_dir)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a lake's Bronze into few files per arrival date."""
    compacted = maintenance.compact_bronze(
        _get_populated_lake(spark, args).read_bronze(spark), args.output_dir
    )
    _show_or_write(
        maintenance.describe_arrival_dates(compacted).orderBy("arrival_date")
    )


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Export the daily wellness CSV that dashboards read."""
    extract.export_wellness(
        spark,
        args.activity_csv,
        args.sleep_csv,
        args.output_dir,
        multiline=args.multiline,
        score_cap=args.score_cap,
        distinct_sleep=args.distinct_sleep,
        midnight_only=args.midnight_only,
    )


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Write the data behind the exploratory charts and print the summary."""
    if args.from_lake:
        files.require_path(spark, args.input, "lake")
        figures = exploration.explore(
            Lake(args.input).read_silver(spark), args.output_dir
        )
    else:
        figures = exploration.explore_export(
            spark, args.input, args.output_dir, multiline=args.multiline
        )
    if figures is not None:
        _show_or_write(figures.filter("section = 'summary'"))


def _star(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema from a lake's Bronze and a sleep CSV export."""
    star = warehouse.Warehouse(args.warehouse)
    load = warehouse.update_star if args.merge else warehouse.load_star
    load(
        _get_populated_lake(spark, args).read_bronze(spark),
        read_sleep_csv(spark, args.sleep_csv),
        star,
    )
    _validate_star(spark, star, args.database)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema from stored tables whose keys do not hold."""
    files.require_path(spark, args.tables_dir, "folder of tables")
    star = warehouse.Warehouse(args.warehouse)
    warehouse.repair_star(*inputs.load_stored_star(spark, args.tables_dir), star)
    _validate_star(spark, star, args.database)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the tables of a lake, a warehouse or both, under their plain names."""
    if args.lake:
        warehouse.register_views(
            read_lake_tables(spark, _get_populated_lake(spark, args))
        )
    if args.warehouse:
        files.require_path(spark, args.warehouse, "warehouse")
        warehouse.register_views(warehouse.Warehouse(args.warehouse).read(spark))
    _show_or_write(spark.sql(args.statement), args.output)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of source tables."""
    files.require_path(spark, args.tables_dir, "folder of tables")
    options = {name: getattr(args, name) for name in get_query_options(args.query)}
    _show_or_write(args.query(spark, args.tables_dir, **options), args.output)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _add_named_queries(command: ArgumentParser, common: ArgumentParser) -> None:
    """Give each named query a command, with its docstring as help and its keyword arguments as options."""
    queries = command.add_subparsers(required=True, metavar="name")
    for name, query in sorted(get_named_queries().items()):
        text = inspect.getdoc(query)
        parser = queries.add_parser(
            name,
            help=text.splitlines()[0],
            description=text,
            formatter_class=RawDescriptionHelpFormatter,
            parents=[common],
        )
        parser.set_defaults(query=query)
        parser.add_argument("tables_dir")
        for option, default in get_query_options(query).items():
            parse = date.fromisoformat if isinstance(default, date) else type(default)
            parser.add_argument(
                f"--{option.replace('_', '-')}",
                type=parse,
                default=default,
                help=_DEFAULT,
            )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stridelake", description="Analytics for wearable activity and sleep data."
    )
    parser.add_argument(
        "--master", help="Spark master URL; left to spark-submit by default"
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(
        run: Callable, *positionals: str, parents: Sequence[ArgumentParser] = ()
    ) -> ArgumentParser:
        command = jobs.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            parents=parents,
        )
        command.set_defaults(run=run)
        for name in positionals:
            command.add_argument(name, **(_TOPIC if name == "topic" else {}))
        return command

    archive, csv, stream, table, star = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    archive.add_argument(
        "--pattern",
        default=CSV_NAMES,
        help=f"glob for the names of the files to read {_DEFAULT}",
    )
    csv.add_argument(
        "--multiline",
        action="store_true",
        help="allow line breaks inside quoted fields",
    )
    stream.add_argument(
        "--until-done", action="store_true", help="process what is there, then end"
    )
    stream.add_argument(
        "--every", default="10 seconds", help=f"time between batches {_DEFAULT}"
    )
    table.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing the first",
    )
    star.add_argument(
        "--database", default="wellness_star", help=f"catalog database {_DEFAULT}"
    )

    command = job(_publish, "activity_csv", "topic", parents=[csv])
    command.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="ISO time to stamp the messages with",
    )

    job(_lake, "topic", "lake", parents=[stream])
    job(_feed, "topic", "sleep_csv", "lake", parents=[stream, star, csv])

    command = job(_backfill, "archive", "lake", parents=[archive])
    command.add_argument(
        "--manifest",
        help="Parquet table with the file_path and modified_at of each archive entry",
    )

    command = job(_follow, "lake", parents=[stream])
    command.add_argument(
        "followers",
        nargs="+",
        choices=CONSUMERS,
        metavar="follower",
        help="%(choices)s",
    )
    command.add_argument("--topic", **_TOPIC)
    command.add_argument("--alert-topic", **_TOPIC)
    command.add_argument(
        "--sleep-csv",
        help="folder in which sleep CSV files arrive, for the follower sleep",
    )
    command.add_argument(
        "--sleep-dir",
        help="Parquet folder of raw sleep rows, to read instead of the lake's sleep",
    )
    command.add_argument(
        "--goal", type=int, default=STEP_GOAL, help=f"daily step goal {_DEFAULT}"
    )
    command.add_argument(
        "--days-late",
        type=int,
        default=Cutoff().days_late,
        help=f"longest timely lag {_DEFAULT}",
    )
    command.add_argument(
        "--session-gap",
        type=_minutes,
        default=SESSION_GAP,
        metavar="MINUTES",
        help=_DEFAULT,
    )

    command = job(_extract, "activity_csv", "output_dir", parents=[csv])
    command.add_argument("--sleep-csv")
    command.add_argument(
        "--score-cap", type=float, help="highest wellness score; uncapped by default"
    )
    command.add_argument(
        "--distinct-sleep",
        action="store_true",
        help="count exactly repeated sleep rows once",
    )
    command.add_argument(
        "--midnight-only",
        action="store_true",
        help="leave out sleep rows with a time of day",
    )

    command = job(_explore, "input", "output_dir", parents=[csv])
    command.add_argument(
        "--from-lake",
        action="store_true",
        help="the input is a lake instead of an activity CSV",
    )

    command = job(_star, "lake", "sleep_csv", "warehouse", parents=[star])
    command.add_argument(
        "--merge",
        action="store_true",
        help="upsert into the stored tables instead of rebuilding",
    )

    job(_repair, "tables_dir", "warehouse", parents=[star])
    job(_drift, "archive", parents=[table, archive])
    job(_accounts, "lake", parents=[table])
    job(_quarantine, "lake", "output_dir").add_argument("--topic", **_TOPIC)
    job(_compact, "lake", "output_dir")

    command = job(_sql, "statement", parents=[table])
    command.add_argument("--lake")
    command.add_argument("--warehouse")

    _add_named_queries(job(_query), common=table)
    return parser


@contextmanager
def _graceful_shutdown() -> Iterator[None]:
    """Let Ctrl-C and a scheduler's SIGTERM both unwind the job, which stops its streams in order."""
    before = {
        number: signal.signal(number, signal.default_int_handler)
        for number in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield
    finally:
        for number, handler in before.items():
            signal.signal(number, handler)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        with _graceful_shutdown():
            args.run(spark, args)
    except StrideLakeError as error:
        log.error("%s", error)
        return 1
    except KeyboardInterrupt:
        log.info("stopped")
        return 130
    return 0
