"""Run the jobs from the command line.

The cluster, checkpoint directory and warehouse are read from the Spark configuration. A failed job reports its error
and exits with a non-zero status.
"""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from logstrata import schemas
from logstrata.errors import DataCheckError
from logstrata.plans import audit, incremental, intake, layers, maintenance, upkeep
from logstrata.plans.nightly import LogFileLoader
from logstrata.plans.publish import LIVE_FOLDER, Destination
from logstrata.registry import get_queries
from logstrata.sources.csv import write_csv, write_single_csv
from logstrata.sources.files import Folder
from logstrata.sources.locations import FORMATS, Source
from logstrata.sources.tables import write_parquet
from logstrata.sources.text import watch_log_files
from logstrata.sources.versioned import VersionedTable
from logstrata.sources.warehouse import configured_warehouse
from logstrata.streaming.clients import LiveHostState, LiveSessions
from logstrata.streaming.counts import (
    FeedThroughput,
    LiveHourlyPerHost,
    LiveHourlyTotals,
)
from logstrata.streaming.faults import ErrorAlerts, RetryMatches
from logstrata.streaming.feeds import kafka_feed, watch_parquet
from logstrata.streaming.lateness import FinalizedHourlyCounts, LateMessageRouter
from logstrata.streaming.layers import (
    FeedIngest,
    FeedToTables,
    FeedToWarehouse,
    StreamingCleansedLayer,
    LogFileIngest,
)

_STREAMS = {
    "log-files": LogFileIngest,
    "ingest": FeedIngest,
    "to-warehouse": FeedToWarehouse,
    "to-tables": FeedToTables,
    "hourly-totals": LiveHourlyTotals,
    "closed-hours": FinalizedHourlyCounts,
    "late-messages": LateMessageRouter,
    "throughput": FeedThroughput,
    "cleansed": StreamingCleansedLayer,
    "hourly-per-host": LiveHourlyPerHost,
    "sessions": LiveSessions,
    "host-state": LiveHostState,
    "error-alerts": ErrorAlerts,
    "retries": RetryMatches,
}

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "single-csv": write_single_csv}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_queries().items():
            print(f"{name:26}{query.__doc__}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("logstrata").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName(f"logstrata {args.command}").getOrCreate(), args
    )


def _run_layers(spark: SparkSession, args: Namespace) -> None:
    """Build and publish all five tables from a log."""
    layers.run_layers(
        spark, _source(args), _destination(spark, args), args.resume, args.stop_after
    )


def _run_one_layer(spark: SparkSession, args: Namespace) -> None:
    """Run one of the three layer jobs on its own."""
    layers.JOBS[args.command].run(spark, _source(args), _destination(spark, args))


def _load_incremental(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load the log files added since the last run into all five tables and their copies."""
    loader = LogFileLoader(
        spark, f"{args.output}/{LIVE_FOLDER}", _destination(spark, args).targets
    )
    print(f"loaded {loader.load(args.input)} new files")


def _register_tables(spark: SparkSession, args: Namespace) -> None:
    """Register the tables published under ROOT in the catalog and run any given SQL statements."""
    layers.attach_tables(spark, args.root, args.database)
    for statement in args.sql:
        spark.sql(statement).show(truncate=60)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Divide log lines into OUTPUT/lines/verdict=accepted and OUTPUT/lines/verdict=rejected."""
    intake.quarantine_lines(
        _source(args).read(spark, schemas.LOG_LINES), f"{args.output}/lines"
    )


def _import_csv(spark: SparkSession, args: Namespace) -> None:
    """Import a raw-layer CSV directory, splitting its rows into OUTPUT/raw and OUTPUT/quarantine."""
    intake.import_raw_csv(
        spark, args.input, f"{args.output}/raw", f"{args.output}/quarantine"
    )


def _generate_load_test_data(spark: SparkSession, args: Namespace) -> None:
    """Generate load-test data by replicating a log 1,000 times per unit."""
    intake.replicate_log(
        _source(args).read(spark, schemas.NUMBERED_LINES),
        args.output,
        args.units,
        args.seed,
    )


def _apply_loads(spark: SparkSession, args: Namespace) -> None:
    """Apply incremental raw-layer loads to the stored cleansed layer (merge, backfill) or hourly counts (upsert)."""
    jobs = {
        "merge": incremental.merge_arrivals,
        "backfill": incremental.backfill_days,
        "upsert": incremental.upsert_hourly_counts,
    }
    arrivals = Source(args.arrivals, args.format).read(spark, schemas.ARRIVALS)
    jobs[args.how](_source(args).read(spark, schemas.RAW), arrivals, args.output)


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the published tables and show the results by day."""
    table_names = (
        schemas.RAW_TABLE,
        schemas.CLEANSED_TABLE,
        schemas.PER_HOST_TABLE,
        schemas.TOTALS_TABLE,
    )
    daily_report = audit.reconcile(
        *[Destination(args.root).read(spark, name) for name in table_names]
    )
    daily_report.orderBy("day").show(daily_report.count())


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Verify that the CSV and warehouse copies match the published tables."""
    destination = Destination(args.root, configured_warehouse(spark))
    comparisons = audit.compare_copies(
        spark, destination, schemas.PUBLISHED_TABLES
    ).collect()
    for table, copy, row_count, matches in sorted(comparisons):
        print(
            f"{table:20}{copy:12}{row_count:>16,}  {'matches' if matches else 'DIFFERS'}"
        )
    if not all(comparison.matches for comparison in comparisons):
        raise DataCheckError("some copies differ from their table")


def _purge(spark: SparkSession, args: Namespace) -> None:
    """Purge the hosts listed in a text file (one per line) from all published tables or a versioned table."""
    hosts = spark.read.text(args.hosts).toDF("host")
    if _is_published_root(spark, args):
        upkeep.erase_published(spark, _destination(spark, args), hosts)
    else:
        maintenance.purge_hosts(VersionedTable.open(spark, args.output), hosts)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in all published tables or a versioned table."""
    if _is_published_root(spark, args):
        upkeep.compact_published(spark, _destination(spark, args), args.file_mb * 2**20)
    else:
        maintenance.compact(
            VersionedTable.open(spark, args.output), args.order_by, args.file_mb * 2**20
        )


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire days past retention from the published tables or a versioned layer, keeping only their hourly counts."""
    if _is_published_root(spark, args):
        upkeep.expire_published(
            spark, _destination(spark, args), args.keep_days, date.today()
        )
    else:
        archive = maintenance.open_archive(
            spark, args.archive or f"{args.output.rstrip('/')}-archive"
        )
        maintenance.expire_days(
            VersionedTable.open(spark, args.output),
            archive,
            args.keep_days,
            date.today(),
        )


def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the directories that a versioned table no longer references."""
    for folder in VersionedTable.open(spark, args.table).unused_folders():
        print(folder)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job that reads from a landing directory or a Kafka topic."""
    job_class = _STREAMS[args.job]
    schema = job_class.input_schema
    job_kwargs = {}
    if job_class is FeedToWarehouse:
        job_kwargs["warehouse"] = configured_warehouse(
            spark, default_folder=f"{args.output}/warehouse"
        )
    if job_class is FeedToTables:
        job_kwargs["targets"] = _destination(spark, args).targets
    if job_class is LiveHostState and args.labels:
        job_kwargs["labels"] = Source(args.labels).read(spark, schemas.HOST_LABELS)

    if args.kafka and any(field not in schemas.FEED for field in schema):
        raise ValueError(f"{args.job} does not read a broker feed")
    if args.kafka:
        options = dict(option.split("=", 1) for option in args.kafka_option)
        stream = kafka_feed(spark, args.kafka, args.input, **options).select(
            *schema.names
        )
    elif job_class is LogFileIngest:
        stream = watch_log_files(spark, args.input, args.files_per_batch)
    else:
        stream = watch_parquet(spark, args.input, schema, args.files_per_batch)
    job_class(spark, args.output, **job_kwargs).start(
        stream, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory and show or write its result."""
    result = get_queries()[args.name](spark, args.data_dir)
    if args.output:
        _WRITERS[args.output_format](result, args.output)
    else:
        result.show(truncate=60)


def _is_published_root(spark: SparkSession, args: Namespace) -> bool:
    return Folder(spark, args.output).has("tables")


def _source(args: Namespace) -> Source:
    return Source(args.input, args.format)


def _destination(spark: SparkSession, args: Namespace) -> Destination:
    return Destination(
        args.output,
        configured_warehouse(spark),
        args.database,
        getattr(args, "by_day", True),
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="logstrata", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positionals: str, input_format: str | None = None
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for positional in positionals:
            command.add_argument(positional)
        if input_format:
            command.add_argument(
                "--format",
                choices=FORMATS,
                default=input_format,
                help="of the input (%(default)s)",
            )
        return command

    run = add_command("run", _run_layers, "input", "output", input_format="text")
    run.add_argument(
        "--resume",
        action="store_true",
        help="skip the jobs that an earlier run finished",
    )
    run.add_argument("--stop-after", choices=layers.JOBS, default="curated")
    layer_commands = [
        add_command(
            name,
            _run_one_layer,
            "input",
            "output",
            input_format="parquet" if job.reads else "text",
        )
        for name, job in layers.JOBS.items()
    ]
    load_new = add_command("load-new", _load_incremental, "input", "output")
    attach = add_command("attach", _register_tables, "root")
    attach.add_argument(
        "--sql", action="append", default=[], help="a statement to show the result of"
    )

    add_command("quarantine", _quarantine, "input", "output", input_format="text")
    add_command("import-csv", _import_csv, "input", "output")
    inflate = add_command(
        "inflate", _generate_load_test_data, "input", "output", input_format="text"
    )
    inflate.add_argument("--units", type=int, default=1)
    inflate.add_argument(
        "--seed", type=int, help="vary hosts, methods and times with this seed"
    )

    apply_loads = add_command(
        "apply-loads",
        _apply_loads,
        "input",
        "arrivals",
        "output",
        input_format="parquet",
    )
    apply_loads.add_argument(
        "--how", choices=["merge", "backfill", "upsert"], default="merge"
    )
    add_command("reconcile", _reconcile, "root")
    add_command("verify", _verify, "root")
    purge = add_command("purge", _purge, "output", "hosts")
    compact = add_command("compact", _compact, "output")
    compact.add_argument(
        "--order-by",
        metavar="COLUMN",
        help="also sort a versioned table, which takes a shuffle",
    )
    compact.add_argument(
        "--file-mb", type=int, default=maintenance.TARGET_FILE_BYTES // 2**20
    )
    expire = add_command("expire", _expire, "output")
    expire.add_argument(
        "archive",
        nargs="?",
        help="for the totals of a versioned table; OUTPUT-archive by default",
    )
    expire.add_argument("--keep-days", type=int, default=maintenance.RETENTION_DAYS)
    add_command("unused", _list_unused, "table")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("input", help="the landing folder, or the topic")
    stream.add_argument("output")
    stream.add_argument(
        "--kafka", metavar="SERVERS", help="read INPUT as a topic on these brokers"
    )
    stream.add_argument(
        "--kafka-option",
        metavar="NAME=VALUE",
        action="append",
        default=[],
        help="for the connector",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '1 minute' or the like",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--labels", help="a Parquet table of host labels, for host-state"
    )

    for command in (run, *layer_commands):
        command.add_argument(
            "--by-day",
            action=BooleanOptionalAction,
            default=True,
            help="divide the tables by day",
        )
    for command in (
        run,
        *layer_commands,
        load_new,
        attach,
        purge,
        compact,
        expire,
        stream,
    ):
        command.add_argument("--database", help="the catalog database of the tables")

    query = add_command("query", _query)
    query.add_argument("name", choices=get_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output")
    query.add_argument("--output-format", choices=_WRITERS, default="parquet")
    subparsers.add_parser("list", help="Print the names of the ready-made queries.")
    return parser
