"""Command-line interface. Run ``python -m martwright <command>``, or pass the same arguments via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from martwright.catalogue import all_queries
from martwright.config import database_from_config, load_job
from martwright.datasets import (
    CUSTOMER_UPDATES,
    DATASETS,
    ORDER_UPDATES,
    ORDERS,
    REVIEWS,
    TRACKED_ATTRIBUTES,
)
from martwright.deliveries.inbox import DELIVERY_SCHEMA, read_folder
from martwright.deliveries.ingestion import Ingested, ingest, seed_table
from martwright.incremental.merges import CurrentTable, HistoryTable
from martwright.incremental.sales_fact import SalesFact
from martwright.plans.ledger import Ledger
from martwright.plans.refresh import STAGES, Run
from martwright.plans.silver import open_silver
from martwright.session import build_session
from martwright.sources.documents import FORMATS
from martwright.sources.extraction import SOURCE_KINDS
from martwright.storage.commits import list_superseded_folders
from martwright.storage.folders import generate_folder_name
from martwright.storage.layers import Layer
from martwright.storage.quarantine import Quarantine
from martwright.streaming.bronze import BronzeLoader
from martwright.streaming.job import FILES_PER_BATCH, read_parquet_stream
from martwright.streaming.orders import (
    RevenueMart,
    ReviewMatcher,
    StreamValidator,
    union_orders_and_reviews,
)
from martwright.streaming.updates import HourlyStatusCounter, StatusTracker

MERGED_TABLES = ("customers", "customer_history", "orders", "fact_sales")

# Input schemas for each streaming job, one per source directory.
STREAM_INPUTS = {
    "bronze": [DELIVERY_SCHEMA],
    "validate_orders": [ORDERS.schema],
    "revenue_mart": [ORDERS.schema],
    "review_match": [ORDERS.schema, REVIEWS.schema],
    "hourly_changes": [ORDER_UPDATES.schema],
    "order_status": [ORDER_UPDATES.schema],
}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    if options.run is _list_queries:
        _list_queries()
    else:
        options.run(build_session(), options)


def _list_queries() -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query and show its result or write it as Parquet."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the warehouse, resume a stopped run, or run a single stage."""
    job = load_job(options.config)
    run = Run(spark, job, options.run_id or generate_folder_name())
    if options.take_over:
        run.take_over(options.take_over)
    if options.extract:
        run.extract_kind(options.extract)
    elif options.stage:
        run.do_stage(options.stage)
    else:
        run.proceed(options.until)
    print(
        f"Run {run.run_id} has finished: {', '.join(run.finished_stages()) or 'no stage yet'}"
    )
    if STAGES[-1] in run.finished_stages():
        Ledger(spark, job.warehouse).rows_of(run.run_id).show(
            vertical=True, truncate=False
        )
        _show_paths(spark, options)


def _show_paths(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the paths of all current tables and their rejected rows, for use by other tools."""
    locations = load_job(options.config).locations
    for name in ("bronze", "silver", "gold"):
        layer = Layer(spark, getattr(locations, name))
        for table, table_info in (layer.tables() if layer.exists() else {}).items():
            print(name, table, table_info.path, sep="\t")
    for table, rejects in Quarantine(spark, locations.rejects).contents().items():
        print("rejects", table, rejects["path"], sep="\t")


def _show_ledger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the latest runs."""
    Ledger(spark, load_job(options.config).warehouse).read().orderBy(
        "start_time", ascending=False
    ).show(truncate=False)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse a directory of delivered files into Parquet, quarantining malformed files."""
    files_df = read_folder(spark, options.files, options.dataset, options.format)
    _print_ingest_summary(
        ingest(
            files_df,
            DATASETS[options.dataset],
            options.format,
            options.output,
            strict=options.strict,
        )
    )


def _seed(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite a database table with the records from a directory of CSV files."""
    database = database_from_config(
        {"url": options.url, "user": options.user, "password_env": options.password_env}
    )
    files_df = read_folder(spark, options.files, options.dataset, "csv")
    _print_ingest_summary(
        seed_table(
            files_df, DATASETS[options.dataset], database, options.table, options.strict
        )
    )


def _print_ingest_summary(result: Ingested) -> None:
    print(
        f"{result.records.count()} records loaded, {result.set_aside.count()} files set aside"
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a batch of change records into a stored table, initializing it from silver if it does not exist."""
    silver = open_silver(spark, options.silver)
    base_table, feed = (
        ("customers", CUSTOMER_UPDATES)
        if options.table.startswith("customer")
        else ("orders", ORDER_UPDATES)
    )
    if options.table == "fact_sales":
        table = SalesFact(spark, options.folder, silver)
    elif options.table == "customer_history":
        table = HistoryTable(spark, options.folder, feed, TRACKED_ATTRIBUTES)
    else:
        table = CurrentTable(spark, options.folder, feed)
    if not table.exists():
        table.start(silver.unique(base_table))
    table.merge(spark.read.schema(feed.schema).parquet(options.updates))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job until all available input is processed, or indefinitely with --every."""
    schemas = STREAM_INPUTS[options.job]
    if len(options.input) != len(schemas) or (
        options.job == "revenue_mart" and not options.silver
    ):
        raise SystemExit(
            f"{options.job} watches {len(schemas)} input folders; revenue_mart also needs --silver"
        )
    streams = [
        read_parquet_stream(spark, *source, options.files_per_batch)
        for source in zip(options.input, schemas)
    ]
    job = {
        "bronze": lambda: BronzeLoader(spark, options.folder),
        "validate_orders": lambda: StreamValidator(spark, options.folder, ORDERS),
        "revenue_mart": lambda: RevenueMart(
            spark, options.folder, open_silver(spark, options.silver)
        ),
        "review_match": lambda: ReviewMatcher(spark, options.folder),
        "hourly_changes": lambda: HourlyStatusCounter(spark, options.folder),
        "order_status": lambda: StatusTracker(spark, options.folder),
    }[options.job]()
    job.start(
        union_orders_and_reviews(*streams) if len(streams) > 1 else streams[0],
        options.every,
    ).awaitTermination()


def _list_superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the superseded directories of a layer, stored table or quarantine."""
    for folder in list_superseded_folders(spark, options.folder):
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="martwright")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_queries)

    query_parser = add_command("query", _run_query)
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="a folder of raw tables, or a stored silver layer"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument("config", help="the job's TOML file")
    refresh_parser.add_argument(
        "--run-id", help="a stopped run to resume, or the id for a new one"
    )
    refresh_parser.add_argument(
        "--take-over",
        metavar="RUN_ID",
        help="start from what this failed run had finished",
    )
    stage_group = refresh_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )
    stage_group.add_argument("--stage", choices=STAGES, help="do only this stage")
    stage_group.add_argument(
        "--extract", choices=SOURCE_KINDS, help="only extract the sources of this kind"
    )

    add_command("ledger", _show_ledger).add_argument(
        "config", help="the job's TOML file"
    )
    add_command("paths", _show_paths).add_argument("config", help="the job's TOML file")
    add_command("superseded", _list_superseded).add_argument("folder")

    ingest_parser = add_command("ingest", _ingest)
    seed_parser = add_command("seed", _seed)
    for load_parser in (ingest_parser, seed_parser):
        load_parser.add_argument("dataset", choices=DATASETS)
        load_parser.add_argument(
            "--files", required=True, help="the folder of delivered files"
        )
        load_parser.add_argument(
            "--strict", action="store_true", help="fail on a malformed file"
        )
    ingest_parser.add_argument("--format", choices=FORMATS, required=True)
    ingest_parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the records and the files set aside",
    )
    seed_parser.add_argument("--url", required=True, help="the database's JDBC URL")
    seed_parser.add_argument("--table", required=True)
    seed_parser.add_argument("--user")
    seed_parser.add_argument(
        "--password-env", help="the environment variable that holds the password"
    )

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("table", choices=MERGED_TABLES)
    merge_parser.add_argument(
        "--updates", required=True, help="the batch of changed records, as Parquet"
    )
    merge_parser.add_argument("--folder", required=True, help="where the table is kept")
    merge_parser.add_argument(
        "--silver",
        required=True,
        help="a stored silver layer, or a folder of raw tables",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_INPUTS)
    stream_parser.add_argument(
        "--input", nargs="+", required=True, help="folders that Parquet files arrive in"
    )
    stream_parser.add_argument(
        "--folder", required=True, help="where the job's tables and checkpoint are kept"
    )
    stream_parser.add_argument(
        "--silver", help="a stored silver layer, or a folder of raw tables"
    )
    stream_parser.add_argument(
        "--every", help="the interval between batches, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    return parser
