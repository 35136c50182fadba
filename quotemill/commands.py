"""CLI command handlers. Returning False signals failure, and each handler's docstring is used as its help text."""

from argparse import Namespace
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.quality import DECLARED_TESTS, HISTORY_TESTS
from quotemill.operators.sectors import sector_map_from_rules
from quotemill.plans import upkeep
from quotemill.plans.daily import DailyIngest
from quotemill.plans.extract import universe_from_symbols, read_extract, run_extract
from quotemill.plans.fact import FactOptions
from quotemill.plans.load import bootstrap as bootstrap_warehouse
from quotemill.plans.load import load_files, get_loaded_files
from quotemill.plans.marts import TEST_STAGE, MartBuild, MartOptions, check_warehouse
from quotemill.plans.merge import merge_new_loads
from quotemill.plans.publish import publish_extract, publish_run, sync_runs
from quotemill.plans.runs import RunPolicy, RunReport
from quotemill.plans.top_up import Backfill
from quotemill.plans.warehouse import RAW_TABLE, Warehouse, register_external_table
from quotemill.plans.withdraw import withdraw_files
from quotemill.queries.catalog import QUERIES, parse_parameters
from quotemill.queries.inputs import Inputs
from quotemill.schemas import conform_to_schema
from quotemill.sources.landing import FileFormat, read_landing
from quotemill.sources.listing_pages import build_universe_symbols, read_saved_pages
from quotemill.sources.vendor import read_downloads
from quotemill.streaming.catalog import build_stream_writer
from quotemill.streaming.sink import run_available, start_stream

# After the US market close, in UTC.
SCHEDULED_TIME = time(22)

SUITES = {"declared": DECLARED_TESTS, "history": HISTORY_TESTS}


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.shared)


def _create_daily_ingest(warehouse: Warehouse, args: Namespace) -> DailyIngest:
    spark = warehouse.spark
    inputs = Inputs(spark, args.data or args.warehouse)
    if args.tickers:
        universe = universe_from_symbols(spark, args.tickers, args.run_date)
    elif args.member_pages:
        universe = build_universe_symbols(
            read_saved_pages(spark, args.member_pages), args.run_date
        )
    else:
        universe = inputs.table("universe_symbols")
    quotes = (
        read_downloads(spark, args.downloads)
        if args.downloads
        else inputs.table("vendor_quotes")
    )
    run_time = args.run_time or datetime.combine(args.run_date, SCHEDULED_TIME)
    return DailyIngest(
        warehouse, universe, quotes, args.run_date, run_time, args.look_back_days
    )


def _get_file_format(args: Namespace) -> FileFormat:
    return FileFormat(args.epoch_unit, args.integer_volumes)


def _read_landing_files(
    warehouse: Warehouse, args: Namespace, only_new: bool
) -> DataFrame:
    files_to_skip = get_loaded_files(warehouse.raw.latest()) if only_new else None
    if args.landing is None:
        return warehouse.published.landing_rows(skip=files_to_skip)
    return read_landing(
        warehouse.spark,
        args.landing,
        _get_file_format(args),
        files_to_skip,
        args.landing_runs,
    )


def _create_mart_build(warehouse: Warehouse, args: Namespace) -> MartBuild:
    if args.sector_map:
        rules = conform_to_schema(
            warehouse.spark.read.parquet(args.sector_map), "sector_map"
        )
    elif "sector_map" in warehouse.raw.latest().tables:
        rules = warehouse.raw.read("sector_map")
    else:
        rules = sector_map_from_rules(warehouse.spark)
    fact_options = FactOptions(args.extend_first_version, args.drop_blank_tickers)
    return MartBuild(
        warehouse,
        rules,
        args.snapshot_at,
        MartOptions(fact_options, SUITES[args.suite], args.incremental),
    )


def _policy(args: Namespace) -> RunPolicy:
    return RunPolicy(
        args.retries, timedelta(seconds=args.retry_delay), take_over=args.take_over
    )


def _is_successful(report: RunReport) -> bool:
    test_stage = report.stages.get(TEST_STAGE)
    return report.error is None and (
        test_stage is None or test_stage.summary.get("passed", True)
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse layers, rebuild the raw table from all price files, and show a summary."""
    warehouse = _warehouse(spark, args)
    bootstrap_warehouse(
        warehouse,
        _read_landing_files(warehouse, args, only_new=False),
        datetime.now(UTC),
    ).show()


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Register a table exported from another warehouse without moving its files."""
    register_external_table(_warehouse(spark, args), args.table, args.location)


def extract(spark: SparkSession, args: Namespace) -> None:
    """Extract the vendor's batches into a run partition and preview it."""
    run = _create_daily_ingest(_warehouse(spark, args), args)
    store = run.warehouse.extracts
    summary = run_extract(
        run.universe_symbols,
        run.vendor_quotes,
        store,
        run.run_date,
        run.run_time,
        run.look_back_days,
        args.test_run,
    )
    read_extract(store, summary.run_name).show(10)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish and verify one run, from the warehouse's extracts or from a landing area."""
    warehouse = _warehouse(spark, args)
    if args.landing is None:
        publish_extract(warehouse.extracts, warehouse.published, args.run)
    else:
        publish_run(
            _read_landing_files(warehouse, args, only_new=False),
            warehouse.published,
            args.run,
        )


def sync(spark: SparkSession, args: Namespace) -> None:
    """Publish all new or changed runs in a landing area, excluding test runs."""
    warehouse = _warehouse(spark, args)
    sync_runs(
        read_landing(spark, args.landing, _get_file_format(args)), warehouse.published
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Append new price files from published runs or a landing area to the raw table, and show per-file results."""
    warehouse = _warehouse(spark, args)
    files = _read_landing_files(warehouse, args, only_new=not args.force)
    summary = load_files(
        warehouse.raw, files, datetime.now(UTC), args.force, args.on_error
    )
    _write_or_show(
        summary.files.orderBy("errors_seen", "file_path", ascending=[False, True]), args
    )


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Exclude rows loaded from the given files and repair the fact table from the remaining extracts."""
    files = spark.createDataFrame(
        [(path,) for path in args.source_files], "source_file string"
    )
    withdraw_files(
        _warehouse(spark, args),
        files,
        FactOptions(args.extend_first_version, args.drop_blank_tickers),
    )


def ingest(spark: SparkSession, args: Namespace) -> bool:
    """Extract, publish and load one run. Rerunning resumes an incomplete run."""
    run = _create_daily_ingest(_warehouse(spark, args), args)
    return _is_successful(
        (Backfill(run) if args.top_up else run).run(_policy(args), args.stop_after)
    )


def build(spark: SparkSession, args: Namespace) -> bool:
    """Take the company snapshot, build the dimension and fact tables, and test them."""
    return _is_successful(
        _create_mart_build(_warehouse(spark, args), args).run(
            _policy(args), args.stop_after
        )
    )


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Ingest, load any other pending files, and build the marts. Rerunning resumes an incomplete run."""
    warehouse = _warehouse(spark, args)
    pending = _read_landing_files(warehouse, args, only_new=True)
    marts = _create_mart_build(warehouse, args)
    return _is_successful(
        _create_daily_ingest(warehouse, args).refresh(
            pending, marts, _policy(args), args.stop_after
        )
    )


def test(spark: SparkSession, args: Namespace) -> bool:
    """Run the data tests on the stored tables."""
    return check_warehouse(_warehouse(spark, args), SUITES[args.suite]).passed


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert new loads into the stored latest prices, so builds and reports do not have to reread them."""
    merge_new_loads(_warehouse(spark, args))


def validate(spark: SparkSession, args: Namespace) -> None:
    """Store valid prices and quarantine invalid ones along with their failed checks."""
    warehouse = _warehouse(spark, args)
    upkeep.validate_prices(warehouse.staging, warehouse.staged_prices())


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move old raw files that are fully superseded by later extracts to the archive table."""
    upkeep.archive_superseded(_warehouse(spark, args).raw, args.loaded_before).groupBy(
        "tier"
    ).count().show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the raw layer's tables, which grow by appends, into evenly sized files."""
    raw = _warehouse(spark, args).raw
    for table in raw.latest().tables:
        upkeep.compact_table(
            raw, table, order=["ticker", "date"] if table == RAW_TABLE else []
        )


def unused(spark: SparkSession, args: Namespace) -> None:
    """List folders not referenced by any recent commit, for a retention policy to expire. Nothing is deleted."""
    for folder in _warehouse(spark, args).unused_folders(args.keep_commits):
        print(folder)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Stream files arriving in a folder into a table, resuming from the last checkpoint."""
    writer = build_stream_writer(
        args.stream, args.folder, _warehouse(spark, args), _get_file_format(args)
    )
    if args.every is None:
        run_available(writer)
    else:
        start_stream(
            writer.trigger(processingTime=f"{args.every} seconds")
        ).awaitTermination()


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL on the warehouse's tables."""
    _warehouse(spark, args).register_views()
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of input tables or on a warehouse."""
    _write_or_show(
        QUERIES[args.name](
            spark, args.data, **parse_parameters(args.name, args.parameters)
        ),
        args,
    )
