"""Backfills that replay an input table through a streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.staging import STAGED_COLUMNS
from quotemill.plans.warehouse import MERGED_PRICES, RAW_TABLE, SECTOR_HISTORY
from quotemill.queries.inputs import Inputs
from quotemill.streaming import monitors, tables
from quotemill.streaming.inbox import replay


def stream_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw table incrementally as landing files arrive."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().raw
    replay(
        inputs.table("landing_prices"),
        "modified_at",
        lambda df: tables.load_raw(df, store),
    )
    return store.read(RAW_TABLE)


def stream_stage_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest price per ticker and day as raw rows arrive."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().staging
    replay(inputs.raw, "load_date", lambda df: tables.maintain_prices(df, store))
    return store.read(MERGED_PRICES).select(*STAGED_COLUMNS)


def stream_company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sector history from the feed, correcting it for late-arriving rows."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().analytics
    replay(
        inputs.table("sector_feed"),
        "received_at",
        lambda df: tables.maintain_history(df, store),
    )
    return store.read(SECTOR_HISTORY)


def stream_sector_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily totals per sector, replacing a bar's earlier contribution when it is corrected."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().analytics
    replay(
        inputs.raw,
        "load_date",
        lambda df: tables.maintain_sector_totals(df, inputs.companies, store),
    )
    return store.read(tables.SECTOR_TOTALS)


def stream_ingest_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track feed volume, rejected rows and late loads per 15-minute window of extract time."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().analytics
    replay(inputs.raw, "load_date", lambda df: monitors.monitor_ingest(df, store))
    return store.read(monitors.INGEST_WINDOWS)


def stream_restatement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each bar whose close differs by more than 0.5% between extracts."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse().analytics
    replay(
        inputs.raw, "load_date", lambda df: monitors.alert_on_restatements(df, store)
    )
    return store.read(monitors.RESTATEMENT_ALERTS)
