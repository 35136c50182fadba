"""Catalog of named streams, each connected to its source folder and target store in the warehouse."""

from enum import StrEnum

from pyspark.sql.streaming import DataStreamWriter

from quotemill.plans.warehouse import COMPANIES, Warehouse
from quotemill.schemas import RAW_PRICES, SECTOR_FEED
from quotemill.sources.landing import FileFormat
from quotemill.streaming import monitors, tables
from quotemill.streaming.inbox import read_inbox


class Stream(StrEnum):
    """Stream names. ``LOAD`` reads a landing area, ``SECTOR_HISTORY`` the sector feed, and the rest raw prices."""

    LOAD = "load"
    SECTOR_HISTORY = "sector-history"
    PRICES = "prices"
    SECTOR_TOTALS = "sector-totals"
    INGEST_MONITOR = "ingest-monitor"
    RESTATEMENTS = "restatements"


def build_stream_writer(
    stream: Stream,
    source_dir: str,
    warehouse: Warehouse,
    file_format: FileFormat = FileFormat(),
) -> DataStreamWriter:
    """Build the writer for ``stream`` over files in ``source_dir``. The caller sets a trigger and starts it."""
    spark = warehouse.spark
    store = warehouse.stream_store(stream)
    match Stream(stream):
        case Stream.LOAD:
            return tables.stream_landing_to_raw(source_dir, warehouse.raw, file_format)
        case Stream.SECTOR_HISTORY:
            return tables.maintain_history(
                read_inbox(spark, source_dir, SECTOR_FEED), store
            )
        case Stream.PRICES:
            return tables.maintain_prices(
                read_inbox(spark, source_dir, RAW_PRICES), store
            )
        case Stream.SECTOR_TOTALS:
            companies_df = warehouse.analytics.read(COMPANIES)
            return tables.maintain_sector_totals(
                read_inbox(spark, source_dir, RAW_PRICES), companies_df, store
            )
        case Stream.INGEST_MONITOR:
            return monitors.monitor_ingest(
                read_inbox(spark, source_dir, RAW_PRICES), store
            )
        case Stream.RESTATEMENTS:
            return monitors.alert_on_restatements(
                read_inbox(spark, source_dir, RAW_PRICES), store
            )
