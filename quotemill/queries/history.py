"""Queries on company history and universe membership over time."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import companies
from quotemill.operators.history import membership_spells, rebuild_history
from quotemill.operators.history_audit import audit_history
from quotemill.operators.sectors import assign_sectors
from quotemill.operators.staging import get_staged_bar_keys, get_staged_tickers
from quotemill.plans.marts import update_history
from quotemill.plans.warehouse import COMPANY_HISTORY, SECTOR_HISTORY
from quotemill.queries.inputs import SNAPSHOT_TIME, Inputs


def company_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sector of every staged ticker, as the next snapshot will record it."""
    inputs = Inputs(spark, data_dir)
    return assign_sectors(get_staged_tickers(inputs.raw), inputs.table("sector_map"))


def company_snapshot_apply(
    spark: SparkSession, data_dir: str, at: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Merge the current sectors into the stored company history and return the full history."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_warehouse(COMPANY_HISTORY).analytics
    return update_history(
        store, get_staged_tickers(inputs.raw), inputs.table("sector_map"), at
    )


def company_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the sector history from all extracts of the sector feed."""
    inputs = Inputs(spark, data_dir)
    return inputs.new_warehouse().analytics.replace(
        SECTOR_HISTORY, rebuild_history(inputs.table("sector_feed"))
    )


def company_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each ticker has one current version and no overlaps, and report gaps and zero-day versions."""
    return audit_history(Inputs(spark, data_dir).companies)


def company_sector_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return single-sector date ranges per company that are safe to join on even if the history is inconsistent."""
    return companies.sector_periods(Inputs(spark, data_dir).companies)


def sector_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose sector differs between the mapping rules, the stored history and the external feed."""
    inputs = Inputs(spark, data_dir)
    return companies.source_conflicts(
        inputs.companies, inputs.table("sector_map"), inputs.table("sector_feed")
    )


def company_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the prices that match a company version per month, with unmatched prices broken down by reason."""
    inputs = Inputs(spark, data_dir)
    return companies.key_coverage(get_staged_bar_keys(inputs.raw), inputs.companies)


def sector_day_vs_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices whose sector differs between the fact table's date join and the report's timestamp join."""
    inputs = Inputs(spark, data_dir)
    return companies.rule_disagreements(
        get_staged_bar_keys(inputs.raw), inputs.companies
    )


def sector_month_end_flows(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 7, 1),
    last_month: date = date(2025, 6, 1),
) -> DataFrame:
    """Summarize company sector transitions between consecutive month ends."""
    return companies.month_end_flows(
        Inputs(spark, data_dir).companies, first_month, last_month
    )


def sector_then_vs_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate yearly traded value from the point-in-time sector to the current sector."""
    inputs = Inputs(spark, data_dir)
    return companies.traded_value_by_historical_and_current_sector(
        inputs.with_sector, inputs.companies
    )


def universe_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each ticker belonged to the universe."""
    return membership_spells(Inputs(spark, data_dir).table("universe_symbols"))
