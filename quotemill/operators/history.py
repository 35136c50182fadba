"""SCD Type 2 history: one row per company version, valid over a half-open time interval."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.keys import surrogate_key
from quotemill.functions.names import symbol_to_ticker
from quotemill.functions.times import wall_time_literal
from quotemill.functions.windows import cumulative_frame
from quotemill.operators.ranking import first_row_per_group, number_rows
from quotemill.operators.skew import skew_join
from quotemill.scratch import materialize


def apply_snapshot(
    history: DataFrame,
    source: DataFrame,
    snapshot_at: datetime,
    tracked_columns: Sequence[str] = ("sector",),
) -> DataFrame:
    """Merge the ``source`` snapshot, which has one row per ticker, into the stored ``history``.

    An open version is closed at ``snapshot_at`` if its ticker is missing from the source or any of
    ``tracked_columns`` has changed. A new version is inserted for each source ticker left without an open one.
    The merge is idempotent.
    """
    snapshot_ts = wall_time_literal(snapshot_at)
    is_open = F.col("dbt_valid_to").isNull()
    joined = history.join(
        source.select("ticker", F.struct(*tracked_columns).alias("today")),
        "ticker",
        "left",
    )
    stays_open = is_open & F.struct(*tracked_columns).eqNullSafe(F.col("today"))
    updated_history = joined.withColumn(
        "dbt_valid_to", F.when(~stays_open, F.coalesce("dbt_valid_to", snapshot_ts))
    )

    ticker_state = joined.groupBy("ticker").agg(
        F.count("*").alias("versions"), F.bool_or(stays_open).alias("open")
    )
    # The count of earlier versions keeps IDs unique when a ticker changes twice at the same snapshot time.
    version_id = surrogate_key(
        F.col("ticker"), snapshot_ts, F.coalesce("versions", F.lit(0))
    )
    new_versions = (
        source.join(ticker_state, "ticker", "left")
        .filter(~F.coalesce("open", F.lit(False)))
        .withColumns(
            {
                "dbt_scd_id": version_id,
                "dbt_updated_at": snapshot_ts,
                "dbt_valid_from": snapshot_ts,
                "dbt_valid_to": F.lit(None).cast("timestamp_ntz"),
            }
        )
    )
    return updated_history.select(*history.columns).unionByName(
        new_versions.select(*history.columns)
    )


def _number_snapshots(observations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add a 1-based ``list_no`` and ``next_listed_at``, numbering every distinct ``listed_at`` in ``snapshots``.

    The number of snapshots is unbounded, and observations may be heavily skewed towards one of them.
    """
    numbered = number_rows(snapshots.select("listed_at").distinct(), [], ["listed_at"])
    successors = numbered.select(
        (F.col("place") - 1).alias("list_no"),
        F.col("listed_at").alias("next_listed_at"),
    )
    snapshot_lookup = numbered.select(
        "listed_at", F.col("place").alias("list_no")
    ).join(successors, "list_no", "left")
    return skew_join(
        observations,
        materialize(snapshot_lookup, "lists"),
        ["listed_at"],
        "ticker",
        "inner",
    )


def _merge_consecutive_observations(
    observations: DataFrame, tracked_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge a ticker's consecutive observations with unchanged ``tracked_columns`` into intervals (gaps and islands).

    A ticker appears at most once per snapshot, so the number of snapshots bounds its window partition size.
    """
    window = Window.partitionBy("ticker").orderBy("list_no")
    is_continuation = F.lag("list_no").over(window).eqNullSafe(F.col("list_no") - 1)
    for column in tracked_columns:
        is_continuation &= F.lag(column).over(window).eqNullSafe(F.col(column))
    return (
        observations.withColumn("starts", ~is_continuation)
        .withColumn("spell_no", F.count_if("starts").over(cumulative_frame(window)))
        .groupBy("ticker", "spell_no", *tracked_columns)
        .agg(
            F.min("listed_at").alias("valid_from"),
            F.max_by("next_listed_at", "list_no").alias("valid_to"),
            F.count("*").alias("list_count"),
        )
    )


def membership_spells(universe_symbols: DataFrame) -> DataFrame:
    """Derive each ticker's membership intervals from the dated snapshots. ``left_on`` is exclusive."""
    snapshots = universe_symbols.select(
        F.col("list_date").alias("listed_at"),
        symbol_to_ticker(F.col("symbol")).alias("ticker"),
    )
    observations = _number_snapshots(
        snapshots.filter(F.col("ticker").isNotNull()).distinct(), snapshots
    )
    return _merge_consecutive_observations(observations).select(
        "ticker",
        F.col("valid_from").alias("joined_on"),
        F.col("valid_to").alias("left_on"),
        "list_count",
    )


def deduplicate_sector_feed(feed: DataFrame) -> DataFrame:
    """Keep the most recently received sector per snapshot and ticker, breaking ties by descending sector."""
    order = [F.desc("received_at"), F.desc_nulls_last("sector")]
    latest = first_row_per_group(
        feed.filter(F.col("ticker").isNotNull()), ["ticker", "snapshot_at"], order
    )
    return latest.select("ticker", "sector", "snapshot_at")


def _get_sector_observations(feed: DataFrame) -> DataFrame:
    renames = {"snapshot_at": "listed_at"}
    return _number_snapshots(
        deduplicate_sector_feed(feed).withColumnsRenamed(renames),
        feed.withColumnsRenamed(renames),
    )


def _number_versions(versions: DataFrame) -> DataFrame:
    window = Window.partitionBy("ticker").orderBy("valid_from")
    has_successor = F.lead("valid_from").over(window) == F.col("valid_to")
    return versions.select(
        "ticker",
        F.row_number().over(window).alias("version_no"),
        "sector",
        "valid_from",
        "valid_to",
        F.when(has_successor, "changed")
        .when(F.col("valid_to").isNotNull(), "deleted")
        .alias("end_reason"),
    )


def rebuild_history(feed: DataFrame) -> DataFrame:
    """Rebuild the entire history from full sector snapshots, including deleted and re-added tickers."""
    return _number_versions(
        _merge_consecutive_observations(_get_sector_observations(feed), ["sector"])
    )


def repair_history(history: DataFrame, feed: DataFrame, since: datetime) -> DataFrame:
    """Return the same result as ``rebuild_history(feed)``, reading only the snapshots at or after ``since``.

    ``since`` must be a snapshot time, and ``history`` must be correct for all earlier snapshots. The versions
    valid just before it replace those earlier snapshots, as a synthetic snapshot with ``list_no`` 0.
    """
    start = wall_time_literal(since)
    prior_versions = history.filter(F.col("valid_from") < start)
    is_expired = F.coalesce(F.col("valid_to") < start, F.lit(False))
    baseline = prior_versions.filter(~is_expired).select(
        "ticker",
        "sector",
        F.col("valid_from").alias("listed_at"),
        F.lit(0).alias("list_no"),
        start.alias("next_listed_at"),
    )
    observations = _get_sector_observations(
        feed.filter(F.col("snapshot_at") >= start)
    ).unionByName(baseline)
    columns = ["ticker", "sector", "valid_from", "valid_to"]
    rebuilt_versions = _merge_consecutive_observations(observations, ["sector"]).select(
        *columns
    )
    return _number_versions(
        prior_versions.filter(is_expired).select(*columns).unionByName(rebuilt_versions)
    )


def continue_version_numbers(
    versions: DataFrame, prior_versions: DataFrame
) -> DataFrame:
    """Offset each ticker's ``version_no`` to continue from ``prior_versions`` instead of starting at 1."""
    offsets = prior_versions.groupBy("ticker").agg(F.max("version_no").alias("before"))
    version_no = F.col("version_no") + F.coalesce("before", F.lit(0))
    return (
        versions.join(offsets, "ticker", "left")
        .withColumn("version_no", version_no)
        .drop("before")
    )
