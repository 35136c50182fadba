"""Point-in-time joins between daily rows and the SCD Type 2 company dimension.

Each version is first converted to a *span*, the date range ``[first_day, end_day)`` in which it is valid. Empty
spans are dropped, so a valid history has at most one span per ticker and day. A stored history may still contain
overlapping or duplicate versions. When one match per day is required, overlaps are resolved before the join,
which avoids fanning out the price rows and deduplicating them afterwards.

These joins use no broadcast hints: the dimension grows with the market, so Spark decides whether to broadcast
it from its measured size.
"""

from collections.abc import Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.keys import company_key
from quotemill.functions.times import round_up_to_day
from quotemill.functions.windows import cumulative_frame
from quotemill.scratch import materialize

UNKNOWN_SECTOR = "Unknown"

_MAX_SALT_BUCKETS = 256


class ValidityRule(StrEnum):
    """How a trading day is compared with validity timestamps.

    On the day of a change, ``DAY`` matches the new version and ``INSTANT`` matches the one valid at midnight.
    """

    DAY = "day"
    INSTANT = "instant"


def _bound_as_day(bound_col: str, rule: ValidityRule) -> Column:
    return (
        F.col(bound_col).cast("date")
        if ValidityRule(rule) is ValidityRule.DAY
        else round_up_to_day(F.col(bound_col))
    )


def get_history_starts(companies: DataFrame) -> DataFrame:
    """Return each ticker's earliest ``valid_from`` as ``history_start``."""
    return companies.groupBy("ticker").agg(F.min("valid_from").alias("history_start"))


def build_version_spans(
    companies: DataFrame,
    rule: ValidityRule = ValidityRule.DAY,
    extend_first: bool = False,
) -> DataFrame:
    """Add ``first_day`` and ``end_day`` to each version, dropping versions with an empty span.

    With ``extend_first``, each ticker's earliest versions have no lower bound.
    """
    first_day = _bound_as_day("valid_from", rule)
    if extend_first:
        companies = companies.join(get_history_starts(companies), "ticker")
        min_date = F.lit(date.min.isoformat()).cast("date")
        first_day = F.when(
            F.col("valid_from") == F.col("history_start"), min_date
        ).otherwise(first_day)
    return (
        companies.withColumns(
            {"first_day": first_day, "end_day": _bound_as_day("valid_to", rule)}
        )
        .filter(F.col("first_day") < F.col("end_day"))
        .drop("history_start")
    )


def join_spans(
    df: DataFrame,
    spans: DataFrame,
    how: str = "left",
    date_col: str = "price_date",
    keys: Sequence[str] = ("ticker",),
) -> DataFrame:
    """Range-join ``df`` to ``spans`` on ``keys`` and ``date_col``, adding the spans' other columns."""
    key_aliases = {key: f"span_{key}" for key in keys}
    condition = [F.col(key) == F.col(span_key) for key, span_key in key_aliases.items()]
    condition += [
        F.col("first_day") <= F.col(date_col),
        F.col(date_col) < F.col("end_day"),
    ]
    joined = df.join(spans.withColumnsRenamed(key_aliases), condition, how)
    return joined.drop(*key_aliases.values(), "first_day", "end_day")


def join_overlapping_spans(
    df: DataFrame, spans: DataFrame, spans_per_lane: int = 1_000
) -> DataFrame:
    """Left-join each row to every span that contains its ``price_date``, salting skewed tickers.

    A ticker with more than ``spans_per_lane`` spans counts as skewed. To avoid producing all its matches in one
    task, its rows are salted by date and its spans are replicated to each salt bucket (``lane``). Other tickers
    use a single bucket.
    """
    hot_tickers = (
        spans.groupBy("ticker")
        .agg(
            F.least(F.ceil(F.count("*") / spans_per_lane), F.lit(_MAX_SALT_BUCKETS))
            .cast("int")
            .alias("lanes")
        )
        .filter(F.col("lanes") > 1)
    )
    if hot_tickers.isEmpty():
        return join_spans(df, spans)
    hot_tickers = materialize(hot_tickers, "crowded-tickers")
    num_buckets = F.coalesce("lanes", F.lit(1))
    df = df.join(hot_tickers, "ticker", "left").withColumn(
        "lane", F.pmod(F.hash("price_date"), num_buckets)
    )
    spans = spans.join(hot_tickers, "ticker", "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return join_spans(
        df.drop("lanes"), spans.drop("lanes"), keys=["ticker", "lane"]
    ).drop("lane")


def _get_candidate_spans(companies: DataFrame, rule: ValidityRule) -> DataFrame:
    """Return spans with their ``version``, unless a greater version has the same start and lasts at least as long."""
    longest_first_window = Window.partitionBy("ticker", "first_day").orderBy(
        F.desc("end_day")
    )
    return (
        build_version_spans(companies, rule)
        .groupBy("ticker", "first_day", "end_day")
        .agg(F.max(F.struct("valid_from", "sector")).alias("version"))
        .withColumn(
            "best", F.max("version").over(cumulative_frame(longest_first_window))
        )
        .filter(F.col("version") == F.col("best"))
    )


def _build_sparse_table_entries(spans: DataFrame) -> DataFrame:
    """Build the update and query entries used to find the maximum ``version`` at each span boundary (``cut``).

    At each ``level``, the intervals between a ticker's boundaries are grouped into blocks of ``2 ** level``. A span
    emits updates for the first and last block it fully contains; across all levels, those blocks cover the span.
    A boundary emits a query (``asks`` is true) for the block that contains it.
    """
    ticker_window = Window.partitionBy("ticker")
    span_window = Window.partitionBy("ticker", "first_day", "end_day")
    boundary_index = F.col("cut_no")
    block_size = F.pow(F.lit(2), "level")
    first_block = F.ceil(F.col("first_no") / block_size)
    end_block = F.floor(F.col("end_no") / block_size)
    covered_block = F.when(
        first_block < end_block,
        F.when(boundary_index == F.col("first_no"), first_block).otherwise(
            end_block - 1
        ),
    )
    return (
        spans.withColumn("cut", F.explode(F.array("first_day", "end_day")))
        .withColumn("cut_no", F.dense_rank().over(ticker_window.orderBy("cut")) - 1)
        .withColumn(
            "top_level", F.floor(F.log2(F.max(boundary_index).over(ticker_window)))
        )
        .withColumns(
            {
                "first_no": F.min(boundary_index).over(span_window),
                "end_no": F.max(boundary_index).over(span_window),
            }
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), "top_level")))
        .select(
            "*",
            F.posexplode(
                F.array(covered_block, F.floor(boundary_index / block_size))
            ).alias("asks", "block"),
        )
        .filter(F.col("block").isNotNull())
        .select(
            "ticker", "level", "block", "cut", "version", F.col("asks").cast("boolean")
        )
    )


def resolve_overlapping_spans(
    companies: DataFrame, rule: ValidityRule = ValidityRule.DAY
) -> DataFrame:
    """Return non-overlapping spans, each with its effective ``sector`` and ``company_key``.

    Overlaps are resolved by the latest ``valid_from``, then the greatest sector. Each ticker's timeline is split at
    every span boundary. A ticker with ``n`` spans produces about ``4 n log2(n)`` intermediate rows, regardless of
    how they overlap.
    """
    block_max_version = F.max(F.when(~F.col("asks"), F.col("version"))).over(
        Window.partitionBy("ticker", "level", "block")
    )
    return (
        _build_sparse_table_entries(_get_candidate_spans(companies, rule))
        .withColumn("version", block_max_version)
        .filter("asks")
        .groupBy("ticker", "cut")
        .agg(F.max("version").alias("version"))
        .withColumn(
            "end_day", F.lead("cut").over(Window.partitionBy("ticker").orderBy("cut"))
        )
        .filter(F.col("version").isNotNull())
        .select(
            "ticker",
            F.col("cut").alias("first_day"),
            "end_day",
            "version.sector",
            company_key(F.col("ticker"), F.col("version.valid_from")).alias(
                "company_key"
            ),
        )
    )


def _explode_boundary_deltas(weight: int = 1) -> Column:
    """Explode each span into two ``(cut, step)`` rows: ``weight`` at its start and ``-weight`` at its end."""
    return F.explode(
        F.create_map("first_day", F.lit(weight), "end_day", F.lit(-weight))
    ).alias("cut", "step")


def find_first_changes(old_spans: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return tickers whose spans changed, with ``changed_from``, the first day their company keys differ."""
    keys = ["ticker", "company_key"]
    return (
        new_spans.select(*keys, _explode_boundary_deltas())
        .union(old_spans.select(*keys, _explode_boundary_deltas(-1)))
        .groupBy(*keys, "cut")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
        .groupBy("ticker")
        .agg(F.min("cut").alias("changed_from"))
    )


def count_versions_by_span(
    companies: DataFrame, rule: ValidityRule = ValidityRule.DAY, per: Sequence[str] = ()
) -> DataFrame:
    """Return non-overlapping spans by ticker and ``per``, with the number of valid versions in ``matches``."""
    keys = ["ticker", *per]
    boundary_window = Window.partitionBy(*keys).orderBy("cut")
    return (
        build_version_spans(companies, rule)
        .select(*keys, _explode_boundary_deltas())
        .groupBy(*keys, "cut")
        .agg(F.sum("step").alias("step"))
        .select(
            *keys,
            F.col("cut").alias("first_day"),
            F.lead("cut").over(boundary_window).alias("end_day"),
            F.sum("step").over(cumulative_frame(boundary_window)).alias("matches"),
        )
        .filter(F.col("matches") > 0)
    )


def look_up_as_of(
    df: DataFrame,
    companies: DataFrame,
    attribute: str,
    output_col: str,
    rule: ValidityRule = ValidityRule.DAY,
) -> DataFrame:
    """Add ``output_col`` with the ``sector`` or ``company_key`` as of each row's ``price_date``, or null."""
    spans = resolve_overlapping_spans(companies, rule)
    return join_spans(
        df,
        spans.select(
            "ticker", "first_day", "end_day", F.col(attribute).alias(output_col)
        ),
    )


def with_sector(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``sector`` as of each row's ``price_date``, defaulting to ``Unknown``."""
    return look_up_as_of(df, companies, "sector", "sector").fillna(
        {"sector": UNKNOWN_SECTOR}
    )
