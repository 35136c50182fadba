"""Row reconciliation, file tiering and column profiling for the raw layer."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.measures import is_finite
from quotemill.operators.ranking import first_row_per_group
from quotemill.operators.staging import BAR_KEY, LINEAGE, clean_prices, rejection_reason
from quotemill.schemas import QUOTE_FIELDS


def _count_staged_prices_by(raw_prices: DataFrame, lineage_column: str) -> DataFrame:
    """Return the ``count`` of staged prices per value of ``lineage_column``.

    Later tie-breakers cannot change that column's value after deduplication, so price columns are not shuffled.
    """
    sort_keys = LINEAGE[: LINEAGE.index(lineage_column) + 1]
    deduped = first_row_per_group(
        clean_prices(raw_prices),
        BAR_KEY,
        [F.desc_nulls_first(key) for key in sort_keys],
    )
    return deduped.groupBy(lineage_column).count()


def row_reconciliation(raw_prices: DataFrame) -> DataFrame:
    """Count raw rows per load date by staging outcome: rejected (by reason), kept or superseded."""
    staged_counts = _count_staged_prices_by(raw_prices, "warehouse_loaded_date").toDF(
        "load_date", "kept"
    )
    reason = F.col("reason")
    row_count = F.col("count")
    staged_count = F.coalesce("kept", F.lit(0))
    outcomes = F.when(reason.isNotNull(), F.create_map(reason, row_count)).otherwise(
        F.create_map(
            F.lit("kept"), staged_count, F.lit("superseded"), row_count - staged_count
        )
    )
    return (
        raw_prices.groupBy("load_date", rejection_reason().alias("reason"))
        .count()
        .join(staged_counts, "load_date", "left")
        .select("load_date", F.explode(outcomes).alias("outcome", "row_count"))
        .filter(F.col("row_count") > 0)
        .withColumn(
            "share",
            F.col("row_count")
            / F.sum("row_count").over(Window.partitionBy("load_date")),
        )
    )


def file_tiers(raw_prices: DataFrame, loaded_before: date) -> DataFrame:
    """Assign each source file a ``tier``: ``archive`` if it is old and supplies no staged price, else ``active``."""
    staged_counts = _count_staged_prices_by(raw_prices, "source_file_path").toDF(
        "source_file", "winning_rows"
    )
    is_archivable = (F.col("winning_rows") == 0) & (
        F.col("last_load_date") < loaded_before
    )
    return (
        raw_prices.groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"), F.max("load_date").alias("last_load_date")
        )
        .join(staged_counts, "source_file", "left")
        .fillna({"winning_rows": 0})
        .withColumn("tier", F.when(is_archivable, "archive").otherwise("active"))
        .select("source_file", "row_count", "winning_rows", "last_load_date", "tier")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def column_profile(raw_prices: DataFrame) -> DataFrame:
    """Profile each measure per load month: null and invalid value counts, exact cardinality, range and mean."""
    measures = raw_prices.select(
        F.trunc("load_date", "month").alias("load_month"),
        F.posexplode(
            F.array(*[F.col(field).cast("double") for field in QUOTE_FIELDS])
        ).alias("field", "value"),
    )
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    return (
        measures.groupBy("load_month", "field", "value")
        .count()
        .groupBy("load_month", "field")
        .agg(
            F.get(F.lit(list(QUOTE_FIELDS)), "field").alias("column_name"),
            F.sum("count").alias("row_count"),
            _count_rows_where(value.isNull()).alias("null_count"),
            _count_rows_where(~is_finite(value)).alias("non_finite_count"),
            _count_rows_where(finite_value <= 0).alias("non_positive_count"),
            F.count(finite_value).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.try_divide(
                F.sum(finite_value * F.col("count")),
                _count_rows_where(is_finite(value)),
            ).alias("mean_value"),
        )
        .drop("field")
    )
