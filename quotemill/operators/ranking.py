"""Skew-resistant ranking within groups. These operators avoid shuffling a whole group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import cumulative_frame, unbounded_frame
from quotemill.scratch import materialize

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit on both sides of the shuffle, so each map task writes at most ``n`` rows for a
    hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group, with all its columns."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def number_rows(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, and ``group_size``.

    A window would sort each group in one task. Instead, the rows are range-partitioned evenly, so a group can
    span partitions. Rows are numbered within each partition, and only the per-partition counts are shuffled to
    compute offsets. The partitions are materialized so that the numbering stays stable if an executor is lost.

    Keys must not be null, and ``order_by`` should leave no ties within a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        ),
        "ranked",
    )
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .select(
            *keys,
            "_slice",
            (
                F.sum("size").over(cumulative_frame(group_window))
                - F.col("last_serial")
            ).alias("_offset"),
            F.sum("size").over(unbounded_frame(group_window)).alias("group_size"),
        )
    )
    # Materializing the offsets gives them a known size, so Spark can usually broadcast them and avoid a shuffle.
    return partitioned.join(materialize(offsets, "offsets"), [*keys, "_slice"]).select(
        *df.columns, (F.col("_serial") + F.col("_offset")).alias("place"), "group_size"
    )


def quantile_bucket(num_buckets: int) -> Column:
    """Return a row's 1-based quantile bucket within its group, using the columns added by ``number_rows``."""
    return (
        F.call_function("div", (F.col("place") - 1) * num_buckets, F.col("group_size"))
        + 1
    ).cast("int")
