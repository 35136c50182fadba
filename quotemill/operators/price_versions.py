"""Version history of each bar across extracts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.windows import cumulative_frame, unbounded_frame
from quotemill.operators.ranking import number_rows
from quotemill.operators.staging import (
    BAR_KEY,
    BAR_VALUES,
    lowest_precedence_first,
    precedence_struct,
)
from quotemill.scratch import materialize

_OUTPUT_VALUE_COLUMNS = ["close_price", "adj_close_price", "volume"]


def _build_versions_by_window(records: DataFrame) -> DataFrame:
    """Build versions for bars with few records, using one shuffle and one window partition per bar."""
    values = F.struct(*BAR_VALUES)
    precedence_window = Window.partitionBy(*BAR_KEY).orderBy(*lowest_precedence_first())
    version_window = Window.partitionBy(*BAR_KEY).orderBy("place")
    version_starts = records.withColumns(
        {
            "place": F.row_number().over(precedence_window),
            "group_size": F.count("*").over(unbounded_frame(precedence_window)),
            "starts": ~F.lag(values).over(precedence_window).eqNullSafe(values),
        }
    ).filter("starts")
    next_start_row = F.lead("place").over(version_window)
    return version_starts.select(
        *BAR_KEY,
        F.row_number().over(version_window).alias("version_no"),
        *_OUTPUT_VALUE_COLUMNS,
        F.col("source_extracted_at").alias("first_extracted_at"),
        (F.coalesce(next_start_row, F.col("group_size") + 1) - F.col("place")).alias(
            "copies"
        ),
        next_start_row.isNull().alias("is_latest"),
    )


def _find_runs_within_chunks(records: DataFrame, chunk_size: int) -> DataFrame:
    """Find runs of equal values in each chunk of a bar's ordered records. Run 0 continues the previous chunk."""
    distinct_records = records.groupBy(*records.columns).agg(
        F.count("*").alias("copies")
    )
    values = F.struct(*BAR_VALUES)
    row_number = F.col("place")
    chunk_id = F.floor((row_number - 1) / chunk_size)
    # Replicate each chunk's last record into the next chunk so that lag() works across the boundary.
    target_chunks = F.sequence(chunk_id, F.floor(row_number / chunk_size))
    chunk_window = Window.partitionBy(*BAR_KEY, "chunk").orderBy("place")
    return (
        number_rows(distinct_records, BAR_KEY, lowest_precedence_first())
        .withColumn("chunk", F.explode(target_chunks))
        .withColumn("starts", ~F.lag(values).over(chunk_window).eqNullSafe(values))
        .filter(F.col("chunk") == chunk_id)
        .withColumn("run_no", F.count_if("starts").over(cumulative_frame(chunk_window)))
        .groupBy(*BAR_KEY, "chunk", "run_no", *_OUTPUT_VALUE_COLUMNS)
        .agg(
            F.min_by("source_extracted_at", row_number).alias("first_extracted_at"),
            F.sum("copies").alias("copies"),
        )
    )


def _compute_chunk_offsets(runs: DataFrame) -> DataFrame:
    """Count the versions started in each chunk, before it and in total for its bar.

    ``later_copies`` is the number of records in later chunks that belong to the chunk's last version.
    """
    bar_window = Window.partitionBy(*BAR_KEY).orderBy("chunk")
    continued_version_window = Window.partitionBy(*BAR_KEY, "started_before")
    continued_count = F.sum(F.when(F.col("run_no") == 0, F.col("copies")).otherwise(0))
    return (
        runs.groupBy(*BAR_KEY, "chunk")
        .agg(F.max("run_no").alias("started"), continued_count.alias("continued"))
        .withColumn(
            "started_before",
            F.sum("started").over(cumulative_frame(bar_window)) - F.col("started"),
        )
        .withColumn("version_count", F.sum("started").over(unbounded_frame(bar_window)))
        .withColumn(
            "later_copies",
            F.lead(F.sum("continued").over(continued_version_window), 1, 0).over(
                bar_window
            ),
        )
    )


def _build_versions_in_chunks(records: DataFrame, chunk_size: int) -> DataFrame:
    """Build versions for skewed bars: find runs per chunk, then number them and merge those that span chunks."""
    runs = materialize(_find_runs_within_chunks(records, chunk_size), "version-runs")
    run_no = F.col("run_no")
    version_no = F.col("started_before") + run_no
    later_record_count = F.when(
        run_no == F.col("started"), F.col("later_copies")
    ).otherwise(0)
    return (
        runs.filter(run_no > 0)
        .join(materialize(_compute_chunk_offsets(runs), "offsets"), [*BAR_KEY, "chunk"])
        .select(
            *BAR_KEY,
            version_no.cast("int").alias("version_no"),
            *_OUTPUT_VALUE_COLUMNS,
            "first_extracted_at",
            (F.col("copies") + later_record_count).alias("copies"),
            (version_no == F.col("version_count")).alias("is_latest"),
        )
    )


def build_price_versions(
    cleaned: DataFrame, max_window_rows: int = 100_000
) -> DataFrame:
    """Build each bar's version history from its cleaned records, ordered by precedence.

    A new version starts whenever a price or the volume differs from the previous record. Bars with more than
    ``max_window_rows`` records, such as a benchmark's, are processed in chunks across many tasks to avoid skew.
    Both code paths produce the same rows.
    """
    counts = cleaned.groupBy(*BAR_KEY).count()
    hot_keys = materialize(
        counts.filter(F.col("count") > max_window_rows).select(*BAR_KEY), "crowded-bars"
    )
    if hot_keys.isEmpty():
        return _build_versions_by_window(cleaned)
    windowed_versions = _build_versions_by_window(
        cleaned.join(hot_keys, BAR_KEY, "left_anti")
    )
    chunked_versions = _build_versions_in_chunks(
        cleaned.join(hot_keys, BAR_KEY, "left_semi"), max_window_rows
    )
    return windowed_versions.unionByName(chunked_versions)


def get_prices_as_of(cleaned: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Return the staged closes as of the end of each of ``as_of_dates``, flagging those restated since.

    A record is visible from its load date, not its extract date. All dates are computed in a single aggregation.
    """
    record = F.col("copy")
    snapshots = [
        F.struct(
            F.lit(as_of_date).alias("known_on"),
            F.max(F.when(record["warehouse_loaded_date"] <= as_of_date, record)).alias(
                "then"
            ),
        )
        for as_of_date in as_of_dates
    ]
    same_close = F.col("then.close_price").eqNullSafe(F.col("now.close_price"))
    same_adj_close = F.col("then.adj_close_price").eqNullSafe(
        F.col("now.adj_close_price")
    )
    return (
        cleaned.select(*BAR_KEY, precedence_struct().alias("copy"))
        .groupBy(*BAR_KEY)
        .agg(F.array(*snapshots).alias("winners"), F.max(record).alias("now"))
        .select(*BAR_KEY, "now", F.inline("winners"))
        .filter(F.col("then").isNotNull())
        .select(
            "known_on",
            *BAR_KEY,
            "then.close_price",
            "then.adj_close_price",
            (~(same_close & same_adj_close)).alias("restated_since"),
        )
    )
