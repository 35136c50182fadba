"""Stream files from an inbox folder and replay stored tables as micro-batches."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quotemill.functions.times import wall_time_literal
from quotemill.scratch import new_scratch_folder
from quotemill.sources.files import Folder
from quotemill.streaming.sink import run_available

StreamingJob = Callable[[DataFrame], DataStreamWriter]

REPLAY_BATCHES = 3

# By default, Spark silently skips files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"


def read_inbox(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from ``location``, regardless of file age.

    Move a multi-file delivery in as a single folder so that it is processed in one micro-batch.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", _MAX_FILE_AGE)
        .parquet(location, recursiveFileLookup=True)
    )


def replay(
    df: DataFrame,
    arrival_column: str,
    job: StreamingJob,
    num_batches: int = REPLAY_BATCHES,
) -> None:
    """Replay stored rows through a streaming job in ``arrival_column`` order, for backfills or testing.

    Rows are split into ``num_batches`` batches of similar size; rows with the same arrival time share a batch.
    The job stops after each batch and resumes from its checkpoint for the next.

    No data is copied. The inbox receives a marker file with the batch number, which the stream joins to the
    matching rows. They are therefore read exactly as in a batch job, regardless of file layout.
    """
    spark = df.sparkSession
    epoch_seconds = F.timestamp_diff(
        "SECOND",
        wall_time_literal(datetime(1970, 1, 1)),
        F.col(arrival_column).cast("timestamp_ntz"),
    )
    percentiles = [(batch_id + 1) / num_batches for batch_id in range(num_batches)]
    boundaries = (
        df.agg(F.percentile_approx(epoch_seconds, percentiles, 100)).first()[0] or []
    )
    batch_id_expr = sum(
        (
            F.when(epoch_seconds > boundary, 1).otherwise(0)
            for boundary in boundaries[:-1]
        ),
        F.lit(0),
    )

    folder = Folder(spark, new_scratch_folder(spark, "replay"))
    folder.create("inbox")
    markers_df = read_inbox(
        spark, f"{folder.location}/inbox", StructType().add("delivery", "long")
    )
    writer = job(
        F.broadcast(markers_df)
        .join(df.withColumn("delivery", batch_id_expr), "delivery")
        .select(*df.columns)
    )
    for batch_id in range(num_batches):
        spark.range(batch_id, batch_id + 1, numPartitions=1).toDF(
            "delivery"
        ).write.parquet(f"{folder.location}/{batch_id}")
        folder.rename(str(batch_id), f"inbox/{batch_id}")
        run_available(writer)
