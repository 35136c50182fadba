"""Read input tables and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.schemas import conform_to_schema
from quotemill.scratch import read_with_small_splits


def table_path(data_dir: str, table: str) -> str:
    """Return the path of the Parquet file or folder for ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table; raise ``SchemaError`` if it does not match its declared schema."""
    return conform_to_schema(
        read_with_small_splits(
            spark, lambda session: session.read.parquet(table_path(data_dir, table))
        ),
        table,
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )
