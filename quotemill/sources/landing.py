"""The landing area: delivered price files under ``raw/stock_prices/date=RUN/``.

The folders' ``date=`` is the day of the run, while the files' own ``date`` column is the trading day. Spark's
partition discovery would silently overwrite the second with the first, so it stays off in every read here.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quotemill.functions.keys import surrogate_key
from quotemill.functions.names import percent_decode, run_name
from quotemill.functions.times import TICKS_PER_MILLISECOND, floor_divide, to_wall_time
from quotemill.schemas import LANDING_FILE, LANDING_PRICES
from quotemill.sources.files import Folder
from quotemill.sources.tables import empty_table

# Path prefix and file name suffix of price files in a store.
PRICE_PREFIX = "raw/stock_prices"
PRICE_SUFFIX = "prices.parquet"

FILE_KEY = ["file_path", "modified_at"]

# Spark fills a column missing from a file with its declared default. These sentinels never occur in real data,
# so they distinguish a missing column from an all-null column in each file.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9223372036854775807L",
    "double": "-1.7976931348623157E308D",
    "string": "'<this column is missing>'",
    "timestamp": "TIMESTAMP '0001-01-01 00:00:00.000001Z'",
}


@dataclass(frozen=True)
class FileFormat:
    """Storage format of the two columns whose types vary between writers.

    ``date`` may be an integer or a Parquet timestamp, with ``ms``, ``us`` or ``ns`` as its ``date_unit``.
    ``volume`` is a double, though pandas writes integers when no volume is missing.
    """

    date_unit: str = "ms"
    integer_volumes: bool = False


def run_folder_name(run: str) -> str:
    """Return the folder name for a run."""
    return f"date={run}"


def is_price_file() -> Column:
    """Check that ``file_path`` is a completed price file, not a ``.tmp`` or ``_old`` file. Test runs also match."""
    return F.col("file_path").endswith(PRICE_SUFFIX)


def price_files(landing_df: DataFrame) -> DataFrame:
    """Filter landing rows to those from completed price files."""
    return landing_df.where(is_price_file())


def file_lineage_columns() -> list[Column]:
    """Return the ``file_path`` (starting at the price prefix) and ``modified_at`` of each row's source file."""
    relative_path = F.substring_index("_metadata.file_path", f"/{PRICE_PREFIX}/", -1)
    return [
        F.concat(F.lit(f"{PRICE_PREFIX}/"), percent_decode(relative_path)).alias(
            "file_path"
        ),
        to_wall_time(F.col("_metadata.file_modification_time")).alias("modified_at"),
    ]


def _build_read_schema(file_format: FileFormat) -> StructType:
    column_types = {field.name: field.dataType for field in LANDING_FILE}
    if file_format.integer_volumes:
        column_types["volume"] = LongType()
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(
            name,
            data_type,
            metadata={
                "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[data_type.simpleString()]
            },
        )
    return schema


def _require_column(field: StructField) -> Column:
    is_missing = F.col(field.name) == F.expr(
        _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
    )
    error_message = F.concat(
        F.lit(f"Column {field.name} is missing in "), F.col("_metadata.file_path")
    )
    return (
        F.when(is_missing, F.raise_error(error_message))
        .otherwise(F.col(field.name))
        .alias(field.name)
    )


def _to_landing_rows(source_df: DataFrame, file_format: FileFormat) -> DataFrame:
    epoch_ms = floor_divide(F.col("date"), TICKS_PER_MILLISECOND[file_format.date_unit])
    landing_df = source_df.select(
        *file_lineage_columns(), *[_require_column(field) for field in source_df.schema]
    )
    return landing_df.withColumns(
        {"date": epoch_ms, "volume": F.col("volume").cast("double")}
    )


def _price_file_pattern(runs: str) -> str:
    return f"{PRICE_PREFIX}/{run_folder_name(runs)}/*{PRICE_SUFFIX}"


def read_landing(
    spark: SparkSession,
    root: str,
    file_format: FileFormat = FileFormat(),
    skip: DataFrame | None = None,
    runs: str = "*",
) -> DataFrame:
    """Read the runs under ``root`` whose names match the glob pattern ``runs``; see ``read_price_files``."""
    folder = Folder(spark, root)
    pattern = _price_file_pattern(runs)
    paths = [f"{folder.location}/{pattern}"] if folder.matches(pattern) else []
    return read_price_files(spark, paths, file_format, skip)


def read_price_files(
    spark: SparkSession,
    paths: list[str],
    file_format: FileFormat = FileFormat(),
    skip: DataFrame | None = None,
) -> DataFrame:
    """Read landing files with their lineage columns into the ``LANDING_PRICES`` schema.

    The job fails if a file is missing a declared column. Files whose ``file_path`` and ``modified_at`` are in
    ``skip`` are excluded from the listing and never opened.
    """
    if paths and skip is not None:
        files_df = spark.read.load(paths, format="binaryFile", recursiveFileLookup=True)
        escaped_path = F.regexp_replace("path", r"([*?\[\]{}\\])", r"\\$1").alias(
            "path"
        )
        new_files_df = files_df.select(escaped_path, *file_lineage_columns()).join(
            skip, FILE_KEY, "left_anti"
        )
        paths = [file.path for file in new_files_df.select("path").collect()]
    if not paths:
        return empty_table(spark, LANDING_PRICES)
    source_df = spark.read.schema(_build_read_schema(file_format)).parquet(
        *paths, recursiveFileLookup=True
    )
    return _to_landing_rows(source_df, file_format)


def write_landing(landing_df: DataFrame, root: str) -> None:
    """Write landing rows back to run folders under ``root``, which must not already contain price files.

    Each version of a file becomes a separate multi-part Parquet file whose name preserves the
    original suffix. Rows with no run name in their path have no target folder and are dropped.
    """
    folder = Folder(landing_df.sparkSession, f"{root}/{PRICE_PREFIX}")
    path = F.col("file_path")
    suffix = F.regexp_replace(
        F.right(F.substring_index(path, "/", -1), F.lit(100)), r"[^\w.-]", "_"
    )
    file_name = F.concat_ws("-", surrogate_key(path, F.col("modified_at")), suffix)
    (
        landing_df.hint("rebalance", *FILE_KEY)
        .select(
            run_name(path).alias("run"), file_name.alias("file"), *LANDING_FILE.names
        )
        .where(F.col("run").isNotNull())
        .write.parquet(
            folder.location, partitionBy=["run", "file"], compression="snappy"
        )
    )
    # A partition column cannot share its name with a data column, so rename run= to date= after the write.
    for entry in folder.names():
        if entry.startswith("run="):
            folder.rename(entry, run_folder_name(entry.removeprefix("run=")))
