"""Declared schemas for all warehouse inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MAX_TICKER_LENGTH = 10
MAX_PATH_LENGTH = 500
VOLUME_TYPE = DecimalType(20, 0)

PRICE_FIELDS = ("open", "high", "low", "close", "adj_close")
QUOTE_FIELDS = (*PRICE_FIELDS, "volume")


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_PRICES = (
    _build_schema(
        date=DateType(), **dict.fromkeys(PRICE_FIELDS, DoubleType()), volume=VOLUME_TYPE
    )
    .add("ticker", StringType(), metadata={"max_length": MAX_TICKER_LENGTH})
    .add("extracted_at", TimestampNTZType())
    .add("load_date", DateType())
    .add("source_file", StringType(), metadata={"max_length": MAX_PATH_LENGTH})
)

# Schema of a single landing file. The date column is the trading day in epoch milliseconds.
LANDING_FILE = _build_schema(
    date=LongType(),
    **dict.fromkeys(QUOTE_FIELDS, DoubleType()),
    ticker=StringType(),
    extracted_at=TimestampType(),
)

# Landing rows with file lineage. Path and modification time together identify a file.
LANDING_PRICES = StructType(
    _build_schema(file_path=StringType(), modified_at=TimestampNTZType()).fields
    + LANDING_FILE.fields
)

# Status values and schema of the load history, which has one row per file load attempt.
LOADED, LOAD_FAILED = "LOADED", "LOAD_FAILED"
LOAD_HISTORY = _build_schema(
    source_file=StringType(),
    modified_at=TimestampNTZType(),
    loaded_at=TimestampNTZType(),
    status=StringType(),
    rows_loaded=LongType(),
    errors_seen=LongType(),
    first_error=StringType(),
)

VENDOR_QUOTES = _build_schema(
    batch_id=LongType(),
    quote_date=DateType(),
    cells=ArrayType(
        _build_schema(ticker=StringType(), field_name=StringType(), amount=DoubleType())
    ),
)

UNIVERSE_SYMBOLS = _build_schema(
    list_date=DateType(), symbol=StringType(), company_name=StringType()
)

LISTING_PAGES = _build_schema(
    page_id=LongType(),
    url=StringType(),
    fetched_at=TimestampNTZType(),
    http_status=IntegerType(),
    html=StringType(),
)

SECTOR_MAP = _build_schema(
    ticker=StringType(), sector=StringType(), rule_no=IntegerType()
)

COMPANY_SNAPSHOT = _build_schema(
    ticker=StringType(),
    sector=StringType(),
    dbt_scd_id=StringType(),
    dbt_updated_at=TimestampNTZType(),
    dbt_valid_from=TimestampNTZType(),
    dbt_valid_to=TimestampNTZType(),
)

SECTOR_FEED = _build_schema(
    snapshot_at=TimestampNTZType(),
    ticker=StringType(),
    sector=StringType(),
    received_at=TimestampNTZType(),
)

INPUT_TABLES = {
    "raw_prices": RAW_PRICES,
    "landing_prices": LANDING_PRICES,
    "load_history": LOAD_HISTORY,
    "vendor_quotes": VENDOR_QUOTES,
    "universe_symbols": UNIVERSE_SYMBOLS,
    "listing_pages": LISTING_PAGES,
    "sector_map": SECTOR_MAP,
    "company_snapshot": COMPANY_SNAPSHOT,
    "sector_feed": SECTOR_FEED,
}


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of an input table in schema order.

    Raises ``SchemaError`` listing every column that is missing or has the wrong type.
    """
    expected_schema = INPUT_TABLES[table]
    actual_types = dict(rows.dtypes)
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return (
        rows
        if rows.columns == expected_schema.names
        else rows.select(*expected_schema.names)
    )


def within_limits(rows: DataFrame, table: str) -> DataFrame:
    """Add checks to ``rows`` that fail the write if a string exceeds the maximum length declared for ``table``."""
    for field in INPUT_TABLES.get(table, []):
        if max_length := field.metadata.get("max_length"):
            length_error = F.raise_error(
                F.lit(f"{table}.{field.name} holds at most {max_length} characters.")
            )
            validated_col = F.when(
                F.length(field.name) > max_length, length_error
            ).otherwise(F.col(field.name))
            rows = rows.withColumn(field.name, validated_col).withMetadata(
                field.name, field.metadata
            )
    return rows
