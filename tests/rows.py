"""Helpers for building small test tables from partially specified rows. All values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.operators.dimensions import dim_company
from quotemill.schemas import INPUT_TABLES
from quotemill.sources.landing import FILE_KEY

DAY = date(2025, 3, 3)
RUN_TIMESTAMP = datetime(2025, 3, 3, 22)


def arrow_table(name: str, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[name]))


def table(name: str, *rows: dict) -> DataFrame:
    return SparkSession.active().createDataFrame(
        arrow_table(name, rows), INPUT_TABLES[name]
    )


def write_tables(folder: Path, **tables) -> str:
    for name, rows in tables.items():
        pq.write_table(
            arrow_table(name, rows), folder / f"{name}.parquet", row_group_size=1_000
        )
    return str(folder)


def values(rows: DataFrame, *columns) -> list:
    """Collect sorted values, nulls first: scalars if exactly one column is given, otherwise tuples."""
    selected_df = rows.select(*columns or rows.columns)
    records = [tuple(row) for row in selected_df.collect()]
    records.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in records] if len(columns) == 1 else records


def epoch_ms(day: date) -> int:
    return (day - date(1970, 1, 1)).days * 86_400_000


def weekdays(count: int, start: date = date(2024, 4, 1)) -> list[date]:
    return np.busday_offset(start, np.arange(count), roll="forward").tolist()


def _bar(close) -> dict:
    return dict(
        open=close, high=close, low=close, close=close, adj_close=close, volume=100
    )


def raw_row(ticker="AAA", day=DAY, close=10.0, **overrides) -> dict:
    lineage = dict(
        extracted_at=RUN_TIMESTAMP, load_date=DAY, source_file="a_prices.parquet"
    )
    return {"date": day, "ticker": ticker, **_bar(close), **lineage, **overrides}


def landing_path(name="a", run="2025-03-03") -> str:
    return f"raw/stock_prices/date={run}/{name}_prices.parquet"


def landing_row(name="a", run="2025-03-03", close=10.0, **overrides) -> dict:
    content = dict(
        date=epoch_ms(DAY),
        ticker="AAA",
        extracted_at=RUN_TIMESTAMP.replace(tzinfo=UTC),
        **_bar(close),
    )
    return {
        "file_path": landing_path(name, run),
        "modified_at": RUN_TIMESTAMP,
        **content,
        **overrides,
    }


def landing_file(**overrides) -> pa.Table:
    return arrow_table("landing_prices", [landing_row(**overrides)]).drop_columns(
        FILE_KEY
    )


def write_landing_file(root: Path, path: str, rows: pa.Table) -> None:
    (root / path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, root / path)


def version(ticker, sector, valid_from, valid_to=None) -> dict:
    validity = dict(
        dbt_updated_at=valid_from, dbt_valid_from=valid_from, dbt_valid_to=valid_to
    )
    return dict(
        ticker=ticker, sector=sector, dbt_scd_id=f"{ticker} {valid_from}", **validity
    )


def companies(*versions: dict) -> DataFrame:
    return dim_company(table("company_snapshot", *versions), RUN_TIMESTAMP)


def quote_row(batch_id, day, *cells) -> dict:
    cell_structs = [
        dict(zip(("ticker", "field_name", "amount"), cell, strict=True))
        for cell in cells
    ]
    return dict(batch_id=batch_id, quote_date=day, cells=cell_structs)


def universe_rows(list_date, *symbols) -> list[dict]:
    return [dict(list_date=list_date, symbol=symbol) for symbol in symbols]


def sector_feed_row(day_offset, ticker, sector, delay_days=0) -> dict:
    snapshot_at = datetime(2025, 1, 1, 9) + timedelta(days=day_offset)
    return dict(
        snapshot_at=snapshot_at,
        ticker=ticker,
        sector=sector,
        received_at=snapshot_at + timedelta(days=delay_days),
    )


def returns_table(series: dict[str, np.ndarray]) -> DataFrame:
    """Build daily returns for consecutive weekdays from 2020, with equal simple and log returns, skipping NaNs."""
    rows = [
        dict(
            ticker=ticker,
            price_date=day,
            simple_return=float(value),
            log_return=float(value),
        )
        for ticker, returns in series.items()
        for day, value in zip(
            weekdays(len(returns), date(2020, 1, 1)), returns, strict=True
        )
        if not np.isnan(value)
    ]
    return SparkSession.active().createDataFrame(pa.Table.from_pylist(rows))
