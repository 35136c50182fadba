"""Parse constituent lists from saved web pages.

Tables, rows and cells are extracted in the JVM. Python only decodes HTML entities, and only receives the header cells
and the symbol column.
"""

import html
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.names import symbol_to_ticker
from quotemill.functions.times import to_wall_time
from quotemill.schemas import UNIVERSE_SYMBOLS
from quotemill.workers import ship_with_tasks

ship_with_tasks(__name__)

SYMBOL_HEADER = "Symbol"

# Matches the rest of a tag after its name. Quoted attribute values may contain a '>'.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_TAG = rf"</?[A-Za-z]{_ATTRIBUTES}"
_NON_CONTENT = r"(?is)<!--.*?-->|<(script|style)(?=[\s>]).*?</\1\s*>"


def _element_pattern(tag: str) -> str:
    """Return a regex that captures an element's content. In HTML, the next row or cell can imply a closing tag."""
    return rf"(?is)<{tag}(?=[\s>]){_ATTRIBUTES}(.*?)(?=</?{tag}[\s>]|\z)"


def _extract_cells(row: Column) -> Column:
    return F.regexp_extract_all(row, F.lit(_element_pattern("t[dh]")), 1)


def _strip_tags(cell: Column) -> Column:
    return F.regexp_replace(cell, _TAG, "")


def _clean_cell_text(cell: str) -> str:
    return html.unescape(cell).strip()


def _clean_cell_texts(cells: pd.Series) -> pd.Series:
    has_entity = cells.astype("string").str.contains("&", regex=False, na=False)
    return (
        cells.mask(has_entity, cells[has_entity].map(html.unescape))
        .astype("string")
        .str.strip()
    )


def _find_symbol_positions(headers: pd.Series) -> pd.Series:
    def find_position(cells: list[str]) -> int | None:
        return next(
            (
                index
                for index, cell in enumerate(cells)
                if _clean_cell_text(cell) == SYMBOL_HEADER
            ),
            None,
        )

    return headers.map(find_position, na_action="ignore").astype("Int32")


def _is_successful_fetch() -> Column:
    return (F.col("http_status") < 400) & F.col("html").isNotNull()


def parse_first_tables(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with ``rows`` (the markup of the first table's rows) and the zero-based ``symbol_position``."""
    content = F.when(_is_successful_fetch(), F.regexp_replace("html", _NON_CONTENT, ""))
    rows = F.regexp_extract_all(
        F.regexp_extract(content, _element_pattern("table"), 1),
        F.lit(_element_pattern("tr")),
        1,
    )
    header = F.transform(_extract_cells(F.get("rows", 0)), _strip_tags)
    # Marked nondeterministic so the optimizer does not duplicate the parsing in filters on its result.
    find_symbol_udf = F.pandas_udf(_find_symbol_positions, "int").asNondeterministic()
    return (
        pages_df.withColumn("rows", rows)
        .withColumn("symbol_position", find_symbol_udf(header))
        .drop("html")
    )


def get_page_statuses(pages_df: DataFrame) -> DataFrame:
    """Return one row per fetch, with status ``failed_fetch``, ``no_table``, ``no_symbol_column`` or ``ok``."""
    return get_table_statuses(parse_first_tables(pages_df))


def get_table_statuses(tables_df: DataFrame) -> DataFrame:
    """Return the statuses of pages already parsed by ``parse_first_tables``; see ``get_page_statuses``."""
    status = (
        F.when(F.col("rows").isNull(), "failed_fetch")
        .when(F.array_size("rows") == 0, "no_table")
        .when(F.col("symbol_position").isNull(), "no_symbol_column")
        .otherwise("ok")
    )
    return tables_df.select(
        "page_id", "url", "fetched_at", "http_status", status.alias("status")
    )


def extract_page_tickers(pages_df: DataFrame) -> DataFrame:
    """Extract the tickers from each page's first table. ``row_no`` starts at 1 for the first row after the header."""
    return extract_table_tickers(
        parse_first_tables(pages_df.where(_is_successful_fetch()))
    )


def extract_table_tickers(tables_df: DataFrame) -> DataFrame:
    """Extract the tickers from pages already parsed by ``parse_first_tables``; see ``extract_page_tickers``."""
    cell = _strip_tags(F.get(_extract_cells(F.col("row")), F.col("symbol_position")))
    clean_text_udf = F.pandas_udf(_clean_cell_texts, "string").asNondeterministic()
    return (
        tables_df.where(F.col("symbol_position").isNotNull())
        .select(
            "page_id", "symbol_position", F.posexplode("rows").alias("row_no", "row")
        )
        .where(F.col("row_no") > 0)
        .select(
            "page_id", "row_no", symbol_to_ticker(clean_text_udf(cell)).alias("ticker")
        )
        .where(F.col("ticker") != "")
    )


def build_universe_symbols(pages_df: DataFrame, list_date: date) -> DataFrame:
    """Combine the tickers from all pages into one dated list with the ``UNIVERSE_SYMBOLS`` schema."""
    null_name = F.lit(None).cast("string")
    return (
        extract_page_tickers(pages_df)
        .select(F.lit(list_date), "ticker", null_name)
        .toDF(*UNIVERSE_SYMBOLS.names)
    )


def read_saved_pages(spark: SparkSession, location: str) -> DataFrame:
    """Read a UTF-8 HTML file, or a folder of them, into the ``LISTING_PAGES`` schema."""
    return spark.read.text(location, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("page_id"),
        F.col("_metadata.file_path").alias("url"),
        to_wall_time(F.col("_metadata.file_modification_time")).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("html"),
    )
