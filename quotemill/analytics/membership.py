"""Index membership changes derived from saved listing pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.ranking import number_rows
from quotemill.scratch import materialize
from quotemill.sources.listing_pages import extract_page_tickers


def membership_changes(pages: DataFrame) -> DataFrame:
    """Return the tickers that ``joined`` or ``left`` a page's constituent list since the previous fetch.

    A fetch with no tickers is skipped rather than treated as removing every constituent. The first fetch of a
    page produces no changes.
    """
    members = materialize(
        extract_page_tickers(pages).select("page_id", "ticker").distinct(),
        "page-members",
    )
    valid_pages = pages.select("page_id", "url", "fetched_at").join(
        members.select("page_id").distinct(), "page_id"
    )
    fetches = number_rows(valid_pages, ["url"], ["fetched_at", "page_id"])

    # Each constituent adds +1 to its own fetch and -1 to the next, so unchanged constituents net to zero.
    fetch_number = F.col("place")
    deltas = F.create_map(fetch_number, F.lit(1), fetch_number + 1, F.lit(-1))
    changes = (
        members.join(fetches, "page_id")
        .select("url", "ticker", F.explode(deltas).alias("place", "count"))
        .groupBy("url", "place", "ticker")
        .agg(F.sum("count").alias("net"))
        .filter((F.col("net") != 0) & (fetch_number > 1))
    )
    change_type = F.when(F.col("net") > 0, "joined").otherwise("left")
    return changes.join(fetches, ["url", "place"]).select(
        *valid_pages.columns, "ticker", change_type.alias("change")
    )
