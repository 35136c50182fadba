"""Tests for the warehouse across multiple loads: incremental staging from merged prices, compaction and queries."""

from datetime import datetime

import pytest

from quotemill.operators.staging import stage_prices
from quotemill.plans.merge import merge_new_loads
from quotemill.plans.upkeep import compact_table
from quotemill.plans.warehouse import MERGED_PRICES, RAW_TABLE, register_external_table
from quotemill.queries.catalog import QUERIES
from quotemill.schemas import SchemaError
from tests.rows import raw_row, table, values

EARLIER = datetime(2025, 1, 1)
LATER = datetime(2025, 4, 1)


def load(warehouse, *rows):
    with warehouse.raw.transaction() as txn:
        return txn.append(RAW_TABLE, table("raw_prices", *rows))


def assert_staged_matches_raw(warehouse):
    assert values(warehouse.staged_prices()) == values(
        stage_prices(warehouse.raw.read(RAW_TABLE))
    )


def test_staging_includes_new_loads_without_rereading_merged_loads(warehouse):
    first_load_df = load(
        warehouse, raw_row("A"), raw_row("A"), raw_row("B"), raw_row(None)
    )
    assert_staged_matches_raw(warehouse)
    merge_new_loads(warehouse)
    assert_staged_matches_raw(warehouse)

    load(
        warehouse,
        raw_row("a", close=1.0, extracted_at=LATER),
        raw_row("B", close=2.0, extracted_at=EARLIER),
    )
    assert_staged_matches_raw(warehouse)
    assert set(warehouse.staged_prices().inputFiles()).isdisjoint(
        first_load_df.inputFiles()
    )


def test_replacing_raw_table_invalidates_merged_prices(warehouse):
    load(warehouse, raw_row("OLD"))
    merge_new_loads(warehouse)
    warehouse.raw.replace(RAW_TABLE, table("raw_prices", raw_row("NEW")))
    assert values(warehouse.staged_prices(), "ticker") == ["NEW"]
    assert values(merge_new_loads(warehouse).rows, "ticker", "merge_action") == [
        ("NEW", "inserted")
    ]


def test_compaction_preserves_rows_and_reduces_file_count(warehouse):
    for ticker in "CABA":
        load(warehouse, raw_row(ticker))
    rows_before = values(warehouse.raw.read(RAW_TABLE))
    for _ in range(2):
        compact_table(warehouse.raw, RAW_TABLE, ["ticker"])
    compacted_df = warehouse.raw.read(RAW_TABLE)
    assert (
        values(compacted_df),
        len(compacted_df.inputFiles()),
        warehouse.raw.latest().number,
    ) == (rows_before, 1, 5)

    merge_new_loads(warehouse)
    with pytest.raises(ValueError, match="partitioned"):
        compact_table(warehouse.staging, MERGED_PRICES)


def test_queries_read_warehouse_without_modifying_it(spark, warehouse, tmp_path):
    load(warehouse, raw_row("A", source_file="first"))
    merge_new_loads(warehouse)
    load(warehouse, raw_row("A", close=11.0, extracted_at=LATER, source_file="second"))
    warehouse_dir = str(tmp_path / "warehouse")
    assert values(
        QUERIES["latest_prices"](spark, warehouse_dir), "ticker", "close_price"
    ) == [("A", 11)]
    assert values(QUERIES["raw_archive_superseded"](spark, warehouse_dir), "tier") == [
        "active",
        "archive",
    ]
    assert warehouse.raw.read(RAW_TABLE).count() == 2


def test_external_table_with_column_only_in_partition_path_is_rejected(
    warehouse, tmp_path
):
    table("raw_prices", raw_row()).write.parquet(
        str(tmp_path / "export"), partitionBy="load_date"
    )
    with pytest.raises(SchemaError, match="load_date should be date but is missing"):
        register_external_table(warehouse, RAW_TABLE, str(tmp_path / "export"))
