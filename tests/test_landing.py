"""Tests for reading on-disk Parquet files from the landing zone."""

from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from quotemill.plans.load import load_files, get_loaded_files
from quotemill.plans.upkeep import REPAIRED_FILES, repair_epochs
from quotemill.plans.warehouse import RAW_TABLE
from quotemill.sources.landing import FileFormat, read_landing
from tests.rows import (
    DAY,
    RUN_TIMESTAMP,
    write_landing_file,
    epoch_ms,
    landing_file,
    landing_path,
    landing_row,
    table,
    values,
)


def test_trading_date_comes_from_file_contents_not_partition_path(spark, tmp_path):
    paths = [landing_path("a b+é", "2025-06-30"), landing_path("a", "test_2025-07-01")]
    for path in (*paths, paths[0] + ".tmp", paths[0].replace("prices.", "prices_old.")):
        write_landing_file(tmp_path, path, landing_file())
    assert values(read_landing(spark, str(tmp_path)), "file_path", "date") == [
        (path, epoch_ms(DAY)) for path in paths
    ]


@pytest.mark.parametrize("unit", ["ms", "us", "ns"])
def test_reads_timestamp_and_integer_dates_in_each_epoch_unit(spark, tmp_path, unit):
    timestamps = pa.array([datetime(2025, 3, 3)], pa.timestamp(unit))
    write_landing_file(
        tmp_path,
        landing_path("stamp"),
        landing_file().set_column(0, "date", timestamps),
    )
    write_landing_file(
        tmp_path,
        landing_path("integer"),
        landing_file().set_column(0, "date", timestamps.cast(pa.int64())),
    )
    assert (
        values(read_landing(spark, str(tmp_path), FileFormat(unit)), "date")
        == [epoch_ms(DAY)] * 2
    )


def test_run_with_integer_volumes_is_loaded_separately_then_skipped(
    spark, tmp_path, store
):
    write_landing_file(
        tmp_path,
        landing_path(run="test_2025-03-03"),
        landing_file().set_column(6, "volume", pa.array([7])),
    )
    write_landing_file(tmp_path, landing_path(), landing_file())
    load_files(
        store,
        read_landing(
            spark, str(tmp_path), FileFormat(integer_volumes=True), runs="test_*"
        ),
        RUN_TIMESTAMP,
    )
    load_files(
        store,
        read_landing(spark, str(tmp_path), skip=get_loaded_files(store.latest())),
        RUN_TIMESTAMP,
    )
    assert values(store.read(RAW_TABLE), "volume") == [7, 100]


@pytest.mark.parametrize("column", ["date", "adj_close", "ticker", "extracted_at"])
def test_all_null_column_loads_but_missing_column_fails(spark, tmp_path, store, column):
    write_landing_file(tmp_path, landing_path("a"), landing_file(**{column: None}))
    assert (
        load_files(
            store, read_landing(spark, str(tmp_path)), RUN_TIMESTAMP
        ).rows_loaded_this_run
        == 1
    )
    write_landing_file(tmp_path, landing_path("b"), landing_file().drop_columns(column))
    with pytest.raises(
        SparkRuntimeException, match=f"{column} is missing in .*b_prices"
    ):
        load_files(store, read_landing(spark, str(tmp_path)), RUN_TIMESTAMP)
    assert store.read(RAW_TABLE).count() == 1


def test_loaded_files_are_skipped_unless_modified(spark, tmp_path, store):
    for name in ("a", "b[1]"):
        write_landing_file(tmp_path, landing_path(name), landing_file())
    load_files(store, read_landing(spark, str(tmp_path)), RUN_TIMESTAMP)
    assert (
        read_landing(
            spark, str(tmp_path), skip=get_loaded_files(store.latest())
        ).inputFiles()
        == []
    )

    write_landing_file(tmp_path, landing_path("b[1]"), landing_file(close=11.0))
    new_files = read_landing(
        spark, str(tmp_path), skip=get_loaded_files(store.latest())
    )
    assert len(new_files.inputFiles()) == 1
    load_files(store, new_files, RUN_TIMESTAMP)
    assert values(store.read(RAW_TABLE), "close") == [10, 10, 11]


def test_files_load_with_correct_dates_after_epoch_repair(warehouse):
    landing = table(
        "landing_prices",
        landing_row("milli"),
        landing_row("micro", date=epoch_ms(DAY) * 1_000),
        landing_row("nano", date=epoch_ms(DAY) * 1_000_000 - 1),
        landing_row("nano", date=-1),
    )
    repair_epochs(landing, warehouse.staging)
    load_files(warehouse.raw, warehouse.staging.read(REPAIRED_FILES), RUN_TIMESTAMP)
    assert values(warehouse.raw.read(RAW_TABLE), "date") == [
        date(1969, 12, 31),
        date(2025, 3, 2),
        DAY,
    ]
