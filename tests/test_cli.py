"""End-to-end tests for the command-line interface."""

from datetime import date, datetime
from itertools import count
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from quotemill.cli import main
from tests.rows import (
    DAY,
    arrow_table,
    write_landing_file,
    landing_file,
    landing_path,
    universe_rows,
    quote_row,
    raw_row,
    sector_feed_row,
    write_tables,
)


@pytest.fixture
def run(tmp_path):
    cells = [
        (ticker, field, 10.0)
        for ticker in ("XOM", "ZZZ")
        for field in ("Open", "Close")
    ]
    quotes = [quote_row(1, date(2025, 2, 28), *cells)]
    write_tables(
        tmp_path,
        universe_symbols=universe_rows(DAY, "XOM", "ZZZ"),
        vendor_quotes=quotes,
    )

    def run_command(name, *options):
        inputs = (
            ["--data", str(tmp_path), "--run-date", str(DAY)]
            if name in ("extract", "ingest", "refresh")
            else []
        )
        return main(
            [
                name,
                "--warehouse",
                str(tmp_path / "warehouse"),
                *inputs,
                *map(str, options),
            ]
        )

    return run_command


@pytest.fixture
def select(run, tmp_path):
    output_dirs = (tmp_path / f"answer-{index}" for index in count())

    def run_query(statement):
        output_dir = next(output_dirs)
        assert run("sql", statement, "--output", output_dir) == 0
        return sorted(
            tuple(row.values()) for row in pq.read_table(output_dir).to_pylist()
        )

    return run_query


def test_individual_stages_produce_queryable_tables(run, select):
    assert [
        run(stage) for stage in ("extract", "publish", "bootstrap", "load", "build")
    ] == [0] * 5
    sectors = select(
        "SELECT ticker, sector FROM raw_prices JOIN dim_company USING (ticker)"
    )
    assert sectors == [("XOM", "Energy"), ("ZZZ", "Other")]


def test_sync_after_ticker_filtered_rerun_copies_only_latest_extract(
    run, select, tmp_path
):
    assert [
        run("extract"),
        run("publish"),
        run("extract", "--tickers", "XOM"),
        run("publish"),
    ] == [0] * 4
    assert (
        run("sync", tmp_path / "warehouse" / "shared", "--shared", tmp_path / "mirror")
        == 0
    )
    assert run("bootstrap", "--landing", tmp_path / "mirror") == 0
    assert select("SELECT ticker FROM raw_prices") == [("XOM",)]


def test_withdrawing_top_up_removes_fact_rows_and_retains_raw_rows(run, select):
    assert [
        run("ingest", "--top-up", "--retries", "0"),
        run("build", "--retries", "0"),
    ] == [0, 0]
    assert (
        run(
            "withdraw",
            *[path for (path,) in select("SELECT source_file FROM raw_prices")],
        )
        == 0
    )
    assert select(
        "SELECT (SELECT count(*) FROM raw_prices) AS raw, count(*) FROM fct_daily_prices"
    ) == [(2, 0)]


def test_refresh_resumes_after_ingest_and_failed_tests_set_exit_code(run, caplog):
    assert run("ingest") == 0
    assert run("refresh", "--incremental") == 0
    assert "stage publish: done_before" in caplog.text and "2 inserted" in caplog.text
    assert run("test", "--suite", "history") == 1


def test_ingests_html_member_page_and_wide_format_downloads(run, select, tmp_path):
    # Synthetic inputs: an index membership page, a 500-ticker download written by pandas, and a later correction.
    page = tmp_path / "members.html"
    download = tmp_path / "download.parquet"
    retry = tmp_path / "retry.csv"
    page.write_text(
        "<table>\n<tr><th>Symbol</th></tr>\n<tr><td>T1</td></tr><tr><td>BRK.B</td></tr></table>"
    )
    tickers = ["BRK-B", *(f"T{index}" for index in range(499))]
    columns = pd.MultiIndex.from_product(
        [tickers, ["Open", "High", "Low", "Close", "Adj Close", "Volume"]]
    )
    pd.DataFrame(5, pd.DatetimeIndex(["2025-02-28"], name="Date"), columns).to_parquet(
        download
    )
    retry.write_text("Date,T1|Close,BRK-B|Close\n2025-02-28,6.5,\n")

    assert (
        run(
            "ingest",
            "--member-pages",
            page,
            "--downloads",
            download,
            retry,
            "--retries",
            "0",
        )
        == 0
    )
    friday = date(2025, 2, 28)
    bars = select("SELECT ticker, date, close, volume FROM raw_prices")
    assert bars == [("BRK-B", friday, 5, 5), ("T1", friday, 6.5, None)]


def test_failed_stage_sets_exit_code(run):
    assert run("ingest", "--look-back-days", "1", "--retries", "0") == 1


@pytest.mark.parametrize("options", [[], ["--incremental"]])
def test_build_uses_imported_sector_rules_and_drops_blank_tickers(
    run, select, tmp_path, options
):
    rules = [dict(ticker="XOM", sector="Consumer", rule_no=1)]
    write_tables(tmp_path, raw_prices=[raw_row("XOM"), raw_row("  ")], sector_map=rules)
    for table in ("raw_prices", "sector_map"):
        run("adopt", table, tmp_path / f"{table}.parquet")
    assert run("build", "--drop-blank-tickers", *options) == 0
    marts = select(
        "SELECT ticker, sector FROM fct_daily_prices FULL JOIN dim_company USING (ticker)"
    )
    assert marts == [("XOM", "Consumer")]


def test_maintenance_commands_on_imported_table(run, select, tmp_path, capsys):
    superseded_row = raw_row(
        "A", extracted_at=datetime(2025, 1, 1), source_file="replaced"
    )
    write_tables(
        tmp_path, raw_prices=[superseded_row, raw_row("A"), raw_row("B", close=-1.0)]
    )
    assert run("adopt", "raw_prices", tmp_path / "raw_prices.parquet") == 0
    for command in (
        ["compact"],
        ["merge"],
        ["archive", "--loaded-before", "2026-01-01"],
        ["merge"],
        ["validate"],
    ):
        assert run(*command) == 0
    assert select("SELECT source_file FROM raw_archive") == [("replaced",)]
    assert select("SELECT ticker FROM quarantined_prices") == [("B",)]

    capsys.readouterr()
    run("unused")
    [folder] = capsys.readouterr().out.split()
    assert (
        "/staging/merged_prices/" in folder
        and Path(folder.removeprefix("file:")).exists()
    )


def test_streaming_and_batch_loads_share_load_history(run, select, tmp_path):
    landing = tmp_path / "landing"
    for name, command in (
        ("a", ["follow", "load"]),
        ("b", ["load", "--landing"]),
        ("c", ["follow", "load"]),
    ):
        write_landing_file(landing, landing_path(name, "2025-06-30"), landing_file())
        assert run(*command, landing) == 0
    expected = [(landing_path(name, "2025-06-30"), DAY) for name in "abc"]
    assert select("SELECT source_file, date FROM raw_prices") == expected


def test_each_stream_populates_its_live_table(run, select, tmp_path):
    write_landing_file(
        tmp_path,
        "rows/1.parquet",
        arrow_table("raw_prices", [raw_row(close=10.0), raw_row(close=11.0)]),
    )
    write_landing_file(
        tmp_path,
        "feed/1.parquet",
        arrow_table("sector_feed", [sector_feed_row(0, "AAA", "Energy")]),
    )
    run("adopt", "raw_prices", tmp_path / "rows")
    run("build", "--stop-after", "dim_company")
    for stream in ("prices", "sector-totals", "ingest-monitor", "restatements"):
        assert run("follow", stream, tmp_path / "rows") == 0
    assert run("follow", "sector-history", tmp_path / "feed") == 0
    tables = [
        "merged_prices",
        "sector_day_totals",
        "ingest_windows",
        "restatement_alerts",
        "sector_history",
    ]
    assert (
        select(
            " UNION ALL ".join(f"SELECT count(*) FROM live_{table}" for table in tables)
        )
        == [(1,)] * 5
    )


def test_query_prints_results(hostile_dir, capsys):
    assert main(["query", "company_classification", "--data", hostile_dir]) == 0
    assert "BRK-B" in capsys.readouterr().out


def test_query_accepts_known_parameters_and_rejects_unknown_ones(hostile_dir, tmp_path):
    command = [
        "query",
        "prices_as_known_at",
        "days=2024-10-01,2025-02-01",
        "--data",
        hostile_dir,
    ]
    assert main([*command, "--output", str(tmp_path / "known")]) == 0
    assert set(pq.read_table(tmp_path / "known")["known_on"].to_pylist()) == {
        date(2024, 10, 1),
        date(2025, 2, 1),
    }
    with pytest.raises(ValueError, match="it takes since"):
        main(
            [
                "query",
                "sector_volatility_top_ten",
                "until=2025-01-01",
                "--data",
                hostile_dir,
            ]
        )
