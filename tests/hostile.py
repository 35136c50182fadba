"""Small synthetic input tables covering the edge cases that their schemas allow.

The data is skewed: one ticker has a third of the raw rows and company versions. It includes ties, duplicates and
nulls, as well as dates and amounts at the limits of their types.
"""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

from quotemill.schemas import PRICE_FIELDS
from tests.rows import (
    epoch_ms,
    landing_path,
    universe_rows,
    quote_row,
    raw_row,
    sector_feed_row,
    version,
    weekdays,
    write_tables,
)

TICKERS = [
    "HOT",
    "AAA",
    "BRK-B",
    "CCC",
    "ÉLAN",
    "COPY1",
    "COPY2",
    "COPY3",
    "FLAT",
    "NEW",
]
SECTORS = ["Consumer", "Energy", "Other", "Technology"]
EDGE_CASE_AMOUNTS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 12345.678]
EDGE_CASE_TICKERS = [None, "", "   ", " aaa ", "élan", "CCC\t", "LONE"]
EDGE_CASE_DATES = [
    None,
    date(1, 1, 1),
    date(1970, 1, 1),
    date(2019, 12, 31),
    date(2025, 3, 2),
    date(2030, 12, 31),
]
DAYS = weekdays(320)


def _generate_lineage(rng: Random) -> dict:
    load_date = date(2024, 8, 1) + timedelta(days=20 * rng.randrange(18))
    extracted_at = datetime(2024, 8, 1, 22) + timedelta(
        days=20 * rng.randrange(18), minutes=rng.choice([0, 29])
    )
    return dict(
        extracted_at=rng.choices(
            [extracted_at, None, datetime(2025, 3, 9, 2, 30)], [20, 1, 1]
        )[0],
        load_date=load_date,
        source_file=landing_path(rng.choice("ab"), str(load_date)),
    )


def _generate_bars(ticker: str) -> list[dict]:
    rng = Random(ticker.rstrip("123"))
    close, rows = 50.0, []
    for index, day in enumerate(DAYS[-40:] if ticker == "NEW" else DAYS):
        is_stale = ticker == "FLAT" or (ticker == "CCC" and 100 <= index < 190)
        previous_close = close
        close = close if is_stale else close * math.exp(rng.gauss(0, 0.02))
        prices = dict(
            open=previous_close,
            high=max(close, previous_close) * (1 + rng.random() / 50),
            low=min(close, previous_close),
            adj_close=(
                close * (0.49 if index < 60 else 0.98 if index < 200 else 1)
                if ticker == "AAA"
                else close
            ),
            volume=rng.choices(
                [rng.randrange(900, 1100), 5000, 0, None], [30, 1, 1, 1]
            )[0],
        )
        if rng.random() > 0.03:
            rows.append(raw_row(ticker, day, close, **prices))
    return rows


def _generate_raw_prices(rng: Random) -> list[dict]:
    rows = [
        row | _generate_lineage(rng)
        for ticker in TICKERS
        for row in _generate_bars(ticker)
    ]
    restatement_candidates = [row for row in rows if row["ticker"] in TICKERS[:3]]
    for row in rng.choices(restatement_candidates, k=400):
        overrides = [
            {rng.choice(PRICE_FIELDS): rng.choice(EDGE_CASE_AMOUNTS)},
            {"ticker": rng.choice(EDGE_CASE_TICKERS)},
            {"date": rng.choice(EDGE_CASE_DATES)},
            {"volume": rng.choice([-1, 10**19])},
        ]
        rows.append(
            row | rng.choice([{}, _generate_lineage(rng)]) | rng.choice(overrides)
        )
    closes = [rows[250]["close"], rows[250]["open"], math.nan]
    rows += [
        rows[250] | _generate_lineage(rng) | {"close": rng.choice(closes)}
        for _ in range(len(rows) // 2)
    ]
    rows.append(
        rows[0]
        | {
            "extracted_at": datetime(2020, 1, 1),
            "source_file": "replaced_prices.parquet",
        }
    )
    return rng.sample(rows, len(rows))


def _generate_landing_data(rng: Random) -> tuple[list[dict], list[dict]]:
    timestamps_ms = [
        epoch_ms(day) + offset
        for day in DAYS[-3:] + [date(2025, 6, 27)]
        for offset in (0, 5)
    ]
    valid_overrides = [
        {"date": rng.choice([None, -1, -62135596800000, 253402300799999])},
        {"date": -86_400_001},
        *[{"volume": volume} for volume in (None, math.nan, 0.5, -2.5, 1e19)],
        *[{"ticker": ticker} for ticker in [*EDGE_CASE_TICKERS, "TENLETTERS"]],
        {"close": None},
        {"extracted_at": None},
        {"extracted_at": datetime(2024, 11, 3, 6, 30, tzinfo=UTC)},
    ]
    files = [
        (landing_path("done", "2025-06-18"), 18, []),
        (landing_path("again", "2025-06-20"), 20, []),
        (landing_path("again", "2025-06-20"), 21, []),
        (landing_path("smoke", "test_2025-06-30"), 21, []),
        (landing_path("a b+c%20é", "2025-06-29 +1%"), 22, []),
        ("elsewhere/prices.parquet", 22, []),
        ("raw/date=/date=2026/prices.parquet", 22, []),
        (landing_path("half", "2025-06-30") + ".tmp", 23, [{"ticker": "ELEVENCHARS"}]),
        (
            landing_path("wide", "2025-06-24"),
            24,
            [{"ticker": "ELEVENCHARS", "volume": math.inf}, {"volume": -1e20}],
        ),
        (landing_path("x" * 500, "2025-06-24"), 25, []),
        (landing_path("micro", "2025-06-26"), 26, [{"date": timestamps_ms[0] * 1000}]),
        (
            landing_path("nano", "2025-06-26"),
            26,
            [{"date": -(2**63)}, {"date": 2**63 - 1}],
        ),
        (landing_path("last", "2025-06-29 +1%"), 29, []),
    ]
    rows, attempts = [], []
    for path, day, invalid_overrides in files:
        modified_at = datetime(2025, 6, day, 23, 59, 59, 999999)
        for override in [{}] * 12 + valid_overrides + invalid_overrides:
            bar = dict.fromkeys(PRICE_FIELDS, rng.uniform(40, 60)) | {"volume": 1000.0}
            record = {
                "date": rng.choice(timestamps_ms),
                "ticker": rng.choice(TICKERS),
                **bar,
            }
            metadata = {
                "file_path": path,
                "modified_at": modified_at,
                "extracted_at": modified_at.replace(tzinfo=UTC),
            }
            rows += [metadata | record | override] * rng.choice([1, 1, 2])
        for hours in (1, 24, 25)[: rng.randint(1, 3)]:
            attempt = dict(
                source_file=path,
                modified_at=modified_at,
                loaded_at=modified_at + timedelta(hours=hours),
            )
            counts = dict(
                rows_loaded=rng.choice([None, 0, 30]), errors_seen=rng.choice([None, 2])
            )
            attempts.append(
                attempt | counts | {"status": "LOADED" if day <= 20 else "LOAD_FAILED"}
            )
    return rows, attempts


def _generate_vendor_quotes(rng: Random) -> list[dict]:
    fields = [
        "Open",
        "High",
        "Low",
        "Close",
        "CLOSE",
        "Adj Close",
        "adj_close",
        "Volume",
        "Dividends",
        None,
    ]
    days = [
        *DAYS[-3:],
        date(2020, 7, 1),
        date(2020, 7, 2),
        date(2025, 6, 30),
        date(2025, 7, 1),
    ]

    def generate_cell() -> tuple:
        amount = rng.choice([rng.uniform(1, 99), rng.uniform(1, 99), None, math.nan])
        return (
            rng.choice([*TICKERS[:3], "aaa", "OUTSIDE", None]),
            rng.choice(fields),
            amount,
        )

    rows = [
        quote_row(
            rng.randrange(4), rng.choice(days), *[generate_cell() for _ in range(40)]
        )
        for _ in range(40)
    ]
    empty_rows = [
        dict(batch_id=9, quote_date=DAYS[-1], cells=cells)
        for cells in (None, [], [None])
    ]
    return [
        *rows,
        *rows[:3],
        *empty_rows,
        quote_row(9, DAYS[-1], ("CCC", "Dividends", None)),
    ]


def _generate_company_versions(rng: Random) -> list[dict]:
    def generate_timestamp() -> datetime:
        since_midnight = rng.choice(
            [
                timedelta(0),
                timedelta(hours=2.5),
                timedelta(hours=15, microseconds=250999),
            ]
        )
        return (
            datetime(2024, 6, 29)
            + timedelta(days=23 * rng.randrange(16))
            + since_midnight
        )

    tickers = ["HOT"] * 12 + rng.choices([*TICKERS[1:7], "NOPRICES", "LONE", ""], k=24)
    rows = [
        version(
            ticker,
            rng.choice(SECTORS),
            generate_timestamp(),
            rng.choice([None, generate_timestamp(), generate_timestamp()]),
        )
        for ticker in tickers
    ]
    return rows + rng.choices(rows, k=6)


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = Random(seed)
    landing_rows, attempts = _generate_landing_data(rng)
    symbols = ["HOT", "AAA", "BRK.B", "BRK-B", "CCC", "ÉLAN", "GHOST", None]
    universe = [
        row
        for month in range(1, 6)
        for row in universe_rows(date(2025, month, 3), *rng.choices(symbols, k=8))
    ]
    universe += universe_rows(date(2025, 2, 20), None) + universe_rows(
        date(2025, 7, 1), *symbols
    )
    universe += universe_rows(date(2025, 8, 1), "HOT")
    return write_tables(
        folder,
        raw_prices=_generate_raw_prices(rng),
        landing_prices=landing_rows,
        load_history=attempts,
        vendor_quotes=_generate_vendor_quotes(rng),
        universe_symbols=universe,
        listing_pages=[],
        sector_map=[
            dict(
                ticker=ticker,
                sector=rng.choice(SECTORS[1:3]),
                rule_no=rng.randint(1, 2),
            )
            for ticker in rng.choices([*TICKERS, "aaa"], k=12)
        ],
        company_snapshot=_generate_company_versions(rng),
        sector_feed=[sector_feed_row(4.5, None, "Energy", 9)]
        + [
            sector_feed_row(
                rng.randrange(9),
                ticker,
                rng.choice([None, *SECTORS[:2]]),
                rng.choice([0, 0, 6]),
            )
            for ticker in rng.choices([*TICKERS[:5], None], k=90)
        ],
    )
