"""Tests for feed health reports, using small load histories that can be verified by hand."""

from datetime import date, datetime

from quotemill.analytics.feed_health import (
    correction_ages,
    source_freshness,
    unresolved_failures,
)
from quotemill.operators.staging import clean_prices
from tests.rows import raw_row, table, values


def march_date(day):
    return date(2025, 3, day)


def loaded_row(ticker, day, load_day, **overrides):
    return raw_row(
        ticker,
        march_date(day),
        load_date=march_date(load_day),
        extracted_at=datetime(2025, 3, load_day),
        **overrides,
    )


def test_freshness_flags_weekdays_without_loads_and_ignores_future_dates():
    raw = table(
        "raw_prices",
        loaded_row("A", 5, 6),
        loaded_row("A", 4, 11),
        loaded_row("B", 31, 11),
        loaded_row("A", 11, 12),
    )
    assert values(
        source_freshness(clean_prices(raw), march_date(13)),
        "load_date",
        "status",
        "age_days",
    ) == [
        (march_date(6), "fresh", 1),
        (march_date(7), "missed", 2),
        (march_date(10), "missed", 5),
        (march_date(11), "stale", 6),
        (march_date(12), "fresh", 1),
    ]


def test_freshness_reports_missed_days_during_ongoing_outage():
    report = source_freshness(
        clean_prices(table("raw_prices", loaded_row("A", 5, 6))), as_of=march_date(11)
    )
    assert values(report, "load_date", "status") == [
        (march_date(6), "fresh"),
        (march_date(7), "missed"),
        (march_date(10), "missed"),
    ]


def test_correction_age_uses_extract_time_and_is_null_for_invalid_dates():
    late_correction = dict(close=11.0, load_date=date(2025, 6, 3))
    raw = table(
        "raw_prices",
        *[loaded_row(ticker, 3, 4) for ticker in ("LOADED_LATE", "UNTIMED")],
        raw_row(
            "LOADED_LATE",
            march_date(3),
            extracted_at=datetime(2025, 3, 5),
            **late_correction,
        ),
        raw_row("UNTIMED", march_date(3), extracted_at=None, **late_correction),
        raw_row("JUNK", date(1970, 1, 1)),
        raw_row(
            "JUNK",
            date(1970, 1, 1),
            extracted_at=datetime(2025, 3, 5),
            **late_correction,
        ),
    )
    assert values(correction_ages(clean_prices(raw))) == [
        (None, 1, None),
        (2, 1, 0.5),
        (92, 1, 1.0),
    ]


def test_correction_age_uses_first_arrival_and_ignores_adj_close_changes():
    raw = table(
        "raw_prices",
        *[loaded_row(ticker, 3, 4) for ticker in ("SOON", "LATE", "DIVIDEND")],
        *[loaded_row("SOON", 3, load_day, close=11.0) for load_day in (5, 20)],
        loaded_row("LATE", 3, 20, volume=None),
        loaded_row("DIVIDEND", 3, 20, adj_close=9.0),
    )
    assert values(correction_ages(clean_prices(raw))) == [(2, 1, 0.5), (17, 1, 1.0)]


def test_load_failure_is_resolved_only_by_same_or_later_file_version():
    def make_attempt(path, version, status):
        modified_at = datetime(2025, 3, version)
        return dict(
            source_file=path,
            modified_at=modified_at,
            loaded_at=modified_at,
            status=status,
        )

    loaded_versions = {"earlier": 1, "same": 2, "later": 3}
    attempts = [
        make_attempt(path, version, "LOADED")
        for path, version in loaded_versions.items()
    ]
    attempts += [
        make_attempt(path, 2, "LOAD_FAILED") for path in (*loaded_versions, "never")
    ]
    assert values(
        unresolved_failures(table("load_history", *attempts)), "source_file"
    ) == ["earlier", "never"]
