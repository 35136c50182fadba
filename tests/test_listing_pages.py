"""Tests for parsing constituent lists from saved HTML pages. The inline pages are synthetic."""

from html.parser import HTMLParser
from itertools import pairwise
from operator import itemgetter

import pyarrow.parquet as pq

from quotemill.analytics.membership import membership_changes
from quotemill.queries.ingest import page_membership_changes, universe_from_pages
from quotemill.sources.listing_pages import get_page_statuses, extract_page_tickers
from tests.rows import RUN_TIMESTAMP, table, values

PLAIN = "<table><tr><th>Symbol</th></tr><tr><td>A</td></tr></table>"


def make_pages(*responses):
    rows = [
        dict(
            page_id=page_id,
            url="members",
            fetched_at=RUN_TIMESTAMP,
            http_status=status,
            html=html,
        )
        for page_id, (status, html) in enumerate(responses)
    ]
    return table("listing_pages", *rows)


class ReferenceTableParser(HTMLParser):
    """Independent reference parser that extracts each HTML table as rows of cell text."""

    def __init__(self, html):
        super().__init__()
        self.tables, self.in_cell = [], False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.tables[-1][-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag not in ("td", "th")

    def handle_data(self, data):
        if self.in_cell:
            self.tables[-1][-1][-1] += data


def test_extraction_strips_markup_and_whitespace_and_decodes_entities():
    html = f"""<!-- {PLAIN} --><script>show("{PLAIN}")</script>
        <TABLE title="a > b"><thead><TR><th>symbol</th><TH> <b>Sym&#x62;ol</b>&nbsp;</TH><th>Symbol</th></TR></thead>
        <tr><td>x</td><td><a href='?a>b'>brk&period;B</a>\n</td><td>y</td></tr>
        <tr><td>x</td><td>&nbsp;</td></tr> <tr><td>short</td></tr> <tr></tr>
        <tr><th>x</th><td>A&amp;lt;B &lt;i&gt;</td></tr> <tr><td></td><td>brk.B</td></tr></TABLE>{PLAIN}"""
    tickers = values(extract_page_tickers(make_pages((200, html))), "row_no", "ticker")
    assert tickers == [(1, "brk-B"), (5, "A&lt;B <i>"), (6, "brk-B")]


def test_unusable_pages_report_failure_status_and_yield_no_tickers():
    symbols_in_second_table = PLAIN.replace("Symbol", "Name") + PLAIN
    pages = make_pages(
        (399, PLAIN),
        (400, PLAIN),
        (200, None),
        (200, "<p>"),
        (200, symbols_in_second_table),
    )
    statuses = [
        status for _, status in values(get_page_statuses(pages), "page_id", "status")
    ]
    assert statuses == [
        "ok",
        "failed_fetch",
        "failed_fetch",
        "no_table",
        "no_symbol_column",
    ]
    assert values(extract_page_tickers(pages)) == [(0, 1, "A")]


def test_extraction_handles_missing_closing_tags():
    html = "<table><tr><th>Name<th>Symbol<tr><td>First<td>A<tr><td>Second</td><td>B"
    assert values(
        extract_page_tickers(make_pages((200, html))), "row_no", "ticker"
    ) == [(1, "A"), (2, "B")]


def test_large_page_is_parsed_without_truncation():
    rows = "".join(f"<tr><td>T{number}</td></tr>" for number in range(20_000))
    html = f"<table {'a=b ' * 20_000}><tr><th>Symbol</th></tr>{rows}</table>"
    assert values(extract_page_tickers(make_pages((200, html))), "row_no", "ticker")[
        -1
    ] == (20_000, "T19999")


def parsed_pages(data_dir):
    """Yield each page with its ``tickers`` keyed by row number, as extracted by the reference parser."""
    for page in pq.read_table(f"{data_dir}/listing_pages.parquet").to_pylist():
        tickers = {}
        for first_table in ReferenceTableParser(page["html"] or "").tables[:1]:
            header, *rows = [[cell.strip() for cell in row] for row in first_table]
            if page["http_status"] < 400 and "Symbol" in header:
                symbols = enumerate(
                    (row[header.index("Symbol")] for row in rows), start=1
                )
                tickers = {
                    row_no: symbol.replace(".", "-")
                    for row_no, symbol in symbols
                    if symbol
                }
        yield page | {"tickers": tickers}


def test_sample_page_tickers_match_reference_parser(spark, sample_dir, caplog):
    expected = [
        (page["page_id"], *member)
        for page in parsed_pages(sample_dir)
        for member in page["tickers"].items()
    ]
    assert values(universe_from_pages(spark, sample_dir)) == sorted(expected)
    assert "failed_fetch" in caplog.text


def test_membership_changes_match_diff_of_consecutive_pages(
    spark, sample_dir, as_if_large
):
    usable_pages = [page for page in parsed_pages(sample_dir) if page["tickers"]]
    expected = []
    for previous_page, page in pairwise(
        sorted(usable_pages, key=itemgetter("url", "fetched_at", "page_id"))
    ):
        if previous_page["url"] == page["url"]:
            previous, current = set(previous_page["tickers"].values()), set(
                page["tickers"].values()
            )
            expected += [
                (page["page_id"], ticker, "joined" if ticker in current else "left")
                for ticker in previous ^ current
            ]
    assert expected
    assert values(
        page_membership_changes(spark, sample_dir), "page_id", "ticker", "change"
    ) == sorted(expected)


def test_membership_changes_ignore_unusable_pages_and_duplicate_symbols():
    duplicate_html = PLAIN.replace(
        "<tr><td>A</td></tr>", "<tr><td>B.X</td></tr><tr><td>B-X</td></tr>"
    )
    pages = make_pages(
        (200, PLAIN),
        (500, None),
        (200, PLAIN),
        (200, "<p>"),
        (200, duplicate_html),
        (200, duplicate_html),
    )
    changes = values(membership_changes(pages), "page_id", "ticker", "change")
    assert changes == [(4, "A", "left"), (4, "B-X", "joined")]
