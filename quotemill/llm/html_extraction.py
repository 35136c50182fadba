"""Extract the main text of web pages using a wrapper inferred from all pages of the same host.

Each task aligns its input pages into one partial wrapper per host. Only these partial wrappers are shuffled, and they
are merged in two stages to avoid skew, so even a host with a third of the crawl does not cause a straggler task.
"""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import rebatch_by_bytes
from quotemill.llm.articles import ArticleExtractor
from quotemill.llm.frames import left_join_lookup, text_or_empty
from quotemill.llm.markup import parse_page
from quotemill.llm.wrappers import Term, wrapper_from_json, build_page_wrapper

_WRAPPER_SCHEMA = "host string, wrapper string"
_HOSTS_PER_BATCH = 1_000
_MERGE_BUCKETS = 64


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = F.lower(
        F.regexp_extract(
            text_or_empty("url"), r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )
    return pages.select(
        "page_id", "url", host.alias("host"), text_or_empty("html").alias("html")
    )


def _wrappers_to_batches(
    wrappers: Iterable[tuple[str, Term]],
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(wrappers, _HOSTS_PER_BATCH):
        yield pa.record_batch(
            {
                "host": [host for host, _ in chunk],
                "wrapper": [term.to_json() for _, term in chunk],
            }
        )


def _align_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    wrappers: dict[str, Term] = {}
    for batch in rebatch_by_bytes(batches, "html"):
        for host, html in zip(
            batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True
        ):
            page_wrapper = build_page_wrapper(parse_page(html))
            if wrappers.setdefault(host, page_wrapper) is not page_wrapper:
                wrappers[host].absorb(page_wrapper)
        if len(wrappers) >= _HOSTS_PER_BATCH:
            yield from _wrappers_to_batches(wrappers.items())
            wrappers = {}
    yield from _wrappers_to_batches(wrappers.items())


def _align_wrappers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_wrappers(rows: Iterator[dict]) -> Term:
        wrapper = wrapper_from_json(next(rows)["wrapper"])
        for row in rows:
            wrapper.absorb(wrapper_from_json(row["wrapper"]))
        return wrapper

    partial_wrappers = (
        row
        for batch in rebatch_by_bytes(batches, "wrapper")
        for row in batch.to_pylist()
    )
    return _wrappers_to_batches(
        (host, merge_wrappers(rows))
        for host, rows in groupby(partial_wrappers, itemgetter("host"))
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` that matches all its pages, serialized as JSON for ``wrapper_from_json``."""
    wrappers = (
        _with_hosts(pages)
        .select("host", "html")
        .mapInArrow(_align_pages, _WRAPPER_SCHEMA)
    )
    for partition_keys in (
        ["host", F.pmod(F.xxhash64("wrapper"), F.lit(_MERGE_BUCKETS))],
        ["host"],
    ):
        wrappers = wrappers.repartition(*partition_keys).sortWithinPartitions(
            "host", "wrapper"
        )
        wrappers = wrappers.mapInArrow(_align_wrappers, _WRAPPER_SCHEMA)
    return wrappers


def _extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    extractors: dict[str, ArticleExtractor] = {}
    for batch in rebatch_by_bytes(batches, "html"):
        if len(extractors) >= _HOSTS_PER_BATCH:
            extractors = {}
        texts = []
        for host, wrapper, html in zip(
            batch["host"].to_pylist(), batch["wrapper"], batch["html"], strict=True
        ):
            if host not in extractors:
                extractors[host] = ArticleExtractor(wrapper_from_json(wrapper.as_py()))
            texts.append(extractors[host].read(parse_page(html.as_py())))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the article from each page (``page_id``, ``url``, ``html``) as ``page_id``, ``url`` and ``text``.

    Removes boilerplate repeated across the host's pages, link lists, content outside the element with most of the
    varying body text, and elements marked up as menus, headers, footers, adverts, forms or comments. The article's
    headline and text blocks are joined with single spaces.

    Null or empty pages and pages without an article produce an empty string. Pages without a URL count as one host.
    Duplicate rows are preserved, and the extracted text does not depend on how the input is partitioned.
    """
    pages_with_wrappers = left_join_lookup(
        _with_hosts(pages),
        infer_wrappers(pages),
        ["host"],
        spread_by=F.struct("page_id", "url"),
    )
    return pages_with_wrappers.mapInArrow(
        _extract,
        pages_with_wrappers.select(
            "page_id", "url", F.col("html").alias("text")
        ).schema,
    )
