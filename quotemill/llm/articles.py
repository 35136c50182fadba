"""Identify the article slots in a host's wrapper and extract their text from a page."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import takewhile

from quotemill.llm.markup import HEADINGS, LAYOUT_TAGS, LINKS, MENU, TEXT, Node
from quotemill.llm.wrappers import SLOT, Term

# Constant content inside a varying parent is template boilerplate if it meets both this page count and page share.
MIN_TEMPLATE_PAGES = 3
MIN_TEMPLATE_SHARE = 0.2

# How much more likely an element is to be the article if it is, or contains, one of these tags.
_LANDMARK_ODDS = {"h2": 2, "h1": 4, "main": 8, "article": 8}
_RECORDS_PER_LIST = 1.5


@dataclass
class _Region:
    """A wrapper term scored as potential article content.

    ``prose`` is the average body text length per occurrence. A list of records, such as comments, counts as one record.
    """

    term: Term
    parts: dict[str, "_Region"]
    prose: float
    landmarks: frozenset[str]
    is_wanted: bool = True

    @property
    def weight(self) -> float:
        return (
            self.prose * sum(_LANDMARK_ODDS[tag] for tag in self.landmarks)
            if self.landmarks
            else self.prose
        )


def _count_text_chars(term: Term) -> int:
    return term.chars * (term.label == TEXT) + sum(map(_count_text_chars, term.parts))


def _is_header(term: Term) -> bool:
    return "header" in term.label.partition(">")[0].lower()


class ArticleExtractor:
    """Extracts the main text from the pages that a wrapper was inferred from."""

    def __init__(self, wrapper: Term) -> None:
        self._template_from = max(MIN_TEMPLATE_PAGES, MIN_TEMPLATE_SHARE * wrapper.seen)
        self._host_prose = self._varying_prose(wrapper)
        self._page = self._judge(wrapper, wrapper)

    def _varying_prose(self, term: Term) -> int:
        is_varying = term.label == TEXT and (
            term.literal == SLOT or term.seen < self._template_from
        )
        return term.chars * is_varying + sum(map(self._varying_prose, term.parts))

    def _judge(self, term: Term, parent: Term) -> _Region:
        is_template = (
            term.literal != SLOT == parent.literal and term.seen >= self._template_from
        )
        if term.tag == TEXT:
            is_menu = term.label == MENU or (
                term.label == LINKS and parent.tag != "p" and parent.tag not in HEADINGS
            )
            return _Region(
                term,
                {},
                _count_text_chars(term) / term.seen,
                frozenset(),
                not (is_menu or is_template),
            )

        parts = {part.label: self._judge(part, term) for part in term.parts}
        content_parts = [
            part for part in parts.values() if part.is_wanted and part.prose
        ]
        prose_chars = 0.0
        landmarks = {term.tag} & _LANDMARK_ODDS.keys()
        for part in content_parts:
            avg_occurrences = part.term.seen / term.seen
            is_record = avg_occurrences > _RECORDS_PER_LIST and any(
                child.tag != TEXT for child in part.term.parts
            )
            prose_chars += part.prose * (1 if is_record else avg_occurrences)
            landmarks |= set() if is_record else part.landmarks
        if is_template and "article" not in landmarks:
            return _Region(term, parts, 0, frozenset(), is_wanted=term.tag == "h1")
        # A form or a "sidebar layout" element may wrap the entire page.
        may_wrap_page = term.tag == "form" or not landmarks.isdisjoint({"h1", "main"})
        is_wanted = not term.is_chrome or (
            may_wrap_page and self._is_frame(term, content_parts)
        )
        return _Region(term, parts, prose_chars, frozenset(landmarks), is_wanted)

    def _is_frame(self, term: Term, content_parts: list[_Region]) -> bool:
        """Return whether an element contains most of the host's varying text or, if none varies, an article."""
        if self._host_prose:
            return 2 * self._varying_prose(term) > self._host_prose
        return any(
            part.landmarks and part.term.tag in LAYOUT_TAGS and len(part.parts) > 1
            for part in content_parts
        )

    def read(self, page: Node) -> str:
        """Descend to the element containing most of the varying body text and join its content slots.

        If that element has no headline, prepend the last one encountered during the descent.
        """
        region, nodes, headlines = self._page, page.children, []
        while region.term.tag != "article" and (
            child_region := _find_dominant_child(region, nodes)
        ):
            label = child_region.term.label
            if "h1" not in child_region.landmarks:
                if any(
                    node.tag == "h1" and region.parts[node.label].prose
                    for node in nodes
                ):
                    nodes = [
                        node
                        for node in nodes
                        if node.tag not in LAYOUT_TAGS or node.label == label
                    ]
                    break
                headlines += _extract_headlines(
                    region,
                    takewhile(lambda node: node.label != label, nodes),
                    {"h1", "h2"},
                )
            nodes = [
                child
                for node in nodes
                if node.label == label
                for child in node.children
            ]
            region = child_region
        inset_labels = _find_inset_labels(region)
        body = _extract_texts(
            region,
            [node for node in nodes if node.label not in inset_labels],
            region is not self._page,
        )
        has_headline = any(_extract_headlines(region, nodes, {"h1"})) or any(
            _extract_headlines(region, nodes[:1], {"h2"})
        )
        return " ".join([*([] if has_headline else headlines[-1:]), *body])


def _find_dominant_child(region: _Region, nodes: list[Node]) -> _Region | None:
    page_parts = [
        region.parts[label] for label in sorted({node.label for node in nodes})
    ]
    content_parts = [part for part in page_parts if part.is_wanted]
    containers = [part for part in content_parts if part.term.tag in LAYOUT_TAGS]
    best = max(containers, key=lambda part: part.weight, default=None)
    # Repeated containers are sections of the article, so do not descend into them.
    if best is None or (
        best.term.tag != "article"
        and best.term.seen > _RECORDS_PER_LIST * region.term.seen
    ):
        return None
    non_layout_chars = sum(
        part.prose * part.term.seen
        for part in content_parts
        if part.term.tag not in LAYOUT_TAGS
    )
    return best if best.weight > non_layout_chars / region.term.seen else None


def _find_repeated_records(container: _Region) -> Iterator[_Region]:
    """Yield repeated nested containers, such as comments and teasers. Those with a main heading count as sections."""
    for part in container.parts.values():
        if (
            part.term.tag in ("div", "article")
            and part.prose
            and part.landmarks <= {"article"}
        ):
            yield from [part] if part.term.repeated else _find_repeated_records(part)


def _find_inset_labels(article: _Region) -> set[str]:
    """Return the labels of non-article containers between or after an article's own paragraphs.

    These are lists of short records and containers with a little non-paragraph text, such as bylines.
    """
    paragraphs = [
        part
        for part in article.parts.values()
        if part.term.tag == "p" and part.is_wanted
    ]
    body_chars = (
        sum(part.prose * part.term.seen for part in paragraphs if part.term.repeated)
        / article.term.seen
    )

    def is_inset(region: _Region) -> bool:
        if all(part.tag == TEXT for part in region.term.parts):
            return 2 * region.prose * region.term.seen / article.term.seen < body_chars
        return "h1" not in region.landmarks and any(
            2 * record.prose < body_chars for record in _find_repeated_records(region)
        )

    return {
        label
        for label, part in article.parts.items()
        if part.term.tag in ("div", "section") and is_inset(part)
    }


def _extract_headlines(
    region: _Region, nodes: Iterable[Node], tags: set[str]
) -> Iterator[str]:
    """Yield page-specific headings matching ``tags``, plus any page-specific ``h1`` in a container or header."""
    for node in nodes:
        part = region.parts[node.label]
        if part.term.literal == SLOT and (part.is_wanted or _is_header(part.term)):
            if node.tag in tags:
                yield from filter(
                    None, [" ".join(_extract_texts(part, node.children, False))]
                )
            elif node.tag in LAYOUT_TAGS or node.tag == "header":
                yield from _extract_headlines(part, node.children, {"h1"})


def _extract_texts(
    region: _Region, nodes: list[Node], include_headline: bool
) -> Iterator[str]:
    for node in nodes:
        part = region.parts[node.label]
        if not part.is_wanted:
            if include_headline and _is_header(part.term):
                yield from _extract_texts(
                    part,
                    [child for child in node.children if "h1" in (node.tag, child.tag)],
                    False,
                )
        elif node.text:
            yield node.text
        else:
            yield from _extract_texts(part, node.children, include_headline)
