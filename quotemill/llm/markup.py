"""Parse possibly malformed HTML into a tree of block elements and text runs."""

import html
import re
from dataclasses import dataclass, field

TEXT = "#text"
# Labels for text runs that are mostly link text (LINKS) or have several links and no unlinked words (MENU).
LINKS = "#links"
MENU = "#menu"

# Inline elements, plus document-level elements that carry no layout information.
INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby s
    samp small source span strike strong sub sup time tt u var wbr html head body meta link base""".split()
)
VOID_TAGS = frozenset("area col embed hr input param track".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that serve only as layout containers.
LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript select svg template video".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Prefixes and suffixes that may be attached to a boilerplate keyword without a separator.
BOILERPLATE_PREFIXES = "bottom global left main page right site sub top user".split()
BOILERPLATE_SUFFIXES = "area bar block box bygoogle container links list section slot unit wrap wrapper".split()
# Leading captions that identify a container as boilerplate.
BOILERPLATE_CAPTIONS = (
    "advertisement",
    "sponsored",
    "sponsored content",
    "sponsored links",
    "comment",
    "comments",
    "reader comments",
    "replies",
    "leave a comment",
    "leave a reply",
    "related articles",
    "related posts",
    "related stories",
    "you may also like",
    "most read",
    "share this",
)
# As in browsers, elements nested beyond the limit are flattened into siblings.
MAX_DEPTH = 96

_CONTAINER_TAGS = LAYOUT_TAGS - {"article", "main"}
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}, "option": {"option"}}
_LIST_TAGS = frozenset("dl menu ol select table ul".split())
# Inline elements that are often used to hide or mark a span of text.
_MARKER_TAGS = frozenset("ins small span".split())
_IN_PARAGRAPH_TAGS = _MARKER_TAGS | frozenset("button noscript select svg".split())
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/)?(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?][^>]*>?
      | (?P<text>.[^<]*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+(?![a-z]*\d+[a-z])|[A-Z]+")
# Classes that describe an element's state or topic rather than its role in the page.
_MODIFIER = re.compile(
    r"(?:has|is|no|with|without|category|tag)[-_].*|odd|even|alt|first|last|active|current"
)
_BOILERPLATE_NAME = re.compile(
    f"(?:{'|'.join(BOILERPLATE_PREFIXES)})?(?:{'|'.join(sorted(BOILERPLATE_WORDS))})(?:{'|'.join(BOILERPLATE_SUFFIXES)})?"
)
_CAPTION = re.compile(
    rf"[\W\d]{{0,12}}(?:{'|'.join(BOILERPLATE_CAPTIONS)})[\W\d]{{0,12}}", re.IGNORECASE
)
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\Z""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Node:
    """An element or text run. Nodes with the same structural role on different pages share a ``label``."""

    tag: str
    label: str
    is_chrome: bool = False
    text: str = ""
    children: list["Node"] = field(default_factory=list)


def _build_element(tag: str, attributes: str) -> Node:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    classes = " ".join(
        name for name in attrs.get("class", "").split() if not _MODIFIER.fullmatch(name)
    )
    label_parts = _SERIAL_NUMBER.sub(
        "", classes or re.sub(r"\d", "", attrs.get("id", ""))
    ).split()
    hints = _NAME_PART.findall(
        " ".join([classes, attrs.get("id", ""), attrs.get("role", "")])
    )
    has_boilerplate_hint = attrs.get("role") == "search" or any(
        _BOILERPLATE_NAME.fullmatch(hint.lower()) for hint in hints
    )
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _INVISIBLE.search(attrs.get("style", ""))
    )
    is_boilerplate = tag in BOILERPLATE_TAGS or has_boilerplate_hint or bool(is_hidden)
    return Node(
        tag,
        ".".join([tag, *sorted(label_parts)]) + "!" * is_boilerplate,
        is_boilerplate,
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("page", "page")]
        self._run: list[str] = []
        self._linked = 0
        self._links = 0
        self._has_plain_words = False
        self._link_depth = 0

    def add_text(self, text: str) -> None:
        self._run.append(html.unescape(text))
        if self._link_depth:
            self._linked += len(self._run[-1].strip())
        elif not self._has_plain_words:
            self._has_plain_words = any(map(str.isalnum, self._run[-1]))

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            is_menu = self._links > 1 and not self._has_plain_words
            label = MENU if is_menu else LINKS if 2 * self._linked > len(text) else TEXT
            self.open[-1].children.append(Node(TEXT, label, text=text))
        self._run, self._linked, self._links, self._has_plain_words = [], 0, 0, False

    def _close_from(self, depth: int) -> None:
        del self.open[depth:]
        if self._link_depth > depth:
            self._link_depth = 0

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: a block closes an open paragraph, and an item or cell closes its previous sibling."""
        if self.open[-1].tag == "p" or self.open[-1].tag in HEADINGS:
            self._close_from(len(self.open) - 1)
        for depth in range(len(self.open) - 1, 0, -1):
            if tag not in _IMPLICITLY_CLOSED_BY or self.open[depth].tag in _LIST_TAGS:
                break
            if self.open[depth].tag in _IMPLICITLY_CLOSED_BY[tag]:
                self._close_from(depth)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            return self.add_text(" ")
        if tag == "a":
            self._link_depth = len(self.open) if "href" in attributes.lower() else 0
            self._links += self._link_depth > 0
        if tag in INLINE_TAGS and tag not in _MARKER_TAGS:
            return
        node = _build_element(tag, attributes)
        if tag in _MARKER_TAGS and not node.is_chrome and self.open[-1].tag != tag:
            return
        self.end_run()
        if tag not in _IN_PARAGRAPH_TAGS:
            self._close_implied(tag)
        if tag not in VOID_TAGS and not _SELF_CLOSED.search(attributes):
            self._close_from(MAX_DEPTH)
            self.open[-1].children.append(node)
            self.open.append(node)

    def end(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        depth = next(
            (
                depth
                for depth in range(len(self.open) - 1, 0, -1)
                if self.open[depth].tag == tag
            ),
            None,
        )
        if depth or tag not in INLINE_TAGS:
            self.end_run()
        if depth:
            self._close_from(depth)


def _mark_captioned_boilerplate(node: Node) -> bool:
    """Flag containers that start with a caption like "Advertisement". Return whether ``node`` contains a headline."""
    has_headline = any(
        [_mark_captioned_boilerplate(child) for child in node.children]
    ) or node.tag in ("h1", "main")
    if (
        node.tag in ("div", "section")
        and node.children
        and not (has_headline or node.is_chrome)
    ):
        first_child = node.children[0]
        caption = (
            first_child.children[0]
            if len(first_child.children) == 1 and first_child.tag in HEADINGS
            else first_child
        )
        if _CAPTION.fullmatch(caption.text):
            node.is_chrome, node.label = True, f"{node.label}!"
    return has_headline


def _label_unnamed_containers(node: Node) -> str:
    """Disambiguate unnamed containers by the label of their leading content. Return the leading label of ``node``."""
    leading_labels = [_label_unnamed_containers(child) for child in node.children]
    if leading_labels and node.label in _CONTAINER_TAGS:
        node.label += f">{leading_labels[0]}"
        return leading_labels[0]
    return node.label


def parse_page(source: str) -> Node:
    """Parse HTML into a node tree, dropping scripts, styles, comments and inline markup.

    In each text run, character references are decoded and whitespace is collapsed to single spaces.
    """
    builder = _TreeBuilder()
    for _, is_end_tag, tag, attributes, text in _TOKEN.findall(source):
        if text:
            builder.add_text(text)
        elif is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.end_run()
    _mark_captioned_boilerplate(builder.open[0])
    _label_unnamed_containers(builder.open[0])
    return builder.open[0]
