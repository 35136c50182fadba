"""Wrapper induction: infer union-free regular expressions over tags and text from the pages of one host.

As in RoadRunner (Crescenzi, Mecca and Merialdo, 2001), the first page is the initial wrapper, and each subsequent
token stream is aligned with it. A text mismatch creates a slot. A tag mismatch creates an optional term, or a
repeated group if the stream matches an earlier term again. Two wrappers can be merged with the same alignment, so
the pages of a large host can be partitioned across tasks.
"""

import json
import zlib
from dataclasses import dataclass, field, fields
from itertools import pairwise

from quotemill.llm.markup import TEXT, Node

SLOT = -1


@dataclass(slots=True)
class Term:
    """A wrapper tree node: either an element with its ordered child ``parts``, or a text node.

    ``grouped`` puts a term in the same repeated group as its previous sibling. ``literal`` is the checksum of the
    term's text, or ``SLOT`` if the text varies. ``seen`` counts occurrences and ``chars`` their total characters.
    """

    tag: str
    label: str
    is_chrome: bool
    literal: int
    chars: int
    seen: int = 1
    optional: bool = False
    repeated: bool = False
    grouped: bool = False
    parts: list["Term"] = field(default_factory=list)

    def part(self, label: str) -> "Term | None":
        return next((part for part in self.parts if part.label == label), None)

    def absorb(self, other: "Term") -> None:
        """Merge ``other`` into this term in place so that it matches both. ``other`` must not be reused."""
        if other.literal != self.literal:
            self.literal = SLOT
        self.seen += other.seen
        self.chars += other.chars
        self.optional |= other.optional
        self.repeated |= other.repeated
        if self.parts or other.parts:
            common_labels = {part.label for part in self.parts} & {
                part.label for part in other.parts
            }
            self._align(other.parts)
            for part in self.parts:
                part.optional |= part.label not in common_labels

    def _align(self, terms: list["Term"]) -> None:
        labels = [part.label for part in self.parts]
        cursor = -1
        for term in terms:
            continues_group = term.grouped
            if term.label in labels:
                index = labels.index(term.label)
                self.parts[index].absorb(term)
                self.parts[index].repeated |= index == cursor
            else:
                index = cursor + 1
                term.grouped = index < len(labels) and self.parts[index].grouped
                self.parts.insert(index, term)
                labels.insert(index, term.label)
            if index < cursor or continues_group:
                for part in self.parts[min(index, cursor) + 1 : max(index, cursor) + 1]:
                    part.grouped = True
            cursor = index

    def expression(self) -> str:
        """Render the term as a regex over tokens like ``<p>``, ``</p>`` and ``#text``. Constant text ends in ``=``."""
        if self.tag == TEXT:
            return self.label + "=" * (self.literal != SLOT)
        starts = [index for index, part in enumerate(self.parts) if not part.grouped]
        groups = [
            self.parts[start:stop]
            for start, stop in pairwise([*starts, len(self.parts)])
        ]
        return " ".join(
            [f"<{self.label}>", *map(_group_expression, groups), f"</{self.tag}>"]
        )

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda term: [
                getattr(term, term_field.name) for term_field in fields(term)
            ],
        )


def _group_expression(group: list[Term]) -> str:
    if len(group) > 1:
        members = " ".join(f"( {part.expression()} )?" for part in group)
        return f"( {members} )+"
    (term,) = group
    quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
    return f"( {term.expression()} ){quantifier}" if quantifier else term.expression()


def build_page_wrapper(node: Node) -> Term:
    """Build the wrapper for a single page, collapsing repeated nodes."""
    parts = [build_page_wrapper(child) for child in node.children]
    content = node.text or str([part.literal for part in parts if not part.is_chrome])
    term = Term(
        node.tag,
        node.label,
        node.is_chrome,
        zlib.crc32(content.encode()),
        len(node.text),
    )
    term._align(parts)
    return term


def wrapper_from_json(text: str) -> Term:
    def build_term(values: list) -> Term:
        return Term(*values[:-1], parts=[build_term(part) for part in values[-1]])

    return build_term(json.loads(text))
