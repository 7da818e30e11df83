"""Parse HTML into a flat list of elements and visible text nodes in document order."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags grouped by category.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template"
    " textarea title video".split()
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags). An element stays open if
# a scope boundary was opened after it.
_IMPLIED_END_TAGS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+\d{8,};?|(?<=&#)0{8,}")


@dataclass(slots=True)
class Node:
    """An element, or a text node with an empty tag. Text nodes in one `block` render inline.

    `parent` is an index into the node list. Descendants follow the node up to `end` (exclusive).
    """

    tag: str
    parent: int
    end: int
    attributes: dict[str, str | None] = field(default_factory=dict)
    text: str = ""
    block: int = 0


class _TreeBuilder(HTMLParser):
    """A non-recursive parser that repairs each unclosed or unmatched tag in constant time."""

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", 0, 1)]
        self._path, self._block = [0], 0
        self._open: dict[str, list[int]] = defaultdict(list)
        self._hidden: list[int] = []

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        return max((self._open[tag][-1] for tag in tags if self._open[tag]), default=0)

    def close_from(self, index: int) -> None:
        while index and self._path[-1] >= index:
            node = self.nodes[self._path.pop()]
            node.end = len(self.nodes)
            self._open[node.tag].pop()
        while index and self._hidden and self._hidden[-1] >= index:
            self._hidden.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            paragraph_index = self._innermost(("p",))
            if tag != "br" and paragraph_index >= max(self._hidden[-1:], default=0):
                self.close_from(paragraph_index)
            self._block += not self._hidden
        if tag in _IMPLIED_END_TAGS:
            close_index, scope_index = map(self._innermost, _IMPLIED_END_TAGS[tag])
            self.close_from(close_index if close_index > scope_index else 0)
        index, attributes = len(self.nodes), dict(attrs)
        self.nodes.append(Node(tag, self._path[-1], index + 1, attributes))
        if tag not in VOID_TAGS:
            self._path.append(index)
            self._open[tag].append(index)
            style = attributes.get("style") or ""
            if (
                tag in INVISIBLE_TAGS
                or "hidden" in attributes
                or _HIDDEN_STYLE_PATTERN.search(style)
            ):
                self._hidden.append(index)

    def handle_endtag(self, tag: str) -> None:
        index = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        is_hidden = bool(self._hidden) and self._hidden[0] <= index
        # An inline element's end tag does not close a block that was opened inside it.
        if (
            tag in BLOCK_TAGS
            or tag == "a"
            or is_hidden
            or self.nodes[self._path[-1]].tag not in BLOCK_TAGS
        ):
            self.close_from(index)
        self._block += tag in BLOCK_TAGS and not self._hidden

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self.nodes.append(
                Node("", self._path[-1], len(self.nodes) + 1, {}, data, self._block)
            )

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip `<![...]>` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> list[Node]:
    """Parse HTML and return the body node followed by its descendants in pre-order.

    Character references are decoded. Comments, scripts, styles and hidden elements produce no text
    nodes, nor does a tag or comment truncated at the end of the input.
    """
    builder = _TreeBuilder()
    page = _OVERLONG_CHARREF_PATTERN.sub(lambda m: "0" if m[0][0] == "0" else "�", html)
    builder.feed(page.removeprefix("﻿") + "\n")
    builder.close_from(1)
    builder.nodes[0].end = len(builder.nodes)
    return builder.nodes
