"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's *density* is its characters per tag, weighted to penalize link-heavy content. Its *density
sum* is the total density of its children, and peaks where many dense blocks are siblings. The
threshold is the minimum density on the path from the body to that peak node. Under each node that
meets the threshold, the subtree with the highest density sum is treated as content.

Boilerplate elements (navigation, ads, comments, etc.) are treated as empty. Density sums are
boosted inside `article` and `main` elements, or around the page title if there are none.
"""

from __future__ import annotations

import math
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from docsync.llm.batches import Columns, add_columns
from docsync.llm.dom import BLOCK_TAGS, HEADING_TAGS, Node, parse
from docsync.llm.furniture import is_marked_content, find_boilerplate

MIN_SHARE_OF_BEST = 0.5
MENU_LINK_SHARE = 0.75
MENU_LABEL_CHARS = 40
LEAD_CHARS = 400
CONTENT_MARKUP_BONUS = 8.0

_PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre"}
_CONTAINER_TAGS = BLOCK_TAGS - _PARAGRAPH_TAGS
_REGION_TAGS = frozenset("article body center div main td".split())


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted by the log ratio of all text and tags to link ones."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_penalty = (
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars
    )
    text_to_link_ratio = chars / max(link_chars, 1) * tags / max(links, 1)
    return (
        chars
        / tags
        * math.log1p(text_to_link_ratio)
        / math.log(math.log(link_penalty + math.e))
    )


class DensityTree:
    """Text statistics, `density` and `density_sum` for every DOM node of a page."""

    def __init__(self, nodes: list[Node]):
        self.nodes = nodes
        self.children: list[list[int]] = [[] for _ in nodes]
        self._shown, self._declared, in_link = self._without_furniture()
        chars, tags, link_chars, links, max_non_link_chars = (
            [0] * len(nodes) for _ in range(5)
        )
        for index in reversed(self._shown[1:]):
            node = nodes[index]
            if node.text:
                chars[index] = len(node.text.strip())
                link_chars[index] = chars[index] * in_link[index]
                max_non_link_chars[index] = chars[index] - link_chars[index]
            max_non_link_chars[node.parent] = max(
                max_non_link_chars[node.parent], max_non_link_chars[index]
            )
            chars[node.parent] += chars[index]
            link_chars[node.parent] += link_chars[index]
            links[node.parent] += links[index] + (node.tag == "a")
            tags[node.parent] += tags[index] + (
                node.tag == "a" or node.tag in BLOCK_TAGS
            )
        self._chars = chars
        self._menus = {
            i
            for i in self._shown
            if links[i] > 1
            and nodes[i].tag in BLOCK_TAGS
            and max_non_link_chars[i] < MENU_LABEL_CHARS
            if link_chars[i] >= MENU_LINK_SHARE * chars[i]
        }
        # The first `h1` may be the site name. If there are more than two, they are section headings.
        titles = [
            i for i in self._shown if nodes[i].tag == "h1" and max_non_link_chars[i]
        ]
        self._title = titles[-1] if 0 < len(titles) <= 2 else 0
        if not any(self._declared):
            self._declare_around_title()
        self._has_blocks = [
            tag_count > link_count
            for tag_count, link_count in zip(tags, links, strict=True)
        ]

        link_ratio = max(link_chars[0], 1) / max(chars[0], 1)
        self.density = [0.0] * len(nodes)
        self.density_sum = [0.0] * len(nodes)
        for i in self._shown:
            self.density[i] = composite_density(
                chars[i], tags[i], link_chars[i], links[i], link_ratio
            )
            self.density_sum[nodes[i].parent] += self.density[i] if i else 0

    def _without_furniture(self) -> tuple[list[int], list[int], list[bool]]:
        """Return non-boilerplate nodes, their enclosing `article` or `main`, and in-link flags."""
        nodes = self.nodes
        boilerplate = find_boilerplate(self.nodes)
        retained = [0]
        content_roots = [0] * len(nodes)
        in_link = [False] * len(nodes)
        index = 1
        while index < len(nodes):
            node = nodes[index]
            if index in boilerplate:
                index = node.end
                continue
            content_roots[index] = (
                index if is_marked_content(node) else content_roots[node.parent]
            )
            in_link[index] = (
                in_link[node.parent] or node.tag == "a" and "href" in node.attributes
            )
            self.children[node.parent].append(index)
            retained.append(index)
            index += 1
        return retained, content_roots, in_link

    def _declare_around_title(self) -> None:
        """Mark as content the smallest region with the title and at least `LEAD_CHARS` more text."""
        region = self._title
        min_chars = self._chars[self._title] + LEAD_CHARS
        while region and (
            self._chars[region] < min_chars or self._is_running_text(region)
        ):
            region = self.nodes[region].parent
        for index in range(region, self.nodes[region].end):
            self._declared[index] = region

    def _best_below(self) -> list[int]:
        """Return the highest-scoring container in each node's subtree; ties go to the outermost."""
        scores = [
            total
            * (CONTENT_MARKUP_BONUS if content_root else 1)
            * (has_blocks and node.tag in _CONTAINER_TAGS)
            for node, total, content_root, has_blocks in zip(
                self.nodes,
                self.density_sum,
                self._declared,
                self._has_blocks,
                strict=True,
            )
        ]
        # Score the body using only the paragraphs that are its direct children.
        scores[0] = sum(
            self.density[i] for i in self.children[0] if self._is_running_text(i)
        )
        best = list(range(len(self.nodes)))
        for index in reversed(self._shown[1:]):
            parent = self.nodes[index].parent
            if (scores[best[index]], -best[index]) > (
                scores[best[parent]],
                -best[parent],
            ):
                best[parent] = best[index]
        return best

    def _is_running_text(self, index: int) -> bool:
        return self.nodes[index].tag not in _REGION_TAGS

    def _widened(self, index: int) -> int:
        """Expand a list, a section or the text under a heading to its enclosing content node."""
        nodes = self.nodes
        content_root = self._declared[index]
        if nodes[content_root].tag == "article":
            return content_root
        while index != content_root and (parent := nodes[index].parent):
            siblings = [
                i for i in self.children[parent] if self._chars[i] and i != index
            ]
            has_lead = any(
                nodes[i].tag in _PARAGRAPH_TAGS and i < index for i in siblings
            )
            if siblings and not has_lead and not self._is_running_text(index):
                break
            index = parent
        return index

    def content(self) -> set[int]:
        """Return the roots of the subtrees that contain the main text."""
        best_in_subtree = self._best_below()
        best = best_in_subtree[0]
        path = [best]
        while path[-1]:
            path.append(self.nodes[path[-1]].parent)
        threshold = min(self.density[index] for index in path)
        min_density_sum = MIN_SHARE_OF_BEST * self.density_sum[best]

        main_root = self._widened(best)
        selected = (
            {main_root}
            if main_root
            else set(filter(self._is_running_text, self.children[0]))
        )
        queue = list(self.children[self._declared[best]])
        for index in queue:
            if self.density[index] >= threshold:
                queue += self.children[index]
                if self.density_sum[best_in_subtree[index]] >= min_density_sum:
                    selected.add(best_in_subtree[index])
        if (
            self._title
            and self._title < main_root
            and self.nodes[main_root].tag != "article"
        ):
            selected.add(self._title)
        if css_class := self.nodes[main_root].attributes.get("class"):
            siblings = self.children[self.nodes[main_root].parent]
            selected.update(
                i
                for i in siblings
                if self.nodes[i].attributes.get("class") == css_class
            )
        dense_roots = {i for i in self.children[0] if self.density[i] >= threshold}
        return selected if any(self._chars[i] for i in selected) else dense_roots or {0}

    def texts(self, roots: set[int]) -> list[Node]:
        """Return the text nodes under `roots` in document order, excluding link menus."""
        included = roots & {0}
        for index in self._shown[1:]:
            if (
                index in roots or self.nodes[index].parent in included
            ) and index not in self._menus:
                included.add(index)
        return [
            self.nodes[index] for index in sorted(included) if self.nodes[index].text
        ]


def extract_page_text(html: str) -> str:
    """Return a page's content blocks in document order, one per line, with whitespace collapsed."""
    tree = DensityTree(parse(html))
    blocks = groupby(tree.texts(tree.content()), key=lambda node: node.block)
    lines = (
        " ".join("".join(node.text for node in block).split()) for _, block in blocks
    )
    return "\n".join(filter(None, lines))


def _extract(pages: pa.Array) -> Columns:
    texts = [extract_page_text(html) for html in pages.to_pylist()]
    return {"text": texts, "n_chars": [len(text) for text in texts]}


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add or replace `text` (each page's main content) and `n_chars` (its length in code points).

    Requires no shuffle. Null, empty and boilerplate-only pages produce empty text. Malformed HTML
    is repaired, and there is no limit on page length or nesting depth. Ties on density sum go to
    the first subtree. Rows are processed independently, so duplicate rows get the same text and
    nulls in other columns have no effect. Empty input returns an empty DataFrame.
    """
    return add_columns(pages, html_col, _extract, "text string, n_chars long")
