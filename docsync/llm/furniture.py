"""Heuristic boilerplate detection based on HTML markup and structure."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from docsync.llm.dom import HEADING_TAGS, Node

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner"
    " breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie"
    " cookies copyright dialog discussion disqus foot footer gdpr header masthead menu menubar"
    " modal nav navbar navigation newsletter notice pager pagination popup promo related replies"
    " reply respond responses search share sharing side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget".split()
)
# Modifier classes such as `has-sidebar` or `tag-cookies` do not identify an element's role.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
ARTICLE_WORDS = frozenset("article entry post story".split())

BYLINE_CHARS = 50

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LANDMARK_TAGS = frozenset("main article h1 h2 h3 p".split())


def _is_marked_boilerplate(node: Node, in_article: bool) -> bool:
    """Return whether an element has boilerplate markers. Article and table headers are exempt."""
    markers = {node.tag} & BOILERPLATE_TAGS
    in_article = (
        in_article or node.tag in HEADING_TAGS or node.tag in ("th", "tr", "thead")
    )
    for attribute in (
        ("class", "role") if node.tag in HEADING_TAGS else ("class", "role", "id")
    ):
        for name in (node.attributes.get(attribute) or "").split():
            words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
            in_article = in_article or not words.isdisjoint(ARTICLE_WORDS)
            if words.isdisjoint(MODIFIER_WORDS):
                markers |= words & BOILERPLATE_WORDS
    return bool(markers - {"header"} if in_article else markers)


def is_marked_content(node: Node) -> bool:
    return node.tag in ("article", "main") or node.attributes.get("role") == "main"


def find_boilerplate(nodes: list[Node]) -> set[int]:
    """Return the indices of elements marked as boilerplate and of unmarked reader comments.

    A marked element is exempt if it wraps the whole page. Comments are detected as sibling
    containers after the first paragraph that share a class and each start with a short byline.
    """
    descendant_tags = [set() for _ in nodes]
    char_counts = [len(node.text.strip()) for node in nodes]
    first_block = [node.block for node in nodes]
    block_lengths = Counter()
    block_last_char = {}
    for index in range(len(nodes) - 1, 0, -1):
        if char_counts[index]:
            node = nodes[index]
            descendant_tags[node.parent] |= (
                descendant_tags[index] | {node.tag} & _LANDMARK_TAGS
            )
            char_counts[node.parent] += char_counts[index]
            first_block[node.parent] = first_block[index]
            if node.text:
                block_lengths[node.block] += char_counts[index]
                block_last_char.setdefault(node.block, node.text.rstrip()[-1])

    def is_page_wrapper(index: int) -> bool:
        tags = descendant_tags[index]
        text_ratio = char_counts[index] / max(char_counts[0], 1)
        if "main" in tags or {"article", "h1"} <= tags:
            return True
        is_candidate = nodes[index].tag in ("article", "div", "form") and "p" in tags
        return is_candidate and text_ratio > (0.5 if "h1" in tags else 0.99)

    def has_byline(index: int) -> bool:
        block = first_block[index]
        is_short = block_lengths[block] < min(BYLINE_CHARS, char_counts[index])
        return (
            is_short
            and block_last_char[block] not in ".!?"
            and descendant_tags[index] == {"p"}
        )

    boilerplate = set()
    comment_candidates = defaultdict(list)
    in_article, after_paragraph, index = [False] * len(nodes), False, 1
    while index < len(nodes):
        node = nodes[index]
        if (
            node.tag
            and _is_marked_boilerplate(node, in_article[node.parent])
            and not is_page_wrapper(index)
        ):
            boilerplate.add(index)
            index = node.end
            continue
        if after_paragraph and node.tag in ("article", "div") and has_byline(index):
            comment_candidates[node.parent, node.attributes.get("class")].append(index)
        in_article[index] = in_article[node.parent] or is_marked_content(node)
        after_paragraph = after_paragraph or node.tag == "p"
        # Skip code blocks, where classes such as `comment` are only for syntax highlighting.
        index = node.end if node.tag in ("pre", "code") else index + 1
    for (parent, _), siblings in comment_candidates.items():
        if len(siblings) > 1:
            has_other_text = (
                char_counts[parent] - sum(char_counts[i] for i in siblings)
                > BYLINE_CHARS
            )
            boilerplate.update(
                siblings
                if has_other_text or "h1" in descendant_tags[parent]
                else [parent]
            )
    return boilerplate
