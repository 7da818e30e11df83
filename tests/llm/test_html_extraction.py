"""Tests for main text extraction from handwritten HTML layouts and generated pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docsync.llm import queries
from docsync.llm.corpus import read_table
from docsync.llm.html_extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from docsync.session import create_small_df
from tests.llm.support import make_text, add_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_rows

BLOCKS = ["A title", make_text(1, 70), "Short.", make_text(2, 50), make_text(3, 90)]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{make_text(n, 3)}</a>" for n in range(9))
    + "</ul>"
)


def each(tag: str, texts: list[str]) -> str:
    return "".join(f"<{tag}>{text}</{tag.split()[0]}>\n" for text in texts)


BODY = each("p", BLOCKS[1:])
COMMENTS = each("div", [f"<b>Reader</b><p>{make_text(n, 120)}</p>" for n in range(6)])

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}"
    f"</header>{BODY}<footer>Filed</footer></article><section id=comments>{COMMENTS}</section>"
    f"</main><aside><p>{make_text(9, 400)}</p></aside><form><label>Mail</label></form>",
    "named": f"<div class='page has-sidebar'><div class=topMenu>{LINKS}</div><div class=post>"
    f"{TITLE}<div class=ad-slot>{make_text(8, 30)}</div>{BODY}</div><div id=sidebar><p>{make_text(9, 300)}"
    f"</div><div class=comment-list>{COMMENTS}</div></div><p class=cookie-notice>{make_text(7, 40)}",
    "unnamed": f"<div>{LINKS}</div><div>{make_text(8, 12)}</div><div><div>{TITLE}{BODY}</div><div>"
    f"<h3>More</h3>{LINKS}<p>{make_text(9, 20)}</p></div></div><div><p>{make_text(7, 15)}</p></div>",
    "unnamed comments": f"<div><div>{TITLE}{BODY}<div><h3>Voices</h3>{COMMENTS}</div></div></div>",
    "long legal text": f"<div>{TITLE}{BODY}</div><div>{each('p', [make_text(7, 200)] * 3)}</div>",
    "framed": f"<div class=sidebar-left><div>{LINKS}</div><div>{TITLE}{BODY}</div></div>",
    "mostly links": f"<div>{TITLE}{BODY}{LINKS * 40}</div>",
    "interrupted": f"<div class=part>{each('p', BLOCKS[:2])}</div><div>Buy now</div>"
    f"<div class=part><p>Short.</div><div class=part>{each('p', BLOCKS[3:])}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>{make_text(7, 10)}</table>",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>Imprint</div>",
    "divisions": f"<div>{LINKS}</div><div>{TITLE}<div>{each('div', BLOCKS[1:])}</div></div>",
    "sections": f"<div>{LINKS}</div><div>{TITLE}<section>{each('p', BLOCKS[1:3])}</section>"
    f"<ul>{each('li', BLOCKS[3:])}</ul>{LINKS}</div>",
    "flat": f"{LINKS}{TITLE}{BODY}<div><a href=/>Up</a></div>",
    "one form": f"<form><div>{LINKS}</div><div>{TITLE}{BODY}</div><button>Go</button></form>",
    "unclosed": f"<div>{LINKS}</div><div>{TITLE}</span></i><p><b>{'<p><i>'.join(BLOCKS[1:])}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        "<head><title>Tab</title><style>p{}</style><script>t='</p><p>x'</script></head>"
    )
    page = f"<!DOCTYPE html><html>{head}<body><!-- <p>no</p> -->{LAYOUTS[layout]}"
    assert extract_page_text(page) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a &amp;amp;\n\t b&#233;&#x41; <b>c</b><i>d</i> &lt;e&gt; </p>",
            "a &amp; béA cd <e>",
        ),
        ("<p>See <a href=x>this</a>, <span hidden>not</span>too", "See this, too"),
        ("<p>a <noscript><div>Turn it on</div></noscript>b", "a b"),
        (
            "<h2 class=header>Code</h2><pre>x <i class=comment># why</i></pre>",
            "Code\nx # why",
        ),
        ("plain & simple < text AT&T", "plain & simple < text AT&T"),
        ("<p>a<![odd[ b ]]>c&#" + "9" * 5000 + ";<p>cut <a href='", "ac\ufffd\ncut"),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(8),
)
def test_handles_small_and_malformed_pages(page, text):
    assert extract_page_text(page) == text


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <!-- --> & &# ; ' p a li td svg article h1 x".split()
        )
    )
)
def test_handles_arbitrary_markup(parts):
    assert all(
        line == line.strip() for line in extract_page_text("".join(parts)).split("\n")
    )


def test_density_is_characters_per_tag_adjusted_for_links():
    log_base = math.log(100 / 80 * 20 + 0.1 * 100 + math.e)
    assert composite_density(100, 4, 20, 2, 0.1) == pytest.approx(
        25 * math.log(1 + 5 * 2, log_base)
    )
    assert composite_density(100, 4, 0, 0, 0.1) > 10 * composite_density(
        100, 4, 100, 4, 0.1
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    lines = [make_text(n, 100) for n in range(3000)]
    rows = [
        (1, None),
        (2, ""),
        (3, "<p>🎬"),
        (3, "<p>🎬"),
        (None, f"<div>{each('p', lines)}"),
    ]
    pages = add_conflicting_columns(
        create_small_df(spark, rows, "page_id long, html string"), "text", "n_chars"
    )
    expected = [(1, ""), (2, ""), (3, "🎬"), (3, "🎬"), (None, "\n".join(lines))]
    assert_same_rows(
        extract_main_text(pages).drop("html"), [(n, t, len(t)) for n, t in expected]
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_generated_pages_without_shuffle(spark, medium_dir):
    expected = []
    for page_id, url, page in collect_rows(read_table(spark, medium_dir, "pages")):
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(s).split()) for s in fragments))
        )
        expected.append((page_id, url, text, len(text)))
    actual = queries.page_texts(spark, medium_dir)
    assert_same_rows(actual, expected)
    assert "Exchange" not in physical_plan(actual)


@pytest.mark.parametrize("count", [2, 4])
def test_keeps_all_sections_with_headings(count):
    sections = [(f"Part {n}", make_text(n, 40 + 30 * n)) for n in range(count)]
    page = each("section", [f"<h1>{title}</h1><p>{text}" for title, text in sections])
    assert extract_page_text(f"<div>{LINKS}</div><div>{page}</div>") == "\n".join(
        sum(sections, ())
    )
