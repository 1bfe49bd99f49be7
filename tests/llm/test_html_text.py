"""Test article extraction on synthetic HTML pages with different layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicstar.llm.html_text import (
    extract_main_text,
    in_upper_cluster,
    extract_article_text,
    smooth,
)
from clinicstar.llm.queries import page_texts
from tests.llm.corpus import random_text, read_parquet_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, table

BLOCKS = [
    "A headline",
    random_text(1, 60),
    "Short.",
    random_text(2, 80),
    random_text(3, 40),
    "End.",
]
ARTICLE = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = "<ul>" + "".join(f'<li><a href="/{i}">Link {i}</a>' for i in range(8)) + "</ul>"
ASIDE = random_text(4, 12)
LONG_ASIDE = random_text(5, 400)
TEASERS = (
    f'<div><a href="/"><img src="x"></a><span><i></i>{random_text(6, 4)}</span></div>'
    * 5
)

LAYOUTS = {
    "semantic": f"""<header>{ASIDE}</header><nav>{LINKS}</nav><main><article>{ARTICLE}
        <footer>{ASIDE}</footer></article><section id="comments"><article><p>{LONG_ASIDE}
        </article></section></main><aside>{LONG_ASIDE}</aside><form>{ASIDE}<input></form>""",
    "named": f"""<body class="sidebar"><div class="site-header">{ASIDE}</div>
        <div class="has-sidebar">{ARTICLE}<div class="ad-slot">{ASIDE}</div>{LINKS}
        <div class="userComments"><p>{LONG_ASIDE}</p></div></div><p id="cookie-bar">{ASIDE}""",
    "unnamed": f"""<div class="a">{ASIDE}</div><div class="b">{LINKS}</div><div class="c">{ASIDE}
        </div><div class="d">{ARTICLE}</div><div class="e">{TEASERS}</div><div>{ASIDE}</div>""",
    "bare": f"<div>{LINKS}</div><div>{ASIDE}</div><div>{ARTICLE}</div><div>{ASIDE}</div>",
    "wrapped": f"""<form><header><h1>Site</h1></header><div id="content-sidebar-wrap">
        <div>{ARTICLE}</div><div class="sidebar">{LONG_ASIDE}</div></div></form>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{TEASERS}<tr><td>{ASIDE}</table>",
    "divs as paragraphs": f"{LINKS}<div>{''.join(f'<div>{b}</div>' for b in BLOCKS)}</div>{LINKS}",
    "beside a teaser card": f"<div>{ARTICLE}</div><article><h2>Next</h2><p>{ASIDE}</p></article>",
    "hidden parts": f"""<title>{ASIDE}</title><script>x = "</p><p>{ASIDE}"</script><article>
        <!-- {ASIDE} -->{ARTICLE}<p hidden>{ASIDE}<p style="display: none">{ASIDE}</p>
        <button>Share</button><noscript><p>{ASIDE}</p></noscript></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_article_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_decodes_entities_and_normalises_whitespace():
    page = """<article><header><h1>T&amp;C</h1></header><p> un<b>brok</b>en\n\t caf&eacute;
        &#x263A; &lt;p&gt; &amp;lt;<p><b>open<br>line<br><br>next <span class="ad">x</span>
        <a href="/">linked</a> words here</i><ul><li>one<li>two</ul>tail"""
    expected = [
        "T&C",
        "unbroken café ☺ <p> &lt;",
        "open line",
        "next linked words here",
    ]
    assert extract_article_text(page).split("\n\n") == [*expected, "one", "two", "tail"]


def test_keeps_short_section_next_to_long_section():
    paragraphs = [random_text(1, 900), random_text(2, 800), random_text(3, 60)]
    page = "<div><section><p>{}<p>{}</section><section><p>{}</section></div>".format(
        *paragraphs
    )
    assert extract_article_text(LINKS + page).split("\n\n") == paragraphs


def test_keeps_headline_lead_and_ending_outside_article_body():
    blocks = [
        "A headline",
        random_text(1, 30),
        random_text(2, 200),
        random_text(3, 200),
        random_text(4, 30),
    ]
    page = "<h1>{}</h1><p>{}</p><div><p>{}<p>{}</div><p>{}</p>".format(*blocks)
    assert extract_article_text(LINKS + page + LINKS).split("\n\n") == blocks


def test_smoothing_keeps_short_lines_adjacent_to_long_lines():
    ratios = np.array([0, 0, 1, 0, 0, 0, 6, 6, 1, 6, 6, 0, 0, 0])
    assert np.flatnonzero(in_upper_cluster(smooth(ratios))).tolist() == list(
        range(5, 12)
    )
    assert in_upper_cluster(smooth(np.array([5, 6, 4, 6]))).all()


HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <li> <a> <![x <![CDATA[ <!-- <script> < > &# &#xD800; x <br/>"


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS.split())).map("".join))
def test_malformed_html_does_not_raise(page):
    extract_article_text(page).encode()


def test_extraction_handles_edge_cases(spark):
    long_blocks = [random_text(seed, 100) for seed in range(2_000)]
    long_page = "<div>" * 5_000 + "<p>".join(["", *long_blocks])
    rows = [
        (1, None),
        (2, ""),
        (3, LINKS),
        (None, "plain"),
        (None, "plain"),
        (4, long_page),
    ]
    pages = with_conflicting_columns(
        table(spark, "page_id long, html string", rows), "text"
    )
    expected = [(1, ""), (2, ""), (3, ""), *rows[3:5], (4, "\n\n".join(long_blocks))]
    assert_same_rows(
        collect_rows(extract_main_text(pages), "page_id", "text"), expected
    )
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_page_texts_returns_article_element_of_every_sample_page(spark, large_dir):
    expected = []
    for page in read_parquet_rows(large_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", part)) for part in article.split("<p>")
        )
        text = "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(collect_rows(page_texts(spark, large_dir)), expected)
