"""HTML text extraction tests using synthetic pages, some deliberately malformed."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import TextGenerator
from tests.support.rows import assert_rows_equal, frame
from vaultpulse.llm.html_text import (
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)

TEXT_GENERATOR = TextGenerator()
BLOCKS = [
    TEXT_GENERATOR.text(60),
    "Short.",
    TEXT_GENERATOR.text(90),
    TEXT_GENERATOR.text(40),
    "End.",
]
ARTICLE = "\n".join(["The title", *BLOCKS])
PARTS = {
    "title": "<h1>The title</h1>",
    "paragraphs": "".join(f"<p>{block}</p>" for block in BLOCKS),
    "unclosed": "".join(f"<p><b>{block}<br>" for block in BLOCKS),
    "divs": "".join(f"<div>{block}</div>" for block in BLOCKS),
    "links": "<ul>"
    + "".join(
        f'<li><a href="/{word}">{word}</a></li>' for word in TEXT_GENERATOR.words(8)
    )
    + "</ul>",
    "note": TEXT_GENERATOR.text(7),
    "replies": "".join(
        f"<div><div><a>{TEXT_GENERATOR.text(1)}</a></div><p>{TEXT_GENERATOR.text(150)}</p></div>"
        for _ in range(20)
    ),
    "rant": TEXT_GENERATOR.text(400),
}
LAYOUTS = {
    "semantic": "<nav>{links}</nav><div class=ad>{rant}</div><article>{title}{unclosed}</article>"
    "<footer>{rant}</footer>",
    "named": '<div id="header"><h1>Site</h1></div><div class="post">{title}{paragraphs}</div>'
    '<div class="userComments"><p>{rant}</p></div><div class="cookie-notice">{note}</div>',
    "unnamed": "<div>{links}</div><div>{note}</div><div>{title}{divs}</div><div>{links}<span>{note}</span></div>",
    "discussed": '<div><div class="has-comments">{title}{paragraphs}</div><div>{replies}</div></div>',
    "in parts": '<div class="banner"><h1>Site</h1><p>{note}</p></div><div>{title}<div>{divs}</div></div>',
    "table": "<table><tr><td>{links}<td>{title}{paragraphs}<td>{links}{note}</table>",
    "flat": "{links}{title}{paragraphs}{links}<div><small><i>{note}</i></small></div>",
    "title apart": "<div>{links}</div><div>{title}</div><div>{paragraphs}</div><div>{links}</div>",
    "wrapped": '<form><div class="sidebar-layout"><main>{title}{paragraphs}</main><aside>{rant}</aside></div></form>',
    "furnished": "<article><header>{title}<p>{note}</p></header><div class=share>{note}</div>{paragraphs}{links}"
    "<form><label>{note}</label><button>Go</button></form><p hidden>{note}</p>"
    '<section id="comments"><article><p>{rant}</p></article></section></article>',
    "teasers": "<div>{title}{paragraphs}</div>{links}<article><p>{note}</p></article><article><p>{note}</p></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article(layout):
    head = '<!DOCTYPE html><head><title>Site</title><style>p{margin:0}</style><script>x="</p>"</script></head><body>'
    assert extract_page_text(head + LAYOUTS[layout].format(**PARTS)) == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;\n\t b&lt;c&gt; &#233;<!-- no --> <i>d</i>e </p><p> </p><p>f</p>",
            "a & b<c> é de\nf",
        ),
        (
            "<p>See <a href=x>this long link text</a>.<span class=ad>Buy</span>",
            "See this long link text.",
        ),
        (
            "<article><h1>a</h1><ul><li>b<li>c</ul><pre>d\n e</pre></article>",
            "a\nb\nc\nd e",
        ),
        ("no markup", "no markup"),
        ("<p>a<![odd]>b", "ab"),
        ("<nav>a</nav><article></article><footer>b</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_decodes_entities_and_normalises_whitespace(html, text):
    assert extract_page_text(html) == text


def test_falls_back_to_longest_text_run_without_title():
    comments_html = (
        f"<div><p>{TEXT_GENERATOR.text(60)}</p><p>{TEXT_GENERATOR.text(50)}</p></div>"
        * 2
    )
    assert extract_page_text(
        f"{PARTS['links']}<div>{PARTS['paragraphs']}</div><div>{comments_html}</div>"
    ) == "\n".join(BLOCKS)


def test_tolerates_malformed_html():
    rng = random.Random(0)
    fragments = "<p> </p> <div </div> <a> </a> <li> <td> </body> <body> <article> <nav> <br/>".split()
    fragments += '<![ <!-- <? > &# &#x; " word'.split()
    for _ in range(3000):
        text = extract_page_text("".join(rng.choices(fragments, k=12)))
        assert text == text.strip()
    assert extract_page_text(f"<p>a&#{'9' * 5000};b</p>") == "a�b"


def test_smoothing_keeps_short_line_between_long_lines():
    density = gaussian_smooth(
        np.array([2, 1, 2, 1, 0, 300, 4, 280, 0, 1, 2, 1.0]), sigma=1
    )
    assert np.flatnonzero(density >= cluster_threshold(density)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


def test_handles_edge_case_rows_and_existing_text_column(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "<p>a"),
        (2, "<p>a"),
        (3, "<p>long</p>" * 50_000),
    ]
    pages = frame(spark, "page_id bigint, html string", rows).withColumn("text", lit(0))
    expected = [
        (1, ""),
        (None, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n".join(["long"] * 50_000)),
    ]
    assert_rows_equal(extract_main_text(pages).drop("html"), expected)
