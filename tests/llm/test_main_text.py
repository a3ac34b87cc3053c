"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm import queries
from shoptrail.llm.main_text import with_main_text, extract_main_text
from tests.llm.support import records, read_parquet_rows, with_conflicting_columns
from tests.support import assert_same_rows, create_df

FIRST_PARAGRAPH = " ".join(
    ["The river rose through the night and the ferry stayed in."] * 4
)
LAST_PARAGRAPH = " ".join(["By morning the water had begun to fall again."] * 4)
BODY = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>No.</p>{{}}<p>{LAST_PARAGRAPH}</p><p>End.</p>"
ARTICLE = f"Flood {FIRST_PARAGRAPH} No. {LAST_PARAGRAPH} End."
LINKS = "<ul>" + '<li><a href="/x">Another story worth reading today</a>' * 5 + "</ul>"
READER_COMMENTS = "<p>" + "I was there and saw it all. " * 40 + "</p>"
LAYOUTS = {
    "elements": f"<header>Daily</header><nav>{LINKS}</nav><article>{BODY}</article>"
    f"<aside>{READER_COMMENTS}</aside><footer>Imprint</footer>",
    "classes": f'<body class="sidebar"><div class="has-sidebar"><div id="cookieBar">Accept</div>'
    f'<div class="post">{BODY}</div><div class="comment-list">{READER_COMMENTS}</div></div>',
    "no names": f"<div>{LINKS}</div><div>We use cookies here.</div><div class=a>{BODY}</div>"
    "<div class=b><p>A short note on the side.</p><p>And one more.</p></div><div>Imprint</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table><center>Imprint</center>",
    "teasers": f"<main><article>{BODY}</article><article><p>Next: drought</p></article></main>",
    "unnamed replies": f"<article>{BODY}</article><div><article>{READER_COMMENTS}</article></div>",
    "only teasers marked": f"<div>{BODY}</div>"
    + "<article><p>Next: drought</p></article>" * 2,
    "one teaser": f"<div>{BODY}</div><article><p>Next: drought</p></article>",
    "one titled teaser": f"<div>{BODY}</div><article><h1>Drought</h1><p>Read on</p></article>",
    "one unnamed reply": f"<div>{BODY}</div><article>{READER_COMMENTS}</article>",
    "only a notice marked": f"<main><p>Welcome</p></main><div>{BODY}</div>",
    "flat": f"<p>Welcome</p>{LINKS}{BODY}{LINKS}<div>All rights reserved</div>",
    "wrapped paragraphs": f"<div>Log in</div><div><h1>Flood</h1><div><div id=p1><p>{FIRST_PARAGRAPH}</div>"
    f"<div id=p2><p>No.</div>{{}}<div id=p3><p>{LAST_PARAGRAPH}</div><div>End.</div></div></div>Imprint",
    "one form": f"<form><input name=q><main>{BODY}</main></form><form>Subscribe</form>",
    "comments": f"<article>{BODY}<section id=comments><article>{READER_COMMENTS}</article></section>",
}
BOILERPLATE_SNIPPETS = [
    "",
    LINKS,
    '<div class="ad">Buy boots</div>',
    "<script>'<p>'</script><!--<p>-->",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_removes_boilerplate(layout):
    for boilerplate in BOILERPLATE_SNIPPETS:
        assert extract_main_text(LAYOUTS[layout].format(boilerplate)) == ARTICLE


def test_surge_threshold_applies_to_page_with_article_element():
    page = f"<div><p>{FIRST_PARAGRAPH}<p>{LAST_PARAGRAPH}</div><article><p>{LAST_PARAGRAPH}</article>"
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH} {LAST_PARAGRAPH}"
    assert (
        extract_main_text(page, surge=0.25)
        == f"{FIRST_PARAGRAPH} {LAST_PARAGRAPH} {LAST_PARAGRAPH}"
    )


def test_keeps_both_intro_and_article():
    page = f"<div><h1>Flood</h1><p>{LAST_PARAGRAPH}</div><article><p>{FIRST_PARAGRAPH}<p>{LAST_PARAGRAPH}</article>"
    assert (
        extract_main_text(page)
        == f"Flood {LAST_PARAGRAPH} {FIRST_PARAGRAPH} {LAST_PARAGRAPH}"
    )


@pytest.mark.parametrize("heading", ["Comments", "<b>12</b> replies", "Kommentare (3)"])
def test_detects_unlabelled_comment_section_by_heading(heading):
    body = BODY.format("")
    comments = f"<h3>{heading}</h3>{READER_COMMENTS * 3}"
    assert extract_main_text(f"<div>{body}</div><div>{comments}</div>") == ARTICLE
    assert extract_main_text(body + comments) == ARTICLE


def test_mention_of_comments_does_not_truncate_article():
    expected = f"Flood {FIRST_PARAGRAPH} No. Comments {LAST_PARAGRAPH} End."
    assert (
        extract_main_text(f"<article>{BODY.format('<h2>Comments</h2>')}</article>")
        == expected
    )
    assert extract_main_text(BODY.format("<p>Comments</p>")) == expected
    assert (
        extract_main_text(
            f"{READER_COMMENTS}<h3>Comments</h3><article>{BODY.format('')}</article>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#xE9; &amp;amp;</p>", "a&b <i> éé &amp;"),
        ("<p> un<b>bro</b>ken\n\t line<br>next </p>", "unbroken line next"),
        (
            '<p title="a>b">1 < 2, see <a href=x>this</a> page</p>',
            "1 < 2, see this page",
        ),
        ("<title>T</title><P>shown<SPAN HIDDEN>not</SPAN></P></div></b>", "shown"),
        ("plain", "plain"),
        ("<p>cut <a href='x", "cut"),
        ("<p>open<script>never closed", "open"),
        (f"<nav>{LINKS}</nav>", ""),
        ("<p>&#" + "9" * 5_000 + ";", "\ufffd"),
    ],
)
def test_decodes_entities_and_normalises_whitespace(page, text):
    assert extract_main_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-=\"' &;#ap", "div", "<article>", "</p>", "<h1>", "style"]
        )
    )
)
def test_normalises_whitespace_for_arbitrary_markup(parts):
    text = extract_main_text("".join(parts))
    assert text == " ".join(text.split())


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_main_text("<div>" * 50_000 + "deep" + "</span>" * 50_000) == "deep"
    assert extract_main_text("<p>word" * 50_000) == " ".join(["word"] * 50_000)


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(1, None), (None, ""), (2, "<p>x"), (2, "<p>x")]
    pages = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string")
    )
    result = with_main_text(pages).select("page_id", "text")
    assert_same_rows(result, [(1, ""), (None, ""), (2, "x"), (2, "x")])
    assert with_main_text(pages.limit(0)).collect() == []


def test_query_extracts_article_from_each_sample_page(spark, medium_tables):
    rows_by_id = records(queries.page_texts(spark, medium_tables), "page_id")
    for page in read_parquet_rows(medium_tables, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        row = rows_by_id[page["page_id"]]
        assert (row["text"], row["n_chars"]) == (text, len(text))
