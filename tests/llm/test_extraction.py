"""Tests for main-text extraction from HTML. All pages in this module are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradestar.llm.extraction import (
    TokenWeights,
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
)
from gradestar.llm.html_tokens import tokenize_page
from gradestar.llm.queries import page_main_texts
from tests.llm.support import read_sample_table
from tests.support import assert_same_rows

ARTICLE_TEXT = "The harbour was rebuilt after the storm, and the first boats went out again at the end of that same week."
COMMENT_TEXT = "I have read this story and I have a great many opinions about it. " * 30
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>'
    for name in ("Home", "World news", "Sport", "About us")
)
EXPECTED_TEXT = f"Title\n\n{ARTICLE_TEXT}\n\nEnd."

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article><header><h1>Title</h1></header>"
    f"<p>{ARTICLE_TEXT}<aside>Read more</aside><p>End.</p><footer>Filed under news</footer></article>"
    f"<section id=comments><article><p>{COMMENT_TEXT}</article></section></main><footer>Imprint</footer>",
    "named": f'<body class="has-sidebar"><div id="siteHeader"><h1>Site</h1></div><p class=cookie-notice>We use cookies'
    f'<div class="post category-social"><div class="post-header"><h1>Title</h1></div><ul class=share>{MENU_HTML}</ul>'
    f'<p>{ARTICLE_TEXT}</p><p>End.</p></div><div class="comment-list"><p>{COMMENT_TEXT}</p></div>',
    "unnamed": f"<div><ul>{MENU_HTML}</ul></div><div>Buy two, get one</div><div><h1>Title</h1><p>{ARTICLE_TEXT}</p><p>End.</p>"
    "</div><div><div><a href=/a>Another story that is worth reading</a></div><div>Imprint and privacy</div></div>",
    "links within main": f"<p>{COMMENT_TEXT}</p><main><ul>{MENU_HTML}</ul><div><h1>Title</h1></div><div>{ARTICLE_TEXT}<br> <br>End."
    f"</div><ul>{MENU_HTML}</ul></main>",
    "wrapped in a form": f"<form><nav>{MENU_HTML}</nav><h1>Title</h1><p>{ARTICLE_TEXT}</p><p>End.</p></form>",
    "teasers and unnamed comments": f"<article><p>A teaser</p></article><article><h1>Title</h1><div class=ad>Buy</div>"
    f"<p>{ARTICLE_TEXT}</p><form><label>Email</label></form><p hidden>x</p><p>End.</p></article><article><p>{COMMENT_TEXT}",
    "cut off": f"<HTML><HEAD><TITLE>a <b> c</TITLE><BODY><ARTICLE><H1>Title</H1><P><B>{ARTICLE_TEXT}<BR><P>End.<a href='x",
}


@pytest.fixture(scope="module")
def learnt(spark, small_dir) -> TokenWeights:
    return fit_token_weights(spark.read.parquet(f"{small_dir}/pages.parquet"))


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5)))
def test_max_subarray_matches_brute_force(scores):
    start, stop = find_max_subarray(scores)
    subarrays = [
        scores[i:j] for i in range(len(scores) + 1) for j in range(i, len(scores) + 1)
    ]
    assert sum(scores[start:stop]) == max(map(sum, subarrays))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(learnt, layout):
    assert (
        TokenWeights().main_text(LAYOUTS[layout])
        == learnt.main_text(LAYOUTS[layout])
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "markup, text",
    {
        "<p>a&amp;b &lt;i&gt; &amp;lt; &eacute;&#233;&#xE9;&nbsp;\n c</p>": "a&b <i> &lt; ééé c",
        "<p>un<b>bro</b>ken<br>line 1 < 2</p>": "unbroken line 1 < 2",
        "<p title='a > b'>x<!-- <p>no --><script>'</p>no'</script><style>p{}</style>y</p>": "xy",
        "<ul><li>one<li class=ad>no<li>two</ul><table><tr><td>three<td>four</table>": "one\n\ntwo\n\nthree\n\nfour",
        "<pre>x = 1 <span class=comment># kept</span></pre>": "x = 1 # kept",
        f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;</p>": "� A",
    }.items(),
    ids=["references", "inline", "hidden", "lists", "code", "numbers"],
)
def test_decodes_entities_and_normalises_whitespace(markup, text):
    assert TokenWeights().main_text(f"<article>{markup}</article>") == text


def test_words_score_positive_and_tags_negative(learnt):
    for token in (token for page in LAYOUTS.values() for token in tokenize_page(page)):
        assert (learnt.score(token) < 0, learnt.score(token) > 0) == (
            token.feature.startswith("<"),
            token.words > 0,
        )


@pytest.mark.parametrize(
    "junk",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<div>x",
        "</p>",
        "<b><p>",
        "<article>y",
    ],
)
def test_parses_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    TokenWeights().main_text(junk * 40_000)
    assert time.process_time() - start_time < 10


def test_fitting_on_labelled_pages_updates_weights(spark):
    page = f"<p>{ARTICLE_TEXT}</p><blockquote>Our sponsor says that you should buy more things today</blockquote>"
    rows = [(page_id, page, ARTICLE_TEXT) for page_id in range(30)] + [
        (30, page, None),
        (31, None, ""),
    ]
    labelled_df = spark.createDataFrame(
        rows, "page_id bigint, html string, wanted string"
    )
    assert (
        TokenWeights().main_text(page)
        != ARTICLE_TEXT
        == fit_token_weights(labelled_df, "wanted").main_text(page)
    )


def test_handles_edge_case_pages(spark):
    long_text = "\n\n".join([ARTICLE_TEXT] * 10_000)
    pages = [
        (1, None, ""),
        (2, "", ""),
        (2, f"<nav>{MENU_HTML}</nav><footer>Imprint</footer>", ""),
        (None, "just text", "just text"),
        (None, "just text", "just text"),
        (3, "<p>" + long_text.replace("\n\n", "<p>"), long_text),
    ]
    schema = "page_id int, html string, text int, label int"
    pages_df = spark.createDataFrame([(*page[:2], 7, 8) for page in pages], schema)
    assert_same_rows(
        extract_main_text(pages_df, fit_token_weights(pages_df)),
        [(*page, 8) for page in pages],
    )
    assert extract_main_text(
        pages_df.limit(0), fit_token_weights(pages_df.limit(0))
    ).isEmpty()


def test_sample_page_text_matches_article_element(spark, medium_dir):
    expected = []
    for page in read_sample_table(medium_dir, "pages"):
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, texts))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(page_main_texts(spark, medium_dir), expected)
