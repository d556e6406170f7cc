"""Tests for HTML main-text extraction. The pages and their reader comments are synthetic."""

import html
import re

import pytest

from swipewatch.llm.html_blocks import split_blocks
from swipewatch.llm.html_extraction import BlockLabeller, extract_main_text
from swipewatch.llm.queries import page_main_texts
from swipewatch.llm.tables import TABLES, read_table
from tests.compare import assert_same_rows, collect_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, prose, table, with_extra_columns

MENU = (
    "<ul>"
    + "".join(
        f"<li><a href='/{word}'>{word}</a>"
        for word in ("Home", "News", "Sport", "About")
    )
    + "</ul>"
)
PARAGRAPHS = [prose(seed, 40) for seed in range(3)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
TEXT = " ".join(PARAGRAPHS)


@pytest.fixture(scope="module")
def labeller(spark, tiny_data):
    return BlockLabeller.fit(read_table(spark, tiny_data, "pages"))


def main_text(labeller, page):
    blocks = split_blocks(page)
    return " ".join(
        block.text
        for block, is_main in zip(blocks, labeller.label([blocks])[0])
        if is_main
    )


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        (
            "<p> a\n\tb<b>c</b>d<br>e &amp;&#233;&nbsp;&lt;p&gt;<p>f",
            ["a bcd e &é <p>", "f"],
        ),
        (
            "<title>a<b></title><script>x='</p>'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<div>a<p>b</div>c</span></p>d<table><tr><td>e<td>f<tr><td>g",
            ["a", "b", "c d", "e", "f", "g"],
        ),
        ("a <![if x]>b<![bogus]> 1 < 2<noscript><p>no</p></noscript>", ["a b 1 < 2"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
        (
            "<b><p>a</b>b &#" + "9" * 5000 + ";<a href='cut",
            ["ab \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=["inline", "textless", "unclosed", "stray", "deep", "cut"],
)
def test_splits_html_into_text_blocks(page, texts):
    assert [block.text for block in split_blocks(page)] == texts


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<header><h1>Site</h1>{MENU}</header><div class='cookie-notice'><p>Cookies!</p></div><main><article>"
            f"<header><h1>Title</h1></header>{BODY}<div class='ad'>Buy now</div><ul><li>One point</ul></article>"
            f"<section id='comments'><article><p>{prose('comment', 60)}</article></section></main>"
            f"<aside><p>{prose('aside', 50)}</aside><form><p>Sign up<button>Go</button></form><footer>Imprint</footer>",
            f"Title {TEXT} One point",
        ),
        (
            f"<div id='topNav'>{MENU}</div><div class='post-content has-sidebar'><h2>Title</h2>{BODY}</div>"
            f"<div class='sidebar'><p>{prose('aside', 50)}</div><p hidden>Unseen</p>",
            f"Title {TEXT}",
        ),
        (
            f"<div>{MENU}</div><div><h1>A title</h1>{BODY}</div><div>{MENU}</div><div>Imprint</div>",
            f"A title {TEXT}",
        ),
        (
            f"<div id='content'><article>{BODY}<p class='COOKIEBAR'>No</article><p>More like this</div>",
            TEXT,
        ),
        (f"<html><body>{BODY}</body></html>", TEXT),
        ("<article><p>Short.</p></article>", "Short."),
        (f"<nav>{MENU}</nav><footer>Imprint</footer>", ""),
        (
            f"<nav>{MENU * 200}</nav><article>{BODY * 1000}</article><footer>Imprint</footer>",
            " ".join([TEXT] * 1000),
        ),
    ],
    ids=[
        "tags",
        "classes",
        "unmarked",
        "wrapped",
        "bare",
        "short",
        "all clutter",
        "long",
    ],
)
def test_extracts_main_text_from_unseen_layouts(labeller, page, expected):
    assert main_text(labeller, page) == expected


def test_block_label_depends_on_position(labeller):
    line = "<div>A line of a few words</div>"
    page = f"{line}{MENU}<div><h1>A title</h1>{BODY}{line}{BODY}</div>{MENU}{line}"
    assert main_text(labeller, page) == f"A title {TEXT} A line of a few words {TEXT}"


def test_fits_and_extracts_on_edge_case_rows(spark):
    page = (1, None, f"<nav>{MENU}</nav><article>{BODY}🙂</article>")
    rows = [
        page,
        page,
        *((None, "odd", text) for text in EDGE_CASE_TEXTS[:3]),
        (2, "long", f"<main><p>{EDGE_CASE_TEXTS[-1]}"),
    ]
    extracted_df = extract_main_text(
        with_extra_columns(table(spark, TABLES["pages"], rows), "text n_chars")
    )
    expected = (
        [(1, f"{TEXT} 🙂", len(TEXT) + 2)] * 2
        + [(None, "", 0)] * 3
        + [(2, EDGE_CASE_TEXTS[-1], len(EDGE_CASE_TEXTS[-1]))]
    )
    assert_same_rows(extracted_df.select("page_id", "text", "n_chars"), expected)


def test_handles_empty_table(spark):
    assert extract_main_text(table(spark, TABLES["pages"], [])).isEmpty()


def test_job_extracts_article_text_from_each_page(spark, medium_data):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return text, len(text)

    pages = collect_rows(read_table(spark, medium_data, "pages"))
    expected = [(page_id, url, *extract_article(page)) for page_id, url, page in pages]
    assert_same_rows(page_main_texts(spark, medium_data), expected)
