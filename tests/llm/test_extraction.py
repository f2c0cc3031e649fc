"""Tests for main-text extraction on synthetic pages, some with deliberately malformed HTML."""

import pytest

from tests.llm.corpora import CORPUS_SCHEMAS, with_conflicting_columns
from tests.support.compare import rows
from tests.support.frames import frame
from yardbook.llm.extraction.main_text import extract_main_text, with_main_text

FIRST_PARAGRAPH = "The lawn was cut on Monday, raked on Tuesday, and watered for the rest of the week."
SECOND_PARAGRAPH = (
    "By June, against all expectation, the clover had taken over the northern half."
)
UNRELATED_PARAGRAPH = (
    "Something else entirely, long enough to be a paragraph, with commas, too."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\nYes.\n{SECOND_PARAGRAPH}"
LINK_LIST_HTML = f'<ul><li><a href="/a">{UNRELATED_PARAGRAPH}</a><li><a href="/b">{UNRELATED_PARAGRAPH}</a></ul>'


@pytest.mark.parametrize(
    "furniture",
    [
        f"<header><h1>Site</h1><p>{UNRELATED_PARAGRAPH}</p></header>",
        f"<nav>{UNRELATED_PARAGRAPH}</nav><aside><p>{UNRELATED_PARAGRAPH}</p></aside><footer>{UNRELATED_PARAGRAPH}</footer>",
        f'<div class="cookie-notice">{UNRELATED_PARAGRAPH}</div><div id=topAd>{UNRELATED_PARAGRAPH}</div>',
        f'<section id="comments">{f"<article><p>{UNRELATED_PARAGRAPH}</p></article>" * 30}</section>',
        f"<form><label>{UNRELATED_PARAGRAPH}</label><input><button>Go</button></form>",
        f'<div role="navigation">{UNRELATED_PARAGRAPH}</div><p hidden>{UNRELATED_PARAGRAPH}<p style="display: none">x</p>',
        f'<script>let a = "</div><p>{UNRELATED_PARAGRAPH}";</script><STYLE>p {{}}</style><!-- <p>{UNRELATED_PARAGRAPH} -->',
        f"<div>More:{LINK_LIST_HTML}</div>",
    ],
)
@pytest.mark.parametrize(
    "layout", ["{0}<div>{1}</div>{0}", "<article>{1}{0}</article>"]
)
def test_removes_boilerplate_around_and_inside_article(layout, furniture):
    assert extract_main_text(layout.format(furniture, ARTICLE_HTML)) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "page",
    [
        f"<div><div>{LINK_LIST_HTML * 5}</div><div><div>{ARTICLE_HTML}</div></div><div>Made in 2024</div></div>",
        f"<div class=a><p>{FIRST_PARAGRAPH}</div><div>{LINK_LIST_HTML}</div><div class=a><p>Yes.<p>{SECOND_PARAGRAPH}</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{FIRST_PARAGRAPH}<br><br>Yes.<br> <br/>{SECOND_PARAGRAPH}</table>",
        f"<article><section><p>{FIRST_PARAGRAPH}</section><ul><li>Yes.<li>{SECOND_PARAGRAPH}</ul></article><p>{UNRELATED_PARAGRAPH}",
        f'<div class="has-sidebar"><div>{ARTICLE_HTML}</div></div>',
        f"<form><main>{ARTICLE_HTML}</main></form>",
        f"<body class=comments-open><p><b>{FIRST_PARAGRAPH}<p>Yes.</b></i></span><p>{SECOND_PARAGRAPH}<a href='",
    ],
)
def test_extracts_full_article_across_layouts(page):
    assert extract_main_text(page) == ARTICLE_TEXT


def test_handles_inline_markup_entities_and_whitespace():
    page = '<h1>A &amp;lt; B</h1><p title="a > b">un<i>broken</i> '
    page += "<a href=x>link</a>,\n 1 < 2&nbsp;&#233;<br>x"
    assert extract_main_text(page) == "A &lt; B\nunbroken link, 1 < 2 é x"


@pytest.mark.parametrize(
    "page",
    [
        "",
        "<p",
        "<html><head><title>T",
        f"<nav>{UNRELATED_PARAGRAPH}</nav>",
        LINK_LIST_HTML,
    ],
)
def test_page_without_article_returns_empty_text(page):
    assert extract_main_text(page) == ""


def test_handles_deeply_nested_and_very_long_pages():
    assert extract_main_text("<div>" * 50_000 + ARTICLE_HTML) == ARTICLE_TEXT
    assert extract_main_text(ARTICLE_HTML * 10_000) == "\n".join(
        [ARTICLE_TEXT] * 10_000
    )
    assert extract_main_text(f"&#{'9' * 5000};") == "�"


def test_preserves_rows_and_overwrites_existing_text_column(spark):
    pages_df = frame(
        spark,
        CORPUS_SCHEMAS["pages"],
        [(1, "u", ARTICLE_HTML), (1, "u", ARTICLE_HTML), (None, None, None)],
    )
    result_df = with_main_text(with_conflicting_columns(pages_df, "text"))
    assert rows(result_df, "page_id", "text") == [
        (None, ""),
        (1, ARTICLE_TEXT),
        (1, ARTICLE_TEXT),
    ]
