"""Tests for article extraction on synthetic pages, and on sample pages against a regex reference."""

import html
import re
import time

import pytest

from tallyweir.llm import jobs
from tallyweir.llm.corpus import read_corpus
from tallyweir.llm.extraction import extract_text, extract_main_text
from tests.llm.support import LONG_TEXT
from tests.support import assert_rows, make_df

FIRST_PARAGRAPH = "The river rose overnight, covered the meadows, and reached the first houses by dawn."
SECOND_PARAGRAPH = "Neighbours carried sandbags, cooked soup, and waited."
COMMENT_TEXT = (
    "Well, I think, honestly, that this, too, was foreseeable, and I said so, twice. "
    * 9
)
LINKS_HTML = "".join(
    f'<li><a href="/{n}">A story, with a long title, no. {n}</a>' for n in range(9)
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"


@pytest.mark.parametrize(
    "page",
    [
        ARTICLE_HTML,
        f"<P>{FIRST_PARAGRAPH}<P><B>{SECOND_PARAGRAPH}",
        f"<header>Site</header><nav>Home</nav><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>Copyright 2020</div>",
        f'<div id="x">{ARTICLE_HTML}</div><div class="user-comments"><p>{COMMENT_TEXT}</p></div>',
        f'<main><p>{FIRST_PARAGRAPH}</p><div class="ad">Buy</div><aside>{COMMENT_TEXT}</aside><p>{SECOND_PARAGRAPH}</p></main>',
        f"<article>{ARTICLE_HTML}<form><label>Your mail</label><input></form></article><p>Imprint</p>",
        f"<div><section><p>{FIRST_PARAGRAPH}</section><section><p>{SECOND_PARAGRAPH}</section></div><ul>{LINKS_HTML}</ul>",
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{ARTICLE_HTML}</table>",
        f'<script>x = "</p><p>no";</script><!-- <p>no</p> -->{ARTICLE_HTML}',
        f"<head><style>p {{}}</style><title>t</title>{ARTICLE_HTML}",
        f'<p title="a > b">{FIRST_PARAGRAPH}</p><p hidden>no</p><p>{SECOND_PARAGRAPH}<span class="share">Share</span></p>',
        f'<div class="has-sidebar"><article>{ARTICLE_HTML}</article><div class="sidebar">More</div></div>',
        f'<p>Hi</p><div class="with-sidebar"><article>{ARTICLE_HTML}<p class="ad">Buy</article></div>',
        f'<form><div class="menu">Home</div><div>{ARTICLE_HTML}</div></form>',
        f'<div>{ARTICLE_HTML}</div><div id="comments"><article><p>{COMMENT_TEXT}</p></article></div>',
        f"<div>{ARTICLE_HTML}<ul>{LINKS_HTML}</ul></div>",
        f'<p>Sign in</p><div class="post"><p>{FIRST_PARAGRAPH}</p></div><p>{SECOND_PARAGRAPH}</p><p>Imprint</p>',
    ],
)
def test_extracts_article_without_boilerplate(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_handles_block_elements_entities_and_whitespace():
    page = """<article><h1> Fish &amp;amp;\n chips</h1>loose <i>te</i>xt<p>1 < 2<br>&#x41;&#66;
        &nbsp;<a href=x>link</a></p><ul><li>a<li><p>b</ul><p><a href=y>Source</a></p>end"""
    assert (
        extract_main_text(page)
        == "Fish &amp; chips\nloose text\n1 < 2\nAB link\na\nb\nSource\nend"
    )


def test_selects_first_article_on_tie():
    assert extract_main_text("<article>one</article><article>two</article>") == "one"


@pytest.mark.parametrize(
    "piece",
    [
        "<div>x",
        "<b>x</i>",
        "<a b='",
        '<a b="c" d=',
        "<!--",
        "<script ",
        "&#1",
        "<li><div>",
    ],
)
def test_parses_adversarial_html_in_linear_time(piece):
    start_time = time.process_time()
    extract_main_text(piece * 50_000 + "9" * 9000)
    assert time.process_time() - start_time < 10


def test_extraction_matches_reference_on_sample_pages(spark, given_dir):
    expected = []
    for page_id, url, page in read_corpus(spark, given_dir, "pages").collect():
        article = page[page.index("<article>") : page.index("</article>")]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(jobs.page_texts(spark, given_dir), expected)


def test_handles_edge_case_rows(spark):
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>Home</nav>", ""),
        ("é😀", "é😀"),
        ("é😀", "é😀"),
    ]
    cases.append((f"<p>{LONG_TEXT}", LONG_TEXT))
    pages_df = make_df(spark, "html string", [row[:1] for row in cases])
    pages_df = pages_df.selectExpr(
        "bigint(NULL) AS page_id", "html", "1 AS text", "'x' AS n_chars"
    )
    assert_rows(
        extract_text(pages_df), [(None, page, text, len(text)) for page, text in cases]
    )
    assert extract_text(pages_df.limit(0)).isEmpty()
