"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest

from orecart.llm import html_text, jobs
from orecart.llm.html_text import extract_page_text
from orecart.llm.tables import SCHEMAS, load
from orecart.sources.tables import create_local_df
from tests.llm.corpus import make_text, with_conflicting_columns
from tests.support import assert_same_rows

BLOCKS = ["A title", make_text(60, 1), "Short.", make_text(90, 2), "The end."]
STORY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">{make_text(12, i)}</a>' for i in range(30))
    + "</ul>"
)
OTHER_TEXT = make_text(200, 3)
CARD = f'<article class="card"><p>{make_text(15, 8)}</p></article>'

LAYOUTS = {
    "elements": f"<header>{OTHER_TEXT}</header><nav>{LINKS}</nav><article>{STORY}</article><aside>{OTHER_TEXT}</aside>",
    "names": f'<div id="cookieBar">{OTHER_TEXT}</div><div class="post">{STORY}</div><div class="comments"><p>{OTHER_TEXT}</div>',
    "roles": f'<div role="banner">{OTHER_TEXT}</div><div role="main">{STORY}</div><div>{OTHER_TEXT}</div>',
    "density alone": f"<div>{make_text(9, 4)}</div><div>{LINKS}</div><div>{STORY}</div><div><p>{make_text(25, 5)}</p></div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td><p>{make_text(20, 6)}</table><center>{make_text(8, 7)}</center>",
    "furniture inside": "<article><header>"
    + STORY.replace("</h1>", "</h1></header>").replace(
        "<p>Short", f'<div class="ad">{OTHER_TEXT}</div><p>Short'
    )
    + f'<form>{OTHER_TEXT}</form><section id="comments"><article>{OTHER_TEXT}</article></section></article>',
    "teasers": f"<main><article>{STORY}</article><article><p>{make_text(15, 8)}</article></main>",
    "teaser beside the main part": f"<main>{STORY}</main>{CARD}",
    "teaser in the main part": f"<main>{CARD}{STORY}</main><div>{OTHER_TEXT}</div>",
    "teaser beside a plain story": f"{CARD}<div>{STORY}</div>",
    "only a teaser in the main part": f"<main>{CARD}</main><div>{STORY}</div>",
    "article in the main part": f"<main><article>{STORY}</article></main><div>{OTHER_TEXT}</div>",
    "weaker surge beside the article": f"<article>{STORY}</article><div>{make_text(120, 9)}</div>",
    "misleading wrapper": f'<div class="page has-sidebar"><div>{STORY}</div><p hidden>{OTHER_TEXT}</p></div>',
    "page in a form": f"<form><div>{LINKS}</div><div>{STORY}</div></form>",
    "scripts": f'<script>"</p>{OTHER_TEXT}"</script><!-- <p>{OTHER_TEXT} -->{STORY}<style>{OTHER_TEXT}</style>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extract_page_text(page).split("\n") == BLOCKS


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<p> a &amp;amp; <b>b</b>c\n\t&lt;p&gt; &#233;&#x1F642; </p>",
            "a &amp; bc <p> é🙂",
        ),
        (
            '<P title="a > b">1 < 2, see <a href=x>this</a> for why<BR/>next',
            "1 < 2, see this for why\nnext",
        ),
        (
            f'<article><h2 id="cookies">Cookies</h2><p><a href=x>Recipe</a><p>Eat{LINKS}',
            "Cookies\nRecipe\nEat",
        ),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
        ("<p>cut off<script>var", "cut off"),
        ("<div>" * 50_000 + "deep" + "</b>" * 50_000, "deep"),
        ("<p>a" + "<!--" * 50_000, "a"),
        ("<p>a&#" + "9" * 5000 + ";", "a\ufffd"),
    ],
    ids=range(9),
)
def test_handles_entities_whitespace_and_malformed_html(page, text):
    assert extract_page_text(page) == text


def test_job_extracts_text_blocks_from_every_article(spark, small_dir):
    expected = []
    for page_id, url, page in load(spark, small_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_main_text(spark, small_dir), expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "v", "<p>🙂"),
        (2, "v", "<p>🙂"),
        (3, "w", "<p>long" * 10**5),
    ]
    long_text = "\n".join(["long"] * 10**5)
    expected = [
        (1, None, "", 0),
        (None, "u", "", 0),
        *[(2, "v", "🙂", 1)] * 2,
        (3, "w", long_text, 499_999),
    ]
    pages_df = with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["pages"])
    ).selectExpr("*", "1 AS text")
    assert_same_rows(html_text.extract_main_text(pages_df), expected)
    assert html_text.extract_main_text(pages_df.limit(0)).count() == 0
