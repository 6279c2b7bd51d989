"""Tests for main-text extraction from web pages. All inline pages are synthetic."""

import html
import random
import re

import pytest

from meterbook.llm.extraction import extract_main_text, extract_main_blocks
from meterbook.llm.queries import page_main_text
from tests.llm.layouts import random_page
from tests.llm.support import (
    assert_extra_columns_preserved,
    sample_rows,
    with_clashing_columns,
)
from tests.support import make_df, collect_sorted

FIRST_PARAGRAPH = (
    "The first paragraph is long enough to count, and has a comma, or even two of them."
)
SECOND_PARAGRAPH = "The second paragraph goes on with the story, at about the same length as the first."
NOISE = "Something else entirely, which is long, has many commas, and is not, at all, the story."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINKS_HTML = (
    "<ul>"
    + "<li><a href='/x'>A link to some other page, far away</a></li>" * 9
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main>{ARTICLE_HTML}</main><footer>{NOISE}",
        f"<div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<div class=post>{ARTICLE_HTML}</div><div id=userComments>{f'<article><p>{NOISE}</article>' * 9}",
        f"<div class='has-sidebar'><div>{ARTICLE_HTML}</div><div class='sidebar'><p>{NOISE}</div></div>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad-slot'>{NOISE}</div><aside>{NOISE}</aside><p>{SECOND_PARAGRAPH}",
        f"<article>{ARTICLE_HTML}{LINKS_HTML}<form><p>{NOISE}<button>Send</button></form></article><p>{NOISE}",
        f"<form><div class=menu>{LINKS_HTML}</div><article>{ARTICLE_HTML}</article></form>",
        f"<header><h1>Site</h1></header><div class=sidebar-right><div class=entry>{ARTICLE_HTML}</div>",
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"<div class=part><div><p>{FIRST_PARAGRAPH}</div></div>{LINKS_HTML}<div class=part><div><p>{SECOND_PARAGRAPH}</div>",
        f"<script>a='<p>{NOISE}'</script><!-- <p>{NOISE} --><p hidden>{NOISE}</p>{ARTICLE_HTML}<style>p{{",
        f"<div role=dialog>{NOISE}</div><div title='a > b'>{ARTICLE_HTML}<p style='display: none'>{NOISE}",
        f"<div id=content><div>{ARTICLE_HTML}</div><div>About the author</div></div>",
        f"<div class=entry>{ARTICLE_HTML}</div><div>{f'<div><b>Jo</b><p>{NOISE}</div>' * 8}</div>",
        "<div>" * 20_000 + ARTICLE_HTML + "</span></b>" * 20_000 + "<a " * 20_000,
    ],
    ids=lambda page: page[:30],
)
def test_extracts_only_article_text(page):
    assert extract_main_blocks(page) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    "furniture",
    [
        f"<div class=cookiebar><p>{NOISE}</div>",
        f"<div id=leftsidebar><p>{NOISE}</div>",
        f"<div class=commentbox><p>{NOISE}</div>",
        f"<div class=adslot><p>{NOISE}</div>",
        f"<p class=disclaimer>{NOISE}</p>",
        f"<section id=discussion><p>{NOISE}</section>",
        f"<section aria-label='Reader comments'><p>{NOISE}</section>",
        f"<div itemprop=comment><p>{NOISE}</div>",
        f"<section><h2>12 Comments</h2>{f'<p>{NOISE}' * 12}</section>",
        f"<div><div><h3>Leave a reply</h3></div><p>{NOISE}</div>",
        f"<section>{f'<article><p>{NOISE}</article>' * 9}</section>",
    ],
    ids=lambda boilerplate: boilerplate[:30],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    nested_page = f"<article><h1>Title</h1>{ARTICLE_HTML}{furniture}</article>"
    sibling_page = (
        f"<div><h1>Title</h1>{ARTICLE_HTML}</div>{furniture.replace('article', 'div')}"
    )
    assert (
        extract_main_blocks(nested_page)
        == extract_main_blocks(sibling_page)
        == ["Title", FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=content-sidebar-wrap><main><h1>Title</h1>{ARTICLE_HTML}</main></div>",
        f"<article class='post comments-open'><h1>Title</h1>{ARTICLE_HTML}</article>",
        f"<nav><a href=/>Home</a><article><h1>Title</h1>{ARTICLE_HTML}</article>",
        f"<article><article><h1>Title</h1>{ARTICLE_HTML}</article></article>",
        f"<article><h1>Title</h1><article>{ARTICLE_HTML}</article></article>",
        f"<div class=commentary><h1>Title</h1>{ARTICLE_HTML}</div>",
        f"<title>Title | Site</title><div><h1>Title</h1></div><div>{ARTICLE_HTML}</div>",
        f"<title>Title</title><div><header><h1>Title</h1><p>By Jo</header>{ARTICLE_HTML}</div>",
        f"<title>Title - Site</title><header><h1>Site</h1></header><div><h2>Title</h2>{ARTICLE_HTML}",
    ],
    ids=lambda page: page[:30],
)
def test_short_article_keeps_headline_in_any_container(page):
    assert extract_main_blocks(f"{page}<footer>{NOISE * 9}</footer>") == [
        "Title",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


@pytest.mark.parametrize("naming", ["tags", "classes"])
def test_extracts_exact_article_from_random_layouts(naming):
    rng = random.Random(1)
    for page, blocks in (random_page(rng, naming) for _ in range(300)):
        assert extract_main_blocks(page) == blocks


def test_content_scoring_has_high_recall_without_semantic_markup():
    rng = random.Random(1)
    pages = [random_page(rng, "nothing") for _ in range(500)]
    assert (
        sum(set(blocks) <= set(extract_main_blocks(page)) for page, blocks in pages)
        >= 495
    )
    assert sum(blocks == extract_main_blocks(page) for page, blocks in pages) >= 250


def test_site_name_is_not_extracted_as_headline():
    page = f"<title>Site</title><body><header><h1>Site</h1></header><div>{ARTICLE_HTML}</div>"
    assert extract_main_blocks(page) == [FIRST_PARAGRAPH, SECOND_PARAGRAPH]


def test_class_names_in_code_and_tables_do_not_mark_boilerplate():
    page = f"""<article>{ARTICLE_HTML}<pre>x = 1 <span class=comment># one</span></pre>
        <h2 class=section-header>Sizes</h2><table><tr class=header><th>Size</table></article>"""
    assert extract_main_blocks(page) == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "x = 1 # one",
        "Sizes",
        "Size",
    ]
    assert extract_main_blocks(page.replace("article", "div")) == extract_main_blocks(
        page
    )


def test_preserves_all_article_content():
    page = f"""<article><header><h1 id=related>A &amp; B</h1></header>
        <section><p>Sh<b>or</b>t.<p>{FIRST_PARAGRAPH}<ul><li>x &lt; y<li><a href=/a>Linked</a> item</ul>
        </section><pre>  two\n lines </pre>
        <table><tr><td>1<td>&#233;&#x1F600;&nbsp;!</table>a < b</article>"""
    blocks = [
        "A & B",
        "Short.",
        FIRST_PARAGRAPH,
        "x < y",
        "Linked item",
        "two lines",
        "1",
        "é😀 !",
        "a < b",
    ]
    assert extract_main_blocks(page) == blocks


def test_link_density_lowers_container_score():
    teasers = f"<p><a href=/more>{NOISE}</a> Read on." * 3
    assert extract_main_blocks(f"<div>{teasers}</div><div>{ARTICLE_HTML}</div>") == [
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]


def test_handles_edge_cases(spark):
    long_page = "<article>" + ARTICLE_HTML * 10_000
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "plain",
        "plain",
        f"&#{'9' * 5000};",
        long_page,
    ]
    df = with_clashing_columns(
        make_df(spark, "page_id long, html string", enumerate(pages))
    )
    result_df = extract_main_text(df)
    expected = [
        [],
        [],
        [],
        ["plain"],
        ["plain"],
        ["�"],
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000,
    ]
    assert collect_sorted(result_df, "blocks", by="page_id") == expected
    assert_extra_columns_preserved(result_df, "blocks")
    assert extract_main_text(df.limit(0)).collect() == []


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in sample_rows(data_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted(page_main_text(spark, data_dir)) == sorted(expected)
