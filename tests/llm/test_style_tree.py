"""Tests for main-text extraction. All pages, including their comments and notices, are synthetic."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricestrata.llm import queries
from pricestrata.llm.dom import Page
from pricestrata.llm.style_tree import (
    StyleTreeConfig,
    extract_main_text,
    flag_important_texts,
)
from pricestrata.sources.scratch import create_local_df
from tests.llm.corpus import to_sorted_tuples, generate_text, with_conflicting_columns

SEMANTIC_PAGE_HTML = """<html><head><title>Tab</title><script>let a = "</p><p>code";</script></head>
<body class="has-sidebar"><form><div class="layout with-sidebar">
<header><h1>Site</h1><nav><a href="/">Home</a></nav></header>
<div id="cookie-notice">We use cookies</div>
<main><article><header class="entry-header"><h1>The  headline</h1></header>
<p>First &amp; <b>fore</b>most,<br>a <span class="ad">buy</span>rather long opening sentence
<p>Second<!-- <p>no --> one<p hidden>Unseen</p><div class="ad-slot">Advert</div>
<ul><li>a point<li><a href="/x">a link</a></ul><pre><span class="comment"># code</span></pre>
<footer>Filed under</footer></article>
<section id="comments"><article><p>Nice post</p></article></section></main>
<aside>Other stories</aside><div>Imprint</div></div></form>"""
SEMANTIC_PAGE_TEXT = [
    "The headline",
    "First & foremost, a rather long opening sentence",
    "Second one",
    "a point",
    "a link",
    "# code",
]


def run_extraction(spark, pages, *settings):
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, "page_id long, url string, html string")
    )
    return to_sorted_tuples(extract_main_text(pages_df, *settings).drop("url"))


def make_non_semantic_page(page_number, article_seed):
    return (
        f"<div class=a><div>Start</div><div>All the news of day {page_number}</div></div>"
        f"<div class=b><h2>{generate_text(article_seed, 5)}</h2><p>{generate_text(article_seed + 500)}</p><p>Signed, us.</p>"
        f"<div class=c>Tell your friends about us</div></div><div>{generate_text(page_number % 2, 80)}</div>"
    )


def test_extracts_article_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        paragraphs = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].split("<p>")
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", p)).split()) for p in paragraphs
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert to_sorted_tuples(queries.main_texts(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_entropy_alone_removes_site_template_despite_duplicate_pages(
    spark, without_broadcasts
):
    article_seeds = [*range(10, 50), *[10] * 20]
    pages = [
        (n, f"https://News.example:8/{n}", make_non_semantic_page(seed, seed))
        for n, seed in enumerate(article_seeds)
    ]
    pages.append((99, "https://other.example/", "<div class=a><div>Start</div></div>"))
    articles = (
        f"{generate_text(seed, 5)}\n\n{generate_text(seed + 500)}\n\nSigned, us."
        for seed in article_seeds
    )
    expected = [*enumerate(articles), (99, "Start")]
    assert run_extraction(
        spark, pages, StyleTreeConfig(furniture_weight=1)
    ) == to_sorted_tuples(expected)


def test_removes_rotating_ads_without_markup_hints(spark):
    pages = [
        (
            n,
            f"http://a.example/{n}",
            f"<div>{generate_text(n % 15, 9)}</div><div>{generate_text(n + 100)}</div>",
        )
        for n in range(60)
    ]
    assert run_extraction(spark, pages) == to_sorted_tuples(
        (n, generate_text(n + 100)) for n in range(60)
    )


def test_handles_single_page_sites_and_edge_cases(spark):
    long_text = generate_text(1, 200_000)
    pages = [
        (1, "http://a.example/", SEMANTIC_PAGE_HTML),
        (2, None, None),
        (3, "no url", ""),
        (4, None, "1 < 2 plain text"),
        (4, None, "1 < 2 plain text"),
        (
            None,
            "http://b.example/",
            "<nav>Menu</nav><article></article><footer>End</footer>",
        ),
        (5, "http://c.example/", "<div>" * 3_000 + long_text),
        (
            6,
            "http://d.example/",
            "<div><a href=1>One</a> <a href=2>Two</a></div><div>Story</div>",
        ),
        (
            7,
            "http://e.example/",
            f"<div>{long_text}</div><article><a href=1>A teaser</a></article>",
        ),
    ]
    expected_texts = [
        "\n\n".join(SEMANTIC_PAGE_TEXT),
        "",
        "",
        *["1 < 2 plain text"] * 2,
        "",
        long_text,
        "Story",
        long_text,
    ]
    assert run_extraction(spark, pages) == to_sorted_tuples(
        zip((page[0] for page in pages), expected_texts, strict=True)
    )


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []) == []


@pytest.mark.parametrize(
    ("styles", "presentation", "stays"), [(1, 0.0, False), (20, 0.9, True)]
)
def test_repeated_text_is_kept_only_when_layout_varies(styles, presentation, stays):
    stats = {"styles": styles, "presentation": presentation, "content": 0.1}
    element = {"parent": -1, "prior": 1.0, "has_text": True, "is_body": False, **stats}
    assert flag_important_texts([element], StyleTreeConfig()) == [stays]


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' x&;!-", "p", "div", "svg", "td", "class", "script"])
    )
)
@settings(deadline=None, max_examples=300)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    page = Page("".join(fragments))
    assert len(page.furniture()[0]) == len(page.nodes)
    assert all(text and text == " ".join(text.split()) for _, text in page.blocks)


@pytest.mark.parametrize(
    "piece", ["<", "<a ", '<a b="', "<!--", "<script ", "</b>", "&#1111"]
)
def test_malformed_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    Page(piece * 100_000 + "&#" + "1" * 5_000)
    assert time.process_time() - start_time < 5
