"""Tests for main text extraction across layouts. Pages are synthetic, some deliberately malformed."""

import html as entities
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fluxweave.llm import html_extraction
from fluxweave.llm.html_blocks import parse_blocks
from fluxweave.llm.html_extraction import (
    extract_main_text,
    fused_ratios,
    extract_page_text,
)
from tests.llm.corpus import assert_passes_columns_through, sort_rows, make_texts_df

PAGES_SCHEMA = "page_id bigint, html string"
FIRST_PARAGRAPH = "The river rose overnight, and the lower meadows were flooded. Nobody was hurt, luckily."
SECOND_PARAGRAPH = (
    "By noon the water had begun to fall; the road, however, stays closed until Friday."
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><h2>Later</h2><ul><li>Boots<li>Sandbags</ul><p>{SECOND_PARAGRAPH}"
ARTICLE_TEXT = f"Flood {FIRST_PARAGRAPH} Later Boots Sandbags {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news of the valley</a></ul>"
COMMENT_TEXT = (
    "I saw it too, and, to be honest, it was not that bad. Really, it was not."
)
COMMENTS_HTML = f"<p>{COMMENT_TEXT}</p>" * 9

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id='comments'><article>{COMMENTS_HTML}</article></section></main><aside>{COMMENTS_HTML}</aside>"
    "<footer>&copy; Valley News, all rights reserved.</footer>",
    "named": f"<div class='cookie-notice'>{COMMENTS_HTML}</div><div class='page has-sidebar'>"
    f"<div class='story'>{ARTICLE_HTML}<div class='adSlot'>Buy boots, now!</div></div></div>",
    "unnamed": f"<div class='a'>{NAV_LINKS_HTML}</div><div class='b'><div class='c'>{ARTICLE_HTML}</div>"
    "<div class='d'><p>Weather</p><p>Sunny.</p></div></div><div class='e'>Valley News</div>",
    "anonymous": f"<div>{NAV_LINKS_HTML}</div><div><p>We use cookies.</div><div>{ARTICLE_HTML}</div>"
    f"<div>{f'<div><p>{COMMENT_TEXT}</div>' * 20}</div><div><p>Valley News, since 1901.</div>",
    "numbered": f"<div class='c1'>{ARTICLE_HTML}</div>"
    + f"<div class='c2'><p>{COMMENT_TEXT}</div>" * 20,
    "one region per block": f"<div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>"
    + "".join(
        f"<div>{text}</div>"
        for text in (FIRST_PARAGRAPH, "Later", "Boots", "Sandbags", SECOND_PARAGRAPH)
    ),
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Valley News</table>",
    "form": f"<form><div>{NAV_LINKS_HTML}</div><div id='x'>{ARTICLE_HTML}</div></form><form><p>Sign up.</form>",
    "comments open": "<h1>Flood</h1><article class='post comments-open'>"
    + ARTICLE_HTML.removeprefix("<h1>Flood</h1>"),
    "wrapped": f"<div class='content-sidebar-wrap'><article>{ARTICLE_HTML.replace('h1', 'h2')}</article>"
    f"<div class='sidebar'>{COMMENTS_HTML}</div></div>",
    "sections": f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><section id='social-impact'><h2>Later</h2>"
    f"<ul><li>Boots<li>Sandbags</ul></section><section id='related-work'><p>{SECOND_PARAGRAPH}</section>",
    "list of comments": f"<main>{ARTICLE_HTML}<ol class='commentlist'>{f'<li><p>{COMMENT_TEXT}' * 9}</ol></main>",
    "thread": f"<article>{ARTICLE_HTML}<div id='disqus_thread'>{COMMENTS_HTML}</div></article>",
    "unknown box": f"<article>{ARTICLE_HTML}<div id='zx'>{'<div><p>Nice post!</div>' * 9}</div></article>",
    "article named like furniture": f"<div>{NAV_LINKS_HTML}</div><div class='widget'>{ARTICLE_HTML}</div>",
    "title in a box": "<div class='a'><div class='b'><h1>Flood</h1></div><div class='ad'>Buy!</div>"
    f"<div class='c'>{ARTICLE_HTML.removeprefix('<h1>Flood</h1>')}</div></div><div>Valley News</div>",
    "bare": f"<head><title>Site</title><style>p{{}}</style></head><div>{NAV_LINKS_HTML}</div>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_fused_ratios_identify_articles_without_semantic_markup(
    medium_folder, monkeypatch
):
    cases = []
    for page in pq.read_table(f"{medium_folder}/pages.parquet")["html"].to_pylist():
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(entities.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        generic_html = re.sub("(</?)(article|footer|nav|div)[^>]*>", r"\1div>", page)
        cases.append((generic_html, text))
    # The ratios cannot distinguish a very short article from an ad.
    assert all(
        extract_page_text(page) == text for page, text in cases if len(text) > 150
    )

    def stub_fused_ratios(blocks):
        scores, mostly_links = fused_ratios(blocks)
        return dict.fromkeys(scores, 1.0), mostly_links

    untitled_cases = [
        (page.replace("h1>", "h2>"), text) for page, text in cases if len(text) > 1_000
    ]
    assert untitled_cases and all(
        extract_page_text(page) == text for page, text in untitled_cases
    )
    monkeypatch.setattr(html_extraction, "fused_ratios", stub_fused_ratios)
    assert not any(extract_page_text(page) == text for page, text in untitled_cases)


@given(
    st.lists(
        st.tuples(
            st.sampled_from("ab"), st.lists(st.text("x.,", min_size=1), min_size=1)
        )
    )
)
def test_fused_ratios_match_reference_formula(regions):
    page = "".join(
        f"<div class={name}><p>{'<p>'.join(paragraphs)}</div>"
        for name, paragraphs in regions
    )
    regions_by_class, expected = defaultdict(list), {}
    for name, paragraphs in regions:
        regions_by_class[name].append(paragraphs)
    for name, class_regions in regions_by_class.items():
        text, counts = "".join(map("".join, class_regions)), (
            len(class_regions),
            sum(map(len, class_regions)),
        )
        n_punctuation = len(text) - text.count("x")
        per_region, per_block = (
            len(text) / n * (1 + n_punctuation / n) for n in counts
        )
        expected[name] = pytest.approx((per_region * per_block) ** 0.25)
    scores, _ = fused_ratios(parse_blocks(page)[1])
    assert {min(path.parent.names): score for path, score in scores.items()} == expected


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;c&gt;\n\t&#233; un<b>bold<br>x<p>y", "a&b <c> é unbold x y"),
        (
            "<script>var t = '</p>';</script><!-- <p>no</p> --><p>a<span hidden>no</span>b",
            "ab",
        ),
        (
            "<div class=ad>Buy, buy, buy!</div><article><header><h1>T</h1></header><p>a",
            "T a",
        ),
        (
            "<article><p>See <a href=x>this page</a>.<table><tr><td>1<td>2",
            "See this page. 1 2",
        ),
        ("plain text, 1 < 2 &amp", "plain text, 1 < 2 &"),
        ("<![odd]><p>a &#" + "9" * 5_000 + ";<p class='never closed", "a \ufffd"),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, "deep"),
        (f"<nav>{NAV_LINKS_HTML}</nav><footer>Valley News.</footer>", ""),
        (NAV_LINKS_HTML, ""),
    ],
    ids=range(9),
)
def test_strips_markup_and_normalizes_whitespace(html, text):
    assert extract_page_text(html) == text


@given(
    st.lists(
        st.sampled_from([*'<>/&;!-[ ="a#', "<p>", "</p>", "<td>", "<svg>", "</div>"])
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_handles_edge_cases_empty_input_and_extra_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<p>c." * 50_000),
    ]
    actual = (
        extract_main_text(make_texts_df(spark, rows, PAGES_SCHEMA))
        .drop("html")
        .collect()
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (4, " ".join(["c."] * 50_000)),
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert extract_main_text(make_texts_df(spark, [], PAGES_SCHEMA)).count() == 0
    assert_passes_columns_through(
        extract_main_text, make_texts_df(spark, [(1, "<p>a")], PAGES_SCHEMA)
    )
