"""Tests for HTML main text extraction and frequency-based template removal. All pages are synthetic."""

import random
import re
from html import unescape
from string import ascii_lowercase

import pytest

from bandfunnel.llm import queries
from bandfunnel.llm.corpus import SCHEMAS
from bandfunnel.llm.html_blocks import Page
from bandfunnel.llm.site_templates import extract_main_text
from bandfunnel.sources.tables import create_literal_df
from tests.llm import corpora
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_same_rows,
    count_shuffle_bytes,
    create_session,
)

MARKUP_CASES = {
    "blocks": (
        "<h1>A</h1> b <i>c</i>d<br>e<ul><li>f<li>g</ul><table><tr><td>h<td>i</table>",
        "A|b cd|e|f|g|h|i",
    ),
    "references": (
        "<p> a\n\t b&nbsp;&amp;&#233;&#x41; &lt;p&gt; 1 < 2 &#" + "9" * 5000,
        "a b &éA <p> 1 < 2 �",
    ),
    "hidden": (
        "<title>t</title><SCRIPT>'</p>'</script ><!-- <p>c --><style>p{}</style><p hidden>h<p>a",
        "a",
    ),
    "attributes": (
        """<p title="a > b" data-class='ad'>a</p><p class=ad>b</p><p class="has-sidebar lead">c""",
        "a|c",
    ),
    "furniture": (
        "<header>h</header><nav><p>n</nav>a<form>f</form><aside>s</aside><div id='comments'><p>c</div>",
        "a",
    ),
    "article": (
        "<p>x<article><header><h1>A</h1></header><p>b <span class=ad>y</span>c<footer>z</article>w",
        "A|b c",
    ),
    "headline": (
        "<article><header class=entry-header><h1>A</h1><p class=header-ad>x</header><p>b</article>",
        "A|b",
    ),
    "masthead": ("<div class=site-header><h1>x</h1></div><p>a", "a"),
    "anchors": (
        "<h2 id=related-work>A</h2><p>b<h2 class=related>x</h2><div id=related-posts><h2>y</h2></div>",
        "A|b",
    ),
    "wrapped": (
        "<div class='content-sidebar'><main><p>a<div class=comments><article>b</article></div></main>c",
        "a",
    ),
    "unclosed": ("<p><b>a<br><p>b</b>c</i></div><p>d<!-- e", "a|bc|d"),
    "cut_off": ("<p>a<a href='b", "a"),
    "deep": ("<div>" * 50_000 + "a" + "</span>" * 50_000, "a"),
}


@pytest.mark.parametrize("name", MARKUP_CASES)
def test_parses_markup_like_a_browser(name):
    html, expected = MARKUP_CASES[name]
    assert "|".join(filter(None, Page(html).main_blocks())) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "empty_corpus"])
def test_extracts_articles_from_generated_pages(spark, request, folder):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.sub("</?b>", "", re.search("(?s)<article>(.*)</article>", html)[1]),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    folder = request.getfixturevalue(folder)
    pages = corpora.fetch_sql_rows(folder, "FROM pages")
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert_same_rows(
        queries.page_texts(spark, folder).drop("n_template_blocks"), expected
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["broadcast", "shuffled"]
)
def test_removes_per_host_boilerplate_regardless_of_markup(spark, settings):
    def make_div_page(story):
        return f"<div><div><a>Home</a></div><div>News</div></div><div><p>{story}<p>Follow us</div>"

    def make_full_text(story):
        return f"Home\nNews\n{story}\nFollow us"

    def make_byline_page(i):
        return (
            f"<article><p>story {i}<p>{'quote' if i < 6 else i}<p>The editors</article>"
        )

    cases = [
        *[
            (f"https://Big.example:80/{i}", make_div_page(f"story {i}"), f"story {i}")
            for i in range(12)
        ],
        *[("http://user@big.example/copy", make_div_page("copied"), "copied")] * 30,
        *[
            (f"http://small.example/{i}", make_div_page(i), make_full_text(i))
            for i in range(2)
        ],
        *[
            (url, make_div_page(i), make_full_text(i))
            for i, url in enumerate([None, None, None, "", "no host"])
        ],
        *[
            (
                f"http://mag.example/{i}",
                make_byline_page(i),
                f"story {i}\n{'quote' if i < 6 else i}",
            )
            for i in range(10)
        ],
        ("http://big.example/null", None, ""),
        ("http://big.example/empty", "", ""),
    ]
    rows = [(i % 5 or None, url, html) for i, (url, html, _) in enumerate(cases)]
    pages_df = create_literal_df(
        create_session(spark, settings), rows, SCHEMAS["pages"]
    ).selectExpr("*", "'other' AS text")
    texts_df = extract_main_text(corpora.with_conflicting_columns(pages_df)).select(
        "page_id", "url", "text"
    )
    assert_same_rows(
        texts_df, [(*row[:2], case[2]) for row, case in zip(rows, cases, strict=True)]
    )


def test_removes_section_menus_on_large_host_but_keeps_article_quotes(spark):
    sections = [
        ("<div><div>Sport</div><div>Results</div></div><div>{}</div>", "{}"),
        ("<div><div>Kultur</div><div>Bücher</div></div><div>{}</div>", "{}"),
        ("<main><div>Markets</div><div>{}</div></main>", "{}"),
        (
            "<main><div>Travel</div><article><p>{}<div>Markets</div><p>quote</article></main>",
            "{}\nMarkets\nquote",
        ),
    ]
    cases = [
        [template.format(f"story {i}") for template in section]
        for i, section in enumerate(sections * 120)
    ]
    rows = [(i, f"http://big.example/{i}", html) for i, (html, _) in enumerate(cases)]
    texts_df = extract_main_text(
        create_literal_df(spark, rows, SCHEMAS["pages"])
    ).select("page_id", "text")
    assert_same_rows(texts_df, [(i, text) for i, (_, text) in enumerate(cases)])


def test_shuffle_size_is_smaller_than_raw_article_text(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(20_000)
    ]
    stories = [" ".join(rng.choices(words, k=2000)) for _ in range(60)]
    rows = [
        (i, f"http://big.example/{i}", f"<div>Home</div><p>{story}")
        for i, story in enumerate(stories)
    ]
    pages_df = create_literal_df(
        create_session(spark, LARGE_DATA_CONFIG), rows, SCHEMAS["pages"]
    )

    def run_extraction():
        assert_same_rows(
            extract_main_text(pages_df).drop("url"),
            [(i, story, 1) for i, story in enumerate(stories)],
        )

    assert count_shuffle_bytes(spark, run_extraction) < 0.75 * sum(map(len, stories))
