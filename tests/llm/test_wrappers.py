"""Tests for article extraction. All sites and pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlewick.llm.article import select_article_blocks, drop_boilerplate_blocks
from candlewick.llm.page_tree import Page, match_trees, slots, truncate_tree
from candlewick.llm.queries import html_extraction
from candlewick.llm.wrappers import extract_articles
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_docs_df, generate_text, read_sample_rows

PAGES_SCHEMA = "page_id long, url string, html string"
MARKUP_FRAGMENTS = "<p> </p> <div> </div> <h1> <a> <article> <li> <td> <main> <!-- <script> < > &am x".split()


def line(seed: object, num_words: int = 25) -> str:
    return " ".join(generate_text(seed, num_words).split())


def article(number: int) -> list[str]:
    """Generate a headline followed by one to five paragraphs."""
    return [
        line((number, "head"), 5),
        *(line((number, n)) for n in range(1 + number % 5)),
    ]


def make_html_paragraphs(lines: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in lines)


def make_html_links(seed: object) -> str:
    return "".join(f'<li><a href="/{n}">{line((seed, n), 6)}</a>' for n in range(4))


def marked_site(number: int) -> str:
    headline, *body = article(number)
    return f"""<!DOCTYPE html><html><head><title>{headline}</title><script>let s = "</p><p>";</script>
        <body><form><div class="page has-sidebar"><header><h1>Site</h1></header>
        <nav><ul>{make_html_links(number)}</ul></nav><div id="cookieBar">{line((number, "cookie"))}</div>
        <main><article><header><h1>{headline}</h1></header>{make_html_paragraphs(body[:1])}
        <div class="ad-slot">{line((number, "ad"))}</div>{make_html_paragraphs(body[1:])}
        <form>Your name <input></form><p hidden>unseen</p><footer>{line(-number, 4)}</footer>
        </article><section class="comments"><article>{line((number, "c"), 200)}</article></section>
        </main><aside>{line((number, "side"))}</aside></div></form>"""


def unmarked_site(number: int) -> str:
    """Build a page whose boilerplate can only be detected by comparing it with other pages."""
    headline, *body = article(number)
    banner = f"<div>{line((number, 'banner'), 8)}</div>" * (number % 3 == 0)
    comments = "".join(
        f"<div><p>{line((number, n, 'r'), 12)}</p></div>" for n in range(number % 4)
    )
    return f"""<div>Welcome to the site</div>{banner}<div><div><h1>{headline}</h1>{make_html_paragraphs(body)}
        <p>Please pass this story on.</p><ul>{make_html_links(number)}</ul></div><div>{comments}</div></div>
        <div><p>{line((number, "teaser"), 30)}</p></div><div>All rights reserved.</div>"""


def flat_site(number: int) -> str:
    headline, lead, *body = article(number)
    return f"""<div class="k1">{line((number, "top"), 6)}</div><h1>{headline}</h1><p>{lead}</p>
        <div class="zq">{make_html_paragraphs(body)}</div><div class="xv"><p>{line(-number, 9)}</p></div>"""


def table_site(number: int) -> str:
    headline, *body = article(number)
    return f"""<table><tr><td><ul>{make_html_links(number)}</ul><td><h2>{headline}</h2>{"<br>".join(body)}
        <td>{line((number, "side"), 10)}</table>"""


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_extracts_articles_from_four_site_layouts(
    spark, like_a_cluster, broadcast_bytes
):
    rows, expected = [], []
    for site in (marked_site, unmarked_site, flat_site, table_site):
        for number in range(12):
            host = site.__name__.upper() if number % 2 else site.__name__
            url = f"https://{host}.example/{number}"
            rows.append((number, url, site(number)))
            expected.append((number, url, "\n".join(article(number))))
    pages_df = create_docs_df(spark, rows, PAGES_SCHEMA)
    assert_same_rows(
        extract_articles(pages_df, broadcast_bytes=broadcast_bytes), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_small_sections_of_large_host_get_separate_wrappers(spark, broadcast_bytes):
    page_counts = {marked_site: 204, unmarked_site: 12, flat_site: 12, table_site: 12}
    url = "https://large.example/"
    rows = [
        (n, url, site(n)) for site, count in page_counts.items() for n in range(count)
    ]
    result_df = extract_articles(
        create_docs_df(spark, rows, PAGES_SCHEMA), broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(result_df, [(n, url, "\n".join(article(n))) for n, _, _ in rows])


def test_layout_with_too_few_articles_falls_back_to_most_similar_layout(spark):
    pages = [(n, marked_site(n)) for n in range(220)] + [
        (n, unmarked_site(n)) for n in range(12)
    ]
    pages += [(13, f"{unmarked_site(13)}<center>{line('once', 3)}</center>")]
    pages += [
        (14, f"{unmarked_site(14)}<address>{line(n, 3)}</address>") for n in range(4)
    ]
    url = "https://large.example/"
    result_df = extract_articles(
        create_docs_df(spark, [(n, url, page) for n, page in pages], PAGES_SCHEMA)
    )
    assert_same_rows(result_df, [(n, url, "\n".join(article(n))) for n, _ in pages])


def test_extract_articles_handles_edge_cases(spark):
    long_article = [line(n) for n in range(3000)]
    cases = [
        (1, "http://a.example/", None, ""),
        (2, None, "", ""),
        (None, "no url", "just <b>te</b>xt, 1 < 2", "just text, 1 < 2"),
        (3, "", "<p title='a>b'>&lt;p&gt; &amp;amp;\n &#233;&nbsp;x", "<p> &amp; é x"),
        (3, "", "<p>left<p>open<!-- cut", "left\nopen"),
        (4, "http://alone.example/", marked_site(4), "\n".join(article(4))),
        *[(5, "http://copies.example/", marked_site(5), "\n".join(article(5)))] * 6,
        (
            6,
            "http://long.example/",
            "".join(f"<div>{t}</div>" for t in long_article),
            "\n".join(long_article),
        ),
        (7, "http://deep.example/", "<div><span>" * 5000 + "deep", "deep"),
    ]
    result_df = extract_articles(
        create_docs_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    assert_same_rows(
        result_df, [(page_id, url, text) for page_id, url, _, text in cases]
    )


@pytest.mark.parametrize(
    "markup",
    [
        "<div class=k><h1>A</h1><p>one one</div><div class=j>x</div><div class=k><p>two</div>",
        "<div><h1>A</h1><p>one one<p>two<div><h3>Comments (2)</h3><p>me too<p>not me</div></div>",
        "<div><h1>A</h1><p>one one<p>two</div><div>"
        + "<div class=r><h4>Jo</h4><p>agree</div>" * 9,
        "<title>A</title><h1>Site</h1><div><header><h1>A</h1></header><p>one one<p>two</div>",
        "<article><h2>A</h2><p>one one<p>two</article><div><p>a longer teaser here</div>",
        "<div><h1>A</h1><div>one one</div><div>two</div></div><div>x</div>",
        "<div class=c1><h1>A</h1><p>one one<p class=9ad3>two</div><div class=c2>x</div>",
    ],
    ids=[
        "split",
        "labelled",
        "records",
        "own header",
        "no headline",
        "bare",
        "numbered classes",
    ],
)
def test_selects_article_blocks_from_single_page(markup):
    page = Page(markup)
    blocks = select_article_blocks(
        page, drop_boilerplate_blocks(page), range(len(page.nodes)), {}
    )
    assert [block.text for block in blocks] == ["A", "one one", "two"]


def test_detects_boilerplate_class_or_id_after_other_class_names(spark):
    grid_classes = "col-xs-12 col-sm-8 col-md-9"
    page = f"""<title>A</title><article class="{grid_classes} tag-social"><h1>A</h1><p>one one<p>two
        <div class="{grid_classes} comments">{line("remark")}</div>
        <div class="{grid_classes}" id="advert">{line("advert")}</div></article>"""
    result_df = extract_articles(
        create_docs_df(spark, [(1, "http://a.example/", page)], PAGES_SCHEMA)
    )
    assert_same_rows(result_df, [(1, "http://a.example/", "A\none one\ntwo")])


def test_empty_input_returns_no_rows(spark):
    assert extract_articles(create_docs_df(spark, [], PAGES_SCHEMA)).collect() == []


def test_match_trees_skips_inserted_sibling():
    template_nodes = Page(
        "<div><h1>a</h1><p>b</p></div><div><ul><li>c</ul></div>"
    ).nodes
    page_nodes = Page(
        "<div>new</div><div><h1>d</h1><p>e<p>f</div><div><ul><li>g</ul></div>"
    ).nodes
    assert match_trees(template_nodes, page_nodes) == {0: 0} | {
        node: node - 1 for node in range(2, 8)
    }


@settings(max_examples=500)
@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=30).map("".join))
def test_handles_arbitrary_markup(markup):
    page = Page(markup)
    assert match_trees(page.nodes, page.nodes) == {n: n for n in range(len(page.nodes))}
    page_slots = slots(truncate_tree(page.nodes, 4), page.nodes)
    assert set(
        select_article_blocks(page, drop_boilerplate_blocks(page), page_slots, {})
    ) <= set(page.blocks)


def test_html_extraction_on_sample_pages(spark, market):
    expected = []
    for page_id, url, markup in read_sample_rows(
        market, "pages", "page_id", "url", "html"
    ):
        article_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(html_extraction(spark, market), expected)
