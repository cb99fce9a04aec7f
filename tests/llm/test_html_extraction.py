import html
import re

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from stintwise.llm.html_extraction import extract_main_text
from stintwise.llm.html_outline import parse_outline
from stintwise.llm.wrappers import (
    PageNode,
    induce_wrapper,
    extract_article_texts,
    match_trees,
)
from tests import helpers
from tests.llm.made_up import (
    NO_BROADCAST_CONF,
    sort_null_safe,
    create_df,
    generate_prose,
)

PAGE_SCHEMA = "page_id long, url string, html string"
EXPECTED_TEXT_BY_HTML = {
    "<p>a &amp; b&nbsp;&#233;\n <b>bold</b>er<br>next<p>third": "a & b é bolder\nnext\nthird",
    "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->text": "text",
    "<header>site</header><nav>menu</nav><article><header><h1>Title</h1></header><p>Body"
    '<div class="ad-slot">Buy</div><p>More <span class=ad>Buy</span>text<form><label>Mail</form>'
    '<section id="userComments"><article><p>First!</article></section></article>'
    "<aside>side</aside><footer>end</footer>": "Title\nBody\nMore text",
    '<form><div class="has-sidebar"><h1>Title</h1><p>Body</div></form>': "Title\nBody",
    "<article><ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>": "one\ntwo\na\nb\nc",
    "<p hidden>no<p>yes<div style='display: none'>no</div><svg><text>no</svg>": "yes",
    "<div>" * 5000 + "deep</div><div>er": "deep\ner",
    "<![if x]><p>1 < 2<![odd[ y ]]><p>cut off<a href='": "1 < 2\ncut off",
    "<div class=top><h1>A rather long title</h1></div><div><p>Short": "A rather long title\nShort",
    "<main><h1>Title</h1><article><p>Body</article></main>": "Title\nBody",
    "": "",
}


def unmarked_page(number: int, article: list[str] | None = None) -> tuple[str, str]:
    """Return the HTML of a page with no semantic markup hints, and its expected article text."""
    title, *body = article or [
        generate_prose(10 * number + i, 5 + 30 * i) for i in range(3 + number % 2)
    ]
    paragraphs = "".join(f"<p>{text}</p>" for text in body)
    banner = "<div class=k>Sale ends soon</div>" if number % 2 else ""
    page = (
        f"{banner}<div class=a>{generate_prose(-1, 150)}</div><div class=b>{generate_prose(-2 - number % 2, 20)}</div>"
        f"<div class=c><h2>{title}</h2>{paragraphs}<div class=d>Tell your friends</div></div>"
        f"<div class=e><div class=f>{generate_prose(900 + number, 8)}</div></div>"
        f"<div class=g><a href=/{number}>{generate_prose(800 + number, 200)}</a></div>"
    )
    return page, "\n".join([title, *body])


@pytest.mark.parametrize(
    ("page", "text"),
    EXPECTED_TEXT_BY_HTML.items(),
    ids=range(len(EXPECTED_TEXT_BY_HTML)),
)
def test_extracts_text_from_single_page(page, text):
    assert extract_article_texts([parse_outline(page)]) == [text]


@pytest.mark.parametrize("n_pages", [3, 30])
def test_template_is_inferred_from_other_pages_without_markup_hints(n_pages):
    pages, articles = zip(*map(unmarked_page, range(1, n_pages + 1)), strict=True)
    assert extract_article_texts([parse_outline(page) for page in pages]) == list(
        articles
    )
    assert extract_article_texts([parse_outline(pages[0])]) != [articles[0]]


def test_removes_lines_shared_by_all_articles_but_keeps_lines_shared_by_some():
    articles = [
        [generate_prose(i, 40), *["A common saying"] * (i % 2)] for i in range(12)
    ]
    pages = [
        f"<article><p>{'<p>'.join(lines)}<p>Thanks for reading</article>"
        for lines in articles
    ]
    assert extract_article_texts([parse_outline(page) for page in pages]) == [
        "\n".join(lines) for lines in articles
    ]


def test_article_revisions_are_not_treated_as_boilerplate():
    articles = [
        ["Title", generate_prose(1, 90), generate_prose(2, 90), f"Updated {i} times"]
        for i in range(8)
    ]
    pages = [
        f"<article><h1>{lines[0]}</h1><p>{'<p>'.join(lines[1:])}</article>"
        for lines in articles
    ]
    assert extract_article_texts([parse_outline(page) for page in pages]) == [
        "\n".join(lines) for lines in articles
    ]


def test_tree_matching_preserves_order_and_prefers_larger_subtree():
    large = "<section><h1>a</h1><p>b</section>"
    small = "<div>c</div><pre>d</pre>"
    first, second = (
        PageNode.of_page(parse_outline(page)) for page in (large + small, small + large)
    )
    size, matched_nodes = match_trees(induce_wrapper([first]), second)
    assert (size, {node.tag for node in matched_nodes}) == (4, {"section", "h1", "p"})


MARKUP_STRATEGY = strategies.sampled_from(
    "<p>|</p>|<div>|</div>|<li>|<td>|</table>|<b>|</b>|<svg>|</svg>|<nav>|<h1>|<article>|<br/>|"
    "<p/>|<main>|<!--|-->|<![|<?|<|>|&|&#x110000;|word|<i hidden>|</i>|<a href=x>".split(
        "|"
    )
)


@settings(deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(MARKUP_STRATEGY, max_size=40).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(pages):
    for text in filter(
        None, extract_article_texts([parse_outline(page) for page in pages])
    ):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


@pytest.mark.parametrize(
    "limits", [{}, NO_BROADCAST_CONF], ids=["dealt by hash", "cut in a task"]
)
def test_handles_edge_case_rows_with_skewed_host(spark, limits):
    long_text = generate_prose(7, 100_000)
    rows = [
        (page_id, f"http://large.example/{page_id}", *unmarked_page(page_id))
        for page_id in range(1, 100)
    ]
    rows += [
        rows[0],
        (None, None, "<p>no host", "no host"),
        (200, None, "<p>no host", "no host"),
    ]
    rows += [
        (201, "http://b.example/", None, ""),
        (202, "http://c.example/", long_text, long_text),
    ]
    pages_df = create_df(spark, [row[:3] for row in rows], PAGE_SCHEMA).withColumn(
        "text", lit("clash")
    )
    with helpers.settings(spark, limits):
        extracted = extract_main_text(pages_df, cohort_pages=20).collect()
    assert sort_null_safe(extracted) == sort_null_safe(
        (*row[:2], row[3]) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(create_df(spark, [], PAGE_SCHEMA)).isEmpty()
