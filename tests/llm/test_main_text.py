"""Tests for main text extraction from synthetic HTML pages."""

from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import collect_tuples
from tests.llm.samples import random_text, with_clashing_columns
from topicloom.llm.main_text import max_scoring_span, extract_main_text, learn_weights

BOILERPLATE_HTML = """<!DOCTYPE html><html><head><title>Site</title><style>p {}</style><script>t = "</p>";</script></head>
<body class="has-sidebar"><header><h1>The site's name</h1></header><div id="cookie-notice"><p>We bake cookies.</div>
<nav><ul><li><a href="/?a>b">Home</a><li><a href=/more>More</a></ul></nav><!-- <p>hidden words</p> -->
<{wrapper}><h1>Fish &amp; chips</h1><p>A first   paragraph, with <a href="#">a link</a>, <b>bo</b>ld
type&nbsp;and &#x1F600; in it.<div class="ad slot"><p>Buy many things today, for they are very cheap.</p></div>
<p>One line about 1 &lt; 2 and other facts<br>and another line that closes the text.<ul><li>The only item of a list
that has some words</ul></{wrapper}><aside><p>{filler}</p></aside><form><label>Your name</label><input></form>
<section class="comments"><article><p>{filler}</p></article></section><footer>&copy; nobody</footer>"""
ARTICLE = (
    "Fish & chips\nA first paragraph, with a link, bold type and \U0001f600 in it.\n"
    "One line about 1 < 2 and other facts\nand another line that closes the text.\n"
    "The only item of a list that has some words"
)


def make_pages_df(spark, htmls, articles=None):
    rows = [
        (i, f"page/{i}", html, articles and articles[i]) for i, html in enumerate(htmls)
    ]
    return with_clashing_columns(
        spark.createDataFrame(
            rows, "page_id long, url string, html string, known string"
        )
    )


def extract_texts(pages_df, weights):
    return [
        row.text
        for row in extract_main_text(pages_df, weights).orderBy("page_id").collect()
    ]


def table_layout(seed: int) -> tuple[str, str]:
    """Return ``(html, article)`` with the article in nested divs between table cells of unmarked boilerplate text."""
    blocks = [random_text(seed * 10 + i, 2 + (seed + i) % 4 * 9) for i in range(6)]
    divs = "".join(f"<div><div>{block}</div></div>" for block in blocks)
    return (
        f"<table><tr><td>{random_text(seed, 9)}</td><td>{divs}</td><td>{random_text(-seed, 8)}</td></table>",
        "\n".join(blocks),
    )


@given(st.lists(st.integers(-9, 9)))
def test_max_scoring_span_matches_brute_force(scores):
    sums = [
        sum(scores[start:end]) for start, end in combinations(range(len(scores) + 1), 2)
    ]
    assert sum(scores[max_scoring_span(scores)]) == max([0, *sums])


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_with_or_without_article_tag(spark, wrapper):
    pages_df = make_pages_df(
        spark,
        [
            BOILERPLATE_HTML.replace("{wrapper}", wrapper).replace(
                "{filler}", random_text(1, 300)
            )
        ]
        * 2,
    )
    assert (
        extract_texts(pages_df, learn_weights(pages_df))
        == extract_texts(pages_df, {})
        == [ARTICLE] * 2
    )


def test_supervised_weights_handle_layout_where_priors_fail(spark):
    weights = learn_weights(
        make_pages_df(spark, *zip(*map(table_layout, range(1, 200)))), label="known"
    )
    assert all(
        (score > 0) == kind.endswith("word") for (_, kind), score in weights.items()
    )
    htmls, articles = zip(*map(table_layout, range(200, 240)))
    assert extract_texts(make_pages_df(spark, htmls), weights) == list(articles)
    assert not set(extract_texts(make_pages_df(spark, htmls), {})) & set(articles)


def test_extracts_article_from_page_wrapper_but_not_from_other_boilerplate(spark):
    article = '<article><h1>A title</h1><form>Vote now</form><p class="sidebar">Aside</p><p>The story.</p></article>'
    cases = {
        f"<form><nav>Home</nav><label>Search</label>{article}<footer>Imprint</footer></form>": "A title\nThe story.",
        f'<div class="layout sidebar-right">{article}<div id="sidebar">More to read</div></div>': "A title\nThe story.",
        f'<form><div class="comments">{article}</div></form>': "",
        f"<aside>{article}</aside>": "",
        "<form><h1>Sign in</h1><p>Please give your name.</p></form>": "",
    }
    pages_df = make_pages_df(spark, list(cases))
    assert (
        extract_texts(pages_df, learn_weights(pages_df))
        == extract_texts(pages_df, {})
        == list(cases.values())
    )


def test_edge_case_pages(spark):
    long_text = random_text(1, 100_000)
    cases = {
        None: "",
        "": "",
        "<nav>only a menu": "",
        "<form>search<main>wrapped in a form</main>send</form>": "wrapped in a form",
        "bare & <broken text": "bare &",
        "<div>" * 20_000 + long_text + "</p></span>" * 20_000: long_text,
        "<p>first tie</p>" + "<hr>" * 9 + "<p>later tie</p>": "first tie",
        "<![oops[ x ]]><p>&#xD800; &#" + "9" * 5_000 + "; kept": "� � kept",
    }
    pages_df = make_pages_df(spark, list(cases)).union(
        make_pages_df(spark, ["again"] * 2).replace(0, None).replace("page/0", None)
    )
    actual = extract_main_text(pages_df, learn_weights(pages_df)).collect()
    assert [row[2:] for row in actual] == [
        (text, len(text)) for text in [*cases.values(), "again", "again"]
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            extract_main_text(
                make_pages_df(spark, []), learn_weights(make_pages_df(spark, []))
            )
        )
        == []
    )
