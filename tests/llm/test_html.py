"""All pages written out here are made up for the tests."""

import html
import itertools
import re

import numpy as np
import pytest

from boardpress.llm import plans
from boardpress.llm.html.dom import Forest
from boardpress.llm.html.extraction import (
    extract_main_text,
    fit_content_model,
    stock_content_model,
)
from boardpress.llm.html.layouts import generate_labelled_pages
from boardpress.llm.html.tree_model import sum_product
from tests.llm.support import create_documents_df, random_text, read_table_rows
from tests.support.tables import assert_same_rows, create_df

SCHEMA = "page_id long, url string, html string"
FIRST = random_text(1, 70)
SECOND = random_text(2, 45)
OTHER = random_text(3, 25)
LINKS = "".join(
    f'<li><a href="/{word}">{word}</a>'
    for word in ("Home", "World", "Sport", "About us")
)
ARTICLE = f"<h1>The title</h1><p>{FIRST}</p><h2>More</h2><p>Yes.</p><p>{SECOND}</p>"
COMMENT = f"<article><p>{random_text(4, 150)}</p></article>"
MAIN_TEXT = f"The title\n{FIRST}\nMore\nYes.\n{SECOND}"

LAYOUTS = {
    "elements": f"""<header><h1><a href="/">Site</a></h1><nav><ul>{LINKS}</ul></nav></header><main>
        <article>{ARTICLE}</article><aside><h3>See also</h3><p>{OTHER}</p></aside></main><footer>{OTHER}</footer>""",
    "names": f"""<div id="topNav"><ul>{LINKS}</ul></div><div class="cookie-bar"><p>{OTHER}</p><button>OK</button></div>
        <div class="page has-sidebar"><div class="entry-content">{ARTICLE}</div>
        <div id="sidebar"><p>{OTHER}</p></div></div><div class="site_footer">{OTHER}</div>""",
    "clutter inside": f"""<article><header><h1>The title</h1></header><p>{FIRST}</p><div class="ad-slot">{OTHER}</div>
        <h2>More</h2><p>Yes.<p>{SECOND}</p><form><p>Sign up now</p><input><button>Go</button></form>
        <section id="comments"><h3>3 replies</h3>{COMMENT * 3}</section></article>""",
    "table": f"""<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Copyright <a href="/">Site</a></table>""",
    "meaningless names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{OTHER}</div>
        <div class="x3"><div class="x4">{ARTICLE}</div><div class="x5"><h3>Top</h3><ul>{LINKS}</ul></div></div>
        <div class="x6"><p>{OTHER}</p></div>""",
    "bare": ARTICLE,
    "in a form": f"""<form><div id="nav">{LINKS}</div><div id="main">{ARTICLE}</div><footer>{OTHER}</footer></form>""",
    "links inside": f"""<nav>{LINKS}</nav><article><h1><a href="/">The title</a></h1><p>{FIRST}<h2>More</h2>
        <p><a href="/">Yes.</a><p>{SECOND}</article>""",
    "in two parts": f"""<div class="story"><h1>The title</h1><p>{FIRST}</div><div class="advert">{OTHER}</div>
        <div class="story"><h2>More</h2><p>Yes.<p>{SECOND}</div>""",
    "many comments": f"""<article>{ARTICLE}<div id="comments">{f"<p>{OTHER}" * 300}</div></article>""",
    "many adverts": f"""<article>{ARTICLE}{f"<div class=ad>{OTHER}</div>" * 200}</article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(layout):
    assert stock_content_model().extract(
        [f"<html><body>{LAYOUTS[layout]}</body></html>"]
    ) == [MAIN_TEXT]


# None of these attribute values appear in the model's training data.
TOPIC_ELEMENTS = [
    'section id="side-effects"',
    'section id="search-methods"',
    'section id="discussion"',
    'section id="navigation-at-sea"',
    'section aria-label="Social history"',
    'div class="table-responsive"',
    'div class="commentary"',
    'div class="share-prices"',
    'div id="related-work"',
]


@pytest.mark.parametrize("opening", TOPIC_ELEMENTS)
@pytest.mark.parametrize(
    "inner",
    ["<h2>More</h2><p>Yes.<p>{}</p>", "<table><tr><td>More<td>Yes.<tr><td>{}</table>"],
)
def test_keeps_content_with_topic_specific_attributes(opening, inner):
    element = f"<{opening}>{inner.format(SECOND)}</{opening.split()[0]}>"
    page = f"<nav>{LINKS}</nav><article><h1>The title</h1><p>{FIRST}</p>{element}</article><footer>{OTHER}</footer>"
    assert stock_content_model().extract([page]) == [MAIN_TEXT]


def test_keeps_article_with_misleading_classes_and_drops_unseen_boilerplate():
    title, body = ARTICLE.split("</h1>")
    tagged_page = f'<nav>{LINKS}</nav>{title}</h1><article class="post tag-cookies category-ads">{body}</article>'
    unseen_page = f"""<div class="cookie-wall"><p>{OTHER}</p><button>OK</button></div><div class="burger">{LINKS}</div>
        <article>{ARTICLE}<div class="ad-leaderboard">{OTHER}</div></article>
        <div class="reader-feedback"><p>{OTHER}</p></div><div class="smallprint">{OTHER}</div>"""
    assert stock_content_model().extract([tagged_page, unseen_page]) == [MAIN_TEXT] * 2


@pytest.mark.parametrize(
    ("inline", "kept"),
    [
        ('<span class="advert">Buy <span>this</span> now</span>', ""),
        ('<ins class="adsbygoogle">Buy now</ins>', ""),
        ('<a class="sponsored" href="/">Buy now</a>', ""),
        ("<button>Share</button>", ""),
        ("<span hidden>unseen</span>", ""),
        ("<script src=a.js/>track()</script>", ""),
        ('<script src="a.js"/>then<script>track()</script>', " then"),
        ("<video><source src=a>Your browser cannot play this.</video>", ""),
        ("<svg><svg/><svg><text>inner</text></svg><text>outer</text></svg>", ""),
        ("<video src=a>never closed", " never closed"),
        (
            'by <span class="author">Somebody</span>, <ins>added</ins>',
            " by Somebody, added",
        ),
    ],
)
def test_removes_inline_boilerplate_and_keeps_surrounding_text(inline, kept):
    page = f"<article><h1>The title</h1><p>{FIRST} {inline} {SECOND}</p><p>Yes. {inline}</p></article>"
    assert stock_content_model().extract([page]) == [
        f"The title\n{FIRST}{kept} {SECOND}\nYes.{kept}"
    ]


def test_precision_and_recall_on_held_out_layouts():
    pages, texts = zip(*generate_labelled_pages(300, seed=1))
    actual, expected = (
        set("\n".join(group).split("\n"))
        for group in (stock_content_model().extract(pages), texts)
    )
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected))


def test_sum_product_matches_brute_force():
    forest = Forest(["<div><p>a</p>b</div>c", "d"])
    rng = np.random.default_rng(0)
    node_scores = rng.normal(size=(len(forest.tag), 3))
    edge_scores = rng.normal(size=(3, 3))
    child_ids = np.flatnonzero(forest.depth)
    node_ids = np.arange(len(node_scores))
    marginals = np.zeros_like(node_scores)
    pair_marginals = np.zeros_like(edge_scores)
    for states in map(np.array, itertools.product(range(3), repeat=len(node_scores))):
        edge_states = states[forest.parent[child_ids]], states[child_ids]
        weight = np.exp(
            node_scores[node_ids, states].sum() + edge_scores[edge_states].sum()
        )
        marginals[node_ids, states] += weight
        np.add.at(pair_marginals, edge_states, weight)
    for actual, expected in zip(
        sum_product(forest, node_scores, edge_scores), (marginals, pair_marginals)
    ):
        assert actual == pytest.approx(expected / marginals[0].sum())


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &eacute;&#x41;&#66;<P>d<br/>e",
            ["a bc &lt; éAB", "d", "e"],
        ),
        (
            '<title>t</title><SCRIPT>x="</p>"</SCRIPT><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        ("a</div></p>b<p>c<!-- never closed", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + "; &#00000000065;<a href='", ["� A"]),
    ],
    ids=["inline", "silent", "unbalanced", "references"],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert Forest([page]).texts == blocks


def test_query_extracts_article_from_each_page(spark, large_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        large_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block)).split()
            for block in re.split("<p>|</h1>", article)
        )
        text = "\n".join(" ".join(words) for words in blocks if words)
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(plans.page_texts(spark, large_dir), expected)


def test_model_learns_custom_rule_from_labelled_pages(spark):
    labelled = [
        (f"<p>{random_text(n, 50)}</p><aside><p>note {n}</p></aside>", f"note {n}")
        for n in range(60)
    ]
    model = fit_content_model(
        create_df(spark, [*labelled, (None, "x"), ("", "")], "html string, text string")
    )
    assert model.extract([f"<p>{FIRST}</p><aside><p>wanted</p></aside>"]) == ["wanted"]


def test_handles_edge_cases_and_empty_table(spark):
    long_page = "<article><h1>The title</h1>" + f"<p>{FIRST}" * 5000
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (long_page, "The title" + f"\n{FIRST}" * 5000),
    ]
    cases += [("<div>" * 3000 + f"<article>{ARTICLE}", MAIN_TEXT)] * 2
    pages = create_documents_df(
        spark, [(None, None, page) for page, _ in cases], SCHEMA
    )
    assert_same_rows(
        extract_main_text(pages, stock_content_model()),
        [(None, None, text) for _, text in cases],
    )
    assert extract_main_text(pages.limit(0), stock_content_model()).count() == 0
