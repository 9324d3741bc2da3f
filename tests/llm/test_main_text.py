"""Tests for main-text extraction: exact marginals, sample pages and unseen layouts."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridsentry.llm.main_text import ContentModel, TrainingConfig, fit_content_model
from gridsentry.llm.page_labels import self_labelled_pages
from gridsentry.llm.page_trees import FEATURE_VALUES, Forest, node_features
from gridsentry.llm.queries import page_main_texts
from gridsentry.llm.tables import read_table
from tests.llm.corpus import (
    index_by_id,
    get_physical_plan,
    generate_text,
    read_sample_table,
)

# Synthetic test pages.
TITLE = generate_text("title", 6)
FIRST = generate_text("first", 70)
SECOND = generate_text("second", 40)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>No.</p><p>{SECOND}</p>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{i}">{generate_text(i, 2)}</a></li>' for i in range(6)
)
COMMENTS_HTML = "".join(
    f"<div><span>{generate_text(n, 1)}</span><p>{generate_text(n, 90)}</p></div>"
    for n in range(5)
)
LAYOUTS = {
    "semantic": f"<header><h1>{generate_text(1, 2)}</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>"
    f"{ARTICLE_HTML}</article><section id=comments>{COMMENTS_HTML}</section></main>"
    f"<aside><p>{generate_text(2, 120)}</p></aside><footer>{generate_text(3, 30)}</footer>",
    "named": f"<div id=cookieBar>{generate_text(4, 35)}<button>OK</button></div>"
    f'<div class=menu>{NAV_LINKS_HTML}</div><div class="row"><div class="col post-body">{ARTICLE_HTML}</div>'
    f'<div class="col sidebar"><p>{generate_text(5, 80)}</p></div></div>'
    f"<div id=footer>{generate_text(6, 20)}</div>",
    "nameless": f"<div class=x1><ul>{NAV_LINKS_HTML}</ul></div><div class=x2><div class=x3>{ARTICLE_HTML}</div>"
    f"<div class=x4>{COMMENTS_HTML}</div></div><div class=x5>{generate_text(7, 15)}</div>",
    "table": f"<table><tr><td colspan=2>{generate_text(8, 4)}<tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}"
    f"<tr><td colspan=2>&copy; {generate_text(9, 9)}</table>",
    "interrupted": f"<article><h1>{TITLE}</h1><p>{FIRST}<div class=ad-slot>{generate_text(10, 25)}</div>"
    f"<p>No.<aside>{generate_text(11, 50)}</aside><p>{SECOND}<form><p>{generate_text(12, 20)}<input></form>"
    f"<div class=comments>{COMMENTS_HTML}</div><footer>{generate_text(13, 9)}</footer></article>",
    "in a form": f"<form id=page><ul>{NAV_LINKS_HTML}</ul><div id=content>{ARTICLE_HTML}</div>"
    f"<div class=bottom>{generate_text(14, 12)}</div></form>",
    "inline": f"<main><h1>{TITLE}</h1><p>{FIRST}<i hidden>{generate_text(15, 5)}</i></p>\n"
    f"<ins class=sponsored>{generate_text(16, 20)}</ins><p><b class=alert>No</b>.<p>{SECOND}</main>",
    "bare": ARTICLE_HTML,
}


def make_pages_df(spark, html_pages):
    return spark.createDataFrame(
        list(enumerate(html_pages)), "page_id long, html string"
    )


def extract_texts(spark, model, html_pages) -> list[str]:
    extracted_df = make_pages_df(spark, html_pages).select(
        "page_id", model.main_text("html")
    )
    return [row[1] for row in sorted(extracted_df.collect())]


@pytest.fixture(scope="module")
def model(spark, small_export) -> ContentModel:
    return fit_content_model(
        self_labelled_pages(read_table(spark, small_export, "pages"))
    )


def test_extracts_article_text_from_sample_pages(spark, medium_export):
    extracted_df = page_main_texts(spark, medium_export)
    assert get_physical_plan(extracted_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(extracted_df)
    rows = index_by_id(extracted_df)
    for page in read_sample_table(medium_export, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert rows.pop(page["page_id"])[1:] == (page["url"], text, len(text))
    assert not rows


def test_generalizes_to_unseen_layouts(spark, model):
    text_by_layout = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert text_by_layout == dict.fromkeys(LAYOUTS, f"{TITLE} {FIRST} No. {SECOND}")


def test_marginals_match_brute_force_enumeration():
    forest = Forest.parse(["<div><p>a</p>b</div>c", "d"])
    features = node_features(forest)
    rng = np.random.default_rng(0)
    node_weights = rng.normal(size=(features.max() + 1, 3))
    edge_weights = rng.normal(size=(FEATURE_VALUES, 3, 3))
    nodes = np.arange(len(features))
    children = nodes[forest.parent != nodes]
    expected = np.zeros((len(nodes), 3))
    for states in map(np.array, product(range(3), repeat=len(nodes))):
        edge_scores = edge_weights[
            forest.kind[children], states[forest.parent[children]], states[children]
        ]
        expected[nodes, states] += np.exp(
            node_weights[features, states[:, None]].sum() + edge_scores.sum()
        )
    node_marginals, _ = ContentModel(
        {"node": node_weights, "edge": edge_weights}
    ).marginals(forest, features)
    assert node_marginals == pytest.approx(
        expected / expected.sum(axis=1, keepdims=True)
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b>\n c<br>d<p>e</P>f", ["ab c d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600; a&nbsp;b 1 < 2",
            ["<p> &amp; é😀 a\xa0b 1 < 2"],
        ),
        (
            '<script>"</p>"</script>a<!-- <p>b --><STYLE>c</style ><title>d</title>',
            ["a"],
        ),
        ('<p title="a > b" class=\'>\'>c<img alt="<p>">d', ["cd"]),
        ("<ul><li>a<li>b</div></ul>c<!-- open", ["a", "b", "c"]),
        ("a<script>never closed", ["a"]),
        ("<a " * 50_000, []),
    ],
    ids=range(7),
)
def test_parses_html_like_a_browser(page, blocks):
    assert Forest.parse([page]).texts == blocks


def test_handles_empty_large_and_deeply_nested_pages(spark, model):
    paragraphs = [generate_text(i, 30) for i in range(20_000)]
    large_page = f"<nav>{NAV_LINKS_HTML}</nav><article><h1>{TITLE}</h1><p>{'<p>'.join(paragraphs)}</article>"
    nested_page = f"<article><h1>{TITLE}</h1>{'<div>' * 3000}{FIRST}"
    empty_pages = [None, "", "<html></html>", f"<nav>{NAV_LINKS_HTML}</nav>"]
    expected = [""] * len(empty_pages) + [
        " ".join([TITLE, *paragraphs]),
        f"{TITLE} {FIRST}",
    ]
    assert (
        extract_texts(spark, model, [*empty_pages, large_page, nested_page]) == expected
    )


def test_learns_main_content_from_labels(spark):
    def make_page(seed: int, label_attr: str = "") -> str:
        return f"<article>{generate_text(seed, 50)}</article><aside {label_attr}><p>{generate_text(-seed, 9)}</aside>"

    labelled_df = make_pages_df(
        spark, [None, *(make_page(i, 'data-main="1"') for i in range(1, 30))]
    )
    aside_model = fit_content_model(
        labelled_df.withColumn("ticket", F.lit("mine")), TrainingConfig(steps=50)
    )
    assert (
        extract_texts(spark, aside_model, [make_page(99)] * 2)
        == [generate_text(-99, 9)] * 2
    )


def test_empty_input(spark):
    untrained_model = fit_content_model(self_labelled_pages(make_pages_df(spark, [])))
    assert extract_texts(spark, untrained_model, []) == []
    assert extract_texts(spark, untrained_model, [ARTICLE_HTML]) == [""]
