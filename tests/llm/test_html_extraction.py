"""Tests for HTML parsing, exact CRF marginals and text extraction from held-out pages. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterimage.llm import dom
from afterimage.llm.html_extraction import extract_main_text, train_extractor
from afterimage.llm.tree_crf import EDGE_KINDS, Forest, TreeModel
from tests.llm.support import random_words
from tests.support import make_df, sorted_tuples

LABELLED_SCHEMA = "html string, main_text string"
HTML_FRAGMENTS = (
    "<p>,</p>,<li>,</div>,<div hidden>,<a href>,<![x,<!--,<script>,&#,<,x,\x00".split(
        ","
    )
)


def page(rng: random.Random, max_comments: int = 3) -> tuple[str, str]:
    """Generate an HTML page and its article text. Comments and teasers differ from the article only by DOM position."""

    def random_text(max_words: int = 60) -> str:
        return " ".join(random_words(rng, rng.randint(1, max_words)))

    def wrap_in_element(tag: str, css_class: str, inner_html: str) -> str:
        return rng.choice(
            [
                f"<{tag}>{inner_html}</{tag}>",
                f'<div class="{css_class}">{inner_html}</div>',
            ]
        )

    blocks = [random_text(6), *[random_text() for _ in range(rng.randint(1, 6))]]
    advert = rng.choice(["", f'<div class="ad">{random_text(9)}</div>'])
    article = f"<h1>{blocks[0]}</h1>{advert}" + "".join(
        f"<p>{block}" for block in blocks[1:]
    )
    comments = "".join(
        f"<p>{random_text()}</p>" for _ in range(rng.randint(0, max_comments))
    )
    columns = [
        wrap_in_element("article", "post", article),
        wrap_in_element("aside", "sidebar", f"<p>{random_text()}</p>"),
    ]
    html = [
        wrap_in_element(
            "nav",
            "menu",
            "".join(f"<li><a href=/x>{random_text(2)}</a>" for _ in range(4)),
        ),
        *rng.sample(columns, 2),
        f'<section id="comments">{comments}</section>',
        wrap_in_element("footer", "site-footer", random_text(20)),
    ]
    return "".join(html), "\n".join(blocks)


def parse_text_blocks(html: str | None) -> list[str]:
    return [node.text for node in dom.parse(html) if node.text]


def run_extraction(spark, pages: list[str | None], model: TreeModel) -> list[tuple]:
    df = make_df(
        spark,
        "no int, html string, text int",
        [(i, html, 0) for i, html in enumerate(pages)],
    )
    return [
        row[1:]
        for row in sorted_tuples(extract_main_text(df, model), "no", "text", "n_chars")
    ]


@pytest.fixture(scope="module")
def model(spark) -> TreeModel:
    rng = random.Random(0)
    return train_extractor(
        make_df(
            spark,
            LABELLED_SCHEMA,
            [*[page(rng) for _ in range(150)], (None, "x"), ("", None)],
        )
    )


def test_parse_decodes_entities_and_skips_hidden_content():
    html = (
        "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->"
        "<p>A <b>b</b>old\n &amp;&#32;&copy; <span hidden>x</span><p hidden>x<p>two"
        '<br>lines<div style="DISPLAY: none"><div>x</div>y</div><ul><li>a<li>b</ul>tail &lt;p&gt;'
    )
    assert parse_text_blocks(html) == [
        "A bold & ©",
        "two",
        "lines",
        "a",
        "b",
        "tail <p>",
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_parses_arbitrary_html_into_valid_tree(html):
    nodes = dom.parse(html)
    assert all(node.parent < i for i, node in enumerate(nodes)) and len(
        dom.extract_features(nodes)
    ) == len(nodes)


def test_message_passing_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 0, 1, 3, 3, -1, 6])
    depths = np.array([0, 1, 1, 2, 3, 3, 0, 1])
    forest = Forest(
        parents, depths, rng.integers(EDGE_KINDS, size=8), np.arange(8), np.arange(8)
    )
    model = TreeModel(rng.normal(size=8), rng.normal(size=(EDGE_KINDS, 2, 2)))
    labels = np.array(list(product((0, 1), repeat=8)))
    children = np.flatnonzero(parents >= 0)
    edge_scores = model.potentials[
        forest.kinds[children], labels[:, parents[children]], labels[:, children]
    ]
    weights = np.exp(labels @ model.weights + edge_scores.sum(axis=1))
    node_marginals, edge_marginals = model.marginals(forest)
    assert np.allclose(node_marginals, weights @ labels / weights.sum())
    assert np.allclose(
        edge_marginals[children, 1, 0],
        weights @ (labels[:, parents] > labels)[:, children] / weights.sum(),
    )


def test_extracts_held_out_articles_despite_long_comment_sections(spark, model):
    rng = random.Random(1)
    pages, articles = zip(
        *[page(rng, max_comments) for max_comments in [3] * 80 + [200] * 20]
    )
    assert (
        np.mean(
            [
                actual == (text, len(text))
                for actual, text in zip(run_extraction(spark, pages, model), articles)
            ]
        )
        > 0.95
    )


def test_handles_edge_case_long_deeply_nested_and_duplicate_pages(spark, model):
    long_page = (
        "<nav><a href=/x>menu</a></nav><article><h1>\U0001f600</h1>"
        + "<p>a line of the text" * 20_000
    )
    long_text = "\U0001f600" + "\na line of the text" * 20_000
    pages = [
        None,
        "",
        "<nav><a href=/x>menu</a></nav>",
        "<div>" * 5000,
        long_page,
        long_page,
    ]
    assert (
        run_extraction(spark, pages, model)
        == [("", 0)] * 4 + [(long_text, len(long_text))] * 2
    )
    assert run_extraction(spark, [], model) == []


def test_untrained_model_keeps_all_text(spark):
    untrained_model = train_extractor(make_df(spark, LABELLED_SCHEMA, []))
    assert run_extraction(spark, ["<nav>a</nav><p>b"], untrained_model) == [("a\nb", 3)]
