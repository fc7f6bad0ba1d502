"""Tests for HTML parser robustness, exact tree inference and main text extraction."""

from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from opslake.errors import NotFoundError
from opslake.llm.html_extraction import (
    Extractor,
    label_nodes,
    train_extractor,
    with_main_text,
)
from opslake.llm.html_tree import parse_page
from opslake.llm.tree_model import BOILERPLATE, CONTENT, FRAME, Forest, TreeModel
from tests.comparison import collect_rows
from tests.llm.samples import create_texts_df, generate_words

FRAGMENTS = "<p>|</p>|<li>|</div>|<h1>|<a href='|<!--|<script>|<|>|x |&#".split("|")


def made_up_page(seed):
    """Generate an HTML page with a random layout and return it with its main text."""
    rng = Random(seed)

    def make_text(max_words):
        return " ".join(generate_words(rng.random(), rng.randint(1, max_words)))

    def make_region(tag, css_class, content):
        return (
            f"<{tag}>{content}</{tag}>"
            if seed % 2
            else f'<div class="{css_class}">{content}</div>'
        )

    lines = [make_text(8), *(make_text(90) for _ in range(rng.randint(1, 9)))]
    blocks = [f"<h1>{lines[0]}</h1>", *(f"<p>{line}" for line in lines[1:])]
    blocks.insert(
        rng.randint(1, len(blocks)), f'<div class="advert">{make_text(30)}</div>'
    )
    comments = "".join(f"<p>{make_text(90)}</p>" for _ in range(rng.randint(0, 12)))
    regions = [
        make_region(
            "nav",
            "menu",
            "".join(f'<li><a href="/">{make_text(2)}</a>' for _ in range(5)),
        ),
        make_region("article", "story", "".join(blocks))
        + f'<div id="comments">{comments}</div>',
        make_region(
            "aside", "sidebar", f"<h3>{make_text(3)}</h3><p>{make_text(90)}</p>"
        ),
        f"<form><p>{make_text(20)}</p><button>{make_text(1)}</button></form>",
    ]
    rng.shuffle(regions)
    page = (
        "<div>" * rng.randint(0, 3)
        + "".join(regions)
        + make_region("footer", "foot", make_text(20))
    )
    return page, "\n".join(lines)


@pytest.fixture(scope="module")
def model(spark):
    training_rows = [
        *map(made_up_page, range(160)),
        (None, "unusable"),
        ("<p>unlabelled", None),
    ]
    training_df = spark.createDataFrame(training_rows, "html string, main_text string")
    return train_extractor(training_df, training_bytes=800_000)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("<p> a \n<b>b</b>c&nbsp;&amp;&#x41;&lt;p&gt; <p>d", ["a bc &A<p>", "d"]),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        ('<script>x = "</p><p>y"</script ><STYLE>p{}</style>z<!-- <p>no -->', ["z"]),
        (
            "<!DOCTYPE html><title>no</title><p title='a>b' id=c>1 < 2<svg/>!",
            ["1 < 2!"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
        ("<p>a<script src=/a/>var x=1;</script>b<style media=x/>p{}</style>", ["ab"]),
        ("a<svg><svg/><svg><text>no</text></svg><text>no</text></SVG>b", ["ab"]),
        (
            "<p>a <span hidden>no <span>no</span><br> no</span>b <i class='not hidden'>c",
            ["a b c"],
        ),
        ('<p>a <b style="display: none">never closed<p>b', ["a", "b"]),
        ("<p>cut <a href='never closed>off", ["cut"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_splits_visible_text_into_blocks(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_implied_end_tags_prevent_extra_nesting():
    nodes = parse_page(
        "<ul><li>a<li>b<ul><li>c</ul><li>d</ul><p>e<div>f</div><h1>g</h2>h"
    )
    assert [node.depth for node in nodes if node.text] == [3, 3, 5, 3, 2, 2, 2, 1]


def test_labels_content_frame_and_boilerplate_nodes():
    nodes = parse_page("<main><nav>a</nav><article><h1>a</h1><p>b</p></article></main>")
    expected = [FRAME, FRAME, BOILERPLATE, BOILERPLATE] + [CONTENT] * 5
    assert label_nodes(nodes, "a\nb").tolist() == expected


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, 4, -1, 6])
    depths = np.array([0, 1, 2, 2, 1, 2, 0, 1])
    nodes = np.arange(8)
    kinds = rng.integers(3, size=8)
    model = TreeModel(rng.normal(size=(3, 8)), rng.normal(size=(3, 3, 3)))
    node_totals = np.zeros((3, 8))
    edge_totals = np.zeros((3, 3, 3))
    for states in map(np.array, product(range(3), repeat=8)):
        edges = states[parents[depths > 0]], states[depths > 0], kinds[depths > 0]
        weight = np.exp(
            model.weights[states, nodes].sum() + model.couplings[edges].sum()
        )
        node_totals[states, nodes] += weight
        np.add.at(edge_totals, edges, weight)
    actual = model.marginals(Forest(parents, depths, kinds, np.ones(8, int), nodes))
    normaliser = node_totals[:, 0].sum()
    assert np.allclose(actual[0], node_totals / normaliser) and np.allclose(
        actual[1], edge_totals / normaliser
    )


def test_extracts_exact_main_text_from_held_out_pages(spark, model):
    pages, texts = zip(*map(made_up_page, range(1000, 1100)))
    extracted = collect_rows(
        with_main_text(create_texts_df(spark, list(pages)), model, html="text"), "text"
    )
    assert (
        sum(actual == expected for (actual,), expected in zip(extracted, texts)) >= 98
    )


def test_handles_edge_case_pages(spark, model):
    lines = ["title", *(" ".join(generate_words(seed, 20)) for seed in range(20_000))]
    long_page = (
        "<div>" * 2000
        + "<article><h1>"
        + "</h1><p>".join(lines)
        + "</article><footer>end"
    )
    page, text = made_up_page(7)
    pages = [None, "", " <script>x", page, page, long_page]
    pages_df = create_texts_df(spark, pages, confidence="taken", other=7)
    actual = collect_rows(with_main_text(pages_df, model, html="text"), "text", "other")
    assert actual == [
        (expected, 7) for expected in ("", "", "", text, text, "\n".join(lines))
    ]
    assert with_main_text(pages_df.limit(0), model, html="text").collect() == []
    with pytest.raises(NotFoundError):
        train_extractor(pages_df.limit(0), html="text", main_text="confidence")


@settings(max_examples=300, deadline=None)
@given(parts=strategies.lists(strategies.sampled_from(FRAGMENTS), max_size=25))
def test_handles_malformed_markup(model, parts):
    (result,) = Extractor(model.weights, model.couplings).extract(["".join(parts)])
    assert 0.5 <= result["confidence"] <= 1 + 1e-9
