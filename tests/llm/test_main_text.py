"""Main text of pages: blocks, the labeller's gradients, and held-out layouts."""

from __future__ import annotations

import numpy as np
import pytest

from reelframe.llm.main_text import BlockLabeller, extract_main_text, fit_block_labeller, marked_blocks
from reelframe.llm.page_blocks import FEATURES, page_blocks
from reelframe.llm.page_templates import training_pages


@pytest.fixture(scope="module")
def model():
    return fit_block_labeller()


def test_blocks_end_at_tags_that_are_not_inline():
    page = """<title>No</title><script>var a = "<p>";</script><!-- <p>no</p> -->
    <p title="a > b">One&nbsp;&amp;  <b>t</b>wo<br>three<p>Four<div>five</div> six &am"""
    assert page_blocks(page)[0] == ["One & two three", "Four", "five", "six &am"]


@pytest.mark.parametrize("page", ["", "  ", "<", "<p", "</p></div>", "<b>" * 5000 + "x", "<a \"'<a '" * 3000, "<!-- open", "<script>never closed"])
def test_odd_pages_are_read(page):
    texts, features = page_blocks(page)
    assert features.shape == (len(texts), FEATURES)


def test_gradients_equal_small_steps():
    chance = np.random.default_rng(0)
    model = BlockLabeller([chance.standard_normal(s) * 0.5 for s in [(3 + 2 + 1, 8), (3 + 2 + 1, 8), (5, 1)]])
    pages = [chance.standard_normal((n, 3)) for n in (4, 1, 3)]
    labels = [chance.integers(0, 2, len(p)) for p in pages]

    def loss() -> float:
        found = np.concatenate(model.chances(pages)).astype(float)
        wanted = np.concatenate(labels)
        return -np.log(np.where(wanted, found, 1 - found)).mean()

    for weights, slope in zip(model.weights, model.gradients(pages, labels), strict=True):
        for at in [(0, 0), (len(weights) // 2, 0), (-1, weights.shape[1] - 1)]:
            weights[at] += 0.02
            up = loss()
            weights[at] -= 0.04
            down = loss()
            weights[at] += 0.02
            assert slope[at] == pytest.approx((up - down) / 0.04, abs=2e-3)


def test_held_out_layouts(model):
    pages = [p for p in map(marked_blocks, training_pages(200, seed=99)) if len(p[0])]
    found = model.chances([features for features, _ in pages])
    right = [((chances > 0.5) == labels).mean() for chances, (_, labels) in zip(found, pages, strict=True)]
    assert np.mean(right) > 0.98


def test_article_without_its_surroundings(spark, model):
    # A page made up for the test.
    page = """<html><body><nav><a href="/">Home</a> <a href="/n">News</a></nav><div class="cookie-notice">We use cookies.</div>
    <article><h1>Rain &amp; wind</h1><p>It rained  all <i>day</i>.<p>Then came the wind, and it stayed until the next morning.</p>
    <div class="ad">Buy an umbrella today.</div><p>Nobody was hurt.</p></article>
    <section class="comments"><h3>Comments</h3><p>It rained here too, and the wind was strong.</p></section>
    <form><p>Get our letter.</p></form><footer>&copy; The paper</footer></body></html>"""
    rows = [(1, page, "a"), (2, None, "b"), (3, "", None), (1, page, "a")]
    table = spark.createDataFrame(rows, "`page id` int, html string, main_text string")
    found = sorted(extract_main_text(table, model).collect())
    whole = "Rain & wind\n\nIt rained all day.\n\nThen came the wind, and it stayed until the next morning.\n\nNobody was hurt."
    assert [tuple(r) for r in found] == [(1, whole), (1, whole), (2, ""), (3, "")]
    assert extract_main_text(table.limit(0), model).count() == 0
