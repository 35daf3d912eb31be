"""Test main-text extraction from HTML. The pages and their user comments are synthetic."""

import html
import re

import numpy as np
import pytest

from shoptide.llm import queries
from shoptide.llm.documents import read_table
from shoptide.llm.html import extract_main_text, learn_block_labeller
from shoptide.llm.html.blocks import extract_leaf_blocks
from shoptide.llm.html.extraction import train_labeller, extract_main_texts
from shoptide.llm.html.lessons import SyntheticPageGenerator, self_labelled
from shoptide.llm.html.network import Page, initialize_weights, loss_and_gradients
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_rows

PAGE_SCHEMA = "page_id bigint, html string"
ARTICLE_TEXT = "The council voted on Tuesday to extend the tram line to the harbour, after long debate."
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a></ul>"

LAYOUTS = {
    "landmarks": f"""<header><h1>The Daily</h1><p>All that matters</p></header><nav>{MENU}</nav>
        <main><article><header><h1>Tram</h1></header><p>{ARTICLE_TEXT}</p>
        <div class="ad-slot">Buy these shoes, for they are very good shoes.</div>
        <ul><li>Short point</ul><p>{ARTICLE_TEXT}</p>
        <section class="comments"><article><p>Nice one, thanks for that.</p></article></section>
        </article><aside><p>Elsewhere: {ARTICLE_TEXT}</p></aside></main>
        <form><label>Email</label><button>Go</button></form><footer>Imprint</footer>""",
    "class names": f"""<div id="topMenu">{MENU}</div>
        <div class="cookie-banner">We use cookies.</div>
        <div class="post-body has-sidebar"><h1>Tram</h1><p>{ARTICLE_TEXT}<p>Short point<p>{ARTICLE_TEXT}</div>
        <div id="comments"><div><p>I disagree with all of it, and here is a long reason.</div></div>
        <div>Copyright 2025 Example Ltd</div>""",
    "meaningless names": f"""<div class="x7">{MENU}</div>
        <div class="k2">A word to our visitors</div>
        <div class="q9"><h1>Tram</h1><p>{ARTICLE_TEXT}<p>Short point<p>{ARTICLE_TEXT}</div>
        <div class="z1"><div>All rights reserved</div></div>""",
}


@pytest.fixture(scope="module")
def labeller():
    sample = [
        f"<nav>{MENU}</nav><article><p>{generate_text(seed, 80)}.</article>"
        for seed in range(50)
    ]
    return train_labeller(sample, layouts=2400, steps=400, seed=0)


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c&amp;&#233;&nbsp;d<br>e<p>f</p>g", ["ab c&é d e", "f", "g"]),
        (
            "<title>t</title><style>p{}</style><script>x='</p>'</script><!-- c -->a",
            ["a"],
        ),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<div style='display: none'>f</div>",
            ["ae"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table></div></p>d<hr>e",
            ["a", "b", "c", "d", "e"],
        ),
        ("<![if x]><![bad <p>1 < 2 &amp;lt; 3", ["1 < 2 &lt; 3"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=["inline", "unseen", "hidden", "implied ends", "broken", "deep"],
)
def test_extracted_blocks_match_browser_visible_text(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


def test_labels_are_derived_from_html_landmarks():
    labelled_blocks = self_labelled(extract_leaf_blocks(LAYOUTS["landmarks"]))
    assert [block.text for block, label in labelled_blocks if label] == [
        "Tram",
        ARTICLE_TEXT,
        "Short point",
        ARTICLE_TEXT,
    ]
    assert self_labelled(extract_leaf_blocks(LAYOUTS["class names"])) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    generator = SyntheticPageGenerator(ARTICLE_TEXT.split(), seed=1)
    pages = [zip(*generator.page(), strict=True) for _ in range(3)]
    examples = [(Page.of(blocks), np.array(labels)) for blocks, labels in pages]
    shapes = {
        name: values.shape for name, values in initialize_weights(1 << 16, rng).items()
    }
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    for name, gradient in loss_and_gradients(weights, examples)[1].items():
        step = rng.normal(0, 1e-6, shapes[name])
        loss_plus, loss_minus = (
            loss_and_gradients(weights | {name: weights[name] + sign * step}, examples)[
                0
            ]
            for sign in (1, -1)
        )
        assert loss_plus - loss_minus == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(labeller, layout):
    assert list(extract_main_texts([LAYOUTS[layout]], labeller)) == [
        f"Tram\n{ARTICLE_TEXT}\nShort point\n{ARTICLE_TEXT}"
    ]


def test_accuracy_on_held_out_layouts_in_another_language(labeller):
    generator = SyntheticPageGenerator(generate_text(1, 5000, "east").split(), seed=99)
    examples = [
        example for example in (generator.page() for _ in range(300)) if example
    ]
    probabilities = labeller.probabilities(
        [Page.of([block for block, _ in page]) for page in examples]
    )
    labels = [label for example in examples for _, label in example]
    assert ((np.concatenate(probabilities) >= 0.5) == labels).mean() >= 0.98


def test_block_score_depends_on_adjacent_blocks_but_not_other_pages(labeller):
    def make_page(prev_tag, next_tag):
        return Page.of(
            extract_leaf_blocks(
                f"<{prev_tag}>a</{prev_tag}><div>b</div><{next_tag}>c</{next_tag}>"
            )
        )

    pages = [make_page("nav", "nav"), make_page("h1", "nav"), make_page("nav", "h1")]
    batched_scores = [
        probabilities[1] for probabilities in labeller.probabilities(pages)
    ]
    assert len(set(batched_scores)) == 3
    unbatched_scores = [labeller.probabilities([page])[0][1] for page in pages]
    assert batched_scores == pytest.approx(unbatched_scores, abs=1e-5)


def test_extracts_text_from_edge_case_and_long_pages(spark, labeller):
    lines = [f"{number}. {ARTICLE_TEXT}" for number in range(15_000)]
    long_page = f"<nav>{MENU}</nav><article><p>{'<p>'.join(lines)}</article><footer>End</footer>"
    rows = [
        (1, None),
        (2, ""),
        (3, "<html><script>"),
        (4, f"<nav>{MENU}</nav>"),
        (5, long_page),
    ]
    rows += [
        (None, f"<p>{ARTICLE_TEXT}"),
        (None, f"<p>{ARTICLE_TEXT}"),
        (6, "<article>Hi</article>"),
    ]
    pages = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA), "text")
    expected = [(page_id, "") for page_id in (1, 2, 3, 4)] + [
        (5, "\n".join(lines)),
        (6, "Hi"),
    ]
    assert_rows(
        extract_main_text(pages, labeller), expected + [(None, ARTICLE_TEXT)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    pages = spark.createDataFrame([], PAGE_SCHEMA)
    assert extract_main_text(
        pages, learn_block_labeller(pages, layouts=30, steps=2)
    ).isEmpty()


def test_extracts_articles_from_stored_pages(spark, large_shop):
    expected = []
    for page_id, url, page in read_table(spark, large_shop, "pages").collect():
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_main_texts(spark, large_shop), expected)
