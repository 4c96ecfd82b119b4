from __future__ import annotations

import html
import re
from random import Random

import numpy as np
import pytest

from panelcast.llm.extraction import extract_main_text, train_block_labeller
from panelcast.llm.html_blocks import parse_page
from panelcast.llm.html_labels import labels_from_markup, parse_and_unmark_wrappers
from panelcast.llm.inputs import read_table
from panelcast.llm.jobs import page_texts
from panelcast.llm.lstm import BiLstm
from tests.llm.samples import prose

MENU_HTML = "<ul>" + '<li><a href="/x">home page</a>' * 4 + "</ul>"
ARTICLE_TEMPLATE = "<article><h2>{0}</h2><p>{1}</p><p>{2}</p><p>{3}</p></article>"
# Synthetic pages. Placeholders 0 to 3 are the article content; the rest are boilerplate.
PAGE_TEMPLATES = {
    "tags": f"<nav>{MENU_HTML}</nav><article><h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}</article>"
    "<aside><p>{4}</aside><footer>{5}</footer>",
    "names": '<div class="cookieNotice">{5}</div><div id="story"><h1>{0}</h1><p>{1}</p>'
    '<div class="ad-slot">{5}</div><p>{2}</p><p>{3}</p></div>'
    '<div id="comments"><div><p>{4}</p></div></div>',
    "bare": f"<div>{MENU_HTML}</div><div><h1>{{0}}</h1><p>{{1}}</p><p>{{2}}</p><p>{{3}}</p></div>"
    '<div><h3>Comments</h3><div>anna<p>{4}</p><a href="/r">Reply</a></div></div>'
    "<div>Copyright {5}</div>",
    "cells": f"<table><tr><td>{MENU_HTML}<td><h1>{{0}}</h1>{{1}}<br>{{2}}<br><br>{{3}}<td>{{5}}"
    "<tr><td>© {5}</table>",
    "wrapper with a sidebar": f'<nav>{MENU_HTML}</nav><div class="wrap has-sidebar">{ARTICLE_TEMPLATE}</div>'
    "<footer>{5}</footer>",
    "wrapper named sidebar": f'<div class="sidebar-right">{ARTICLE_TEMPLATE}<aside><p>{{4}}</aside></div>',
    "page-wide form": f"<form><nav>{MENU_HTML}</nav>{ARTICLE_TEMPLATE}<footer>{{5}}</footer></form>",
    "later heading": '<article class="post category-social"><h1>{0}</h1><p>{1}<p>{2}<p>{3}'
    "</article><aside><h1>{5}</h1><p>{4}</aside>",
    "deep": "".join(
        f'<div class="box{chr(97 + n % 26)}{chr(97 + n // 26)}">' for n in range(80)
    )
    + f"<nav>{MENU_HTML}</nav>{ARTICLE_TEMPLATE}<aside><p>{{4}}</aside>",
}


def render_page(layout: str, rng: Random) -> tuple[str, str]:
    texts = [" ".join(prose(rng, count).split()) for count in (6, 70, 2, 50, 60, 8)]
    return (
        f"<html><body>{PAGE_TEMPLATES[layout].format(*texts)}</body></html>",
        "\n".join(texts[:4]),
    )


@pytest.fixture(scope="module")
def labeller(documents):
    rng = Random(12)
    pages_df = documents(
        [*(render_page("tags", rng)[0] for _ in range(400)), None, "", "<p>"]
    )
    return train_block_labeller(pages_df, html="text")


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a <b>bo</b>ld\n\t word&nbsp;&amp; &#x4e2d;&lt;p&gt;</p>",
            ["a bold word & 中<p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c -->ok',
            ["ok"],
        ),
        (
            "<p>one<br>line<br> <br>two<p>three<div>four</div>five",
            "one|line|two|three|four|five",
        ),
        (
            "<ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></div></p>",
            "a|b|c|d|e",
        ),
        (
            '<p>a <span hidden>b</span><button>c</button>d<div style="display: none">e</div>',
            "a d",
        ),
        ("<p>a <span hidden>b <span>c</span> d</span>e", "a e"),
        (
            "<div>a <label>b</label> <x-term>c</x-term> d</div><x-box>e</x-box>f",
            "a b c d|e|f",
        ),
        ('<p title="a > b">1 < 2 <img src=x> 3<svg><path/></svg></p>', ["1 < 2 3"]),
        pytest.param(
            f"<![if x]><?php ?>a&#{'9' * 5000};b&#xd800;<p", ["a�b�"], id="damaged"
        ),
    ],
)
def test_parse_page_splits_html_into_blocks(page, blocks):
    expected = blocks.split("|") if isinstance(blocks, str) else blocks
    assert [block.text for block in parse_page(page).blocks] == expected


def test_markup_labels_ignore_wrappers_and_exclude_comments_and_teasers():
    page = parse_and_unmark_wrappers(
        '<body class="has-sidebar"><form><header>site</header><article><header><h1>title</h1>'
        "<p>byline</header><p>a paragraph that is by far the longest text of this made-up page"
        '<p><a href="/">more</a><section id="comments"><article>reply</article></section>'
        "</article><article>teaser</article></form>"
    )
    content_prefixes = [
        block.text[:5]
        for block, label in zip(page.blocks, labels_from_markup(page))
        if label
    ]
    assert content_prefixes == ["title", "a par"]
    assert labels_from_markup(parse_page("<div><p>nothing is declared</div>")) is None


@pytest.mark.parametrize("mark", ['id="comments"', 'class="sidebar"'])
def test_long_boilerplate_beside_short_article_is_not_treated_as_wrapper(mark):
    page = parse_and_unmark_wrappers(
        f"<article><h1>title</h1><p>brief</article><div {mark}>{'<p>talk ' * 500}"
    )
    assert labels_from_markup(page) == [True] * 2 + [False] * 500
    assert page.blocks[-1].element.parent.names


def test_lstm_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lstm = BiLstm(3, 4, rng)
    lengths = np.array([2, 0, 5, 1])
    for name, value in vars(lstm).items():
        if isinstance(value, np.ndarray):
            setattr(lstm, name, value + rng.normal(0, 0.1, value.shape))
    inputs = rng.normal(size=(8, 3))
    labels = rng.random(8) < 0.5

    def compute_loss() -> float:
        predicted = lstm.predict(inputs, lengths)
        return -np.log(np.where(labels, predicted, 1 - predicted)).mean()

    input_gradient, gradients = lstm.gradients(inputs, lengths, labels)
    for values, gradient in zip(
        [inputs, *lstm.parameters], [input_gradient, *gradients]
    ):
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-6


def test_packed_sequences_match_per_sequence_loop():
    rng = np.random.default_rng(2)
    lstm = BiLstm(3, 4, rng)
    inputs = rng.normal(size=(9, 3))
    lengths = np.array([2, 0, 6, 1])
    logits = np.zeros(len(inputs))
    for rows in np.split(np.arange(len(inputs)), lengths.cumsum()):
        for direction, order in enumerate([rows, rows[::-1]]):
            hidden = cell = np.zeros(4)
            for row in order:
                preactivation = (
                    inputs[row] @ lstm.from_input[direction]
                    + hidden @ lstm.from_hidden[direction]
                )
                input_gate, forget_gate, output_gate = 1 / (
                    1 + np.exp(-preactivation[:12].reshape(3, 4))
                )
                cell = input_gate * np.tanh(preactivation[12:]) + forget_gate * cell
                hidden = output_gate * np.tanh(cell)
                logits[row] += hidden @ lstm.to_output[direction, :, 0]
    np.testing.assert_allclose(lstm.predict(inputs, lengths), 1 / (1 + np.exp(-logits)))


def test_predictions_are_bidirectional_and_independent_across_sequences():
    rng = np.random.default_rng(1)
    lstm = BiLstm(3, 4, rng)
    inputs = rng.normal(size=(7, 3))
    lengths = np.array([2, 3, 2])
    baseline = lstm.predict(inputs, lengths)
    inputs[3] += 1
    assert np.flatnonzero(
        ~np.isclose(lstm.predict(inputs, lengths), baseline)
    ).tolist() == [2, 3, 4]


@pytest.mark.parametrize("layout", PAGE_TEMPLATES)
def test_extraction_generalises_to_unseen_layouts(documents, labeller, layout):
    pages, articles = zip(*(render_page(layout, Random(seed)) for seed in range(40)))
    rows = extract_main_text(
        documents(pages).toDF("page_id", "html"), labeller
    ).collect()
    assert (
        np.mean([row.text == article for row, article in zip(rows, articles)]) >= 0.95
    )


def test_long_and_deeply_nested_pages_are_not_truncated(documents, labeller):
    lines = [" ".join(prose(Random(seed), 20).split()) for seed in range(3000)]
    long_page = (
        f"<html><body><nav>{MENU_HTML}</nav><article><h1>{'<p>'.join(lines)}</article>"
    )
    pages_df = documents([long_page.replace("<p>", "</h1><p>", 1), "<div>x" * 5000])
    long_row, nested_row = extract_main_text(pages_df, labeller, html="text").collect()
    assert long_row.text == "\n".join(lines) and nested_row.n_blocks == 5000


def test_handles_edge_cases_and_empty_tables(documents, labeller, rough, rough_rows):
    rows = extract_main_text(
        rough.withColumn("html", rough["text"]), labeller
    ).collect()
    assert [(row.doc_id, row.html, row.kept) for row in rows] == [
        (*r, "mine") for r in rough_rows
    ]
    assert [(row.text, row.n_blocks) for row in rows[:3]] == [("", 0)] * 3
    assert rows[9].text == rows[10].text
    untrained_labeller = train_block_labeller(documents([]), steps=5, html="text")
    assert (
        extract_main_text(documents([]), untrained_labeller, html="text").collect()
        == []
    )


def test_page_texts_job_extracts_text_of_article_elements(spark, regular_dir):
    expected = {}
    for page in read_table(spark, regular_dir, "pages").collect():
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:4] for row in page_texts(spark, regular_dir).collect()
    } == expected
