"""Test malformed HTML parsing, LSTM gradients and article extraction from unseen layouts."""

import html
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sluice.llm import html_text, jobs
from sluice.llm.html_blocks import extract_leaf_blocks
from sluice.llm.lstm import BiLstm
from tests.llm.support import read_table_rows
from tests.support import create_df, rows

# The article and page layouts are synthetic test data.
TITLE = "Harbour bridge reopens"
FIRST_PARAGRAPH = (
    "The old harbour bridge opened again on Monday after two years of repairs, and the first"
    " lorries crossed it before dawn."
)
SECOND = "Engineers replaced most of the steel, which had rusted far more than anyone expected."
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND}</p>"
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("World", "Sport", "Weather")
)
READER_COMMENT = (
    "I drove over it this morning and it still shakes, so what was all that money for?"
)
LAYOUTS = {
    "tags": f"<header><h1>Daily Tide</h1><nav><ul>{NAV_LINKS_HTML}</ul></nav></header><main><article>{ARTICLE_HTML}"
    f"</article><aside><p>{READER_COMMENT}</p></aside></main><footer><p>Made by the sea.</p></footer>",
    "classes": '<body class="sidebar-left"><div id="cookieBanner">This site stores data.</div>'
    f'<div class="top-menu"><ul>{NAV_LINKS_HTML}</ul></div><div class="has-sidebar"><div class="entry">'
    f'{ARTICLE_HTML}</div><div class="sidebar"><p>{READER_COMMENT}</div></div><div id="footer">Tide Ltd</div>',
    "nested": f'<article><h1>{TITLE}</h1><p>{FIRST_PARAGRAPH}<div class="ad-slot">Cheap boats today.</div>'
    f'<p>{SECOND}<form><label>Your name</label><button>Send</button></form><section id="comments">'
    f'<article class="comment"><p>{READER_COMMENT}</p></article></section></article>',
    "bare": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div><h3>Comments</h3><p>{READER_COMMENT}</p>"
    "</div><div>© Copyright 2025. All rights reserved.</div>",
    "alone": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return html_text.train(spark.read.parquet(f"{data_dir}/pages.parquet"))


def test_extracts_blocks_from_malformed_html():
    blocks = extract_leaf_blocks(
        '<head><title>t</title><script>a="<p>x</p>"</script><div class="mainText"><p><b>one<br>'
        ' t<i>w</i>o<!-- no --><p>&amp;lt;\n &#233;&nbsp;<a href="/">link</a></span></div>tail <'
    )
    assert [block.text for block in blocks] == ["one two", "&lt; é link", "tail <"]
    assert [block.path for block in blocks] == [{"div", "p", ".main", ".text"}] * 2 + [
        set()
    ]
    assert [block.link_share > 0 for block in blocks] == [False, True, False]


@given(
    st.lists(
        st.sampled_from("< </ > <![ <!-- p td li a svg &# x ' class=".split() + [" "])
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(block.text for block in extract_leaf_blocks("".join(fragments)))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    lengths = np.array([3, 1, 5])
    features = rng.normal(size=(9, 4))
    labels = rng.integers(0, 2, 9)
    init_weights = BiLstm.untrained(4, 3, 2, seed=0).weights
    network = BiLstm(
        {name: rng.normal(size=values.shape) for name, values in init_weights.items()}
    )

    def compute_loss(name, delta):
        perturbed = BiLstm(network.weights | {name: network.weights[name] + delta})
        logits = perturbed.logits(perturbed.project(features), lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(features, lengths, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def test_job_extracts_article_from_every_page(spark, data_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(jobs.page_texts(spark, data_dir)) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(labeller, layout):
    assert labeller.extract([LAYOUTS[layout]]) == [
        f"{TITLE} {FIRST_PARAGRAPH} {SECOND}"
    ]


def test_block_label_depends_on_surrounding_blocks(labeller):
    page = f"<div>{ARTICLE_HTML}<h3>%s</h3><p>{READER_COMMENT}</p></div>"
    with_subheading, with_comments = labeller.extract(
        [page % "What drivers think", page % "Leave a reply"]
    )
    assert READER_COMMENT in with_subheading and READER_COMMENT not in with_comments


def test_handles_edge_case_pages_and_empty_training_set(spark):
    long_page = "<article>" + f"<div><p>{SECOND}" * 6_000
    pages = [
        None,
        "",
        "<nav><a href='/'>Home</a></nav>",
        ARTICLE_HTML,
        ARTICLE_HTML,
        long_page,
    ]
    df = create_df(spark, "n int, html string", enumerate(pages)).withColumn(
        "text", F.lit(1)
    )
    text_col = html_text.extract_main_text("html", html_text.train(df.limit(0)))
    article_text = f"{TITLE} {FIRST_PARAGRAPH} {SECOND}"
    expected = ["", "", "", article_text, article_text, " ".join([SECOND] * 6_000)]
    assert rows(df.select("n", text_col)) == list(enumerate(expected))
    assert rows(df.limit(0).select(text_col)) == []
