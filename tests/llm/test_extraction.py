"""Tests for main text extraction. All inline pages, articles and reader comments are synthetic."""

import re
import time
from html import unescape

import numpy as np
import pyarrow as pa
import pytest

from filmfold.llm.extraction import features, lstm
from filmfold.llm.extraction.blocks import Page
from filmfold.llm.extraction.layouts import SyntheticPageGenerator
from filmfold.llm.extraction.main_text import (
    extract_main_text,
    fit_labeller,
    general_labeller,
)
from filmfold.llm.queries import page_texts
from tests.llm.support import add_conflicting_columns, read_sample_rows, table
from tests.support import rows

LINES = [
    "The harbour reopens",
    "After eleven months of repairs the old harbour took in its first boats on Monday morning, and "
    "the fish market followed a few hours later.",
    "It rained.",
    "The council expects traffic to return to normal by the summer, although the northern pier "
    "stays closed until its foundations have been inspected.",
]
TITLE = f"<h1>{LINES[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("World", "Sport", "Weather")
)
READER_COMMENT = (
    "I have lived by that harbour for thirty years and have never seen it look better. "
    * 3
)
LAYOUTS = {
    "semantic": f"<header><h1>Daily Tide</h1><nav><ul>{LINKS}</ul></nav></header><main><article>"
    f"{TITLE}{BODY}</article></main><aside><h2>About</h2><p>{READER_COMMENT}</p></aside>"
    "<footer>Tide</footer>",
    "named": f'<div id="topNav"><ul>{LINKS}</ul></div><div class="cookie-bar">We use cookies.</div>'
    f'<div class="post-body">{TITLE}{BODY}</div><div class="sidebar"><p>{READER_COMMENT}</p></div>',
    "unnamed": f'<div class="a1"><ul>{LINKS}</ul></div><div class="b2">{TITLE}{BODY}</div>'
    f'<div class="c3"><h3>More</h3><ul>{LINKS}</ul></div><div class="d4">&copy; Daily Tide</div>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{TITLE}{BODY}"
    "<tr><td>Copyright Daily Tide</table>",
    "comments": f'<article>{TITLE}{BODY}<section id="comments"><h2>2 comments</h2>'
    f"<article><b>Ann</b><p>{READER_COMMENT}</p></article><article><p>{READER_COMMENT}</p></article>"
    "</section></article>",
    "inserts": f'<article><header>{TITLE}</header><p>{LINES[1]}<div class="ad-slot">{READER_COMMENT}</div>'
    f"<p>{LINES[2]}<form><label>Get our letter</label><input><button>Go</button></form>"
    f"<aside>{READER_COMMENT}</aside><p hidden>{READER_COMMENT}</p><p>{LINES[3]}</article>",
    "wrapped": f'<form><div class="site has-sidebar"><nav>{LINKS}</nav>'
    f'<div id="content">{TITLE}{BODY}'
    f'</div><div class="footer"><p>{READER_COMMENT}</p></div></div></form>',
    "boxed": f"<nav>{LINKS}</nav><article>{TITLE}"
    + BODY.replace("<p>", "<div><div><p>").replace("</p>", "</p></div></div>"),
    "misnamed": f'<div class="content-sidebar-wrap"><article class="comments-open">{TITLE}{BODY}'
    f"</article><aside>{READER_COMMENT}</aside></div>",
    "bare": TITLE + BODY,
}


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><title>no</title>a',
            ["a"],
        ),
        (
            '<a title="1 > 0" href=/x/>&lt; &amp;amp; 3 < 4&nbsp;&#x41;</a>',
            ["< &amp; 3 < 4 A"],
        ),
        ("<UL><LI>a<LI>b</ul></div></p>c<svg/>d<div class='", ["a", "b", "cd"]),
        ("<b><p>a</b> b</p><!-- never closed", ["a b"]),
        ("&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
)
def test_parses_malformed_html_into_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize(
    "piece", ["<div>a", "<b>a", "<a ", "<!--", "</x>", "<p><i>a", '<a x="', "<"]
)
def test_parses_adversarial_html_in_linear_time(piece):
    start = time.process_time()
    Page(piece * 50_000)
    assert time.process_time() - start < 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in lstm.init_weights(5, 3, rng).items()
    }
    inputs = rng.normal(size=(9, 5))
    lengths = np.array([2, 0, 6, 1])
    labels = rng.random(9) < 0.5

    def compute_loss(overrides):
        logits = lstm.compute_logits(weights | overrides, inputs, lengths)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in lstm.compute_gradients(
        weights, inputs, lengths, labels
    ).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        loss_diff = compute_loss({name: weights[name] + delta}) - compute_loss(
            {name: weights[name] - delta}
        )
        assert loss_diff / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_lstm_learns_bidirectional_context():
    markers = np.random.default_rng(0).random((200, 6, 1)) < 0.15
    labels = markers.any(axis=1).repeat(6)
    lengths = np.full(200, 6)
    inputs = markers.reshape(-1, 1).astype(np.float32)
    weights = lstm.train(inputs, lengths, labels, n_units=4, n_updates=200, rate=0.05)
    assert np.array_equal(lstm.compute_logits(weights, inputs, lengths) > 0, labels)


def test_features_and_logits_are_independent_of_batch_size(monkeypatch):
    pages = [Page(html) for html in (*LAYOUTS.values(), "", BODY * 40)]
    lengths = np.array([len(page.blocks) for page in pages])
    weights = lstm.init_weights(features.N_FEATURES, 8, np.random.default_rng(0))
    vectors = features.extract_block_features(pages)
    logits = lstm.compute_logits(weights, vectors, lengths)
    monkeypatch.setattr(features, "BLOCKS_AT_ONCE", 7)
    monkeypatch.setattr(lstm, "ROWS_AHEAD", 5)
    assert np.array_equal(features.extract_block_features(pages), vectors)
    assert lstm.compute_logits(weights, vectors, lengths) == pytest.approx(
        logits, abs=1e-5
    )


def test_extracts_sample_articles_exactly(spark, sample_dir):
    expected = []
    for page in read_sample_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        lines = (
            " ".join(unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert rows(page_texts(spark, str(sample_dir))) == expected


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(layout):
    (text,) = general_labeller().main_texts(pa.array([LAYOUTS[layout]])).to_pylist()
    assert text.split("\n") == LINES


def test_accuracy_on_unseen_synthetic_pages():
    generator = SyntheticPageGenerator(seed=99)
    htmls, texts = zip(*(generator.page() for _ in range(400)))
    extracted = general_labeller().main_texts(pa.array(htmls)).to_pylist()
    line_sets = [
        ({*actual.split("\n")}, {*expected.split("\n")})
        for actual, expected in zip(extracted, texts)
    ]
    assert (
        sum(len(a & b) for a, b in line_sets) / sum(len(a | b) for a, b in line_sets)
        > 0.97
    )


def test_labeller_learns_custom_extraction_from_labelled_pages(spark):
    labelled_pages = [
        (f"<p>text {n}</p><pre>code {n}</pre>", f"code {n}") for n in range(40)
    ]
    labeller = fit_labeller(
        table(spark, [*labelled_pages, (None, None)], "html string, text string"), 30
    )
    assert labeller.main_texts(pa.array(["<p>a</p><pre>b</pre>"])).to_pylist() == ["b"]


def test_handles_edge_case_rows(spark):
    long_page = f"<nav>{LINKS}</nav><article>{TITLE}{BODY * 4_000}</article><footer>Tide</footer>"
    pages = [
        (None, TITLE + BODY),
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (4, long_page),
    ]
    pages_df = add_conflicting_columns(
        table(spark, [*pages, pages[1]], "page_id long, html string")
    )
    result = extract_main_text(pages_df.withColumn("text", pages_df.row))
    assert result.columns == [*pages_df.columns, "text"]
    long_text = "\n".join(LINES[:1] + LINES[1:] * 4_000)
    expected = [
        (None, "\n".join(LINES)),
        (1, ""),
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
    ]
    assert rows(result, "page_id", "text") == expected
    assert extract_main_text(pages_df.limit(0)).collect() == []
