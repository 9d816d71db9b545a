"""Tests for HTML main-text extraction. All pages are synthetic."""

from itertools import product

import numpy as np
import pytest

from tests.llm.corpus import collect_by_id, generate_text, with_clashing_columns
from tests.rows import row_multiset, make_df
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import DomForest
from tillhouse.llm.dom_features import node_features
from tillhouse.llm.html_extraction import (
    decode_tree,
    extract_main_text,
    train_extractor,
)
from tillhouse.llm.page_examples import example_pages

ONE, TWO, THREE, CHATTER = (generate_text(50, seed) for seed in range(4))
LINKS = "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(5))
ARTICLE = f"<h1>The title</h1><p>{ONE}</p><h2>Part two</h2><p>{TWO}</p><p>Yes.</p><p>{THREE}</p>"
ARTICLE_TEXT = f"The title\n{ONE}\nPart two\n{TWO}\nYes.\n{THREE}"

LAYOUTS = {
    "semantic": f"""<header><h1>Daily Example</h1><nav><ul>{LINKS}</ul></nav></header><main><article>{ARTICLE}
        <aside>{CHATTER}</aside><div class="share-bar">Share this</div></article>
        <section id="comments"><h2>2 comments</h2><article><p>{CHATTER}</p></article></section></main>
        <form><p>Sign up for news</p><input><button>Go</button></form><footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div class="cookie-banner">We use cookies. {CHATTER}</div><div id="topMenu"><ul>{LINKS}</ul></div>
        <div class="wrapper"><div class="post-body">{ARTICLE}<div class="ad-slot">Buy shoes now</div></div>
        <div class="comment-list">{f'<div class="comment"><p>{CHATTER}</p></div>' * 9}</div>
        <div class="sidebar"><h3>About us</h3><p>{CHATTER}</p></div></div><div class="site-footer">Imprint</div>""",
    "nameless": f"""<div class="a1"><ul>{LINKS}</ul></div><div class="b2"><div class="c3">{ARTICLE}</div>
        <div class="d4"><h3>More</h3><ul>{LINKS}</ul></div></div><div class="e5">Example Ltd, 2024</div>""",
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{ARTICLE}<tr><td>Example Ltd <a href=/i>Imprint</a></table>",
    "in a form": f'<form id="all"><nav><ul>{LINKS}</ul></nav><div id="content">{ARTICLE}</div></form>',
    "bare": ARTICLE,
}


def extract_texts(spark, pages, extractor=None):
    pages_df = make_df(spark, "doc_id long, html string", list(enumerate(pages)))
    text_by_id = collect_by_id(extract_main_text(pages_df, extractor), "text")
    return [text_by_id[i] for i in range(len(pages))]


@pytest.mark.parametrize(
    ("html", "runs"),
    [
        (
            "<P>a <b>b</b>c\n\t d<br>e<p>&lt;f&gt; &amp;amp; &#233;&#x1F600;&nbsp;",
            ["a bc d", "e", "<f> &amp; é😀"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<svg/><button>go</button>c</i></div>d",
            ["abcd"],
        ),
        (
            '<div>a<div style="display: none"><p>x</div><ul><li>b<li>c</ul>d</div><p>e<a href="',
            list("abcde"),
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ],
    ids=["references", "scripts", "hidden", "nesting", "long numbers"],
)
def test_parsed_text_matches_browser_rendering(html, runs):
    assert DomForest([html]).runs == runs


def test_node_features_are_independent_of_batching():
    pages = [page for page, _ in example_pages(20)]
    assert (
        node_features(DomForest(pages))
        == np.hstack([node_features(DomForest([page])) for page in pages])
    ).all()


def test_decode_tree_finds_highest_scoring_rooted_subtree():
    rng = np.random.default_rng(0)
    for _ in range(30):
        parents, logits = [
            -1,
            *(rng.integers(node) for node in range(1, 8)),
        ], rng.standard_normal(8)
        masks = (
            m
            for m in product([False, True], repeat=8)
            if all(m[p] for p, keep in zip(parents[1:], m[1:]) if keep)
        )
        assert tuple(decode_tree(parents, logits)) == max(
            masks, key=lambda mask: logits @ mask
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((4, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[2] > 0.6)
    model = BoostedTrees.fit(features[:, :4000], labels[:4000], rounds=20, depth=3)
    assert np.mean((model.logits(features[:, 4000:]) > 0) == labels[4000:]) > 0.96


def test_extracts_only_article_text_from_each_layout(spark):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, list(LAYOUTS.values())))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_precision_and_recall_on_unseen_pages(spark):
    pages, texts = zip(*example_pages(300, seed=1))
    corpora = extract_texts(spark, pages), texts
    actual, expected = (
        {(i, line) for i, text in enumerate(corpus) for line in text.split("\n")}
        for corpus in corpora
    )
    correct_chars, actual_chars, expected_chars = (
        sum(len(line) for _, line in lines)
        for lines in (actual & expected, actual, expected)
    )
    assert correct_chars / expected_chars > 0.97 and correct_chars / actual_chars > 0.97


def test_trains_extractor_from_labelled_pages(spark):
    rows = [
        (f"<p>{generate_text(9, i)}</p><footer>Note {i}</footer>", f"Note {i}")
        for i in range(60)
    ]
    extractor = train_extractor(
        make_df(spark, "html string, text string", [*rows, (None, "x"), ("x", None)])
    )
    assert extract_texts(spark, [f"<p>{ONE}</p><footer>Note</footer>"], extractor) == [
        "Note"
    ]


def test_handles_edge_case_rows(spark):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        f"<nav><ul>{LINKS}</ul></nav>": "",
        f"<article>{f'<p>{ONE}</p>' * 5000}": "\n".join([ONE] * 5000),
        f"{'<div>' * 5000}<article>{ARTICLE}{'</span>' * 5000}": ARTICLE_TEXT,
    }
    pages_df = make_df(
        spark,
        "page_id long, url string, html string",
        [(None, None, html) for html in cases] * 2,
    )
    result = extract_main_text(with_clashing_columns(pages_df, "text"))
    assert row_multiset(result.select("html", "text")) == row_multiset(
        list(cases.items()) * 2
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
