"""Main text extraction from HTML: score DOM nodes with boosted trees, then select the highest-scoring subtree."""

from collections.abc import Sequence
from functools import cache, partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.batches import with_computed_columns
from tillhouse.llm.boosting import BoostedTrees
from tillhouse.llm.dom import DomForest
from tillhouse.llm.dom_features import node_features
from tillhouse.llm.frames import lot, sample_at_most, text_or_empty
from tillhouse.llm.page_examples import example_pages


def extract_main_text(
    pages: DataFrame, extractor: BoostedTrees | None = None, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article, excluding menus, sidebars, notices, ads, forms, comments and markup.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` also ends a block. Pages of any length or depth are
    processed in full, in a single pass without a shuffle. Null pages, empty pages and pages without
    an article produce an empty string. Duplicate rows get the same text, and empty input gives
    empty output. An existing ``text`` column is replaced.
    """
    return with_computed_columns(
        pages,
        text_or_empty(html_column),
        partial(_extract_texts, extractor or default_extractor()),
        "text string",
    )


def train_extractor(
    pages: DataFrame,
    max_pages: int = 2000,
    html_column: str = "html",
    text_column: str = "text",
) -> BoostedTrees:
    """Train an extractor on up to ``max_pages`` sampled pages labelled with their main text, one block per line."""
    labelled_df = pages.dropna(subset=[html_column, text_column]).select(
        text_or_empty(html_column), text_or_empty(text_column)
    )
    sample = sample_at_most(
        labelled_df.toDF("html", "text"), max_pages, lot(0, "html")
    ).collect()
    if not sample:
        raise ValueError("No page has both its HTML and its main text")
    return _fit(sample)


@cache
def default_extractor() -> BoostedTrees:
    """Return an extractor trained on synthetic pages with common layouts."""
    return _fit(example_pages(2500))


def decode_tree(parents: Sequence[int], logits: np.ndarray) -> np.ndarray:
    """Return the most likely keep mask in which a node is kept only if its parent is kept.

    Parents must precede their children. A subtree's score is its root's logit plus the positive
    scores of its child subtrees. Strongly positive descendants can therefore outweigh a weakly
    negative ancestor, and a strongly negative ancestor can prune weakly positive descendants.
    """
    subtree_scores = logits.tolist()
    for node in reversed(range(len(parents))):
        if subtree_scores[node] > 0 and parents[node] >= 0:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = []
    for score, parent in zip(subtree_scores, parents):
        keep_mask.append(score > 0 and (parent < 0 or keep_mask[parent]))
    return np.array(keep_mask)


def _fit(examples: Sequence[tuple[str, str]]) -> BoostedTrees:
    """Fit the node classifier, labelling a node positive if its subtree contains any main text."""
    forest = DomForest(html for html, _ in examples)
    is_main_text = []
    for root, (_, text) in zip(forest.roots, examples):
        lines = set(text.split("\n"))
        is_main_text += [
            run in lines
            for run in forest.runs[forest.first_runs[root] : forest.end_runs[root]]
        ]
    return BoostedTrees.fit(
        node_features(forest), forest.subtree_sums(is_main_text) > 0
    )


def _extract_texts(extractor: BoostedTrees, pages: pa.Array) -> list[list[str]]:
    forest = DomForest(pages.to_pylist())
    keep_mask = decode_tree(forest.parents, extractor.logits(node_features(forest)))[
        forest.run_nodes
    ]
    page_slices = (
        slice(forest.first_runs[root], forest.end_runs[root]) for root in forest.roots
    )
    return [
        [
            "\n".join(compress(forest.runs[page_slice], keep_mask[page_slice]))
            for page_slice in page_slices
        ]
    ]
