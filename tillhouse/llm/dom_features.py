"""Feature extraction for classifying DOM nodes as main content or boilerplate."""

import numpy as np

from tillhouse.llm.dom import BOILERPLATE_MASK, CUE_BITS, DomForest


def node_features(forest: DomForest) -> np.ndarray:
    """Return a feature matrix of shape ``(n_features, n_nodes)``."""
    cues, inherited_cues, depth, content_depth, boilerplate_depth = np.array(
        forest.traits
    ).T
    nodes = np.arange(len(cues))
    start = np.array(forest.first_runs)
    end = np.array(forest.end_runs)
    parent = np.where(depth > 1, forest.parents, nodes)
    page_idx = np.cumsum(depth == 1) - 1
    root = np.array(forest.roots)[page_idx]

    run_lengths = np.array([len(run) for run in forest.runs], int)
    run_nodes = np.array(forest.run_nodes, int)
    is_leaf = np.bincount(run_nodes, minlength=len(nodes)) > 0
    chars = forest.subtree_sums(run_lengths)
    non_link_chars = chars - forest.subtree_sums(forest.link_chars)
    page_fraction = chars / (chars[root] + 1)
    link_density = 1 - (non_link_chars + 1) / (chars + 1)
    text_density = chars / np.maximum(end - start, 1)
    subtree_features = [
        depth,
        is_leaf,
        chars,
        end - start,
        text_density,
        link_density,
        page_fraction,
    ]

    n_siblings = np.bincount(parent)[parent]
    sibling_features = [
        n_siblings,
        chars[parent] / n_siblings,
        chars / (chars[parent] + 1),
        start - start[parent],
    ]
    ancestor_features = [
        text_density[parent],
        link_density[parent],
        link_density[parent[parent]],
        page_fraction[parent],
    ]

    content_chars = forest.subtree_sums(
        run_lengths * (content_depth > boilerplate_depth)[run_nodes]
    )
    has_article_text = (
        forest.subtree_sums(
            (
                inherited_cues & (CUE_BITS["article"] | BOILERPLATE_MASK)
                == CUE_BITS["article"]
            )[run_nodes]
        )
        > 0
    )
    cue_features = [
        content_depth > 0,
        boilerplate_depth > 0,
        np.sign(content_depth - boilerplate_depth),
    ]
    cue_features += [
        content_chars / (content_chars[root] + 1),
        content_chars[root] > 0,
        has_article_text,
        has_article_text[root],
    ]
    has_title = forest.subtree_sums((inherited_cues & CUE_BITS["title"])[run_nodes]) > 0
    cue_features += [has_title, has_title[parent]]
    cue_features += [
        bitmask & cue_bit > 0
        for bitmask in (cues, inherited_cues)
        for cue_bit in CUE_BITS.values()
    ]

    # A page's core node is the element whose leaf children hold the most non-link, non-boilerplate text.
    # Cues on an element that spans the core describe the page layout rather than the element's text.
    prose_chars = np.bincount(
        parent,
        non_link_chars * is_leaf * (boilerplate_depth <= content_depth),
        len(nodes),
    )
    core = np.lexsort((-prose_chars, page_idx))[root]
    spans_core = (start <= start[core]) & (end >= end[core])
    core_features = [
        prose_chars / (prose_chars[core] + 1),
        prose_chars[parent] / (prose_chars[core] + 1),
        depth - depth[core],
    ]
    core_features += [
        start - start[core],
        end - end[core],
        spans_core,
        spans_core[parent],
        spans_core[parent[parent]],
    ]

    # When an article is split across sibling elements, they share the same attributes.
    attributes = np.array(forest.attributes, object)
    matches_core = (
        (attributes == attributes[core]) & (attributes != "") & (parent == parent[core])
    )
    core_features += [matches_core, matches_core[parent]]
    return np.array(
        subtree_features
        + sibling_features
        + ancestor_features
        + cue_features
        + core_features,
        np.float32,
    )
