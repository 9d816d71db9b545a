import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS,
    collect_by_id,
    reference_components,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import row_multiset, make_df
from tillhouse.llm.arrays import splitmix64
from tillhouse.llm.shingles import ShingleSets
from tillhouse.llm.text_dedup import drop_duplicates, find_near_duplicates
from tillhouse.llm.union_find import find_connected_components


def shingles(text):
    words = re.findall(rb"[^ \t-\r]+", text.encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_duplicates(texts, threshold_pct):
    shingle_sets = list(map(shingles, texts))
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), root)
        for doc_id, root in reference_components(range(len(texts)), edges).items()
    }


@pytest.fixture(scope="module")
def families():
    """Generate near-duplicate texts by random edits, so many pairs fall just above or below the Jaccard threshold."""
    rng = random.Random(0)
    texts = [
        generate_text(num_words, num_words) for num_words in (4, 30, 70, 90, 120, 150)
    ]
    for i in range(300):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    texts += ["", " \t", "É b", "é b", "É\x0bB\n", "É b"]
    return rng.sample(texts, len(texts))


def test_early_stopping_preserves_signatures():
    shingle_sets = ShingleSets.of(
        pa.array([generate_text(num_words, 0) for num_words in (1, 12, 200)]), 5
    )
    expected = np.full((3, 16), 2**64 - 1, np.uint64)
    for doc_idx, state in zip(shingle_sets.owners(), shingle_sets.hashes[:, None]):
        slots = list(range(16))
        for rank in range(16):
            state = splitmix64(state)
            fraction, swap_bits = divmod(int(state[0]), 2**32)
            swap_idx = rank + swap_bits * (16 - rank) // 2**32
            slots[rank], slots[swap_idx] = slots[swap_idx], slots[rank]
            expected[doc_idx, slots[rank]] = min(
                expected[doc_idx, slots[rank]], rank * 2**32 + fraction
            )
    assert (shingle_sets.signatures(16) == expected).all()


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_standard_minhash():
    texts = [
        " ".join(f"{pair}-{i}" for i in range(start, start + 30))
        for pair in range(300)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(128)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_within_block_clustering_matches_brute_force(families):
    at_threshold = [" ".join(map(str, range(num_words))) for num_words in (21, 24)]
    texts = families + at_threshold
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    assert dict(
        enumerate(zip(shingle_sets.sizes, shingle_sets.groups(Fraction(85, 100))))
    ) == brute_force_duplicates(texts, 85)


@pytest.mark.parametrize(
    ("session", "block_bytes"), [("spark", 2_000_000), ("shuffling_spark", 8_000)]
)
def test_components_match_brute_force(request, families, session, block_bytes):
    components_df = find_near_duplicates(
        documents(request.getfixturevalue(session), families),
        0.85,
        block_bytes=block_bytes,
    )
    assert collect_by_id(
        components_df, "n_shingles", "component_id"
    ) == brute_force_duplicates(families, 85)


def test_connected_components_merges_long_chains_across_tasks(spark):
    ids = random.Random(0).sample(range(10**12), 60)
    edges_df = make_df(spark, "a long, b long", list(zip(ids, ids[1:])))
    assert dict(
        find_connected_components(edges_df, links_per_task=20).collect()
    ) == dict.fromkeys(sorted(ids)[1:], min(ids))


def test_handles_edge_case_rows(spark):
    long_text = generate_text(200_000, 0)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, "a b"),
        (4, "a b"),
        (5, "A b"),
        (None, "a b"),
    ]
    rows += [(7, long_text), (6, f"x {long_text}")]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS, [(*row, None, None, None) for row in rows]),
        "id",
        "kept",
    )
    components_df = find_near_duplicates(docs)
    expected = [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 4),
        (None, None),
        (6, 6),
        (7, 6),
    ]
    assert row_multiset(components_df.select("doc_id", "component_id")) == row_multiset(
        expected
    )
    assert row_multiset(
        drop_duplicates(docs, components_df).select("doc_id", "id")
    ) == row_multiset([(doc_id, "mine") for doc_id in (1, 2, 3, 4, None, 6)])


def test_drop_duplicates_preserves_distinct_texts_with_same_id(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (1, "c d"), (1, ""), (1, None)],
    )
    deduplicated_df = drop_duplicates(docs, docs.selectExpr("doc_id", "true AS kept"))
    assert row_multiset(deduplicated_df) == row_multiset(
        [(1, "a b"), (1, "c d"), (1, ""), (1, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
