import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS, collect_by_id, documents, with_clashing_columns
from tests.rows import row_multiset, make_df, values
from tillhouse.llm.mixing import (
    apply_mix,
    capped_targets,
    fit_budget,
    plan_mix,
    word_count,
)


def test_redistributes_excess_from_capped_sources():
    caps = {"a": 10, "b": 32, "c": 1000, None: 1000, "unweighed": 5}
    targets = capped_targets(caps, {"a": 3, "b": 1, "c": 1, None: 1}, Fraction(120))
    assert targets == {"a": 10, "b": 32, "c": 39, None: 39, "unweighed": 0}


def test_fit_budget_finds_nearest_subset_sum():
    rng = np.random.default_rng(0)
    for _ in range(200):
        lengths = rng.choice(np.arange(1, 60), 4, replace=False)
        counts = rng.integers(1, 6, 4)
        budget, subset_sums = int(rng.integers(1, lengths @ counts)), {0}
        for length in np.repeat(lengths, counts):
            subset_sums |= {total + length for total in subset_sums}
        selected = fit_budget(lengths, counts, budget, rng)
        assert ((0 <= selected) & (selected <= counts)).all()
        assert lengths @ selected == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


@pytest.mark.parametrize(
    ("lengths", "counts", "budget", "nearest"),
    [
        ([60_000, 70_000], [1, 2], 140_000, 140_000),
        ([60_001, 70_000], [10, 10], 700_000, 700_000),
        ([7, 1000], [2, 10**9], 9 * 10**11 + 3, 9 * 10**11),
    ],
)
def test_fit_budget_backtracks_when_bulk_allocation_blocks_nearest_fit(
    lengths, counts, budget, nearest
):
    for seed in range(10):
        assert (
            fit_budget(
                np.array(lengths), np.array(counts), budget, np.random.default_rng(seed)
            )
            @ lengths
            == nearest
        )


def test_fit_budget_finds_nearest_subset_sum_for_long_documents():
    rng = np.random.default_rng(0)
    for unit in (1, 2, 10_000) * 50:
        lengths = unit * (1 + rng.choice(100_000 // unit, 4, replace=False))
        counts = rng.integers(1, 6, 4)
        budget, subset_sums = int(rng.integers(1, lengths @ counts // 5000)) * 5000, {0}
        for length in np.repeat(lengths, counts):
            subset_sums |= {total + length for total in subset_sums}
        selected = fit_budget(lengths, counts, budget, rng)
        assert ((0 <= selected) & (selected <= counts)).all()
        assert lengths @ selected == min(
            subset_sums, key=lambda total: (abs(total - budget), total)
        )


def test_fit_budget_meets_large_budget_exactly_without_length_bias():
    lengths = np.arange(1, 6001)
    counts = np.r_[np.full(1000, 10**9), np.ones(5000, int)]
    budget = int(lengths @ counts) * 3 // 10
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected == budget
    assert selected[:1000] / 10**9 == pytest.approx(0.3) and selected[
        1000:
    ].mean() == pytest.approx(0.3, abs=0.05)


def test_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (i, rng.choice(["b", "a", "a", None]), rng.choice([7, 7, rng.randint(0, 90)]))
        for i in range(900)
    ]
    docs = make_df(spark, "doc_id long, source string, tokens int", rows)
    config = {
        "weights": [3, 1],
        "size": F.col("tokens"),
        "volume": 1.5,
        "max_copies": 2,
    }
    plan_by_id = collect_by_id(
        plan_mix(docs, **config), "source", "size", "source_size", "target", "copies"
    )

    sampled_sizes, source_sizes = Counter(), Counter()
    for source, size, _, _, copies in plan_by_id.values():
        assert 0 <= copies <= 2
        sampled_sizes[source] += size * copies
        source_sizes[source] += size
    remaining_budget = 1.5 * source_sizes.total() - 2 * source_sizes[None]
    targets = {
        "a": 0.75 * remaining_budget,
        "b": 0.25 * remaining_budget,
        None: 2 * source_sizes[None],
    }
    assert {row[:1] + row[2:4] for row in plan_by_id.values()} == {
        (s, source_sizes[s], targets[s]) for s in targets
    }
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }
    assert collect_by_id(plan_mix(docs.repartition(3), **config), "copies") == {
        doc_id: row[-1] for doc_id, row in plan_by_id.items()
    }


def test_handles_edge_case_rows(spark):
    duplicate_row = (1, "a\tb c\n", None, "x", 0)
    other_rows = [(None, None, None, None, 0), (2, "w " * 200_000, None, None, 0)]
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS, [duplicate_row] * 4 + other_rows),
        "size",
        "quota",
        "name",
        "copies",
    )
    plan_df = plan_mix(docs, {"x": 6, None: 200_006}, word_count(), max_copies=2)
    expected = [
        (1, 3, 1),
        (1, 3, 1),
        (1, 3, 0),
        (1, 3, 0),
        (None, 0, 1),
        (2, 200_000, 1),
    ]
    assert row_multiset(plan_df.select("doc_id", "size", "copies")) == row_multiset(
        expected
    )
    assert values(apply_mix(plan_df), "quota") == ["mine"] * 4


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), [1], word_count()).collect() == []
