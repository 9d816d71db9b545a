"""Mix sources to target weights by sampling whole documents, using subset-sum to fit each size budget."""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import compress, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    with_working_columns,
    literal_table,
    restore_columns,
    lot,
    text_or_empty,
)
from tillhouse.operators.skew import shuffle_partitions
from tillhouse.sources.scratch import materialize

Source = str | None

# One row per source is collected and broadcast.
MAX_SOURCES = 200_000

# Budget initially reserved for the knapsack solver; the rest is allocated proportionally across lengths.
_KNAPSACK_RESERVE = 1 << 16


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(text_or_empty(text_column), F.lit(r"[^\x20\x09-\x0D]+"))


def plan_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    size: Column,
    volume: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times a document is sampled.

    A total of ``volume`` times the corpus size is allocated to the sources by weight. Each is capped at
    ``max_copies`` times its own size, and the excess is redistributed. A sequence of ``weights`` is assigned
    cyclically to the sources in code point order, nulls last; a source missing from a mapping has weight 0.
    Each source is repeated in full as many times as its target allows. The remainder is matched as closely
    as its document lengths allow. A seeded hash of the id selects among documents of equal length, so the
    result does not depend on partitioning.

    Null is treated as a regular source. A null or negative size counts as 0, and such documents are
    included only in full passes. Duplicate rows and null ids are separate documents that tie in the
    sampling order. Empty input gives empty output. Existing columns with the added names are overwritten.
    """
    sample_key = lot(seed, id_column)
    sized_df = with_working_columns(
        docs,
        source=F.make_valid_utf8(F.col(source_column).cast("string")),
        size=F.greatest(size.cast("long"), F.lit(0)),
        lot=sample_key,
        section=F.floor(sample_key * shuffle_partitions(docs.sparkSession)),
    )
    length_counts_df = materialize(
        sized_df.groupBy("source", "size", "section").count(), "lengths"
    )
    budgets_df = F.broadcast(
        _source_budgets(length_counts_df, weights, Fraction(str(volume)), max_copies)
    )
    join_condition = F.col("source").eqNullSafe(F.col("name"))

    # Rank equal-length documents within hash buckets (sections), so a very common length does not cause skew.
    partition_keys = ["number", "size", "section"]
    quotas_df = _partition_quotas(
        length_counts_df.join(budgets_df, join_condition), seed
    )
    is_selected = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("lot")
    ) <= F.coalesce("quota", F.lit(0))
    plan_df = (
        sized_df.join(budgets_df, join_condition)
        .join(quotas_df, partition_keys, "left")
        .withColumn("copies", F.col("passes") + is_selected.cast("int"))
    )
    return restore_columns(plan_df, docs, "size", "source_size", "target", "copies")


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Repeat each row of :func:`plan_mix` ``copies`` times, numbering the repeats from 0 in ``epoch``."""
    return plan_df.filter("copies > 0").withColumn(
        "epoch", F.expr("explode(sequence(0, copies - 1))")
    )


def capped_targets(
    caps: Mapping[Source, int], weights: Mapping[Source, float], total: Fraction
) -> dict:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap to the other sources."""
    active_weights = {
        source: Fraction(str(weights[source])) for source in caps if weights.get(source)
    }
    if total < 0 or any(weight < 0 for weight in active_weights.values()):
        raise ValueError("Weights and volume must not be negative")
    targets = dict.fromkeys(caps, Fraction(0))
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: caps[source] / active_weights[source]
    ):
        targets[source] = min(
            total * active_weights[source] / remaining_weight, Fraction(caps[source])
        )
        total -= targets[source]
        remaining_weight -= active_weights[source]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive length to select so their total is closest to ``budget``."""
    proportional_budget = max(budget - _KNAPSACK_RESERVE, 0)
    expected = counts * (proportional_budget / (lengths @ counts))
    selected = np.floor(expected).astype(np.int64)

    # Randomised rounding keeps rare lengths, especially long documents, proportionally represented.
    fractional_indices = np.flatnonzero(expected > selected)
    rounding_order = fractional_indices[
        np.argsort(
            rng.random(len(fractional_indices))
            / (expected - selected)[fractional_indices]
        )
    ]
    selected[
        rounding_order[
            np.cumsum(lengths[rounding_order])
            <= proportional_budget - lengths @ selected
        ]
    ] += 1
    selected += _bounded_knapsack(
        lengths, counts - selected, int(budget - lengths @ selected), rng
    )
    # The knapsack only adds documents, but the closest total may require removing some of the proportional selection.
    return (
        selected
        + _refine_selection(
            lengths, selected, counts - selected, int(budget - lengths @ selected), rng
        )
        if proportional_budget
        else selected
    )


def _binary_split_counts(counts: np.ndarray) -> list[tuple[int, int]]:
    """Split each count into ``(index, count)`` bundles whose subsets sum to every value up to that count."""
    bundles = []
    for index, remaining in enumerate(counts.tolist()):
        while remaining:
            bundles.append((index, remaining - remaining // 2))
            remaining //= 2
    return bundles


def _bounded_knapsack(
    lengths: np.ndarray, available: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return counts up to ``available`` whose total length is closest to ``budget``; ties go to the lower total."""
    limit = 2 * budget
    bundles = _binary_split_counts(np.minimum(available, limit // lengths))
    rng.shuffle(bundles)

    reachable = np.arange(limit + 1) == 0
    last_bundle = np.zeros(limit + 1, np.int32)
    for bundle_index, (index, count) in enumerate(bundles):
        weight = lengths[index] * count
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], last_bundle[new_totals] = True, bundle_index
        if reachable[budget]:
            break

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(available)
    while total:
        index, count = bundles[last_bundle[total]]
        selected[index] += count
        total -= lengths[index] * count
    return selected


def _refine_selection(
    lengths: np.ndarray,
    selected: np.ndarray,
    available: np.ndarray,
    gap: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return count deltas in ``[-selected, available]`` whose total length is closest to ``gap``.

    Ties go to the lower total. The gap must be smaller than the maximum length. The search expands until
    the total is optimal or every bundle has been tried, so most of the proportional allocation is preserved.
    """
    length_gcd = int(np.gcd.reduce(lengths))
    deltas = np.zeros_like(selected)
    target_total = (2 * gap + length_gcd - 1) // (2 * length_gcd)
    slack = 2 * abs(gap) // length_gcd
    if not target_total:
        return deltas

    # Adding when under the gap and removing when over it keeps the total within one maximum length of the gap.
    # An exchange of more documents than this would revisit a total, and so could be shortened.
    max_changes = 2 * lengths.max() // length_gcd
    bundles = _binary_split_counts(np.minimum(available, max_changes)) + [
        (i, -count)
        for i, count in _binary_split_counts(np.minimum(selected, max_changes))
    ]
    rng.shuffle(bundles)
    bundles.sort(key=lambda bundle: abs(bundle[1]))

    weights, best_total = [], 0
    while best_total != target_total and len(weights) < len(bundles):
        weights = [
            int(lengths[index]) // length_gcd * count
            for index, count in bundles[: 2 * len(weights) + 1]
        ]
        offset = (
            min(sum(w for w in weights if w > 0), -sum(w for w in weights if w < 0))
            + slack
        )
        candidate_bits = (
            _reachable_sums(weights, offset, 2 * offset) >> (offset - slack)
        ) & ((2 << 2 * slack) - 1)
        totals = [
            position - slack
            for position, bit in enumerate(reversed(f"{candidate_bits:b}"))
            if bit == "1"
        ]
        best_total = min(totals, key=lambda total: abs(total * length_gcd - gap))
    for index, count in compress(
        bundles, _reconstruct_subset(weights, offset, offset + best_total, 2 * offset)
    ):
        deltas[index] += count
    return deltas


def _reachable_sums(weights: Sequence[int], start: int, limit: int) -> int:
    """Return a bitset of the totals reachable from ``start`` by a subsequence of ``weights``, staying in ``[0, limit]``."""
    totals, mask = 1 << start, (2 << limit) - 1
    for weight in weights:
        totals |= (totals << weight) & mask if weight > 0 else totals >> -weight
    return totals


def _reconstruct_subset(
    weights: Sequence[int], start: int, end: int, limit: int
) -> list[bool]:
    """Flag the ``weights`` that sum to ``end - start``. Meet-in-the-middle avoids storing each step's totals."""
    if start == end or len(weights) == 1:
        return [start != end] * len(weights)
    left = weights[: len(weights) // 2]
    right = weights[len(weights) // 2 :]
    middle = (
        _reachable_sums(left, start, limit)
        & _reachable_sums([-w for w in reversed(right)], end, limit)
    ).bit_length() - 1
    return _reconstruct_subset(left, start, middle, limit) + _reconstruct_subset(
        right, middle, end, limit
    )


def _source_budgets(
    length_counts_df: DataFrame,
    weights: Mapping | Sequence,
    volume: Fraction,
    max_copies: int,
) -> DataFrame:
    """Compute each source's target, split into full ``passes`` and the ``budget`` for a final partial pass."""
    totals = (
        length_counts_df.groupBy("source")
        .agg(F.expr("sum(size * count)"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"Cannot weigh more than {MAX_SOURCES} sources; group them first"
        )
    sizes = dict(sorted(totals, key=lambda row: (row.source is None, row.source)))
    weights_by_source = (
        weights if isinstance(weights, Mapping) else dict(zip(sizes, cycle(weights)))
    )
    caps = {source: max_copies * size for source, size in sizes.items()}
    records = [
        {
            "name": source,
            "number": source_index,
            "source_size": sizes[source],
            "target": float(target),
            "passes": round(target) // max(sizes[source], 1),
            "budget": round(target) % max(sizes[source], 1),
        }
        for source_index, (source, target) in enumerate(
            capped_targets(
                caps, weights_by_source, volume * sum(sizes.values())
            ).items()
        )
    ]
    schema = "name string, number int, source_size long, target double, passes int, budget long"
    return literal_table(length_counts_df.sparkSession, records, schema)


def _partition_quotas(length_counts_df: DataFrame, seed: int) -> DataFrame:
    """Fit each source's budget to its length histogram, then assign each length's quota to its hash buckets in order."""

    def fit_histogram(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        rng = np.random.default_rng([seed, histogram["number"][0].as_py()])
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        selected_counts = fit_budget(
            lengths, counts, histogram["budget"][0].as_py(), rng
        )
        return histogram.select(["number", "size"]).append_column(
            "wanted", pa.array(selected_counts)
        )

    eligible_df = length_counts_df.filter("size > 0 AND budget > 0")
    histograms_df = eligible_df.groupBy("number", "budget", "size").agg(
        F.sum("count").alias("count")
    )
    selected_counts_df = histograms_df.groupBy("number").applyInArrow(
        fit_histogram, "number int, size long, wanted long"
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("number", "size").orderBy("section")
    ) - F.col("count")
    quotas_df = eligible_df.join(selected_counts_df, ["number", "size"]).withColumn(
        "quota", F.col("wanted") - preceding_count
    )
    return quotas_df.filter("quota > 0").select("number", "size", "section", "quota")
