"""Tests that compare generic operators with brute-force implementations on skewed data with nulls and duplicates."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.rows import row_multiset, make_df, shuffle_write_counts, values
from tillhouse.operators import codes, id_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedupe import earliest_by, flag_first, keep_first, latest_by
from tillhouse.operators.id_sets import (
    prefiltered_semi_join,
    prefiltered_anti_join,
    intersect_bitmaps,
    build_bitmap,
)
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.joins import (
    as_of,
    fits_broadcast,
    lookup,
    exclude_existing_keys,
)
from tillhouse.operators.keys import dense_keys, running_total
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.operators.skew import SALT_COL, HotKeys
from tillhouse.operators.totals import DistinctCount, aggregate_totals


@pytest.fixture
def rng():
    return random.Random(3)


def skewed_keys(rng, count):
    return [
        rng.choice([1, 1, None, rng.randrange(40), rng.randrange(40)])
        for _ in range(count)
    ]


def test_dense_keys_follow_sort_order_across_partitions(spark, rng):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (key or 0, position)
        for key, position in zip(
            skewed_keys(rng, 3000), rng.sample(range(10**15), 3000)
        )
    ]
    keyed_df = dense_keys(
        make_df(session, "id long, position long", rows),
        "key",
        ["id", "position"],
        after=10,
    )
    assert len(keyed_df.inputFiles()) == 8
    assert row_multiset(keyed_df) == row_multiset(
        [(*row, key) for key, row in enumerate(sorted(rows), 11)]
    )


def test_dense_keys_handle_empty_input(spark):
    assert values(dense_keys(make_df(spark, "id long", []), "key", ["id"])) == []


def test_lookup_neither_drops_nor_duplicates_rows(either_spark, rng):
    rows = list(zip(skewed_keys(rng, 4000), skewed_keys(rng, 4000)))
    names = {key: f"name {key}" for key in range(30)}
    lookup_df = make_df(
        either_spark, "key long, name string", [*names.items(), (None, "never matched")]
    )
    lookup_tables = {
        "a": lookup_df.toDF("a", "name_a"),
        "b": lookup_df.toDF("b", "name_b"),
    }
    joined_df = lookup(
        make_df(either_spark, "a long, b long", rows), lookup_tables
    ).select("a", "b", "name_a", "name_b")
    assert row_multiset(joined_df) == row_multiset(
        [(a, b, names.get(a), names.get(b)) for a, b in rows]
    )


def test_salting_distributes_identical_rows_and_replicates_only_hot_keys(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr("IF(id % 3 = 0, 7, id) AS key")
    hot_keys = HotKeys(skewed_df, "key")
    assert (
        hot_keys.spread(skewed_df)
        .groupBy("key", SALT_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 13_000
    )
    replica_counts = dict(
        values(
            hot_keys.replicate(make_df(spark, "key long", [(7,), (8,)]))
            .groupBy("key")
            .count()
        )
    )
    assert replica_counts[8] == 1
    assert 8 <= replica_counts[7] <= 32


def test_fits_broadcast_accepts_small_and_rejects_large_tables(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


def test_fits_broadcast_accounts_for_uncompressed_size(spark, folder):
    spark.range(200_000).selectExpr("id", "repeat('x', 500) AS text").write.parquet(
        folder
    )
    assert fits_broadcast(spark.read.parquet(folder).select("id"))
    assert not fits_broadcast(spark.read.parquet(folder))


def test_exclude_existing_keys_prefilters_large_table_before_shuffle(shuffling_spark):
    new_df = exclude_existing_keys(
        shuffling_spark.range(-2, 3), shuffling_spark.range(100_000), ["id"]
    )
    assert shuffle_write_counts(shuffling_spark, new_df.collect)[0] < 20
    assert sorted(values(new_df, "id")) == [-2, -1]


@pytest.mark.parametrize("holes", [64, 1 << 24])
def test_semi_and_anti_joins_are_exact_for_any_prefilter_size(
    shuffling_spark, rng, monkeypatch, holes
):
    monkeypatch.setattr(id_sets, "_SIEVE_BITS", holes)
    rows = list(enumerate([None, *(rng.randrange(300) for _ in range(600))]))
    right_keys = set(range(0, 300, 7))
    left_df = make_df(shuffling_spark, "place int, key long", rows)
    right_df = make_df(
        shuffling_spark,
        "key long",
        [(key,) for key in [None, *right_keys, *right_keys]],
    )
    assert row_multiset(
        prefiltered_semi_join(left_df, right_df, "key")
    ) == row_multiset([row for row in rows if row[1] in right_keys])
    assert row_multiset(
        prefiltered_anti_join(left_df, right_df, "key")
    ) == row_multiset([row for row in rows if row[1] not in right_keys])


def test_prefiltered_anti_join_avoids_shuffling_unmatched_rows(shuffling_spark):
    unmatched_df = prefiltered_anti_join(
        shuffling_spark.range(10_000), shuffling_spark.range(5), "id"
    )
    assert shuffle_write_counts(shuffling_spark, unmatched_df.collect)[0] < 20


def test_running_total_accumulates_across_blocks(spark):
    totals_df = running_total(spark.range(1, 30), "id", "id", "so_far", block_rows=4)
    assert sorted(values(totals_df)) == [(n, n * (n + 1) // 2) for n in range(1, 30)]


def test_as_of_join_returns_latest_change_at_or_before_event_time(spark, rng):
    changes = {
        (key, rng.randrange(50)): rng.randrange(1000) for key in skewed_keys(rng, 300)
    }
    events = [(key, rng.choice([None, *range(50)])) for key in skewed_keys(rng, 3000)]

    def get_value_as_of(key, event_time):
        change_times = [
            ts
            for change_key, ts in changes
            if None not in (key, event_time) and change_key == key and ts <= event_time
        ]
        return changes[key, max(change_times)] if change_times else None

    changes_df = make_df(
        spark,
        "key long, since int, value int",
        [(*key_and_time, value) for key_and_time, value in changes.items()],
    )
    joined_df = as_of(
        make_df(spark, "key long, time int", events),
        changes_df,
        "key",
        at="time",
        since="since",
    )
    assert row_multiset(joined_df) == row_multiset(
        [
            (key, event_time, get_value_as_of(key, event_time))
            for key, event_time in events
        ]
    )


@pytest.mark.parametrize("known_rows", [100, 3_000_000])
def test_exclude_existing_keys_uses_null_safe_equality(spark, known_rows):
    existing_df = spark.range(known_rows).selectExpr(
        "id", "IF(id = 1, NULL, 'x') AS text"
    )
    incoming_df = make_df(
        spark,
        "id long, text string",
        [(1, None), (1, "x"), (2, "x"), (2, None), (None, "x")],
    )
    new_df = exclude_existing_keys(incoming_df, existing_df, ["id", "text"])
    assert row_multiset(new_df) == row_multiset([(1, "x"), (2, None), (None, "x")])


def test_deduplication_preserves_nulls_in_selected_rows(spark):
    df = make_df(
        spark,
        "id int, position int, text string",
        [(1, 1, None), (1, 2, "b"), (2, 3, "c"), (2, 4, None)],
    )
    assert row_multiset(earliest_by(df, ["id"], "position")) == row_multiset(
        [(1, 1, None), (2, 3, "c")]
    )
    assert row_multiset(latest_by(df, ["id"], "position")) == row_multiset(
        [(1, 2, "b"), (2, 4, None)]
    )
    assert row_multiset(
        keep_first(df, ["id"], [F.asc_nulls_last("text")])
    ) == row_multiset([(1, 2, "b"), (2, 3, "c")])


@pytest.mark.parametrize("with_hot_keys", [True, False])
def test_flag_first_marks_one_row_per_key_despite_exact_duplicates(
    spark, rng, with_hot_keys
):
    rows = [
        (key, rng.randrange(3), rng.choice([True, False, None]))
        for key in skewed_keys(rng, 2000)
    ]
    df = make_df(spark, "id long, v int, ok boolean", rows)
    hot_keys = HotKeys(df if with_hot_keys else spark.range(100_000), "id")
    assert hot_keys.found == with_hot_keys

    flagged_rows = values(flag_first(df, hot_keys, ["v"], F.col("ok"), "first"))
    min_by_key = {
        key: v
        for key, v, is_eligible in sorted(rows, key=lambda row: -row[1])
        if is_eligible and key is not None
    }
    assert row_multiset([row[:3] for row in flagged_rows]) == row_multiset(rows)
    assert row_multiset([row[:3] for row in flagged_rows if row[3]]) == row_multiset(
        [(key, v, True) for key, v in min_by_key.items()]
    )


def test_bitmap_intersection_is_exact_across_64_bit_range(spark, rng):
    boundary_ids = [None, 0, -1, 63, 64, -64, 2**63 - 1, -(2**63)]
    left_ids, right_ids = (
        [*boundary_ids, *rng.choices(range(-200, 200), k=200)] for _ in range(2)
    )
    bitmaps = [
        build_bitmap(make_df(spark, "id long", [(n,) for n in ids]), "id")
        for ids in (left_ids, right_ids)
    ]
    assert bitmaps[0].count() == 10
    assert sorted(values(intersect_bitmaps(*bitmaps, "id"), "id")) == sorted(
        set(left_ids) & set(right_ids) - {None}
    )


def test_aggregate_totals_computes_exact_distinct_counts_for_each_grouping_set(
    spark, rng
):
    ids = [None, 0, -1, 63, 64, -64, -65, 2**63 - 1, -(2**63), *range(100, 300)]
    rows = [
        (
            rng.choice(["x", "y", None]),
            rng.choice([1, None]),
            rng.choice(ids),
            rng.choice(ids),
        )
        for _ in range(900)
    ]
    rows += [
        ("only listed", 1, None, 63),
        ("only null", 1, 5, None),
        ("same word", 1, 5, 119),
    ]
    groups = defaultdict(list)
    reference_ids = [-1, 63, 63, *range(120, 250)]
    for a, b, p, q in rows:
        for group in [(0, a, b), (1, a, None), (2, None, b), (3, None, None)]:
            groups[group].append((p, q if q in reference_ids else "unlisted"))
    expected = [
        (*group, len(pairs), *(len(set(column) - {None}) for column in zip(*pairs)))
        for group, pairs in groups.items()
    ]

    df = make_df(spark, "a string, b int, p long, q long", rows)
    reference_df = make_df(spark, "id long", [(n,) for n in [*reference_ids, None]])
    agg_args = (
        ["a", "b"],
        {"n": "1"},
        {"ps": DistinctCount("p"), "qs": DistinctCount("q", reference_df)},
    )
    assert row_multiset(
        aggregate_totals(df, *agg_args, subtotals=[["a", "b"], ["a"], ["b"], []])
    ) == row_multiset(expected)
    assert row_multiset(aggregate_totals(df, *agg_args)) == row_multiset(
        [row[1:] for row in expected if row[0] == 0]
    )


def test_aggregate_totals_handles_empty_input(spark):
    assert values(
        aggregate_totals(
            make_df(spark, "id long", []), [], {"n": "1"}, {"ids": DistinctCount("id")}
        )
    ) == [(None, 0)]


def test_label_codes_distinguish_null_positions(spark):
    labels_df = make_df(
        spark,
        "a string, b string",
        [("x", None), (None, "x"), (None, None), ("", "x"), ("x", "")],
    )
    encoded_df = labels_df.selectExpr(f"{codes.code_sql(['a', 'b'])} AS code")
    assert row_multiset(codes.decode(encoded_df, "code", labels_df)) == row_multiset(
        labels_df
    )


def test_decode_raises_on_code_collision(spark, monkeypatch):
    monkeypatch.setattr(codes, "code_sql", lambda labels: "bigint(length(a))")
    with pytest.raises(SparkRuntimeException, match="same code"):
        codes.decode(
            make_df(spark, "code long", [(1,)]),
            "code",
            make_df(spark, "a string", [("x",), ("y",)]),
        ).collect()


def test_connected_components_handles_long_chain_hub_and_cycle(either_spark, rng):
    chain_nodes = rng.sample(range(100, 200), 100)
    hub_edges = [(900, spoke) for spoke in range(500, 700)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *hub_edges,
        (1, 2),
        (2, 3),
        (3, 1),
        (7, 7),
        (2, 1),
    ]
    expected = {
        **dict.fromkeys(range(101, 200), 100),
        **dict.fromkeys([*range(501, 700), 900], 500),
        2: 1,
        3: 1,
    }
    assert row_multiset(
        connected_components(make_df(either_spark, "a long, b long", edges))
    ) == row_multiset(list(expected.items()))


@pytest.mark.parametrize(("min_count", "block_size"), [(1, 4), (3, 4), (3, 64)])
def test_frequent_pairs_are_exact_for_any_block_size(spark, rng, min_count, block_size):
    baskets = [
        rng.sample(range(40), size)
        for size in [1, 2, 3, 4] * 20 + [5, 9, 9, 14, 25, 40]
    ]
    basket_items_df = make_df(
        spark,
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items],
    )
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    expected = [(*pair, count) for pair, count in counts.items() if count >= min_count]
    assert row_multiset(
        frequent_pairs(basket_items_df, min_count, block_size)
    ) == row_multiset(expected)


def test_frequent_pairs_counts_large_baskets_without_pair_explosion(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id div 2 AS item"
    )
    basket_items_df = large_baskets_df.union(
        make_df(spark, "basket long, item long", [(2, 5), (2, 6), (2, -1)])
    )
    assert values(frequent_pairs(basket_items_df, 3)) == [(5, 6, 3)]


def test_frequent_sets_finds_itemsets_of_every_size(either_spark, rng):
    baskets = [
        (sorted(rng.sample(range(12), rng.choice([1, 2, 3, 7]))), rng.choice([1, 1, 4]))
        for _ in range(40)
    ]
    counts = Counter()
    for items, weight in baskets:
        counts.update(
            {
                itemset: weight
                for size in range(1, 8)
                for itemset in combinations(items, size)
            }
        )
    expected = [(itemset, count) for itemset, count in counts.items() if count >= 4]
    assert max(len(itemset) for itemset, _ in expected) == 7
    assert row_multiset(
        frequent_sets(
            make_df(either_spark, "items array<int>, weight long", baskets), 4
        )
    ) == row_multiset(expected)


def test_run_in_parallel_preserves_order_and_propagates_errors(spark):
    assert list(
        run_in_parallel(spark, [3, 1, 2], lambda n: spark.range(n).count()).items()
    ) == [(3, 3), (1, 1), (2, 2)]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, [1, 0], lambda n: 1 / n)
