"""Exact item co-occurrence counts that scale to very large baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.skew import shuffle_partitions
from tillhouse.sources.scratch import materialize

BLOCK_SIZE = 64


def explode_pairs(df: DataFrame, items_col: str) -> DataFrame:
    """Explode a short array column into ``a`` and ``b``, pairing each element with every later one."""
    other_cols = [column for column in df.columns if column != items_col]
    exploded = df.selectExpr("*", f"posexplode({items_col}) AS (_index, a)")
    return exploded.selectExpr(
        *other_cols,
        "a",
        f"explode(slice({items_col}, _index + 2, size({items_col}))) AS b",
    )


def frequent_pairs(
    basket_items: DataFrame, min_count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs ``a < b`` that share at least ``min_count`` baskets, with their exact ``count``.

    ``basket_items`` must contain distinct ``(basket, item)`` rows and is read more than once.

    Baskets of up to ``block_size`` items produce a bounded number of pairs per item, so the work is
    linear in the input. Larger baskets are never collected into arrays: see :func:`_count_pairs_with_prefix_filter`.
    """
    sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(sizes.filter(f"size > {block_size}"), "large-baskets")
    if large_baskets.isEmpty():
        counts = _small_basket_pairs(basket_items).groupBy("a", "b").count()
    else:
        counts = _count_pairs_with_prefix_filter(
            lookup(basket_items, {"basket": large_baskets}), min_count, block_size
        )
    return counts.filter(f"count >= {min_count}")


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return explode_pairs(baskets.select("items"), "items")


def _count_pairs_with_prefix_filter(
    basket_items: DataFrame, min_count: int, block_size: int
) -> DataFrame:
    """Count pairs by prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006).

    Up to ``min_count - 1`` of an item's largest baskets (its suffix) can be skipped during candidate
    generation. If two items share ``min_count`` baskets, the smallest of these is in neither suffix,
    so the pair is still generated. Suffix baskets are then only probed to verify candidate pairs.

    Verification has its own cost, so the suffix holds only the baskets that dominate an item's work:
    all its large baskets if there are fewer than ``min_count``, otherwise each one that accounts for
    more than ``1 / min_count`` of their total size.
    """
    large_basket_items = materialize(
        basket_items.filter("size IS NOT NULL"), "large-basket-items"
    )
    item_stats = large_basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"), F.sum("size").alias("all_sizes")
    )
    with_stats = lookup(large_basket_items, {"item": item_stats})
    is_suffix = F.expr(f"baskets < {min_count} OR size * {min_count} > all_sizes")
    suffixes = materialize(
        with_stats.filter(is_suffix).groupBy("item").agg(F.collect_list("basket")),
        "baskets-aside",
    )

    small_pairs = _small_basket_pairs(basket_items.filter("size IS NULL"))
    counts = (
        small_pairs.union(_blockwise_pairs(with_stats.filter(~is_suffix), block_size))
        .groupBy("a", "b")
        .count()
    )
    counts = lookup(
        materialize(counts, "found-pairs"),
        {side: suffixes.toDF(side, f"aside_{side}") for side in "ab"},
    )
    counts = counts.withColumns(
        {f"aside_{side}": F.expr(f"coalesce(aside_{side}, array())") for side in "ab"}
    )
    suffix_baskets_sql = "array_union(aside_a, aside_b)"
    candidates = materialize(
        counts.filter(f"count + size({suffix_baskets_sql}) >= {min_count}"),
        "candidate-pairs",
    )

    verified = (
        candidates.withColumn("basket", F.expr(f"explode({suffix_baskets_sql})"))
        .withColumn("item", F.expr("IF(array_contains(aside_a, basket), b, a)"))
        .join(large_basket_items, ["basket", "item"], "left_semi")
        .selectExpr("a", "b", "1L AS count")
    )
    return (
        candidates.select("a", "b", "count")
        .union(verified)
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )


def _blockwise_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Pair the remaining items of large baskets using a blocked self-join, with one join key per block pair."""
    basket_items = materialize(basket_items.select("basket", "item"), "remaining-items")
    block_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    replicated = lookup(basket_items, {"basket": block_counts}).selectExpr(
        "basket",
        "item",
        "pmod(xxhash64(item), blocks) AS own",
        "explode(sequence(0, blocks - 1)) AS other",
    )
    left = replicated.toDF("basket", "a", "row", "column")
    right = replicated.toDF("basket", "b", "column", "row")
    # Repartition explicitly: the join output is far larger than its input, so input size must not set parallelism.
    join_keys = ["basket", "row", "column"]
    num_tasks = shuffle_partitions(basket_items.sparkSession)
    return (
        left.repartition(num_tasks, *join_keys)
        .join(right.repartition(num_tasks, *join_keys), join_keys)
        .filter("a < b")
        .select("a", "b")
    )
