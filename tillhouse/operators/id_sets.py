"""Exact sets of 64-bit ids, stored as bitmaps with 64 consecutive ids per row.

Each row has a ``word`` index and its ``bits``, one per id. Point-of-sale ids and surrogate keys are
sequential, so most are combined map-side before any shuffle. Sparse ids take one row each, the same
as without a bitmap.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bloom filter size in bits. Its bitmap takes at most 4 MB regardless of the number of keys.
_SIEVE_BITS = 1 << 24


def word_index_sql(id_expr: str) -> str:
    """Return SQL for the index of the bitmap word that holds an id."""
    return f"shiftright(bigint({id_expr}), 6)"


def bit_mask_sql(id_expr: str) -> str:
    """Return SQL for an id's bit mask within its word."""
    return f"shiftleft(1L, int(bigint({id_expr}) & 63))"


def build_bitmap(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Pack the non-null ids in ``column`` into one bitmap of ``word`` and ``bits`` rows per group."""
    words = df.dropna(subset=column).groupBy(
        *by, F.expr(word_index_sql(column)).alias("word")
    )
    return words.agg(F.expr(f"bit_or({bit_mask_sql(column)})").alias("bits"))


def intersect_bitmaps(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Return the ids present in both bitmaps, unpacked into ``column``."""
    joined = bloom_prefilter(left, right, ["word"]).join(
        right.withColumnRenamed("bits", "other_bits"), "word"
    )
    overlapping = joined.filter("bits & other_bits <> 0")
    ids = overlapping.selectExpr(
        "*", f"explode(sequence(word * 64, word * 64 + 63)) AS {column}"
    )
    return ids.filter(f"bits & other_bits & {bit_mask_sql(column)} <> 0").select(column)


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys occur in ``keys_df``, plus some false positives, without shuffling ``df``.

    Key types must match on both sides. The keys in ``keys_df`` are hashed into a bounded-size Bloom
    filter, which is broadcast. Apply before an exact join so its cost scales with the smaller side.
    """
    return _join_bloom_filter(df, keys_df, keys, "left_semi")


def prefiltered_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Semi-join on ``key``, shuffling only the rows that pass :func:`bloom_prefilter`.

    ``keys_df`` is read twice, so materialize it first.
    """
    return (
        bloom_prefilter(df, keys_df, [key])
        .join(keys_df, key, "left_semi")
        .select(*df.columns)
    )


def prefiltered_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti-join on ``key``, returning the complement of :func:`prefiltered_semi_join`.

    Both sides are read twice so that most rows avoid a shuffle.
    """
    false_positives = bloom_prefilter(df, keys_df, [key]).join(
        keys_df, key, "left_anti"
    )
    return _join_bloom_filter(df, keys_df, [key], "left_anti").unionByName(
        false_positives
    )


def _join_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(_SIEVE_BITS)).alias("_hole")
    bloom_filter = build_bitmap(keys_df.select(bit_index), "_hole").toDF(
        "_word", "_holes"
    )
    might_contain = F.expr(
        f"_word = {word_index_sql('_hole')} AND _holes & {bit_mask_sql('_hole')} <> 0"
    )
    return (
        df.select("*", bit_index)
        .join(F.broadcast(bloom_filter), might_contain, how)
        .drop("_hole")
    )
