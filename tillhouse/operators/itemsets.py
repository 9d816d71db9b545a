"""Level-wise frequent itemset mining.

Spark's FP-growth builds one tree in one task for all baskets containing an item, which does not scale
when a few dozen items are shared by billions of baskets. Here, each itemset size takes one pass over
the distinct baskets and shuffles only counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.operators.reshape import union_by_name
from tillhouse.sources.scratch import materialize

# Each pass recomputes the earlier extensions, so materialize after this many to truncate the lineage.
_EXTENSIONS_PER_PLAN = 4


def frequent_sets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets (``members``) whose weighted support (``count``) is at least ``min_count``.

    ``baskets`` has a sorted array of distinct ``items`` and a ``weight``, and is read more than once.
    Only frequent itemsets are extended, and only by later items, so a basket's power set is never enumerated.
    """
    matches = baskets.selectExpr(
        "slice(items, 1, 0) AS members", "items AS later", "weight"
    )
    levels = []
    while True:
        candidates = matches.selectExpr(
            "*", "posexplode(later) AS (index, item)"
        ).withColumn("members", F.expr("concat(members, array(item))"))
        counts = candidates.groupBy("members").agg(F.sum("weight").alias("count"))
        levels.append(
            materialize(counts.filter(f"count >= {min_count}"), "frequent-sets")
        )
        if levels[-1].isEmpty():
            return union_by_name(levels)

        frequent = lookup(candidates, {"members": levels[-1]}).dropna(subset="count")
        matches = frequent.selectExpr(
            "members", "slice(later, index + 2, size(later)) AS later", "weight"
        )
        if len(levels) % _EXTENSIONS_PER_PLAN == 0:
            matches = materialize(
                matches.groupBy("members", "later").agg(
                    F.sum("weight").alias("weight")
                ),
                "matches",
            )
