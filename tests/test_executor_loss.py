"""Test that operators using partition ids return the same rows when lost shuffle output is recomputed."""

import pytest
from pyspark.sql import functions as F

from tests.rows import row_multiset
from tillhouse.operators.dedupe import flag_first
from tillhouse.operators.joins import as_of, lookup
from tillhouse.operators.keys import dense_keys
from tillhouse.operators.skew import HotKeys

OPERATORS = {
    "lookup": lambda df, lookup_df: lookup(df, {"key": lookup_df}),
    "as_of": lambda df, lookup_df: as_of(df, lookup_df, "key", at="id", since="since"),
    "flag_first": lambda df, _: flag_first(
        df.drop("id"), HotKeys(df, "key"), ["key"], F.lit(True), "is_first"
    ),
    "dense_keys": lambda df, _: dense_keys(df, "number", ["key", "id"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_mid_query_shuffle_loss(spark, name):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = (
        session.range(0, 6000, 1, 6)
        .selectExpr("id", "IF(id % 3 = 0, 7, id % 100) AS key")
        .repartition("id")
    )
    lookup_df = session.range(90).selectExpr(
        "id AS key", "id * 10 AS since", "-id AS value"
    )

    result_rdd = OPERATORS[name](df, lookup_df).rdd
    partitions = list(range(result_rdd.getNumPartitions()))
    before_loss = sc.runJob(result_rdd, iter, partitions[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after_loss = sc.runJob(result_rdd, iter, partitions[1::2])

    assert before_loss and after_loss
    assert row_multiset(before_loss + after_loss) == row_multiset(
        OPERATORS[name](df, lookup_df)
    )
