"""Test that randomized operators return the same rows when lost shuffle output is recomputed."""

import pytest
from pyspark.sql import functions as F

from tests.rows import row_multiset
from tillhouse.llm.mixing import plan_mix
from tillhouse.llm.sharding import shard_rows

OPERATORS = {
    "sharding": lambda docs: shard_rows(docs, 4),
    "mixing": lambda docs: plan_mix(docs, [1], F.col("doc_id") % 5, volume=0.5),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_output_is_deterministic_after_shuffle_file_loss(spark, name):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = session.range(0, 3000, 1, 6).selectExpr("id AS doc_id", "'web' AS source")

    result_rdd = OPERATORS[name](docs).rdd
    partitions = list(range(result_rdd.getNumPartitions()))
    before_loss = sc.runJob(result_rdd, iter, partitions[::2])
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    after_loss = sc.runJob(result_rdd, iter, partitions[1::2])

    assert before_loss and after_loss
    assert row_multiset(before_loss + after_loss) == row_multiset(OPERATORS[name](docs))
