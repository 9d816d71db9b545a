import re
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import documents, with_clashing_columns
from tests.rows import row_multiset, explain_plan, values
from tillhouse.llm.sharding import communication_matrix, shard_rows, write_shards


def test_communication_matrix_has_exact_marginals_for_billions_of_rows():
    sizes = [30_000_000_001, 0, 7, 5_000_000_000]
    matrix = communication_matrix(sizes, 16, np.random.default_rng(0))
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert np.ptp(matrix.sum(axis=0)) == 1


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    histogram = np.bincount(
        [communication_matrix([4, 4], 2, rng)[0, 0] for _ in range(7000)]
    )
    assert histogram / 7000 == pytest.approx(
        np.array([1, 16, 36, 16, 1]) / 70, abs=0.02
    )


def test_shards_are_balanced_and_shuffled_with_contiguous_slots(spark):
    df = spark.range(0, 5003, 1, 7)
    assignments = np.array(values(shard_rows(df, 5)))
    assert sorted(assignments[:, 0]) == list(range(5003))
    for shard, size in enumerate([1001, 1001, 1001, 1000, 1000]):
        assert sorted(assignments[assignments[:, 1] == shard, 2]) == list(range(size))
    assert np.abs(np.corrcoef(assignments.T)[0, 1:]).max() < 0.05
    shard_by_id = assignments[assignments[:, 0].argsort(), 1]
    assert np.mean(shard_by_id[1:] == shard_by_id[:-1]) == pytest.approx(
        1 / 5, abs=0.03
    )
    assert (
        row_multiset(shard_rows(df, 5))
        == row_multiset(assignments.tolist())
        != row_multiset(shard_rows(df, 5, seed=1))
    )


def test_write_shards_writes_all_rows_in_slot_order(spark, folder):
    sharded_df = shard_rows(spark.range(500), 3)
    write_shards(sharded_df, folder)
    assert row_multiset(
        spark.read.parquet(folder).select(*sharded_df.columns)
    ) == row_multiset(sharded_df)
    for path in Path(folder).glob("shard=*/*.parquet"):
        assert (np.diff(pq.read_table(path)["slot"]) > 0).all()


def test_preserves_edge_case_rows_without_python_workers(spark, capsys):
    docs = documents(spark, [None, "", "long " * 200_000]).withColumn(
        "doc_id", spark.range(1).scalar()
    )
    docs = with_clashing_columns(
        docs.union(docs), "lot", "part", "position", "SHARD", "slot"
    )
    sharded_df = shard_rows(docs, 8)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD", explain_plan(sharded_df, capsys)
    )
    assert row_multiset(sharded_df.drop("shard", "slot")) == row_multiset(
        docs.drop("shard", "slot")
    )
    assert Counter(values(sharded_df, "shard", "slot")) == Counter(
        (shard, 0) for shard in range(6)
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shard_rows(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError, match="shards"):
        shard_rows(documents(spark, []), 0)
