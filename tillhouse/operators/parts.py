"""Partition wide rows by date range in a single shuffle, and co-partition other tables to join with them."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import fits_broadcast

PARTITION_COL = "_part"

# Each partition is sorted and joined in one task, so the maximum bounds task memory. The minimum avoids small files.
MAX_PART_ROWS = 400_000
MIN_PARTITION_ROWS = 20_000

_PARTITION_PLAN_SCHEMA = pa.schema(
    {"_day": pa.int32(), "_first_part": pa.int32(), "_span": pa.int32()}
)


def required_partition_count(df: DataFrame) -> int:
    """Return the number of partitions needed to hold ``df`` with at most ``MAX_PART_ROWS`` rows each."""
    return math.ceil(df.count() / MAX_PART_ROWS)


class DateRangePartitions:
    """A DataFrame split into size-bounded partitions, each covering a contiguous range of ``date_col``.

    A date too large for one partition is distributed across several by hashing ``hash_col``. Rows that match on
    both columns are co-located, and grouping :attr:`rows` by keys that include ``PARTITION_COL`` needs no extra shuffle.

    :attr:`source` holds the same rows before the shuffle, for narrow projections. The input is
    scanned several times, so it should be materialized and must be deterministic.
    """

    def __init__(self, df: DataFrame, date_col: str, hash_col: str) -> None:
        spark = df.sparkSession
        self._day = F.unix_date(date_col)
        self._spread = hash_col
        daily_counts = dict(df.groupBy(self._day).count().collect())
        rows_per_core = math.ceil(
            sum(daily_counts.values()) / spark.sparkContext.defaultParallelism
        )
        target_rows = min(MAX_PART_ROWS, max(MIN_PARTITION_ROWS, rows_per_core))

        plan, partition_id, assigned_rows = [], 0, 0
        for day in sorted(daily_counts, key=lambda day: (day is not None, day)):
            if (
                assigned_rows >= target_rows
                or assigned_rows
                and assigned_rows + daily_counts[day] > MAX_PART_ROWS
            ):
                partition_id, assigned_rows = partition_id + 1, 0
            span = math.ceil(daily_counts[day] / target_rows)
            plan.append(
                dict(zip(_PARTITION_PLAN_SCHEMA.names, (day, partition_id, span)))
            )
            partition_id = partition_id + span - 1
            assigned_rows = assigned_rows + daily_counts[day]

        # Use at least two partitions: Spark treats a single one as unpartitioned and may reshuffle it for a join.
        self._count = max(2, partition_id + 1)
        self._plan = F.broadcast(
            spark.createDataFrame(pa.Table.from_pylist(plan, _PARTITION_PLAN_SCHEMA))
        )
        self.source = self.numbered(df)
        self.rows = self.source.repartitionById(self._count, PARTITION_COL)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add ``PARTITION_COL`` based on the date and hash columns, dropping rows whose date is not in the partition plan."""
        partition_id = F.col("_first_part") + F.pmod(
            F.xxhash64(self._spread), F.col("_span")
        ).cast("int")
        return (
            df.join(self._plan, self._day.eqNullSafe(F.col("_day")))
            .withColumn(PARTITION_COL, partition_id)
            .drop(*_PARTITION_PLAN_SCHEMA.names)
        )

    def beside(self, other_df: DataFrame) -> DataFrame:
        """Co-partition ``other_df`` so that a join whose keys include ``PARTITION_COL`` does not reshuffle :attr:`rows`.

        It is the build side of a shuffled hash join, so it should have at most about one row per row of :attr:`rows`.
        Use an inner or outer join: Spark would push a semi or anti join below the repartition.
        """
        return other_df.repartitionById(self._count, PARTITION_COL).hint("shuffle_hash")

    def lookup(self, df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
        """:func:`tillhouse.operators.joins.lookup` for :attr:`rows` or some of them, which stay in their parts.

        Each part asks a large table once for each of its keys, so only keys travel and none is hot.
        """
        for key, table in tables.items():
            if fits_broadcast(table):
                df = df.join(F.broadcast(table), key, "left")
                continue
            key_partitions_df = self.source.groupBy(key).agg(
                F.collect_set(PARTITION_COL).alias(PARTITION_COL)
            )
            # Spark estimates from compressed sizes and might broadcast the large table without the merge hint.
            matched_df = key_partitions_df.join(table.hint("merge"), key).withColumn(
                PARTITION_COL, F.explode(PARTITION_COL)
            )
            df = df.join(self.beside(matched_df), [PARTITION_COL, key], "left")
        return df

    def without(
        self, df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Null-safe anti join ``df`` with ``existing_df`` on ``keys``, which must include the date and hash columns."""
        join_condition = " AND ".join(
            [
                f"l.{PARTITION_COL} = r.{PARTITION_COL}",
                *(f"l.`{key}` <=> r.`{key}`" for key in keys),
            ]
        )
        joined_df = df.alias("l").join(
            self.beside(self.numbered(existing_df)).alias("r"),
            F.expr(join_condition),
            "left",
        )
        return joined_df.filter(f"r.{PARTITION_COL} IS NULL").select("l.*")
