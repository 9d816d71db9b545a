"""Upsert loads into stored tables that keep only the latest version of each row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import batch_id
from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.dedupe import keep_first, latest_by
from tillhouse.operators.id_sets import prefiltered_semi_join, prefiltered_anti_join
from tillhouse.operators.keys import dense_keys
from tillhouse.schemas import BIGINT, INT, STG_SALES, TEXT, build_schema
from tillhouse.sources.revisions import MergeOnReadTable, SeenIds
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable
from tillhouse.warehouse.dimensions import DimensionSpec
from tillhouse.warehouse.facts import tie_break_order
from tillhouse.warehouse.storage import partition_for_batch_write


class Scd1Dimension:
    """An SCD Type 1 dimension: one row per natural id, with overwritten attributes and a stable surrogate key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dimension: DimensionSpec,
        schema: StructType,
    ) -> None:
        self._dimension = dimension
        self._attributes = [
            name
            for name in schema.names
            if name not in (dimension.key, dimension.natural_id)
        ]
        revision_schema = build_schema(*schema, merge_action=TEXT, feed_seq=BIGINT)
        self._table = MergeOnReadTable(
            spark, path, revision_schema, dimension.natural_id
        )

    def merge(self, members: DataFrame, by_feed_order: bool = False) -> None:
        """Upsert the latest row per id in ``members``. New ids get keys after the current maximum, in id order.

        Only the incoming ids are written. With ``by_feed_order``, a stored row is replaced only by a row
        that comes later in the feed, so rows can safely be replayed in any later load.
        """
        key = self._dimension.key
        natural_id = self._dimension.natural_id
        attributes = F.struct(*self._attributes)
        incoming = latest_by(
            members.dropna(subset=natural_id), [natural_id], key
        ).withColumnRenamed(key, "feed_seq")
        existing = self._table.read(among=incoming.select(natural_id))
        existing = existing.select(
            natural_id, key, attributes.alias("old"), F.col("feed_seq").alias("old_seq")
        )
        joined = incoming.join(existing, natural_id, "left")
        if by_feed_order:
            joined = joined.filter("old_seq IS NULL OR old_seq < feed_seq")

        action = first_matching_label(
            {
                "inserted": F.isnull(key),
                "unchanged": attributes.eqNullSafe(F.col("old")),
            },
            "updated",
        )
        with_action = joined.withColumn("merge_action", action).drop("old")
        with_keys = dense_keys(
            with_action,
            "next_key",
            [F.isnotnull(key), natural_id],
            self._table.highest(key),
        )
        self._table.revise(with_keys.withColumn(key, F.coalesce(key, "next_key")))

    def read(self) -> DataFrame:
        """Return the dimension rows, with the last merge's effect on each in ``merge_action``."""
        action = F.expr(
            f"IF(revision = {self._table.revision}, merge_action, 'unchanged')"
        )
        return (
            self._table.read()
            .withColumn("merge_action", action)
            .drop("revision", "feed_seq")
        )


class SalesUpsertTable:
    """Sales partitioned by monthly batch, keeping the latest-arriving row for each transaction id.

    Which row is kept does not depend on the load it came in, so merges are idempotent and loads
    can be applied in any order.
    """

    SCHEMA = build_schema(*STG_SALES, first_load=INT, last_load=INT, etl_batch_id=TEXT)
    ORDER = ("sale_date", "src_txn_id")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, self.SCHEMA, "etl_batch_id", self.ORDER
        )
        self._seen = SeenIds(spark, f"{path}/seen_ids")

    def merge(self, sales: DataFrame, load_no: int) -> None:
        """Upsert staged sales. New ids are appended; only files with an existing version of an id are rewritten."""
        latest_first = [F.desc_nulls_last("etl_load_date"), *tie_break_order()]
        sales = sales.dropna(subset="src_txn_id").select(*STG_SALES.names)
        audit_columns = {
            "first_load": F.lit(load_no),
            "last_load": F.lit(load_no),
            "etl_batch_id": batch_id(),
        }
        conflicting_ids = materialize(
            self._seen.offer(sales, "src_txn_id"), "contested-ids"
        )

        def get_latest_records(incoming: DataFrame) -> DataFrame:
            return keep_first(incoming, ["src_txn_id"], latest_first).withColumns(
                audit_columns
            )

        def filter_to_conflicts(df: DataFrame) -> DataFrame:
            return prefiltered_semi_join(df, conflicting_ids, "src_txn_id")

        output_df = get_latest_records(sales)
        files_to_rewrite = (
            set()
            if conflicting_ids.isEmpty()
            else self._table.files_holding(filter_to_conflicts)
        )
        if files_to_rewrite:
            # A conflicting id has at most two candidate rows: one incoming and one existing.
            rank_window = Window.partitionBy("src_txn_id").orderBy(*latest_first)
            unbounded_window = rank_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            window_columns = {
                "first_load": F.min("first_load").over(unbounded_window),
                "last_load": F.max("last_load").over(unbounded_window),
                "place": F.row_number().over(rank_window),
            }
            existing = self._table.read_files(files_to_rewrite)
            candidates = get_latest_records(filter_to_conflicts(sales)).unionByName(
                filter_to_conflicts(existing)
            )
            resolved = (
                candidates.withColumns(window_columns).filter("place = 1").drop("place")
            )
            inserts = output_df.join(conflicting_ids, "src_txn_id", "left_anti")
            output_df = (
                prefiltered_anti_join(existing, conflicting_ids, "src_txn_id")
                .unionByName(inserts)
                .unionByName(resolved)
            )
        latest_load_no = max(load_no, self._table.state.get("load_no", 0))
        self._table.replace_files(
            partition_for_batch_write(output_df, self.ORDER),
            files_to_rewrite,
            load_no=latest_load_no,
        )

    def read(self) -> DataFrame:
        """Return the sales, with the latest load's effect on each in ``merge_action``."""
        latest_load_no = self._table.state.get("load_no", 0)
        action = first_matching_label(
            {
                "kept": F.col("last_load") < latest_load_no,
                "updated": F.col("first_load") < latest_load_no,
            },
            "inserted",
        )
        return (
            self._table.read()
            .withColumn("merge_action", action)
            .drop("first_load", "last_load")
        )
