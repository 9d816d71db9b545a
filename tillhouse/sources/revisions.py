"""Tables that are updated by appending, so a small load does not have to rewrite a large table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.dedupe import latest_by
from tillhouse.operators.id_sets import intersect_bitmaps, build_bitmap, bloom_prefilter
from tillhouse.schemas import BIGINT, INT, build_schema
from tillhouse.sources.versioned import VersionedTable


class MergeOnReadTable:
    """A table with one row per ``key``. Loads append changed rows, and reads return the latest ``revision``."""

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: StructType, key: str
    ) -> None:
        self._key = key
        self._table = VersionedTable(
            spark, table_dir, build_schema(*schema, revision=INT)
        )

    @property
    def revision(self) -> int:
        """The number of loads committed so far."""
        return self._table.state.get("revision", 0)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered by a semi join with ``among``.

        All columns of ``among`` are join keys, and their values must not change between revisions.
        """
        df = self._table.read().fillna({"revision": 0})
        if among is not None:
            df = bloom_prefilter(df, among, among.columns).join(
                among, among.columns, "left_semi"
            )
        return latest_by(df, [self._key], "revision")

    def highest(self, column: str) -> int:
        """Return the maximum of an integer column across all stored revisions, or 0 if there is none."""
        return self._table.read().agg(F.max(column)).first()[0] or 0

    def revise(self, df: DataFrame) -> None:
        """Upsert the rows of ``df`` by key."""
        self._table.append(
            df.withColumn("revision", F.lit(self.revision + 1)),
            revision=self.revision + 1,
        )
        self._table.tidy(self.read)


class SeenIds:
    """A bitmap of every id ever submitted to a table, and therefore a superset of the ids it contains."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._table = VersionedTable(
            spark, table_dir, build_schema(word=BIGINT, bits=BIGINT)
        )

    def offer(self, df: DataFrame, id_column: str) -> DataFrame:
        """Record the ids of rows about to be written, and return the ids that were already seen."""
        previous_bitmap = self._table.read()
        previous_version = self._table.changes
        self._table.append(build_bitmap(df, id_column))
        repeated_ids = intersect_bitmaps(
            previous_bitmap, self._table.read(after_change=previous_version), id_column
        )
        self._table.tidy()
        return repeated_ids
