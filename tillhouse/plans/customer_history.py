"""Maintain the SCD Type 2 history of loyalty tiers as customers and tier change events arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.dedupe import earliest_by
from tillhouse.operators.id_sets import bloom_prefilter
from tillhouse.operators.joins import exclude_existing_keys
from tillhouse.operators.keys import dense_keys
from tillhouse.schemas import (
    BIGINT,
    DATE,
    INT,
    STG_CUSTOMERS,
    STG_TIER_CHANGES,
    TEXT,
    build_schema,
)
from tillhouse.sources.literal import empty
from tillhouse.sources.revisions import MergeOnReadTable
from tillhouse.sources.versioned import VersionedTable
from tillhouse.warehouse.history import (
    apply_tier_changes,
    get_latest_daily_changes,
    get_initial_versions,
)

HISTORY_SCHEMA = build_schema(
    customer_key=BIGINT,
    customer_id=BIGINT,
    loyalty_tier=TEXT,
    scd_start_date=DATE,
    scd_end_date=DATE,
    is_current=INT,
)

# A version keeps its surrogate key as long as these columns are unchanged.
_VERSION_KEY_COLUMNS = ["customer_id", "scd_start_date", "loyalty_tier"]


class CustomerHistory:
    """Customer versions with stable surrogate keys, and the change events they were derived from.

    A late-arriving event can split a version, void a later one, or make a previously redundant
    event take effect. Events are therefore retained, and each load recomputes and writes versions
    only for the customers it affects. A voided version is soft-deleted by setting ``is_current``
    to null, so that sales referencing it still resolve their key until they are re-keyed.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._spark = spark
        self._notices = VersionedTable(spark, f"{base_dir}/notices", STG_TIER_CHANGES)
        self._versions = MergeOnReadTable(
            spark, f"{base_dir}/history", HISTORY_SCHEMA, "customer_key"
        )

    def read(self, with_voided: bool = False) -> DataFrame:
        """Return the valid versions, which have no gaps or overlaps, plus the voided ones if ``with_voided`` is set."""
        versions_df = self._versions.read().drop("revision")
        return versions_df if with_voided else versions_df.dropna(subset="is_current")

    def merge(
        self, customers: DataFrame | None = None, tier_changes: DataFrame | None = None
    ) -> None:
        """Create an initial version for each new customer and apply the tier changes. The merge is idempotent."""
        customers = (
            empty(self._spark, STG_CUSTOMERS) if customers is None else customers
        )
        affected_ids_df = customers.select("src_customer_id")
        if tier_changes is not None:
            self._notices.append(
                exclude_existing_keys(
                    get_latest_daily_changes(tier_changes),
                    self._notices.read(),
                    ["feed_seq"],
                )
            )
            self._notices.tidy()
            affected_ids_df = affected_ids_df.union(
                tier_changes.select("src_customer_id")
            )
        affected_ids_df = affected_ids_df.distinct().toDF("customer_id")

        existing_df = self._versions.read(among=affected_ids_df)
        source_ids_df = affected_ids_df.toDF("src_customer_id")
        changes_df = bloom_prefilter(
            self._notices.read(), source_ids_df, source_ids_df.columns
        ).join(source_ids_df, source_ids_df.columns, "left_semi")
        updated_df = apply_tier_changes(
            self._openings(existing_df, customers), changes_df
        )
        self._versions.revise(
            self._with_keys(
                updated_df, existing_df, self._versions.highest("customer_key")
            )
        )

    @staticmethod
    def _openings(existing_df: DataFrame, customers: DataFrame) -> DataFrame:
        """Return each customer's earliest stored version, falling back to the initial version from the customer feed."""
        stored_df = existing_df.selectExpr(
            *_VERSION_KEY_COLUMNS, "bigint(unix_date(scd_start_date)) AS precedence"
        )
        incoming_df = get_initial_versions(customers).selectExpr(
            *_VERSION_KEY_COLUMNS, f"{2**31}L AS precedence"
        )
        return earliest_by(
            stored_df.union(incoming_df), ["customer_id"], "precedence"
        ).select(*_VERSION_KEY_COLUMNS)

    @staticmethod
    def _with_keys(
        updated_df: DataFrame, existing_df: DataFrame, max_key: int
    ) -> DataFrame:
        """Assign surrogate keys after ``max_key`` to new versions. Existing versions, voided or not, keep theirs."""
        joined_df = updated_df.join(
            existing_df.select(*_VERSION_KEY_COLUMNS, "customer_key"),
            _VERSION_KEY_COLUMNS,
            "full",
        )
        keyed_df = dense_keys(
            joined_df,
            "next_key",
            [F.isnotnull("customer_key"), *_VERSION_KEY_COLUMNS],
            max_key,
        )
        return keyed_df.withColumn(
            "customer_key", F.coalesce("customer_key", "next_key")
        ).drop("next_key")
