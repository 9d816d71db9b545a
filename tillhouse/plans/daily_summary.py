"""Maintain a daily sales summary incrementally, without rescanning earlier sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.exact import ratio, total
from tillhouse.operators.dedupe import latest_by
from tillhouse.operators.id_sets import bit_mask_sql, word_index_sql
from tillhouse.schemas import BIGINT, INT, TOTAL, build_schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versioned import VersionedTable

_ADDITIVE_MEASURES_SCHEMA = build_schema(
    transactions=BIGINT,
    units_sold=BIGINT,
    gross_revenue=TOTAL,
    gross_profit=TOTAL,
    returns=BIGINT,
    margin=TOTAL,
    margin_rows=BIGINT,
)
_DAILY_TOTALS_SCHEMA = build_schema(
    *_ADDITIVE_MEASURES_SCHEMA, date_key=INT, last_load=INT
)
_ID_BITMAP_SCHEMA = build_schema(date_key=INT, word=BIGINT, bits=BIGINT, load_no=INT)


class DailySummary:
    """Exact daily totals, updated whenever a load contains late-arriving sales.

    Loads are append-only: each writes a new revision of every day it affects.

    Sums are additive, but a transaction delivered in two loads must be counted only once. Counted ids are
    therefore stored in per-day bitmaps, 64 ids per row, as in :mod:`tillhouse.operators.id_sets`.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._days = VersionedTable(spark, f"{base_dir}/days", _DAILY_TOTALS_SCHEMA)
        self._counted = VersionedTable(
            spark, f"{base_dir}/counted_ids", _ID_BITMAP_SCHEMA, order=["date_key"]
        )

    @property
    def last_load(self) -> int:
        """The number of the latest load applied to the summary, or 0 if there is none."""
        return self._days.state.get("load_no", 0)

    def add(self, fact_df: DataFrame, load_no: int) -> None:
        """Merge a load of fact rows into the affected days' totals. Loads that were already applied are skipped."""
        if load_no <= self.last_load:
            return
        load_totals_df = fact_df.groupBy("date_key").agg(
            F.sum("quantity").alias("units_sold"),
            total("gross_revenue").alias("gross_revenue"),
            total("gross_profit").alias("gross_profit"),
            F.sum("return_flag").alias("returns"),
            total("profit_margin_pct", wide=True).alias("margin"),
            F.count("profit_margin_pct").alias("margin_rows"),
            F.lit(0).alias("transactions"),
            F.lit(load_no).alias("last_load"),
        )
        load_totals_df = materialize(load_totals_df, "daily-sums")
        # The calendar bounds the number of dates collected, and a literal IN list enables predicate pushdown.
        date_keys = [
            "NULL",
            *(str(row.date_key) for row in load_totals_df.select("date_key").collect()),
        ]
        date_filter = F.expr(f"date_key IN ({', '.join(date_keys)})")
        self._counted.append(
            self._uncounted_ids(fact_df, date_filter).withColumn(
                "load_no", F.lit(load_no)
            )
        )

        # Read the ids back to include any already written by an interrupted attempt at this load.
        new_ids_df = self._counted.read().filter(f"load_no > {self.last_load}")
        partial_totals_df = (
            self._current_days()
            .filter(date_filter)
            .unionByName(load_totals_df)
            .unionByName(
                new_ids_df.selectExpr("date_key", "bit_count(bits) AS transactions"),
                allowMissingColumns=True,
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in _ADDITIVE_MEASURES_SCHEMA.names
        ]
        updated_df = partial_totals_df.groupBy("date_key").agg(
            *sum_exprs, F.max("last_load").alias("last_load")
        )
        self._days.append(updated_df, load_no=load_no)
        self._days.tidy(self._current_days)
        self._counted.tidy()

    def _current_days(self) -> DataFrame:
        return latest_by(self._days.read(), ["date_key"], "last_load")

    def _uncounted_ids(self, fact_df: DataFrame, date_filter: Column) -> DataFrame:
        counted_ids_df = (
            self._counted.read()
            .filter(date_filter)
            .selectExpr("date_key", "word", "0L", "bits")
        )
        return (
            fact_df.selectExpr(
                "date_key", word_index_sql("sales_key"), bit_mask_sql("sales_key"), "0L"
            )
            .union(counted_ids_df)
            .toDF("date_key", "word", "loaded", "counted")
            .groupBy("date_key", "word")
            .agg(F.expr("bit_or(loaded) & ~bit_or(counted) AS bits"))
            .filter("bits <> 0")
            .sortWithinPartitions("date_key")
        )

    def read(self) -> DataFrame:
        """Return one row per day with sales, including the ``last_load`` that updated it."""
        return self._current_days().select(
            F.expr(
                "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100) AS full_date"
            ),
            "transactions",
            "units_sold",
            "gross_revenue",
            "gross_profit",
            "returns",
            ratio("margin", "margin_rows").alias("avg_margin_pct"),
            "last_load",
        )
