"""Reporting interface to the star schema: sales joined to the requested dimension attributes."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import DEFAULT_CALENDAR, Calendar
from tillhouse.operators.dedupe import latest_by
from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.parts import PARTITION_COL, DateRangePartitions
from tillhouse.operators.totals import DistinctCount
from tillhouse.schemas import FACT_SALES, STAR_TABLE_SCHEMAS
from tillhouse.sources.feeds import Feeds, read_feeds
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import dimensions as dims
from tillhouse.warehouse.dimensions import DimensionSpec, DimensionTables
from tillhouse.warehouse.facts import (
    build_fact_with_default_keys,
    build_strict_fact,
    with_fact_columns,
)

# Net sales exclude returns and rows with a null return flag.
NET_SALES_FILTER = "return_flag = 0"
ALL_SALES_FILTER = "true"

# Maps each dimension to the SQL expressions to select from it.
Selections = Mapping[DimensionSpec, Sequence[str]]


def _build_attribute_map() -> dict[str, tuple[DimensionSpec, str]]:
    attributes: dict[str, tuple[DimensionSpec, str]] = {}
    for dimension in (
        dims.DATE,
        dims.STORE,
        dims.PRODUCT,
        dims.CUSTOMER,
        dims.PROMOTION,
    ):
        for column in STAR_TABLE_SCHEMAS[dimension.table].names:
            if column != dimension.key:
                has_collision = column in attributes or column in FACT_SALES.names
                attributes[
                    f"{dimension.name}_{column}" if has_collision else column
                ] = (dimension, column)
    return attributes


# Dimension columns keyed by the name used in reports. On a name collision, the fact table takes precedence,
# then the store dimension; the others are prefixed: ``customer_city``, ``promotion_discount_pct``.
ATTRIBUTES = _build_attribute_map()


def select_attributes(names: Iterable[str]) -> dict[DimensionSpec, list[str]]:
    """Resolve ``names`` to select expressions grouped by dimension, skipping fact table columns."""
    selections: dict[DimensionSpec, list[str]] = {}
    for name in dict.fromkeys(names):
        if name in ATTRIBUTES:
            dimension, column = ATTRIBUTES[name]
            selections.setdefault(dimension, []).append(f"{column} AS {name}")
        elif name not in FACT_SALES.names:
            raise ValueError(f"The star has no column {name}")
    return selections


def join_dimensions(
    sales: DataFrame, members: DimensionTables, selections: Selections
) -> DataFrame:
    """Join the selected dimensions' keys and attributes to staged sales.

    As in the defaulted fact load, each sale gets the matching member with the highest key, falling back
    to the dimension's lowest-keyed member if unmatched. The date dimension is joined on ``date_key``.
    """
    tables, defaults = {}, {}
    for dimension, exprs in selections.items():
        if dimension == dims.DATE:
            tables[dimension.key] = members[dimension].selectExpr(dimension.key, *exprs)
            continue
        join_key = f"src_{dimension.natural_id}"
        sales = sales.withColumnRenamed(dimension.sale_column, join_key)
        dim_df = members[dimension].selectExpr(
            f"{dimension.natural_id} AS {join_key}", dimension.key, *exprs
        )
        tables[join_key] = latest_by(dim_df, [join_key], dimension.key)
        lookup_columns = dim_df.columns[1:]
        default_member = (
            dim_df.orderBy(dimension.key)
            .limit(1)
            .select(F.struct(*lookup_columns))
            .scalar()
        )
        defaults |= {
            name: F.nvl2(dimension.key, name, default_member[name])
            for name in lookup_columns
        }
    return lookup(sales, tables).withColumns(defaults)


class SalesModel(ABC):
    """Interface that reports use to query the warehouse."""

    @abstractmethod
    def members(self, dimension: DimensionSpec) -> DataFrame:
        """Return the rows of a dimension."""

    @abstractmethod
    def join(
        self, selections: Selections, fact_columns: Sequence[str], where: str
    ) -> DataFrame:
        """Return one row per sale matching ``where``, with its measures, ``fact_columns`` and selected attributes."""

    def distinct_members(
        self, dimension: DimensionSpec, sales: DataFrame
    ) -> DistinctCount:
        """Return a spec for counting the distinct members referenced by ``sales`` without joining the dimension."""
        return DistinctCount(dimension.key)

    def sales(
        self, *columns: str, net: bool = False, where: str = ALL_SALES_FILTER
    ) -> DataFrame:
        """Return one row per sale, with its measures and the requested keys and :data:`ATTRIBUTES`.

        Only the required dimensions are read. ``net`` excludes returns. Pass fact table predicates
        as ``where``: Spark cannot push a later filter down through a salted join to the scan.
        """
        return self.join(
            select_attributes(columns),
            columns,
            f"{NET_SALES_FILTER} AND ({where})" if net else where,
        )


class Star(SalesModel):
    """The six star schema tables, indexed by name and joined on surrogate keys."""

    def __init__(self, tables: Mapping[str, DataFrame]) -> None:
        self.tables = tables
        self.fact = tables["fact_sales"]

    @property
    def dimensions(self) -> DimensionTables:
        """The four source dimensions, in the form that fact loads expect."""
        return {
            dimension: self.members(dimension) for dimension in dims.SOURCE_DIMENSIONS
        }

    def members(self, dimension: DimensionSpec) -> DataFrame:
        return self.tables[dimension.table]

    def join(
        self, selections: Selections, fact_columns: Sequence[str], where: str
    ) -> DataFrame:
        tables = {
            d.key: self.members(d).selectExpr(d.key, *exprs)
            for d, exprs in selections.items()
        }
        return lookup(self.fact.filter(where), tables)


class PrejoinedStar(Star):
    """A star schema that joins each large dimension to the fact table once, for reuse across reports.

    A report that uses a prejoined dimension is limited to that dimension's attributes in ``labels`` and
    to the fact columns in ``fact_columns``. Other reports read the original fact table in its stored order.
    Dimensions small enough to broadcast need no shuffle and are not prejoined.

    ``by_day`` colocates each day's sales, which a regular join would spread across partitions. Reports
    that count transactions or group by day can then do most of their aggregation before the shuffle.
    """

    def __init__(
        self,
        star: Star,
        labels: Sequence[str],
        fact_columns: Sequence[str],
        by_day: bool = False,
    ) -> None:
        super().__init__(star.tables)
        requested = select_attributes(labels).items()
        self._labelled = {
            d: exprs
            for d, exprs in requested
            if not fits_broadcast(star.members(d).selectExpr(d.key, *exprs))
        }
        if self._labelled:
            tables = {
                d.key: star.members(d).selectExpr(d.key, *exprs)
                for d, exprs in self._labelled.items()
            }
            temp_columns = [key for key in tables if key not in fact_columns]
            if by_day:
                temp_columns += [
                    name
                    for name in ("sale_date", "sales_key")
                    if name not in fact_columns
                ]
                parts = DateRangePartitions(
                    star.fact.select(*temp_columns, *fact_columns),
                    "sale_date",
                    "sales_key",
                )
                fact = parts.lookup(parts.rows, tables).drop(PARTITION_COL)
            else:
                fact = lookup(star.fact.select(*temp_columns, *fact_columns), tables)
            self._joined = Star(
                {
                    **star.tables,
                    "fact_sales": materialize(
                        fact.drop(*temp_columns), "labelled-fact"
                    ),
                }
            )

    def join(
        self, selections: Selections, fact_columns: Sequence[str], where: str
    ) -> DataFrame:
        if self._labelled.keys().isdisjoint(selections):
            return super().join(selections, fact_columns, where)
        prejoined_exprs = (
            expr
            for dimension in self._labelled
            for expr in selections.get(dimension, ())
        )
        remaining = {
            dimension: exprs
            for dimension, exprs in selections.items()
            if dimension not in self._labelled
        }
        prejoined_columns = {
            expr.rpartition(" AS ")[2]: F.expr(expr) for expr in prejoined_exprs
        }
        return self._joined.join(remaining, fact_columns, where).withColumns(
            prejoined_columns
        )


class FeedStar(SalesModel):
    """A model for one-off queries that reads the feeds directly, with the same results as :func:`build_staged_star`.

    Building the star schema would assign surrogate keys to every dimension and join it twice, for the key and
    then for the attributes. Here one natural key lookup fetches both, and ``feed_seq`` serves as the key.
    """

    def __init__(self, feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR) -> None:
        self._sales = with_fact_columns(feeds.sales, calendar)
        self._members = cache(
            lambda dimension: dims.staged_members(feeds, dimension, calendar)
        )

    def members(self, dimension: DimensionSpec) -> DataFrame:
        return self._members(dimension)

    def distinct_members(
        self, dimension: DimensionSpec, sales: DataFrame
    ) -> DistinctCount:
        """Return a distinct count spec on the surrogate key if ``sales`` has it, otherwise on the natural key.

        A natural key counts separately if it matches any row other than the default (lowest-keyed) member.
        All other sales count toward the default member.
        """
        if dimension.key in sales.columns:
            return DistinctCount(dimension.key)
        members = self.members(dimension)
        non_default_members = members.filter(
            F.col(dimension.key) > members.agg(F.min(dimension.key)).scalar()
        )
        return DistinctCount(
            dimension.sale_column,
            listed=non_default_members.select(dimension.natural_id),
        )

    def join(
        self, selections: Selections, fact_columns: Sequence[str], where: str
    ) -> DataFrame:
        selections = {
            **{d: [] for d in dims.SOURCE_DIMENSIONS if d.key in fact_columns},
            **selections,
        }
        members = {dimension: self.members(dimension) for dimension in selections}
        return join_dimensions(self._sales.filter(where), members, selections)


def read_feed_star(spark: SparkSession, feed_dir: str) -> FeedStar:
    """Create a :class:`FeedStar` from the feeds in ``feed_dir``."""
    return FeedStar(read_feeds(spark, feed_dir))


def _assemble_star(
    dimensions: DimensionTables, fact: DataFrame, calendar: Calendar
) -> Star:
    dim_date = dims.build_date_dimension(fact.sparkSession, calendar)
    return Star(
        {
            "dim_date": dim_date,
            **{d.table: members for d, members in dimensions.items()},
            "fact_sales": fact,
        }
    )


def build_staged_star(
    feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR, for_writing: bool = False
) -> Star:
    """Build the star schema from all staged rows. The business reports are defined against this model.

    Set ``for_writing`` if the fact table will be written partitioned by batch.
    """
    dimensions = dims.staged_dimensions(feeds, calendar)
    return _assemble_star(
        dimensions,
        build_fact_with_default_keys(
            feeds.sales, dimensions, calendar, for_writing=for_writing
        ),
        calendar,
    )


def build_star_without_lookups(
    feeds: Feeds, calendar: Calendar = DEFAULT_CALENDAR
) -> Star:
    """Build the rows and primary keys of :func:`build_staged_star` without lookups, for single-table checks."""
    dimensions = dims.staged_dimensions(feeds, calendar, keys_only=True)
    return _assemble_star(
        dimensions, with_fact_columns(feeds.sales, calendar), calendar
    )


def build_strict_star(
    feeds: Feeds,
    run_date: date,
    calendar: Calendar = DEFAULT_CALENDAR,
    for_writing: bool = False,
) -> Star:
    """Build the star schema from cleaned dimensions and valid, deduplicated sales.

    See :func:`build_staged_star` for ``for_writing``.
    """
    dimensions = dims.clean_dimensions(feeds, run_date)
    return _assemble_star(
        dimensions,
        build_strict_fact(feeds.sales, dimensions, run_date, calendar, for_writing),
        calendar,
    )
