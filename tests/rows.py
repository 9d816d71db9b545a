"""Helpers for building small test feeds and inspecting results. All people, places and contacts are fictional."""

import json
import tempfile
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType

from tillhouse.schemas import FEED_SCHEMAS
from tillhouse.sources.feeds import Feeds

CRORE = 10_000_000

# One valid default row per feed, so tests only specify the values they override.
DEFAULT_ROWS = {
    "stg_sales": {
        "sale_date": "2024-03-15",
        "sale_time": "10:00:00",
        "src_customer_id": 1,
        "src_product_id": 1,
        "src_store_id": 1,
        "promotion_name": "No Promotion",
        "quantity": 1,
        "unit_price": 100,
        "discount_pct": 0,
        "gross_revenue": 100,
        "standard_cost": 75,
        "gross_profit": 25,
        "payment_method": "Cash",
        "channel": "Counter",
        "return_flag": 0,
        "etl_load_date": "2024-03-16",
    },
    "stg_customers": {
        "src_customer_id": 1,
        "full_name": "Test Customer",
        "dob": "1990-01-01",
        "registration_date": "2019-01-01",
        "loyalty_tier": "Silver",
        "is_active": 1,
        "etl_load_date": "2020-01-01",
    },
    "stg_products": {
        "src_product_id": 1,
        "product_name": "Kite",
        "category": "Toys",
        "subcategory": "Kites",
        "mrp": 100,
        "standard_cost": 75,
        "is_active": 1,
        "etl_load_date": "2020-01-01",
    },
    "stg_stores": {
        "src_store_id": 1,
        "store_name": "Main Street",
        "state": "Kerala",
        "etl_load_date": "2020-01-01",
    },
    "stg_promotions": {
        "promotion_name": "No Promotion",
        "promotion_type": "NA",
        "discount_pct": 0,
        "channel": "Any",
    },
    "stg_tier_changes": {"src_customer_id": 1, "etl_load_date": "2024-01-01"},
    "pos_export_lines": {"file_name": "till.csv"},
    "pos_file_arrivals": {"file_name": "till.csv"},
}


def _coerce_value(value, data_type):
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, DecimalType) and value is not None:
        return Decimal(value)
    return value


def make_arrow_table(schema, records):
    typed_records = [
        {
            field.name: _coerce_value(record.get(field.name), field.dataType)
            for field in schema
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, to_arrow_schema(schema))


def make_feed_table(name, overrides):
    """Build an Arrow table by applying each override dict to the default row. The first column defaults to 1, 2, ..."""
    schema = FEED_SCHEMAS[name]
    assert {column for override in overrides for column in override} <= set(
        schema.names
    )
    return make_arrow_table(
        schema,
        [
            {schema.names[0]: n, **DEFAULT_ROWS[name], **override}
            for n, override in enumerate(overrides, 1)
        ],
    )


def _with_default_feeds(tables):
    return {
        name: [] if name.startswith(("stg_tier_changes", "pos_")) else [{}]
        for name in FEED_SCHEMAS
    } | tables


def make_feeds(spark, **tables):
    """Build feeds from lists of row overrides. Omitted feeds get one default row (none for tier changes and POS)."""
    return Feeds(
        spark,
        lambda name: spark.createDataFrame(
            make_feed_table(name, _with_default_feeds(tables)[name])
        ),
    )


def write_feeds(path, **tables):
    """Like ``make_feeds``, but write the feeds as Parquet files under ``path``."""
    for name, overrides in _with_default_feeds(tables).items():
        pq.write_table(make_feed_table(name, overrides), path / f"{name}.parquet")
    return str(path)


def make_df(spark, ddl, rows):
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        make_arrow_table(
            schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, date):
        return value.isoformat()
    return tuple(value) if isinstance(value, list) else value


def values(df, *columns):
    """Collect rows in order as tuples, or as scalars if one column is requested. Dates become ISO strings."""
    rows = [
        tuple(map(_normalize_value, row))
        for row in (df.select(*columns) if columns else df).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def row_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(map(_normalize_value, row))
        for row in (rows if isinstance(rows, list) else rows.collect())
    )


def connect_duckdb(feed_dir):
    connection = duckdb.connect()
    for name in FEED_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{feed_dir}/{name}.parquet'"
        )
    return connection


def explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def collect_task_metrics(spark, job):
    """Run ``job`` with a dedicated event log and return ``(stage_id, metrics)`` for each task."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(prefix="events-"))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "job", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()

    events = map(json.loads, (log_dir / "job").read_text().splitlines())
    return [
        (event["Stage ID"], event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    ]


def shuffle_write_counts(spark, job):
    """Run ``job`` and return the number of shuffle records written by each stage, in descending order."""
    records_by_stage = Counter()
    for stage_id, metrics in collect_task_metrics(spark, job):
        records_by_stage[stage_id] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
    return sorted(records_by_stage.values(), reverse=True)
