"""Parsing of point-of-sale (POS) exports: raw CSV lines with the staging sales columns.

*Landing* parses strictly and quarantines malformed lines. *Cleansing* repairs values where possible.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tillhouse.functions import fields
from tillhouse.functions.labels import first_matching_label
from tillhouse.operators.parallel import run_in_parallel
from tillhouse.schemas import STG_SALES
from tillhouse.sources.scratch import materialize, store

LOADED = "loaded"


def _with_fields(lines: DataFrame, preprocess: Callable[[Column], Column]) -> DataFrame:
    """Split ``line`` into one preprocessed string per sales column. All are null unless ``is_record`` is true."""
    unquoted = F.transform(
        fields.split_record(F.col("line"), len(STG_SALES)), fields.unquote
    )
    field_exprs = (
        f"fields[{index}] AS {name}" for index, name in enumerate(STG_SALES.names)
    )
    split_df = lines.withColumn("fields", F.transform(unquoted, preprocess))
    return split_df.selectExpr("*", "fields IS NOT NULL AS is_record", *field_exprs)


def _parse_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    return (
        fields.validate_time(raw_value)
        if field.name == "sale_time"
        else fields.parse(raw_value, field.dataType)
    )


def _with_sale_struct(split_df: DataFrame) -> DataFrame:
    """Parse the string fields into a typed ``sale`` struct.

    The struct is wrapped in a single-row generator to block predicate pushdown. Otherwise, a filter
    on one value would repeat the decoding and splitting for each reference to the field.
    """
    sale_struct = F.struct(
        *(_parse_field(field).alias(field.name) for field in STG_SALES)
    )
    return split_df.withColumn("sale", F.explode_outer(F.array(sale_struct)))


def _decode_data_lines(lines: DataFrame) -> DataFrame:
    """Decode ``raw_line`` into ``line``, dropping headers and empty lines."""
    decoded_df = lines.withColumn("line", fields.decode_line(F.col("raw_line")))
    return decoded_df.filter(~F.col("line").rlike(rf"\A(\z|{STG_SALES.names[0]})"))


def _repaired(decoded_df: DataFrame) -> DataFrame:
    split_df = _with_fields(decoded_df, fields.tidy)
    return _with_sale_struct(
        split_df.withColumns(
            {
                c.name: fields.normalize_field(F.col(c.name), c.dataType)
                for c in STG_SALES
            }
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Assign each line a ``status``, with parsed values if it is ``loaded``. Headers and empty lines are dropped."""
    parsed_df = _with_sale_struct(
        _with_fields(
            _decode_data_lines(lines), lambda value: F.when(value != "", value)
        )
    )
    error_conditions = {
        "bad_encoding": ~F.is_valid_utf8(F.col("raw_line").cast("string")),
        "bad_shape": ~F.col("is_record"),
        "bad_value": reduce(
            or_,
            (
                F.expr(f"{name} IS NOT NULL AND sale.{name} IS NULL")
                for name in STG_SALES.names
            ),
        ),
    }
    return (
        parsed_df.withColumn("status", first_matching_label(error_conditions, LOADED))
        .withColumn("sale", F.when(F.col("status") == LOADED, F.col("sale")))
        .select(*lines.columns, "status", "sale.*")
    )


def land_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Replace ``stg_sales.parquet`` and ``quarantine.parquet`` in a folder, and return each line's outcome."""
    is_loaded = F.col("status") == LOADED
    classified_df = classify_lines(lines).withColumn(
        "raw_line", F.when(~is_loaded, F.col("raw_line"))
    )
    classified_df = materialize(classified_df, "till-lines")
    tables = {
        "stg_sales": classified_df.filter(is_loaded).select(
            *STG_SALES.names, "line_id"
        ),
        "quarantine": classified_df.filter(~is_loaded).select(
            "file_name", "line_id", "raw_line", "status"
        ),
    }
    outputs = run_in_parallel(
        lines.sparkSession,
        tables,
        lambda name: store(tables[name], f"{output_dir}/{name}.parquet"),
    )
    return (
        outputs["stg_sales"]
        .withColumn("status", F.lit(LOADED))
        .unionByName(outputs["quarantine"], allowMissingColumns=True)
        .select("line_id", "status", *STG_SALES.names)
    )


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return each line with its repaired values and a validation ``status``. Headers and empty lines are dropped."""
    error_conditions = {
        "bad_shape": ~F.col("is_record"),
        "no_id": F.isnull("sale.src_txn_id"),
    }
    return _repaired(_decode_data_lines(lines)).select(
        *lines.columns,
        first_matching_label(error_conditions, LOADED).alias("status"),
        "sale.*",
    )


def cleanse_lines(lines: DataFrame) -> DataFrame:
    """Repair and deduplicate by transaction id, keeping the first line, its ``line_id`` and a count of ``copies``.

    Values that cannot be repaired become null. Malformed records and lines without an id are dropped.
    """
    return (
        _repaired(lines.withColumn("line", fields.decode_line(F.col("raw_line"))))
        .filter("sale.src_txn_id IS NOT NULL")
        .groupBy("sale.src_txn_id")
        .agg(
            F.min_by("sale", "line_id").alias("sale"),
            F.min("line_id").alias("line_id"),
            F.count("*").alias("copies"),
        )
        .select("sale.*", "line_id", "copies")
    )


def stage_cleansed(lines: DataFrame, output_dir: str) -> DataFrame:
    """Replace ``stg_sales.parquet`` in a folder by the cleansed lines, and account for them in ``line_counts``."""
    cleansed_df = store(cleanse_lines(lines), f"{output_dir}/stg_sales.parquet")
    line_counts = (
        cleansed_df.agg(
            F.count("*").alias("lines_kept"),
            F.expr("coalesce(sum(copies - 1), 0)").alias("retries"),
        )
        .withColumn("lines_read", lines.agg(F.count("*")).scalar())
        .selectExpr(
            "lines_read",
            "lines_kept",
            "lines_read - lines_kept AS lines_dropped",
            "retries AS dropped_as_retries",
        )
    )
    store(line_counts, f"{output_dir}/line_counts.parquet")
    return cleansed_df
