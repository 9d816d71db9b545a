"""Joins from a large, skewed table to tables that may or may not fit in memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.id_sets import bloom_prefilter
from tillhouse.operators.skew import SALT_COL, HotKeys

# Skip measuring a table if its on-disk size times this factor is still within the broadcast threshold.
_MAX_EXPANSION_FACTOR = 64

# Hash table overhead per row and per field, excluding the data itself.
_ROW_BYTES, _FIELD_BYTES = 32, 8


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows``, unpacked into a hash table, stay within ``spark.sql.autoBroadcastJoinThreshold``.

    File sizes settle the clear cases. Compression hides too much in between, so there a job adds up the rows' widths.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    disk_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if disk_bytes > threshold or disk_bytes * _MAX_EXPANSION_FACTOR <= threshold:
        return disk_bytes <= threshold
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for name, dtype in df.dtypes:
        if dtype.startswith(("string", "binary", "array", "struct", "map")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    return (
        df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= threshold
    )


def lookup(df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join each lookup table on its key in ``tables``. The join key must be unique in that table.

    Tables that pass :func:`fits_broadcast` are broadcast. The rest use a shuffle join with hot keys
    salted. Shuffle joins run first to avoid shuffling the broadcast columns.
    Hot keys cannot be detected on a stream, so join large tables inside ``foreachBatch``.
    """
    broadcast_keys = [key for key, table in tables.items() if fits_broadcast(table)]
    joined = df
    for key, table in tables.items():
        if key in broadcast_keys:
            continue
        if df.isStreaming:
            joined = joined.join(table, key, "left")
        else:
            hot_keys = HotKeys(df, key)
            joined = (
                hot_keys.spread(joined)
                .join(hot_keys.replicate(table), [key, SALT_COL], "left")
                .drop(SALT_COL)
            )
    for key in broadcast_keys:
        joined = joined.join(F.broadcast(tables[key]), key, "left")
    return joined


def as_of(
    events: DataFrame, changes: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """Join each event to the values in effect for its key at the event time (a point-in-time join).

    Every other column of ``changes`` is forward-filled: an event gets the latest non-null value
    with ``since <= at``. A null ``since`` applies from the start, even to events with a null time.

    Events and changes are sorted into one timeline per key and salt bucket. A range join would instead
    compare every event of a hot key with every one of its changes.
    """
    hot_keys = HotKeys(events, key)
    timeline = (
        hot_keys.spread(events)
        .withColumn("_is_event", F.lit(True))
        .unionByName(
            hot_keys.replicate(changes.dropna(subset=key)).withColumnRenamed(since, at),
            allowMissingColumns=True,
        )
    )
    window = (
        Window.partitionBy(key, SALT_COL)
        .orderBy(at, "_is_event")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = {
        c: F.last(c, ignorenulls=True).over(window)
        for c in changes.columns
        if c not in (key, since)
    }
    return (
        timeline.withColumns(forward_filled)
        .filter("_is_event")
        .select(*events.columns, *forward_filled)
    )


def exclude_existing_keys(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are not in ``existing``, using null-safe equality. Keys must be unique on each side.

    ``df`` is read twice so that a large existing table can be Bloom-filtered instead of shuffled in full.
    """
    condition = " AND ".join(f"l.`{key}` <=> r.`{key}`" for key in keys)
    return df.alias("l").join(
        bloom_prefilter(existing.select(*keys), df, keys).alias("r"),
        F.expr(condition),
        "left_anti",
    )
