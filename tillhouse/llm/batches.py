"""Apply NumPy functions to column values in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.frames import with_working_columns, restore_columns

CHUNK_SIZE = 1 << 20

# Spark defaults to 64 MB Arrow batches. The JVM and Python each hold several copies, using more memory for no gain.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of a string or list array of about ``chunk_size`` bytes or items. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    end_offsets = np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // chunk_size, prepend=-1)
    ).tolist()
    for start, stop in zip(chunk_starts, [*chunk_starts[1:], len(values)]):
        yield values[start:stop]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``compute`` to each chunk of ``input_col`` and add the output columns defined by ``schema``.

    Only ``input_col`` is serialized to Python, and there is no shuffle. Columns with the same names are replaced.
    Also sets the session's Arrow batch size limit if it is not already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(list(compute(chunk)), schema=arrow_schema)
            for chunk in iter_chunks(values, chunk_size)
        ]
        # Python workers are reused and would otherwise retain one operator's peak memory during later operators.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [
                pa.array([], pa.struct(arrow_schema)),
                *(batch.to_struct_array() for batch in batches),
            ]
        )

    # Mark the UDF nondeterministic so that filtering on an output column does not make Spark evaluate it twice.
    compute_udf = F.arrow_udf(compute_batch, spark_schema).asNondeterministic()
    return restore_columns(
        with_working_columns(df, result=compute_udf(input_col)).select("*", "result.*"),
        df,
        *spark_schema.names,
    )
