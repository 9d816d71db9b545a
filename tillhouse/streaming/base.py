"""Base class for streaming jobs that load a landing directory into a versioned table with exactly-once semantics."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.versioned import VersionedTable


class StreamJob(ABC):
    """Streams Parquet files from a landing directory, storing ``table`` and a checkpoint under ``job_dir``.

    Spark may replay the last micro-batch after a restart. The batch id is committed together with
    its rows, so :meth:`write_batch` can detect and skip the replay.
    """

    feed_schema: StructType
    table_schema: StructType
    partition_by: str | None = None
    order: Sequence[str] = ()
    output_mode = "append"
    stream_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, job_dir: str) -> None:
        self.spark = spark
        self.table = VersionedTable(
            spark, f"{job_dir}/table", self.table_schema, self.partition_by, self.order
        )
        self._checkpoint = f"{job_dir}/checkpoint"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`merge`."""
        return stream_df

    @abstractmethod
    def merge(self, batch_df: DataFrame, **state: int) -> None:
        """Apply one micro-batch to the table in a single commit that records ``state``."""

    def read(self) -> DataFrame:
        """Return the job's current result."""
        return self.table.read()

    def tidy(self) -> None:
        """Periodically compact the table so its file count does not grow with the number of micro-batches."""
        self.table.tidy()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch unless it has already been committed."""
        if batch_id > self.table.state.get("batch_id", -1):
            self.merge(batch_df, batch_id=batch_id)
            self.tidy()

    def start(self, landing_dir: str, interval: str | None = None) -> StreamingQuery:
        """Poll for new files every ``interval``, such as ``"1 minute"``. If unset, process available files and stop."""
        stream_df = (
            self._own_session().readStream.schema(self.feed_schema).parquet(landing_dir)
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str) -> DataFrame:
        """Process the files that landed since the last run, and return the table."""
        self.start(landing_dir).awaitTermination()
        return self.read()

    def replay(
        self, feed_df: DataFrame, batch_filters: Iterable[Column], landing_dir: str
    ) -> DataFrame:
        """Backfill from a stored feed by landing and processing the rows that match each filter in turn."""
        for batch_filter in batch_filters:
            feed_df.filter(batch_filter).write.mode("append").parquet(landing_dir)
            self.start(landing_dir).awaitTermination()
        return self.read()

    def _own_session(self) -> SparkSession:
        """Create a session with the caller's configuration, isolating ``stream_settings`` from other jobs."""
        session = self.spark.newSession()
        for key, value in {**self.spark.conf.getAll, **self.stream_settings}.items():
            if session.conf.get(key, None) != value:
                session.conf.set(key, value)
        return session
