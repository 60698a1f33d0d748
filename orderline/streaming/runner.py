"""Helpers for running streaming queries and feeding their file sources."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from orderline.session import SHUFFLE_PARTITIONS, parallelism, scoped_settings
from orderline.sources.lake import Lake
from orderline.sources.partitioned import WRITE_SETTINGS
from orderline.workspace import scratch_scope

Trigger = Mapping[str, object]
BatchHandler = Callable[[Lake, DataFrame, int], None]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Running totals accept arbitrarily late rows, so their state is unbounded and belongs on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files with a fixed schema."""

    spark: SparkSession
    path: str
    schema: StructType
    bytes_per_batch: int = 64 << 30

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the source directory."""
        df.select(*self.schema.names).write.mode("append").parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the directory as a stream, processing any backlog in size-limited micro-batches."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(
            self.path
        )


def start(
    lake: Lake, name: str, writer: DataStreamWriter, trigger: Trigger
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the lake under ``name``."""
    spark = lake.spark
    state_settings = {
        key: spark.conf.get(key, default) for key, default in _STATE_SETTINGS.items()
    }
    writer = writer.option("checkpointLocation", lake.path(f"progress/{name}")).trigger(
        **trigger
    )
    # The number of state partitions is fixed when a query first runs.
    settings = {
        **WRITE_SETTINGS,
        **state_settings,
        SHUFFLE_PARTITIONS: str(parallelism(spark)),
    }
    with scoped_settings(spark, settings):
        return writer.start()


def start_foreach_batch(
    lake: Lake, name: str, df: DataFrame, handler: BatchHandler, trigger: Trigger
) -> list[StreamingQuery]:
    """Start a query that passes the new or updated rows of each micro-batch to ``handler``.

    After a failure the last batch is retried with the same ID, so ``handler`` must be idempotent.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(Lake(batch_df.sparkSession, lake.root), batch_df, batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(handle_batch)
    return [start(lake, name, writer, trigger)]


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, the others are stopped."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def replay(
    lake: Lake, job: Callable[..., list[StreamingQuery]], *inputs: Sequence[DataFrame]
) -> None:
    """Run a streaming job over historical data, given as a list of batches for each input.

    The job stops after each set of batches and resumes from its checkpoint for the next.
    """
    sources = [
        ParquetStreamSource(
            lake.spark, lake.path(f"inbox/{job.__name__}/{index}"), batches[0].schema
        )
        for index, batches in enumerate(inputs)
    ]
    for current_batches in zip(*inputs, strict=True):
        for source, batch_df in zip(sources, current_batches):
            source.deliver(batch_df)
        await_queries(job(lake, *[source.stream() for source in sources]))
