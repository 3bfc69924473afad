"""Helpers for reading Parquet file streams and running streaming queries over them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedsift.settings import configured
from feedsift.sources.tables import SCHEMAS

DEFAULT_BATCH_BYTES = 64 * 2**30

# Keep state on executor disks instead of the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files that land in `input_dir`, using the declared schema of `table_name`."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(input_dir)
    )


def deduplicate_stream(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate a stream on `key_cols` over its full history. Rows sharing a key must be identical.

    Streaming deduplication has no map-side combine, so each Arrow batch is deduplicated before the
    shuffle; otherwise a single task would receive every duplicate of a hot key. There is no
    watermark, so keys stay in state indefinitely; `start_foreach_batch` stores that state in RocksDB.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                pa.Table.from_batches([batch])
                .group_by(batch.schema.names, use_threads=False)
                .aggregate([])
            )
            yield from distinct.to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(key_cols)
    )


def start_foreach_batch(
    stream_df: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, checkpointing to `<path>/progress`.

    An interrupted batch is reprocessed on restart, so `process_batch` must be idempotent. If `every`
    is a trigger interval such as '1 minute', the query runs until it is stopped. Otherwise it
    processes all available data and terminates.

    `state_partitions` is fixed when the query first starts, and each state partition writes files
    in every batch. It defaults to the session's number of shuffle partitions.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/progress"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    partition_config = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with configured(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG | partition_config):
        return writer.foreachBatch(process_batch).start()
