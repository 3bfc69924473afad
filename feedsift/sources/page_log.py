"""Read and write the page log as JSON Lines, partitioned to allow pruning by instance or hashtag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.sources.tables import SCHEMAS

# Partition by hash bucket: the raw values have high cardinality and are not all valid in a path.
_BUCKET_COUNTS = {"instance": 4, "hashtag": 8}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _bucket_id(column: str, value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(_BUCKET_COUNTS[column])).cast("int")


def write_page_log(page_log_df: DataFrame, path: str, mode: str = "append") -> None:
    """Write pages to the log at `path` without a shuffle, appending by default."""
    partition_columns = {
        f"{column}_bucket": _bucket_id(column, F.col(column))
        for column in _BUCKET_COUNTS
    }
    writer = (
        page_log_df.withColumns(partition_columns)
        .write.partitionBy(*partition_columns)
        .option("timeZone", "UTC")
    )
    writer.json(path, mode=mode, timestampFormat=_TIMESTAMP_FORMAT)


def read_page_log(
    spark: SparkSession,
    path: str,
    instance: str | None = None,
    hashtag: str | None = None,
) -> DataFrame:
    """Read the page log, optionally filtering by `instance` or `hashtag` with partition pruning."""
    partition_columns = [f"{column}_bucket" for column in _BUCKET_COUNTS]
    schema = ", ".join(
        [
            SCHEMAS["page_log"],
            *(f"{bucket_column} int" for bucket_column in partition_columns),
        ]
    )
    pages_df = spark.read.schema(schema).json(path, mode="FAILFAST")
    for column, filter_value in {"instance": instance, "hashtag": hashtag}.items():
        if filter_value is not None:
            bucket = F.col(f"{column}_bucket")
            # Logs written by other tools have no bucket partitions.
            pages_df = pages_df.filter(
                bucket.isNull() | (bucket == _bucket_id(column, F.lit(filter_value)))
            )
            pages_df = pages_df.filter(F.col(column) == filter_value)
    return pages_df.drop(*partition_columns)
