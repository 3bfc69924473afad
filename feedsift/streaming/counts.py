"""Streaming counts that deduplicate rows and assign late data to its event-time window."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.columns import text_digest
from feedsift.functions.times import to_epoch_hour, hour_start, parse_iso_timestamp
from feedsift.functions.topics import DEFAULT_TOPICS, TopicRules
from feedsift.operators.cleaning import with_topic
from feedsift.operators.ordering import get_latest_records
from feedsift.operators.timeline import FAILURE_OUTCOMES, PAGE_KEY, decode_rows
from feedsift.sources.store import TableStore, TableSpec
from feedsift.sources.tables import POST_COLUMNS, TEXT_COLUMN
from feedsift.streaming.files import deduplicate_stream, start_foreach_batch

_HTTP_TOO_MANY_REQUESTS = 429


class StreamingCounts(ABC):
    """Base class for jobs that upsert a streaming aggregate into a stored table after each micro-batch."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        self._path = path
        self.store = TableStore(spark, path)
        self._table = TableSpec(
            "counts",
            f"{schema}, batch bigint",
            lambda df: get_latest_records(df, key, ["batch"]),
        )

    @abstractmethod
    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Return the running counts over the whole stream."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query; see `start_foreach_batch` for the options."""

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            versioned_df = batch_df.withColumn("batch", F.lit(batch_id))
            if not self.store.commit(
                f"batch-{batch_id}", lambda: {self._table: versioned_df}
            ):
                # Force evaluation: the streaming state only advances if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        return start_foreach_batch(
            self._aggregate(stream_df), self._path, upsert, every, state_partitions
        )

    def counts(self) -> DataFrame:
        return self.store.read(self._table).drop("batch")

    def compact(self) -> list[str]:
        """Compact the stored batches. Run only while the job is stopped; see `TableStore.compact`."""
        return self.store.compact(self._table)


class CollectionMonitor(StreamingCounts):
    """Counts requests, failures, rate limits and usable posts per server and UTC hour from a page stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "instance string, hour_start timestamp, n_pages bigint, n_failed bigint, "
            "n_rate_limited bigint, n_statuses bigint, n_long_enough bigint"
        )
        super().__init__(spark, path, schema, ["instance", "hour_start"])

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        hour = to_epoch_hour(F.col("fetched_at")).alias("hour")
        value_cols = [
            "instance",
            hour,
            "outcome",
            "status_code",
            "n_statuses",
            "n_kept",
        ]
        return (
            deduplicate_stream(
                decode_rows(stream_df).select(*PAGE_KEY, *value_cols), *PAGE_KEY
            )
            .groupBy("instance", hour_start(F.col("hour")).alias("hour_start"))
            .agg(
                F.count("*").alias("n_pages"),
                F.count_if(F.col("outcome").isin(*FAILURE_OUTCOMES)).alias("n_failed"),
                F.count_if(F.col("status_code") == _HTTP_TOO_MANY_REQUESTS).alias(
                    "n_rate_limited"
                ),
                F.sum("n_statuses").alias("n_statuses"),
                F.sum("n_kept").alias("n_long_enough"),
            )
        )


class TopicMonitor(StreamingCounts):
    """Counts distinct posts per topic in sliding windows of `window_hours`, one starting every UTC hour."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_hours: int = 6,
        topics: TopicRules = DEFAULT_TOPICS,
    ) -> None:
        schema = "window_start timestamp, subject_tag string, n_posts bigint"
        super().__init__(spark, path, schema, ["window_start", "subject_tag"])
        self._window_hours = window_hours
        self._topics = topics

    def _aggregate(self, stream_df: DataFrame) -> DataFrame:
        hour = F.col("hour")
        tagged_df = with_topic(stream_df, TEXT_COLUMN, self._topics).select(
            text_digest(F.to_json(F.array(*POST_COLUMNS))).alias("post"),
            to_epoch_hour(parse_iso_timestamp(F.col("created_at"))).alias("hour"),
            "subject_tag",
        )
        return (
            deduplicate_stream(tagged_df.filter(hour.isNotNull()), "post")
            .withColumn(
                "window", F.explode(F.sequence(hour - (self._window_hours - 1), hour))
            )
            .groupBy(hour_start(F.col("window")).alias("window_start"), "subject_tag")
            .agg(F.count("*").alias("n_posts"))
        )
