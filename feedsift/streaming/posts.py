"""Streaming jobs that collect and refine posts as their files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedsift.operators.lexicons import Lexicons
from feedsift.plans.ongoing_collection import IncrementalCollection
from feedsift.plans.refine import (
    NO_ENRICHMENT,
    DEFAULT_OPTIONS,
    Enrichment,
    RefineOptions,
    has_cross_row_dependency,
    refine,
)
from feedsift.sources.store import TableStore, TableSpec
from feedsift.sources.tables import SCHEMAS
from feedsift.streaming.files import start_foreach_batch


class StreamingCollector:
    """Incrementally collects posts into `path`, matching a batch run over all pages received so far."""

    def __init__(self, spark: SparkSession, path: str, feeds: DataFrame) -> None:
        self._path = path
        self._feeds = feeds
        self.collection = IncrementalCollection(spark, path)

    def start(self, page_log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_foreach_batch(
            page_log_df,
            self._path,
            lambda batch_df, _: self.collection.add_pages(batch_df, self._feeds),
            every,
        )

    def posts(self) -> DataFrame:
        return self.collection.posts().drop("attempt")

    def compact(self) -> list[str]:
        """Compact the stored batches. Run only while the job is stopped; see `TableStore.compact`."""
        return self.collection.compact()


class StreamingRefiner:
    """Refines each micro-batch of posts and appends it to the table in `path`, exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lexicons: Lexicons,
        options: RefineOptions = DEFAULT_OPTIONS,
        enrichment: Enrichment = NO_ENRICHMENT,
    ) -> None:
        if options.limit:
            raise ValueError("A limit cannot be applied to a stream.")
        if has_cross_row_dependency(options, lexicons):
            raise ValueError(
                "A stream cannot learn from its own batches; give it stored lexicons and models."
            )
        column_flags = {
            "subject_tag": options.tag_topic,
            "stance_category": options.label_stance,
            "final_text": True,
        }
        extra_fields = [
            f"{name} string" for name, is_enabled in column_flags.items() if is_enabled
        ]
        self._table = TableSpec("refined", ", ".join([SCHEMAS["posts"], *extra_fields]))
        self._path = path
        self.store = TableStore(spark, path)
        self._refine = lambda posts_df: refine(posts_df, options, lexicons, enrichment)

    def start(self, posts_df: DataFrame, every: str | None = None) -> StreamingQuery:
        def append(batch_df: DataFrame, batch_id: int) -> None:
            self.store.commit(
                f"batch-{batch_id}", lambda: {self._table: self._refine(batch_df)}
            )

        return start_foreach_batch(posts_df, self._path, append, every)

    def posts(self) -> DataFrame:
        return self.store.read(self._table)

    def compact(self) -> list[str]:
        """Compact the stored batches. Run only while the job is stopped; see `TableStore.compact`."""
        return self.store.compact(self._table)
