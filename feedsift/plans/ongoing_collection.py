"""Incremental collection across runs or batches, using persisted state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators.joins import LookupTable
from feedsift.operators.ordering import get_latest_records
from feedsift.operators.timeline import (
    PAGE_KEY,
    allocate_quota,
    deduplicate_pages,
    posts_within_quota,
)
from feedsift.sources.scratch import materialize, materialize_with_count
from feedsift.sources.store import TableStore, TableSpec

_PAGE_SUMMARY_COLUMNS = ("outcome", "n_kept", "next_max_id")


def _merge_page_versions(versions: DataFrame) -> DataFrame:
    """Merge each page's versions. A late-arriving page can only lower `take` and raise `attempt` on later pages."""
    return versions.groupBy(*PAGE_KEY, *_PAGE_SUMMARY_COLUMNS).agg(
        F.min("take").alias("take"),
        F.max("attempt").alias("attempt"),
        F.first("posts", ignorenulls=True).alias("posts"),
    )


_PAGES_TABLE = TableSpec(
    "pages",
    "feed_id bigint, page_no int, outcome string, n_kept int, next_max_id string, take int, attempt int, "
    "posts array<struct<pos: int, created_at: string, username: string, sentiment_text: string, url: string>>",
    _merge_page_versions,
    bucket_by="feed_id",
)
_POSITIONS_TABLE = TableSpec(
    "positions",
    "feed_id bigint, n_pages bigint, page_no int, next_max_id string, n_posts bigint, finished boolean",
    lambda versions: get_latest_records(versions, ["feed_id"], ["n_pages"]),
)


def _compute_feed_positions(pages: DataFrame) -> DataFrame:
    should_fetch = F.col("before_stop") & (F.col("n_earlier") < F.col("quota"))
    return pages.groupBy("feed_id").agg(
        F.count("*").alias("n_pages"),
        F.max("page_no").alias("page_no"),
        F.max_by("next_max_id", F.when(should_fetch, F.col("page_no"))).alias(
            "next_max_id"
        ),
        F.sum("take").alias("n_posts"),
        (F.bool_or("ends_feed") | (F.sum("take") == F.max("quota"))).alias("finished"),
    )


class IncrementalCollection:
    """Incrementally collected posts, persisted at `path`.

    Pages may arrive out of order or more than once. Each page is decoded once and its posts are
    written once. When a late-arriving page stops its feed or consumes quota, the displaced posts are
    retracted by a small correction record instead of being rewritten. A load reads only the buckets
    for its own feeds, excluding the `posts` column, and does not shuffle rows from other feeds.

    With `resume`, a feed continues after a failed page. This setting and each feed's quota must
    remain constant for the lifetime of the store.
    """

    def __init__(self, spark: SparkSession, path: str, resume: bool = False) -> None:
        self.store = TableStore(spark, path)
        self._resume = resume

    def add_pages(self, page_log: DataFrame, feeds: DataFrame) -> bool:
        """Collect posts from pages not yet ingested. Returns whether there were any new pages."""
        return self.store.commit(
            f"pages-{uuid.uuid4().hex}", lambda: self._changes(page_log, feeds)
        )

    def posts(self) -> DataFrame:
        """Return the collected posts with `feed_id`, `page_no`, `pos` and the `attempt` that fetched them."""
        posts = self.store.read(_PAGES_TABLE).select(
            *PAGE_KEY, "attempt", F.inline(posts_within_quota())
        )
        return posts.select(
            *PAGE_KEY,
            "pos",
            "attempt",
            "created_at",
            "username",
            "sentiment_text",
            "url",
        )

    def positions(self) -> DataFrame:
        """Return each feed's progress: its last `page_no`, cursor, post count and `finished` flag."""
        return self.store.read(_POSITIONS_TABLE)

    def compact(self) -> list[str]:
        """Compact the stored loads between runs; see `TableStore.compact`."""
        return self.store.compact(_PAGES_TABLE, _POSITIONS_TABLE)

    def _changes(
        self, page_log: DataFrame, feeds: DataFrame
    ) -> dict[TableSpec, DataFrame]:
        existing_pages = None
        if self.store.n_loads:
            existing_pages = LookupTable(
                self.store.read(_PAGES_TABLE, among=page_log).drop("posts")
            )
            page_log = existing_pages.join_to(page_log, PAGE_KEY, "left_anti")
        pages, n_new_pages = materialize_with_count(
            deduplicate_pages(page_log, *_PAGE_SUMMARY_COLUMNS, "posts")
        )
        if not n_new_pages:
            return {}
        pages = pages.withColumn("saved", F.lit(None))
        if existing_pages is not None:
            saved_df = existing_pages.rows.select(
                *PAGE_KEY,
                *_PAGE_SUMMARY_COLUMNS,
                F.struct("take", "attempt").alias("saved"),
            )
            pages = pages.unionByName(saved_df, allowMissingColumns=True)
        pages = materialize(
            allocate_quota(pages, feeds, self._resume).withColumn(
                "posts", posts_within_quota()
            )
        )
        changed_df = pages.filter(
            ~F.struct("take", "attempt").eqNullSafe(F.col("saved"))
        )
        return {
            _PAGES_TABLE: changed_df,
            _POSITIONS_TABLE: _compute_feed_positions(pages),
        }
