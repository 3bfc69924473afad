"""Incrementally updated archive tables with one row per post URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators.language import ENGLISH
from feedsift.operators.lexicons import Lexicons
from feedsift.operators.ordering import get_latest_records
from feedsift.operators.timeline import extract_collected_posts
from feedsift.plans.refine import DEFAULT_OPTIONS, annotate
from feedsift.sources.scratch import materialize
from feedsift.sources.store import TableStore, TableSpec
from feedsift.sources.tables import SCHEMAS, TEXT_COLUMN

_POST_VALUE_COLUMNS = ("created_at", "username", TEXT_COLUMN)
_OBSERVATION_SCHEMA = "feed_id bigint, page_no int, pos int, created_at string, username string, sentiment_text string"


def has_url() -> Column:
    return F.coalesce(F.col("url") != "", F.lit(False))


def _merge_observations(sightings: DataFrame) -> DataFrame:
    order_columns = ["last_fetched_at", "feed_id", "page_no", "pos"]
    latest_df = get_latest_records(
        sightings, ["url"], order_columns, F.min("first_fetched_at").alias("earliest")
    )
    return latest_df.withColumn("first_fetched_at", F.col("earliest")).drop("earliest")


_ARCHIVE_TABLE = TableSpec(
    "posts",
    f"url string, {_OBSERVATION_SCHEMA}, first_fetched_at timestamp, last_fetched_at timestamp",
    _merge_observations,
)
_OBSERVATIONS_WITHOUT_URL_TABLE = TableSpec(
    "without_url",
    f"{_OBSERVATION_SCHEMA}, fetched_at timestamp",
    lambda df: df.distinct(),
)

# A post that is no longer English is kept as a tombstone with no text, so that a late-arriving
# older English version cannot restore it.
_REFINED_TABLE = TableSpec(
    "refined",
    "url string, seq bigint, created_at string, username string, sentiment_text string, "
    "subject_tag string, final_text string, deleted boolean",
    lambda versions: get_latest_records(versions, ["url"], ["seq"]),
)
_POSTS_WITHOUT_URL_TABLE = TableSpec(
    "without_url", SCHEMAS["posts"], lambda df: df.distinct()
)


class PostArchive:
    """Archive of the latest observation of each post across all collection runs.

    Merges are idempotent, and the result does not depend on how loads are ordered or batched.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path)

    def merge(self, load_id: str, page_log: DataFrame, feeds: DataFrame) -> bool:
        """Upsert the posts collected from a batch of whole feeds. Skips an already committed `load_id`."""

        def build_changes() -> dict[TableSpec, DataFrame]:
            posts = materialize(
                extract_collected_posts(page_log, feeds, "fetched_at").drop("post_no")
            )
            timestamp_columns = {
                "first_fetched_at": F.col("fetched_at"),
                "last_fetched_at": F.col("fetched_at"),
            }
            return {
                _ARCHIVE_TABLE: _merge_observations(
                    posts.filter(has_url()).withColumns(timestamp_columns)
                ),
                _OBSERVATIONS_WITHOUT_URL_TABLE: posts.filter(~has_url()),
            }

        return self.store.commit(load_id, build_changes)

    def posts(self) -> DataFrame:
        return self.store.read(_ARCHIVE_TABLE).select(
            "url", *_POST_VALUE_COLUMNS, "first_fetched_at", "last_fetched_at"
        )

    def without_url(self) -> DataFrame:
        """Return the observations stored separately because they have no URL."""
        return self.store.read(_OBSERVATIONS_WITHOUT_URL_TABLE)

    def compact(self) -> list[str]:
        """Compact the stored loads between runs; see `TableStore.compact`."""
        return self.store.compact(_ARCHIVE_TABLE, _OBSERVATIONS_WITHOUT_URL_TABLE)


class RefinedArchive:
    """Archive of the refined latest version (by `seq`) of each post, if that version is in English.

    The cost of a load is proportional to its size: previous loads are not read or reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str, lexicons: Lexicons) -> None:
        self.store = TableStore(spark, path)
        self._lexicons = lexicons

    def merge(self, load_id: str, posts: DataFrame) -> bool:
        """Apply a batch of posts as upserts and soft deletes. Skips an already committed `load_id`."""

        def build_changes() -> dict[TableSpec, DataFrame]:
            latest_df = self._lexicons.detector.detect(
                get_latest_records(posts.filter(has_url()), ["url"], ["seq"]),
                TEXT_COLUMN,
            )
            is_english = F.col("lang") == ENGLISH
            masked_columns = {
                name: F.when(is_english, F.col(name)) for name in _POST_VALUE_COLUMNS
            }
            versions = latest_df.withColumns({**masked_columns, "deleted": ~is_english})
            return {
                _REFINED_TABLE: annotate(versions, DEFAULT_OPTIONS, self._lexicons),
                _POSTS_WITHOUT_URL_TABLE: posts.filter(~has_url()),
            }

        return self.store.commit(load_id, build_changes)

    def posts(self) -> DataFrame:
        return self.store.read(_REFINED_TABLE).filter(~F.col("deleted")).drop("deleted")

    def without_url(self) -> DataFrame:
        """Return the posts stored separately because they have no URL."""
        return self.store.read(_POSTS_WITHOUT_URL_TABLE)

    def compact(self) -> list[str]:
        """Compact the stored loads between runs; see `TableStore.compact`."""
        return self.store.compact(_REFINED_TABLE, _POSTS_WITHOUT_URL_TABLE)
