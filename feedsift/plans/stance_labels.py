"""Persisted stance labels, with later retries for rate-limited posts."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.stance import RETRY_NEEDED
from feedsift.operators.joins import lookup_join
from feedsift.operators.ordering import get_latest_records
from feedsift.operators.stance import (
    EXCERPT_KEY,
    excerpt_key,
    resolve_retried_labels,
    with_recorded_stance,
)
from feedsift.sources.scratch import materialize_with_count
from feedsift.sources.store import TableStore, TableSpec

_LABELS_TABLE = TableSpec(
    "labels",
    "seq bigint, first_category string, stance_category string, attempts bigint, waiting_for binary",
    lambda versions: get_latest_records(versions, ["seq"], ["attempts"]),
)


class StanceLabels:
    """Stores each post's initial label, current label and number of labelling attempts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = TableStore(spark, path)

    def label(self, load_id: str, posts: DataFrame, stance_log: DataFrame) -> bool:
        """Add a batch of posts, each labelled from its first call. Skip an already committed `load_id`."""

        def build_changes() -> dict[TableSpec, DataFrame]:
            label = F.col("stance_category")
            columns = {
                "first_category": label,
                "attempts": F.col("call_id").isNotNull().cast("long"),
                "waiting_for": F.when(label == RETRY_NEEDED, excerpt_key()),
            }
            return {
                _LABELS_TABLE: with_recorded_stance(
                    posts, stance_log, call_id="call_id"
                ).withColumns(columns)
            }

        return self.store.commit(load_id, build_changes)

    def retry(self, stance_log: DataFrame) -> bool:
        """Update 'Retry_Needed' posts that have newer calls in the log. Return whether any were updated."""

        def build_changes() -> dict[TableSpec, DataFrame]:
            pending = self.store.read(_LABELS_TABLE).filter(
                F.col("stance_category") == RETRY_NEEDED
            )
            pending = pending.drop("stance_category").withColumnRenamed(
                "attempts", "used"
            )
            retried = resolve_retried_labels(stance_log).withColumnRenamed(
                EXCERPT_KEY, "waiting_for"
            )
            updates = lookup_join(pending, retried, "waiting_for", "inner").filter(
                F.col("attempts") > F.col("used")
            )
            updates, n_updates = materialize_with_count(updates)
            return {_LABELS_TABLE: updates} if n_updates else {}

        return self.store.commit(f"retry-{uuid.uuid4().hex}", build_changes)

    def labels(self) -> DataFrame:
        return self.store.read(_LABELS_TABLE).drop("waiting_for")

    def compact(self) -> list[str]:
        """Compact the stored batches. Call this between runs; see `TableStore.compact`."""
        return self.store.compact(_LABELS_TABLE)
