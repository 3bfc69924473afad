"""Join streaming posts with streaming model responses, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.functions.stance import STANCES
from feedsift.operators.joins import LookupTable
from feedsift.operators.ordering import get_latest_records
from feedsift.operators.stance import EXCERPT_KEY, excerpt_key, label_logged_calls
from feedsift.sources.scratch import materialize
from feedsift.sources.store import TableStore, TableSpec
from feedsift.streaming.files import start_foreach_batch

_POSTS_TABLE = TableSpec(
    "posts", f"{EXCERPT_KEY} binary, seq bigint", bucket_by=EXCERPT_KEY
)
_LABELS_TABLE = TableSpec(
    "labels",
    "seq bigint, call_id bigint, called_at timestamp, stance_category string",
    lambda labels_df: get_latest_records(labels_df, ["seq"], ["called_at", "call_id"]),
)


def _update_excerpt_states(posts_df: DataFrame, stance_log_df: DataFrame) -> DataFrame:
    """Return the latest valid `call`, its `is_new` flag and `n_posts` for each excerpt updated by a batch."""
    # Break ties between duplicate calls by earliest arrival, so a duplicate is not flagged as new.
    arrival_priority = -F.unix_micros(F.current_timestamp())
    call = F.struct(
        "called_at", "call_id", arrival_priority.alias("seniority"), "stance_category"
    ).alias("call")
    calls_df = (
        label_logged_calls(stance_log_df)
        .filter(F.col("stance_category").isin(*STANCES))
        .select(EXCERPT_KEY, call)
    )
    events_df = posts_df.unionByName(calls_df, allowMissingColumns=True)
    states_df = events_df.groupBy(EXCERPT_KEY).agg(
        F.max("call").alias("call"), F.count("seq").alias("n_posts")
    )
    return states_df.withColumn("is_new", F.col("call.seniority") == arrival_priority)


class StreamingStanceLabeller:
    """Maintains the latest valid label for each post under `path`.

    A stream-stream join would pair every post that shares an excerpt with every call for it. Instead,
    Spark's keyed state holds one small row per excerpt (its latest call and post count), and new posts
    are labelled from that state alone. Stored posts are read only when a batch contains a newer call
    for an excerpt with existing posts, and then only from the buckets of those excerpts.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self.store = TableStore(spark, path)

    def start(
        self,
        posts_df: DataFrame,
        stance_log_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the streaming query; see `start_foreach_batch` for the options."""
        posts_df = posts_df.select(excerpt_key(), "seq")
        stream_df = _update_excerpt_states(posts_df, stance_log_df).unionByName(
            posts_df, allowMissingColumns=True
        )

        def upsert(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize even an already committed batch: the state only advances if the batch is computed.
            batch_df = materialize(batch_df)
            self.store.commit(f"batch-{batch_id}", lambda: self._changes(batch_df))

        return start_foreach_batch(
            stream_df, self._path, upsert, every, state_partitions
        )

    def labels(self) -> DataFrame:
        """Return each post's `seq` with the `call_id`, `called_at` and `stance_category` of its latest valid call."""
        return self.store.read(_LABELS_TABLE)

    def compact(self) -> list[str]:
        """Compact the stored batches. Run only while the job is stopped; see `TableStore.compact`."""
        return self.store.compact(_POSTS_TABLE, _LABELS_TABLE)

    def _changes(self, batch_df: DataFrame) -> dict[TableSpec, DataFrame]:
        posts_df = new_posts_df = batch_df.filter("seq IS NOT NULL").select(
            EXCERPT_KEY, "seq"
        )
        needs_relabel = (
            F.bool_or("is_new") & (F.max("n_posts") > F.count("seq"))
        ).alias("relabels")
        excerpts_df = (
            batch_df.groupBy(EXCERPT_KEY)
            .agg(F.max("call").alias("call"), needs_relabel)
            .filter("call IS NOT NULL")
        )
        latest_calls = LookupTable(
            excerpts_df.select(EXCERPT_KEY, "call.*", "relabels"),
            F.count_if("relabels"),
        )
        if latest_calls.measured != [0]:
            posts_df = posts_df.unionByName(
                self.store.read(
                    _POSTS_TABLE, among=latest_calls.rows.filter("relabels")
                )
            )
        return {
            _POSTS_TABLE: new_posts_df,
            _LABELS_TABLE: latest_calls.join_to(posts_df, EXCERPT_KEY, "inner"),
        }
