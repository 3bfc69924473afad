"""Tests for streaming jobs with late data, duplicates and crashes. All posts and pages are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from feedsift.operators.lexicons import Lexicons
from feedsift.plans.refine import RefineOptions
from feedsift.sources.store import TableStore
from feedsift.streaming.counts import CollectionMonitor, TopicMonitor
from feedsift.streaming.files import read_file_stream, start_foreach_batch
from feedsift.streaming.posts import StreamingCollector, StreamingRefiner
from feedsift.streaming.replay import replay
from feedsift.streaming.stance import StreamingStanceLabeller
from tests.pages import make_page
from tests.support import collect_multiset, collect_sorted, table


def write_and_stream(spark, input_dir, table_name, rows):
    table(spark, table_name, rows).write.parquet(str(input_dir), mode="append")
    return read_file_stream(spark, str(input_dir), table_name)


def make_post(seq, url):
    return seq, "2025-03-01T10:30:00Z", "ann", "The rally", url


def crash_before_checkpoint_commit(job, streams, monkeypatch):
    """Crash a job after its micro-batch is committed to the store but before the checkpoint records it."""
    original_commit = TableStore.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(TableStore, "commit", commit_then_fail)
        job.start(*streams).awaitTermination()


def test_late_pages_replace_and_retract_posts(spark, tmp_path):
    def run_collector(*pages):
        job = StreamingCollector(
            spark, str(tmp_path / "job"), table(spark, "feeds", [(1, "s", "t", 4)])
        )
        job.start(
            write_and_stream(spark, tmp_path / "inbox", "page_log", pages)
        ).awaitTermination()
        return "".join(collect_sorted(job.posts(), "url", key="url"))

    assert run_collector(make_page(1, 0, "a"), make_page(1, 3, "xyz")) == "axyz"
    assert run_collector(make_page(1, 2, "bc"), make_page(1, 0, "a")) == "abcx"
    assert run_collector(make_page(1, 1, "", 500)) == "a"


def test_retried_batch_is_appended_exactly_once(spark, lexicons, tmp_path, monkeypatch):
    job_dir = str(tmp_path / "job")
    input_dir = tmp_path / "inbox"
    crash_before_checkpoint_commit(
        StreamingRefiner(spark, job_dir, lexicons),
        [write_and_stream(spark, input_dir, "posts", [make_post(1, "a")])],
        monkeypatch,
    )
    restarted_job = StreamingRefiner(spark, job_dir, lexicons)
    restarted_job.start(
        write_and_stream(spark, input_dir, "posts", [make_post(2, "a")])
    ).awaitTermination()
    assert collect_sorted(restarted_job.posts(), "seq") == [1, 2]


@pytest.mark.parametrize(
    "options",
    [
        RefineOptions(steps=["fix_spelling"]),
        RefineOptions(steps=["lemmatize"]),
        RefineOptions(learn_languages=True),
    ],
    ids=["spelling", "lemmas", "languages"],
)
def test_refiner_rejects_options_that_train_on_stream_data(spark, tmp_path, options):
    with pytest.raises(ValueError, match="cannot learn from its own batches"):
        StreamingRefiner(spark, str(tmp_path), Lexicons.builtin(spark), options)


def test_topic_counts_recover_from_crash_and_ignore_duplicate_posts(
    spark, tmp_path, monkeypatch
):
    job_dir = str(tmp_path / "job")
    input_dir = tmp_path / "inbox"
    crash_before_checkpoint_commit(
        TopicMonitor(spark, job_dir),
        [write_and_stream(spark, input_dir, "posts", [make_post(1, None)])],
        monkeypatch,
    )
    restarted_job = TopicMonitor(spark, job_dir)
    restarted_job.start(
        write_and_stream(
            spark, input_dir, "posts", [make_post(2, None), make_post(3, "")]
        )
    ).awaitTermination()
    assert collect_multiset(restarted_job.counts().drop("window_start")) == {
        ("Protest/Activism", 2): 6
    }


def test_collection_monitor_deduplicates_pages_and_counts_by_event_time(
    spark, tmp_path, monkeypatch
):
    job_dir = str(tmp_path / "job")
    input_dir = tmp_path / "inbox"
    duplicate_page = make_page(1, 5, "ab", minute=600)
    crash_before_checkpoint_commit(
        CollectionMonitor(spark, job_dir),
        [write_and_stream(spark, input_dir, "page_log", [duplicate_page])],
        monkeypatch,
    )
    restarted_job = CollectionMonitor(spark, job_dir)
    query = restarted_job.start(
        write_and_stream(
            spark, input_dir, "page_log", [duplicate_page, make_page(1, 0, "", 429)]
        )
    )
    query.awaitTermination()
    counts_df = (
        restarted_job.counts().orderBy("hour_start").drop("instance", "hour_start")
    )
    assert list(map(tuple, counts_df.collect())) == [(1, 1, 1, 0, 0), (1, 0, 0, 2, 2)]
    assert all(
        "rocksdbSstFileSize" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )


def test_labels_use_latest_call_despite_late_data_duplicates_and_crash(
    spark, tmp_path, monkeypatch
):
    def make_call(call_id, minute, response):
        return (
            call_id,
            1,
            datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minute),
            "The rally",
            response,
            None,
        )

    def make_streams(posts, calls):
        return write_and_stream(
            spark, tmp_path / "posts", "posts", posts
        ), write_and_stream(spark, tmp_path / "log", "stance_log", calls)

    def run_labeller(posts, calls):
        job = StreamingStanceLabeller(spark, str(tmp_path / "job"))
        job.start(*make_streams(posts, calls)).awaitTermination()
        return sorted(
            collect_multiset(job.labels().select("seq", "call_id")).elements()
        )

    initial_streams = make_streams([make_post(1, "a")], [make_call(7, 30, "Neutral")])
    crash_before_checkpoint_commit(
        StreamingStanceLabeller(spark, str(tmp_path / "job")),
        initial_streams,
        monkeypatch,
    )
    tables_read, original_read = [], TableStore.read
    monkeypatch.setattr(
        TableStore,
        "read",
        lambda *args, **kwargs: tables_read.append(args[1].name)
        or original_read(*args, **kwargs),
    )
    assert run_labeller(
        [make_post(2, "b")], [make_call(7, 30, "Neutral"), make_call(8, 10, "Pro-Iran")]
    ) == [(1, 7), (2, 7)]
    # The new post was labelled from streaming state; the only table read came from this test.
    assert tables_read == ["labels"]
    # Neither the duplicate call nor the older, late-arriving call caused the first post's label to be rewritten.
    assert spark.read.parquet(f"{tmp_path}/job/tables/labels").count() == 2
    assert StreamingStanceLabeller(spark, str(tmp_path / "job")).compact()
    assert run_labeller(
        [], [make_call(9, 40, "Anti-Iran"), make_call(10, 50, "no idea")]
    ) == [(1, 9), (2, 9)]


def test_replay_distributes_duplicate_rows_across_batches(spark, tmp_path):
    batch_sizes = []

    def start_query(stream_df):
        return start_foreach_batch(
            stream_df,
            str(tmp_path),
            lambda batch_df, _: batch_sizes.append(batch_df.count()),
            every=None,
        )

    replay(start_query, page_log=table(spark, "page_log", [make_page(1, 0, "a")] * 30))
    assert sum(batch_sizes) == 30 and len(batch_sizes) == 3 and all(batch_sizes)
