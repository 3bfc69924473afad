"""Tests for service calls: deduplication, failures, rate limiting and restarts. Backends, responses and keys are fake."""

from __future__ import annotations

import json
import os
import time
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from feedsift.functions.stance import DEFAULT_STANCE_PROMPT
from feedsift.operators.service import NO_PACING, Pacing, Service
from feedsift.operators.translation import translate_texts
from feedsift.plans.refine import Enrichment, RefineOptions, refine
from feedsift.plans.stance_labels import StanceLabels
from feedsift.sources.journal import Journal
from feedsift.sources.tables import TEXT_COLUMN
from tests.support import collect_multiset, collect_sorted, make_posts_df, table

NOON = datetime(2025, 3, 1, 12, tzinfo=UTC)


class RecordingBackend:
    """Fake backend that uppercases requests, fails on those containing 'bad', and logs calls to a file."""

    def __init__(self, base_dir):
        self.store = str(base_dir / "replies")
        self._log = base_dir / "calls.jsonl"
        self._log.touch()

    def service(self, breaks_after=None, dies_after=None, pacing=NO_PACING, **kwargs):
        log_path = self._log

        def connect(credential):
            if (
                breaks_after is not None
                and len(log_path.read_text().splitlines()) >= breaks_after
            ):
                raise OSError(f"refused {credential}")

            def send(request):
                if (
                    dies_after is not None
                    and len(log_path.read_text().splitlines()) >= dies_after
                ):
                    os._exit(1)
                with log_path.open("a") as log_file:
                    log_file.write(json.dumps([request, time.time()]) + "\n")
                if "bad" in request:
                    raise OSError(f"429 for key {credential}")
                return request.upper()

            return send

        return Service(connect, self.store, pacing=pacing, **kwargs)

    @property
    def calls(self):
        return [json.loads(line) for line in self._log.read_text().splitlines()]

    @property
    def sent(self):
        return sorted(request for request, _ in self.calls)


@pytest.fixture
def recorder(tmp_path):
    return RecordingBackend(tmp_path)


def make_requests_df(spark, texts):
    return table(spark, "request string", zip(texts))


def test_errors_are_isolated_per_request_and_credential_is_redacted(spark, recorder):
    service = recorder.service(credential="made-up-key")
    for _ in range(2):
        responses_df = service.ask(make_requests_df(spark, ["one", "bad", "one"]))
    assert set(collect_multiset(responses_df)) == {
        ("one", "ONE", None),
        ("bad", None, "429 for key [credential]"),
    }
    assert recorder.sent == ["bad", "one"]
    assert "made-up-key" not in repr(service)


def test_restart_sends_only_uncached_requests(spark, recorder):
    texts = [f"text {i:02}" for i in range(30)]
    with pytest.raises(PythonException) as exc_info:
        recorder.service(
            breaks_after=1, credential="made-up-key", workers=1, wave_size=10
        ).ask(make_requests_df(spark, texts))
    assert "made-up-key" not in str(exc_info.value)
    assert (
        0 < recorder.service().replies(spark).count() == len(recorder.sent) < len(texts)
    )
    assert recorder.service().ask(make_requests_df(spark, texts)).count() == len(texts)
    assert recorder.sent == texts


@pytest.mark.parametrize("workers", [1, None])
def test_worker_crash_mid_batch_loses_only_unsaved_responses(spark, recorder, workers):
    texts = [f"text {i:03}" for i in range(1000)]
    service = recorder.service(workers=workers)
    with pytest.raises(Exception, match="crashed"):
        recorder.service(dies_after=900, workers=workers).ask(
            make_requests_df(spark, texts)
        )
    assert service.ask(make_requests_df(spark, texts)).filter(
        "response = upper(request)"
    ).count() == len(texts)
    n_resent = len(recorder.sent) - len(texts)
    assert n_resent <= service.save_every * (
        workers or spark.sparkContext.defaultParallelism
    )


def test_retried_task_recovers_journal_from_previous_attempt(tmp_path):
    Journal(tmp_path.as_uri(), 3).save([{"request": "a\nb"}, {"request": "é"}])
    assert list(Journal(tmp_path.as_uri(), 3).saved()) == [
        {"request": "a\nb"},
        {"request": "é"},
    ]
    assert list(Journal(tmp_path.as_uri(), 4).saved()) == []
    with pytest.raises(FileNotFoundError, match="shared folder"):
        Journal((tmp_path / "on another machine").as_uri(), 3)


def test_rate_limit_pauses_all_workers(spark, recorder):
    texts = ["bad", *(f"text {i}" for i in range(80))]
    recorder.service(pacing=Pacing(0.02, 1.5), workers=2).ask(
        make_requests_df(spark, texts)
    )
    rate_limited_at = dict(recorder.calls)["bad"]
    assert recorder.sent == sorted(texts)
    # The other worker may already have had one request in flight.
    assert (
        sum(
            rate_limited_at < sent_at < rate_limited_at + 1.5
            for _, sent_at in recorder.calls
        )
        <= 1
    )


def test_delays_apply_after_successes_and_rate_limits(spark, recorder):
    assert Pacing() == Pacing(after_success=4.1, after_rate_limit=60)
    recorder.service(pacing=Pacing(0.05, 0.3)).ask(
        make_requests_df(spark, ["a", "bad", "b", "bad too", "c"])
    )
    assert len(recorder.calls) == 5
    for (request, sent_at), (_, next_sent_at) in pairwise(recorder.calls):
        assert next_sent_at - sent_at >= (0.3 if "bad" in request else 0.05)


def test_only_uncached_non_english_texts_are_translated(spark, recorder, lexicons):
    posts_df = make_posts_df(
        spark, ["the post", "und eins", "und eins", "und zwei", "und bad"]
    )
    log_df = table(spark, "translation_log", [(1, NOON, "und zwei", "and two", None)])

    def run_translation():
        return set(
            collect_multiset(
                translate_texts(
                    posts_df, TEXT_COLUMN, lexicons.detector, recorder.service(), log_df
                )
            )
        )

    unchanged = {
        ("und zwei", 1, "and two", "memory"),
        ("und bad", 1, "und bad", "failed"),
    }
    assert run_translation() == {("und eins", 2, "UND EINS", "backend"), *unchanged}
    assert run_translation() == {("und eins", 2, "UND EINS", "memory"), *unchanged}
    assert recorder.sent == ["und bad", "und bad", "und eins"]


def test_refine_calls_services_for_unlogged_texts_without_dropping_rows(
    spark, recorder, lexicons
):
    log_df = table(spark, "stance_log", [(1, 1, NOON, "the post", "Neutral", None)])
    enrichment = Enrichment(
        translator=recorder.service(),
        stance_log=log_df,
        stance_model=recorder.service(),
    )
    options = RefineOptions(language_mode="translate", limit=3, label_stance=True)
    refined_df = refine(
        make_posts_df(spark, ["the post", "und eins", "und bad", "und vier"]),
        options,
        lexicons,
        enrichment,
    )
    assert collect_sorted(refined_df, TEXT_COLUMN) == [
        "the post",
        "UND EINS",
        "und bad",
    ]
    assert collect_sorted(refined_df, "stance_category") == [
        "Neutral",
        "Pro-Iran",
        "Retry_Needed",
    ]
    prompts = [
        DEFAULT_STANCE_PROMPT.instruction + text for text in ("UND EINS", "und bad")
    ]
    assert recorder.sent == [*prompts, "und bad", "und eins"]


def test_retry_updates_pending_posts_idempotently(spark, tmp_path):
    outcomes = [
        ("a", None, "429"),
        ("b", "Neutral", None),
        ("a", None, "429"),
        ("b", "Pro-Iran", None),
        ("a", "Anti-Iran", None),
    ]
    calls = [
        (i, 1, NOON + timedelta(minutes=i), *outcome)
        for i, outcome in enumerate(outcomes)
    ]
    labels = StanceLabels(spark, str(tmp_path))
    labels.label(
        "posts", make_posts_df(spark, ["a", "b"]), table(spark, "stance_log", calls[:2])
    )
    assert [
        labels.retry(table(spark, "stance_log", calls[:n_calls]))
        for n_calls in (3, 5, 5)
    ] == [True, True, False]
    assert sorted(collect_multiset(labels.labels()).elements()) == [
        (0, "Retry_Needed", "Anti-Iran", 3),
        (1, "Neutral", "Neutral", 1),
    ]
