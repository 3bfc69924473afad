"""Deduplicated, cached requests to a remote service, such as a translator or a language model."""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.stance import RATE_LIMIT_MARKER
from feedsift.operators.ordering import get_latest_records
from feedsift.sources.files import Folder
from feedsift.sources.journal import Journal
from feedsift.sources.scratch import (
    materialize_with_count,
    new_scratch_path,
    write_and_read,
)
from feedsift.sources.shipping import ship_library
from feedsift.sources.store import TableStore, TableSpec

_REPLY_SCHEMA = "request string, response string, error string"
_REPLIES_TABLE = TableSpec(
    "replies",
    f"{_REPLY_SCHEMA}, wave bigint",
    lambda df: get_latest_records(df, ["request"], ["wave"]),
)

_UNPACED_CALLS_PER_WORKER = 5000
_PACED_WAVE_SECONDS = 120
_FLUSH_INTERVAL_SECONDS = 1.0


@dataclass(frozen=True)
class Pacing:
    """Job-wide throttling delays in seconds. The defaults stay within 15 requests per minute."""

    after_success: float = 4.1
    after_rate_limit: float = 60.0


DEFAULT_PACING = Pacing()
NO_PACING = Pacing(0.0, 0.0)


@dataclass(frozen=True)
class Service:
    """Client for a user-supplied backend that caches its replies in the `store` directory.

    `connect(credential)` runs once per task and returns a function that sends a request and returns
    the response, raising on failure. The credential is masked in responses and error messages.

    `workers` tasks run concurrently, each multiplying its delay by the worker count so that the job
    as a whole respects `pacing`. The default is one worker for a throttled service and one per core
    otherwise. When any worker hits a rate limit, all workers back off before their next call.

    Each worker flushes its replies to a journal every `save_every` replies, or after each reply if
    they are at least a second apart. An interrupted job or a lost executor therefore repeats at most
    `save_every` calls per worker. Requests are sent in waves (batches) of about `wave_size`, and the
    journaled replies are committed to the stored table after each wave.
    """

    connect: Callable[[str | None], Callable[[str], str | None]]
    store: str
    credential: str | None = field(default=None, repr=False)
    pacing: Pacing = DEFAULT_PACING
    workers: int | None = None
    wave_size: int | None = None
    save_every: int = 8

    def replies(self, spark: SparkSession) -> DataFrame:
        """Return the latest stored `response` or `error` for every `request` sent so far."""
        return self._recovered(spark).read(_REPLIES_TABLE).drop("wave")

    def ask(self, requests: DataFrame, resend_failed: bool = False) -> DataFrame:
        """Send each distinct `request` that has no stored reply, and return all `replies`."""
        spark = requests.sparkSession
        store = self._recovered(spark)
        completed = store.read(_REPLIES_TABLE)
        if resend_failed:
            completed = completed.where(F.col("response").isNotNull())
        pending, num_pending = materialize_with_count(
            requests.select("request")
            .distinct()
            .join(completed, "request", "left_anti")
        )

        delay = self.pacing.after_success
        num_workers = self.workers or (
            1 if delay else spark.sparkContext.defaultParallelism
        )
        default_wave_size = (
            max(num_workers, int(_PACED_WAVE_SECONDS / delay))
            if delay
            else num_workers * _UNPACED_CALLS_PER_WORKER
        )
        ship_library(spark)
        for wave in _split_into_waves(
            pending, math.ceil(num_pending / (self.wave_size or default_wave_size))
        ):
            with Folder(spark, self._journal_path(store)).temporary_child(
                "wave", keep_on_failure=True
            ) as journal_dir:
                send_partition = partial(
                    self._call_all, Folder(spark, journal_dir).uri(), num_workers
                )
                _commit(
                    store,
                    wave.repartition(num_workers, "request").mapInPandas(
                        send_partition, _REPLY_SCHEMA
                    ),
                )
        return store.read(_REPLIES_TABLE).drop("wave")

    def compact(self, spark: SparkSession) -> list[str]:
        """Compact the stored waves. Call this between runs; see `TableStore.compact`."""
        return self._recovered(spark).compact(_REPLIES_TABLE)

    def _journal_path(self, store: TableStore) -> str:
        return f"{self.store}/journal/{store.n_loads}"

    def _recovered(self, spark: SparkSession) -> TableStore:
        """Open the store and commit any replies left in the journal by an interrupted wave."""
        store = TableStore(spark, self.store)
        if Folder(spark, self._journal_path(store)).exists():
            journaled_replies = spark.read.schema(_REPLY_SCHEMA).json(
                self._journal_path(store), recursiveFileLookup=True
            )
            _commit(store, journaled_replies.dropDuplicates(["request"]))
        return store

    def _masked(self, value: object) -> str:
        return (
            str(value).replace(self.credential, "[credential]")
            if self.credential
            else str(value)
        )

    def _reply(
        self, send: Callable[[str], str | None], request: str
    ) -> dict[str, str | None]:
        try:
            response = send(request)
        except Exception as exc:
            return {"request": request, "response": None, "error": self._masked(exc)}
        return {
            "request": request,
            "response": None if response is None else self._masked(response),
            "error": None,
        }

    def _call_all(
        self, journal_uri: str, num_workers: int, batches: Iterator[pd.DataFrame]
    ) -> Iterator[pd.DataFrame]:
        """Send the requests in one partition of a wave, skipping those already in the journal."""
        journal = Journal(journal_uri, TaskContext.get().partitionId())
        replies = {reply["request"]: reply for reply in journal.saved()}
        buffer = []
        last_flush_at = time.monotonic()
        try:
            send = self.connect(self.credential)
        except Exception as exc:
            raise ConnectionError(
                f"Could not connect to the service: {self._masked(exc)}"
            ) from None
        for request in (
            request
            for batch in batches
            for request in batch["request"]
            if request not in replies
        ):
            self._back_off(journal)
            reply = replies[request] = self._reply(send, request)
            if (
                RATE_LIMIT_MARKER in (reply["error"] or "")
                and self.pacing.after_rate_limit
            ):
                journal.ask_for_pause()
            delay = (
                num_workers * self.pacing.after_success if reply["error"] is None else 0
            )
            buffer.append(reply)
            if (
                len(buffer) >= self.save_every
                or time.monotonic() + delay - last_flush_at >= _FLUSH_INTERVAL_SECONDS
            ):
                journal.save(buffer)
                buffer, last_flush_at = [], time.monotonic()
            time.sleep(delay)
        if buffer:
            journal.save(buffer)
        self._back_off(journal)
        yield pd.DataFrame(
            replies.values(), columns=["request", "response", "error"], dtype=object
        )

    def _back_off(self, journal: Journal) -> None:
        while self.pacing.after_rate_limit and journal.is_pause_due():
            time.sleep(self.pacing.after_rate_limit)


def _commit(store: TableStore, replies: DataFrame) -> None:
    store.commit(
        f"wave-{uuid.uuid4().hex}",
        {_REPLIES_TABLE: replies.withColumn("wave", F.lit(store.n_loads))}.copy,
    )


def _split_into_waves(pending: DataFrame, num_waves: int) -> Iterator[DataFrame]:
    if num_waves <= 1:
        yield from [pending] * num_waves
        return
    # Sort by wave so that Parquet statistics let each read skip the rows of other waves.
    bucketed = pending.withColumn(
        "wave", F.pmod(F.xxhash64("request"), F.lit(num_waves))
    ).orderBy("wave")
    staged = write_and_read(
        bucketed, new_scratch_path(pending.sparkSession, "requests")
    )
    for wave_id in range(num_waves):
        yield staged.where(F.col("wave") == wave_id).drop("wave")
