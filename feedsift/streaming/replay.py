"""Replay stored tables through an incremental or streaming job in batches, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedsift.sources.scratch import ROW_ID, materialize_with_ids, new_scratch_path
from feedsift.streaming.files import read_file_stream


def split_by_key(df: DataFrame, n_splits: int, *key_cols: str) -> list[DataFrame]:
    """Hash-partition `df` on `key_cols` into `n_splits` DataFrames. Each row is in exactly one."""
    split_id = F.pmod(F.xxhash64(*key_cols), F.lit(n_splits))
    return [df.filter(split_id == i) for i in range(n_splits)]


def replay(
    start: Callable[..., StreamingQuery], n_batches: int = 3, **tables: DataFrame
) -> None:
    """Write `tables` as files in `n_batches` batches, running a streaming job to completion after each.

    `start` receives one stream per table, in the order given. Each run resumes from the previous
    run's checkpoint. Rows are split by row ID rather than by content, so they arrive in no
    particular order and duplicates usually land in different batches.
    """
    spark = next(iter(tables.values())).sparkSession
    landing_dir = new_scratch_path(spark, "inbox")
    splits = {
        name: split_by_key(materialize_with_ids(df), n_batches, ROW_ID)
        for name, df in tables.items()
    }
    for batch_index in range(n_batches):
        for name in tables:
            splits[name][batch_index].drop(ROW_ID).write.parquet(
                f"{landing_dir}/{name}", mode="append"
            )
        start(
            *(read_file_stream(spark, f"{landing_dir}/{name}", name) for name in tables)
        ).awaitTermination()
