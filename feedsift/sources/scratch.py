"""Intermediate results, kept in the cluster's shared folder so that they outlive any executor."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from feedsift.settings import configured
from feedsift.sources.files import Folder

ROW_ID = "_row"

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        scratch_dir = tempfile.mkdtemp(prefix="feedsift-")
    scratch_dir = scratch_dir.rstrip("/")
    if (
        not checkpoint_dir
        or f"{urlparse(scratch_dir).path}/" not in f"{checkpoint_dir}/"
    ):
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` so that it is computed only once. Use for expensive results that are reused."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialize `df` and compute aggregate `metrics` in the same pass. Null metrics are returned as 0."""
    observation = Observation()
    metric_columns = {
        f"measure_{i}": F.zeroifnull(metric) for i, metric in enumerate(metrics)
    }
    materialized_df = materialize(
        df.observe(
            observation,
            *(column.alias(name) for name, column in metric_columns.items()),
        )
    )
    metric_values = observation.get
    return materialized_df, *(metric_values[name] for name in metric_columns)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    return materialize_with_metrics(df, F.count("*"))


def materialize_with_ids(df: DataFrame) -> DataFrame:
    """Materialize `df` with a unique `ROW_ID`. Checkpointing keeps the IDs stable across task retries."""
    return materialize(df.withColumn(ROW_ID, F.monotonically_increasing_id()))


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table at `path` and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """A directory for the intermediate Parquet tables of a long-running job.

    Unlike a checkpoint, a table is compressed, supports column pruning, and gives downstream plans
    accurate size statistics. A step's shuffle files are released as soon as its table is written.
    """

    def __init__(self, path: str) -> None:
        self._path = path

    def store(self, df: DataFrame) -> DataFrame:
        with configured(df.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
            return write_and_read(df, f"{self._path}/{uuid.uuid4().hex}")


@contextmanager
def temporary_workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """A new workspace in the shared folder, whose tables are removed when the block ends."""
    with Folder(spark, get_scratch_dir(spark)).temporary_child(purpose) as path:
        yield Workspace(path)


def persist_to_scratch(df: DataFrame, purpose: str) -> DataFrame:
    """`rows` as a table in the shared folder that stays; see `Workspace`."""
    return Workspace(new_scratch_path(df.sparkSession, purpose)).store(df)
