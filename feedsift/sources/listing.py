"""List a directory tree recursively as a distributed Spark job."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators.ordering import force_repartition
from feedsift.sources.files import Folder
from feedsift.sources.scratch import materialize, materialize_with_metrics
from feedsift.sources.shipping import ship_library

_ENTRY_SCHEMA = pa.schema([("name", pa.string()), ("is_folder", pa.bool_())])
_NAMES_PER_BATCH = 50_000


def _entries(uri: str, folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    entries = (
        {
            "name": f"{folder}/{entry.base_name}",
            "is_folder": entry.type == FileType.Directory,
        }
        for batch in folders
        for folder in batch["name"].to_pylist()
        for entry in fs.get_file_info(FileSelector(root + folder))
    )
    for entry_batch in batched(entries, _NAMES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(entry_batch, _ENTRY_SCHEMA)


def tasks_can_open(uri: str) -> bool:
    """Return whether PyArrow has a file system for this URI."""
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _walk_on_executors(folders: DataFrame, uri: str) -> Iterator[DataFrame]:
    ship_library(folders.sparkSession)
    n_folders = 1
    while n_folders:
        listing_df = folders.mapInArrow(
            partial(_entries, uri), "name string, is_folder boolean"
        )
        entries_df, n_folders = materialize_with_metrics(
            listing_df, F.count_if("is_folder")
        )
        folders = force_repartition(entries_df.filter("is_folder"))
        yield entries_df.filter("NOT is_folder").select("name")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List every file at or under `path`, including empty and hidden files. `name` omits the `path` prefix.

    The tree is traversed breadth-first, and each level's directories are distributed across tasks that
    list them through PyArrow. File systems that only Hadoop supports are listed in batches on the driver.
    """
    root = Folder(spark, path)
    seed_df = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    if not root.exists() or root.is_file():
        return seed_df.limit(int(root.exists()))
    if tasks_can_open(root.uri()):
        listing_dfs = _walk_on_executors(seed_df, root.uri())
    else:
        batches = batched(root.file_names(), _NAMES_PER_BATCH)
        listing_dfs = (
            materialize(spark.createDataFrame(pa.table({"name": batch})))
            for batch in batches
        )
    return reduce(DataFrame.union, listing_dfs, seed_df.limit(0))
