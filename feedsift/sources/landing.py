"""Write a table of file contents to a landing directory, one file per row."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.sources.files import Folder
from feedsift.sources.listing import tasks_can_open
from feedsift.sources.shipping import ship_library

_IDS_PER_FOLDER = 1000


def _place(file_id: int) -> tuple[str, str]:
    """Return the directory and file name for `file_id`. Paths sort in ID order, including negative IDs."""
    dir_index, offset = divmod(file_id + 10**19, _IDS_PER_FOLDER)
    return f"{dir_index:017d}", f"{offset:03d}.file_id={file_id}.csv"


def _write_files_atomically(
    uri: str, drafts_uri: str, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file atomically to a path derived from its ID, so task retries are idempotent."""
    (fs, root), (_, staging_dir) = FileSystem.from_uri(uri), FileSystem.from_uri(
        drafts_uri
    )
    temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
    last_dir_name = None
    for batch in files:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            dir_name, file_name = _place(file_id)
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            if dir_name != last_dir_name:
                fs.create_dir(f"{root}/{dir_name}")
                last_dir_name = dir_name
            fs.move(temp_path, f"{root}/{dir_name}/{file_name}")
        yield batch.select(["file_id"])


def _land_with_arrow(files: DataFrame, root: Folder) -> None:
    spark = files.sparkSession
    ship_library(spark)
    with root.temporary_child("_drafts") as staging_dir:
        written_df = files.mapInArrow(
            partial(
                _write_files_atomically, root.uri(), Folder(spark, staging_dir).uri()
            ),
            "file_id bigint",
        )
        written_df.write.format("noop").mode("append").save()


def _land_with_partitioned_write(files: DataFrame, path: str) -> None:
    padded_df = files.withColumn("file_id", F.format_string("%019d", "file_id"))
    # Spark ends every text file with a line separator. Only CRLF never changes the parsed records.
    padded_df.write.partitionBy("file_id").text(path, lineSep="\r\n")


def land_files(post_files: DataFrame, path: str) -> None:
    """Write each `content` as a UTF-8 file under the new directory `path`, named to sort by its unique `file_id`.

    Tasks write the exact bytes through PyArrow, without a shuffle, with 1,000 consecutive IDs per
    subdirectory. Null content produces an empty file. On file systems that only Hadoop supports, each
    file gets its own directory and an extra line terminator, and only non-negative IDs sort in order.
    """
    root = Folder(post_files.sparkSession, path)
    if root.exists():
        raise FileExistsError(path)
    files_df = post_files.select(
        F.col("file_id").cast("long"), F.coalesce("content", F.lit("")).alias("content")
    )
    if tasks_can_open(root.uri()):
        _land_with_arrow(files_df, root)
    else:
        _land_with_partitioned_write(files_df, path)


def parse_landed_file_id(path: Column) -> Column:
    """Extract the `file_id` from the path of a landed file."""
    return F.regexp_extract(path, r".*[/.]file_id=(-?\d+)", 1).cast("long")
