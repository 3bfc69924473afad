"""Arranges documents into ordered splits for writing, with columns `doc_id`, `text` and `stretch` (the split label).

A split is a contiguous run of rows that one task reads in final output order. Labels sort in split
order and start with a number that only a few splits share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.llm.batches import to_valid_utf8


def parse_split_number(label: Column) -> Column:
    return F.substring_index(label, " ", 1).cast("long")


def build_sorted_splits(
    docs: DataFrame, order_by: Sequence[Column], doc_id: str, text: str
) -> DataFrame:
    """Sort by `order_by`, id and text hash, with nulls last, and use each range partition as a split."""
    # The input partition id is the last sort key, so that even a large run of identical rows can be split.
    sort_keys = [
        *order_by,
        named(doc_id),
        F.xxhash64(named(text)),
        F.spark_partition_id(),
    ]
    sort_keys = {f"key_{index}": key for index, key in enumerate(sort_keys)}
    keyed = docs.select(named(doc_id), named(text), *sort_keys.values()).toDF(
        "doc_id", "text", *sort_keys
    )
    label = F.format_string("%019d", F.spark_partition_id()).alias("stretch")
    return keyed.orderBy(*map(F.asc_nulls_last, sort_keys)).select(
        "doc_id", to_valid_utf8("text").alias("text"), label
    )


def _with_file_positions(docs: DataFrame, doc_id: str, text: str) -> DataFrame | None:
    """Return the rows with their file split (`stretch`) and `row_index`, or None if they are not read from Parquet."""
    try:
        metadata = docs.metadataColumn("_metadata")
        part_number = F.zeroifnull(
            F.regexp_extract(metadata["file_name"], r"\d+", 0).try_cast("long")
        )
        label = F.format_string(
            "%019d %s %019d",
            part_number,
            metadata["file_path"],
            metadata["file_block_start"],
        )
        with_positions = docs.select(
            named(doc_id), to_valid_utf8(text), label, metadata["row_index"]
        )
    except AnalysisException:
        return None
    return with_positions.toDF("doc_id", "text", "stretch", "row_index")


def _is_file_order_preserved(with_positions: DataFrame) -> bool:
    """Check that each split is still read by a single task, in order and without gaps. Does not read the text column."""
    offsets = with_positions.select(
        "stretch", (F.monotonically_increasing_id() - F.col("row_index")).alias("shift")
    )
    splits = offsets.groupBy("stretch").agg(
        (F.min("shift") != F.max("shift")).alias("is_broken")
    )
    return splits.filter("is_broken").isEmpty()


def build_file_splits(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Return the rows in Parquet file order: by the first number in the file name, then by path.

    The input file splits are reused, which avoids a shuffle. Rows that were reordered or filtered after
    reading are sorted back into file order, and rows that do not come from Parquet files are sorted by id.
    """
    with_positions = _with_file_positions(docs, doc_id, text)
    if with_positions is None:
        return build_sorted_splits(docs, [], doc_id, text)
    if _is_file_order_preserved(with_positions):
        return with_positions.drop("row_index")
    return build_sorted_splits(
        with_positions, [F.col("stretch"), F.col("row_index")], "doc_id", "text"
    )


def group_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group a task's record batches into (split label, batches) pairs."""

    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        run_ends = pc.run_end_encode(batch["stretch"]).run_ends.to_pylist()
        return (batch[start:end] for start, end in pairwise([0, *run_ends]))

    return groupby(
        (chunk for batch in batches for chunk in slice_by_split(batch)),
        lambda chunk: chunk["stretch"][0].as_py(),
    )
