"""Write lossless CSV exports that other tools can read, and read them back.

An output directory holds versioned exports: `export-000001` and so on. The current export is the
highest-numbered one with a `_SUCCESS` marker. A rerun therefore replaces the output atomically, a
failed rerun leaves it unchanged, and nothing is ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.columns import named, quoted, floor_div
from feedsift.operators.joins import lookup_join
from feedsift.operators.ordering import with_running_aggregates
from feedsift.settings import BLOCK_ROWS
from feedsift.sources.files import Folder
from feedsift.sources.scratch import ROW_ID, materialize_with_ids

# By default Spark escapes quotes with backslashes, trims values, and drops a NUL next to a quote.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_RECORDS_PER_FILE = 100_000

_EXPORT_NAME_PATTERN = re.compile(r"export-(\d{6,})")
_NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


def _format_export_name(number: int) -> str:
    return f"export-{number:06d}"


def _list_export_numbers(folder: Folder) -> list[int]:
    """Return the numbers of all exports, including incomplete ones, newest first.

    Raises ValueError if the directory contains anything else, since readers would silently ignore it.
    """
    matches = [
        _EXPORT_NAME_PATTERN.fullmatch(name)
        for name in folder.names()
        if not name.startswith(".")
    ]
    if folder.is_file() or not all(matches):
        raise ValueError(
            f"{folder.uri()} holds something other than an earlier output; choose another folder."
        )
    return sorted((int(match[1]) for match in matches), reverse=True)


def find_latest_export(spark: SparkSession, path: str) -> str | None:
    """Return the directory of the latest completed export under `path`, or None if there is none."""
    folder = Folder(spark, path)
    if not any(map(_EXPORT_NAME_PATTERN.fullmatch, folder.names("export-*"))):
        return None
    export_names = map(_format_export_name, _list_export_numbers(folder))
    return next(
        (f"{path}/{name}" for name in export_names if folder.has(f"{name}/_SUCCESS")),
        None,
    )


def write_csv(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    skip_if_empty: bool = False,
    reports: Mapping[str, DataFrame] | None = None,
) -> str | None:
    """Write `columns` as a new export under `path`, superseding the current one.

    Files are UTF-8 CSV, each with a header. When read in file name order, rows are sorted by
    `order_by`, or keep their input order if it is empty. An empty `df` produces one header-only file,
    or no output if `skip_if_empty` is set. Each entry in `reports` is written under its name as JSON
    Lines, next to the CSV files, before the export is marked complete.

    Sorting samples its input, so materialize `df` first if it is expensive to compute. Returns the
    export directory, or None if the write was skipped.
    """
    existing_numbers = _list_export_numbers(Folder(df.sparkSession, path))
    if skip_if_empty and df.isEmpty():
        return None
    export_dir = f"{path}/{_format_export_name(max(existing_numbers, default=0) + 1)}"
    ordered_df = (df.orderBy(*map(named, order_by)) if order_by else df).selectExpr(
        *map(quoted, columns)
    )
    ordered_df.write.options(
        **_LOSSLESS_CSV_OPTIONS,
        **_NO_SUCCESS_MARKER_OPTIONS,
        maxRecordsPerFile=_RECORDS_PER_FILE,
    ).csv(export_dir)
    for name, report_df in (reports or {}).items():
        report_df.write.json(f"{export_dir}/{name}")
    Folder(df.sparkSession, export_dir).publish_text("_SUCCESS", "")
    return export_dir


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest export that `write_csv` completed under `path`. Empty strings are read as null."""
    export_dir = find_latest_export(spark, path)
    if export_dir is None:
        raise FileNotFoundError(f"{path} holds no finished export.")
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_CSV_OPTIONS)
        .csv(export_dir, multiLine=True, mode="FAILFAST")
    )


def read_numbered_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like `read_export`, but prepend `row_no`, a 1-based row number across all files."""
    records_df = read_export(spark, path, schema)
    indexed_df = materialize_with_ids(
        records_df.select("*", F.col("_metadata.file_name").alias("_file"))
    )
    file_stats_df = indexed_df.groupBy("_file").agg(
        F.min(ROW_ID).alias("first_id"), F.count("*").alias("n_records")
    )
    part_number = F.regexp_extract("_file", r"\d+", 0).cast("long")
    sort_key = F.struct(part_number, "_file")
    block_id = floor_div(part_number, BLOCK_ROWS.of(spark))
    offsets_df = with_running_aggregates(
        file_stats_df, [], sort_key, block_id, sums={"n_before": F.col("n_records")}
    ).select("_file", (F.col("n_before") - F.col("first_id") + 1).alias("_shift"))
    row_no = (F.col(ROW_ID) + F.col("_shift")).alias("row_no")
    return lookup_join(indexed_df, offsets_df, "_file").select(
        row_no, *map(named, records_df.columns)
    )
