"""Read directories of CSV files, using each file's own header and preserving record order.

Each file is accepted or rejected as a whole.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import let, quoted
from feedsift.functions.csv_text import (
    count_cells,
    ends_in_quotes,
    split_cells,
    split_records,
    strip_bom,
)
from feedsift.settings import SEGMENT_BYTES, WHOLE_FILE_BYTES
from feedsift.sources.csv_chunks import (
    COMPRESSED_FILE_PATTERN,
    split_on_record_boundaries,
)
from feedsift.sources.csv_types import HEADER_NAME_KEY, infer_types
from feedsift.sources.files import Folder
from feedsift.sources.listing import list_files
from feedsift.sources.scratch import Workspace, materialize
from feedsift.sources.tables import TEXT_COLUMN

STATUS_ACCEPTED = "ok"
CELLS_COLUMN = "_cells"

_STATUS_EMPTY = "empty"
_STATUS_HIDDEN = "hidden"

# File and directory names that Spark's readers ignore.
_HIDDEN_PATH_PATTERN = r"/(?:\.|_[^/=]*+(?!=))|\._COPYING_(?:/|\z)"
# Success markers, checksums and sidecar reports stored with an export's CSV files.
_METADATA_PATH_PATTERN = r"/_SUCCESS\z|\.crc\z|/_(feeds|rejected|refined)(/[^/]*)?\z"

# The text reader skips any segment between separators that exceeds this length.
_MAX_LINE_LENGTH_KEY = "mapreduce.input.linerecordreader.line.maxlength"


def _with_parsed_records(df: DataFrame, text: Column) -> DataFrame:
    """Split `text` into `records` and add the columns used for validation: `header`, `widest` and `is_open`."""
    records = F.col("records")
    return df.withColumn(
        "records", split_records(F.coalesce(text, F.lit("")))
    ).withColumns(
        {
            "header": split_cells(F.get(records, 0)),
            "widest": F.array_max(F.transform(records, count_cells)),
            "is_open": ends_in_quotes(F.try_element_at(records, F.lit(-1))),
        }
    )


def _validation_status(text_column: str) -> Column:
    return (
        F.when(F.col("header").isNull(), _STATUS_EMPTY)
        .when(F.col("is_open"), "open_quote")
        .when(~F.array_contains("header", text_column), "no_text_column")
        .when(F.col("widest") > F.array_size("header"), "too_many_cells")
        .otherwise(STATUS_ACCEPTED)
    )


def validate_contents(
    files_df: DataFrame, content_column: str, text_column: str = TEXT_COLUMN
) -> DataFrame:
    """Parse and validate a column of whole CSV files, adding `verdict`, `header`, `records` and `n_records`.

    `verdict` is 'empty', 'open_quote', 'no_text_column', 'too_many_cells' or 'ok'. `records` excludes
    the header. Both `records` and `n_records` are null unless the file is 'ok'.
    """
    parsed_df = _with_parsed_records(
        files_df, strip_bom(F.col(content_column))
    ).withColumn("verdict", _validation_status(text_column))
    data_records = F.when(
        F.col("verdict") == STATUS_ACCEPTED,
        F.slice("records", 2, F.array_size("records")),
    )
    return parsed_df.withColumns(
        {"records": data_records, "n_records": F.array_size(data_records).cast("long")}
    ).drop("widest", "is_open")


def _validate_pieces(chunks_df: DataFrame, text_column: str) -> DataFrame:
    """Like `validate_contents`, for files split into chunks. `n_before` counts the records in preceding chunks."""
    parsed_df = materialize(_with_parsed_records(chunks_df, F.col("text")).drop("text"))
    file_window = Window.partitionBy("path")
    preceding_window = file_window.orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1
    )
    summary_df = (
        parsed_df.select(
            "path",
            "piece",
            "header",
            "widest",
            "is_open",
            F.array_size("records").alias("size"),
        )
        .select(
            "path",
            "piece",
            F.min_by("header", F.when(F.col("size") > 0, F.col("piece")))
            .over(file_window)
            .alias("header"),
            F.max("widest").over(file_window).alias("widest"),
            F.bool_or("is_open").over(file_window).alias("is_open"),
            F.zeroifnull(F.sum("size").over(preceding_window)).alias("seen"),
        )
        .withColumn("verdict", _validation_status(text_column))
    )
    data_records = F.slice(
        "records", F.when(F.col("seen") == 0, 2).otherwise(1), F.array_size("records")
    )
    return (
        parsed_df.select("path", "piece", "records")
        .join(summary_df, ["path", "piece"])
        .withColumn(
            "records", F.when(F.col("verdict") == STATUS_ACCEPTED, data_records)
        )
        .withColumn("n_before", F.greatest(F.col("seen") - 1, F.lit(0)))
    )


def _deduplicate_header_names(header: Column) -> Column:
    """Suffix duplicate header names with '.1', '.2' and so on, and rename empty ones to 'Unnamed: <index>'.

    Sorting makes duplicates adjacent, which keeps this fast even for very wide headers.
    """

    def occurrence_indexes(cells: Column) -> Column:
        def enumerate_runs(run_starts: Column) -> Column:
            def run_offsets(start: Column, i: Column) -> Column:
                return F.sequence(
                    F.lit(0),
                    F.coalesce(F.get(run_starts, i + 1), F.size(cells)) - start - 1,
                )

            return F.flatten(F.transform(run_starts, run_offsets))

        first_indexes = F.transform(
            cells,
            lambda cell, i: F.when(
                ~cell["name"].eqNullSafe(F.get(cells, i - 1)["name"]), i
            ),
        )
        return let(F.array_compact(first_indexes), enumerate_runs)

    def make_unique(cell: Column, occurrence: Column) -> Column:
        suffixed = F.concat_ws(".", cell["name"], F.when(occurrence > 0, occurrence))
        name = F.when(
            cell["name"] == "", F.concat(F.lit("Unnamed: "), cell["at"])
        ).otherwise(suffixed)
        return F.struct(cell["at"].alias("at"), name.alias("name"))

    sorted_cells = F.sort_array(
        F.transform(header, lambda name, i: F.struct(name.alias("name"), i.alias("at")))
    )
    return let(
        sorted_cells,
        lambda cells: F.sort_array(
            F.zip_with(cells, occurrence_indexes(cells), make_unique)
        )["name"],
    )


def _build_column_aliases(names: Sequence[str], reserved_name: str) -> dict[str, str]:
    """Map header names to column aliases. Spark is case-insensitive, so names differing only in case get a '_' suffix."""
    aliases: dict[str, str] = {}
    used_aliases = {"_path", "_row_no"}
    for name in sorted(
        names, key=lambda name: (name != reserved_name, name != name.lower())
    ):
        alias = name or "Unnamed"
        while alias.lower() in used_aliases:
            alias += "_"
        used_aliases.add(alias.lower())
        aliases[name] = alias
    return {name: aliases[name] for name in names}


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _encode_path(name: Column) -> Column:
    return F.replace(
        F.replace(F.url_encode(name), F.lit("+"), F.lit("%20")),
        F.lit("%2F"),
        F.lit("/"),
    )


class CsvFolder:
    """Reader for the CSV files at or under a path. A file is accepted only if it has `text_column`.

    Files up to `WHOLE_FILE_BYTES` are parsed by the task that reads them, without a shuffle. Larger
    files, and compressed files of any size, are read line by line and split into chunks first.

    Each result rereads the files. When computing several results, pass a `workspace` so that the files
    are parsed once and stored as a table there.

    Duplicate header names get the suffix '.1', '.2' and so on, and empty ones are named by position.
    With `exact_names`, names are left unchanged and the first occurrence of a duplicate is used.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        text_column: str = TEXT_COLUMN,
        workspace: Workspace | None = None,
        exact_names: bool = False,
    ) -> None:
        self._spark = spark
        self._path = path
        self._text_column = text_column
        self._work = workspace
        self._exact_names = exact_names
        self._whole_files = self._read("binaryFile", F.col("content").cast("string"))

    def _read(self, file_format: str, text: Column, **options: str) -> DataFrame:
        return self._spark.read.load(
            self._path, file_format, recursiveFileLookup=True, **options
        ).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_size").alias("file_size"),
            F.col("_metadata.file_block_start").alias("split_start"),
            text.alias("text"),
        )

    def _compressed_stretches(self, separator: str) -> DataFrame:
        """Split compressed files on `separator` into `text` segments, keeping those shorter than `SEGMENT_BYTES`."""
        limit_options = {_MAX_LINE_LENGTH_KEY: str(SEGMENT_BYTES.of(self._spark))}
        return self._read(
            "text", F.col("value"), lineSep=separator, **limit_options
        ).filter(F.col("path").rlike(COMPRESSED_FILE_PATTERN))

    @cached_property
    def _pieces(self) -> DataFrame:
        header_names = (
            F.col("header")
            if self._exact_names
            else _deduplicate_header_names(F.col("header"))
        )
        header = F.when(F.col("verdict") == STATUS_ACCEPTED, header_names).alias(
            "header"
        )
        columns = [
            "path",
            "verdict",
            header,
            "records",
            F.array_size("records").alias("size"),
            "n_before",
        ]
        needs_chunking = (
            F.col("file_size") > WHOLE_FILE_BYTES.of(self._spark)
        ) | F.col("path").rlike(COMPRESSED_FILE_PATTERN)
        small_files_df = validate_contents(
            self._whole_files.filter(~needs_chunking), "text", self._text_column
        )
        chunks_df = small_files_df.withColumn("n_before", F.lit(0).cast("long")).select(
            columns
        )
        # This filter only needs the file listing, so no content is read.
        if not self._whole_files.filter(needs_chunking).select("path").isEmpty():
            lines_df = self._read("text", F.col("value"), lineSep="\n").filter(
                needs_chunking
            )
            split_files_df = split_on_record_boundaries(
                lines_df, self._compressed_stretches
            )
            chunks_df = chunks_df.unionByName(
                _validate_pieces(split_files_df, self._text_column).select(columns)
            )
        return self._work.store(chunks_df) if self._work else chunks_df

    def report(self) -> DataFrame:
        """Return the `path`, `verdict` and `n_records` of every file.

        Spark skips files and directories whose names start with '_' or '.'; their verdict is 'hidden'.
        """
        validated_df = self._pieces.groupBy("path", "verdict").agg(
            F.sum("size").alias("n_records")
        )
        root_uri = F.lit(
            Folder(self._spark, self._path).uri().replace(":///", ":/", 1).rstrip("/")
        )
        listing_df = list_files(self._spark, self._path)
        relative_path = F.col("name")
        joined_df = listing_df.join(
            validated_df,
            F.concat(_decode_uri(root_uri), relative_path)
            == _decode_uri(F.col("path")),
            "full",
        )
        unread_status = F.when(
            relative_path.rlike(_HIDDEN_PATH_PATTERN), _STATUS_HIDDEN
        ).otherwise(_STATUS_EMPTY)
        return joined_df.filter(
            F.col("verdict").isNotNull() | ~relative_path.rlike(_METADATA_PATH_PATTERN)
        ).select(
            F.coalesce("path", F.concat(root_uri, _encode_path(relative_path))).alias(
                "path"
            ),
            F.coalesce("verdict", unread_status).alias("verdict"),
            "n_records",
        )

    def rejected(self) -> DataFrame:
        """Return the `path` and `verdict` of every rejected file."""
        return (
            self.report()
            .filter(F.col("verdict") != STATUS_ACCEPTED)
            .select("path", "verdict")
        )

    def column_names(self) -> list[str]:
        """Return the header names of the accepted files, in order of first appearance.

        Header-only files are considered only if no file has any records.
        """
        for size_filter in (F.col("size") > 0, F.col("size") == 0):
            name_rows = (
                self._pieces.filter(size_filter)
                .select("path", F.posexplode("header").alias("at", "name"))
                .groupBy("name")
                .agg(F.min(F.struct("path", "at")).alias("first_seen"))
                .collect()
            )
            if name_rows:
                return [
                    row["name"]
                    for row in sorted(name_rows, key=lambda row: row["first_seen"])
                ]
        return [self._text_column]

    def packed_records(
        self, columns: Sequence[str] | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Return `records` with its data columns packed into the `CELLS_COLUMN` array, and their aliases.

        Packing keeps the query plan small regardless of how many columns the files have.
        """
        aliases = _build_column_aliases(
            self.column_names() if columns is None else columns, self._text_column
        )
        requested_names = F.from_json(F.lit(json.dumps(list(aliases))), "array<string>")
        positions = let(
            F.col("header"),
            lambda header: F.transform(
                requested_names, lambda name: F.array_position(header, name) - 1
            ),
        )
        records_df = (
            self._pieces.select(
                "path",
                "n_before",
                "records",
                positions.cast("array<int>").alias("places"),
            )
            .select(
                "path",
                "n_before",
                "places",
                F.posexplode_outer("records").alias("at", "record"),
            )
            .filter(F.col("at").isNotNull())
        )

        def align_cells(cells: Column) -> Column:
            return F.transform(
                "places", lambda pos: F.when(F.get(cells, pos) != "", F.get(cells, pos))
            )

        row_no = F.col("n_before") + F.col("at") + 1
        cells = let(split_cells(F.col("record")), align_cells)
        return records_df.select("path", row_no, cells).toDF(
            "_path", "_row_no", CELLS_COLUMN
        ), list(aliases.values())

    def records(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the records of the accepted files, with `columns` (default: all) as strings.

        `_path` is the source file and `_row_no` is the 1-based record number within it. Empty and
        missing cells are null.
        """
        packed_df, aliases = self.packed_records(columns)
        cell_exprs = (
            f"{CELLS_COLUMN}[{i}] AS {quoted(alias)}" for i, alias in enumerate(aliases)
        )
        return packed_df.selectExpr("_path", "_row_no", *cell_exprs)

    def column_types(self, packed_df: DataFrame, aliases: Sequence[str]) -> list[str]:
        """Infer the type of each column of `packed_records`; see `csv_types`. The text column stays a string."""
        return infer_types(
            packed_df, CELLS_COLUMN, len(aliases), [aliases.index(self._text_column)]
        )

    def typed_records(self) -> DataFrame:
        """Return `records` with every column cast to its inferred type and its header name stored as metadata."""
        names = self.column_names()
        packed_df, aliases = self.packed_records(names)
        cells = (
            F.col(CELLS_COLUMN)[i].cast(data_type)
            for i, data_type in enumerate(self.column_types(packed_df, aliases))
        )
        columns = (
            cell.alias(alias, metadata={HEADER_NAME_KEY: name})
            for cell, alias, name in zip(cells, aliases, names)
        )
        return packed_df.select("_path", "_row_no", *columns)
