"""Split large CSV files on record boundaries so that one file can be parsed in parallel.

Whether a line break ends a record depends on all the quotes before it. Each chunk of lines is
therefore scanned for both possible start states: outside and inside a quoted field. Chaining the two
resulting flags per chunk gives every chunk's actual start state (Ge et al., "Speculative Distributed
CSV Data Parsing for Big Data Analytics", 2019, describe this two-pass scheme).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import floor_div
from feedsift.functions.csv_text import ends_in_quotes, record_continuation_length
from feedsift.settings import CHUNK_LINES
from feedsift.sources.scratch import materialize

# File extensions that Spark's text reader decompresses automatically.
COMPRESSED_FILE_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

# File size minus the total bytes of its lines (counting one LF each), for a file with no trailing LF.
# The second value accounts for the three-byte byte order mark (BOM), which the text reader strips.
_UNTERMINATED_SIZE_DELTAS = (-1, 2)


def _joined(sort_key: Column, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(sort_key, text.alias("text"))))["text"], ""
    )


def _group_lines_into_chunks(lines: DataFrame) -> DataFrame:
    """Concatenate up to `CHUNK_LINES` consecutive lines into `text`. `chunk` is the sort key within a file."""
    numbered_lines = lines.withColumn("line_no", F.monotonically_increasing_id())
    chunk_key = F.struct(
        "split_start",
        floor_div(F.col("line_no"), CHUNK_LINES.of(lines.sparkSession)).alias("part"),
    )
    text = _joined(F.col("line_no"), F.concat("text", F.lit("\n")))
    return numbered_lines.groupBy("path", "file_size", chunk_key.alias("chunk")).agg(
        text.alias("text")
    )


def _find_files_without_final_crlf(
    chunks: DataFrame, cr_segments: DataFrame
) -> DataFrame:
    """Return the `path` of each file in which every CR-delimited segment that is a single LF is followed by a CR."""
    chunk_window = Window.partitionBy("path").orderBy("chunk")
    n_within_chunk = F.regexp_count("text", F.lit(r"\r\n(?=\r)"))
    chunk_edges = chunks.select(
        "path",
        "chunk",
        F.left("text", F.lit(2)),
        F.right("text", F.lit(2)),
        n_within_chunk,
    )
    # The start of a file delimits a segment just as a CR does.
    tail = F.when(
        F.row_number().over(chunk_window) == 1, F.lpad("tail", 2, "\r")
    ).otherwise(F.col("tail"))
    chunk_edges = chunk_edges.toDF(
        "path", "chunk", "head", "tail", "inside"
    ).withColumn("tail", tail)
    n_across_boundary = (
        F.concat(F.lag("tail", 1, "\r").over(chunk_window), "head")
        .contains("\r\n\r")
        .cast("int")
    )
    expected_counts = chunk_edges.select(
        "path", (F.col("inside") + n_across_boundary).alias("balance")
    )
    lf_segments = cr_segments.filter(F.col("text") == "\n").select("path", F.lit(-1))
    return (
        expected_counts.union(lf_segments)
        .groupBy("path")
        .agg(F.sum("balance").alias("rest"))
        .filter("rest = 0")
        .select("path")
    )


def _find_files_ending_in_cr(
    chunks: DataFrame, read_segments: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the `path` of each file whose last byte is a CR, which the text reader cannot distinguish from CRLF.

    File size distinguishes the two cases. For a compressed file, the uncompressed size is summed from its
    comma-delimited segments. The few files that are undercounted because a segment was too long to hold
    are re-read with CR as the delimiter.
    """
    n_bytes = F.octet_length("text")
    is_compressed = F.col("path").rlike(COMPRESSED_FILE_PATTERN)
    is_ambiguous = F.max_by(F.col("text").endswith("\r\n"), "chunk").alias("in_doubt")
    files = (
        chunks.groupBy("path", "file_size")
        .agg(F.sum(n_bytes).alias("bytes"), is_ambiguous)
        .filter("in_doubt")
    )
    uncompressed_sizes = (
        read_segments(",").groupBy("path").agg((F.sum(n_bytes + 1) - 1).alias("size"))
    )
    size_delta = F.when(is_compressed, F.zeroifnull("size")).otherwise(
        F.col("file_size")
    ) - F.col("bytes")
    files = materialize(
        files.join(uncompressed_sizes, "path", "left").select(
            "path", size_delta.alias("surplus")
        )
    )
    confirmed_paths = files.filter(
        F.col("surplus").isin(*_UNTERMINATED_SIZE_DELTAS)
    ).select("path")
    undercounted_files = files.filter(
        F.col("surplus") < min(_UNTERMINATED_SIZE_DELTAS)
    ).collect()
    if not undercounted_files:
        return confirmed_paths
    is_undercounted = F.col("path").isin([file.path for file in undercounted_files])
    return confirmed_paths.union(
        _find_files_without_final_crlf(
            chunks.filter(is_undercounted), read_segments("\r").filter(is_undercounted)
        )
    )


def _plan_chunk_boundaries(
    chunks: DataFrame, unterminated_files: DataFrame
) -> DataFrame:
    """Resolve each chunk's initial quote state and the chunk in which its first record began.

    The window functions run over flags only, not the chunk text.
    """
    text = F.col("text")
    flags = chunks.select(
        "path",
        "chunk",
        ends_in_quotes(text).alias("from_outside"),
        ends_in_quotes(text, starts_in_quotes=True).alias("from_inside"),
        (record_continuation_length(text) < F.length(text)).alias("goes_past_record"),
    ).join(unterminated_files.withColumn("lacks_end", F.lit(True)), "path", "left")
    file_window = Window.partitionBy("path")
    chunk_window = file_window.orderBy("chunk")
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    # A chunk either preserves the quote state, toggles it, or resets it to a value independent of its start state.
    toggles_state = F.col("from_outside") & ~F.col("from_inside")
    resets_state = F.col("from_outside") == F.col("from_inside")
    last_reset_state = F.last(
        F.when(resets_state, F.col("from_outside") != F.col("odd")), ignorenulls=True
    ).over(running_window)
    ends_record = (
        ~F.col("starts_inside") | F.col("goes_past_record") | ~F.col("from_inside")
    )
    return (
        flags.withColumn("odd", F.count_if(toggles_state).over(running_window) % 2 == 1)
        .withColumn(
            "ends_inside", F.coalesce(last_reset_state, F.lit(False)) != F.col("odd")
        )
        .withColumn("starts_inside", F.lag("ends_inside", 1, False).over(chunk_window))
        .select(
            "path",
            "chunk",
            "starts_inside",
            F.max(F.when(ends_record, F.col("chunk")))
            .over(chunk_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("began_in"),
            (
                F.lead("chunk").over(chunk_window).isNull()
                & F.col("lacks_end").isNotNull()
            ).alias("unterminated"),
            F.max_by("ends_inside", "chunk").over(file_window).alias("file_is_open"),
        )
    )


def split_on_record_boundaries(
    lines: DataFrame, read_segments: Callable[[str], DataFrame]
) -> DataFrame:
    """Regroup lines (`path`, `file_size`, `split_start`, `text`) into pieces that contain only complete records.

    Returns `path`, `piece` (the sort key within a file) and `text`. A file with an unclosed quote could be
    a single unbounded record, so its text is replaced with one opening quote. `read_segments` re-reads the
    compressed files, split on the given delimiter.
    """
    chunks = materialize(_group_lines_into_chunks(lines))
    planned_chunks = chunks.join(
        _plan_chunk_boundaries(chunks, _find_files_ending_in_cr(chunks, read_segments)),
        ["path", "chunk"],
    ).withColumn(
        "text",
        F.when(F.col("file_is_open"), '"').otherwise(
            F.left("text", F.length("text") - F.col("unterminated").cast("int"))
        ),
    )
    continuation_length = F.when(
        F.col("starts_inside"), record_continuation_length(F.col("text"))
    ).otherwise(0)
    fragments = F.array(
        F.struct(
            F.col("began_in").alias("piece"), F.left("text", "carried").alias("share")
        ),
        F.struct(
            F.col("chunk").alias("piece"),
            F.substr("text", F.col("carried") + 1).alias("share"),
        ),
    )
    return (
        planned_chunks.filter(~F.col("file_is_open") | F.col("began_in").isNull())
        .withColumn("carried", continuation_length)
        .select("path", "chunk", F.inline(fragments))
        .filter(F.col("share") != "")
        .groupBy("path", "piece")
        .agg(_joined(F.col("chunk"), F.col("share")).alias("text"))
    )
