"""Regex-based parsing of the CSV dialect used by post files.

Cells are comma-delimited, and records end with LF or CRLF. A cell that starts with a double quote
extends to its closing quote and may contain commas, line breaks and doubled quotes; any text after
the closing quote is appended. Other quotes, backslashes and lone CRs are literal. Empty lines are skipped.

Spark's CSV reader is unsuitable here: it applies one header to all files, silently repairs malformed
quoting when the file should be rejected, and cannot split files with multiline cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'


def strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def split_records(text: Column) -> Column:
    """Split CSV text into records, without their line terminators."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(rf"({_RECORD})(?:\r?\n|\z)"), 1), ""
    )


def _extract_raw_cells(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(rf',((?:"{_QUOTED_CONTENT}")?+[^,]*+)'), 1
    )


def count_cells(record: Column) -> Column:
    return F.array_size(_extract_raw_cells(record))


def split_cells(record: Column) -> Column:
    """Split a record into its unquoted cell values."""

    def unquote_cell(cell: Column) -> Column:
        content, suffix = (
            F.regexp_extract(cell, rf'(?s)\A"({_QUOTED_CONTENT})"(.*+)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    return F.transform(_extract_raw_cells(record), unquote_cell)


def ends_in_quotes(text: Column, starts_in_quotes: bool = False) -> Column:
    """Check whether text that starts on a line boundary ends inside a quoted cell."""
    csv_text = F.concat(F.lit('"'), text) if starts_in_quotes else text
    return ~csv_text.rlike(rf"\A{_CLOSED_CELL}(?:[,\n]{_CLOSED_CELL})*+\z")


def record_continuation_length(text: Column) -> Column:
    """For text that starts inside a quoted cell, count the leading characters that belong to that record."""
    return (
        F.length(
            F.regexp_extract(F.concat(F.lit('"'), text), rf"\A{_RECORD}(?:\r?\n)?", 0)
        )
        - 1
    )
