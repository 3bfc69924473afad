"""Test CSV reading and writing against a character-level reference parser, using synthetic and malformed files."""

from __future__ import annotations

import bz2
import gzip
import math
import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedsift.plans.intake import validate_files, load_typed_table
from feedsift.plans.refine import RefineOptions, refine_files
from feedsift.queries import files
from feedsift.settings import CHUNK_LINES, SEGMENT_BYTES, WHOLE_FILE_BYTES, configured
from feedsift.sources import listing
from feedsift.sources.csv_export import (
    find_latest_export,
    read_export,
    read_numbered_export,
    write_csv,
)
from feedsift.sources.csv_reader import CsvFolder
from feedsift.sources.csv_types import unpivot_typed_cells
from feedsift.sources.tables import POST_COLUMNS, TEXT_COLUMN, table_path
from tests.awkward_tables import generate_random_csv_files
from tests.support import (
    collect_multiset,
    read_csv_rows,
    latest_export_dir,
    collect_sorted,
    make_posts_df,
    table,
)


def reference_parse_csv(content):
    """Return the validation verdict and the records as dicts (None if the file is rejected)."""
    remaining = (content or "").removeprefix("\N{BYTE ORDER MARK}")
    records, cells, in_quotes, at_cell_start = [], [], False, True
    while remaining:
        token = next(
            (
                pair
                for pair in (['""'] if in_quotes else ["\r\n"])
                if remaining.startswith(pair)
            ),
            remaining[0],
        )
        remaining = remaining[len(token) :]
        if not in_quotes and token in ("\n", "\r\n"):
            records, cells, at_cell_start = [*records, cells], [], True
            continue
        cells = cells or [""]
        if token == '"' and (in_quotes or at_cell_start):
            in_quotes = not in_quotes
        elif token == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += token[0]
        at_cell_start = token == "," and not in_quotes
    header, *body = [record for record in [*records, cells] if record] or [None]
    checks = {
        "empty": header is None,
        "open_quote": in_quotes,
        "no_text_column": TEXT_COLUMN not in (header or []),
        "too_many_cells": any(len(record) > len(header) for record in body),
    }
    verdict = next((name for name, failed in checks.items() if failed), "ok")
    return verdict, (
        [dict(reversed(list(zip(header, record)))) for record in body]
        if verdict == "ok"
        else None
    )


def expected_report(contents):
    parsed = {key: reference_parse_csv(content) for key, content in contents.items()}
    return Counter(
        (key, verdict, None if rows is None else len(rows))
        for key, (verdict, rows) in parsed.items()
    )


def expected_records(contents):
    return Counter(
        (key, row_no, *(record.get(name) or None for name in POST_COLUMNS))
        for key, content in contents.items()
        for row_no, record in enumerate(reference_parse_csv(content)[1] or [], start=1)
    )


def infer_column_type(cells):
    """Return the first type that can represent every cell in a column, along with the parsed values."""
    if all(cell.isascii() and cell.lower() in ("true", "false") for cell in cells):
        return "boolean", [cell.lower() == "true" for cell in cells]
    if all(
        re.fullmatch("[+-]?[0-9]+", cell) and -(2**63) <= int(cell) < 2**63
        for cell in cells
    ):
        return "bigint", list(map(int, cells))
    number_pattern = r"[+-]?(?=\.?[0-9])[0-9]*\.?[0-9]*([eE][+-]?[0-9]+)?"
    if all(
        re.fullmatch(number_pattern, cell) and math.isfinite(float(cell))
        for cell in cells
    ):
        return "double", list(map(float, cells))
    return "string", cells


def expected_cells(contents):
    columns, expected = {}, Counter()
    for key, content in contents.items():
        for row_no, record in enumerate(reference_parse_csv(content)[1] or [], start=1):
            for name in filter(record.get, record):
                columns.setdefault(name, {})[key, row_no] = record[name]
    for name, cells in columns.items():
        dtype, values = (
            ("string", cells.values())
            if name == TEXT_COLUMN
            else infer_column_type(cells.values())
        )
        for row_key, value in zip(cells, values):
            by_type = (
                value if candidate == dtype else None
                for candidate in ("boolean", "bigint", "double", "string")
            )
            expected[*row_key, name, dtype, *by_type] += 1
    return expected


def collect_by_file_name(df):
    return collect_multiset(
        df.withColumn(
            df.columns[0], F.url_decode(F.substring_index(df.columns[0], "/", -1))
        )
    )


@pytest.fixture(scope="module")
def incoming(awkward_dir):
    return {
        file["file_id"]: file["content"]
        for file in pq.read_table(table_path(awkward_dir, "post_files")).to_pylist()
    }


def test_validation_query(spark, awkward_dir, incoming):
    assert collect_multiset(
        files.csv_validation(spark, awkward_dir).drop("file_name")
    ) == expected_report(incoming)


def test_scan_query(spark, awkward_dir, incoming):
    assert collect_multiset(files.csv_scan(spark, awkward_dir)) == expected_records(
        incoming
    )


def test_typed_scan_query(spark, awkward_dir, incoming):
    assert collect_multiset(files.csv_typed_scan(spark, awkward_dir)) == expected_cells(
        incoming
    )


def test_conflicting_column_types_resolve_regardless_of_file_order(spark, tmp_path):
    cells = [
        "TRUE",
        "false",
        "007",
        "+7",
        "-9223372036854775808",
        "9223372036854775808",
        "1.",
        "-.5e-3",
        "1e400",
    ]
    cells += [".", " 1", "1d", "NA", "nan", "٣", "falſe", "2025-03-01", ""]
    pairs = [(left, right) for left in cells for right in cells]
    header = ",".join(
        [TEXT_COLUMN, "", "a`.B", "a`.b", "a`.b", *(f"c{i}" for i in range(len(pairs)))]
    )
    contents = {
        f"{i}.csv": f"{header}\n1,2,3,x,5,{','.join(values)}"
        for i, values in enumerate(zip(*pairs))
    }
    (tmp_path / "in").mkdir()
    for name, text in (contents | {"bad.csv": "c0\nwould make it text"}).items():
        (tmp_path / "in" / name).write_text(text)
    typed_df = load_typed_table(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_by_file_name(unpivot_typed_cells(typed_df)) == expected_cells(
        contents
    )
    assert collect_by_file_name(spark.read.json(f"{tmp_path}/out/rejected")) == {
        ("bad.csv", "no_text_column"): 1
    }


def test_refine_files_infers_boolean_and_numeric_types(spark, lexicons, tmp_path):
    (tmp_path / "in.csv").write_text(
        f"{TEXT_COLUMN},boosts,share,bot\nThe one,007,1,TRUE\nund der,8,.5,\n"
    )
    paths = str(tmp_path / "in.csv"), str(tmp_path / "out")
    refined_df = refine_files(
        spark, *paths, RefineOptions(), lexicons, infer_types=True
    )
    assert [dtype for _, dtype in refined_df.dtypes[2:]] == [
        "string",
        "bigint",
        "double",
        "boolean",
        "string",
    ]
    assert read_csv_rows(tmp_path / "out")[1:] == [
        ["The one", "7", "1.0", "true", "the one"]
    ]


def test_refine_query_keeps_only_english_records(
    spark, awkward_dir, incoming, lexicons
):
    records = list(expected_records(incoming))
    languages = collect_sorted(
        lexicons.detector.detect(
            make_posts_df(spark, [record[4] for record in records]), TEXT_COLUMN
        ),
        "lang",
    )
    expected = [
        (*record, record[4].lower())
        for record, lang in zip(records, languages)
        if lang == "en"
    ]
    assert 0 < len(expected) < len(records)
    assert collect_multiset(files.refine_files(spark, awkward_dir)) == Counter(expected)


def test_rejected_files_are_quarantined_with_full_content(spark, tmp_path):
    rng = random.Random(0)
    fuzzed = [
        f"{TEXT_COLUMN},b,c\n" + "".join(rng.choices('",\n\ra', k=rng.randrange(12)))
        for _ in range(2000)
    ]
    contents = dict(enumerate(generate_random_csv_files(100) + fuzzed))
    post_files_df = table(
        spark, "post_files", [(key, "f.csv", text) for key, text in contents.items()]
    )
    report_df = validate_files(post_files_df, f"{tmp_path}/bad")
    assert collect_multiset(report_df.drop("file_name")) == expected_report(contents)
    rejected = [
        (key, "f.csv", verdict, contents[key])
        for key, verdict, _ in expected_report(contents)
        if verdict != "ok"
    ]
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/bad")) == Counter(rejected)
    assert len({row[2] for row in rejected}) == 4


def test_whole_file_and_chunked_reads_match_reference(spark, tmp_path, any_size):
    rng = random.Random(1)
    fuzzed = [
        f"{TEXT_COLUMN},url,username\n" + "".join(rng.choices('"",\n\n\n\ra', k=40))
        for _ in range(150)
    ]
    contents = {
        f"{i} é.csv": text or ""
        for i, text in enumerate(generate_random_csv_files(150, seed=1) + fuzzed)
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(text.encode())
    folder = CsvFolder(spark, str(tmp_path))
    assert collect_by_file_name(folder.report()) == expected_report(contents)
    assert collect_by_file_name(folder.records(POST_COLUMNS)) == expected_records(
        contents
    )


def test_split_and_gzipped_files_yield_same_records(spark, tmp_path):
    records = "".join(f'"line\r\n""{i}""\n",{i}\r\n' for i in range(5000))
    content = f"{TEXT_COLUMN},url\r\n{records}"
    (tmp_path / "a.csv").write_bytes(content.encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(content.encode()))
    with configured(
        spark,
        {WHOLE_FILE_BYTES.key: "50000", "spark.sql.files.maxPartitionBytes": "9000"},
    ):
        actual = collect_multiset(
            CsvFolder(spark, str(tmp_path)).records().drop("_path")
        )
    assert actual == {(i + 1, f'line\r\n"{i}"\n', str(i)): 2 for i in range(5000)}


def test_compression_does_not_affect_validation_or_records(spark, tmp_path, any_size):
    codecs = {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
        ".deflate": zlib.compress,
    }
    texts = [
        f"{bom}{TEXT_COLUMN}\n{body}"
        for bom in ("", "\N{BYTE ORDER MARK}")
        for body in ("x\r", "x\r\n", "x,", '"x', "")
    ]
    contents = {
        f"{i}.csv{extension}": text
        for i, text in enumerate([*texts, ""])
        for extension in codecs
    }
    for name, text in contents.items():
        (tmp_path / name).write_bytes(codecs[name.partition(".csv")[2]](text.encode()))
    folder = CsvFolder(spark, str(tmp_path))
    assert collect_by_file_name(folder.report()) == expected_report(contents)
    assert collect_by_file_name(folder.records(POST_COLUMNS)) == expected_records(
        contents
    )


def test_compressed_file_with_oversized_segment_preserves_final_line_ending(
    spark, tmp_path
):
    texts = [
        prefix + line_ending.join([TEXT_COLUMN, *["the post"] * 20, last_line])
        for prefix in ("", "\n\r\n", "\N{BYTE ORDER MARK}\r\n")
        for line_ending in ("\n", "\r\n", "\r\n\r\n")
        for last_line in ("x\r", "x\r\n", "\r", "\r\n", "x\r\r")
    ]
    contents = {f"{i}.csv.gz": text for i, text in enumerate(texts)}
    for name, text in contents.items():
        (tmp_path / name).write_bytes(gzip.compress(text.encode()))
    with configured(spark, {SEGMENT_BYTES.key: "40", CHUNK_LINES.key: "2"}):
        assert collect_by_file_name(
            CsvFolder(spark, str(tmp_path)).records(POST_COLUMNS)
        ) == expected_records(contents)


@pytest.mark.parametrize("in_tasks", [True, False], ids=["by tasks", "through Hadoop"])
def test_list_files_returns_all_files_recursively(
    spark, tmp_path, monkeypatch, in_tasks
):
    root = tmp_path / "é +%"
    names = ["/a", "/.b", "/deep/er/_c d", *(f"/day={day}/part" for day in range(20))]
    for name in names:
        (root / name[1:]).parent.mkdir(parents=True, exist_ok=True)
        (root / name[1:]).touch()
    (root / "empty").mkdir()
    monkeypatch.setattr(listing, "tasks_can_open", lambda uri: in_tasks)
    assert collect_multiset(listing.list_files(spark, str(root))) == Counter(zip(names))
    assert collect_multiset(listing.list_files(spark, str(root / "a"))) == {("",): 1}
    assert listing.list_files(spark, str(root / "absent")).isEmpty()


def test_export_is_not_committed_until_reports_are_written(spark, tmp_path):
    failing_df = spark.range(1).selectExpr(
        "string(raise_error(concat('stopped at ', id))) AS verdict"
    )
    with pytest.raises(Exception, match="stopped at 0"):
        write_csv(
            make_posts_df(spark, ["a"]),
            str(tmp_path),
            POST_COLUMNS,
            ["seq"],
            reports={"_rejected": failing_df},
        )
    assert find_latest_export(spark, str(tmp_path)) is None


def test_hidden_files_are_reported(spark, tmp_path):
    (tmp_path / ".old").mkdir()
    for name in ("a+b c%.csv", "_b.csv", ".old/c.csv", "_SUCCESS"):
        (tmp_path / name).write_text(f"{TEXT_COLUMN}\nthe post\n")
    report_df = (
        CsvFolder(spark, str(tmp_path))
        .report()
        .select(F.substring_index("path", "/", -1), "verdict")
    )
    assert collect_multiset(report_df) == Counter(
        [("a+b%20c%25.csv", "ok"), ("_b.csv", "hidden"), ("c.csv", "hidden")]
    )


def test_refine_files_merges_wide_and_narrow_schemas(spark, lexicons, tmp_path):
    input_dir = tmp_path / "in"
    column_names = [f"c{i}" for i in range(9999)]
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"{TEXT_COLUMN}\nThe narrow\n")
    (input_dir / "b.csv").write_text(
        f"{TEXT_COLUMN},{','.join(column_names)},c0\nThe wide,{','.join(column_names)},last\n"
    )
    refine_files(
        spark, str(input_dir), str(tmp_path / "out"), RefineOptions(), lexicons
    )
    assert read_csv_rows(tmp_path / "out") == [
        [TEXT_COLUMN, *column_names, "c0.1", "final_text"],
        ["The narrow", *[""] * 10_000, "the narrow"],
        ["The wide", *column_names, "last", "the wide"],
    ]


def test_extra_columns_are_preserved_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n.o,sentiment_text,n.o,,URL\n007,one,8,x,U\n")
    (tmp_path / "b.csv").write_text("sentiment_text,url\ntwo,u\n")
    # A bare CR does not terminate a record, so this file parses as a single very long header.
    (tmp_path / "c.csv").write_bytes(
        b"sentiment_text,url" + b"".join(b"\rtext,%d" % n for n in range(50_000))
    )
    records_df = CsvFolder(spark, str(tmp_path)).records().drop("_path", "_row_no")
    assert records_df.columns == [
        "n.o",
        TEXT_COLUMN,
        "n.o.1",
        "Unnamed: 3",
        "URL_",
        "url",
    ]
    assert set(collect_multiset(records_df)) == {
        ("007", "one", "8", "x", "U", None),
        (None, "two", None, None, None, "u"),
    }


def test_export_round_trip_preserves_values_and_order(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "a",
        "NA",
        "null",
        "\x00",
        "\N{BYTE ORDER MARK}",
        "🔥",
    ]
    values = [
        None,
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2000)),
        "x" * 100_000,
    ]
    rows = [
        (-1, None, None),
        (0, "a", "b"),
        *(
            (seq, rng.choice(values), value)
            for seq, value in enumerate(values, start=1)
        ),
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv(
            table(spark, "seq long, a string, b string", rng.sample(rows, len(rows))),
            str(tmp_path),
            ["a", "b"],
            ["seq"],
        )
    assert len(list(latest_export_dir(tmp_path).glob("*.csv"))) > 1
    assert read_csv_rows(tmp_path) == [
        ["a", "b"],
        *([a or "", b or ""] for _, a, b in rows),
    ]
    expected = Counter(
        (row_no, a or None, b or None) for row_no, (_, a, b) in enumerate(rows, start=1)
    )
    assert (
        collect_multiset(
            read_numbered_export(spark, str(tmp_path), "a string, b string")
        )
        == expected
    )


def test_empty_export_writes_header_only_or_is_skipped(spark, tmp_path):
    empty_df = make_posts_df(spark, [])
    assert not write_csv(
        empty_df, str(tmp_path / "skipped"), POST_COLUMNS, ["seq"], skip_if_empty=True
    )
    assert not (tmp_path / "skipped").exists()
    assert write_csv(empty_df, str(tmp_path / "kept"), POST_COLUMNS, ["seq"])
    assert read_csv_rows(tmp_path / "kept") == [list(POST_COLUMNS)]
    assert CsvFolder(spark, str(tmp_path / "kept")).column_names() == list(POST_COLUMNS)


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    write_csv(make_posts_df(spark, ["a"]), str(tmp_path), POST_COLUMNS, ["seq"])
    notes_path.write_text("keep")
    for path in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="other than an earlier output"):
            write_csv(make_posts_df(spark, ["a"]), str(path), POST_COLUMNS, ["seq"])
    assert notes_path.read_text() == "keep"


def test_rerun_supersedes_export_only_on_success_and_keeps_previous_files(
    spark, lexicons, tmp_path
):
    output_dir = str(tmp_path / "posts")
    columns = ["sentiment_text"]
    write_csv(make_posts_df(spark, ["The first"]), output_dir, columns, ["seq"])
    first_export = {
        path: path.read_bytes() for path in latest_export_dir(output_dir).iterdir()
    }

    failing_df = spark.range(1).selectExpr(
        "string(raise_error(concat('stopped at ', id))) AS sentiment_text"
    )
    with pytest.raises(Exception, match="stopped at 0"):
        write_csv(failing_df, output_dir, columns, [])
    assert collect_multiset(
        read_export(spark, output_dir, "sentiment_text string")
    ) == {("The first",): 1}

    write_csv(make_posts_df(spark, ["The second"]), output_dir, columns, ["seq"])
    refine_files(
        spark, output_dir, str(tmp_path / "refined"), RefineOptions(), lexicons
    )
    assert read_csv_rows(tmp_path / "refined")[1:] == [["The second", "the second"]]
    assert all(path.read_bytes() == content for path, content in first_export.items())
