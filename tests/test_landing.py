"""Test writing each row of a file-content table to its own file, using synthetic data."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedsift.sources import landing
from feedsift.sources.csv_reader import CsvFolder
from feedsift.sources.tables import TEXT_COLUMN
from tests.support import collect_multiset


def _make_files_df(spark, contents):
    return spark.createDataFrame(
        list(contents.items()), "file_id bigint, content string"
    )


def _read_landed_bytes(root):
    return [
        path.read_bytes() for path in sorted(root.rglob("*"), key=str) if path.is_file()
    ]


def test_landed_files_preserve_bytes_and_sort_by_id(spark, tmp_path):
    contents = {
        -(2**63): "x",
        -1001: "a\r",
        -2: None,
        -1: "é,🙂\r\n",
        0: "",
        999: "b\n",
        1000: "c",
        2**63 - 1: "y",
    }
    root = tmp_path / "é +%"
    landing.land_files(_make_files_df(spark, contents), str(root))
    assert _read_landed_bytes(root) == [
        (content or "").encode() for content in contents.values()
    ]


def test_files_are_grouped_into_directories_by_id_range(spark, tmp_path):
    root = tmp_path / "landed"
    landing.land_files(
        spark.range(2500).selectExpr("id AS file_id", "string(id) AS content"),
        str(root),
    )
    assert [len(list(folder.iterdir())) for folder in sorted(root.iterdir())] == [
        1000,
        1000,
        500,
    ]


@pytest.mark.parametrize("in_tasks", [True, False], ids=["by PyArrow", "by Hadoop"])
@pytest.mark.parametrize(
    "contents",
    [{-3: f"{TEXT_COLUMN}\n1", 5: None, 7000: f"{TEXT_COLUMN}\r\n2\r\n"}, {5: ""}, {}],
    ids=["some", "empty", "none"],
)
def test_file_id_is_parsed_from_record_path(
    spark, tmp_path, monkeypatch, in_tasks, contents
):
    monkeypatch.setattr(landing, "tasks_can_open", lambda uri: in_tasks)
    path = str(tmp_path / "file_id=9")
    landing.land_files(_make_files_df(spark, contents), path)
    records_df = CsvFolder(spark, path).records([TEXT_COLUMN])
    expected = {
        (file_id, content.split()[1]): 1
        for file_id, content in contents.items()
        if content
    }
    assert (
        collect_multiset(
            records_df.select(landing.parse_landed_file_id(F.col("_path")), TEXT_COLUMN)
        )
        == expected
    )


def test_task_retry_is_idempotent(tmp_path):
    root = tmp_path / "landed"
    staging_dir = tmp_path / "drafts"
    staging_dir.mkdir()
    batches = [
        pa.record_batch({"file_id": [file_id], "content": [str(file_id)]})
        for file_id in range(3)
    ]
    next(
        landing._write_files_atomically(
            root.as_uri(), staging_dir.as_uri(), iter(batches)
        )
    )
    list(
        landing._write_files_atomically(
            root.as_uri(), staging_dir.as_uri(), reversed(batches)
        )
    )
    assert _read_landed_bytes(root) == [b"0", b"1", b"2"]


def test_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        landing.land_files(_make_files_df(spark, {1: "a"}), str(tmp_path))
