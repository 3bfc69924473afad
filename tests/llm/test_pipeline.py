"""End-to-end tests for the corpus pipeline, using a synthetic corpus with known bad rows."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedsift.llm.token_store import read_tokens
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_doc_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table

BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 100 + doc_id), "abc"[doc_id % 3])
    for doc_id in range(90)
]
BAD_ROWS = [
    (100, generate_text(100, 80).replace(" ", "$$$ "), "a"),
    (101, CLEAN_ROWS[1][1], "a"),
    (102, f"{CLEAN_ROWS[2][1]} lomi", "b"),
    (103, f"{generate_text(103, 100)} {BENCHMARK_ITEM}", "c"),
]


def _write_data_dir(data_dir, rows) -> str:
    tables = {
        "documents": [
            (doc_id, text, "ka", source, None) for doc_id, text, source in rows
        ],
        "labels": [(doc_id, 1, 0) for doc_id in range(60)],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, table_rows in tables.items():
        pq.write_table(make_arrow_table(name, table_rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_token_files_preserve_mix_order(spark, tmp_path):
    rows = [*CLEAN_ROWS, *BAD_ROWS, *(row for row in EDGE_CASE_ROWS if row[0] != 904)]
    data_dir, docs, ids_by_stage = (
        _write_data_dir(tmp_path, []),
        with_conflicting_columns(documents(spark, rows)),
        {},
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = pq.read_table(tmp_path / name)["doc_id"].to_pylist()

    clean_ids = [*range(90), 905, 907, 907, None]
    assert sorted(ids_by_stage["quality_rules"], key=str) == sorted(
        [*clean_ids, 101, 102, 103, 907], key=str
    )
    assert sorted(ids_by_stage["jaccard_join"], key=str) == sorted(
        [*clean_ids, 103], key=str
    )
    assert sorted(ids_by_stage["decontamination"], key=str) == sorted(
        clean_ids, key=str
    )
    assert len(ids_by_stage["source_mixing"]) > len(
        set(ids_by_stage["source_mixing"])
    ) and set(ids_by_stage["source_mixing"]) <= set(clean_ids)
    assert [row.doc_id for row in docs.orderBy("start").collect()] == ids_by_stage[
        "source_mixing"
    ]


@pytest.mark.parametrize("rows", [CLEAN_ROWS, []], ids=["corpus", "empty"])
def test_full_run_writes_token_store(spark, tmp_path, rows):
    metadata_df = corpus_pipeline.run(
        spark, _write_data_dir(tmp_path, rows), str(tmp_path / "tokens")
    )
    stored_rows = read_tokens(spark, str(tmp_path / "tokens")).collect()
    expected = brute_force.encode_texts(
        "word_bpe_49k.json", [text for _, text, _ in rows]
    )
    assert metadata_df.count() == len(stored_rows) == pytest.approx(len(rows), rel=0.1)
    assert all(row.ids == [*expected[row.doc_id], 2] for row in stored_rows)


def test_rows_without_input_files_are_written_in_id_order(spark, tmp_path):
    docs = documents(spark, make_doc_rows(["a", "b", "c"])[::-1])
    metadata_df = corpus_pipeline.write_token_ids(spark, docs, str(tmp_path))
    assert [row.doc_id for row in metadata_df.orderBy("start").collect()] == [0, 1, 2]
