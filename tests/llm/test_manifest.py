"""Tests for the Merkle manifest against a recursive reference implementation. The corrupted data is synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedsift.llm.manifest import (
    Manifest,
    ManifestLayout,
    build_manifest,
    compute_root_from_proof,
)
from tests.llm.corpus import EDGE_CASE_ROWS, get_physical_plan, with_conflicting_columns
from tests.llm.losses import losing_shuffle_output
from tests.llm.plain_merkle import folded, leaf_of, build_manifest_rows
from tests.support import collect_multiset, table


def make_corpus(source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return [
        (7 * i % 1009 - 20, f"Text {i}", "en", source, i)
        for i, source in enumerate(sources)
    ]


def collect_sorted_proofs(manifest):
    proofs_df = manifest.proofs().withColumn(
        "folded", compute_root_from_proof(F.col("leaf"), F.col("proof"))
    )
    rows = sorted(proofs_df.collect(), key=lambda row: row.rank)
    assert [(row.rank, row.folded) for row in rows] == [
        (rank, manifest.root) for rank in range(manifest.n_rows)
    ]
    return [
        (row.doc_id, row.leaf, row.subroot, row.root, list(map(tuple, row.proof)))
        for row in rows
    ]


def expected_proofs(rows, fanout=16):
    return [(row[0], *rest) for row, *rest in build_manifest_rows(rows, fanout)]


def test_proofs_match_reference_across_tree_shapes_and_edge_cases(
    spark, tmp_path, any_size
):
    # U+FF5E sorts before the emoji in UTF-8 byte order, but after it in UTF-16.
    rows = make_corpus(
        {"": 1, "a": 3, "B": 4, "é": 9, "🙂": 10, "\uff5e": 28, "lone": 1}
    )
    rows += [
        (doc_id, text, None, source, None) for doc_id, text, source in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(table(spark, "documents", rows)).repartition(5)
    manifest = build_manifest(docs, str(tmp_path), ManifestLayout(fanout=3))
    assert collect_sorted_proofs(manifest) == expected_proofs(rows, 3)
    assert "Broadcast" not in get_physical_plan(manifest.proofs())


def test_skewed_source_with_duplicate_rows_tolerates_shuffle_output_loss(
    spark, tmp_path
):
    rows = make_corpus({"web": 257, "books": 16}) + [(5, "copy", "en", "web", 4)] * 300
    with losing_shuffle_output(spark):
        actual = collect_sorted_proofs(
            build_manifest(table(spark, "documents", rows), str(tmp_path))
        )
    assert actual == expected_proofs(rows)


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark, tmp_path):
    (row,) = make_corpus({None: 1})
    single_row_manifest = build_manifest(
        table(spark, "documents", [row]), str(tmp_path / "lone")
    )
    assert collect_sorted_proofs(single_row_manifest) == [
        (row[0], *[leaf_of(row)] * 3, [])
    ]
    assert collect_multiset(single_row_manifest.subroots()) == {
        (None, 1, leaf_of(row)): 1
    }
    empty_manifest = build_manifest(
        table(spark, "documents", []), str(tmp_path / "empty")
    )
    assert (
        empty_manifest.root is None
        and empty_manifest.verify(table(spark, "documents", [row])).collect() == []
    )


def test_stored_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    unchanged = [
        *make_corpus({"web": 20}),
        (None, "no id", None, None, None),
        (900, "twin", "en", "web", 4),
    ]
    changed = {
        (900, "other twin", "en", "web", 4): (900, "twin", "en", "web", 4),
        (901, None, "en", "web", 0): (901, "", "en", "web", 0),
        (902, "ab", "en", "web", 2): (902, "ab", "en", "books", 2),
    }
    missing = (903, "gone", "en", "web", 4)
    added = (904, "new", "en", "web", 3)
    rows = [*unchanged, *changed, missing]
    build_manifest(table(spark, "documents", rows), str(tmp_path))

    manifest = Manifest(spark, str(tmp_path))
    corrupted_df = table(spark, "documents", [*unchanged, *changed.values(), added])
    assert collect_multiset(
        manifest.verify(corrupted_df).select("leaf", "folded_root", "verified")
    ) == {
        (
            leaf,
            None if row == missing else folded(leaf_of(changed.get(row, row)), proof),
            row in unchanged,
        ): 1
        for row, leaf, _, _, proof in build_manifest_rows(rows)
    }
    assert collect_multiset(manifest.unlisted(corrupted_df).select("doc_id")) == {
        (901,): 1,
        (902,): 1,
        (904,): 1,
    }
