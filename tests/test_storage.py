"""Stored tables, the shared folder, and lexicons from files."""

from __future__ import annotations

import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedsift.operators.ordering import get_latest_records
from feedsift.sources.files import Folder
from feedsift.sources.lexicon_files import (
    builtin_emoji_names,
    read_frequency_dictionary,
    read_wordnet,
    build_pos_lexicon,
)
from feedsift.sources.scratch import (
    new_scratch_path,
    get_scratch_dir,
    persist_to_scratch,
    temporary_workspace,
)
from feedsift.sources.store import TableStore, TableSpec
from tests.support import collect_multiset, count_shuffled_rows, table

SUMS_TABLE = TableSpec(
    "sums",
    "key string, total bigint",
    lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
)
NOTES_TABLE = TableSpec("notes", "key string")


def make_increment_load(spark, amount):
    return lambda: {SUMS_TABLE: table(spark, SUMS_TABLE.schema, [("a", amount)])}


def test_failed_commit_preserves_previous_state(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read(SUMS_TABLE).isEmpty()
    store.commit("first: 100% of a/b", make_increment_load(spark, 1))
    failing_df = spark.range(1).select(
        F.raise_error("stopped").cast("string").alias("key")
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            "second",
            lambda: {**make_increment_load(spark, 10)(), NOTES_TABLE: failing_df},
        )

    restarted_store = TableStore(spark, str(tmp_path))
    assert list(collect_multiset(restarted_store.read(SUMS_TABLE))) == [("a", 1)]
    assert restarted_store.loads == ["first: 100% of a/b"]
    assert restarted_store.commit("second", make_increment_load(spark, 10))
    assert list(collect_multiset(restarted_store.read(SUMS_TABLE))) == [("a", 11)]


def test_compaction_preserves_rows_committed_loads_and_snapshots(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        "load-0",
        lambda: {
            **make_increment_load(spark, 1)(),
            NOTES_TABLE: table(spark, NOTES_TABLE.schema, [("kept",)]),
        },
    )
    snapshot_df = store.read(SUMS_TABLE)
    assert [
        store.commit(f"load-{i}", make_increment_load(spark, 1)) for i in range(3)
    ] == [False, True, True]
    obsolete_paths = store.compact(SUMS_TABLE)

    reopened_store = TableStore(spark, str(tmp_path))
    assert [
        reopened_store.commit(load_id, make_increment_load(spark, 10))
        for load_id in ("load-1", "+sums")
    ] == [False, True]
    assert list(collect_multiset(reopened_store.read(SUMS_TABLE))) == [
        ("a", 13)
    ] and list(collect_multiset(reopened_store.read(NOTES_TABLE))) == [("kept",)]
    assert list(collect_multiset(snapshot_df)) == [("a", 1)]
    assert len(obsolete_paths) == 3 and not any(
        path in file
        for path in obsolete_paths
        for file in reopened_store.read(SUMS_TABLE).inputFiles()
    )


def test_key_lookup_prunes_buckets_and_limits_shuffled_rows(spark, tmp_path, any_size):
    latest_spec = TableSpec(
        "latest",
        "key bigint, id bigint",
        lambda df: get_latest_records(df, ["key"], ["id"]),
        bucket_by="key",
    )
    store = TableStore(spark, str(tmp_path))
    for i in range(2):
        load_df = spark.range(i * 300_000, (i + 1) * 300_000).withColumn(
            "key", F.col("id") % 300_000
        )
        store.commit(f"load-{i}", {latest_spec: load_df}.copy)

    single_key_df = store.read(
        replace(latest_spec, fold=None), among=spark.range(1).toDF("key")
    )
    assert sorted(single_key_df.collect()) == [(0, 0), (0, 300_000)]
    assert re.search(
        r"PartitionFilters: \[[^]]*_bucket#\d+ = \d",
        single_key_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert store.read(latest_spec, among=spark.range(0).toDF("key")).isEmpty()

    batch_df = store.read(latest_spec, among=spark.range(5000).toDF("key"))
    assert sorted(batch_df.collect()) == [(key, key + 300_000) for key in range(5000)]
    assert 5000 <= count_shuffled_rows(batch_df) < 60_000


def test_workspace_cleanup_deletes_only_its_own_directory(spark, tmp_path):
    with temporary_workspace(spark, "steps") as workspace:
        (file,) = workspace.store(spark.range(0, 3, 1, 1)).inputFiles()
        persisted_df = persist_to_scratch(spark.range(2), "result")
    assert not Folder(spark, file).exists() and persisted_df.count() == 2


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit("mine", make_increment_load(spark, 1))
    with pytest.raises(FileExistsError):
        second_writer.commit("theirs", make_increment_load(spark, 2))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(cluster_session)


def test_reads_lexicons_from_files(spark, tmp_path):
    # Synthetic samples in the WordNet and frequency dictionary formats.
    contents = {
        "index.noun": "  1 licence text\nleaf n 3 1\n",
        "noun.exc": "axes ax axis\n",
        "verb.exc": "saw see\n",
    }
    for pos in ("noun", "verb", "adj", "adv"):
        for file_name in (f"index.{pos}", f"{pos}.exc"):
            (tmp_path / file_name).write_text(contents.get(file_name, ""))
    assert set(collect_multiset(read_wordnet(spark, str(tmp_path)))) == {
        ("leaf", "n", None),
        ("axes", "n", "ax"),
        ("axes", "n", "axis"),
        ("saw", "v", "see"),
    }
    (tmp_path / "counts.txt").write_text("the 23000000000\nnull 5\nbroken\nthe 1\n")
    assert set(
        collect_multiset(read_frequency_dictionary(spark, str(tmp_path / "counts.txt")))
    ) == {
        ("the", 23000000001),
        ("null", 5),
    }


def test_most_frequent_pos_tags_and_builtin_emoji_names(spark):
    tokens = [
        {"word": word, "tag": tag}
        for word, tag in [
            ("March", "NN"),
            ("march", "VB"),
            ("march", "VB"),
            ("x", None),
        ]
    ]
    assert list(
        collect_multiset(
            build_pos_lexicon(
                table(spark, "labelled_texts", [(1, "", "en", tokens, False)])
            )
        )
    ) == [("march", "VB")]
    emoji_names = dict(list(collect_multiset(builtin_emoji_names(spark))))
    assert (emoji_names["🔥"], emoji_names["🇩🇪"]) == ("fire", "flag_de")
