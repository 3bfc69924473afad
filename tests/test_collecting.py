"""Tests for page parsing and for the output and persisted state of the collection jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedsift.functions.statuses import parse_statuses
from feedsift.operators.lexicons import Lexicons
from feedsift.plans.archive import PostArchive
from feedsift.plans.collect import validate_pages, collect_and_refine, collect_to_csv
from feedsift.plans.ongoing_collection import IncrementalCollection
from feedsift.plans.refine import DEFAULT_OPTIONS
from feedsift.sources.page_log import read_page_log, write_page_log
from feedsift.sources.tables import POST_COLUMNS, TEXT_COLUMN
from tests.pages import make_page, make_post_text
from tests.support import (
    collect_multiset,
    read_csv_rows,
    latest_export_dir,
    collect_sorted,
    make_posts_df,
    table,
)


def pages(spark, *rows):
    return table(spark, "page_log", rows)


def make_feeds_df(spark, quota_by_feed):
    return table(
        spark,
        "feeds",
        [
            (feed_id, "s.example", "Tag", quota)
            for feed_id, quota in quota_by_feed.items()
        ],
    )


def test_parse_statuses_accepts_only_a_single_valid_json_array_of_objects(spark):
    # Synthetic response bodies that are deliberately malformed.
    malformed_bodies = [
        "[{}] x",
        "[{}]]",
        "[{}],[{}]",
        "[{}][{}]",
        "[{},]",
        "[{'id': 1}]",
        '[{"id": NaN}]',
        '[{"id": "a\nb"}]',
        "null",
        "[[]]",
    ]
    sizes = collect_sorted(
        make_posts_df(spark, [" [ ] ", "\n[{}, {}]\r\n", *malformed_bodies]),
        F.array_size(parse_statuses(F.col(TEXT_COLUMN))),
    )
    assert sizes == [0, 2, *[None] * len(malformed_bodies)]


def test_invalid_pages_are_quarantined_with_their_bodies(spark, tmp_path):
    truncated_page = (*make_page(1, 2, "c")[:-1], '[{"id"')
    page_log_df = pages(
        spark,
        make_page(1, 0, "a"),
        make_page(1, 1, "", 503),
        truncated_page,
        truncated_page,
        make_page(1, 3, ""),
    )
    validate_pages(page_log_df, f"{tmp_path}/bad")
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad").select(
        "page_no", "outcome", "body"
    )
    assert sorted(collect_multiset(quarantined_df).elements()) == [
        (1, "error", "[]"),
        (2, "malformed", '[{"id"'),
    ]


def test_read_page_log_filters_by_instance_or_hashtag(spark, tmp_path):
    write_page_log(pages(spark, make_page(1, 0, "a")), str(tmp_path))
    write_page_log(
        pages(spark, make_page(2, 0, "b"), make_page(3, 0, "c")), str(tmp_path)
    )
    assert collect_multiset(
        read_page_log(spark, str(tmp_path), instance="s2.example")
    ) == collect_multiset(pages(spark, make_page(2, 0, "b")))
    assert read_page_log(spark, str(tmp_path), hashtag="Tag").count() == 3
    assert read_page_log(spark, str(tmp_path), hashtag="tag").isEmpty()


def test_collect_to_csv_writes_feeds_in_order_and_replaces_previous_output(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    feeds_df = make_feeds_df(spark, {1: 3})
    collect_to_csv(pages(spark, make_page(1, 0, "a", 500)), feeds_df, str(output_dir))
    assert not output_dir.exists()

    collect_to_csv(pages(spark, make_page(9, 0, "old")), feeds_df, str(output_dir))
    collect_to_csv(
        pages(
            spark, make_page(2, 0, "x"), make_page(1, 5, "ad"), make_page(1, 0, "cb")
        ),
        feeds_df,
        str(output_dir),
    )
    assert read_csv_rows(output_dir) == [
        list(POST_COLUMNS),
        *(["", "ann", make_post_text(name), name] for name in "cbax"),
    ]
    assert set(
        collect_multiset(
            spark.read.json(f"{latest_export_dir(output_dir)}/_feeds/*.json")
        )
    ) == {(1, 3), (2, 1)}


def test_collected_files_are_reused_only_after_failure_between_stages(
    spark, tmp_path, lexicons
):
    def run(names, lexicon_tables=lexicons, **kwargs):
        collect_and_refine(
            pages(spark, make_page(1, 0, names)),
            make_feeds_df(spark, {}),
            str(tmp_path),
            DEFAULT_OPTIONS,
            lexicon_tables,
            **kwargs,
        )
        return [record[-1] for record in read_csv_rows(tmp_path / "refined")]

    def fail_after_collecting(names):
        with pytest.raises(ValueError, match="needs the lexicon table"):
            run(names, Lexicons())

    assert run("yx") == ["final_text", "post called y", "post called x"]
    assert run("z") == ["final_text", "post called z"]
    fail_after_collecting("w")
    assert run("v") == ["final_text", "post called w"]
    fail_after_collecting("u")
    assert run("", collect_again=True) == ["final_text"]


def test_collection_resumes_from_saved_state(spark, tmp_path):
    feeds_df = make_feeds_df(spark, {1: 4})
    page_rows = [make_page(1, 0, "ab"), make_page(1, 1, "", 429)]

    def run():
        collection = IncrementalCollection(spark, str(tmp_path), resume=True)
        changed = collection.add_pages(pages(spark, *page_rows), feeds_df)
        positions = (
            collection.positions()
            .select("page_no", "next_max_id", "n_posts", "finished")
            .collect()
        )
        return (
            changed,
            sorted(
                collect_multiset(collection.posts().select("url", "attempt")).elements()
            ),
            list(map(tuple, positions)),
        )

    assert run() == (True, [("a", 1), ("b", 1)], [(1, "b", 2, False)])
    assert run() == (False, [("a", 1), ("b", 1)], [(1, "b", 2, False)])
    page_rows.append(make_page(1, 2, "cde"))
    assert run() == (
        True,
        [("a", 1), ("b", 1), ("c", 2), ("d", 2)],
        [(2, "e", 4, True)],
    )
    assert (
        spark.read.parquet(f"{tmp_path}/tables/pages")
        .select(F.explode("posts"))
        .count()
        == 4
    )


def test_archive_merge_never_overwrites_newer_record_with_older(spark, tmp_path):
    archive = PostArchive(spark, str(tmp_path))
    feeds_df = make_feeds_df(spark, {})
    newer_df = pages(spark, make_page(1, 0, ["a", ""], minute=9, author=None))
    assert archive.merge("newer", newer_df, feeds_df)
    assert archive.merge(
        "older and newer again",
        newer_df.union(pages(spark, make_page(2, 0, "ab", minute=1))),
        feeds_df,
    )
    assert not archive.merge("newer", newer_df, feeds_df)
    fetch_span_seconds = F.unix_seconds("last_fetched_at") - F.unix_seconds(
        "first_fetched_at"
    )
    assert sorted(
        collect_multiset(
            archive.posts().select("url", "username", fetch_span_seconds)
        ).elements()
    ) == [
        ("a", None, 480),
        ("b", "ann", 0),
    ]
    assert collect_sorted(archive.without_url(), TEXT_COLUMN, key="pos") == [
        make_post_text("").strip()
    ]
