"""Tests for the query plan properties that let jobs scale to very large, skewed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedsift.operators.cleaning import DEFAULT_STEPS
from feedsift.operators.joins import lookup_join
from feedsift.operators.ordering import with_running_aggregates
from feedsift.plans.refine import RefineOptions, refine
from feedsift.queries import cleaning, collection, insights, refining, words
from feedsift.queries.insights_sql import AUTHOR_PROFILES
from feedsift.settings import BROADCAST_BYTES, configured
from feedsift.sources.tables import TEXT_COLUMN, read_table
from tests.support import assert_matches_sql, sample_dir

SLOW_OPERATORS = ("Python", "InPandas", "InArrow", "CartesianProduct", "NestedLoopJoin")


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def all_partitions(spark):
    """Disable AQE partition coalescing so that skew stays visible on small test data."""
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def largest_partition_share(df):
    sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def make_skewed_df(spark):
    """Return a DataFrame in which half of the rows have key 0."""
    return spark.range(0, 40_000, 1, 32).withColumn(
        "key", F.col("id") * (F.col("id") % 2)
    )


def test_refine_is_single_pass_without_shuffles_or_python_udfs(spark, lexicons, capsys):
    options = RefineOptions(steps=(*DEFAULT_STEPS, "lemmatize"), tag_topic=True)
    plan = get_executed_plan(
        refine(read_table(spark, sample_dir("sf0.001"), "posts"), options, lexicons),
        capsys,
    )
    assert not [name for name in (*SLOW_OPERATORS, "Exchange") if name in plan]
    assert (
        plan.count("FileScan")
        == plan.count(r"[a-z\p{L}]")
        == plan.count(r"\p{Nd}")
        == 1
    )


@pytest.mark.parametrize(
    ("query", "n_wide"),
    [
        (refining.refine_posts_full, 1),
        (refining.refine_posts_translated, 1),
        (insights.topic_stance_daily, 0),
    ],
    ids=["full", "translated", "daily"],
)
def test_wide_rows_are_checkpointed_only_for_export(spark, monkeypatch, query, n_wide):
    df_class = type(spark.range(0))
    checkpointed_columns = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_columns.append(df.columns) or checkpoint(df),
    )
    with configured(spark, {BROADCAST_BYTES.key: "0"}):
        assert query(spark, sample_dir("sf0.001")).collect()
    assert (
        sum(
            not {TEXT_COLUMN, "url", "username"}.isdisjoint(columns)
            for columns in checkpointed_columns
        )
        == n_wide
    )


def test_spelling_lookup_uses_full_parallelism_for_few_unknown_words(
    spark, monkeypatch
):
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(checkpoint(df)) or checkpointed_dfs[-1],
    )
    words.fix_spelling(spark, sample_dir("sf0.001"))
    (corrections_df,) = (df for df in checkpointed_dfs if "distance" in df.columns)
    assert (
        corrections_df.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    )


def test_cleaning_step_prunes_unused_columns(spark, capsys):
    plan = get_executed_plan(cleaning.remove_urls(spark, sample_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<seq:bigint,sentiment_text:string>" in plan


@pytest.mark.parametrize(
    "query",
    [
        collection.preview,
        collection.page_cursor,
        collection.collection_counts,
        collection.hashtag_yield,
        collection.cursor_audit,
    ],
    ids=lambda query: query.__name__,
)
def test_page_bodies_are_parsed_once(spark, capsys, query):
    plan = get_executed_plan(query(spark, sample_dir("sf0.001")), capsys)
    assert plan.count("from_json") == 1
    assert not [name for name in SLOW_OPERATORS if name in plan]


def test_lookup_join_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, large_data, all_partitions, capsys
):
    joined_df = lookup_join(
        make_skewed_df(spark),
        spark.range(40_000)
        .select(F.col("id").alias("key"), -F.col("id"))
        .toDF("key", "value"),
        "key",
    )
    assert "Broadcast" not in get_executed_plan(joined_df, capsys)
    assert (
        joined_df.where(F.col("value") == -F.col("key")).count()
        == joined_df.count()
        == 40_000
    )
    assert largest_partition_share(joined_df) < 0.3


def test_running_totals_distribute_hot_key_across_partitions(spark, all_partitions):
    totals_df = with_running_aggregates(
        make_skewed_df(spark),
        ["key"],
        F.col("id"),
        F.floor(F.col("id") / 100),
        sums={"before": F.lit(1)},
    )
    assert totals_df.where(
        F.col("before") != F.when(F.col("key") == 0, F.col("id") / 2).otherwise(0)
    ).isEmpty()
    assert largest_partition_share(totals_df) < 0.2


def test_switches_are_counted_across_buckets_for_high_volume_author(
    spark, awkward_dir, all_partitions
):
    assert_matches_sql(
        insights.author_profiles(spark, awkward_dir), AUTHOR_PROFILES, awkward_dir
    )
