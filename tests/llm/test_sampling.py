"""Tests for size-bounded training samples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedsift.llm.sampling import SampleLimit, bottom_k_filter, balanced_sample
from feedsift.operators.ordering import uniform
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_physical_plan
from tests.support import collect_multiset, table


@pytest.mark.parametrize("n_partitions", [1, 40])
def test_bottom_k_filter_keeps_smallest_keys_with_few_extra_rows(spark, n_partitions):
    df = spark.range(100_000, numPartitions=n_partitions).select(
        uniform(F.xxhash64("id")).alias("lot")
    )
    filtered_rows = sorted(df.filter(bottom_k_filter(df, F.col("lot"), 2000)).collect())
    assert filtered_rows[:2000] == df.orderBy("lot").limit(2000).collect()
    assert len(filtered_rows) < 2300


@pytest.mark.parametrize(
    ("n_rows", "expected"),
    [(1, [0.0]), (2, [0.0, 0.5, 0.5]), (9, [0.0, 0.5, 0.5, 7e12])],
)
def test_bottom_k_filter_handles_zero_keys_ties_and_fewer_than_k_rows(
    spark, n_rows, expected
):
    df = table(spark, "lot double", [(0.5,), (0.0,), (7e12,), (0.5,)])
    assert (
        sorted(
            row.lot
            for row in df.filter(bottom_k_filter(df, F.col("lot"), n_rows)).collect()
        )
        == expected
    )


def test_sample_is_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).select(
        (F.col("id") < 100).alias("label"), F.col("id").cast("string").alias("text")
    )
    limit = SampleLimit(max_rows=120, max_bytes=2**20)
    sample_df = balanced_sample(df, limit)
    assert collect_multiset(sample_df) == collect_multiset(
        balanced_sample(df.union(df).repartition(13), limit)
    )
    majority, minority = (
        sample_df.groupBy("label")
        .agg(F.count("*").alias("n"), F.sum("weight"))
        .orderBy("label")
        .collect()
    )
    assert majority.n + minority.n == 120 and 45 <= minority.n <= 75
    assert (majority[2], minority[2]) == pytest.approx((4900, 100))


def test_labels_of_any_size_are_joined_without_shuffle_join(spark, any_size):
    labels_df = table(
        spark,
        "doc_id bigint, label int",
        [(900, 1), (903, 1), (904, None), (907, 0), (None, 1), (1, 0)],
    )
    sample_df = balanced_sample(
        documents(spark, EDGE_CASE_ROWS).drop("source"),
        SampleLimit(10, 2**20),
        labels_df,
    )
    expected = {
        (doc_id, text, int(doc_id == 903), 1.0): 1
        for doc_id, text, _ in EDGE_CASE_ROWS
        if doc_id in (903, 907)
    }
    assert (
        collect_multiset(sample_df.select("doc_id", "text", "label", "weight"))
        == expected
    )
    assert "hashpartitioning(doc_id" not in get_physical_plan(sample_df)


def test_sampling_stops_once_byte_limit_is_reached(spark):
    df = spark.range(100).select(
        F.lit(0).alias("label"),
        F.lpad(F.col("id").cast("string"), 10, "x").alias("text"),
    )
    assert balanced_sample(df, SampleLimit(max_rows=50, max_bytes=35)).count() == 4


def test_oversized_text_does_not_displace_other_texts(spark):
    short_rows = [
        (label, f"{label} {i}") for label in ("de", "en", "fr") for i in range(50)
    ]
    df = table(
        spark,
        "label string, text string",
        [*short_rows, ("xx", "x" * 9000), ("de", "y" * 9000)],
    )
    sample_df = balanced_sample(df, SampleLimit(max_rows=500, max_bytes=2000))
    assert set(collect_multiset(sample_df.select("label", "text"))) >= {
        *short_rows,
        ("xx", "x" * 9000),
    }
