"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from feedsift.functions.stance import CATEGORIES
from feedsift.queries import insights
from feedsift.queries.cleaning_sql import CLEANED_TEXTS, TOPICS
from feedsift.queries.common_sql import CREATED_AT_TIMESTAMP, POST_TEXT
from feedsift.queries.languages_sql import LANGUAGES
from feedsift.queries.refining_sql import REFINED_POSTS
from feedsift.queries.stance_sql import FIRST_LABELS
from feedsift.reports import estimates
from tests.support import collect_multiset, run_sql, table


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_daily_authors(spark, awkward_dir):
    authors = defaultdict(list)
    sql = f"SELECT ({CREATED_AT_TIMESTAMP})::DATE AS day, subject_tag, username FROM posts JOIN ({TOPICS}) USING (seq)"
    for day, topic, username in fetch_sql_rows(
        f"{sql} WHERE day IS NOT NULL AND username IS NOT NULL", awkward_dir
    ):
        authors[day, topic].append(username)
    results = insights.approx_daily_authors(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(authors)
    for day, topic, n_posts, daily_estimate, weekly_estimate in results:
        weekly_authors = {
            name
            for days_ago in range(7)
            for name in authors.get((day - timedelta(days_ago), topic), [])
        }
        assert n_posts == len(authors[day, topic])
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(authors[day, topic])), len(weekly_authors)), rel=0.05, abs=2
        )


def test_daily_authors_at_high_cardinality(spark):
    day = (F.col("id") % 2 + 1).cast("string")
    posts_df = spark.range(200_000).select(
        F.concat(F.lit("2025-03-0"), day, F.lit("T00:00:00Z")).alias("created_at"),
        F.col("id").cast("string").alias("username"),
        F.lit("topic").alias("subject_tag"),
    )
    latest_row = (
        estimates.estimate_daily_authors(posts_df).orderBy(F.desc("day")).first()
    )
    assert (latest_row.authors_day, latest_row.authors_week) == pytest.approx(
        (100_000, 200_000), rel=0.05
    )


def assert_frequent_phrases(results, texts):
    counts = Counter(
        " ".join(bigram) for text in texts for bigram in pairwise(text.split())
    )
    total = counts.total()
    heavy_hitters = {
        phrase for phrase, count in counts.items() if count >= total / 5000
    }
    assert heavy_hitters and heavy_hitters <= {row.phrase for row in results}
    for phrase, estimate, n_total in results:
        assert n_total == total
        assert counts[phrase] >= total / 10_000 >= abs(estimate - counts[phrase])


def test_frequent_phrases(spark, awkward_dir):
    texts = run_sql(REFINED_POSTS, awkward_dir)["final_text"].to_pylist()
    assert_frequent_phrases(
        insights.approx_frequent_phrases(spark, awkward_dir).collect(), texts
    )


def test_frequent_phrases_when_sketch_exceeds_capacity(spark):
    rng = random.Random(0)
    texts = [
        " ".join(str(int(rng.paretovariate(0.15))) for _ in range(50))
        for _ in range(12_000)
    ]
    refined_df = table(spark, "final_text string", zip(texts)).repartition(4)
    assert_frequent_phrases(
        estimates.estimate_frequent_phrases(refined_df).collect(), texts
    )


def test_length_quantiles(spark, awkward_dir):
    sql = f"""SELECT lang, length({POST_TEXT}), length(final_text)
        FROM posts JOIN ({LANGUAGES}) USING (seq) JOIN ({CLEANED_TEXTS}) USING (seq)"""
    lengths = defaultdict(list)
    for lang, *length_pair in fetch_sql_rows(sql, awkward_dir):
        lengths[lang].append(length_pair)
    results = insights.approx_length_quantiles(spark, awkward_dir).collect()
    assert sorted(row[:2] for row in results) == [
        (lang, pct) for lang in sorted(lengths) for pct in (10, 50, 90, 99)
    ]
    for lang, pct, n_posts, *quantiles in results:
        assert n_posts == len(lengths[lang])
        for estimate, exact_lengths in zip(quantiles, zip(*lengths[lang])):
            assert estimate in exact_lengths
            assert (
                100 * sum(length < estimate for length in exact_lengths) / n_posts
                <= pct + 0.5
            )
            assert (
                100 * sum(length <= estimate for length in exact_lengths) / n_posts
                >= pct - 0.5
            )


def test_stance_shares_are_exact_when_all_posts_are_sampled(spark, awkward_dir):
    label_counts = Counter(
        fetch_sql_rows(
            f"SELECT subject_tag, stance_category FROM ({TOPICS}) JOIN ({FIRST_LABELS}) USING (seq)",
            awkward_dir,
        )
    )
    topic_sizes = Counter(topic for topic, _ in label_counts.elements())
    expected = [
        (topic, label, size, size, label_counts[topic, label] / size)
        for topic, size in topic_sizes.items()
        for label in CATEGORIES
    ]
    assert collect_multiset(
        insights.stance_share_estimate(spark, awkward_dir)
    ) == Counter(expected)


def test_large_topic_sample_is_unbiased_and_deterministic(spark, tmp_path):
    def add_stance_label(sample_df):
        return sample_df.withColumn(
            "stance_category",
            F.when(F.col("seq") < 30_000, "Neutral").otherwise("Unknown"),
        )

    def estimate_shares(num_partitions):
        tagged_df = spark.range(0, 100_000, 1, num_partitions).select(
            F.col("id").alias("seq"), F.lit("topic").alias("subject_tag")
        )
        return sorted(
            estimates.estimate_stance_shares(
                tagged_df, add_stance_label, f"{tmp_path}/{num_partitions}"
            ).collect()
        )

    rows = estimate_shares(3)
    assert rows == estimate_shares(8)
    assert {(row.n_posts, row.n_sampled) for row in rows} == {(100_000, 2000)}
    assert {
        row.stance_category: row.share for row in rows if row.share
    } == pytest.approx({"Neutral": 0.3, "Unknown": 0.7}, abs=0.05)
    assert spark.read.parquet(f"{tmp_path}/8").select("seq").distinct().count() == 2000
