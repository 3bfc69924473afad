"""Approximate metrics from sketches and samples, for cases where an exact result is too expensive."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import shift_array_right
from feedsift.functions.stance import CATEGORIES
from feedsift.functions.text import coerce_text, split_normalized_words
from feedsift.functions.times import parse_iso_timestamp, to_utc_date
from feedsift.operators.ordering import top_n_per_group
from feedsift.sources.scratch import materialize_with_count, write_and_read
from feedsift.sources.tables import TEXT_COLUMN

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_AUTHOR_SKETCH_BITS = 14
_DAYS_PER_WEEK = 7

_PHRASE_SKETCH_MERGE_GROUPS = 512


def estimate_daily_authors(tagged_posts: DataFrame) -> DataFrame:
    """Estimate distinct authors per topic for each UTC day and for the trailing week ending on that day.

    The weekly estimate is the union of seven daily HyperLogLog sketches, so the posts are scanned once.
    """
    daily_sketches = (
        tagged_posts.filter(F.col("username").isNotNull())
        .groupBy(
            to_utc_date(parse_iso_timestamp(F.col("created_at"))).alias("posted"),
            "subject_tag",
        )
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("username"), _AUTHOR_SKETCH_BITS).alias(
                "authors"
            ),
        )
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(_DAYS_PER_WEEK - 1)))
        )
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.groupBy(
            F.date_add("posted", "days_later").alias("day"), "subject_tag"
        )
        .agg(
            F.max(F.when(is_same_day, F.col("n"))).alias("n_posts"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("authors"))).alias(
                "authors_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors_week"),
        )
        .filter(F.col("day").isNotNull() & F.col("n_posts").isNotNull())
    )


def estimate_frequent_phrases(
    refined_posts: DataFrame, inverse_support: int = 5000
) -> DataFrame:
    """Find the bigrams in `final_text` that account for at least 1 / `inverse_support` of all `n_total` bigrams.

    There are no false negatives. An `estimate` overcounts by less than half the threshold, so bigrams
    above half the threshold may appear as false positives. Only fixed-size sketches are shuffled.
    """
    # A frequent-items sketch of M slots overestimates by at most 3.5 / M of the total.
    max_items_tracked = math.ceil(2 * 3.5 * inverse_support)
    bigrams = refined_posts.select(
        split_normalized_words(F.col("final_text")).alias("words")
    ).select(
        F.inline(F.arrays_zip("words", shift_array_right(F.col("words"), -1))).alias(
            "first", "second"
        )
    )
    sketches = (
        bigrams.filter(F.col("second").isNotNull())
        .select(
            F.concat_ws(" ", "first", "second").alias("phrase"),
            (F.spark_partition_id() % _PHRASE_SKETCH_MERGE_GROUPS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.expr(f"approx_top_k_accumulate(phrase, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    merged_sketch = sketches.groupBy(F.lit(True).alias("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    top_phrases = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    ).alias("phrase", "estimate")
    return merged_sketch.select(top_phrases, "n_total").filter(
        F.col("estimate") * inverse_support >= F.col("n_total")
    )


def compute_length_quantiles(
    cleaned_posts: DataFrame,
    group_col: str,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute percentiles of raw and cleaned text length, grouped by `group_col`.

    Text length has low cardinality, so an exact histogram is as small as a sketch.
    """
    lengths = {
        "raw_chars": F.length(coerce_text(F.col(TEXT_COLUMN))),
        "clean_chars": F.length("final_text"),
    }
    kind_window = Window.partitionBy(group_col, "kind")
    histogram = (
        cleaned_posts.select(
            group_col, F.posexplode(F.array(*lengths.values())).alias("kind", "length")
        )
        .groupBy(group_col, "kind", "length")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(kind_window.orderBy("length")),
                "n_posts": F.sum("count").over(kind_window),
            }
        )
    )
    min_lengths = (
        F.min(F.when(F.col("kind") == kind, F.col("length"))).alias(name)
        for kind, name in enumerate(lengths)
    )
    return (
        histogram.withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(F.col("up_to") * 100 >= F.col("n_posts") * F.col("pct"))
        .groupBy(group_col, "pct", "n_posts")
        .agg(*min_lengths)
    )


def _sample_by_topic(
    tagged_posts: DataFrame, topic_sizes: dict[str, int], sample_size: int
) -> DataFrame:
    """Select the `sample_size` posts with the lowest hash in each topic, without sorting the whole topic.

    Only posts below a conservative hash threshold are ranked (Meng, "Scalable Simple Random Sampling and
    Stratified Sampling", 2013). If too few posts pass, the threshold is raised and sampling is retried.
    """
    sample_hash = F.xxhash64(F.lit("sample"), "seq")
    target_count = sum(min(size, sample_size) for size in topic_sizes.values())
    expected_candidates = sample_size + 8 * math.sqrt(sample_size) + 16
    while True:
        candidates = tagged_posts.filter(
            sample_hash / 2.0**64 + 0.5
            <= expected_candidates / _lookup_topic_size(topic_sizes)
        )
        ranked = top_n_per_group(
            candidates,
            ["subject_tag"],
            [sample_hash, F.col("seq")],
            sample_size,
            "_place",
        )
        sample, count = materialize_with_count(ranked.drop("_place"))
        if count >= target_count or expected_candidates >= max(topic_sizes.values()):
            return sample
        expected_candidates *= 2


def _lookup_topic_size(topic_sizes: dict[str, int]) -> Column:
    size_cases = (
        F.when(F.col("subject_tag") == topic, size)
        for topic, size in topic_sizes.items()
    )
    return F.coalesce(*size_cases, F.lit(None)).cast("long")


def estimate_stance_shares(
    tagged_posts: DataFrame,
    label_fn: Callable[[DataFrame], DataFrame],
    sample_path: str,
    sample_size: int = 2000,
) -> DataFrame:
    """Estimate each topic's stance shares from a reproducible random sample of its posts.

    Only the sample is passed to `label_fn`, which adds `stance_category`. The labelled sample is written to
    a new Parquet table at `sample_path`.
    """
    # Safe to collect: there is only one row per topic rule.
    topic_sizes = dict(tagged_posts.groupBy("subject_tag").count().collect())
    sample = write_and_read(
        label_fn(_sample_by_topic(tagged_posts, topic_sizes, sample_size)), sample_path
    )
    shares = (
        F.struct(
            F.lit(category).alias("stance_category"),
            F.avg((F.col("stance_category") == category).cast("int")).alias("share"),
        )
        for category in CATEGORIES
    )
    return (
        sample.groupBy("subject_tag")
        .agg(F.count("*").alias("n_sampled"), F.array(*shares).alias("shares"))
        .select("subject_tag", "n_sampled", F.inline("shares"))
        .select(
            "subject_tag",
            "stance_category",
            _lookup_topic_size(topic_sizes).alias("n_posts"),
            "n_sampled",
            "share",
        )
    )
