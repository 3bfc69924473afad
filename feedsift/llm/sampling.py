"""Deterministic, size-bounded sampling of labelled texts for training models that are then broadcast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsift.operators.joins import lookup_join
from feedsift.operators.ordering import force_repartition, uniform
from feedsift.sources.scratch import materialize

_BANDS_PER_DOUBLING = 8
_MIN_SAMPLE_KEY = 2.0**-64


@dataclass(frozen=True)
class SampleLimit:
    """Sample size limits: at most `max_rows` texts, with `max_bytes` split into equal per-label quotas.

    A label stops taking texts once it reaches its quota, and unused quota is split evenly among the other labels.
    A text larger than the whole quota is sorted last within its label, so it never displaces another text.
    """

    max_rows: int
    max_bytes: int


def bottom_k_filter(df: DataFrame, sample_key: Column, k: int) -> Column:
    """Return a predicate that keeps at least the `k` rows with the lowest `sample_key`, a uniform non-negative value.

    On its own, `orderBy().limit()` sends `k` rows from every partition to a single task. With this
    prefilter, that task receives at most about 10% more rows than it keeps, regardless of the partition
    count. Keys are counted in logarithmic buckets, so only a few hundred counts are collected to the driver.
    """
    bucket = F.floor(
        _BANDS_PER_DOUBLING * F.log2(F.greatest(sample_key, F.lit(_MIN_SAMPLE_KEY)))
    )
    for max_bucket, count in sorted(df.groupBy(bucket).count().collect()):
        k -= count
        if k <= 0:
            return bucket <= max_bucket
    return F.lit(True)


def _min_by_key(df: DataFrame) -> DataFrame:
    return df.groupBy("key").agg(
        *(F.min(name).alias(name) for name in df.drop("key").columns)
    )


def _sample_round_robin(examples: DataFrame, limit: SampleLimit) -> DataFrame:
    """Sample examples round-robin across labels up to `limit`, and add each one's sampling `weight`."""
    with_counts = lookup_join(examples, examples.groupBy("label").count(), "label")
    with_priority = with_counts.withColumn(
        "turn", uniform(F.col("key")) * F.col("count")
    )
    prefiltered = with_priority.filter(
        bottom_k_filter(with_priority, F.col("turn"), limit.max_rows)
    )
    candidates = prefiltered.orderBy("turn", "key").limit(limit.max_rows)
    with_demand = candidates.withColumn(
        "need", F.sum("size").over(Window.partitionBy("label"))
    )
    sort_cols = ("need", "label")
    # Max-min fair allocation: the smallest labels are taken in full, and the rest split the remaining bytes equally.
    remaining_bytes = limit.max_bytes - (
        F.sum("size").over(Window.orderBy(*sort_cols)) - F.col("need")
    )
    n_remaining_labels = F.dense_rank().over(Window.orderBy(*map(F.desc, sort_cols)))
    with_quota = with_demand.withColumn(
        "share", remaining_bytes / n_remaining_labels
    ).withColumn("share", F.max("share").over(Window.partitionBy()))
    label_window = Window.partitionBy("label").orderBy(
        F.col("size") > F.col("share"), "turn", "key"
    )
    sampled = with_quota.withColumn(
        "fits", F.sum("size").over(label_window) - F.col("size") < F.col("share")
    ).filter("fits")
    weight = F.col("count") / F.count("*").over(Window.partitionBy("label"))
    return sampled.select(*examples.drop("size").columns, weight.alias("weight"))


def balanced_sample(
    df: DataFrame, limit: SampleLimit, labels: DataFrame | None = None
) -> DataFrame:
    """Sample distinct pairs of `label` and full `text`, roughly balanced across labels as far as the data allows.

    The label comes from `df`, or from `labels`, which must have one row per `doc_id`. `weight` is the
    number of distinct pairs that each sampled pair represents. Other columns take their minimum across
    duplicates. Rows with a null label or text are excluded.

    Sampling is hash-based, so the result is independent of row order and partitioning. Only the
    sampled texts are shuffled, regardless of the number of labels.
    """
    texts = df.dropna(subset="text").withColumn("digest", F.xxhash64("text"))
    metadata = texts.withColumn("size", F.octet_length("text")).drop("text")
    if labels is not None:
        metadata = lookup_join(metadata, labels, "doc_id", "inner", costly=True)
    keyed = metadata.dropna(subset="label").withColumn(
        "key", F.xxhash64("digest", "label")
    )
    sampled = _sample_round_robin(materialize(_min_by_key(keyed)), limit)
    return force_repartition(
        _min_by_key(
            texts.select("digest", "text")
            .join(F.broadcast(sampled), "digest")
            .drop("digest")
        )
    )
