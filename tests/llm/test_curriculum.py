"""Tests for mixing sources according to weight schedules."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from feedsift.llm.curriculum import MixOptions, mix_documents, plan_curriculum
from feedsift.llm.queries import diverging_schedule
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SOURCE_SIZES = {
    "Zines": 300,
    "books": 30,
    "code": 2,
    "web": 200,
    "ünicode": 100,
    None: 40,
}
ROWS = [
    (
        1000 * (source_idx + 1) + doc_idx,
        generate_text(doc_idx, 5 + doc_idx % 30),
        source,
    )
    for source_idx, (source, count) in enumerate(SOURCE_SIZES.items())
    for doc_idx in range(count)
] + EDGE_CASE_ROWS


def test_sampled_source_sizes_approximate_capped_targets(spark):
    plan = plan_curriculum(
        with_conflicting_columns(documents(spark, ROWS)), diverging_schedule()
    )
    docs = plan.documents.collect()
    samples = plan.uses.orderBy("position").collect()
    sizes = Counter()
    for _, text, source in set(ROWS):
        sizes[source] += len(brute_force.split_words(text))
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(SOURCE_SIZES, [1, 2, 3, 1, 2, 3]))
    )
    assert targets["code"] == 3 * sizes["code"]
    assert {doc.source: doc.source_size for doc in docs} == sizes
    assert {doc.source: doc.target for doc in docs} == pytest.approx(targets)
    assert (len(docs), sum(doc.n_rows for doc in docs)) == (len(set(ROWS)), len(ROWS))

    sample_counts = Counter(sample.key for sample in samples)
    assert max(sample_counts.values()) == 3 and all(sample.size for sample in samples)
    for source, target in targets.items():
        source_docs = [doc for doc in docs if doc.source == source]
        assert (
            abs(sum(sample_counts[doc.key] * doc.size for doc in source_docs) - target)
            <= max(doc.size for doc in source_docs) / 2
        )
    assert [sample.position for sample in samples] == [
        0,
        *accumulate(sample.size for sample in samples[:-1]),
    ]
    assert [sample.time for sample in samples] == sorted(
        sample.time for sample in samples
    )
    assert "Python" not in get_physical_plan(plan.uses)


@pytest.mark.parametrize("budget", [0.3, 1.8])
def test_short_documents_fill_gap_left_by_long_document_at_target(spark, budget):
    sizes = [400] + [7] * 30 + [1] * 190
    rows = [
        (1000 * source + doc_idx, "a " * size, str(source))
        for source in range(12)
        for doc_idx, size in enumerate(sizes)
    ]
    samples = plan_curriculum(
        documents(spark, rows), F.lit([1]), MixOptions(budget=budget)
    ).uses.collect()
    sample_counts = Counter(sample.doc_id for sample in samples)
    for source in range(12):
        doc_counts = [
            sample_counts[1000 * source + doc_idx] for doc_idx in range(len(sizes))
        ]
        assert (
            abs(
                sum(count * size for count, size in zip(doc_counts, sizes))
                - budget * sum(sizes)
            )
            < 7
        )
        assert max(doc_counts) - min(doc_counts) == 1
    assert len({(sample.doc_id, sample.epoch) for sample in samples}) == len(samples)
    assert all(0 <= sample.time <= 1 for sample in samples)


def test_each_source_follows_its_schedule(spark):
    sources = ["falling", "rising", "peak", "steady", "unused"]
    docs = documents(
        spark, [(doc_id, "one word", sources[doc_id % 5]) for doc_id in range(2000)]
    )
    source_weights = {
        "falling": [2, 0],
        "rising": [0, 2],
        "peak": [0, 0, 4, 0, 0],
        "steady": [1],
    }
    schedule = F.coalesce(
        *(
            F.when(F.col("source") == source, F.lit(weights))
            for source, weights in source_weights.items()
        )
    )
    samples = plan_curriculum(docs, schedule, MixOptions(budget=0.8)).uses.collect()
    quarter_counts = Counter(
        (sources[sample.doc_id % 5], int(4 * sample.time)) for sample in samples
    )
    assert {
        source: [quarter_counts[source, quarter] for quarter in range(4)]
        for source in sources
    } == {
        "falling": [175, 125, 75, 25],
        "rising": [25, 75, 125, 175],
        "peak": [0, 200, 200, 0],
        "steady": [100] * 4,
        "unused": [0] * 4,
    }


def test_mix_follows_planned_order_regardless_of_partitioning(spark, large_data):
    docs = with_conflicting_columns(documents(spark, ROWS))
    mixed_df = mix_documents(docs.repartition(5), diverging_schedule())
    planned_df = plan_curriculum(
        documents(spark, ROWS[::-1]), diverging_schedule()
    ).uses.orderBy("position")
    rows = mixed_df.collect()
    assert [row.doc_id for row in rows] == [
        sample.doc_id for sample in planned_df.collect()
    ]
    assert mixed_df.columns == docs.columns and {row[:3] for row in rows} <= set(ROWS)


def test_rejects_negative_weight(spark):
    with pytest.raises(SparkRuntimeException, match="schedule"):
        plan_curriculum(documents(spark, EDGE_CASE_ROWS), F.lit([1, -1]))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]], ids=["no rows", "no words"])
def test_empty_input_produces_empty_mix(spark, rows):
    assert mix_documents(documents(spark, rows), diverging_schedule()).collect() == []
