"""Mix sources using weights that change over the course of training. No Python runs on the executors.

Training time runs from 0 to 1. The integral of a source's weight over the full range determines its
target word count, and the integral up to a given time determines how many of those words are scheduled
by then. Each use of a document is assigned the time at which its source's cumulative word count reaches
it, and a range-partitioned sort by time produces the final order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.llm.identity import document_key, join_unique_documents
from feedsift.operators.joins import LookupTable, lookup_join
from feedsift.operators.ordering import (
    uniform,
    with_running_aggregates,
    with_global_running_sums,
)
from feedsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    persist_to_scratch,
)

_WORD = r"[^\x20\x09-\x0D]+"

# A document's position relative to the cutoff, where its source's last epoch reaches the target.
_BEFORE, _CUT, _AFTER = -1, 0, 1


@dataclass(frozen=True)
class MixOptions:
    """Options for mixing sources.

    `budget` is the size of the mix as a multiple of the corpus word count, `max_uses` limits how often
    a document is used, and `seed` controls the shuffle order within each source.
    """

    budget: float = 1.0
    max_uses: int = 3
    seed: int = 0


@dataclass(frozen=True)
class CurriculumPlan:
    """The documents of a mix and the schedule of their uses.

    `documents` has `key`, `doc_id`, `source`, `size`, `n_rows`, and the source's `source_size` and `target`.

    `uses` has one row per use of a document: `key`, `doc_id`, `size`, `n_rows`, the zero-based `epoch`,
    its `time`, and its `position`, which is the number of words before it in the mix.
    """

    documents: DataFrame
    uses: DataFrame


def _cumulative_areas(weights: Column) -> Column:
    """Return the cumulative area under a piecewise linear schedule at each of its points."""
    areas = F.transform(
        F.sequence(F.lit(1), F.size(weights) - 1),
        lambda i: (weights[i - 1] + weights[i]) / 2,
    )
    initial = F.array(F.lit(0.0))
    return F.aggregate(
        areas,
        initial,
        lambda acc, area: F.array_append(acc, F.element_at(acc, -1) + area),
    )


def _inverse_cdf(quantile: Column, weights: Column, areas: Column) -> Column:
    """Return the time at which the schedule reaches `quantile` of its total area, solving a quadratic in that segment."""
    target_area = quantile * F.element_at(areas, -1)
    segment = F.greatest(
        F.size(F.filter(areas, lambda area: area < target_area)) - 1, F.lit(0)
    )
    remainder = target_area - areas[segment]
    weight = weights[segment]
    final_weight = F.sqrt(
        F.greatest(
            weight**2 + 2 * (weights[segment + 1] - weight) * remainder, F.lit(0.0)
        )
    )
    return (
        segment + F.zeroifnull(F.try_divide(2 * remainder, weight + final_weight))
    ) / (F.size(weights) - 1)


def _build_source_schedules(documents: DataFrame, schedule: Column) -> DataFrame:
    sources = documents.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    numbered = with_global_running_sums(
        sources, F.col("source_key"), {"source_no": F.lit(1)}
    )
    raw_weights = F.coalesce(schedule.cast("array<double>"), F.array(F.lit(0.0)))
    is_valid = (F.size(raw_weights) > 0) & F.forall(
        raw_weights, lambda weight: weight.between(0, 1e150)
    )
    weights = F.when(
        F.size(raw_weights) == 1, F.concat(raw_weights, raw_weights)
    ).otherwise(raw_weights)
    weights = F.when(is_valid, weights).otherwise(
        F.raise_error("A schedule needs finite weights of 0 or more.")
    )
    scheduled = numbered.withColumn("source", F.col("source_key.source")).withColumn(
        "weights", weights
    )
    return scheduled.withColumn("areas", _cumulative_areas(F.col("weights"))).drop(
        "source", "source_no"
    )


def _allocate_targets(sources: DataFrame, options: MixOptions) -> DataFrame:
    """Allocate the budget by mean weight, redistributing any excess over a source's capacity until none remains."""
    sources, corpus_size = materialize_with_metrics(sources, F.sum("source_size"))
    weight = F.element_at("areas", -1) / (F.size("areas") - 1)
    capacity = F.col("source_size").cast("double") * options.max_uses
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= words_per_weight * weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, capacity)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (options.budget * corpus_size - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(capacity, words_per_weight * weight)
            )
        words_per_weight = next_words_per_weight


def _with_shuffled_prefix_sums(
    documents: DataFrame, group_cols: list[str], seed: int, **sums: Column
) -> DataFrame:
    """Add exclusive prefix sums within each group, with documents in a seeded random order."""
    shuffle_key = F.xxhash64("key", F.lit(seed))
    # Using sqrt(n) blocks for a source of n documents limits each task to about sqrt(n) of its rows.
    block = F.floor(uniform(shuffle_key) * F.sqrt("n_docs"))
    return with_running_aggregates(
        documents, group_cols, F.struct(shuffle_key, "key"), block, sums
    )


def _selection_struct(side: Column, size: Column, n_picked: Column) -> Column:
    return F.struct(
        side.alias("side"), size.alias("size"), n_picked.cast("long").alias("n_picked")
    )


def _fill_gap_greedily(way: Column, stock: Column) -> Column:
    """Reduce `way.gap` by as many documents from the size bucket `stock` as fit, and append them to `way.picks`."""
    n_picked = F.least(stock["count"], F.floor(way["gap"] / stock["size"]))
    picks = F.array_append(
        way["picks"], _selection_struct(stock["side"], stock["size"], n_picked)
    )
    updated = F.struct(
        (way["gap"] - n_picked * stock["size"]).alias("gap"), picks.alias("picks")
    )
    return F.when(n_picked > 0, updated).otherwise(way)


def _compute_cutoff_corrections(classified: DataFrame) -> DataFrame:
    """Count the documents to add to or remove from the last epoch, per source, side and size.

    There are two strategies for the document that spans the cutoff: exclude it and add later documents, or
    include it and remove earlier ones. Both greedily pick the longest documents that fit, and the one that
    ends closer to the target is used. Each strategy collects only counts for the sizes within its gap, so
    the array has no more entries than the cutoff document has words.
    """
    strategies = classified.filter(F.col("side") == _CUT).withColumn(
        "side", F.explode(F.lit([_BEFORE, _AFTER]))
    )
    is_included = F.col("side") == _BEFORE
    words_before_cutoff = F.col("rest") - F.col("offset")
    gap = F.when(is_included, F.col("size") - words_before_cutoff).otherwise(
        words_before_cutoff
    )
    initial = F.struct(
        gap.alias("gap"),
        F.array(_selection_struct(F.lit(_CUT), F.col("size"), is_included)).alias(
            "picks"
        ),
    )
    eligible_bucket = F.when(
        F.col("size") <= F.col("start.gap"), F.struct("size", "side", "count")
    )
    candidates = (
        strategies.select("source_key", "side", initial.alias("start"))
        .join(
            classified.groupBy("source_key", "side", "size").count(),
            ["source_key", "side"],
            "left",
        )
        .groupBy("source_key", "side", "start")
        .agg(F.sort_array(F.collect_list(eligible_bucket), asc=False).alias("stock"))
    )
    best = candidates.groupBy("source_key").agg(
        F.min(F.aggregate("stock", "start", _fill_gap_greedily)).alias("way")
    )
    return best.select("source_key", F.inline("way.picks"))


def _select_partial_epoch(layout: DataFrame, seed: int) -> DataFrame:
    """Select the documents that fill each target's remainder (`rest`): those before the cutoff, with corrections applied."""
    end = F.col("offset") + F.col("size")
    bucket_cols = ["source_key", "side", "size"]
    side = (
        F.when(end <= F.col("rest"), _BEFORE)
        .when(F.col("offset") <= F.col("rest"), _CUT)
        .otherwise(_AFTER)
    )
    classified = layout.withColumn("side", side)
    joined = lookup_join(
        classified, _compute_cutoff_corrections(classified), bucket_cols
    )
    is_before = F.col("side") == _BEFORE
    ranked = _with_shuffled_prefix_sums(
        joined.filter("n_picked IS NOT NULL"), bucket_cols, seed, rank=F.lit(1)
    )
    corrected = ranked.filter(is_before != (F.col("rank") < F.col("n_picked"))).drop(
        "rank"
    )
    return (
        joined.filter(is_before & F.col("n_picked").isNull())
        .unionByName(corrected)
        .drop("side", "n_picked")
    )


def _schedule_document_uses(documents: DataFrame, seed: int) -> DataFrame:
    """Sequence each source's documents into full epochs and one partial epoch, timing each use by its midpoint."""
    non_empty = documents.filter("size > 0").withColumn(
        "rest", F.col("target") % F.col("source_size")
    )
    layout = persist_to_scratch(
        _with_shuffled_prefix_sums(
            non_empty, ["source_key"], seed, offset=F.col("size")
        ),
        "mix-layout",
    )
    n_full_epochs = F.round(
        (F.col("target") - F.col("rest")) / F.col("source_size")
    ).cast("long")
    full_epochs = layout.filter(n_full_epochs > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_full_epochs - 1))
    )
    partial_epoch = _with_shuffled_prefix_sums(
        _select_partial_epoch(layout, seed).drop("offset"),
        ["source_key"],
        seed,
        offset=F.col("size"),
    )
    uses = full_epochs.unionByName(partial_epoch.withColumn("epoch", n_full_epochs))
    quantile = (
        F.col("epoch") * F.col("source_size") + F.col("offset") + F.col("size") / 2
    ) / F.col("target")
    time = _inverse_cdf(quantile, F.col("weights"), F.col("areas"))
    return uses.select("key", "doc_id", "size", "n_rows", "epoch", time.alias("time"))


def plan_curriculum(
    docs: DataFrame,
    schedule: Column,
    options: MixOptions = MixOptions(),
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> CurriculumPlan:
    """Plan how often and where each document is used. Sizes are counts of words delimited by ASCII whitespace.

    `schedule` is an array of a source's weights at evenly spaced times from start to end, which are
    linearly interpolated. It may reference the columns `source` and `source_no`, the zero-based index
    of the source in ascending order. A null schedule excludes the source.

    Documents are never split. If a target falls inside a long document, shorter ones make up the
    difference, so a source misses its target by at most half a document. Use counts of documents from
    the same source differ by at most one.

    A null source is treated as a separate source and sorts last. Text that is null or has no words has
    size 0 and is not used. Rows with the same id, source and text are deduplicated into one document and
    counted in `n_rows`. Ties in time are broken by id, nulls last, so the result is deterministic. Empty
    input produces empty output. Other columns are ignored, regardless of their names.
    """
    doc_sizes = docs.select(
        document_key(doc_id, source, text).alias("key"),
        F.struct(
            named(source).isNull().alias("is_null"), named(source).alias("source")
        ).alias("source_key"),
        F.zeroifnull(F.regexp_count(named(text), F.lit(_WORD)))
        .cast("long")
        .alias("size"),
    )
    doc_sizes = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("n_rows"))
    )
    sources = LookupTable(
        _allocate_targets(_build_source_schedules(doc_sizes, schedule), options)
    )
    documents = sources.join_to(doc_sizes, "source_key", "inner").withColumn(
        "doc_id", F.col("key.id")
    )
    uses = _schedule_document_uses(documents, options.seed)
    return CurriculumPlan(
        documents.select(
            "key",
            "doc_id",
            "source_key.source",
            "size",
            "n_rows",
            "source_size",
            "target",
        ),
        with_global_running_sums(
            uses, F.struct("time", "key", "epoch"), {"position": F.col("size")}
        ),
    )


def mix_documents(
    docs: DataFrame,
    schedule: Column,
    options: MixOptions = MixOptions(),
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the input rows unchanged, once per use planned by `plan_curriculum`, sorted by position."""
    uses = plan_curriculum(docs, schedule, options, doc_id, source, text).uses
    positions = uses.groupBy("key", "n_rows").agg(
        F.collect_list("position").alias("positions")
    )
    selected_docs = join_unique_documents(
        docs, document_key(doc_id, source, text), positions
    )
    return (
        selected_docs.select("row", F.explode("positions").alias("position"))
        .orderBy("position")
        .select("row.*")
    )
