"""Test the lattice speller against exhaustive search and proofread posts. The misspelled texts are synthetic."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from feedsift.models.lattice_spelling import (
    LatticeSpeller,
    cheapest_path,
    cheapest_reading,
)
from feedsift.operators.cleaning import CHARACTER_STEPS, clean_text
from feedsift.queries.learning import repair_word_boundaries
from feedsift.sources.tables import TEXT_COLUMN, read_table
from tests.support import collect_sorted, make_posts_df, sample_dir, table
from tests.test_spelling import word_errors

ARC_FIELDS = ("end", "start", "cost", "text")
PHRASES = [
    "the rally began before dawn",
    "sally joined the protest",
    "we sail the boat",
    "they wear a coat outside",
]
EXPECTED_CORRECTIONS = {
    "therallybeganbeforedawn": "the rally began before dawn",
    "theprotsetbeganbefre dawn": "the protest began before dawn",
    "the pro te st be gan": "the protest began",
    "the prot esst": "the protest",
    "sally  joined\tthe rally": "sally joined the rally",
    "we sail the xoat": "we sail the boat",
    "they wear a xoat outside": "they wear a coat outside",
    "zzzyzx 東京": "zzzyzx 東京",
    "the rally": "the rally",
    "": "",
    "theboat" * 300: " ".join(["the boat"] * 300),
}


def enumerate_paths(arcs, start, end):
    if start == end:
        yield 0, ()
    for arc in (arc for arc in arcs if arc["start"] == start):
        yield from (
            (arc["cost"] + cost, (arc["text"], *texts))
            for cost, texts in enumerate_paths(arcs, arc["end"], end)
        )


def test_cheapest_path_matches_exhaustive_search():
    rng = random.Random(0)
    for length in [*range(8)] * 40:
        spans = [
            (end, start)
            for end in range(length + 1)
            for start in range(end)
            if rng.random() < 0.45
        ]
        arcs = [
            {
                "end": end,
                "start": start,
                "cost": rng.randint(-4, 4),
                "text": f"{start}-{end}",
            }
            for end, start in spans
        ]
        path_costs = {
            " ".join(texts): cost for cost, texts in enumerate_paths(arcs, 0, length)
        }
        best = cheapest_path(arcs, length)
        assert (
            path_costs[best["text"]] == best["cost"] == min(path_costs.values())
            if path_costs
            else best is None
        )


def test_sparse_lattice_matches_full_lattice_including_tie_breaks():
    rng = random.Random(0)
    for length in [*range(1, 10)] * 100:
        words = [f"w{i}" for i in range(length)]
        spans = [
            (end, start)
            for end in range(length + 1)
            for start in range(max(end - 3, 0), end)
        ]
        correction_arcs = [
            (*span, -rng.randint(1, 3), f"{span}{suffix}")
            for span in spans
            for suffix in "ab"
            if rng.random() < 0.2
        ]
        identity_arcs = [(i + 1, i, 0, word) for i, word in enumerate(words)]
        sparse_lattice, full_lattice = (
            [dict(zip(ARC_FIELDS, arc)) for arc in sorted(arcs)]
            for arcs in (correction_arcs, correction_arcs + identity_arcs)
        )
        assert (
            cheapest_reading(sparse_lattice, " ".join(words))
            == cheapest_path(full_lattice, length)["text"]
        )


def test_prefilter_keeps_words_within_one_edit_and_drops_distant_words(spark):
    terms = ["a", "to", "the", "boat", "rally", "protest", "東京𠮷大学"]
    variants = set()
    for head, tail in (
        (term[:i], term[i:]) for term in terms for i in range(len(term) + 1)
    ):
        variants |= {
            head + suffix
            for suffix in (
                tail,
                tail[1:],
                f"x{tail}",
                f"x{tail[1:]}",
                tail[1::-1] + tail[2:],
            )
        }
    spell_terms_df = table(spark, "spell_terms", [(term, 1) for term in terms])
    speller = LatticeSpeller(spell_terms_df, table(spark, "text string", []))
    words_df = table(
        spark, "word string", zip([*variants, "joinedthe", "beganbefore", "zzzyzx"])
    )
    assert {
        row.word for row in speller._near_a_term(words_df, F.col("word")).collect()
    } == variants


def test_corrects_word_boundaries_and_preserves_names(spark, any_size):
    term_counts = {
        word: 100 for phrase in PHRASES for word in phrase.split() if word != "sally"
    } | {"other": 10**6}
    corpus_df = table(
        spark,
        "text string",
        [(f"{phrase} {i}",) for phrase in PHRASES for i in range(50)],
    )
    speller = LatticeSpeller(
        table(spark, "spell_terms", term_counts.items()), corpus_df
    )
    assert collect_sorted(
        speller.correct(make_posts_df(spark, EXPECTED_CORRECTIONS), TEXT_COLUMN),
        TEXT_COLUMN,
    ) == list(EXPECTED_CORRECTIONS.values())


def test_outperforms_nearest_term_baseline_on_held_out_posts(spark, tmp_path, lexicons):
    data_dir = sample_dir("sf0.01")
    corrected = {
        row[:2]: row.corrected
        for row in repair_word_boundaries(spark, data_dir, str(tmp_path)).collect()
    }
    held_out_df = read_table(spark, data_dir, "proofread_posts").filter("held_out")
    assert (
        len(corrected)
        == read_table(spark, data_dir, "posts").count() + held_out_df.count()
    )

    cleaned_df = held_out_df.dropna()
    for column in ("text", "meant_text"):
        cleaned_df = clean_text(cleaned_df, column, CHARACTER_STEPS, lexicons, column)
    texts = [
        (row.text, corrected["proofread_posts", row.proof_id], row.meant_text)
        for row in cleaned_df.collect()
    ]
    tokenized = [tuple(map(str.split, row)) for row in texts]
    terms = {row.term for row in lexicons.table("spell_terms").collect()}
    assert all(
        set(predicted) - set(original) <= terms for original, predicted, _ in tokenized
    )

    errors_before, errors_after = (
        [word_errors(row[version], row[2]) for row in tokenized] for version in (0, 1)
    )
    boundary_error_indices = [
        i
        for i, (original, _, reference) in enumerate(tokenized)
        if len(original) != len(reference)
    ]
    n_worse = sum(new > old for old, new in zip(errors_before, errors_after))
    assert sum(errors_after) <= 0.7 * sum(errors_before) and n_worse <= 0.12 * len(
        tokenized
    )
    assert sum(errors_after[i] for i in boundary_error_indices) <= 0.5 * sum(
        errors_before[i] for i in boundary_error_indices
    )
    lattice_metrics, baseline_metrics = (
        pq.read_table(tmp_path / "report").sort_by("speller").to_pylist()
    )
    assert (
        lattice_metrics["rate_after"]
        == sum(errors_after) / lattice_metrics["n_words"]
        < baseline_metrics["rate_after"]
    )
    assert lattice_metrics["n_worse"] == n_worse < baseline_metrics["n_worse"]
