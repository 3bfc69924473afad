"""Tests for spelling correction and lemmatization without lexicon tables. The CSV input is synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from feedsift.cli import main
from feedsift.operators import spelling
from feedsift.operators.cleaning import CHARACTER_STEPS, clean_text
from feedsift.operators.lexicons import Lexicons
from feedsift.plans.refine import RefineOptions, refine
from feedsift.queries.refining import refine_without_lexicons
from feedsift.sources.tables import TEXT_COLUMN, read_table
from tests.support import read_csv_rows, collect_sorted, sample_dir, table


def test_spelling_and_lemmatize_flags_work_without_lexicons_and_reuse_saved_dictionary(
    spark, tmp_path, monkeypatch
):
    def run(texts, *cli_args):
        (tmp_path / "in.csv").write_text("\n".join([TEXT_COLUMN, *texts]))
        path_args = [
            "--input",
            str(tmp_path / "in.csv"),
            "--output",
            str(tmp_path / "out"),
        ]
        main(["refine", *path_args, "--fix-spelling", "--lemmatize", *cli_args])
        header, *records = read_csv_rows(tmp_path / "out")
        assert header == [TEXT_COLUMN, "final_text"]
        return records[-1][-1]

    texts = ["They stopped the rallies", "They were at the rally stop"] * 2
    dictionary_dir = str(tmp_path / "saved")
    dictionary_args = ["--min-term-count", "2", "--save-dictionary", dictionary_dir]
    assert (
        run([*texts, "The ralies were stoppde"], *dictionary_args)
        == "the rally be stop"
    )
    assert (
        "ralies"
        not in pq.read_table(f"{dictionary_dir}/spell_terms.parquet")[
            "term"
        ].to_pylist()
    )

    variant_columns = []
    original_with_variants = spelling._with_variants
    monkeypatch.setattr(
        spelling,
        "_with_variants",
        lambda *args: variant_columns.append(args[1]) or original_with_variants(*args),
    )
    monkeypatch.delattr(Lexicons, "count_dictionary")
    assert (
        run(["They stopped the ralies"], "--lexicons", dictionary_dir)
        == "they stop the rally"
    )
    assert variant_columns == ["word"]


def test_query_corrects_spelling_from_corpus_counts_and_mostly_matches_full_lemma_tables(
    spark,
):
    data_dir = sample_dir("sf0.01")
    full_lexicons = Lexicons.from_folder(spark, data_dir)
    refined_df = refine_without_lexicons(spark, data_dir)
    cleaned_df = refine(
        read_table(spark, data_dir, "posts"),
        RefineOptions(steps=CHARACTER_STEPS[1:]),
        full_lexicons,
    )
    word_counts = Counter(
        word
        for text in collect_sorted(cleaned_df, "final_text")
        for word in text.split()
    )
    frequent_terms = {word: count for word, count in word_counts.items() if count >= 5}
    speller = spelling.Speller(table(spark, "spell_terms", frequent_terms.items()))
    assert collect_sorted(refined_df, "spelled_text") == collect_sorted(
        speller.correct(cleaned_df, "final_text"), "final_text"
    )

    comparison_rows = (
        clean_text(refined_df, "spelled_text", ["lemmatize"], full_lexicons, "wanted")
        .drop("seq")
        .collect()
    )
    tokens = [
        token
        for row in comparison_rows
        for token in zip(*map(str.split, row), strict=True)
        if token[0] in frequent_terms
    ]
    agreement = Counter(
        (word != expected_lemma, lemma == expected_lemma)
        for word, lemma, expected_lemma in tokens
    )
    assert agreement[True, True] >= 0.8 * (
        agreement[True, True] + agreement[True, False]
    )
    assert agreement[False, True] >= 0.97 * (
        agreement[False, True] + agreement[False, False]
    )
