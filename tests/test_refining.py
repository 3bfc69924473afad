"""Tests for the refine pipeline: options, outputs, CLI and incremental loads. Posts are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from feedsift.cli import main
from feedsift.operators.lexicons import Lexicons
from feedsift.operators.service import NO_PACING, Service
from feedsift.plans.archive import RefinedArchive
from feedsift.plans.dictionary import Dictionary
from feedsift.plans.refine import (
    Enrichment,
    RefineOptions,
    refine,
    refine_files,
    refine_to_csv,
)
from feedsift.sources.tables import POST_COLUMNS, TEXT_COLUMN, table_path
from tests.support import (
    collect_multiset,
    read_csv_rows,
    latest_export_dir,
    collect_sorted,
    make_posts_df,
    sample_dir,
    table,
)

TEXTS = [
    "Les amis sont dans la rue",
    "The RALLY!",
    "und der Hund",
    "It is a drone",
    "This is calm",
]


@pytest.mark.parametrize(
    "choice",
    [
        {"language_mode": "keep"},
        {"limit": -1},
        {"steps": ["stem"]},
        {"speller": "best"},
    ],
    ids=str,
)
def test_invalid_options_are_rejected(choice):
    with pytest.raises(ValueError):
        RefineOptions(**choice)


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (RefineOptions(text_column="body"), "no column 'body'"),
        (RefineOptions(language_mode="translate"), "needs a translation log"),
        (RefineOptions(label_stance=True), "needs a stance log"),
        (RefineOptions(), "needs the lexicon table 'stop_words'"),
    ],
)
def test_missing_inputs_raise_descriptive_errors(spark, options, message):
    with pytest.raises(ValueError, match=message):
        refine(make_posts_df(spark, TEXTS), options, Lexicons())


@pytest.mark.parametrize(
    ("limit", "kept"), [(2, [1, 3]), (0, [1, 3, 4]), (50, [1, 3, 4])]
)
def test_limit_applies_after_language_filter(spark, lexicons, limit, kept):
    assert (
        collect_sorted(
            refine(make_posts_df(spark, TEXTS), RefineOptions(limit=limit), lexicons),
            "seq",
        )
        == kept
    )


@pytest.mark.parametrize(
    "options",
    [
        RefineOptions(steps=["fix_spelling"]),
        RefineOptions(steps=["fix_spelling"], speller="context", limit=50),
        RefineOptions(label_stance=True),
    ],
    ids=["spelling", "context spelling with a limit", "stance model"],
)
def test_null_and_duplicate_keys_preserve_per_row_results(spark, tmp_path, options):
    rows = [
        (1, "the neutral"),
        (1, "the rally"),
        (1, "the rally"),
        (None, "the neutral"),
        (None, "the the"),
    ]
    posts_df = table(
        spark,
        f"seq bigint, {TEXT_COLUMN} string",
        [*rows, (1, "und der"), (None, None)],
    )
    terms_df = table(spark, "spell_terms", [("the", 9), ("rally", 5), ("neutral", 5)])
    lexicons = Lexicons.from_folder(spark, sample_dir("sf0.001"), spell_terms=terms_df)
    # The stub model returns the last word of the post.
    model = Service(
        lambda _: lambda prompt: prompt.split()[-1], str(tmp_path), pacing=NO_PACING
    )
    refined_df = refine(posts_df, options, lexicons, Enrichment(stance_model=model))
    assert collect_multiset(
        refined_df.select("seq", TEXT_COLUMN, "final_text")
    ) == Counter((key, text, text) for key, text in rows)
    if options.label_stance:
        assert all(
            (row.stance_category == "Neutral") == ("neutral" in row[TEXT_COLUMN])
            for row in refined_df.collect()
        )


def test_output_is_sorted_and_overwritten_even_by_empty_result(
    spark, lexicons, tmp_path
):
    options = RefineOptions(tag_topic=True)
    header = [*POST_COLUMNS, "subject_tag", "final_text"]
    refine_to_csv(
        make_posts_df(spark, TEXTS).repartition(3), str(tmp_path), options, lexicons
    )
    assert read_csv_rows(tmp_path) == [
        header,
        ["", "ann", "The RALLY!", "u1", "Protest/Activism", "the rally!"],
        ["", "ann", "It is a drone", "u3", "Military Action", "it is a drone"],
        ["", "ann", "This is calm", "u4", "General Conflict", "this is calm"],
    ]
    refine_to_csv(make_posts_df(spark, TEXTS[:1]), str(tmp_path), options, lexicons)
    assert read_csv_rows(tmp_path) == [header]


def test_refine_files_preserves_columns_and_reports_rejected_files(
    spark, lexicons, tmp_path
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "sentiment_text,lang,boosts\nThe ONE,de,007\nund der,en,1\nThe two,,2\n"
    )
    (input_dir / "b.csv").write_text("content\nThe lost\n")
    (input_dir / "c.csv").write_text("url,sentiment_text\nu,The three\n")
    refine_files(spark, str(input_dir), str(output_dir), RefineOptions(), lexicons)
    assert read_csv_rows(output_dir) == [
        [TEXT_COLUMN, "boosts", "url", "final_text"],
        ["The ONE", "007", "", "the one"],
        ["The two", "2", "", "the two"],
        ["The three", "", "u", "the three"],
    ]
    rejected_df = spark.read.json(f"{latest_export_dir(output_dir)}/_rejected/*.json")
    assert list(collect_multiset(rejected_df)) == [
        (f"file:{input_dir}/b.csv", "no_text_column")
    ]


def test_cli_collects_then_refines_with_builtin_lexicons(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    collected_dir = str(tmp_path / "collected")
    refined_dir = str(tmp_path / "refined")
    pages_path = table_path(data_dir, "page_log")
    feeds_path = table_path(data_dir, "feeds")
    main(
        [
            "collect",
            "--pages",
            pages_path,
            "--feeds",
            feeds_path,
            "--output",
            collected_dir,
        ]
    )
    flags = ["--limit", "7", "--remove-punctuation", "--convert-emojis", "--tag-topic"]
    main(["refine", "--input", collected_dir, "--output", refined_dir, *flags])
    header, *records = read_csv_rows(refined_dir)
    assert header == [*POST_COLUMNS, "subject_tag", "final_text"]
    assert len(records) == 7
    assert all(
        record[:4] in read_csv_rows(collected_dir) and not set(record[-1]) & set("#.!?")
        for record in records
    )


def test_cli_rejects_negative_limit(spark, capsys):
    with pytest.raises(SystemExit):
        main(["refine", "--input", "in", "--output", "out", "--limit", "-1"])
    assert "must not be negative" in capsys.readouterr().err


def test_merge_applies_out_of_order_upserts_and_deletes(spark, lexicons, tmp_path):
    def make_batch(*versions):
        return table(
            spark,
            "posts",
            [(seq, None, "ann", text, url) for seq, url, text in versions],
        )

    first_batch = make_batch(
        (1, "edited", "the draft"),
        (2, "deleted", "the post"),
        (9, "stays deleted", "und der"),
        (3, None, "the lost"),
    )
    second_batch = make_batch(
        (5, "edited", "the edit"),
        (6, "deleted", "und der"),
        (4, "stays deleted", "the old"),
        (7, "new", "the news"),
    )
    assert RefinedArchive(spark, str(tmp_path), lexicons).merge("first", first_batch)
    reopened = RefinedArchive(spark, str(tmp_path), lexicons)
    assert [
        reopened.merge("first", first_batch),
        reopened.merge("second", second_batch),
    ] == [False, True]
    assert reopened.store.loads == ["first", "second"]
    assert sorted(
        collect_multiset(reopened.posts().select("url", "final_text")).elements()
    ) == [
        ("edited", "edit"),
        ("new", "news"),
    ]
    assert collect_sorted(reopened.without_url(), TEXT_COLUMN) == ["the lost"]


def test_dictionary_learning_is_idempotent(spark, tmp_path):
    custom_lexicons = Lexicons.from_folder(
        spark,
        sample_dir("sf0.001"),
        spell_terms=table(spark, "spell_terms", [("the", 100), ("rare", 1)]),
    )
    posts_df = make_posts_df(spark, ["the Zorb"] * 5 + ["the rare typo"])
    assert Dictionary(spark, str(tmp_path), custom_lexicons).learn(posts_df)
    reopened = Dictionary(spark, str(tmp_path), custom_lexicons)
    assert not reopened.learn(posts_df.repartition(3))
    assert set(collect_multiset(reopened.terms())) == {
        ("the", 106, False),
        ("rare", 1, False),
        ("zorb", 5, True),
    }
