"""Tests for spelling correction against brute-force references. The words and injected typos are synthetic."""

from __future__ import annotations

import random
import time
from itertools import product

import pyarrow as pa
from pyspark.sql import functions as F

from feedsift.functions.edits import bounded_damerau_levenshtein
from feedsift.models.context_spelling import ContextSpeller
from feedsift.operators import joins
from feedsift.operators.alignment import word_edit_distance, word_distances
from feedsift.operators.cleaning import CHARACTER_STEPS
from feedsift.operators.lexicons import Lexicons
from feedsift.operators.spelling import Speller, spell_index
from feedsift.plans.refine import RefineOptions, refine
from feedsift.reports.cleaning import compute_error_rates, count_spelling_errors
from feedsift.sources.tables import TEXT_COLUMN, read_table
from tests.support import (
    collect_multiset,
    collect_sorted,
    make_posts_df,
    sample_dir,
    table,
)

LETTERS = "abé𝐁"


def generate_single_edits(word):
    for i in range(len(word) + 1):
        head, tail = word[:i], word[i:]
        yield from (head + tail[1:], head + tail[1:2] + tail[:1] + tail[2:])
        yield from (
            head + letter + rest for letter in LETTERS for rest in (tail, tail[1:])
        )


def edit_neighbourhood(word):
    """Map every string within two successive edits of ``word`` to its minimum edit distance."""
    single_edits = set(generate_single_edits(word))
    return (
        {
            double_edit: 2
            for edit in single_edits
            for double_edit in generate_single_edits(edit)
        }
        | dict.fromkeys(single_edits, 1)
        | {word: 0}
    )


def corrected(text, counts):
    def find_best_match(word):
        candidates = [
            (distance, -counts[term], term)
            for term, distance in edit_neighbourhood(word).items()
            if term in counts
        ]
        return min(candidates)[::2] if candidates else None

    def correct_word(word):
        cost, result = find_best_match(word) or (3, word)
        split_points = [
            i for i in range(1, len(word)) if word[:i] in counts and word[i:] in counts
        ]
        if cost > 1 and split_points:
            best_split = max(
                split_points, key=lambda i: counts[word[:i]] * counts[word[i:]]
            )
            return 1, f"{word[:best_split]} {word[best_split:]}"
        return cost, result

    words, results = text.split(), []
    while words:
        word = words.pop(0)
        merged_match = find_best_match(word + words[0]) if words else None
        if (
            merged_match
            and merged_match[0] + 1 < correct_word(word)[0] + correct_word(words[0])[0]
        ):
            results.append(merged_match[1])
            words.pop(0)
        else:
            results.append(correct_word(word)[1])
    return " ".join(results)


def generate_random_words(rng, count, lengths):
    return ["".join(rng.choices(LETTERS, k=rng.choice(lengths))) for _ in range(count)]


def test_edit_distance_matches_brute_force_on_short_strings(spark):
    words = [
        "".join(letters)
        for size in range(6)
        for letters in product(LETTERS[1:], repeat=size)
    ]
    expected = {
        (a, b, distances.get(b))
        for a in words[::5]
        for distances in [edit_neighbourhood(a)]
        for b in words
    }
    pairs_df = table(spark, "a string, b string", expected).repartition(8)
    assert (
        set(
            collect_multiset(
                pairs_df.withColumn(
                    "distance",
                    bounded_damerau_levenshtein(F.col("a"), F.col("b"), F.lit(0)),
                )
            )
        )
        == expected
    )


def test_spell_index_finds_all_terms_within_two_edits(spark):
    rng = random.Random(0)
    words = set(generate_random_words(rng, 60, range(1, 13)))
    neighbourhoods = {word: edit_neighbourhood(word) for word in words}
    terms = {
        term
        for neighbourhood in neighbourhoods.values()
        for term in rng.sample(sorted(neighbourhood), 20)
    }
    terms_df = table(spark, "spell_terms", [(term, 1) for term in terms])
    candidates_df = Speller(terms_df, spell_index(terms_df)).candidates(
        table(spark, "word string", zip(words))
    )
    expected = {
        (word, term, neighbourhoods[word][term])
        for word in words
        for term in terms & neighbourhoods[word].keys()
    }
    assert collect_multiset(
        candidates_df.select("word", "term", "distance")
    ) == dict.fromkeys(expected, 1)


def test_correction_matches_brute_force(spark):
    rng = random.Random(1)
    counts = {
        term: 2 * 10**10 + rng.randrange(3)
        for term in generate_random_words(rng, 70, range(5, 9))
    }
    terms = sorted(counts)

    def generate_fragment():
        term = rng.choice(terms)
        split_point = rng.randrange(1, 5)
        return rng.choice(
            [
                term,
                term + rng.choice(terms),
                f"{term[:split_point]} {term[split_point:]}",
                *generate_random_words(rng, 3, (2, 3, 4)),
            ]
        )

    texts = [
        "",
        " ".join(terms),
        *(
            " ".join(generate_fragment() for _ in range(rng.randrange(7)))
            for _ in range(60)
        ),
    ]
    speller = Speller(table(spark, "spell_terms", counts.items()))
    assert collect_sorted(
        speller.correct(make_posts_df(spark, texts), TEXT_COLUMN), TEXT_COLUMN
    ) == [corrected(text, counts) for text in texts]


def word_errors(hypothesis, reference):
    costs = list(range(len(reference) + 1))
    for word in hypothesis:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, reference_word in enumerate(reference):
            costs.append(
                min(
                    costs[i] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (word != reference_word),
                )
            )
    return costs[-1]


def test_word_edit_distance_matches_brute_force(spark):
    rng = random.Random(2)
    pairs = [
        [generate_random_words(rng, rng.randrange(size), (1, 2)) for _ in "ab"]
        for size in (1, 5, 9, 300) * 20
    ]
    pairs_df = table(
        spark,
        "seq int, a array<string>, b array<string>",
        [(seq, *pair) for seq, pair in enumerate(pairs)],
    )
    assert collect_sorted(pairs_df, word_edit_distance(F.col("a"), F.col("b"))) == [
        word_errors(*pair) for pair in pairs
    ]


def test_word_distances_are_exact_for_short_and_repetitive_sequences():
    rng = random.Random(3)
    short_sequences = [
        list(words) for size in range(5) for words in product("ab", repeat=size)
    ]
    pairs = [
        *product(short_sequences, short_sequences),
        *([rng.choices("ab", [30, 1], k=size) for size in (90, 97)] for _ in range(40)),
    ]
    arrays = (pa.array(column, pa.list_(pa.string())) for column in zip(*pairs))
    assert word_distances(*arrays).tolist() == [word_errors(*pair) for pair in pairs]


def test_alignment_is_fast_for_long_text_with_few_errors():
    reference = [f"word{i}" for i in range(200_000)]
    hypothesis = ["wrong", *reference[1:90_000], *reference[90_001:], "extra"]
    start_time = time.process_time()
    assert word_distances(
        pa.array([hypothesis, reference[:5]]), pa.array([reference] * 2)
    ).tolist() == [3, 199_995]
    assert time.process_time() - start_time < 1


def test_correction_is_scored_against_proofread_posts(spark):
    terms_df = table(spark, "spell_terms", [("the", 9), ("rally", 5), ("ended", 5)])
    pairs = [
        ("Teh ral ly endd!", "The rally ended."),
        ("Sally ended", "Sally ended"),
        ("the", "?"),
        ("", ""),
    ]
    rows = [
        (i, *pair, False)
        for i, pair in enumerate([*pairs, (None, "the"), ("the", None)])
    ]
    lexicons = Lexicons.from_folder(spark, sample_dir("sf0.001"), spell_terms=terms_df)
    errors_df = count_spelling_errors(table(spark, "proofread_posts", rows), lexicons)
    assert sorted(collect_multiset(errors_df)) == [
        (0, 3, 4, 0, "better"),
        (1, 2, 0, 1, "worse"),
        (2, 0, 1, 1, "same"),
        (3, 0, 0, 0, "same"),
    ]
    assert tuple(compute_error_rates(errors_df).first()) == (4, 5, 1.0, 0.4, 1)


def test_best_splits_compares_frequency_products_without_precision_loss(spark):
    large_count = 2**62
    counts = {
        "aaa": large_count - 1,
        "bbbccc": large_count + 1,
        "aaabbb": large_count,
        "ccc": large_count,
    }
    splits_df = Speller(table(spark, "spell_terms", counts.items())).best_splits(
        table(spark, "word string", [("aaabbbccc",)])
    )
    assert splits_df.first()["split"] == "aaabbb ccc"


def test_context_speller_corrects_words_that_frequency_speller_gets_wrong(spark):
    phrases = [
        "we sail the boat home",
        "they wear a coat outside",
        "you milk one goat daily",
    ]
    counts = {word: 100 for phrase in phrases for word in phrase.split()} | {
        "boat": 5000
    }
    terms_df = table(spark, "spell_terms", counts.items())
    misspelled = [
        "we sail the xoat home",
        "they wear a xoat outside",
        "you milk one xoat daily",
        "out side theywear zzzzzzz",
    ]
    speller = ContextSpeller(terms_df, table(spark, "text string", zip(phrases * 40)))
    assert collect_sorted(
        speller.correct(make_posts_df(spark, misspelled), TEXT_COLUMN), TEXT_COLUMN
    ) == [*phrases, "outside they wear zzzzzzz"]
    assert (
        Speller(terms_df)
        .best_matches(table(spark, "word string", [("xoat",)]))
        .first()["term"]
        == "boat"
    )


def test_bigram_lookups_are_deduplicated_across_contexts(
    spark, large_data, monkeypatch
):
    join_row_counts = []
    salted_join = joins.salted_join

    def salted_join_spy(left_df, right_df, keys, *args):
        if keys == ["first", "second"]:
            join_row_counts.append(left_df.count())
        return salted_join(left_df, right_df, keys, *args)

    neighbours = [letter * 6 for letter in "defhijklnp"]
    terms = [(term, 10) for term in (*neighbours, "boat", "coat", "goat", "moat")]
    expected = [
        f"{before} goat {after}" for before in neighbours for after in neighbours
    ]
    speller = ContextSpeller(
        table(spark, "spell_terms", terms), table(spark, "text string", zip(expected))
    )
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    misspelled_df = make_posts_df(
        spark, [text.replace("goat", "xoat") for text in expected]
    )
    assert (
        collect_sorted(speller.correct(misspelled_df, TEXT_COLUMN), TEXT_COLUMN)
        == expected
    )
    # On each side, every neighbour is paired with four candidate terms and their shared suffix.
    assert sum(join_row_counts) == 2 * len(neighbours) * 5


def test_context_speller_outperforms_frequency_speller_on_held_out_posts(
    spark, lexicons
):
    posts_df = refine(
        read_table(spark, sample_dir("sf0.01"), "posts"),
        RefineOptions(steps=CHARACTER_STEPS),
        lexicons,
    )
    texts = sorted(set(collect_sorted(posts_df, "final_text")))
    rng = random.Random(0)
    rng.shuffle(texts)
    terms = {row.term for row in lexicons.table("spell_terms").collect()}
    held_out = [
        words
        for words in map(str.split, texts[:900])
        if len(words) > 5 and terms >= set(words)
    ]
    misspelled_df = make_posts_df(
        spark,
        [" ".join([*words[:3], words[3][:-1] + "q", *words[4:]]) for words in held_out],
    )

    def compute_accuracy(speller):
        corrected_texts = collect_sorted(
            speller.correct(misspelled_df, TEXT_COLUMN), TEXT_COLUMN
        )
        return sum(
            text.split() == words for text, words in zip(corrected_texts, held_out)
        ) / len(held_out)

    corpus_df = table(spark, "text string", zip(texts[900:]))
    assert (
        compute_accuracy(ContextSpeller(lexicons.table("spell_terms"), corpus_df))
        > compute_accuracy(lexicons.speller) + 0.05
    )
