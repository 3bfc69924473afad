"""Tests for the sequence tagger against exhaustive search and gold tags. The small training sets are synthetic."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedsift.cli import main
from feedsift.models import viterbi
from feedsift.models.sequence_tagger import viterbi_decode, train_sequence_tagger
from feedsift.operators.lemmas import INFLECTIONS
from feedsift.queries import learning
from feedsift.settings import INLINE_ENTRIES, configured
from feedsift.sources.tables import TEXT_COLUMN, table_path
from tests.support import (
    read_csv_rows,
    collect_sorted,
    sample_dir,
    count_shuffled_rows,
    table,
)

SENTENCES = [
    "The/DT leaves/NNS fell/VBD",
    "she/PRP leaves/VBZ the/DT saw/NN",
    "they/PRP saw/VBD the/DT trees/NNS",
    "they/PRP walked/VBD slowly/RB",
    "the/DT dogs/NNS barked/VBD loudly/RB",
]


def train_tagger(spark, path, sentences):
    tagged = [
        [dict(zip(("word", "tag"), token.split("/"))) for token in sentence.split()]
        for sentence in sentences
    ]
    edge_cases = [
        None,
        [],
        [None, {"word": None, "tag": "XX"}, {"word": "untagged", "tag": None}],
    ]
    rows = [
        (sample_id, None, "en", tokens, False)
        for sample_id, tokens in enumerate(tagged * 3 + edge_cases)
    ]
    return train_sequence_tagger(table(spark, "labelled_texts", rows), str(path))


def predict_tags(spark, tagger, texts):
    df = table(
        spark,
        "seq int, words array<string>",
        [(seq, text.split()) for seq, text in enumerate(texts)],
    )
    return [
        " ".join(tags)
        for tags in collect_sorted(tagger.tag(df, "words", "tags"), "tags")
    ]


def test_viterbi_decode_matches_exhaustive_search():
    rng = np.random.default_rng(0)
    for length in [*range(7)] * 20:
        transitions, emissions = rng.normal(size=(5, 5, 5)), rng.normal(
            size=(length, 4)
        )
        candidates = [
            rng.choice(4, rng.integers(1, 5), replace=False) for _ in range(length)
        ]
        path_scores = {
            tags: sum(row[tag] for row, tag in zip(emissions, tags))
            + transitions[[4, 4, *tags][:-1], [4, *tags], [*tags, 4]].sum()
            for tags in product(*candidates)
        }
        scores = [row[token_tags] for row, token_tags in zip(emissions, candidates)]
        assert tuple(viterbi_decode(candidates, scores, transitions)) == max(
            path_scores, key=path_scores.get
        )


def reference_viterbi(candidates, scores, transitions):
    boundary_tag = len(transitions) - 1
    best = {(boundary_tag, boundary_tag): (0.0, [])}
    for token_tags, token_scores in zip(
        [*candidates, [boundary_tag]], [*scores, [0.0]]
    ):
        prev_best, best = best, {}
        for (tag, score), ((first, second), (total, path)) in product(
            zip(token_tags, token_scores), prev_best.items()
        ):
            total = total + transitions[first, second, tag] + score
            if (second, tag) not in best or total > best[second, tag][0]:
                best[second, tag] = total, [*path, tag]
    return max(best.values(), key=lambda scored_path: scored_path[0])[1][:-1]


@pytest.mark.parametrize("list_cost", [0, 1000], ids=["lists", "table"])
@pytest.mark.parametrize(
    ("states_at_once", "noise"), [(500, 0), (500, 1), (2**21, 0), (2**21, 1)]
)
def test_batch_decoding_matches_per_text_decoding(
    monkeypatch, list_cost, states_at_once, noise
):
    monkeypatch.setattr(viterbi, "_LIST_COST", list_cost)
    monkeypatch.setattr(viterbi, "_STATES_AT_ONCE", states_at_once)
    rng = np.random.default_rng(1)
    # Without noise, the integer scores produce many ties.
    lengths = rng.integers(0, 12, 200)
    transitions = rng.integers(-3, 1, (7, 7, 7)).astype(float)
    transitions[[0, 4]] = transitions[2]
    widths = rng.integers(1, 7, lengths.sum())
    candidates = [np.sort(rng.choice(6, width, replace=False)) for width in widths]
    scores = [
        rng.integers(-2, 2, width) + noise * rng.random(width) for width in widths
    ]
    spans = [
        slice(end - length, end) for end, length in zip(np.cumsum(lengths), lengths)
    ]
    expected = [
        tag
        for span in spans
        for tag in reference_viterbi(candidates[span], scores[span], transitions)
    ]
    packed = viterbi.TagCandidates(
        np.cumsum(widths) - widths,
        widths,
        np.concatenate(candidates),
        np.concatenate(scores),
    )
    assert (
        viterbi.viterbi_decode_batch(
            lengths, packed, transitions, transitions[2]
        ).tolist()
        == expected
    )


def test_only_rare_words_require_a_join(spark, tmp_path):
    texts = [
        *["she saw the leaves"] * 500,
        "the zorbs glimed frobly",
        f"she saw the {'z' * 100}orbs",
    ]
    df = table(
        spark,
        "seq int, words array<string>",
        [(seq, text.split()) for seq, text in enumerate(texts)],
    )
    with configured(spark, {INLINE_ENTRIES.key: "4"}):
        tagged_df = train_tagger(spark, tmp_path, SENTENCES).tag(df, "words", "tags")
    tags = [" ".join(row.tags) for row in sorted(tagged_df.collect())]
    assert tags == [*["PRP VBD DT NNS"] * 500, "DT NNS VBD RB", "PRP VBD DT NNS"]
    assert count_shuffled_rows(tagged_df) <= len(texts) + 2


def test_tags_ambiguous_words_by_context_and_unseen_words_by_suffix(
    spark, tmp_path, any_size
):
    texts = [
        "she saw the leaves",
        "the zorbs glimed frobly",
        "",
        "they saw the trees " * 2000,
    ]
    tags = predict_tags(spark, train_tagger(spark, tmp_path, SENTENCES), texts)
    assert tags == [
        "PRP VBD DT NNS",
        "DT NNS VBD RB",
        "",
        " ".join(["PRP VBD DT NNS"] * 2000),
    ]


def test_defaults_to_noun_without_training_data(spark, tmp_path):
    assert predict_tags(spark, train_tagger(spark, tmp_path, []), ["they ran"]) == [
        "NN NN"
    ]


def test_cli_accepts_saved_tagger_and_lattice_speller(spark, tmp_path):
    train_tagger(spark, tmp_path / "tagger", SENTENCES)
    lemmas = [
        ("leaf", "n", None),
        ("leave", "v", None),
        ("saw", "v", "see"),
        ("saw", "n", None),
    ]
    terms = [(term, 10) for term in ("she", "saw", "the", "leaves")]
    for name, rows in (
        ("lemma_lexicon", lemmas),
        ("spell_terms", terms),
        ("stop_words", [("the", "en", 1)]),
    ):
        table(spark, name, rows).write.parquet(table_path(str(tmp_path), name))
    (tmp_path / "in.csv").write_text(
        f"{TEXT_COLUMN}\nShesaw the leaves\nShe leaves the saw\n"
    )
    path_args = [
        "--input",
        str(tmp_path / "in.csv"),
        "--output",
        str(tmp_path / "out"),
        "--lexicons",
        str(tmp_path),
    ]
    model_args = ["--speller", "lattice", "--tagger", str(tmp_path / "tagger")]
    main(["refine", *path_args, "--fix-spelling", "--lemmatize", *model_args])
    assert [record[-1] for record in read_csv_rows(tmp_path / "out")[1:]] == [
        "she see the leaf",
        "she leave the saw",
    ]


def reference_lemma(token, tag, lexicon):
    pos_class = {"J": "a", "V": "v", "R": "r"}.get(tag[0], "n")
    suffix_rules = [
        rule.split(">") for rule in [">", *INFLECTIONS.get(pos_class, "").split()]
    ]
    stems = [
        token.removesuffix(suffix) + replacement
        for suffix, replacement in suffix_rules
        if token.endswith(suffix)
    ]
    irregular_lemmas = lexicon.get((token, pos_class), set()) - {None}
    candidates = irregular_lemmas or [
        stem for stem in stems if None in lexicon.get((stem, pos_class), ())
    ]
    return min(candidates, key=lambda lemma: (len(lemma), lemma), default=token)


def test_tagger_outperforms_decision_list_on_held_out_data_and_lemmas_match_tags(
    spark, tmp_path
):
    data_dir = sample_dir("sf0.01")
    tokens = (
        learning.lemmatize_with_trained_tagger(spark, data_dir, str(tmp_path))
        .toArrow()
        .to_pylist()
    )
    lexicon = {}
    for entry in pq.read_table(table_path(data_dir, "lemma_lexicon")).to_pylist():
        lexicon.setdefault((entry["word"], entry["pos_class"]), set()).add(
            entry["lemma"]
        )
    assert all(
        row["lemma"] == reference_lemma(row["token"], row["tag"], lexicon)
        for row in tokens
    )

    tags = {
        (row["id"], row["pos"]): row["tag"]
        for row in tokens
        if row["source"] == "labelled_texts"
    }
    baseline_rows = learning.learn_pos_tagger(spark, data_dir).collect()
    assert set(tags) == {row[:2] for row in baseline_rows} and len(tokens) > len(tags)
    eval_rows = [row for row in baseline_rows if row.tag]
    n_correct = sum(tags[row[:2]] == row.tag for row in eval_rows)
    assert n_correct >= max(
        0.95 * len(eval_rows), sum(row.predicted == row.tag for row in eval_rows)
    )
    (report,) = pq.read_table(tmp_path / "report").to_pylist()
    assert (
        report["accuracy"] == n_correct / len(eval_rows)
        and report["unseen_accuracy"] >= 0.85
    )
