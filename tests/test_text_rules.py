"""Tests for the text rules on hand-written, random and pathological inputs. All texts are synthetic."""

from __future__ import annotations

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedsift.functions import grammar, text
from feedsift.functions.stance import DEFAULT_STANCE_PROMPT, StanceQuestion, error_label
from feedsift.functions.topics import DEFAULT_TOPICS, TopicRules
from feedsift.operators.cleaning import CHARACTER_STEPS, clean_text, stabilize
from feedsift.operators.emoji import EmojiNamer
from feedsift.operators.language import WordListDetector
from feedsift.sources.tables import TEXT_COLUMN
from tests.support import collect_sorted, make_posts_df, table


def topic(value):
    return DEFAULT_TOPICS.topic(F.lower(value))


CASES = {
    text.coerce_text: {None: "nan", "": ""},
    text.strip_markup: {
        "<p>a</p><p>b &amp; c</p>": "ab &amp; c",
        "x<a\nb>y <>": "xy <>",
        "1 < 2 <b>z": "1 < 2 z",
        "<>x>": "",
    },
    text.flatten_newlines: {"\t a\n\nb\xa0": "a  b"},
    text.remove_artifacts: {
        "RE: &quot;Quote&quot; more:": " e mo",
        ":fire:": ":fi",
        "ququotot": "quot",
    },
    text.remove_urls: {
        "see https://a.example/x, ok": "see  ok",
        "HTTP://A.EXAMPLE awww.nice www.": "HTTP://A.EXAMPLE a www.",
        "www.a.example\xa0next": "\xa0next",
    },
    text.remove_html_tags: {
        "x<a\nb>y <>": "x<a\nb>y ",
        "1 < 2 <b>z": "1 z",
        "x<a\rb>y": "xy",
    },
    text.remove_social_tags: {
        "@bob@host.example #café!": ".example !",
        "a@b.com it&#39;s": "a.com it&;s",
    },
    text.remove_numbers: {"F16 3.5 ٣ x²": "F .  x²"},
    text.remove_punctuation: {
        "don't co-op a_b é👍": "dont coop a_b é",
        "e\N{COMBINING ACUTE ACCENT} x²": "e x²",
    },
    text.normalize_whitespace: {"\xa0a \t\n b\x1f": "a b", " ": ""},
    text.hashtags: {"#A#b it&#39;s # x#É_1": ["a", "b", "é_1"]},
    text.mentions: {"@Ann@host a@b /@c 𝐁@d (@É)": ["ann", "é"]},
    text.link_hosts: {
        "https://WWW.A.example/x www.www.b, http://é": ["a.example", "www.b"]
    },
    text.character_ngrams: {
        "A𝐁_": ["a", "𝐁", "_a", "a𝐁", "𝐁_", "_a𝐁", "a𝐁_"],
        "12": [],
    },
    grammar.tokens: {
        "Don't co-op--it's 's": ["Do", "n't", "co-op", "-", "-", "it", "'s", "'", "s"],
        "n't we'll've 𝐁's": ["n't", "we'll", "'ve", "𝐁", "'s"],
    },
    grammar.pos_class: {"VBD": "v", "RP": "r", "JJS": "a", "DT": "n"},
    topic: {
        "Missile near the EMBASSY": "Protest/Activism",
        "generally calm": "Protest/Activism",
        "#DroneStrike": "Military Action",
        "talks resume": "General Conflict",
        None: "General Conflict",
    },
    DEFAULT_STANCE_PROMPT.reply_label: {
        '{"label": "ANTI-IRAN"}': "Anti-Iran",
        "not pro-iran, rather neutral": "Pro-Iran",
        "Pro Iran": "Unknown",
        None: "Unknown",
    },
    error_label: {"request 14290 failed": "Retry_Needed", "timeout": "Unknown"},
}


def apply_rule(spark, rule, texts):
    return collect_sorted(make_posts_df(spark, texts), rule(F.col(TEXT_COLUMN)))


@pytest.mark.parametrize("rule", CASES, ids=lambda rule: rule.__name__)
def test_rule_returns_expected_output(spark, rule):
    assert apply_rule(spark, rule, CASES[rule]) == list(CASES[rule].values())


# Limited to blocks that are consistent across all Unicode versions in use.
CHARACTERS = st.one_of(
    st.sampled_from("<>\n "),
    st.characters(max_codepoint=0x52F),
    st.characters(min_codepoint=0x2000, max_codepoint=0x218B),
    st.characters(min_codepoint=0x1D400, max_codepoint=0x1D7FF),
)
REFERENCE_RULES = {
    text.normalize_whitespace: lambda value: " ".join(value.split()),
    text.pieces: str.split,
    text.flatten_newlines: lambda value: " ".join(value.split("\n")).strip(),
    text.remove_numbers: lambda value: "".join(c for c in value if not c.isdecimal()),
    text.remove_punctuation: lambda value: "".join(
        c for c in value if c.isalnum() or c.isspace() or c == "_"
    ),
    text.remove_html_tags: lambda value: re.sub("<[^>\n]*>", "", value),
}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text(CHARACTERS, max_size=30), min_size=20, max_size=40))
def test_character_classes_match_python_reference(spark, texts):
    results = apply_rule(
        spark, lambda value: F.struct(*(rule(value) for rule in REFERENCE_RULES)), texts
    )
    assert list(map(list, results)) == [
        [rule(value) for rule in REFERENCE_RULES.values()] for value in texts
    ]


def test_pathological_inputs_run_in_linear_time(spark, lexicons):
    size = 300_000
    texts = [
        "<" * size,
        " " * size + "x ",
        "a-" * size + "a",
        "w" * size,
        "1" * size,
        "the hills " * (size // 10),
    ]
    posts_df = make_posts_df(spark, texts).repartition(len(texts))
    start_time = time.monotonic()
    cleaned_lengths = collect_sorted(
        clean_text(posts_df, TEXT_COLUMN, CHARACTER_STEPS, lexicons),
        F.length("final_text"),
    )
    lemmatized_lengths = collect_sorted(
        clean_text(posts_df, TEXT_COLUMN, ["lemmatize"], lexicons),
        F.length("final_text"),
    )
    assert cleaned_lengths == [0, 1, size + 1, size, 0, size - 1]
    assert lemmatized_lengths == [
        2 * size - 1,
        1,
        2 * size + 1,
        size,
        size,
        size // 10 * 9 - 1,
    ]
    assert apply_rule(
        spark,
        lambda value: stabilize(value)["extra_passes"],
        ["quote" + " hill" * size],
    ) == [1]
    assert time.monotonic() - start_time < 60


def test_cleaning_steps_always_run_in_canonical_order(spark, lexicons):
    cases = {
        "RE: <b>3 Drones</b> &amp; @bob https://a.example #News!": "drones amp",
        '<a href="https://a.example">link</a> end': "a href end",
        "OK🔥": "okfi",
    }
    cleaned_df = clean_text(
        make_posts_df(spark, cases), TEXT_COLUMN, reversed(CHARACTER_STEPS), lexicons
    )
    assert collect_sorted(cleaned_df, "final_text") == list(cases.values())


def test_stabilize_has_no_iteration_limit(spark):
    results = apply_rule(
        spark, stabilize, ["qu" * 150 + "ot" * 150 + "e", "quote", "calm", ""]
    )
    assert list(map(tuple, results)) == [("e", 150), ("e", 1), ("calm", 0), ("", 0)]


def test_topics_and_stance_labels_are_configurable(spark):
    topic_rules = TopicRules((("Weather", ("Rain", "sun")),), fallback="Other")
    assert apply_rule(spark, topic_rules.topic, ["rainy", "protest"]) == [
        "Weather",
        "Other",
    ]
    stance_prompt = StanceQuestion(
        "For or against? ", labels=("For", "For (weakly)", "Against"), excerpt_chars=2
    )
    assert apply_rule(
        spark, stance_prompt.reply_label, ["FOR (WEAKLY)", "neutral"]
    ) == ["For (weakly)", "Unknown"]
    assert apply_rule(
        spark,
        lambda value: stance_prompt.prompt(stance_prompt.excerpt(value)),
        ["🔥{}x"],
    ) == ["For or against? 🔥{"]


def test_emoji_lookup_accepts_arbitrary_strings(spark, any_size):
    emoji_names = [
        (":)", "smile"),
        (":))", "grin"),
        (":", "colon"),
        ("]", "🔥"),
        ("🔥", "fire"),
        ("a|", "bar"),
        ("", "none"),
    ]
    converted_df = EmojiNamer(table(spark, "emoji_names", emoji_names)).convert(
        make_posts_df(spark, [":))):):]\naa|🔥", ""]), TEXT_COLUMN
    )
    assert collect_sorted(converted_df, TEXT_COLUMN) == [
        ":grin:):smile::colon::🔥:\na:bar::fire:",
        "",
    ]


def test_language_detection_ranks_by_weight_and_breaks_ties_by_code(spark, any_size):
    weights = [
        ("a", "fr", 2),
        ("a", "de", 2),
        ("b", "fr", 1),
        ("z", "es", 0),
        ("m", "it", -3),
        ("x", "en", 2**31 - 1),
    ]
    detector = WordListDetector(table(spark, "stop_words", weights))
    detected_df = detector.detect(
        make_posts_df(spark, ["A", "a'b", "z", "m", "x x", "ab", None]),
        TEXT_COLUMN,
        score="score",
    )
    expected = [
        ("de", 2),
        ("fr", 3),
        ("es", 0),
        ("it", -3),
        ("en", 2**32 - 2),
        ("unknown", 0),
        ("unknown", 0),
    ]
    assert (
        list(map(tuple, collect_sorted(detected_df, F.struct("lang", "score"))))
        == expected
    )
