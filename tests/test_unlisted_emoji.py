"""Tests for detecting emoji missing from the emoji_names lookup table. All posts are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import regex

from feedsift.queries.cleaning import unlisted_emoji
from feedsift.reports.cleaning import find_unmapped_emoji
from feedsift.sources.tables import TEXT_COLUMN, table_path
from tests.support import collect_multiset, make_posts_df, sample_dir, table

STYLE = "\ufe0f"
JOINER = "\u200d"
KEYCAP = "\u20e3"


def test_reports_full_emoji_sequences_and_ignores_other_symbols(spark):
    flag = "\U0001f1ff" * 2
    zwj_sequence = f"👩{JOINER}🚒"
    melting_face = "\U0001fae0"
    skin_tone_sequence = "👍🏽"
    texts = [
        f"{flag}{flag} 🇩🇪 20° № 5",
        f"{zwj_sequence} 👩🚒 {melting_face}{melting_face}",
        None,
    ]
    texts.append(f"❤{STYLE} {skin_tone_sequence} 👍 7{STYLE}{KEYCAP}")
    emoji_names_df = table(
        spark,
        "emoji_names",
        [(emoji, "name") for emoji in ("🇩🇪", "👩", "🚒", "❤", "👍")],
    )
    unmapped_counts = dict(
        find_unmapped_emoji(make_posts_df(spark, texts), emoji_names_df).collect()
    )
    assert unmapped_counts == {
        flag: 2,
        zwj_sequence: 1,
        melting_face: 2,
        skin_tone_sequence: 1,
        f"7{STYLE}{KEYCAP}": 1,
    }


def test_query_matches_unicode_grapheme_clusters(spark):
    def read_column(table_name, column_name):
        return (
            pq.read_table(table_path(sample_dir("sf0.01"), table_name))[column_name]
            .drop_null()
            .to_pylist()
        )

    mapped_emoji = {
        emoji.replace(STYLE, "") for emoji in read_column("emoji_names", "emoji")
    }
    is_emoji = regex.compile(
        rf"\p{{Extended_Pictographic}}|\p{{Regional_Indicator}}{{2}}|{KEYCAP}"
    ).search
    grapheme_counts = Counter(
        grapheme
        for text in read_column("posts", TEXT_COLUMN)
        for grapheme in regex.findall(r"\X", text)
    )
    expected = {
        item
        for item in grapheme_counts.items()
        if is_emoji(item[0]) and item[0].replace(STYLE, "") not in mapped_emoji
    }
    assert (
        set(collect_multiset(unlisted_emoji(spark, sample_dir("sf0.01"))))
        == expected
        != set()
    )
