"""Longest-match emoji detection and conversion of emoji to their names."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import let, named
from feedsift.operators.lexicon import Lexicon

# Merge non-ASCII code points within this distance into one range, as shorter character classes match faster.
_RANGE_GAP = 128


def _escape_code_points(text: Iterable[str]) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def _build_character_ranges(characters: Iterable[str]) -> str:
    ranges: list[list[str]] = []
    for character in sorted(set(characters)):
        if ranges and ord(character) - ord(ranges[-1][1]) <= (
            1 if ranges[-1][1].isascii() else _RANGE_GAP
        ):
            ranges[-1][1] = character
        else:
            ranges.append([character, character])
    return "".join(
        f"{_escape_code_points(low)}-{_escape_code_points(high)}"
        for low, high in ranges
    )


def _build_segment_pattern(emoji: list[str]) -> str:
    """Build a regex that splits any text into emoji-free runs, known emoji sequences and single characters."""
    sequences = sorted(
        (entry for entry in emoji if len(entry) > 1),
        key=lambda entry: (entry[0], -len(entry)),
    )
    branches = [
        f"{_escape_code_points(first_char)}(?:{'|'.join(_escape_code_points(entry[1:]) for entry in group)})"
        for first_char, group in groupby(sequences, key=lambda entry: entry[0])
    ]
    if not emoji:
        return "(?s:.+)"
    start_chars = {entry[0] for entry in emoji}
    # List common characters first so that they match with a single table lookup.
    non_emoji = f"[{_escape_code_points(sorted(set(string.printable) - start_chars))}[^{_build_character_ranges(start_chars)}]]++"
    # Keycaps start with a digit or '#'. These are common in text, so they end a run only when part of a keycap.
    if keycaps := [
        entry for entry in sequences if entry[0].isascii() and entry[0] not in emoji
    ]:
        first_ranges, second_ranges = (
            _build_character_ranges(entry[i] for entry in keycaps) for i in (0, 1)
        )
        non_emoji = f"(?:{non_emoji}|[{first_ranges}](?![{second_ranges}]))++"
    return "|".join([non_emoji, *branches, "(?s:.)"])


class EmojiNamer:
    """Maps emoji to names using a table with `emoji` and `name` columns. The longest match takes precedence."""

    def __init__(self, emoji_names: DataFrame) -> None:
        valid_df = emoji_names.filter(F.col("emoji") != "")
        self._names = Lexicon(
            valid_df.select(F.col("emoji").alias("key"), F.col("name").alias("value"))
        )

    def convert(self, df: DataFrame, column: str) -> DataFrame:
        """Replace each known emoji in `column` with `:name:`."""

        def to_shortcode(segment: Column, name: Column) -> Column:
            return F.coalesce(F.concat(F.lit(":"), name, F.lit(":")), segment)

        return self._each_segment(df, column, column, to_shortcode).withColumn(
            column, F.array_join(named(column), "")
        )

    def with_names(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add an array of the names of the emoji in `column`, preserving order and duplicates."""
        df = self._each_segment(df, column, output_col, lambda _, name: name)
        return df.withColumn(output_col, F.array_compact(output_col))

    def _each_segment(
        self,
        df: DataFrame,
        column: str,
        output_col: str,
        func: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if self._names.inline is None:
            df = self._with_own_pattern(df, column)
            pattern = F.col("_pattern")
        else:
            pattern = F.lit(_build_segment_pattern(list(self._names.inline)))
        segments = F.regexp_extract_all(named(column), pattern, 0)
        return self._names.map(df, output_col, segments, func).drop("_pattern")

    def _with_own_pattern(self, df: DataFrame, column: str) -> DataFrame:
        """Add a per-row regex of only the emoji in that row, for tables too large for a single regex."""
        max_length = self._names.table.agg(F.max(F.length("key"))).first()[0] or 1

        def extract_substrings(characters: Column) -> Column:
            def build_ngrams(size: Column) -> Column:
                return F.transform(
                    characters,
                    lambda _, i: F.array_join(F.slice(characters, i + 1, size), ""),
                )

            return F.array_distinct(
                F.flatten(
                    F.transform(F.sequence(F.lit(1), F.lit(max_length)), build_ngrams)
                )
            )

        def build_pattern(candidates: Column, names: Column) -> Column:
            matches = F.filter(candidates, lambda _, i: F.get(names, i).isNotNull())
            # Sort descending so that each entry precedes its prefixes and the longest match wins.
            escaped = F.transform(
                F.sort_array(matches, asc=False),
                lambda e: F.regexp_replace(e, r"\p{Punct}", r"\\$0"),
            )
            return F.concat_ws("|", escaped, F.lit("(?s:.)"))

        return self._names.apply(
            df,
            "_pattern",
            let(F.split(named(column), ""), extract_substrings),
            build_pattern,
        )
