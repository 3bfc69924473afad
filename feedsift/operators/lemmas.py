"""Lexicon-based part-of-speech (POS) tagging and lemmatization."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named, shift_array_right
from feedsift.functions.grammar import (
    POS_CLASSES,
    unlikely_tag_after,
    guess_pos_tag,
    pos_class,
    replacement_tag,
    tokens,
)
from feedsift.operators.joins import LookupTable
from feedsift.operators.lexicon import Lexicon

# Regular inflection rules per POS class, formatted as 'inflected suffix>base suffix'.
INFLECTIONS = {
    "n": "s> ses>s ves>f xes>x zes>z ches>ch shes>sh men>man ies>y",
    "v": "s> ies>y es>e es> ed>e ed> ing>e ing>",
    "a": "er>e er> est>e est>",
}


class Tagger:
    """Tags tokens using a `(word, tag)` lexicon, falling back to word shape, then applies context rules."""

    def __init__(self, pos_lexicon: DataFrame) -> None:
        self._listed = LookupTable(pos_lexicon.select("word", "tag"))

    def tag(self, df: DataFrame, column: str) -> DataFrame:
        """Explode `column` into one row per token, replacing it with `pos`, `token` and `tag` columns."""
        passthrough_cols = [named(name) for name in df.columns if name != column]
        bigrams = F.arrays_zip(
            F.col("token"), shift_array_right(F.col("token")).alias("previous")
        )
        tokens_df = (
            df.select(*passthrough_cols, tokens(named(column)).alias("token"))
            .select(*passthrough_cols, F.posexplode(bigrams).alias("pos", "_pair"))
            .filter(F.col("_pair.token").isNotNull())
            .withColumns(
                {
                    "_word": F.lower("_pair.token"),
                    "_previous": F.lower("_pair.previous"),
                }
            )
        )
        for join_key in ("_word", "_previous"):
            tokens_df = self._listed.join_to(
                tokens_df, join_key, names=[join_key, f"{join_key}_tag"]
            )
        base_tag = F.col("_base")
        tag = F.when(
            unlikely_tag_after(F.col("_previous_tag")) == base_tag,
            replacement_tag(base_tag),
        ).otherwise(base_tag)
        tokens_df = tokens_df.withColumn(
            "_base", F.coalesce("_word_tag", guess_pos_tag(F.col("_word")))
        )
        return tokens_df.select(
            *passthrough_cols, "pos", "_pair.token", tag.alias("tag")
        )


def _generate_inflected_forms(lemma_lexicon: DataFrame) -> DataFrame:
    """Generate all forms of each lexicon word, as `word`, `pos_class` and a `candidate` lemma.

    Candidates sort by preference: irregular lemmas first, then by length, then lexicographically.
    """
    word = F.col("word")
    is_base_form = F.col("lemma").isNull()
    rules_by_class = F.create_map(
        *(F.lit(part) for item in INFLECTIONS.items() for part in item)
    )
    applicable_rules = F.concat_ws(
        " ", F.lit(">"), F.when(is_base_form, rules_by_class[F.col("pos_class")])
    )
    suffix = F.substring_index("rule", ">", 1)
    base_suffix = F.substring_index("rule", ">", -1)
    form = F.concat(F.left(word, F.length(word) - F.length(base_suffix)), suffix)
    lemma = F.coalesce("lemma", word)
    return (
        lemma_lexicon.withColumn("rule", F.explode(F.split(applicable_rules, " ")))
        .filter(word.endswith(base_suffix))
        .select(
            form,
            "pos_class",
            F.struct(is_base_form, F.length(lemma), lemma.alias("lemma")),
        )
        .toDF("word", "pos_class", "candidate")
    )


def _build_lemma_entries(pos_lexicon: DataFrame, lemma_lexicon: DataFrame) -> DataFrame:
    """Build lexicon entries for words that can differ from their lemma or affect the next word's lemma.

    Each value holds the default `lemma` and an alternative, `other`, which is used when the word's
    `tag` equals the previous word's `doubts` field (the tag that is unlikely to follow it).
    """

    def select_best_lemma(word_class: str) -> Column:
        candidates = F.when(F.col("pos_class") == word_class, F.col("candidate"))
        return F.coalesce(F.min(candidates)["lemma"], "word")

    lemmas_by_class = F.create_map(
        *(
            part
            for name in POS_CLASSES
            for part in (F.lit(name), select_best_lemma(name))
        )
    )
    tag = F.col("tag")
    lemma = F.col("lemma")
    alt_lemma = F.col("other")
    is_ambiguous = F.coalesce(alt_lemma != lemma, F.lit(False))
    value = F.struct(
        "lemma",
        "doubts",
        F.when(is_ambiguous, tag).alias("tag"),
        F.when(is_ambiguous, alt_lemma).alias("other"),
    )
    return (
        _generate_inflected_forms(lemma_lexicon)
        .unionByName(pos_lexicon.select("word", "tag"), allowMissingColumns=True)
        .groupBy("word")
        .agg(
            lemmas_by_class.alias("lemmas"),
            F.coalesce(F.max("tag"), guess_pos_tag(F.col("word"))).alias("tag"),
        )
        .withColumns(
            {
                "lemma": F.col("lemmas")[pos_class(tag)],
                "other": F.col("lemmas")[
                    pos_class(F.coalesce(replacement_tag(tag), tag))
                ],
                "doubts": unlikely_tag_after(tag),
            }
        )
        .filter((lemma != F.col("word")) | is_ambiguous | F.col("doubts").isNotNull())
        .select(F.col("word").alias("key"), value.alias("value"))
    )


class Lemmatizer:
    """Lemmatizes tokens according to the POS class that `Tagger` would assign.

    `lemma_lexicon` has the columns `word`, `pos_class` and `lemma`, which is null for a base form.
    Tagging and inflection rules are precomputed over the lexicons, so each token needs only one lookup.
    """

    def __init__(self, pos_lexicon: DataFrame, lemma_lexicon: DataFrame) -> None:
        self._words = Lexicon(_build_lemma_entries(pos_lexicon, lemma_lexicon))

    def lemmatize(self, df: DataFrame, column: str) -> DataFrame:
        """Replace `column` with the space-separated lemmas of its lowercased tokens."""

        def join_lemmas(words: Column, entries: Column) -> Column:
            def resolve_lemma(entry: Column, i: Column) -> Column:
                is_unlikely_tag = entry["tag"] == F.get(entries, i - 1)["doubts"]
                return (
                    F.when(entry.isNull(), F.get(words, i))
                    .when(is_unlikely_tag, entry["other"])
                    .otherwise(entry["lemma"])
                )

            return F.array_join(F.transform(entries, resolve_lemma), " ")

        return self._words.apply(
            df, column, tokens(F.lower(named(column))), join_lemmas
        )


class TrainedTagger(Protocol):
    def tag(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add an array of POS tags for the array of lowercased tokens in `column`."""


class TaggingLemmatizer:
    """Lemmatizes tokens according to the POS class that a trained tagger assigns in context."""

    def __init__(self, tagger: TrainedTagger, lemma_lexicon: DataFrame) -> None:
        self._tagger = tagger
        lemmas_df = (
            _generate_inflected_forms(lemma_lexicon)
            .groupBy("word", "pos_class")
            .agg(F.min("candidate")["lemma"].alias("value"))
        )
        key = F.concat_ws(" ", "pos_class", "word").alias("key")
        self._lemmas = Lexicon(lemmas_df.filter("value != word").select(key, "value"))

    def analyse(
        self, df: DataFrame, column: str, tags_col: str, lemmas_col: str
    ) -> DataFrame:
        """Add the array columns `tags_col` and `lemmas_col` for the array of lowercased tokens in `column`."""
        return self._lemmas.map(
            self._tagger.tag(df, column, tags_col),
            lemmas_col,
            F.zip_with(
                named(column),
                named(tags_col),
                lambda word, tag: F.array(pos_class(tag), word),
            ),
            lambda class_and_word, lemma: F.coalesce(lemma, class_and_word[1]),
            key=lambda class_and_word: F.array_join(class_and_word, " "),
        )

    def lemmatize(self, df: DataFrame, column: str) -> DataFrame:
        """Replace `column` with the space-separated lemmas of its lowercased tokens."""
        df = self.analyse(
            df.withColumn(column, tokens(F.lower(named(column)))),
            column,
            "_tags",
            column,
        )
        return df.withColumn(column, F.array_join(named(column), " ")).drop("_tags")
