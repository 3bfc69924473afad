"""Lexicon tables and the text-processing components that are lazily built from them."""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.functions.text import pieces
from feedsift.operators.emoji import EmojiNamer
from feedsift.operators.language import (
    LanguageDetector,
    StopWordFilter,
    WordListDetector,
)
from feedsift.operators.lemmas import (
    Lemmatizer,
    Tagger,
    TaggingLemmatizer,
    TrainedTagger,
)
from feedsift.operators.spelling import Speller, spell_index
from feedsift.operators.word_forms import induce_lexicons
from feedsift.sources.files import Folder
from feedsift.sources.lexicon_files import builtin_emoji_names, builtin_stop_words
from feedsift.sources.scratch import materialize, new_scratch_path, write_and_read
from feedsift.sources.tables import SCHEMAS, table_path

_TABLE_NAMES = (
    "stop_words",
    "emoji_names",
    "spell_terms",
    "spell_index",
    "pos_lexicon",
    "lemma_lexicon",
)
_SCHEMAS = SCHEMAS | {
    "spell_index": "variant string, term string, deletes int, term_count bigint"
}
_BUILTIN = {"stop_words": builtin_stop_words, "emoji_names": builtin_emoji_names}

# Builds a speller from a dictionary, a training corpus and the dictionary's precomputed index, if any.
SpellerFactory = Callable[[DataFrame, DataFrame, DataFrame | None], Speller]


@dataclass(frozen=True)
class Counting:
    """Settings for building a missing dictionary from words that occur at least `min_count` times in the posts.

    The dictionary and its index are written to `folder`, so `Lexicons.from_folder` can load them later.
    The default is a new shared scratch directory.
    """

    min_count: int = 5
    folder: str | None = None


class Lexicons:
    """Registry of lexicon tables by name; see `feedsift.sources.tables` for their schemas.

    Tables passed as keyword arguments take precedence; `loader` supplies the rest. A job only needs
    the tables for the steps it runs. If `spell_terms` is missing, a dictionary is built from the first
    posts that need one and then reused. If `pos_lexicon` or `lemma_lexicon` is missing, word forms
    are derived from the dictionary. `spell_index` is an optional performance optimization.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame | None] | None = None,
        **tables: DataFrame,
    ) -> None:
        if unknown := sorted(set(tables) - set(_TABLE_NAMES)):
            raise ValueError(
                f"Unknown lexicon tables {unknown}; expected some of {list(_TABLE_NAMES)}."
            )
        self._load = loader
        # If `spell_terms` is passed explicitly, skip the loader's index: it was built for a different dictionary.
        self._tables: dict[str, DataFrame | None] = (
            {"spell_index": None} if "spell_terms" in tables else {}
        ) | tables
        self._counting = Counting()
        self._learn_speller: SpellerFactory | None = None
        self.trained_tagger: TrainedTagger | None = None

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, **overrides: DataFrame
    ) -> Lexicons:
        """Load tables from `data_dir`, falling back to the `builtin` defaults for missing ones."""
        if not Folder(spark, data_dir).exists():
            raise ValueError(f"There is no lexicon folder {data_dir}.")

        def load_table(name: str) -> DataFrame | None:
            if Folder(spark, table_path(data_dir, name)).exists():
                return spark.read.schema(_SCHEMAS[name]).parquet(
                    table_path(data_dir, name)
                )
            return _BUILTIN[name](spark) if name in _BUILTIN else None

        return cls(load_table, **overrides)

    @classmethod
    def builtin(cls, spark: SparkSession, **tables: DataFrame) -> Lexicons:
        """Use Spark's stop words and Unicode's emoji names, deriving the other tables from the posts."""
        return cls(
            lambda name: _BUILTIN[name](spark) if name in _BUILTIN else None, **tables
        )

    def _copy(self) -> Lexicons:
        lexicons = copy(self)
        lexicons._tables = dict(self._tables)
        return lexicons

    def with_detector(self, detector: LanguageDetector) -> Lexicons:
        """Return a copy that uses the given language detector, such as a trained model."""
        lexicons = self._copy()
        lexicons.detector = detector
        return lexicons

    def with_speller(self, speller: Speller) -> Lexicons:
        """Return a copy that uses a prebuilt speller, such as one trained on earlier posts."""
        lexicons = self._copy()
        lexicons.speller, lexicons._learn_speller = speller, None
        return lexicons

    def with_learning_speller(self, speller_factory: SpellerFactory) -> Lexicons:
        """Return a copy that trains a speller on the input texts before correcting them."""
        lexicons = self._copy()
        lexicons._learn_speller = speller_factory
        return lexicons

    def with_tagger(self, tagger: TrainedTagger) -> Lexicons:
        """Return a copy that lemmatizes with a trained tagger instead of `pos_lexicon`."""
        lexicons = self._copy()
        lexicons.trained_tagger = tagger
        vars(lexicons).pop("lemmatizer", None)
        return lexicons

    def with_counting(self, counting: Counting) -> Lexicons:
        lexicons = self._copy()
        lexicons._counting = counting
        return lexicons

    def _optional(self, name: str) -> DataFrame | None:
        if name not in self._tables:
            self._tables[name] = self._load(name) if self._load else None
        return self._tables[name]

    def has(self, *names: str) -> bool:
        return all(self._optional(name) is not None for name in names)

    def has_word_forms(self) -> bool:
        """Return whether lemmatization can run without deriving tables from a dictionary."""
        return self.has("lemma_lexicon") and (
            self.trained_tagger is not None or self.has("pos_lexicon")
        )

    def table(self, name: str) -> DataFrame:
        if not self.has(name):
            raise ValueError(f"This step needs the lexicon table '{name}'.")
        return self._tables[name]

    def count_dictionary(self, df: DataFrame, column: str) -> None:
        """Build a dictionary and index from the frequent words in `column`, then write both out for reuse."""
        output_dir = self._counting.folder or new_scratch_path(
            df.sparkSession, "dictionary"
        )
        tokens = df.select(F.explode(pieces(named(column))).alias("term"))
        term_counts = tokens.groupBy("term").agg(F.count("*").alias("term_count"))
        frequent_terms = term_counts.filter(
            F.col("term_count") >= self._counting.min_count
        )
        terms = self._tables["spell_terms"] = write_and_read(
            frequent_terms, table_path(output_dir, "spell_terms")
        )
        self._tables["spell_index"] = write_and_read(
            spell_index(terms), table_path(output_dir, "spell_index")
        )

    def correct_spelling(self, df: DataFrame, column: str) -> DataFrame:
        if self._learn_speller is None:
            return self.speller.correct(df, column)
        df = materialize(df)
        corpus = df.select(named(column).alias("text"))
        index = self._optional("spell_index")
        return self._learn_speller(self.table("spell_terms"), corpus, index).correct(
            df, column
        )

    @cached_property
    def _induced(self) -> dict[str, DataFrame]:
        return induce_lexicons(self.table("spell_terms"))

    def _word_forms(self, name: str) -> DataFrame:
        return self.table(name) if self.has(name) else self._induced[name]

    @cached_property
    def detector(self) -> LanguageDetector:
        return WordListDetector(self.table("stop_words"))

    @cached_property
    def stop_words(self) -> StopWordFilter:
        return StopWordFilter(self.table("stop_words"))

    @cached_property
    def emoji(self) -> EmojiNamer:
        return EmojiNamer(self.table("emoji_names"))

    @cached_property
    def speller(self) -> Speller:
        return Speller(self.table("spell_terms"), self._optional("spell_index"))

    @cached_property
    def tagger(self) -> Tagger:
        return Tagger(self._word_forms("pos_lexicon"))

    @cached_property
    def lemmatizer(self) -> Lemmatizer | TaggingLemmatizer:
        if self.trained_tagger is not None:
            return TaggingLemmatizer(
                self.trained_tagger, self._word_forms("lemma_lexicon")
            )
        return Lemmatizer(
            self._word_forms("pos_lexicon"), self._word_forms("lemma_lexicon")
        )
