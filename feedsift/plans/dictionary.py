"""A persistent spelling dictionary that learns corpus vocabulary so it is not treated as misspelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsift.operators.cleaning import count_words
from feedsift.operators.lexicons import Lexicons
from feedsift.sources.store import TableStore, TableSpec
from feedsift.sources.tables import TEXT_COLUMN

MIN_OCCURRENCES = 5

_TERMS_TABLE = TableSpec(
    "terms",
    "term string, term_count bigint, is_new boolean",
    lambda counts: counts.groupBy("term").agg(
        F.sum("term_count").alias("term_count"), F.bool_and("is_new").alias("is_new")
    ),
)


def _fingerprint(posts: DataFrame) -> str:
    """Return an order-independent identifier for a set of posts."""
    count, checksum = posts.agg(
        F.count("*"), F.bit_xor(F.xxhash64("seq", TEXT_COLUMN))
    ).first()
    return f"posts-{count}-{checksum}"


class Dictionary:
    """Term counts stored at `path`, seeded from `spell_terms` on first use and updated incrementally."""

    def __init__(self, spark: SparkSession, path: str, lexicons: Lexicons) -> None:
        self.store = TableStore(spark, path)
        self._lexicons = lexicons

    def learn(self, posts: DataFrame, min_occurrences: int = MIN_OCCURRENCES) -> bool:
        """Add counts for words that occur at least `min_occurrences` times in the English posts.

        The same set of posts is never counted twice. Returns whether this set was new.
        """

        def build_seed_terms() -> dict[TableSpec, DataFrame]:
            return {
                _TERMS_TABLE: self._lexicons.table("spell_terms").withColumn(
                    "is_new", F.lit(False)
                )
            }

        def build_corpus_terms() -> dict[TableSpec, DataFrame]:
            counts = count_words(
                self._lexicons.detector.keep_english(posts, TEXT_COLUMN),
                TEXT_COLUMN,
                self._lexicons,
            )
            frequent_terms = counts.filter(
                F.col("occurrences") >= min_occurrences
            ).toDF("term", "term_count")
            return {_TERMS_TABLE: frequent_terms.withColumn("is_new", F.lit(True))}

        self.store.commit("original", build_seed_terms)
        return self.store.commit(_fingerprint(posts), build_corpus_terms)

    def terms(self) -> DataFrame:
        """Return `term`, `term_count` and `is_new`, which flags terms absent from the seed dictionary."""
        return self.store.read(_TERMS_TABLE)

    def compact(self) -> list[str]:
        """Compact the stored loads between runs; see `TableStore.compact`."""
        return self.store.compact(_TERMS_TABLE)
