"""Context-sensitive spelling correction that ranks candidate terms by their neighbouring words.

Implements a noisy-channel model (Kernighan, Church and Gale, 1990) trained on the corpus. The best
candidate maximizes its probability in context times the probability of each edit. The edit probability
is the corpus's out-of-vocabulary (OOV) rate divided by the number of possible edits to the word.

Bigram counts are sparse, so the model backs off to word classes based on suffixes (after Brown et al.,
1992). This lets it learn, for example, that 'has' tends to be followed by words ending in '-ed'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.text import pieces
from feedsift.operators.joins import LookupTable, lookup_join
from feedsift.operators.ordering import force_repartition
from feedsift.operators.spelling import Speller
from feedsift.sources.scratch import (
    ROW_ID,
    materialize,
    materialize_with_metrics,
    materialize_with_ids,
)

# 26 insertions, 25 substitutions, one deletion and one transposition.
_EDITS_PER_POSITION = 53
# Smoothing pseudocount, distributed according to the backoff estimate.
_PRIOR_PSEUDOCOUNT = 50.0
# Absolute discount moved from each bigram count to the backoff estimate, since a single occurrence may be noise.
_DISCOUNT = 0.9

_CONTEXT_COLUMNS = ("before", "word", "after")


def _suffix_class(word_col: str) -> Column:
    """Return a word's suffix class. The leading space prevents collisions with real words."""
    return F.concat(F.lit(" "), F.right(word_col, F.lit(2)))


def count_bigrams(corpus: DataFrame) -> DataFrame:
    """Count each (`first`, `second`) bigram. An empty string marks the start and end of each text."""
    boundary = F.array(F.lit(""))
    tokens = F.col("words")
    bigrams = F.inline(
        F.arrays_zip(F.concat(boundary, tokens), F.concat(tokens, boundary))
    )
    bigrams_df = corpus.select(pieces(F.col("text")).alias("words")).select(
        bigrams.alias("first", "second")
    )
    return bigrams_df.groupBy("first", "second").count()


def _bigram_probability(
    first_totals: Column,
    bigram_count: Column,
    backoff_prob: Column,
    discount: float = _DISCOUNT,
) -> Column:
    """Estimate P(second | first) with absolute discounting, interpolated with `backoff_prob`."""
    discounted_count = F.zeroifnull(bigram_count - discount)
    backoff_weight = _PRIOR_PSEUDOCOUNT + discount * F.zeroifnull(
        first_totals["successors"]
    )
    return (discounted_count + backoff_weight * backoff_prob) / (
        F.zeroifnull(first_totals["uses"]) + _PRIOR_PSEUDOCOUNT
    )


class ContextSpeller(Speller):
    """A `Speller` that chooses replacements by context. Word splitting and merging are unchanged.

    Bigram counts come from the `text` column of `corpus`, which must hold cleaned text.
    """

    def __init__(
        self, spell_terms: DataFrame, corpus: DataFrame, index: DataFrame | None = None
    ) -> None:
        super().__init__(spell_terms, index)
        bigrams_df, self._n_uses = materialize_with_metrics(
            count_bigrams(corpus), F.sum("count")
        )
        first_keys = F.array("first", "first", _suffix_class("first"))
        second_keys = F.array("second", _suffix_class("second"), "second")
        with_classes_df = bigrams_df.select(
            F.inline(F.arrays_zip(first_keys, second_keys)).alias("first", "second"),
            "count",
        )
        self._pairs = LookupTable(
            with_classes_df.groupBy("first", "second").agg(F.sum("count").alias("uses"))
        )
        grouped_by_first = self._pairs.rows.filter(
            ~F.col("second").startswith(" ")
        ).groupBy("first")
        totals = F.struct(F.sum("uses").alias("uses"), F.count("*").alias("successors"))
        self._totals = LookupTable(grouped_by_first.agg(totals.alias("totals")))

        word_totals_df = self._totals.rows.filter(F.col("first").rlike(r"\A[^ ]"))
        oov_df = self.unlisted(word_totals_df.withColumnRenamed("first", "word"))
        self._slip_rate = ((oov_df.agg(F.sum("totals.uses")).first()[0] or 0) + 1) / (
            self._n_uses + 1
        )
        self._n_listed = (
            spell_terms.agg(F.sum(F.col("term_count").cast("double"))).first()[0] or 1
        )

    def _options(self, suspect_words_df: DataFrame) -> DataFrame:
        options_df = materialize(super()._options(suspect_words_df))
        replacements_df = options_df.filter(
            F.col("before").isNotNull() & ~F.col("text").contains(" ")
        )
        best_terms_df = self._likeliest(
            replacements_df.select(*_CONTEXT_COLUMNS).distinct()
        )
        return lookup_join(options_df, best_terms_df, _CONTEXT_COLUMNS).withColumn(
            "text", F.coalesce("term", "text")
        )

    def _likeliest(self, contexts_df: DataFrame) -> DataFrame:
        """Return the best `term` per (`before`, `word`, `after`) context, for words with multiple candidates.

        Candidates are scored within an array, so each context remains a single row.
        """
        contexts_df = materialize(contexts_df)
        candidate_lookup = LookupTable(
            self._choices(contexts_df.select("word").distinct())
        )
        neighbour_lookup, df = LookupTable(
            self._beside(contexts_df, candidate_lookup)
        ), force_repartition(contexts_df)
        for side in ("before", "after"):
            column_names = ["word", "side", side, f"{side}_pairs", f"{side}_totals"]
            df, keys_df = (
                table.withColumn("side", F.lit(side)) for table in (df, contexts_df)
            )
            df = neighbour_lookup.join_to(
                df, column_names[:3], "inner", column_names, keys_like=keys_df
            )
        df = candidate_lookup.join_to(df, "word", "inner", keys_like=contexts_df)
        scored = F.transform(
            "choices",
            lambda candidate: F.struct(
                -self._score(candidate), candidate["term"].alias("term")
            ),
        )
        return df.select(*_CONTEXT_COLUMNS, F.array_min(scored)["term"].alias("term"))

    def _choices(self, words_df: DataFrame) -> DataFrame:
        """Collect `choices` for each `word` with multiple candidates, and their distinct terms and suffixes as `units`."""
        candidates_df = materialize(self.candidates(words_df)).withColumn(
            "ending", _suffix_class("term")
        )
        for unit in ("term", "ending"):
            candidates_df = self._totals.join_to(
                candidates_df, unit, names=[unit, f"{unit}_totals"]
            )
        grouped_df = candidates_df.groupBy("word").agg(
            F.collect_list(F.struct(*candidates_df.drop("word").columns)).alias(
                "choices"
            )
        )
        return grouped_df.filter(F.size("choices") > 1).withColumn(
            "units", F.array_union("choices.term", "choices.ending")
        )

    def _beside(
        self, contexts_df: DataFrame, candidate_lookup: LookupTable
    ) -> DataFrame:
        """Return bigram counts by unit (`pairs`) and the neighbour's `totals` per (`word`, `side`, `neighbour`).

        Neither depends on the opposite side, so they are shared across contexts. Only observed bigrams are kept.
        """
        key_cols = ["word", "side", "neighbour"]
        neighbour = F.col("neighbour")
        unit = F.col("unit")
        neighbours_df = materialize_with_ids(
            contexts_df.unpivot(
                "word", ["before", "after"], "side", "neighbour"
            ).distinct()
        )
        bigram = F.when(F.col("side") == "before", F.array(neighbour, unit)).otherwise(
            F.array(unit, neighbour)
        )
        keys_df = candidate_lookup.join_to(neighbours_df, "word", "inner").select(
            ROW_ID, *key_cols, F.explode("units").alias("unit")
        )
        keys_df = keys_df.select(
            ROW_ID, F.col("side") == "before", bigram[0], bigram[1]
        )
        observed_df = self._pairs.join_to(
            keys_df.toDF(ROW_ID, "is_before", "first", "second"),
            ["first", "second"],
            "inner",
        )
        entry = F.struct(
            F.when(F.col("is_before"), F.col("second")).otherwise(F.col("first")),
            "uses",
        )
        bigram_counts_df = observed_df.groupBy(ROW_ID).agg(
            F.map_from_entries(F.collect_list(entry)).alias("pairs")
        )
        neighbours_df = self._totals.join_to(
            neighbours_df, "neighbour", names=["neighbour", "totals"]
        )
        return neighbours_df.join(bigram_counts_df, ROW_ID, "left").select(
            *key_cols, "pairs", "totals"
        )

    def _score(self, candidate: Column) -> Column:
        def unigram_prob(totals: Column) -> Column:
            return (F.zeroifnull(totals["uses"]) + 0.1) / (self._n_uses + 1)

        def bigram_count(side: str, unit: str) -> Column:
            return F.col(f"{side}_pairs")[candidate[unit]]

        before_totals = F.col("before_totals")
        after_totals = F.col("after_totals")
        term_totals = candidate["term_totals"]
        suffix_totals = candidate["ending_totals"]
        term_prior = (
            unigram_prob(term_totals)
            + F.greatest(candidate["term_count"], F.lit(0)) / self._n_listed
        ) / 2
        left_class_prob = _bigram_probability(
            before_totals,
            bigram_count("before", "ending"),
            unigram_prob(suffix_totals),
            discount=0,
        )
        left_prob = _bigram_probability(
            before_totals,
            bigram_count("before", "term"),
            left_class_prob * term_prior / unigram_prob(suffix_totals),
        )
        right_class_prob = _bigram_probability(
            suffix_totals, bigram_count("after", "ending"), unigram_prob(after_totals)
        )
        right_prob = _bigram_probability(
            term_totals, bigram_count("after", "term"), right_class_prob
        )
        edit_prob = self._slip_rate / (_EDITS_PER_POSITION * F.length("word"))
        return F.log(left_prob * right_prob) + candidate["distance"] * F.log(edit_prob)
