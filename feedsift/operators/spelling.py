"""Spelling correction as a similarity join between a corpus's vocabulary and a dictionary.

Two strings within edit distance two share a variant made by deleting at most two of their first
seven characters. Joining on these variants finds every candidate term without a cross join; the
edit distance is then computed on the full strings. Each distinct string is looked up only once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import let, named
from feedsift.functions.edits import (
    MAX_DISTANCE,
    char_bitmask,
    bounded_damerau_levenshtein,
    bitmask_distance_lower_bound,
    delete_char_at,
)
from feedsift.functions.text import pieces
from feedsift.operators.joins import LookupTable, lookup_join
from feedsift.operators.lexicon import Lexicon
from feedsift.operators.ordering import pinned, force_repartition
from feedsift.sources.scratch import ROW_ID, materialize, materialize_with_ids

PREFIX_LENGTH = 7

_UNMATCHED_COST = MAX_DISTANCE + 1
_SPACE_COST = 1


def _with_variants(rows: DataFrame, column: str, reach: Column) -> DataFrame:
    """Explode into one `variant` per way of deleting up to `reach` (1 or 2) characters from the prefix of `column`."""
    later_pos = F.col("_later")
    earlier_pos = F.col("_earlier")
    return (
        rows.withColumn(
            "variant", F.coalesce(F.substring(column, 1, PREFIX_LENGTH), F.lit(""))
        )
        .withColumn("_later", F.explode(F.sequence(F.lit(0), F.length("variant"))))
        .withColumn("variant", delete_char_at(F.col("variant"), later_pos))
        .withColumn(
            "_earlier",
            F.explode(
                F.sequence(F.lit(0), F.greatest(later_pos - 1, F.lit(0)) * (reach - 1))
            ),
        )
        .withColumn("variant", delete_char_at(F.col("variant"), earlier_pos))
        .drop("_later", "_earlier")
    )


def spell_index(spell_terms: DataFrame) -> DataFrame:
    """Build the dictionary's lookup index, with columns `variant`, `term`, `deletes` and `term_count`."""
    num_deletes = F.least(F.length("term"), F.lit(PREFIX_LENGTH)) - F.length("variant")
    variants = _with_variants(spell_terms, "term", F.lit(MAX_DISTANCE))
    return variants.select(
        "variant", "term", num_deletes.alias("deletes"), "term_count"
    ).distinct()


def _is_merge_slot(slot: Column) -> Column:
    """Return whether `slot` is a merge: word n has slot 2n, and its merge with the next word has slot 2n + 1."""
    return slot % 2 == 1


def _filter_beneficial_edits(options: Column) -> Column:
    """Filter sorted `(slot, text, cost)` options to word corrections and merges cheaper than correcting both words."""

    def get_neighbour_cost(option: Column, idx: Column, offset: int) -> Column:
        neighbour = F.get(options, idx + offset)
        return F.when(
            neighbour["slot"] == option["slot"] + offset, neighbour["cost"]
        ).otherwise(0)

    def is_beneficial(option: Column, idx: Column) -> Column:
        is_cheaper = option["cost"] < get_neighbour_cost(
            option, idx, -1
        ) + get_neighbour_cost(option, idx, 1)
        return F.when(_is_merge_slot(option["slot"]), is_cheaper).otherwise(
            option["text"].isNotNull()
        )

    return F.filter(options, is_beneficial)


def _resolve_overlapping_edits(options: Column) -> Column:
    """Select merges greedily from left to right, dropping other edits that involve either merged word.

    Slots are encoded as a string: 'w' for a word correction, 'm' for a merge and '-' for no edit. Regex
    replacement runs left to right without overlaps, so it is used to mark the selected merges as 'w' too.
    """

    def encode_slot(option: Column, idx: Column) -> Column:
        num_skipped = option["slot"] - F.zeroifnull(F.get(options, idx - 1)["slot"] + 1)
        return F.concat(
            F.repeat(F.lit("-"), num_skipped),
            F.when(_is_merge_slot(option["slot"]), "m").otherwise("w"),
        )

    def filter_by_mask(mask: Column) -> Column:
        return F.filter(
            options,
            lambda option: F.substr(mask, option["slot"] + 1, F.lit(1)) == F.lit(b"w"),
        )

    return let(
        F.regexp_replace(
            F.array_join(F.transform(options, encode_slot), ""), ".m.?", "-w-"
        ).cast("binary"),
        filter_by_mask,
    )


def _apply_edits(words: Column, edits: Column) -> Column:
    def slice_unedited(prev_edit_idx: Column, end: Column) -> Column:
        start = F.zeroifnull(F.shiftright(F.get(edits, prev_edit_idx)["slot"] + 3, 1))
        return F.slice(words, start + 1, end - start)

    def build_segment(edit: Column, idx: Column) -> Column:
        return F.concat_ws(
            " ", slice_unedited(idx - 1, F.shiftright(edit["slot"], 1)), edit["text"]
        )

    return F.concat_ws(
        " ",
        F.transform(edits, build_segment),
        slice_unedited(F.size(edits) - 1, F.size(words)),
    )


def _extract_correction_candidates(texts: DataFrame) -> DataFrame:
    """Return each out-of-vocabulary (OOV) `word` with its `before` and `after` context, plus its merges.

    `texts` holds the `words` and, in `places`, the positions of the OOV ones. A merge with a dictionary
    word must cost less than a single correction, so its `reach` (maximum edit distance) is one.
    """
    word_pos, oov_idx = F.col("at"), F.col("n")
    prev_word, word, next_word = (
        F.get("words", word_pos + offset) for offset in (-1, 0, 1)
    )
    follows_oov, precedes_oov = (
        F.get("places", oov_idx + offset).eqNullSafe(word_pos + offset)
        for offset in (-1, 1)
    )
    contexts = texts.select("*", F.posexplode("places").alias("n", "at")).select(
        ROW_ID,
        word_pos,
        # If the previous word is also OOV, it already emits this merge.
        F.array(
            F.when(~follows_oov, F.concat(prev_word, word)),
            word,
            F.concat(word, next_word),
        ).alias("strings"),
        precedes_oov.alias("precedes_unlisted"),
        F.coalesce(prev_word, F.lit("")).alias("before"),
        F.coalesce(next_word, F.lit("")).alias("after"),
    )
    side = F.col("side")
    return (
        contexts.select("*", F.posexplode("strings").alias("side", "word"))
        .filter(F.col("word").isNotNull())
        .select(
            ROW_ID,
            (2 * word_pos + side - 1).alias("slot"),
            "word",
            F.when((side == 1) | (side == 2) & F.col("precedes_unlisted"), MAX_DISTANCE)
            .otherwise(1)
            .alias("reach"),
            *(
                F.when(side == 1, F.col(name)).alias(name)
                for name in ("before", "after")
            ),
        )
    )


class Speller:
    """Corrects words against a dictionary with the columns `term` and `term_count`.

    Pass a precomputed `spell_index` as `index` to avoid rebuilding it.
    """

    def __init__(self, spell_terms: DataFrame, index: DataFrame | None = None) -> None:
        self._terms = LookupTable(
            spell_terms.select("term", "term_count"), F.max(F.length("term"))
        )
        (self._longest_term,) = self._terms.measured
        self._stored_index = index

    @cached_property
    def _index(self) -> LookupTable:
        entries = (
            force_repartition(self._terms.rows, "term")
            if self._stored_index is None
            else self._stored_index
        )
        entries = entries.withColumn("_term_letters", char_bitmask(F.col("term")))
        index = (
            _with_variants(entries, "term", F.lit(MAX_DISTANCE))
            if self._stored_index is None
            else entries
        )
        return LookupTable(
            index.select("variant", "term", "term_count", "_term_letters").distinct()
        )

    @cached_property
    def _listed(self) -> Lexicon:
        return Lexicon(
            self._terms.rows.select(
                F.col("term").alias("key"), F.lit(True).alias("value")
            )
        )

    def unlisted(self, words: DataFrame) -> DataFrame:
        """Return the rows whose `word` is not in the dictionary."""
        return self._terms.join_to(
            words, "word", "left_anti", names=["word", "term_count"]
        )

    def candidates(self, words: DataFrame) -> DataFrame:
        """Return the distinct (`word`, `term`) pairs within the maximum edit distance, with `term_count` and `distance`.

        Where the optional `reach` column is 1, only terms within one edit are guaranteed to be found.
        """
        word, term = F.col("word"), F.col("term")
        reach = F.col("reach") if "reach" in words.columns else F.lit(MAX_DISTANCE)
        # Partition by word so that, when the index is broadcast, deduplicating the pairs needs no extra shuffle.
        words = force_repartition(
            words.filter(F.length(word) <= self._longest_term + MAX_DISTANCE), "word"
        )
        words = words.withColumn("_letters", char_bitmask(word))
        bitmask_bound = bitmask_distance_lower_bound(
            F.col("_letters"), F.col("_term_letters")
        )
        lower_bound = F.greatest(F.abs(F.length(word) - F.length(term)), bitmask_bound)
        return (
            self._index.join_to(
                _with_variants(words, "word", reach), "variant", "inner"
            )
            .filter(lower_bound <= reach)
            .select(word, term, "term_count", lower_bound.alias("at_least"))
            .distinct()
            .select(
                word,
                term,
                "term_count",
                bounded_damerau_levenshtein(word, term, F.col("at_least")).alias(
                    "distance"
                ),
            )
            .transform(pinned, "distance")
            .filter(F.col("distance").isNotNull())
        )

    def best_matches(self, words: DataFrame) -> DataFrame:
        """Return the closest `term` for each matched `word`, breaking ties by highest frequency, then alphabetically."""
        best_match = F.min(F.struct("distance", -F.col("term_count"), "term")).alias(
            "best"
        )
        return (
            self.candidates(words)
            .groupBy("word")
            .agg(best_match)
            .select("word", "best.term", "best.distance")
        )

    def best_splits(self, words: DataFrame) -> DataFrame:
        """Return the most likely `split` of each `word` that is a concatenation of two dictionary terms."""
        word, split_pos = F.col("word"), F.col("cut")
        splits = (
            words.filter(F.length(word).between(2, 2 * self._longest_term))
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length(word) - 1)))
            .withColumns(
                {"head": F.left(word, split_pos), "tail": F.substr(word, split_pos + 1)}
            )
        )
        for part_col in ("head", "tail"):
            splits = self._terms.join_to(
                splits, part_col, "inner", names=[part_col, f"{part_col}_count"]
            )
        # Use decimals: the product of two counts can overflow a bigint and lose precision as a double.
        likelihood = F.col("head_count").cast("decimal(19,0)") * F.col(
            "tail_count"
        ).cast("decimal(19,0)")
        best_split = F.max_by(
            F.concat_ws(" ", "head", "tail"), F.struct(likelihood, -split_pos)
        )
        return splits.groupBy("word").agg(best_split.alias("split"))

    def correct(self, rows: DataFrame, column: str) -> DataFrame:
        """Correct misspelled, concatenated and wrongly split words in the lower-cased `column`.

        A word is replaced by its best match at a cost equal to the edit distance, or left unchanged at
        a cost of three. It is split into two terms instead if that is cheaper. Then, from left to right,
        two adjacent words are replaced by the match for their concatenation if that is cheaper than
        correcting both. Inserting or removing a space costs one.

        Dictionary words cost nothing, so only out-of-vocabulary words and their neighbours are exploded,
        and rows without any skip the joins. `rows` is materialized once, so keep it narrow.
        """
        words = pieces(named(column))
        oov_positions = F.col("_unlisted")
        annotated = self._with_unlisted(rows, column)
        clean_rows = annotated.filter(F.array_size(oov_positions) == 0)
        oov_rows = annotated.filter(~F.array_size(oov_positions).eqNullSafe(0))
        options = (
            self._options(
                materialize(
                    _extract_correction_candidates(
                        oov_rows.select(
                            ROW_ID, words.alias("words"), oov_positions.alias("places")
                        )
                    )
                )
            )
            .groupBy(ROW_ID)
            .agg(
                F.sort_array(F.collect_list(F.struct("slot", "text", "cost"))).alias(
                    "_options"
                )
            )
        )
        edits = let(
            let(F.col("_options"), _filter_beneficial_edits), _resolve_overlapping_edits
        )
        corrected_text = let(
            words,
            lambda tokens: let(
                edits, lambda selected_edits: _apply_edits(tokens, selected_edits)
            ),
        )
        corrected_rows = (
            force_repartition(oov_rows, ROW_ID)
            .join(options, ROW_ID, "left")
            .withColumn(column, corrected_text)
            .drop("_options")
        )
        return corrected_rows.unionByName(
            clean_rows.withColumn(column, F.array_join(words, " "))
        ).drop(ROW_ID, "_unlisted")

    def _with_unlisted(self, rows: DataFrame, column: str) -> DataFrame:
        """Materialize the rows with a row ID and the positions of their out-of-vocabulary words in `_unlisted`."""

        def find_oov_positions(_: Column, matches: Column) -> Column:
            return F.array_compact(
                F.transform(
                    matches,
                    lambda in_dictionary, pos: F.when(in_dictionary.isNull(), pos),
                )
            )

        return materialize_with_ids(
            self._listed.apply(
                rows, "_unlisted", pieces(named(column)), find_oov_positions
            )
        )

    def _options(self, doubts: DataFrame) -> DataFrame:
        """Add the `text` and `cost` of the cheapest correction for each candidate, dropping unmatched merges."""
        is_merge = _is_merge_slot(F.col("slot"))
        agg_exprs = F.bool_and(is_merge).alias("only_merged"), F.max("reach").alias(
            "reach"
        )
        # Without materializing, the aggregation runs twice and Spark optimizes away the repartition before matching.
        distinct_words = materialize(doubts.groupBy("word").agg(*agg_exprs))
        splits = self.best_splits(distinct_words.filter(~F.col("only_merged")))
        corrections = self.best_matches(distinct_words).join(splits, "word", "full")
        match_cost = F.coalesce("distance", F.lit(_UNMATCHED_COST))
        is_split = ~is_merge & F.col("split").isNotNull() & (match_cost > _SPACE_COST)
        text = F.when(is_split, F.col("split")).otherwise(F.col("term"))
        cost = (
            F.when(is_split, _SPACE_COST)
            .when(is_merge, match_cost + _SPACE_COST)
            .otherwise(match_cost)
        )
        valid_options = lookup_join(doubts, corrections, "word").filter(
            ~is_merge | F.col("term").isNotNull()
        )
        return valid_options.select(
            *doubts.columns, text.alias("text"), cost.alias("cost")
        )
