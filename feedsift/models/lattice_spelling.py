"""Joint spelling correction and word segmentation by minimum-cost path search over two lattices.

Costs are negative log probabilities. They combine the probability of the intended words with that of
the typos needed to produce the observed text.

- The character lattice covers one out-of-vocabulary (OOV) word. Each substring within one edit of a
  dictionary term is an arc. The minimum-cost path splits the word into any number of segments.
- The word lattice covers one text. Its arcs replace a word with a term or with that segmentation,
  merge adjacent words into a term, or leave a word unchanged.

The cost of leaving a word unchanged falls with its corpus frequency, which preserves names that a
nearest-term rule would overwrite. Arcs are built by joins over distinct strings; only the path search
runs in Python.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.functions.edits import MAX_DISTANCE
from feedsift.functions.text import pieces
from feedsift.models.context_spelling import count_bigrams
from feedsift.operators.batched import batched_column
from feedsift.operators.joins import LookupTable, lookup_join
from feedsift.operators.ordering import force_repartition
from feedsift.operators.spelling import Speller
from feedsift.sources.scratch import ROW_ID, materialize, materialize_with_ids

# Costs are stored as integer thousandths, so sums are order-independent and reruns are deterministic.
_COST_SCALE = 1000
_ALPHABET_SIZE = 26
_MIN_FUZZY_SEGMENT_LENGTH = 3
# Each space removed by a merge counts toward the maximum edit distance.
_MAX_MERGED_WORDS = MAX_DISTANCE + 1
_ARC_FIELDS = ("end", "start", "cost", "text")


@dataclass(frozen=True)
class TypoModel:
    """Parameters of the typing error model.

    `slip` is the probability that a word has a substituted, missing, extra or transposed letter, and
    `space` the probability of a missing or extra space. An OOV word that occurs once in the corpus costs
    `per_letter` per character, with a minimum of `novelty`. If it recurs, a fraction `trust` of the other
    occurrences is assumed intentional. The top `n_readings` candidate corrections are rescored in context.
    """

    slip: float = 0.01
    space: float = 0.003
    per_letter: float = 3.0
    novelty: float = 21.0
    trust: float = 0.1
    n_readings: int = 6


def cheapest_path(arcs: list[dict], length: int) -> dict | None:
    """Return the `cost` and `text` of the minimum-cost path from 0 to `length`, if any. `arcs` must be sorted by end."""
    costs, backpointers = {0: 0}, {}
    for arc in arcs:
        if (cost := costs.get(arc["start"], math.inf) + arc["cost"]) < costs.get(
            arc["end"], math.inf
        ):
            costs[arc["end"]], backpointers[arc["end"]] = cost, arc
    if length not in costs:
        return None
    segments, position = [], length
    while position:
        segments.append(backpointers[position]["text"])
        position = backpointers[position]["start"]
    return {"cost": costs[length], "text": " ".join(reversed(segments))}


def cheapest_reading(gains: list[dict], text: str) -> str:
    """Return the minimum-cost correction of `text`. Unchanged words cost 0; `gains` are sorted negative-cost arcs."""
    # For each arc that ends the best path so far, track its end position, the path cost and a backpointer.
    end_positions = [0]
    costs = [0]
    backpointers = [None]
    for arc in gains:
        prev_index = bisect_right(end_positions, arc["start"]) - 1
        cost = costs[prev_index] + arc["cost"]
        if cost < costs[-1] or cost == costs[-1] and arc["end"] > end_positions[-1]:
            end_positions.append(arc["end"])
            costs.append(cost)
            backpointers.append((arc, prev_index))
    words = text.split(" ")
    reversed_words = []
    backpointer = backpointers[-1]
    position = len(words)
    while backpointer:
        arc, prev_index = backpointer
        reversed_words += [*reversed(words[arc["end"] : position]), arc["text"]]
        position = arc["start"]
        backpointer = backpointers[prev_index]
    return " ".join([*words[:position], *reversed(reversed_words)])


def _iter_lattices(arcs: pa.Array) -> Iterator[list[dict]]:
    """Yield the arcs of each row. Converting whole Arrow columns is much faster than converting individual structs."""
    field_values = zip(
        *(
            field.to_numpy(zero_copy_only=False).tolist()
            for field in arcs.flatten().flatten()
        )
    )
    all_arcs = (
        {"end": end, "start": start, "cost": cost, "text": text}
        for end, start, cost, text in field_values
    )
    return (
        list(islice(all_arcs, size))
        for size in arcs.value_lengths().fill_null(0).to_pylist()
    )


def _find_min_cost_paths(arcs: pa.Array, lengths: pa.Array) -> list[dict | None]:
    return list(map(cheapest_path, _iter_lattices(arcs), lengths.to_pylist()))


def _decode_min_cost_texts(gains: pa.Array, texts: pa.Array) -> list[str]:
    return list(map(cheapest_reading, _iter_lattices(gains), texts.to_pylist()))


def _min_cost_path_column(arcs: Column, length: Column) -> Column:
    return batched_column(
        _find_min_cost_paths,
        "struct<cost: bigint, text: string>",
        F.sort_array(arcs),
        length,
    )


def _prefix_suffix_keys(text: Column, size: Column) -> list[Column]:
    """Hash the prefix and suffix for length `size`. They are one character apart, so a single edit leaves one intact."""
    prefix = F.left(text, F.shiftright(size, 1))
    suffix = F.right(text, F.shiftright(size - 1, 1))
    return [F.xxhash64(size, prefix), F.xxhash64(-size, suffix)]


def _quantize_cost(cost: Column) -> Column:
    return F.floor(_COST_SCALE * cost)


def _extract_candidate_spans(texts: DataFrame) -> DataFrame:
    """Return each short span of `words` that contains an OOV position from `places`, with its text as `typed`."""
    oov_position = F.col("at")
    start = F.col("start")
    end = F.col("end")
    # Generate each span only from its first OOV word to avoid duplicates.
    min_start = F.greatest(
        oov_position + 1 - _MAX_MERGED_WORDS,
        F.get("places", F.col("n") - 1) + 1,
        F.lit(0),
    )
    return (
        texts.select("*", F.posexplode("places").alias("n", "at"))
        .withColumn("start", F.explode(F.sequence(min_start, oov_position)))
        .select(
            ROW_ID,
            "at",
            "start",
            F.slice("words", start + 1, _MAX_MERGED_WORDS + 1),
            F.get("words", start - 1),
        )
        .toDF(ROW_ID, "at", "start", "ahead", "before")
        .withColumn(
            "end",
            F.explode(
                F.sequence(
                    oov_position + 1,
                    start + F.least(F.size("ahead"), F.lit(_MAX_MERGED_WORDS)),
                )
            ),
        )
        .withColumn("typed", F.array_join(F.slice("ahead", 1, end - start), " "))
        .select(
            ROW_ID,
            "start",
            "end",
            "typed",
            "before",
            F.get("ahead", end - start).alias("after"),
        )
        .fillna("")
    )


class LatticeSpeller(Speller):
    """A `Speller` that scores each correction against leaving the words unchanged.

    Unigram and bigram counts come from the `text` column of `corpus`, which must hold cleaned text.
    Texts are deduplicated first, so a typo in a frequently repeated text is not learned as a valid word.
    """

    def __init__(
        self,
        spell_terms: DataFrame,
        corpus: DataFrame,
        index: DataFrame | None = None,
        typo_model: TypoModel = TypoModel(),
    ) -> None:
        super().__init__(spell_terms, index)
        self._typing = typo_model
        self._pairs = LookupTable(
            count_bigrams(corpus.select("text").distinct()), F.sum("count")
        )
        self._uses = LookupTable(
            self._pairs.rows.groupBy("first").agg(F.sum("count").alias("uses"))
        )
        self._n_uses = max(*self._pairs.measured, 1)
        self._n_listed = (
            self._terms.rows.agg(F.sum(F.greatest("term_count", F.lit(1.0)))).first()[0]
            or 1
        )

    def correct(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the lower-cased `column` with its most probable correction, using single spaces.

        Each word is kept, replaced by one or more terms, or merged with one or two neighbours into a term.
        Texts with no OOV words are not corrected and bypass the join.
        """
        words = pieces(named(column))
        oov_positions = F.col("_unlisted")
        flagged_df = self._with_unlisted(df, column)
        has_oov = F.zeroifnull(F.array_size(oov_positions)) > 0
        oov_df = flagged_df.filter(has_oov)
        spans_df = _extract_candidate_spans(
            oov_df.select(ROW_ID, words.alias("words"), oov_positions.alias("places"))
        )
        is_single_word = F.col("end") - F.col("start") == 1
        spans_df = materialize(
            self._near_a_term(spans_df, F.replace("typed", F.lit(" ")), is_single_word)
        )
        arcs_df = self._in_context(
            spans_df,
            self._promising(self._readings(spans_df.select("typed").distinct())),
        )
        lattices_df = (
            arcs_df.filter("cost < 0")
            .groupBy(ROW_ID)
            .agg(F.collect_list(F.struct(*_ARC_FIELDS)).alias("_arcs"))
        )

        corrected_text = batched_column(
            _decode_min_cost_texts,
            "string",
            F.sort_array("_arcs"),
            F.array_join(words, " "),
        )
        corrected_df = (
            force_repartition(oov_df, ROW_ID)
            .join(lattices_df, ROW_ID, "left")
            .withColumn(column, corrected_text)
            .drop("_arcs")
        )
        valid_df = flagged_df.filter(~has_oov).withColumn(
            column, F.array_join(words, " ")
        )
        return corrected_df.unionByName(valid_df).drop(ROW_ID, "_unlisted")

    @cached_property
    def _term_halves(self) -> LookupTable:
        """Lookup table of the `_prefix_suffix_keys` that a term can share with a string within one edit of it."""
        term_sizes_df = self._terms.rows.withColumn(
            "size", F.explode(F.sequence(F.length("term") - 1, F.length("term") + 1))
        )
        affix_key = F.explode(
            F.array(*_prefix_suffix_keys(F.col("term"), F.col("size")))
        )
        return LookupTable(
            term_sizes_df.select(
                affix_key.alias("half"), F.lit(True).alias("fits")
            ).distinct()
        )

    def _near_a_term(
        self, df: DataFrame, word: Column, *exemptions: Column
    ) -> DataFrame:
        """Keep exempt rows and rows whose `word` may be within one edit of a term. This prunes most long strings."""
        keyed_df = df.withColumns(
            dict(zip(("_head", "_tail"), _prefix_suffix_keys(word, F.length(word))))
        )
        for key_col in ("_head", "_tail"):
            keyed_df = self._term_halves.join_to(
                keyed_df, key_col, names=[key_col, f"{key_col}_fits"]
            )
        return keyed_df.filter(
            F.coalesce("_head_fits", "_tail_fits", *exemptions)
        ).select(df.columns)

    def _with_uses(
        self, df: DataFrame, word_col: str, count_col: str = "uses"
    ) -> DataFrame:
        return self._uses.join_to(
            df, word_col, names=[word_col, count_col], costly=True
        ).fillna({count_col: 0})

    def _term_cost(self) -> Column:
        """Return a term's negative log probability, weighting corpus and dictionary frequencies equally."""
        return -F.log(
            (
                F.col("uses") / self._n_uses
                + F.greatest("term_count", F.lit(1)) / self._n_listed
            )
            / 2
        )

    def _matches(self, words_df: DataFrame) -> DataFrame:
        """Match each distinct `word` to every `term` within edit distance `reach`, and compute the `cost`."""
        word = F.col("word")
        term = F.col("term")
        distance = F.col("distance")
        exact_df = self._terms.join_to(
            words_df.filter("reach = 0").select(word, word.alias("term")),
            "term",
            "inner",
        )
        candidates_df = self.candidates(words_df.filter("reach > 0")).unionByName(
            exact_df.withColumn("distance", F.lit(0))
        )
        # Every edit pays for its position. Insertions and substitutions also pay for the choice of letter.
        is_transposition = F.sort_array(F.split(word, "")) == F.sort_array(
            F.split(term, "")
        )
        n_wrong_letters = F.when(is_transposition, 0).otherwise(
            distance - F.greatest(F.length(term) - F.length(word), F.lit(0))
        )
        edit_cost = distance * F.log(
            F.length(term) / self._typing.slip
        ) + n_wrong_letters * math.log(_ALPHABET_SIZE)
        with_counts_df = self._with_uses(candidates_df.filter(term != ""), "term")
        return with_counts_df.select(
            word,
            term,
            distance,
            _quantize_cost(self._term_cost() + edit_cost).alias("cost"),
        )

    def _pieces(self, typed_df: DataFrame) -> DataFrame:
        """For each single-word input, return every proper substring short enough to match a term, as `word`."""
        size = F.length("typed")
        start = F.col("start")
        end = F.col("end")
        max_length = self._longest_term + 1
        windows = F.regexp_extract_all(
            "typed", F.lit(f"(?s)(?=(.{{1,{max_length}}}))."), 1
        )
        return (
            force_repartition(typed_df.filter(~F.col("typed").contains(" ")), "typed")
            .select(
                "id",
                size.alias("size"),
                F.posexplode(windows).alias("start", "stretch"),
            )
            .withColumn(
                "end", F.explode(F.sequence(start + 1, start + F.length("stretch")))
            )
            .filter(end - start < F.col("size"))
            .select(
                "id",
                "size",
                "start",
                "end",
                F.left("stretch", end - start).alias("word"),
            )
            .withColumn("reach", (end - start >= _MIN_FUZZY_SEGMENT_LENGTH).cast("int"))
        )

    def _splits(self, segments_df: DataFrame, matches_df: DataFrame) -> DataFrame:
        """Return the `text` and `cost` of each word's minimum-cost segmentation into two or more terms."""
        space_cost = round(-_COST_SCALE * math.log(self._typing.space))
        eligible_df = matches_df.filter(
            F.col("distance")
            <= (F.length("word") >= _MIN_FUZZY_SEGMENT_LENGTH).cast("int")
        )
        best_matches_df = eligible_df.groupBy("word").agg(
            F.min(F.struct("cost", "term")).alias("best")
        )
        arcs_df = lookup_join(segments_df, best_matches_df, "word", "inner")
        arcs_df = arcs_df.withColumns(
            {"cost": F.col("best.cost") + space_cost, "text": F.col("best.term")}
        )
        lattices_df = (
            force_repartition(arcs_df, "id")
            .groupBy("id", "size")
            .agg(F.collect_list(F.struct(*_ARC_FIELDS)).alias("arcs"))
        )
        paths_df = lattices_df.select(
            "id", _min_cost_path_column(F.col("arcs"), F.col("size")).alias("path")
        )
        return paths_df.select(
            "id", "path.text", (F.col("path.cost") - space_cost).alias("cost")
        ).dropna()

    def _leaving_costs(self, typed_df: DataFrame) -> DataFrame:
        """Return the cost of leaving each `typed` string unchanged. An OOV word's own occurrence is not evidence."""
        words_df = typed_df.select(
            "typed", F.explode(F.split("typed", " ")).alias("word")
        )
        words_df = self._with_uses(
            self._terms.join_to(words_df, "word", names=["word", "term_count"]), "word"
        )
        unseen_cost = F.greatest(
            self._typing.per_letter * F.length("word"), F.lit(self._typing.novelty)
        )
        recurring_cost = F.when(
            F.col("uses") > 1,
            -F.log(self._typing.trust * (F.col("uses") - 1) / self._n_uses),
        )
        cost = F.when(
            F.col("term_count").isNull(), F.least(unseen_cost, recurring_cost)
        ).otherwise(self._term_cost())
        return words_df.groupBy("typed").agg(
            F.sum(_quantize_cost(cost)).alias("leaving")
        )

    def _readings(self, strings_df: DataFrame) -> DataFrame:
        """Return the top corrections (`text`) per distinct `typed` string, with `cost` relative to no change."""
        typed_df = materialize(
            strings_df.withColumn("id", F.monotonically_increasing_id())
        )
        n_spaces = F.length("typed") - F.length("word")
        merged_df = typed_df.withColumn(
            "word", F.replace("typed", F.lit(" "))
        ).withColumn("reach", MAX_DISTANCE - n_spaces)
        merged_df = merged_df.filter(
            F.length("word") <= self._longest_term + F.col("reach")
        )
        segments_df = materialize(
            self._near_a_term(self._pieces(typed_df), F.col("word"))
        )
        queries_df = merged_df.select("word", "reach").union(
            segments_df.select("word", "reach")
        )
        match_lookup = LookupTable(
            self._matches(
                materialize(
                    queries_df.groupBy("word").agg(F.max("reach").alias("reach"))
                )
            )
        )

        merge_cost = _quantize_cost(
            n_spaces * F.log(F.length("term") / self._typing.space)
        )
        single_term_df = match_lookup.join_to(merged_df, "word", "inner").filter(
            "distance <= reach"
        )
        single_term_df = single_term_df.select(
            "typed",
            F.col("term").alias("text"),
            (F.col("cost") + merge_cost).alias("cost"),
        )
        candidates_df = single_term_df.unionByName(
            self._splits(segments_df, match_lookup.rows).join(typed_df, "id").drop("id")
        )
        top_candidates = F.slice(
            F.sort_array(F.collect_list(F.struct("cost", "text"))),
            1,
            self._typing.n_readings,
        )
        grouped_df = materialize(
            candidates_df.groupBy("typed").agg(top_candidates.alias("readings"))
        )
        scored_df = grouped_df.join(self._leaving_costs(grouped_df), "typed").select(
            "typed", "leaving", F.inline("readings")
        )
        return scored_df.select(
            "typed", "text", (F.col("cost") - F.col("leaving")).alias("cost")
        )

    def _affinity(
        self, first_count_col: str = "first_uses", second_count_col: str = "second_uses"
    ) -> Column:
        """Return a bigram's smoothed pointwise mutual information (PMI), which is subtracted from its cost."""
        expected_count = (
            F.zeroifnull(first_count_col)
            / self._n_uses
            * F.zeroifnull(second_count_col)
        )
        return _quantize_cost(F.log((F.zeroifnull("count") + 1) / (expected_count + 1)))

    def _with_uses_of(self, df: DataFrame, *word_cols: str) -> DataFrame:
        """Add a nullable `<column>_uses` corpus count for each of `word_cols`. `df` should be cheap to rescan."""
        joined_df = df
        for word_col in word_cols:
            joined_df = self._uses.join_to(
                joined_df, word_col, names=[word_col, f"{word_col}_uses"], keys_like=df
            )
        return joined_df

    @cached_property
    def _best_affinities(self) -> LookupTable:
        """Lookup table of each word's maximum PMI with any preceding word and with any following word."""
        bigrams_df = self._with_uses_of(self._pairs.rows, "first", "second").withColumn(
            "saved", self._affinity()
        )
        unpivoted_df = bigrams_df.filter("saved > 0").unpivot(
            "saved", ["first", "second"], "role", "word"
        )
        max_pmi_cols = (
            F.max(F.when(F.col("role") == role, F.col("saved"))).alias(role)
            for role in ("second", "first")
        )
        # Corrections consist only of dictionary terms, so other words can be filtered out.
        term_words_df = self._terms.rows.select(
            F.explode(F.split("term", " ")).alias("word")
        ).distinct()
        return LookupTable(
            LookupTable(term_words_df)
            .prefilter(unpivoted_df, "word")
            .groupBy("word")
            .agg(*max_pmi_cols)
        )

    def _promising(self, candidates_df: DataFrame) -> DataFrame:
        """Per `typed` string, collect as `readings` the candidates that could beat no change in some context.

        The PMI of a candidate's internal bigrams is subtracted from its `cost`. `at_most` is an upper bound on
        the further reduction from the following word.
        """
        tokens = F.split("text", " ")
        candidates_df = materialize_with_ids(
            candidates_df.withColumns(
                {"head": tokens[0], "tail": F.element_at(tokens, -1)}
            )
        )
        internal_bigrams = F.arrays_zip(
            *(F.slice(tokens, start, F.size(tokens) - 1) for start in (1, 2))
        )
        bigrams_df = candidates_df.select(
            ROW_ID, F.inline(internal_bigrams).alias("first", "second")
        )
        bigrams_df = self._pairs.join_to(
            self._with_uses_of(bigrams_df, "first", "second"),
            ["first", "second"],
            keys_like=bigrams_df,
        )
        df = candidates_df.join(
            bigrams_df.groupBy(ROW_ID).agg(F.sum(self._affinity()).alias("saved")),
            ROW_ID,
            "left",
        )
        df = df.withColumn("cost", F.col("cost") - F.zeroifnull("saved"))
        for word_col in ("head", "tail"):
            column_names = [word_col, f"before_{word_col}", f"after_{word_col}"]
            df = self._best_affinities.join_to(
                df, word_col, names=column_names, keys_like=candidates_df
            )
        df = df.withColumn("at_most", F.zeroifnull("after_tail"))
        df = df.filter(F.col("cost") < F.zeroifnull("before_head") + F.col("at_most"))
        output_cols = ["text", "cost", "head", "tail", "at_most"]
        df = self._with_uses_of(
            materialize(df.select("typed", *output_cols)), "head", "tail"
        )
        return df.groupBy("typed").agg(
            F.collect_list(F.struct(*output_cols, "head_uses", "tail_uses")).alias(
                "readings"
            )
        )

    def _in_context(self, spans_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        """Return each span's candidates as arcs, subtracting their PMI with the adjacent words from `cost`."""
        spans_df = materialize(
            lookup_join(spans_df, candidates_df, "typed", "inner").drop("typed")
        )
        keys_df = spans_df.select("before", "after", F.inline("readings"))
        arcs_df = (
            self._with_uses_of(spans_df, "before", "after")
            .select("*", F.inline("readings"))
            .drop("readings")
        )
        for join_keys in (["before", "head"], ["tail", "after"]):
            arcs_df = self._pairs.join_to(
                arcs_df, join_keys, names=[*join_keys, "count"], keys_like=keys_df
            )
            cost = F.col("cost") - self._affinity(
                *(f"{word_col}_uses" for word_col in join_keys)
            )
            arcs_df = (
                arcs_df.withColumn("cost", cost).drop("count").filter("cost < at_most")
            )
        return arcs_df.select(ROW_ID, *_ARC_FIELDS)
