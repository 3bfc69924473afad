"""A second-order hidden Markov model (HMM) part-of-speech tagger (Brants, 2000).

Training counts tag trigrams and the tags observed for each word and suffix. At inference time, each
distinct token is joined with those counts to get its candidate tags. Only Viterbi decoding over the
candidates runs in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsift.functions.columns import named
from feedsift.models.viterbi import TagCandidates, viterbi_decode_batch
from feedsift.operators.batched import batched_column
from feedsift.operators.joins import LookupTable, lookup_join
from feedsift.operators.ordering import force_repartition
from feedsift.settings import BROADCAST_BYTES, INLINE_ENTRIES
from feedsift.sources.scratch import ROW_ID, materialize, materialize_with_ids

_DEFAULT_TAG = "NN"

# The tag trigram table is broadcast; it takes 64 MB at this limit.
_MAX_TAGS = 199

# Feature levels run from general to specific: character class, suffixes by length, then the full word.
_MAX_SUFFIX_LENGTH = 4
_WORD_LEVEL = _MAX_SUFFIX_LENGTH + 1

# Smoothing pseudocounts, distributed according to the next more general (backoff) estimate.
_TRANSITION_PSEUDOCOUNT = 2.0
_SUFFIX_PSEUDOCOUNT = 5.0
_WORD_PSEUDOCOUNT = 0.3

# Prune candidate tags whose probability is below this fraction of the token's most likely tag.
_MIN_ODDS = 0.001

# Longer words are never broadcast, so the word count bounds the broadcast size.
_COMMON_WORD_BYTES = 64
_OPTION_BYTES = 8

# A batch takes as many steps as its longest text, so texts above this token count are batched together.
_LONG_TEXT_THRESHOLD = 256


def _clues(word: Column) -> Column:
    char_class = (
        F.when(word.rlike(r"\p{L}"), "a").when(word.rlike(r"\p{N}"), "9").otherwise(".")
    )
    suffixes = (
        F.concat(char_class, F.right(word, F.lit(length)))
        for length in range(_MAX_SUFFIX_LENGTH + 1)
    )
    return F.posexplode(F.array(*suffixes, word)).alias("level", "clue")


def _count_transitions(sentences: DataFrame) -> DataFrame:
    """Count tag trigrams (`first`, `second`, `tag`). Null tags mark sentence boundaries."""

    def make_step(tag: Column, is_known: Column) -> Column:
        return F.struct(tag.alias("tag"), is_known.alias("is_known"))

    boundary = make_step(F.lit(None).cast("string"), F.lit(True))
    steps = F.transform(
        "tokens",
        lambda token: make_step(
            token["tag"], token["word"].isNotNull() & token["tag"].isNotNull()
        ),
    )
    padded = sentences.select(
        F.concat(F.array(boundary, boundary), steps, F.array(boundary)).alias("steps")
    )
    starts = padded.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("steps") - 2))
    )
    counts = starts.groupBy(F.slice("steps", F.col("start"), 3).alias("triple")).count()
    tag_cols = (
        F.col("triple")[i]["tag"].alias(name)
        for i, name in enumerate(("first", "second", "tag"))
    )
    return counts.filter(F.array_min("triple.is_known")).select(*tag_cols, "count")


def _compute_feature_weights(sentences: DataFrame) -> DataFrame:
    """Compute each tag's `weight` per feature. Suffix features count each word once, to model unseen words."""
    tokens = sentences.select(F.inline("tokens")).dropna()
    counts = tokens.groupBy(F.lower("word").alias("word"), "tag").count()
    # Use decimals so the sum does not depend on aggregation order.
    share = (F.col("count") / F.sum("count").over(Window.partitionBy("word"))).cast(
        "decimal(7, 6)"
    )
    by_feature = (
        counts.withColumn("share", share)
        .select("*", _clues(F.col("word")))
        .groupBy("level", "clue", "tag")
    )
    weight = F.when(F.col("level") == _WORD_LEVEL, F.col("count")).otherwise(
        F.col("share")
    )
    return by_feature.agg(F.sum(weight).cast("double").alias("weight"))


def _smooth_transitions(counts: np.ndarray) -> np.ndarray:
    """Return the probability of the last tag given the preceding ones, smoothed with lower-order estimates."""
    backoff = (
        _smooth_transitions(counts.sum(axis=0)) if counts.ndim > 1 else 1 / len(counts)
    )
    return (counts + _TRANSITION_PSEUDOCOUNT * backoff) / (
        counts.sum(axis=-1, keepdims=True) + _TRANSITION_PSEUDOCOUNT
    )


def viterbi_decode(
    candidates: Sequence[np.ndarray],
    scores: Sequence[np.ndarray],
    transitions: np.ndarray,
) -> list[int]:
    """Run `viterbi_decode_batch` on a single text, given each token's `candidates` and their `scores`."""
    widths = np.array([len(tag_ids) for tag_ids in candidates], np.int64)
    packed = TagCandidates(
        np.cumsum(widths) - widths,
        widths,
        np.concatenate([[], *candidates]),
        np.concatenate([[], *scores]),
    )
    return viterbi_decode_batch(
        np.array([len(candidates)]), packed, transitions, transitions[-1]
    ).tolist()


def _decode_tags(
    texts: pa.Array,
    rare: pa.Array,
    common: pa.Array,
    tags: list[str],
    *transitions: np.ndarray,
) -> pa.Array:
    """Tag each token list. A token's `(word, options)` entry is in `common` or in its text's list in `rare`."""
    tokens = texts.flatten().dictionary_encode("encode")
    lengths = texts.value_lengths().fill_null(0).to_numpy()
    entries = pa.concat_arrays([common, rare.flatten().cast(common.type)])
    candidates = entries.field("options").take(
        pc.index_in(tokens.dictionary, entries.field("word"))
    )
    widths = candidates.value_lengths().to_numpy()
    codes = tokens.indices.to_numpy()
    tag_ids, scores = (field.to_numpy() for field in candidates.flatten().flatten())
    packed = TagCandidates(
        (np.cumsum(widths) - widths)[codes], widths[codes], tag_ids, scores
    )
    best_tag_ids = viterbi_decode_batch(lengths, packed, *transitions)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)), pa.array(tags).take(best_tag_ids)
    )


def _frequent_word_filter(word_counts: DataFrame, n_tags: int) -> Column:
    """Build a filter on `word` and `count` for the most frequent words whose candidates fit in a broadcast."""
    spark = word_counts.sparkSession
    capacity = min(
        INLINE_ENTRIES.of(spark),
        BROADCAST_BYTES.of(spark) // (_COMMON_WORD_BYTES + _OPTION_BYTES * n_tags),
    )
    is_short = F.octet_length("word") <= _COMMON_WORD_BYTES
    bucket = F.floor(F.log2("count"))
    for cutoff_bucket, n_words in sorted(
        word_counts.filter(is_short).groupBy(bucket).count().collect(), reverse=True
    ):
        capacity -= n_words
        if capacity < 0:
            return is_short & (bucket > cutoff_bucket)
    return is_short


class SequenceTagger:
    """An HMM tagger loaded from the model that `train_sequence_tagger` saved at `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        weights = spark.read.parquet(f"{path}/clues")
        self._words = weights.filter(F.col("level") == _WORD_LEVEL)
        tag_counts = dict(
            self._words.groupBy("tag").sum("weight").take(_MAX_TAGS + 1)
        ) or {_DEFAULT_TAG: 1.0}
        if len(tag_counts) > _MAX_TAGS:
            raise ValueError(f"A tag set may have at most {_MAX_TAGS} tags.")
        self.tags = sorted(tag_counts)
        self._priors = F.lit(
            [tag_counts[tag] / sum(tag_counts.values()) for tag in self.tags]
        )

        tag_to_id = {tag: tag_id for tag_id, tag in enumerate([*self.tags, None])}
        counts = np.zeros((len(tag_to_id),) * 3)
        for *trigram, count in spark.read.parquet(f"{path}/transitions").collect():
            counts[*map(tag_to_id.get, trigram)] = count
        self.transitions = np.log(_smooth_transitions(counts))
        self._general = np.log(_smooth_transitions(counts.sum(axis=0)))

        pseudocount = F.when(
            F.col("level") == _WORD_LEVEL, _WORD_PSEUDOCOUNT
        ).otherwise(_SUFFIX_PSEUDOCOUNT)
        by_tag = F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias(
            "by_tag"
        )
        observed = F.transform(
            F.lit(self.tags), lambda tag: F.zeroifnull(F.col("by_tag")[tag])
        ).alias("seen")
        features = weights.groupBy("level", "clue").agg(
            by_tag, F.round(F.sum("weight"), 6).alias("total")
        )
        self._clues = LookupTable(
            features.select(
                "level", "clue", observed, "total", pseudocount.alias("imagined")
            )
        )

    def options(self, words: DataFrame) -> DataFrame:
        """Return each distinct, lowercased `word` with its candidate tags as `options`: a tag ID (`number`) and `score`."""

        def update_probs(probs: Column, feature: Column) -> Column:
            pseudocount = feature["imagined"]
            total = feature["total"] + feature["imagined"]
            return F.zip_with(
                feature["seen"],
                probs,
                lambda observed, prob: (observed + pseudocount * prob) / total,
            )

        def select_candidates(probs: Column) -> Column:
            def make_candidate(prob: Column, tag_id: Column) -> Column:
                score = F.log(prob / F.get(self._priors, tag_id)).cast("float")
                is_candidate = prob >= _MIN_ODDS * F.array_max(probs)
                return F.when(
                    is_candidate, F.struct(tag_id.alias("number"), score.alias("score"))
                )

            return F.array_compact(F.transform(probs, make_candidate))

        joined = self._clues.join_to(
            force_repartition(words, "word").select("word", _clues(F.col("word"))),
            ["level", "clue"],
        )
        matched_feature = F.when(
            F.col("total").isNotNull(), F.struct("level", "seen", "total", "imagined")
        )
        candidates = F.aggregate(
            F.sort_array(F.collect_list(matched_feature)),
            self._priors,
            update_probs,
            select_candidates,
        )
        return joined.groupBy("word").agg(candidates.alias("options"))

    def tag(self, df: DataFrame, column: str, output_col: str) -> DataFrame:
        """Add an array of tags for the lowercased token array in `column`. Materializes `df` once.

        Candidate tags for the most frequent words are broadcast. Only those of the remaining words need a join.
        """
        df = materialize_with_ids(df)
        tokens = df.select(ROW_ID, F.explode(named(column)).alias("word"))
        word_counts = materialize(tokens.groupBy("word").count())
        is_common = _frequent_word_filter(word_counts, len(self.tags))
        entry = F.struct("word", "options")
        common = word_counts.filter(is_common).select("word")
        rare = word_counts.filter(~is_common).select("word")
        entries = (
            self.options(common).select(entry).toArrow().column(0).combine_chunks()
        )
        model_bc = df.sparkSession.sparkContext.broadcast(
            (entries, self.tags, self.transitions, self._general)
        )

        rare_tokens = tokens.join(F.broadcast(common), "word", "anti")
        rare_candidates = lookup_join(
            rare_tokens, self.options(rare), "word", "inner", costly=True
        )
        df = df.join(
            rare_candidates.groupBy(ROW_ID).agg(F.collect_list(entry).alias("_rare")),
            ROW_ID,
            "left",
        )
        df = df.sortWithinPartitions(F.array_size(named(column)) > _LONG_TEXT_THRESHOLD)
        inputs = named(column), F.col("_rare")
        tags = batched_column(
            lambda texts, rare_entries: _decode_tags(
                texts, rare_entries, *model_bc.value
            ),
            "array<string>",
            *inputs,
        )
        return df.withColumn(output_col, tags).drop(ROW_ID, "_rare")

    def accuracy(self, tokens: DataFrame) -> DataFrame:
        """Compute the accuracy of `tag` against non-null `hand_tag`, overall and for tokens unseen in training."""
        vocabulary = self._words.select(
            F.col("clue").alias("token"), F.lit(True).alias("is_seen")
        ).distinct()
        is_correct = (F.col("tag") == F.col("hand_tag")).cast("int")
        unseen_is_correct = F.when(F.col("is_seen").isNull(), is_correct)
        return lookup_join(tokens.dropna(subset="hand_tag"), vocabulary, "token").agg(
            F.count(is_correct).alias("n_tokens"),
            F.avg(is_correct).alias("accuracy"),
            F.count(unseen_is_correct).alias("n_unseen_tokens"),
            F.avg(unseen_is_correct).alias("unseen_accuracy"),
        )


def train_sequence_tagger(sentences: DataFrame, path: str) -> SequenceTagger:
    """Train on a `tokens` column of `(word, tag)` arrays, save the model to the new directory `path`, and load it.

    Training is case-insensitive. Tokens with a null word or tag are skipped, along with any transitions
    that span them. With no training examples, every token is tagged 'NN'.
    """
    sentences = sentences.filter(F.array_size("tokens") > 0).select("tokens")
    _count_transitions(sentences).write.parquet(f"{path}/transitions")
    _compute_feature_weights(sentences).write.parquet(f"{path}/clues")
    return SequenceTagger(sentences.sparkSession, path)
